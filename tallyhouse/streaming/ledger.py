"""Incrementally load the ballot stream into the ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.constraints import is_loaded
from tallyhouse.pace import TriggerConfig
from tallyhouse.plans.polling.ledger import parse_ledger_rows
from tallyhouse.plans.setup.intake import IntakeWriter
from tallyhouse.schemas import BIGINT, VOTES, build_schema
from tallyhouse.session import new_work_folder
from tallyhouse.sources import DataFolder, TableSource, Topic
from tallyhouse.streaming.runner import start_stateless, await_queries

_INCOMING_VOTE_SCHEMA = build_schema(build_schema(msg_offset=BIGINT), VOTES.schema)

# Files delivered together are unordered, so a replay must not split them across micro-batches.
_UNLIMITED_FILES_TRIGGER = TriggerConfig(files_per_batch=2**31 - 1)


def start_ledger(
    ballots: Topic,
    source: TableSource,
    target: DataFolder,
    checkpoint_dir: str,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Append each batch's valid ballots to the ledger in ``target``, which is initialized from ``source``.

    Ledger rows are immutable, so duplicates on voter and candidate are resolved by keeping the first to arrive.
    Each message's offset and outcome is written to ``journal/votes`` before the ledger is updated. Voters and
    candidates are reloaded for every batch.
    """
    intake = IntakeWriter(VOTES, _INCOMING_VOTE_SCHEMA, source, target)

    def load_batch(batch: DataFrame, token: str) -> None:
        intake.load(batch, ["msg_offset"], token)

    return start_stateless(
        parse_ledger_rows(ballots.stream(pace)), load_batch, checkpoint_dir, pace
    )


def ledger_with_offsets(source: TableSource, target: DataFolder) -> DataFrame:
    """Return the ledger in ``target`` with each row's source ``msg_offset``, which is null for pre-existing rows."""
    intake = IntakeWriter(VOTES, _INCOMING_VOTE_SCHEMA, source, target)
    loaded_offsets = (
        intake.journal.read().filter(is_loaded()).select(*VOTES.key, "msg_offset")
    )
    return intake.stored.read().join(loaded_offsets, list(VOTES.key), "left")


def stream_ballots_to_ledger(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Replay the ballots in order into a copy of the ledger and return it with each new row's message offset."""
    source = DataFolder(spark, data_dir)
    target = DataFolder(spark, new_work_folder(spark, "live_ledger"))
    for ballots in source.topic("ballot_messages").play_in_order(
        batches, f"{target.path}/replay"
    ):
        await_queries(
            start_ledger(
                ballots,
                source,
                target,
                f"{target.path}/progress",
                _UNLIMITED_FILES_TRIGGER,
            )
        )
    return ledger_with_offsets(source, target)
