"""Ingest votes from the ballot topic into the ledger, and replay the ledger to the topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.operators.messages import VOTE_FIELDS, decode_ballots, encode_ballots
from tallyhouse.operators.skew import look_up
from tallyhouse.plans.setup.intake import append_offers
from tallyhouse.schemas import VOTES
from tallyhouse.session import materialize, new_work_folder
from tallyhouse.sources import DataFolder, FolderTopic, Sink, TableSource, open_data

# Maps ballot field names to ledger column names.
_LEDGER_COLUMN_MAPPING = {"id": "voter_id", "voted_time": "voting_time"}


def to_ledger_rows(ballots: DataFrame) -> DataFrame:
    """Rename ballot columns to match the ledger schema."""
    return ballots.withColumnsRenamed(_LEDGER_COLUMN_MAPPING)


def parse_ledger_rows(messages: DataFrame) -> DataFrame:
    """Parse each ballot message into a ledger row, keeping its ``msg_offset``."""
    return to_ledger_rows(decode_ballots(messages, *VOTE_FIELDS)).select(
        "msg_offset", *VOTES.columns
    )


def record_ballots(
    messages: DataFrame, source: TableSource, target: DataFolder
) -> DataFrame:
    """Ingest ballot messages into the ledger in ``target``, which is initialized as a copy of the one in ``source``.

    Ballots are deduplicated by voter and candidate, keeping the earliest. The outcome of every message is logged to
    ``journal/votes``. Returns the full ledger, with ``is_new`` flagging the rows added by this run.
    """
    ledger = target.working_copy("votes", source)
    existing_rows = ledger.read()
    commit_count = len(ledger.commits())
    append_offers(
        parse_ledger_rows(messages),
        VOTES,
        source,
        target,
        precedence=("voting_time", "msg_offset"),
    )
    new_rows = ledger.rows_of(
        *(
            commit
            for commit in ledger.commits()[commit_count:]
            if commit.kind == "append"
        )
    )
    return existing_rows.withColumn("is_new", lit(False)).unionByName(
        new_rows.withColumn("is_new", lit(True))
    )


def replay_ledger(votes: DataFrame, voters: DataFrame, topic: Sink) -> DataFrame:
    """Publish each vote with a matching voter to ``topic`` as a complete ballot, and return the messages."""
    ledger_to_ballot = {
        column: field for field, column in _LEDGER_COLUMN_MAPPING.items()
    }
    ballots = look_up(
        votes.withColumnsRenamed(ledger_to_ballot),
        voters,
        ["id"],
        "inner",
        rereadable=True,
    )
    messages = materialize(
        encode_ballots(ballots).select(
            "msg_key", "candidate_id", "voted_time", "msg_value"
        )
    )
    topic.publish(messages)
    return messages


def record_ballots_in_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the ballot topic into a copy of the ledger, enforcing the ledger's constraints."""
    source = open_data(spark, data_dir)
    target = DataFolder(spark, new_work_folder(spark, "ledger"))
    return record_ballots(source.table("ballot_messages"), source, target)


def replay_ledger_as_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay recorded votes as keyed ballot messages to rebuild a lost ballot topic."""
    topic = FolderTopic(spark, new_work_folder(spark, "ballot_messages"))
    return replay_ledger(*open_data(spark, data_dir).tables("votes", "voters"), topic)
