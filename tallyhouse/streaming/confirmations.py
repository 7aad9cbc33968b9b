"""Reconcile the ballot and ledger streams to find unconfirmed ballots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, isnull, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.times import MINUTE
from tallyhouse.operators.messages import VOTE_FIELDS, decode_ballots, with_event_time
from tallyhouse.operators.skew import look_up
from tallyhouse.pace import TriggerConfig
from tallyhouse.schemas import BIGINT, TEXT, TIMESTAMP, VOTES, build_schema
from tallyhouse.session import new_work_folder
from tallyhouse.sources import DataFolder, StoredTable, Topic
from tallyhouse.streaming.runner import (
    start_stateful,
    await_queries,
    write_unless_empty,
)

# Maximum time difference, in seconds, between a ballot and the ledger row that confirms it.
TOLERANCE = MINUTE

_UNCONFIRMED_SCHEMA = build_schema(
    msg_offset=BIGINT, voter_id=TEXT, candidate_id=TEXT, voted_time=TIMESTAMP
)


def unconfirmed_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the table of ballot messages not yet confirmed by a ledger row."""
    return StoredTable(
        spark, f"{output}/unconfirmed", _UNCONFIRMED_SCHEMA, key=["msg_offset"]
    )


def start_confirmations(
    ballots: Topic,
    ledger_stream: DataFrame,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
    tolerance: int = TOLERANCE,
) -> StreamingQuery:
    """Add unmatched ballots to ``unconfirmed_table`` and retract them when a matching ledger row arrives.

    A stream-stream outer join would require a watermark, limiting how late either side can arrive. Instead, the
    state store holds the ledger timestamp per voter and candidate, and emits it only for keys that appear on either
    side of a batch. The ledger is never rescanned, and the unconfirmed table is scanned only for batches with new
    ledger rows.
    """
    decoded = with_event_time(decode_ballots(ballots.stream(pace), *VOTE_FIELDS))
    valid_ballots = (
        decoded.withColumnRenamed("id", "voter_id")
        .select(*_UNCONFIRMED_SCHEMA.fieldNames())
        .dropna()
    )
    affected_ledger_rows = (
        ledger_stream.withColumn("batch", current_timestamp())
        .unionByName(valid_ballots.select(*VOTES.key), allowMissingColumns=True)
        .groupBy(*VOTES.key)
        .agg(F.max("voting_time").alias("voting_time"), F.max("batch").alias("batch"))
        .dropna(subset="voting_time")
        .select(*VOTES.columns, (col("batch") == current_timestamp()).alias("is_new"))
    )
    table = unconfirmed_table(valid_ballots.sparkSession, output)

    def reconcile_batch(batch: DataFrame, token: str) -> None:
        new_ballots = batch.filter(col("msg_offset").isNotNull()).drop("voting_time")
        ledger_rows = batch.filter(col("msg_offset").isNull()).select(*VOTES.columns)
        new_ledger_rows = batch.filter("is_new").select(*VOTES.columns)
        is_confirmed = (
            F.abs(unix_seconds("voted_time") - col("voting_time")) <= tolerance
        )
        if table.commits() and not new_ledger_rows.isEmpty():
            confirmed = look_up(
                table.read(), new_ledger_rows, VOTES.key, "inner"
            ).filter(is_confirmed)
            write_unless_empty(table.retract, confirmed, f"{token}-confirmed")
        joined = look_up(new_ballots, ledger_rows, VOTES.key, rereadable=True)
        write_unless_empty(
            table.append, joined.filter(isnull("voting_time") | ~is_confirmed), token
        )

    combined = valid_ballots.unionByName(affected_ledger_rows, allowMissingColumns=True)
    return start_stateful(
        combined,
        "update",
        reconcile_batch,
        f"{output}/progress",
        pace,
        large_state=True,
    )


def stream_unconfirmed_ballots(
    spark: SparkSession, data_dir: str, tolerance: int = TOLERANCE
) -> DataFrame:
    """Process the ballot and ledger streams to completion and return the ballots that remain unconfirmed."""
    source = DataFolder(spark, data_dir)
    output = new_work_folder(spark, "confirmations")
    await_queries(
        start_confirmations(
            source.topic("ballot_messages"),
            source.stream("votes"),
            output,
            tolerance=tolerance,
        )
    )
    return unconfirmed_table(spark, output).read()
