"""Alerts for voter ids with more than one distinct vote. Duplicate messages for the same vote raise no alert."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    timestamp_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.groups import deduplicate_within_batches
from tallyhouse.operators.messages import VOTE_FIELDS, decode_ballots
from tallyhouse.pace import TriggerConfig
from tallyhouse.schemas import BIGINT, TEXT, TIMESTAMP, build_schema
from tallyhouse.session import new_work_folder
from tallyhouse.sources import DataFolder, StoredTable, Topic
from tallyhouse.streaming.runner import start_stateful, await_queries

_ALERT_SCHEMA = build_schema(
    voter_id=TEXT,
    distinct_votes=BIGINT,
    distinct_candidates=BIGINT,
    first_vote=TIMESTAMP,
    last_vote=TIMESTAMP,
)


def alerts_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the alerts table, which has one row per voter id with two or more distinct votes."""
    return StoredTable(spark, f"{output}/alerts", _ALERT_SCHEMA, key=["voter_id"])


def start_alerts(
    ballots: Topic, output: str, pace: TriggerConfig = TriggerConfig()
) -> StreamingQuery:
    """Start a query that upserts a voter's row in ``alerts_table`` whenever a batch adds another distinct vote.

    Each ballot is exploded into two rows: one with its timestamp, to count votes, and one with a null timestamp, to
    count candidates. Deduplicating these rows gives both distinct counts without an unbounded set in per-voter state.
    """
    votes_df = (
        decode_ballots(ballots.stream(pace), *VOTE_FIELDS).select(*VOTE_FIELDS).dropna()
    )
    exploded_df = votes_df.withColumn(
        "voted_time", explode(array("voted_time", lit(None)))
    )
    voter_stats_df = (
        deduplicate_within_batches(exploded_df)
        .dropDuplicates()
        .groupBy(col("id").alias("voter_id"))
        .agg(
            count("voted_time").alias("distinct_votes"),
            count_if(isnull("voted_time")).alias("distinct_candidates"),
            timestamp_seconds(F.min("voted_time")).alias("first_vote"),
            timestamp_seconds(F.max("voted_time")).alias("last_vote"),
        )
    )
    alerts_df = voter_stats_df.filter(col("distinct_votes") > 1)
    table = alerts_table(alerts_df.sparkSession, output)
    return start_stateful(
        alerts_df, "update", table.upsert, f"{output}/progress", pace, large_state=True
    )


def stream_repeat_voter_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stream to completion and return the alerts for voter ids with multiple distinct votes."""
    output = new_work_folder(spark, "alerts")
    await_queries(
        start_alerts(DataFolder(spark, data_dir).topic("ballot_messages"), output)
    )
    return alerts_table(spark, output).read()
