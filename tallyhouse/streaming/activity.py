"""Polling activity per constituency: running ballot counts, ballots per minute and polling sessions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, timestamp_seconds
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.times import MINUTE, period_start
from tallyhouse.operators.messages import decode_ballots
from tallyhouse.pace import TriggerConfig
from tallyhouse.plans.counting.counts import count_polled
from tallyhouse.schemas import BIGINT, TEXT, TIMESTAMP, build_schema
from tallyhouse.session import new_work_folder
from tallyhouse.sources import DataFolder, StoredTable, Topic
from tallyhouse.streaming.runner import start_stateful, await_queries

# An inactivity gap longer than this many seconds ends a polling session.
SESSION_GAP = 30 * MINUTE


def polled_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the table of running ballot counts per constituency."""
    schema = build_schema(constituency_id=TEXT, votes_polled=BIGINT)
    return StoredTable(spark, f"{output}/votes_polled", schema, key=["constituency_id"])


def start_votes_polled(
    ballots: Topic, output: str, pace: TriggerConfig = TriggerConfig()
) -> StreamingQuery:
    """Start a query that upserts changed constituency ballot counts into ``polled_table`` after each batch."""
    counts_df = count_polled(
        decode_ballots(ballots.stream(pace), "id", "constituency_id")
    )
    table = polled_table(counts_df.sparkSession, output)
    return start_stateful(counts_df, "update", table.upsert, f"{output}/progress", pace)


def minutes_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the table of ballot counts per constituency and minute."""
    schema = build_schema(
        constituency_id=TEXT, minute_start=TIMESTAMP, ballot_count=BIGINT
    )
    return StoredTable(
        spark,
        f"{output}/votes_per_minute",
        schema,
        key=["constituency_id", "minute_start"],
    )


def start_votes_per_minute(
    ballots: Topic, output: str, pace: TriggerConfig = TriggerConfig()
) -> StreamingQuery:
    """Start a query that maintains ``minutes_table``. A late ballot updates the count for its event-time minute."""
    ballots_df = decode_ballots(
        ballots.stream(pace), "id", "constituency_id", "voted_time"
    )
    counts_df = (
        ballots_df.dropna(subset=["id", "voted_time"])
        .groupBy(
            "constituency_id",
            period_start(col("voted_time"), MINUTE).alias("minute_start"),
        )
        .agg(count("*").alias("ballot_count"))
    )
    table = minutes_table(counts_df.sparkSession, output)
    return start_stateful(
        counts_df, "update", table.upsert, f"{output}/progress", pace, large_state=True
    )


def sessions_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the table of polling sessions per constituency, separated by inactivity gaps."""
    schema = build_schema(
        constituency_id=TEXT,
        first_vote=TIMESTAMP,
        last_vote=TIMESTAMP,
        ballot_count=BIGINT,
    )
    return StoredTable(spark, f"{output}/sessions", schema)


def start_sessions(
    ballots: Topic,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
    gap: int = SESSION_GAP,
) -> StreamingQuery:
    """Start a query that maintains ``sessions_table``. A late ballot may merge two sessions.

    Ballots in the same tumbling window of ``gap`` seconds always share a session, so the state holds only each
    window's first time, last time and count. These are partially aggregated before the shuffle, even for a skewed
    constituency. Changed windows are upserted into ``<output>/periods``, and sessions are recomputed only for the
    affected constituencies.
    """
    fields = ["id", "constituency_id", "voted_time"]
    periods = (
        decode_ballots(ballots.stream(pace), *fields)
        .dropna(subset=fields)
        .groupBy(
            "constituency_id", period_start(col("voted_time"), gap).alias("period")
        )
        .agg(
            F.min("voted_time").alias("first"),
            F.max("voted_time").alias("last"),
            count("*").alias("ballots"),
        )
    )
    periods_table = StoredTable(
        periods.sparkSession,
        f"{output}/periods",
        periods.schema,
        key=["constituency_id", "period"],
    )
    table = sessions_table(periods.sparkSession, output)

    def update_sessions(batch_df: DataFrame, token: str) -> None:
        periods_table.upsert(batch_df, token)
        changed_ids = batch_df.select("constituency_id").distinct()
        sessions = _merge_into_sessions(
            periods_table.read().join(changed_ids, "constituency_id", "left_semi"), gap
        ).drop("session")
        table.replace(
            table.read()
            .join(changed_ids, "constituency_id", "left_anti")
            .unionByName(sessions),
            token,
        )

    return start_stateful(
        periods, "update", update_sessions, f"{output}/progress", pace, large_state=True
    )


def _merge_into_sessions(periods: DataFrame, gap: int) -> DataFrame:
    window_spec = Window.partitionBy("constituency_id").orderBy("first")
    idle_seconds = col("first").cast("bigint") - lag("last").over(window_spec)
    return (
        periods.withColumn("after_break", idle_seconds > gap)
        .withColumn("session", count_if("after_break").over(window_spec))
        .groupBy("constituency_id", "session")
        .agg(
            timestamp_seconds(F.min("first")).alias("first_vote"),
            timestamp_seconds(F.max("last")).alias("last_vote"),
            F.sum("ballots").alias("ballot_count"),
        )
    )


def stream_votes_polled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stream to completion and return the ballot count per constituency."""
    output = new_work_folder(spark, "votes_polled")
    await_queries(
        start_votes_polled(DataFolder(spark, data_dir).topic("ballot_messages"), output)
    )
    return polled_table(spark, output).read()


def stream_votes_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stream to completion and return the ballot count per constituency and event-time minute."""
    output = new_work_folder(spark, "votes_per_minute")
    await_queries(
        start_votes_per_minute(
            DataFolder(spark, data_dir).topic("ballot_messages"), output
        )
    )
    return minutes_table(spark, output).read()


def stream_polling_sessions(
    spark: SparkSession, data_dir: str, gap: int = SESSION_GAP
) -> DataFrame:
    """Run the stream to completion and return each constituency's sessions. Gaps between them are polling stoppages."""
    output = new_work_folder(spark, "sessions")
    await_queries(
        start_sessions(
            DataFolder(spark, data_dir).topic("ballot_messages"), output, gap=gap
        )
    )
    return sessions_table(spark, output).read()
