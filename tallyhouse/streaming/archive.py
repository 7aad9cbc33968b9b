"""Archive the ballot stream as typed Parquet, partitioned by voting hour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, unix_seconds, when
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.times import HOUR, hour_label, period_start
from tallyhouse.operators.messages import decode_ballots, with_event_time
from tallyhouse.pace import TriggerConfig
from tallyhouse.schemas import BIGINT, TEXT, TIMESTAMP, VOTERS, build_schema
from tallyhouse.session import new_work_folder
from tallyhouse.sources import DataFolder, Topic
from tallyhouse.streaming.runner import await_queries

# Value of the ``hour`` partition column for invalid messages.
QUARANTINE = "quarantine"

_ARCHIVE_SCHEMA = build_schema(
    build_schema(msg_offset=BIGINT),
    VOTERS.schema,
    candidate_id=TEXT,
    voted_time=TIMESTAMP,
    msg_value=TEXT,
    hour=TEXT,
)


def start_archive(
    ballots: Topic, output: str, pace: TriggerConfig = TriggerConfig()
) -> StreamingQuery:
    """Append every ballot to ``<output>/archive/hour=<UTC voting hour>``.

    Messages missing a voter, candidate or timestamp go to ``hour=quarantine`` with their raw ``msg_value``. Spark's
    file sink writes valid and invalid rows in one commit per batch, without a shuffle, so each is stored exactly once.
    """
    is_valid = isnotnull("id") & isnotnull("candidate_id") & isnotnull("voted_time")
    archive_rows = decode_ballots(ballots.stream(pace)).withColumns(
        {
            "hour": when(is_valid, hour_label(col("voted_time"))).otherwise(QUARANTINE),
            "msg_value": when(~is_valid, col("msg_value")),
        }
    )
    writer = (
        with_event_time(archive_rows)
        .select(*_ARCHIVE_SCHEMA.fieldNames())
        .writeStream.trigger(**pace.trigger)
    )
    return writer.start(
        f"{output}/archive",
        "parquet",
        partitionBy="hour",
        checkpointLocation=f"{output}/progress",
    )


def read_archive(spark: SparkSession, output: str) -> DataFrame:
    """Read the committed archive rows. Filter on ``hour`` for partition pruning."""
    return spark.read.schema(_ARCHIVE_SCHEMA).parquet(f"{output}/archive")


def summarize_archive(archive: DataFrame) -> DataFrame:
    """Return the message count and offset range per voting hour. Quarantined messages have a null hour."""
    voted_hour = when(
        col("hour") != QUARANTINE, period_start(unix_seconds("voted_time"), HOUR)
    )
    return archive.groupBy(voted_hour.alias("voted_hour")).agg(
        count("*").alias("message_count"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    )


def stream_archive_ballots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the entire ballot stream and return the hourly summary."""
    output = new_work_folder(spark, "archive")
    await_queries(
        start_archive(DataFolder(spark, data_dir).topic("ballot_messages"), output)
    )
    return summarize_archive(read_archive(spark, output))
