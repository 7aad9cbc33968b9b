"""Ballot count aggregations shared by batch and streaming jobs.

Counts include every message with a non-null voter id, so resent ballots are not deduplicated.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, unix_seconds

from tallyhouse.functions.times import MINUTE, period_start
from tallyhouse.operators.messages import (
    decode_ballots,
    encode_updates,
    with_event_time,
)
from tallyhouse.plans.counting.lookup import read_lookup
from tallyhouse.schemas import TALLY
from tallyhouse.session import materialize, new_work_folder
from tallyhouse.sources import FolderTopic, Sink, open_data
from tallyhouse.sources.stored_table import save_table

# Votes are grouped by the constituency on the ballot, which may differ from the candidate's constituency.
COUNT_KEY = ("constituency_id", "candidate_id")

_NAME_COLUMNS = ("party_name", "constituency_name", "candidate_name", "state")


def count_polled(ballots: DataFrame) -> DataFrame:
    """Compute ``votes_polled`` per ballot constituency, including unknown constituencies."""
    return ballots.groupBy("constituency_id").agg(count("id").alias("votes_polled"))


def count_votes(ballots: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute ``vote_count`` grouped by ballot constituency, candidate and any ``extra_keys``."""
    return ballots.groupBy(*extra_keys, *COUNT_KEY).agg(count("id").alias("vote_count"))


def enrich_counts(counts: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add the lookup's name columns to the counts, dropping candidates who are not in the lookup.

    Enrichment runs after aggregation, so the join processes one row per count instead of one per ballot.
    """
    return counts.join(
        lookup.select("candidate_id", *_NAME_COLUMNS), "candidate_id"
    ).select(*counts.columns, *_NAME_COLUMNS)


def recount(messages: DataFrame, lookup: DataFrame) -> DataFrame:
    """Compute the full tally of a ballot topic."""
    return enrich_counts(
        count_votes(decode_ballots(messages, "id", *COUNT_KEY)), lookup
    )


def publish_snapshot(messages: DataFrame, lookup: DataFrame, topic: Sink) -> DataFrame:
    """Publish the full tally to ``topic`` as updates and return them."""
    updates = materialize(encode_updates(recount(messages, lookup)))
    topic.publish(updates)
    return updates.select(*COUNT_KEY, "msg_value")


def build_tally_log(
    messages: DataFrame, lookup: DataFrame, batch_seconds: int = MINUTE
) -> DataFrame:
    """Build the updates a streaming count would have published with one micro-batch per arrival-time interval.

    Ballots are pre-aggregated per batch, so the running total is computed over batches rather than individual ballots.
    """
    batch_start = period_start(unix_seconds("msg_time"), batch_seconds)
    ballots = decode_ballots(messages, "id", *COUNT_KEY).withColumn(
        "batch_start", batch_start
    )
    running_total = F.sum("vote_count").over(
        Window.partitionBy(*COUNT_KEY).orderBy("batch_start")
    )
    return enrich_counts(
        count_votes(ballots, "batch_start").withColumn("vote_count", running_total),
        lookup,
    )


def backfill_tally_log(
    messages: DataFrame, lookup: DataFrame, output_dir: str
) -> DataFrame:
    """Overwrite ``output_dir`` with the log from ``build_tally_log``; ``msg_value`` holds each row as a JSON update."""
    tally_log = save_table(
        encode_updates(build_tally_log(messages, lookup)), output_dir
    )
    return tally_log.select("batch_start", *TALLY.fieldNames())


def parse_ballots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every ballot message into typed columns with an event time; unparseable values become null."""
    ballots = decode_ballots(open_data(spark, data_dir).table("ballot_messages"))
    return with_event_time(ballots).drop("msg_time", "msg_key", "msg_value")


def votes_polled_per_constituency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ballots polled in each constituency."""
    messages = open_data(spark, data_dir).table("ballot_messages")
    return count_polled(decode_ballots(messages, "id", "constituency_id"))


def votes_per_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recount the ballot topic per constituency and candidate, and enrich the counts with names."""
    source = open_data(spark, data_dir)
    return recount(source.table("ballot_messages"), read_lookup(source))


def publish_tally_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a full snapshot of the counts as JSON messages in the tally topic's format."""
    source = open_data(spark, data_dir)
    topic = FolderTopic(spark, new_work_folder(spark, "tally_messages"))
    return publish_snapshot(source.table("ballot_messages"), read_lookup(source), topic)


def rebuild_tally_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the tally log from the ballot topic in one-minute batches by arrival time."""
    source = open_data(spark, data_dir)
    output_dir = new_work_folder(spark, "tally_log")
    return backfill_tally_log(
        source.table("ballot_messages"), read_lookup(source), output_dir
    )
