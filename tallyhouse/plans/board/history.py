"""Tally update history that the standings do not capture: duplicates, lead changes and count regressions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from tallyhouse.functions.numbers import descending_sort_key
from tallyhouse.operators.messages import decode_updates
from tallyhouse.operators.ordering import with_preceding_max
from tallyhouse.plans.counting.counts import COUNT_KEY
from tallyhouse.schemas import TALLY
from tallyhouse.sources import open_data


def deduplicate_updates(updates: DataFrame) -> DataFrame:
    """Return one row per distinct update, with its first offset and its delivery count in ``copies``."""
    fields = TALLY.fieldNames()
    deduplicated = updates.groupBy(*fields).agg(
        F.min("msg_offset").alias("first_offset"), count("*").alias("copies")
    )
    return deduplicated.select("first_offset", *fields, "copies")


def find_lead_changes(updates: DataFrame) -> DataFrame:
    """Return the updates that set a constituency's first leader or change its leader.

    The leader at any point is the first candidate to reach the highest count so far, so a single running maximum over
    (count, reverse-ordered offset, candidate) gives both the leading count and the leader.
    """
    rank_key = struct(
        "vote_count",
        descending_sort_key("msg_offset").alias("earliness"),
        "candidate_id",
    )
    with_constituency = updates.filter(col("constituency_id").isNotNull())
    keyed_updates = with_constituency.select(
        "msg_offset", "constituency_id", rank_key.alias("claim")
    )
    with_previous_lead = with_preceding_max(
        keyed_updates, "lead", "claim", ["constituency_id"], "msg_offset"
    )
    exceeds_lead = col("claim.vote_count") > col("lead.vote_count")
    is_different_candidate = col("claim.candidate_id") != col("lead.candidate_id")
    return with_previous_lead.filter(
        col("lead").isNull() | (exceeds_lead & is_different_candidate)
    ).select(
        "msg_offset",
        "constituency_id",
        col("claim.candidate_id").alias("leader_id"),
        col("lead.candidate_id").alias("previous_leader_id"),
        "claim.vote_count",
    )


def find_count_regressions(updates: DataFrame) -> DataFrame:
    """Return the updates whose count is lower than an earlier count for the same constituency and candidate."""
    counts = updates.select("msg_offset", *COUNT_KEY, "vote_count")
    with_earlier_max = with_preceding_max(
        counts, "earlier_max", "vote_count", COUNT_KEY, "msg_offset"
    )
    return with_earlier_max.filter(col("vote_count") < col("earlier_max"))


def distinct_tally_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the tally topic into typed rows and deduplicate redelivered updates."""
    return deduplicate_updates(
        decode_updates(open_data(spark, data_dir).table("tally_messages"))
    )


def lead_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every change of leader in each constituency."""
    return find_lead_changes(
        decode_updates(
            open_data(spark, data_dir).table("tally_messages"), "constituency_id"
        )
    )


def tally_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return published counts that regressed, for example after a restart from zero."""
    return find_count_regressions(
        decode_updates(
            open_data(spark, data_dir).table("tally_messages"), "constituency_id"
        )
    )
