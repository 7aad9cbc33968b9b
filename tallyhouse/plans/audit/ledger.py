"""Ledger audits: reconciliation with the ballot topic and the voter roll, and sampling for manual review."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    isnull,
    sort_array,
    struct,
    when,
)

from tallyhouse.functions.draws import DEFAULT_SEED, seeded_hash
from tallyhouse.operators.groups import first_n_per_group
from tallyhouse.operators.messages import decode_ballots
from tallyhouse.plans.counting.lookup import join_candidate_constituency
from tallyhouse.plans.polling.ledger import parse_ledger_rows
from tallyhouse.schemas import VOTES
from tallyhouse.sources import open_data


def reconcile_ledger(messages: DataFrame, votes: DataFrame) -> DataFrame:
    """Return the (voter, candidate) pairs that differ between the topic and the ledger, with a mismatch ``status``.

    Uses a union and one aggregation instead of a join, so duplicate messages are combined before the only shuffle.
    """
    topic_votes = (
        parse_ledger_rows(messages)
        .dropna(subset=VOTES.key)
        .withColumnRenamed("voting_time", "topic_time")
    )
    ledger_votes = votes.withColumnRenamed("voting_time", "ledger_time")
    pairs = (
        topic_votes.unionByName(ledger_votes, allowMissingColumns=True)
        .groupBy(*VOTES.key)
        .agg(
            count("msg_offset").alias("message_count"),
            F.min("topic_time").alias("topic_time"),
            F.min("ledger_time").alias("ledger_time"),
        )
    )
    status = (
        when(col("message_count") == 0, "ledger_only")
        .when(isnull("ledger_time"), "topic_only")
        .when(~col("topic_time").eqNullSafe(col("ledger_time")), "time_differs")
        .when(col("message_count") > 1, "repeated")
    )
    classified = pairs.select(
        *VOTES.key, status.alias("status"), "message_count", "topic_time", "ledger_time"
    )
    return classified.dropna(subset="status")


def voters_without_vote(
    voters: DataFrame, votes: DataFrame, messages: DataFrame
) -> DataFrame:
    """Return the voters who appear in neither the ledger nor the ballot topic."""
    voted_ids = (
        decode_ballots(messages, "id")
        .select("id")
        .union(votes.select("voter_id"))
        .distinct()
    )
    return voters.join(voted_ids, "id", "left_anti").select(
        "id", "name", "constituency_id"
    )


def voters_with_several_votes(votes: DataFrame) -> DataFrame:
    """Return the voters with multiple ledger rows, each with their candidates ordered by voting time.

    The ledger key allows one row per voter and candidate, which bounds the array size. Rows are counted first so that
    arrays are collected only for the few voters with multiple votes.
    """
    repeat_voters = votes.groupBy("voter_id").count().filter(col("count") > 1)
    sorted_votes = sort_array(collect_list(struct("voting_time", "candidate_id")))
    return (
        votes.join(repeat_voters, "voter_id", "left_semi")
        .groupBy("voter_id")
        .agg(
            count("*").alias("vote_count"),
            sorted_votes["candidate_id"].alias("candidate_ids"),
            F.min("voting_time").alias("first_time"),
            F.max("voting_time").alias("last_time"),
        )
    )


def sample_votes(
    votes: DataFrame, candidates: DataFrame, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Uniformly sample ``size`` ledger rows per constituency and add each constituency's total row count."""
    constituency_votes = join_candidate_constituency(votes, candidates)
    totals = constituency_votes.groupBy("constituency_id").agg(
        count("*").alias("constituency_votes")
    )
    sort_keys = [seeded_hash(seed, "audit", *VOTES.key), *VOTES.key]
    sampled = first_n_per_group(
        constituency_votes, ["constituency_id"], size, "draw_no", *sort_keys
    )
    with_totals = sampled.join(totals, "constituency_id")
    return with_totals.select(
        "constituency_id", "draw_no", "constituency_votes", *VOTES.columns
    )


def reconcile_ballots_with_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all mismatches between the ballot topic and the ledger."""
    return reconcile_ledger(
        *open_data(spark, data_dir).tables("ballot_messages", "votes")
    )


def voters_yet_to_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the voters left to process when an interrupted poll resumes."""
    return voters_without_vote(
        *open_data(spark, data_dir).tables("voters", "votes", "ballot_messages")
    )


def multiple_votes_in_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the voters with votes for multiple candidates, which the ledger key does not prevent."""
    return voters_with_several_votes(open_data(spark, data_dir).table("votes"))


def audit_sample_of_votes(
    spark: SparkSession, data_dir: str, size: int = 20, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a reproducible random sample of ledger rows, stratified by constituency, for manual review."""
    return sample_votes(
        *open_data(spark, data_dir).tables("votes", "candidates"), size, seed
    )
