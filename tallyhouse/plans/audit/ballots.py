"""Reconcile the ballot topic against the election tables and measure late-arriving messages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    isnull,
    lit,
    when,
)

from tallyhouse.functions.times import MINUTE
from tallyhouse.operators.findings import explode_findings
from tallyhouse.operators.messages import decode_ballots
from tallyhouse.operators.ordering import with_preceding_max
from tallyhouse.operators.skew import look_up
from tallyhouse.plans.counting.lookup import (
    LOOKUP_TABLES,
    get_candidacies,
    rename_candidate_columns,
    rename_constituency_columns,
    rename_party_columns,
)
from tallyhouse.schemas import VOTERS
from tallyhouse.sources import open_data

# Seconds that a ballot may lag the maximum event time seen so far before it counts as late.
ALLOWED_LATENESS = MINUTE


def count_excluded_ballots(
    messages: DataFrame,
    candidates: DataFrame,
    parties: DataFrame,
    constituencies: DataFrame,
) -> DataFrame:
    """Count the ballots excluded from the tally per candidate id missing from the lookup, with the ``reason``."""
    ballots = decode_ballots(messages, "id", "candidate_id").dropna(subset="id")
    counts = ballots.groupBy("candidate_id").agg(count("*").alias("ballot_count"))
    reason = (
        when(isnull("candidate_name"), "unknown_candidate")
        .when(isnull("constituency_name"), "no_constituency")
        .when(isnull("party_name"), "no_party")
    )
    return (
        rename_candidate_columns(candidates)
        .join(rename_constituency_columns(constituencies), "constituency_id", "left")
        .join(rename_party_columns(parties), "party_id", "left")
        .join(counts, "candidate_id", "right")
        .select("candidate_id", reason.alias("reason"), "ballot_count")
        .dropna(subset="reason")
    )


def count_cross_constituency_ballots(
    messages: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Count ballots and distinct voters for each mismatched pair of ballot and candidate constituencies."""
    ballot_col = "ballot_constituency_id"
    candidate_col = "candidate_constituency_id"
    decoded = decode_ballots(messages, "id", "constituency_id", "candidate_id").dropna(
        subset="id"
    )
    ballots = decoded.select(
        "id", "candidate_id", col("constituency_id").alias(ballot_col)
    )
    candidacies = get_candidacies(candidates).select(
        "candidate_id", col("constituency_id").alias(candidate_col)
    )
    return (
        look_up(ballots, candidacies, ["candidate_id"], "inner")
        .filter(~col(ballot_col).eqNullSafe(col(candidate_col)))
        .groupBy(ballot_col, candidate_col)
        .agg(
            count("*").alias("ballot_count"), count_distinct("id").alias("voter_count")
        )
    )


def find_voter_detail_mismatches(messages: DataFrame, voters: DataFrame) -> DataFrame:
    """Return one row per registered voter's ballot and field that differs from the roll, using null-safe equality."""

    def build_mismatch_check(name: str) -> tuple[Column, list[Column]]:
        actual = col(name)
        expected = col(f"roll_{name}")
        values = [
            actual.cast("string").alias("ballot_value"),
            expected.cast("string").alias("roll_value"),
        ]
        return ~actual.eqNullSafe(expected), [
            lit(name).alias("field_name"),
            col("id").alias("voter_id"),
            *values,
        ]

    detail_cols = [name for name in VOTERS.columns if name != "id"]
    ballots = (
        decode_ballots(messages, *VOTERS.columns)
        .select("msg_offset", *VOTERS.columns)
        .dropna(subset="id")
    )
    voter_roll = voters.withColumnsRenamed(
        {name: f"roll_{name}" for name in detail_cols}
    )
    joined = look_up(ballots, voter_roll, ["id"], "inner")
    return explode_findings(
        joined, ["msg_offset"], [build_mismatch_check(name) for name in detail_cols]
    )


def count_late_ballots(
    messages: DataFrame, allowance: int = ALLOWED_LATENESS
) -> DataFrame:
    """Count ballots per constituency that lag the maximum event time seen so far by over ``allowance`` seconds."""
    ballots = decode_ballots(messages, "constituency_id", "voted_time").dropna(
        subset="voted_time"
    )
    event_times = ballots.select(
        "msg_offset", "constituency_id", col("voted_time").cast("bigint")
    )
    lag = greatest(col("newest") - col("voted_time"), lit(0))
    return (
        with_preceding_max(event_times, "newest", "voted_time", [], "msg_offset")
        .groupBy("constituency_id")
        .agg(
            count("*").alias("timed_ballots"),
            count_if(lag > allowance).alias("late_count"),
            F.max(lag).alias("max_lag_seconds"),
        )
    )


def uncounted_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ballots excluded from the tally because the candidate lookup fails."""
    return count_excluded_ballots(
        *open_data(spark, data_dir).tables("ballot_messages", *LOOKUP_TABLES)
    )


def out_of_constituency_ballots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ballots cast for a candidate in another constituency, which split that candidate's tally."""
    return count_cross_constituency_ballots(
        *open_data(spark, data_dir).tables("ballot_messages", "candidates")
    )


def ballot_roll_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report field-level mismatches between the voter details on ballots and the voter roll."""
    return find_voter_detail_mismatches(
        *open_data(spark, data_dir).tables("ballot_messages", "voters")
    )


def late_ballots(
    spark: SparkSession, data_dir: str, allowance: int = ALLOWED_LATENESS
) -> DataFrame:
    """Report how many ballots per constituency would be dropped if the allowed lateness were enforced."""
    return count_late_ballots(
        open_data(spark, data_dir).table("ballot_messages"), allowance
    )
