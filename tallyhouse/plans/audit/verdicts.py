"""Validation and deduplication of ballot messages, leaving at most one valid ballot per voter."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, when

from tallyhouse.operators.bloom import bloom_semi_join
from tallyhouse.operators.messages import VOTE_FIELDS, decode_ballots, with_event_time
from tallyhouse.operators.skew import fits_broadcast, look_up, split_hot_keys
from tallyhouse.session import materialize, new_work_folder, run_concurrently
from tallyhouse.sources import open_data
from tallyhouse.sources.stored_table import save_table


def classify_ballots(
    messages: DataFrame, voters: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return each message's vote with the voter's registered constituency and a ``verdict``.

    Validation failures are checked in this order: ``incomplete``, ``unknown_voter``, ``unknown_candidate``,
    ``wrong_constituency``. Among a voter's remaining ballots, the earliest is ``valid``, its duplicates are
    ``resent`` and any others are ``second_vote``.
    """
    voter_lookup = voters.select(
        col("id").alias("voter_id"), "constituency_id", lit(True).alias("enrolled")
    )
    candidate_lookup = candidates.select(
        col("id").alias("candidate_id"),
        col("constituency_id").alias("stands_in"),
        lit(True).alias("listed"),
    )
    error = (
        when(
            isnull("voter_id") | isnull("candidate_id") | isnull("voted_time"),
            "incomplete",
        )
        .when(isnull("enrolled"), "unknown_voter")
        .when(isnull("listed"), "unknown_candidate")
        .when(col("constituency_id") == col("stands_in"), None)
        .otherwise("wrong_constituency")
    )
    decoded = decode_ballots(messages, *VOTE_FIELDS).select("msg_offset", *VOTE_FIELDS)
    ballots = decoded.withColumnRenamed("id", "voter_id")
    enriched = (
        split_hot_keys(
            materialize(look_up(ballots, candidate_lookup, ["candidate_id"])),
            ["voter_id"],
        )
        .look_up(voter_lookup)
        .with_group_facts(
            first=F.min(
                when(error.isNull(), struct("voted_time", "msg_offset", "candidate_id"))
            )
        )
        .reunite()
    )
    first = col("first")
    is_duplicate = (col("candidate_id") == first["candidate_id"]) & (
        col("voted_time") == first["voted_time"]
    )
    verdict = (
        when(error.isNotNull(), error)
        .when(col("msg_offset") == first["msg_offset"], "valid")
        .when(is_duplicate, "resent")
        .otherwise("second_vote")
    )
    return with_event_time(
        enriched.select(*ballots.columns, "constituency_id", verdict.alias("verdict"))
    )


def audit_ballots(
    messages: DataFrame, voters: DataFrame, candidates: DataFrame, output_dir: str
) -> DataFrame:
    """Write valid ballots to ``<output_dir>/valid`` and the raw rejected messages to ``<output_dir>/quarantine``.

    Raw payloads are joined back by offset at the end to keep them out of the classification shuffles.
    For a large topic, a Bloom filter on the rejected offsets prunes valid messages before that join.
    """
    classified = materialize(classify_ballots(messages, voters, candidates))
    is_valid = col("verdict") == "valid"
    rejected = classified.filter(~is_valid).select("msg_offset", "verdict")
    messages_to_join = (
        messages
        if fits_broadcast(messages)
        else bloom_semi_join(messages, rejected, "msg_offset")
    )
    run_concurrently(
        messages.sparkSession,
        partial(
            save_table,
            classified.filter(is_valid).drop("verdict"),
            f"{output_dir}/valid",
        ),
        partial(
            save_table,
            messages_to_join.join(rejected, "msg_offset"),
            f"{output_dir}/quarantine",
        ),
    )
    return classified.select("msg_offset", "voter_id", "verdict")


def ballot_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every ballot message against the voter and candidate tables and return the verdicts."""
    tables = open_data(spark, data_dir).tables(
        "ballot_messages", "voters", "candidates"
    )
    return audit_ballots(*tables, new_work_folder(spark, "ballot_audit"))
