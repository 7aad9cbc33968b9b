"""Seeded sampling of an election's constituencies and parties, and assignment of candidates to parties."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, get, lit, when

from tallyhouse.functions.draws import DEFAULT_SEED, bernoulli_trial, seeded_hash, pick
from tallyhouse.operators.ordering import first_n, with_row_number
from tallyhouse.operators.skew import look_up
from tallyhouse.plans.setup.people import extract_people
from tallyhouse.sources import open_data

# Major party ids, ordered by their reserved position on each candidate list.
MAJOR_PARTIES = ("QVL", "ZHF")

# Probability that a reserved position is assigned to its major party.
MAJOR_PARTY_PROBABILITY = 6 / 11


def select_random_constituencies(
    constituencies: DataFrame, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample ``size`` constituencies uniformly without replacement, numbered by ``draw_no``."""
    return first_n(
        constituencies, size, "draw_no", seeded_hash(seed, "constituency", "id"), "id"
    )


def with_major_flag(
    parties: DataFrame, major_ids: Sequence[str] = MAJOR_PARTIES
) -> DataFrame:
    """Add an ``is_major`` flag that is true if the party's id is in ``major_ids``."""
    return parties.withColumn("is_major", col("id").isin(list(major_ids)))


def select_random_parties(
    parties: DataFrame,
    size: int,
    major_ids: Sequence[str] = MAJOR_PARTIES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Select up to ``size`` parties: the major parties, followed by a random sample of minor ones.

    A major party that is missing from ``parties`` is not replaced.
    """
    if size < len(major_ids):
        raise ValueError(
            f"a field of {size} has no room for the {len(major_ids)} major parties"
        )
    flagged = with_major_flag(parties, major_ids)
    sort_key = when(~col("is_major"), seeded_hash(seed, "party", "id"))
    minor_parties = (
        flagged.filter(~col("is_major"))
        .orderBy(sort_key, "id")
        .limit(size - len(major_ids))
    )
    return first_n(
        flagged.filter("is_major").unionByName(minor_parties),
        size,
        "pick_no",
        sort_key.asc_nulls_first(),
        "id",
    )


def with_random_party(
    candidates: DataFrame,
    parties: DataFrame,
    major_ids: Sequence[str] = MAJOR_PARTIES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``party_id`` to candidates from the feed, where ``person_no`` is their position on a candidate list.

    The n-th candidate is assigned the n-th major party with probability ``MAJOR_PARTY_PROBABILITY``. All others
    get a uniformly sampled minor party, or null if there are no minor parties.
    """
    person_key = ("response_id", "person_no")
    minor_ids = (
        with_major_flag(parties, major_ids)
        .filter(~col("is_major"))
        .select(col("id").alias("_minor"))
    )
    minor_lookup = with_row_number(minor_ids, "_ticket", "_minor")
    minor_index = pick(
        minor_ids.agg(count("*")).scalar(), seed, "minor party", *person_key
    )
    reserved_party = get(
        lit(list(major_ids)).cast("array<string>"), col("person_no") - 1
    )
    party_id = coalesce(
        when(
            bernoulli_trial(MAJOR_PARTY_PROBABILITY, seed, "major party", *person_key),
            reserved_party,
        ),
        "_minor",
    )
    joined = look_up(
        candidates.withColumn("_ticket", minor_index), minor_lookup, ["_ticket"]
    )
    return joined.select(*candidates.columns, party_id.alias("party_id"))


def sample_constituencies(
    spark: SparkSession, data_dir: str, size: int = 100, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a reproducible random sample of constituencies, without replacement."""
    return select_random_constituencies(
        open_data(spark, data_dir).table("constituencies"), size, seed
    )


def pick_contesting_parties(
    spark: SparkSession, data_dir: str, size: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return both major parties and a random sample of minor ones."""
    return select_random_parties(
        open_data(spark, data_dir).table("parties"), size, seed=seed
    )


def assign_candidate_parties(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign a party to each candidate in the person feed, reserving the first two list positions for major parties."""
    feed, parties = open_data(spark, data_dir).tables("person_feed", "parties")
    candidates = extract_people(feed).filter(col("person_kind") == "candidate")
    return with_random_party(
        candidates.select("response_id", "person_no", "constituency_id"),
        parties,
        seed=seed,
    )
