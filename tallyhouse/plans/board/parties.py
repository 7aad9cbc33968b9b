"""Party-level aggregates of the standings. Updates have no party id, so parties with the same name are merged."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, struct

from tallyhouse.functions.numbers import descending_sort_key, percentage
from tallyhouse.operators.ordering import first_n
from tallyhouse.plans.board.standings import (
    get_leaders,
    read_standings,
    with_leader_flag,
)

# Number of parties the board ranks, and how many of those it displays.
PARTIES_RANKED = 5
PARTIES_SHOWN = 3


def vote_shares(standings: DataFrame) -> DataFrame:
    """Return each party's vote total (``vote_share``) and its percentage of all party votes."""
    return _with_share_and_leader_flag(_sum_party_votes(standings), standings).drop(
        "is_leading_party"
    )


def party_with_most_votes(standings: DataFrame) -> DataFrame:
    """Return the leading party and its vote total, breaking ties by ascending name."""
    return (
        _sum_party_votes(standings).orderBy(desc("vote_share"), "party_name").limit(1)
    )


def count_candidates_and_leads(standings: DataFrame) -> DataFrame:
    """Count each party's candidates and the constituencies it leads."""
    return _aggregate_by_party(
        with_leader_flag(standings),
        count("*").alias("candidate_count"),
        count_if("is_leader").alias("leading_constituencies_count"),
    )


def parties_with_most_candidates(
    standings: DataFrame, size: int = PARTIES_RANKED
) -> DataFrame:
    """Return the top ``size`` parties by candidate count, then by name, flagging those the board displays."""
    counts = _aggregate_by_party(standings, count("*").alias("candidate_count"))
    ranked = first_n(counts, size, "place", desc("candidate_count"), "party_name")
    return ranked.withColumn("in_top_three", col("place") <= PARTIES_SHOWN)


def parties_with_most_leads(
    standings: DataFrame, size: int = PARTIES_SHOWN
) -> DataFrame:
    """Return the top ``size`` parties by number of constituencies led, then by name."""
    counts = _aggregate_by_party(
        get_leaders(standings), count("*").alias("leading_constituencies_count")
    )
    return first_n(
        counts, size, "place", desc("leading_constituencies_count"), "party_name"
    )


def party_overview(standings: DataFrame) -> DataFrame:
    """Return each party's candidate count, seats led and vote share, flagging the party with the most votes."""
    totals = _aggregate_by_party(
        with_leader_flag(standings),
        count("*").alias("candidate_count"),
        count_if("is_leader").alias("seats_led"),
        F.sum("vote_count").alias("vote_share"),
    )
    return _with_share_and_leader_flag(totals, standings)


def _aggregate_by_party(standings: DataFrame, *aggregates: Column) -> DataFrame:
    return (
        standings.filter(col("party_name").isNotNull())
        .groupBy("party_name")
        .agg(*aggregates)
    )


def _sum_party_votes(standings: DataFrame) -> DataFrame:
    return _aggregate_by_party(standings, F.sum("vote_count").alias("vote_share"))


def _with_share_and_leader_flag(parties: DataFrame, standings: DataFrame) -> DataFrame:
    """Add ``vote_share_pct`` and ``is_leading_party``."""
    total_votes = F.sum(col("vote_share").cast("decimal(20,0)")).alias("votes")
    leader = F.min(struct(descending_sort_key("vote_share"), "party_name"))[
        "party_name"
    ].alias("leading")
    return parties.withColumn(
        "_all", _sum_party_votes(standings).agg(struct(total_votes, leader)).scalar()
    ).select(
        *parties.columns,
        percentage(col("vote_share"), col("_all.votes")).alias("vote_share_pct"),
        (col("party_name") == col("_all.leading")).alias("is_leading_party"),
    )


def party_vote_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each party's vote total and percentage of all votes in the current standings."""
    return vote_shares(read_standings(spark, data_dir, "party_name"))


def leading_party(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the party with the most votes in the current standings."""
    return party_with_most_votes(read_standings(spark, data_dir, "party_name"))


def constituencies_led_per_party(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each party's candidates and the constituencies it leads in the current standings."""
    return count_candidates_and_leads(
        read_standings(spark, data_dir, "constituency_id", "party_name")
    )


def top_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five parties with the most candidates in the standings, flagging the top three."""
    return parties_with_most_candidates(read_standings(spark, data_dir, "party_name"))


def top_three_parties_by_seats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three parties that lead the most constituencies."""
    return parties_with_most_leads(
        read_standings(spark, data_dir, "constituency_id", "party_name")
    )


def board_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the board's party overview from the full tally topic in a single batch."""
    return party_overview(
        read_standings(spark, data_dir, "constituency_id", "party_name")
    )
