"""Constituency winners, victory margins and party totals, computed from the vote ledger.

Votes are aggregated per candidate first, so each window partition holds only the candidates of one constituency
or the parties of one state.
"""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnull,
    lead,
    lit,
    row_number,
    try_divide,
    when,
)

from tallyhouse.operators.groups import first_per_group
from tallyhouse.plans.counting.lookup import (
    get_candidacies,
    rename_candidate_columns,
    rename_party_columns,
    join_candidate_constituency,
    read_lookup,
)
from tallyhouse.plans.results.turnout import count_turnout
from tallyhouse.session import new_work_folder
from tallyhouse.sources import open_data
from tallyhouse.sources.stored_table import save_table


def with_vote_count(candidates: DataFrame, votes: DataFrame) -> DataFrame:
    """Add ``vote_count`` per ``candidate_id``, defaulting to 0 for candidates without votes."""
    counts = votes.groupBy("candidate_id").agg(count("*").alias("vote_count"))
    return candidates.join(counts, "candidate_id", "left").fillna({"vote_count": 0})


def select_counted_votes(
    votes: DataFrame, voters: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return each voter's earliest vote for a candidate in their own constituency.

    Votes are deduplicated before the join with the voter roll, so the aggregation and the join share one shuffle.
    """
    join_keys = ["voter_id", "constituency_id"]
    earliest_votes = first_per_group(
        join_candidate_constituency(votes, candidates),
        join_keys,
        "voting_time",
        "candidate_id",
    )
    return earliest_votes.join(
        voters.withColumnRenamed("id", "voter_id").select(*join_keys), join_keys
    )


def build_result_sheet(
    votes: DataFrame, voters: DataFrame, candidates: DataFrame, parties: DataFrame
) -> DataFrame:
    """Return the counted votes, vote share, rank (``place``) and ``outcome`` of each candidate with a constituency.

    ``outcome`` is one of won, tied, lost or no_votes.
    """
    contestants = rename_candidate_columns(candidates).dropna(subset="constituency_id")
    counts = with_vote_count(
        contestants, select_counted_votes(votes, voters, candidates)
    )
    seat_window = Window.partitionBy("constituency_id")
    rank_window = seat_window.orderBy(desc("vote_count"))
    seat_votes = F.sum("vote_count").over(seat_window)
    rank = F.rank().over(rank_window)
    num_tied_or_ahead = count("*").over(rank_window)
    outcome = (
        when(seat_votes == 0, "no_votes")
        .when(rank > 1, "lost")
        .when(num_tied_or_ahead > 1, "tied")
        .otherwise("won")
    )
    return counts.join(rename_party_columns(parties), "party_id", "left").select(
        "constituency_id",
        "candidate_id",
        "candidate_name",
        "party_name",
        "vote_count",
        try_divide("vote_count", seat_votes).alias("vote_fraction"),
        rank.alias("place"),
        outcome.alias("outcome"),
    )


def get_leaders_with_margin(counts: DataFrame) -> DataFrame:
    """Return the leading candidate of each constituency that has votes, with ``runner_up_id`` and ``margin``."""
    rank_window = _ranking_window()
    ranked = counts.select(
        "*",
        lead("candidate_id").over(rank_window).alias("runner_up_id"),
        (col("vote_count") - lead("vote_count", default=0).over(rank_window)).alias(
            "margin"
        ),
        row_number().over(rank_window).alias("place"),
    )
    return ranked.filter((col("place") == 1) & (col("vote_count") > 0)).drop("place")


def margins(votes: DataFrame, candidates: DataFrame, voters: DataFrame) -> DataFrame:
    """Return each constituency's leader and margin, flagging leads that the outstanding voters cannot overturn."""
    leaders = get_leaders_with_margin(
        with_vote_count(get_candidacies(candidates), votes)
    )
    outstanding_voters = coalesce(col("electors") - col("voted"), lit(0))
    return leaders.join(
        count_turnout(voters, votes, "constituency_id"), "constituency_id", "left"
    ).select(
        "constituency_id",
        col("candidate_id").alias("leader_id"),
        col("vote_count").alias("leader_votes"),
        "runner_up_id",
        "margin",
        outstanding_voters.alias("outstanding_voters"),
        (isnull("runner_up_id") | (col("margin") > outstanding_voters)).alias(
            "beyond_reach"
        ),
    )


def party_results(votes: DataFrame, lookup: DataFrame) -> DataFrame:
    """Aggregate seats contested, seats led and votes by party and state. National totals have a null state."""
    is_leader = (row_number().over(_ranking_window()) == 1) & (col("vote_count") > 0)
    party_cols = ["party_id", "party_name"]
    totals = (
        with_vote_count(lookup, votes)
        .withColumn("leads", is_leader)
        .groupingSets([["state", *party_cols], party_cols], "state", *party_cols)
        .agg(
            count_distinct("constituency_id").alias("seats_contested"),
            count_if("leads").alias("seats_led"),
            F.sum("vote_count").alias("vote_count"),
        )
    )
    total_votes = F.sum("vote_count").over(Window.partitionBy("state"))
    return totals.withColumn("vote_fraction", try_divide("vote_count", total_votes))


def _ranking_window() -> WindowSpec:
    return Window.partitionBy("constituency_id").orderBy(
        desc("vote_count"), "candidate_id"
    )


def certified_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the final result sheet, counting one vote per voter, cast in their own constituency."""
    result_sheet = build_result_sheet(
        *open_data(spark, data_dir).tables("votes", "voters", "candidates", "parties")
    )
    return save_table(result_sheet, new_work_folder(spark, "result_sheet"))


def victory_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each constituency's margin in the ledger and whether it can still be overturned."""
    return margins(*open_data(spark, data_dir).tables("votes", "candidates", "voters"))


def party_results_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each party's seats and vote share from the ledger, per state and nationally."""
    source = open_data(spark, data_dir)
    return party_results(source.table("votes"), read_lookup(source))
