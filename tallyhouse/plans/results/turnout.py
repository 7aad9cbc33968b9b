"""Turnout by constituency, age and gender, and party support by demographic group."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    get,
    grouping_id,
    lit,
    try_divide,
)

from tallyhouse.functions.numbers import age_decade
from tallyhouse.operators.skew import look_up
from tallyhouse.plans.counting.lookup import rename_constituency_columns
from tallyhouse.session import materialize
from tallyhouse.sources import open_data

# Labels for the grouping sets of the age and gender cube, indexed by grouping id.
_BREAKDOWNS = ["age_gender", "age", "gender", "all"]


def with_voted(voters: DataFrame, votes: DataFrame) -> DataFrame:
    """Add a ``voted`` flag that is true if the ledger has any vote for the voter's ``id``."""
    voted_ids = (
        votes.select(col("voter_id").alias("id"))
        .distinct()
        .withColumn("voted", lit(True))
    )
    return voters.join(voted_ids, "id", "left").fillna({"voted": False})


def count_turnout(
    voters: DataFrame, votes: DataFrame, *group_cols: str | Column
) -> DataFrame:
    """Count the registered voters (``electors``) and those who ``voted`` in each group."""
    flagged = with_voted(voters, votes)
    return flagged.groupBy(*group_cols).agg(
        count("*").alias("electors"), count_if("voted").alias("voted")
    )


def with_turnout(counts: DataFrame) -> DataFrame:
    """Add ``turnout`` as ``voted`` divided by ``electors``, or null if there are no electors."""
    return counts.withColumn("turnout", try_divide("voted", "electors"))


def constituency_turnout(
    constituencies: DataFrame, voters: DataFrame, votes: DataFrame
) -> DataFrame:
    """Return the turnout of each constituency and of its state. Turnout is null if there are no electors."""
    counts = count_turnout(voters, votes, "constituency_id")
    constituency_counts = (
        rename_constituency_columns(constituencies)
        .join(counts, "constituency_id", "left")
        .fillna(0)
    )
    state_window = Window.partitionBy("state")
    state_turnout = try_divide(
        F.sum("voted").over(state_window), F.sum("electors").over(state_window)
    )
    return with_turnout(constituency_counts).withColumn("state_turnout", state_turnout)


def demographic_turnout(voters: DataFrame, votes: DataFrame) -> DataFrame:
    """Compute turnout by age decade and gender, with subtotals for each and a grand total.

    The cube runs on pre-aggregated counts, because a cube over the voter roll would expand every voter to four rows.
    """
    counts = count_turnout(voters, votes, age_decade(), "gender")
    totals = counts.cube("age_decade", "gender").agg(
        get(lit(_BREAKDOWNS), grouping_id().cast("int")).alias("breakdown"),
        F.sum("electors").alias("electors"),
        F.sum("voted").alias("voted"),
    )
    return with_turnout(totals.select("breakdown", *counts.columns))


def votes_by_group_and_party(
    votes: DataFrame,
    voters: DataFrame,
    candidates: DataFrame,
    *group_cols: str | Column
) -> DataFrame:
    """Return ``vote_count`` per voter group and ``party_id``, excluding votes with an unknown voter or candidate.

    The ledger's primary key allows one row per voter and candidate, so no voter is a hot key in the join with the
    voter roll.
    """
    candidate_parties = candidates.select(col("id").alias("candidate_id"), "party_id")
    votes_with_party = look_up(
        votes, candidate_parties, ["candidate_id"], "inner", rereadable=True
    )
    enriched_votes = votes_with_party.join(
        voters.withColumnRenamed("id", "voter_id"), "voter_id"
    )
    return enriched_votes.groupBy(*group_cols, "party_id").agg(
        count("*").alias("vote_count")
    )


def party_support(
    votes: DataFrame, voters: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Compute each party's vote share per age and gender group, and its ``lift`` over the party's national share."""
    counts = materialize(
        votes_by_group_and_party(votes, voters, candidates, age_decade(), "gender")
    )
    vote_sum = F.sum("vote_count")
    group_share = col("vote_count") / vote_sum.over(
        Window.partitionBy("age_decade", "gender")
    )
    national_share = vote_sum.over(Window.partitionBy("party_id")) / col("all_votes")
    return counts.withColumn("all_votes", counts.agg(vote_sum).scalar()).select(
        *counts.columns,
        group_share.alias("group_fraction"),
        (group_share / national_share).alias("lift")
    )


def turnout_by_constituency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the turnout of each constituency and of its state, from the voter roll and the ledger."""
    return constituency_turnout(
        *open_data(spark, data_dir).tables("constituencies", "voters", "votes")
    )


def turnout_by_age_and_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return turnout by age and gender, with subtotals and a grand total."""
    return demographic_turnout(*open_data(spark, data_dir).tables("voters", "votes"))


def party_support_by_age_and_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return party vote shares per age and gender group, compared with the national shares."""
    return party_support(
        *open_data(spark, data_dir).tables("votes", "voters", "candidates")
    )
