"""Estimate national party shares from a ledger sample, and reweight shares to correct for uneven turnout."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sqrt, struct, try_divide

from tallyhouse.functions.draws import DEFAULT_SEED, bernoulli_trial
from tallyhouse.functions.numbers import age_decade
from tallyhouse.operators.raking import rake
from tallyhouse.plans.counting.lookup import (
    rename_candidate_columns,
    rename_party_columns,
)
from tallyhouse.plans.results.seats import with_vote_count
from tallyhouse.plans.results.turnout import votes_by_group_and_party
from tallyhouse.schemas import VOTES
from tallyhouse.session import materialize
from tallyhouse.sources import open_data

# Critical z-value for a two-sided 95% confidence interval.
_Z_95 = 1.96


def quick_count(
    votes: DataFrame,
    candidates: DataFrame,
    parties: DataFrame,
    chance: float,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate each party's share and margin of error from a Bernoulli sample of votes with probability ``chance``."""
    sample = votes.filter(bernoulli_trial(chance, seed, "quick count", *VOTES.key))
    party_votes = (
        with_vote_count(rename_candidate_columns(candidates), sample)
        .groupBy("party_id")
        .agg(F.sum("vote_count").alias("sample_votes"))
    )
    counts = materialize(
        rename_party_columns(parties)
        .join(party_votes, "party_id", "left")
        .fillna({"sample_votes": 0})
    )
    fraction = try_divide("sample_votes", "sample_size")
    return counts.withColumn(
        "sample_size", counts.agg(F.sum("sample_votes")).scalar()
    ).select(
        "party_id",
        "party_name",
        "sample_size",
        "sample_votes",
        fraction.alias("estimated_fraction"),
        (_Z_95 * sqrt(try_divide(fraction * (1 - fraction), "sample_size"))).alias(
            "margin_95"
        ),
    )


def raked_shares(
    votes: DataFrame, voters: DataFrame, candidates: DataFrame, sweeps: int
) -> DataFrame:
    """Return each party's vote share before and after raking to the roll's constituency, gender and age totals."""
    # Wrap the attributes in a struct to get a null-safe join key.
    cell_key = struct("constituency_id", "gender", age_decade()).alias("cell")
    counts = materialize(votes_by_group_and_party(votes, voters, candidates, cell_key))
    cells = (
        voters.select(cell_key, lit(1).alias("population"))
        .unionByName(counts, allowMissingColumns=True)
        .groupBy("cell")
        .agg(
            F.sum("population").alias("population"),
            F.sum("vote_count").alias("cell_votes"),
        )
        .withColumn("weight", col("cell_votes"))
    )
    raked = rake(
        cells, ["cell.constituency_id", "cell.gender", "cell.age_decade"], sweeps
    )
    party_weight = col("weight") * col("vote_count") / col("cell_votes")
    sum_exprs = [F.sum(name).alias(name) for name in ("vote_count", "weight")]
    party_totals = materialize(
        counts.join(raked, "cell")
        .withColumn("weight", party_weight)
        .groupBy("party_id")
        .agg(*sum_exprs)
    )
    return party_totals.withColumn(
        "all", party_totals.agg(struct(*sum_exprs)).scalar()
    ).select(
        "party_id",
        "vote_count",
        (col("vote_count") / col("all.vote_count")).alias("raw_fraction"),
        (col("weight") / col("all.weight")).alias("weighted_fraction"),
    )


def quick_count_estimate(
    spark: SparkSession, data_dir: str, chance: float = 0.05, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Estimate each party's national share and margin of error from a reproducible random sample of the ledger."""
    return quick_count(
        *open_data(spark, data_dir).tables("votes", "candidates", "parties"),
        chance,
        seed
    )


def reweighted_party_share(
    spark: SparkSession, data_dir: str, sweeps: int = 10
) -> DataFrame:
    """Return party shares reweighted to uniform turnout across constituencies, genders and age groups."""
    return raked_shares(
        *open_data(spark, data_dir).tables("votes", "voters", "candidates"), sweeps
    )
