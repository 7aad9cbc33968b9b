"""Forecast each candidate's final vote share from the morning's votes.

Morning returns are a small sample, and they are biased because older people vote earlier. Three correction
features are computed using only the morning's votes and the electoral roll:

- ``age_shift``: the change in share if the remaining electors voted as their age groups did in the morning;
- ``party_pull``: shrinkage towards the party's overall strength, stronger when there are fewer votes;
- ``even_pull``: the same shrinkage towards equal shares.

Ridge regression learns the weight of each correction from completed constituencies. Predictions are out-of-fold,
with folds assigned by constituency, so a constituency's later votes never leak into its own forecast.
"""

from datetime import UTC, datetime

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    greatest,
    lit,
    struct,
    try_divide,
)

from tallyhouse.functions.draws import DEFAULT_SEED, pick
from tallyhouse.functions.numbers import age_decade
from tallyhouse.plans.counting.lookup import (
    get_candidacies,
    join_candidate_constituency,
)
from tallyhouse.session import materialize, new_work_folder
from tallyhouse.sources import open_data
from tallyhouse.sources.stored_table import save_table

# The end of the morning on polling day, in epoch seconds.
MORNING_END = int(datetime(2026, 4, 14, 11, tzinfo=UTC).timestamp())

_CORRECTIONS = ("age_shift", "party_pull", "even_pull")
_NUM_FOLDS = 10
_RIDGE_PENALTY = 1e-3

# Pseudocount for additive smoothing, which shrinks count ratios towards 1.
_PRIOR_VOTES = 20


def forecast_shares(
    votes: DataFrame,
    candidates: DataFrame,
    voters: DataFrame,
    morning_end: int = MORNING_END,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute ``forecast_fraction`` for each candidate in a constituency with a vote before ``morning_end``."""
    features = _with_corrections(votes, candidates, voters, morning_end)
    features = materialize(
        features.withColumn(
            "fold", pick(_NUM_FOLDS, seed, "fold", "constituency_id").cast("int")
        )
    )
    corrected_share = col("early_fraction")
    for name, weights in zip(_CORRECTIONS, _fit_fold_weights(features).T):
        corrected_share += element_at(lit(weights.tolist()), col("fold")) * col(name)
    forecast = _constituency_share(greatest(corrected_share, lit(0.0))).alias(
        "forecast_fraction"
    )
    return features.select(
        "constituency_id", "candidate_id", "early_votes", "final_votes", forecast
    )


def evaluate_forecasts(forecasts: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the forecasts and of a baseline using unadjusted morning shares."""
    final_share = _constituency_share(col("final_votes"))
    errors = forecasts.select(
        F.abs(col("forecast_fraction") - final_share).alias("forecast_error"),
        F.abs(_constituency_share(col("early_votes")) - final_share).alias(
            "early_fraction_error"
        ),
    )
    return errors.agg(
        count("*").alias("candidates"),
        *(avg(name).alias(name) for name in errors.columns),
    )


def _constituency_total(value: Column) -> Column:
    return F.sum(value).over(Window.partitionBy("constituency_id"))


def _constituency_share(value: Column) -> Column:
    return try_divide(value, _constituency_total(value))


def _smoothed_ratio(observed: Column, expected: Column) -> Column:
    return (observed + _PRIOR_VOTES) / (expected + _PRIOR_VOTES)


def _with_corrections(
    votes: DataFrame, candidates: DataFrame, voters: DataFrame, morning_end: int
) -> DataFrame:
    """Return each candidate's vote counts, early share, early-to-final change and three correction features."""
    # Wrap party and age in structs to make them null-safe join keys.
    candidacies = get_candidacies(candidates).withColumn("party", struct("party_id"))
    voter_ages = voters.select(col("id").alias("voter_id"), age_decade())
    counts = materialize(
        join_candidate_constituency(votes, candidates)
        .join(voter_ages, "voter_id", "left")
        .groupBy("candidate_id", struct("age_decade").alias("age_group"))
        .agg(
            count_if(col("voting_time") < morning_end).alias("early_votes"),
            count("*").alias("final_votes"),
        )
        .join(candidacies, "candidate_id")
    )
    totals = counts.groupBy("candidate_id").agg(
        *(F.sum(name).alias(name) for name in ("early_votes", "final_votes"))
    )
    candidate_votes = (
        candidacies.join(totals, "candidate_id", "left")
        .fillna(0)
        .withColumns(
            {
                "returned": _constituency_total(col("early_votes")),
                "even_fraction": _constituency_share(lit(1)),
            }
        )
        .filter(col("returned") > 0)
    )
    uniform_votes = F.sum(col("returned") * col("even_fraction"))
    party_strengths = candidate_votes.groupBy("party").agg(
        _smoothed_ratio(F.sum("early_votes"), uniform_votes).alias("strength")
    )

    early_share = _constituency_share(col("early_votes"))
    shrinkage = _PRIOR_VOTES / (col("returned") + _PRIOR_VOTES)
    return (
        candidate_votes.join(party_strengths, "party")
        .join(_age_swings(counts, candidacies, voters), "candidate_id", "left")
        .fillna({"swing": 1.0})
        .select(
            "constituency_id",
            "candidate_id",
            "early_votes",
            "final_votes",
            early_share.alias("early_fraction"),
            (_constituency_share(col("final_votes")) - early_share).alias("change"),
            (
                _constituency_share(col("early_votes") * col("swing")) - early_share
            ).alias("age_shift"),
            (shrinkage * (_constituency_share(col("strength")) - early_share)).alias(
                "party_pull"
            ),
            (shrinkage * (col("even_fraction") - early_share)).alias("even_pull"),
        )
    )


def _age_swings(
    counts: DataFrame, candidacies: DataFrame, voters: DataFrame
) -> DataFrame:
    """Compute each candidate's ratio of age-weighted party support among remaining electors versus early voters."""
    early_votes = F.sum("early_votes")
    party_age_counts = (
        counts.groupBy("party", "age_group")
        .agg(early_votes.alias("early_votes"))
        .withColumn("all_early_votes", counts.agg(early_votes).scalar())
    )
    age_group_share = try_divide(
        early_votes.over(Window.partitionBy("age_group")), "all_early_votes"
    )
    expected_votes = early_votes.over(Window.partitionBy("party")) * age_group_share
    appeal = party_age_counts.filter(col("early_votes") > 0).select(
        "party",
        "age_group",
        _smoothed_ratio(col("early_votes"), expected_votes).alias("appeal"),
    )

    electors = voters.select(
        "constituency_id",
        struct(age_decade()).alias("age_group"),
        lit(1).alias("electors"),
    )
    age_distribution = (
        electors.unionByName(counts, allowMissingColumns=True)
        .fillna(0)
        .groupBy("constituency_id", "age_group")
        .agg(
            early_votes.alias("came"),
            greatest(F.sum("electors") - early_votes, lit(0)).alias("to_come"),
        )
    )

    def weighted_mean_appeal(weight_col: str) -> Column:
        return try_divide(
            F.sum(col(weight_col) * coalesce("appeal", lit(1.0))), F.sum(weight_col)
        )

    return (
        candidacies.join(age_distribution, "constituency_id")
        .join(appeal, ["party", "age_group"], "left")
        .groupBy("candidate_id")
        .agg(
            (weighted_mean_appeal("to_come") / weighted_mean_appeal("came")).alias(
                "swing"
            )
        )
    )


def _fit_fold_weights(features: DataFrame) -> np.ndarray:
    """Return one row of ridge weights per fold, each fitted on the other folds.

    The normal equations are aggregated in Spark, so only a small matrix per fold is collected to the driver.
    """
    n_features = len(_CORRECTIONS)
    products = [
        F.sum(col(row) * col(column))
        for row in _CORRECTIONS
        for column in (*_CORRECTIONS, "change")
    ]
    fold_equations = np.zeros((_NUM_FOLDS, n_features, n_features + 1))
    for fold, sums in features.groupBy("fold").agg(array(*products)).collect():
        fold_equations[fold - 1] = np.reshape(sums, (n_features, n_features + 1))
    train_equations = [
        np.delete(fold_equations, fold, axis=0).sum(axis=0)
        for fold in range(_NUM_FOLDS)
    ]
    return np.array(
        [
            np.linalg.solve(
                sums[:, :n_features] + _RIDGE_PENALTY * np.eye(n_features),
                sums[:, n_features],
            )
            for sums in train_equations
        ]
    )


def forecast_final_shares(
    spark: SparkSession,
    data_dir: str,
    morning_end: int = MORNING_END,
    seed: int = DEFAULT_SEED,
    output: str | None = None,
) -> DataFrame:
    """Forecast each candidate's final share from the morning's votes and write an evaluation report."""
    tables = open_data(spark, data_dir).tables("votes", "candidates", "voters")
    forecasts = forecast_shares(*tables, morning_end, seed)
    save_table(
        evaluate_forecasts(forecasts),
        f"{output or new_work_folder(spark, 'forecast')}/errors",
    )
    return forecasts
