"""Segment constituencies by voting pattern using k-means clustering on party vote shares."""

from itertools import count, islice

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count_distinct,
    lit,
    map_from_entries,
    sequence,
    sqrt,
    struct,
    transform,
    try_element_at,
    zip_with,
)

from tallyhouse.functions.draws import DEFAULT_SEED
from tallyhouse.operators.ordering import first_n, with_row_number
from tallyhouse.plans.counting.lookup import get_candidacies
from tallyhouse.plans.results.seats import with_vote_count
from tallyhouse.session import materialize
from tallyhouse.sources import open_data

# K-means converges to a local optimum, so keep the best of several initializations. Runs that produce an empty
# cluster do not count towards this number.
_NUM_INITIALIZATIONS = 2
_MAX_ATTEMPTS = 20
_PROFILES_PER_TASK = 100_000


def build_voting_profiles(votes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return ``vote_count`` and ``profile`` (an array of all party vote shares) for each constituency with votes."""
    counts = materialize(
        with_vote_count(get_candidacies(candidates), votes)
        .filter(col("vote_count") > 0)
        .groupBy("constituency_id", struct("party_id").alias("party"))
        .agg(F.sum("vote_count").alias("votes"))
    )
    party_indices = with_row_number(counts.select("party").distinct(), "axis", "party")
    constituencies = (
        counts.join(party_indices, "party")
        .groupBy("constituency_id")
        .agg(
            F.sum("votes").alias("vote_count"),
            map_from_entries(collect_list(struct("axis", "votes"))).alias("votes"),
        )
        .withColumn("axes", counts.agg(count_distinct("party")).scalar())
    )
    profile = transform(
        sequence(lit(1), "axes"),
        lambda party_index: coalesce(try_element_at("votes", party_index), lit(0))
        / col("vote_count"),
    )
    return constituencies.select(
        "constituency_id", "vote_count", profile.alias("profile")
    )


def segment_profiles(
    constituencies: DataFrame, segments: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each constituency's zero-based ``segment`` and its Euclidean ``distance`` to the segment centroid."""
    constituencies = materialize(constituencies)
    profiles = constituencies.groupBy("profile").agg(F.count("*").alias("weight"))
    assignments = constituencies.join(
        _assign_segments(profiles, segments, seed), "profile"
    )
    centroid = vector_to_array(Summarizer.mean(array_to_vector("profile")))
    squared_diffs = zip_with(
        "profile", "centre", lambda share, mean: (share - mean) ** 2
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    with_centroids = assignments.join(
        assignments.groupBy("segment").agg(centroid.alias("centre")), "segment"
    )
    return with_centroids.select(
        "constituency_id", "vote_count", "segment", distance.alias("distance")
    )


def _assign_segments(profiles: DataFrame, segments: int, seed: int) -> DataFrame:
    n_profiles = profiles.count()
    if n_profiles <= segments:
        return first_n(profiles, segments, "place", "profile").select(
            "profile", (col("place") - 1).alias("segment")
        )

    # K-means initialization depends on partitioning and row order, so derive both from the profiles for determinism.
    partitioned = profiles.repartition(
        1 + n_profiles // _PROFILES_PER_TASK, "profile"
    ).sortWithinPartitions("profile")
    points = materialize(partitioned.withColumn("features", array_to_vector("profile")))
    k_means = KMeans(
        k=segments, weightCol="weight", predictionCol="segment", maxIter=100, tol=0.0
    )
    models = (
        k_means.setSeed(run_seed).fit(points)
        for run_seed in islice(count(seed), _MAX_ATTEMPTS)
    )
    valid_models = list(
        islice(
            (model for model in models if all(model.summary.clusterSizes)),
            _NUM_INITIALIZATIONS,
        )
    )
    if not valid_models:
        raise RuntimeError(
            f"no start out of {_MAX_ATTEMPTS} gave {segments} segments that are not empty"
        )
    best_model = min(valid_models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(points).select("profile", "segment")


def constituency_segments(
    spark: SparkSession, data_dir: str, segments: int = 6, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Cluster constituencies into segments with similar voting patterns."""
    profiles = build_voting_profiles(
        *open_data(spark, data_dir).tables("votes", "candidates")
    )
    return segment_profiles(profiles, segments, seed)
