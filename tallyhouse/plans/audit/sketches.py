"""Low-cost health metrics for the ballot topic. Tasks build fixed-size sketches to avoid shuffling voter ids."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    unix_seconds,
    xxhash64,
)

from tallyhouse.operators.messages import decode_ballots
from tallyhouse.session import shuffle_partitions
from tallyhouse.sources import open_data

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14

# The rank error of an approximate quantile is at most the group's row count divided by this value.
_QUANTILE_ACCURACY = 2000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# An id is a heavy hitter if it appears on at least this fraction of the ballots.
HEAVY_HITTER_FRACTION = 0.00075

# A frequent-items sketch with c counters has an error below 3/c of the row count: here, a fifth of the threshold.
_COUNTERS_PER_REPORTED_ID = 15


def estimate_distinct_voters(messages: DataFrame) -> DataFrame:
    """Count ballots and estimate distinct voters, per constituency and overall (``scope`` is ``all``)."""
    ballots = decode_ballots(messages, "id", "constituency_id").dropna(subset="id")
    # Hash the ids because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("id"), _REGISTER_BITS)
    subtotals = ballots.groupBy("constituency_id").agg(
        count("*").alias("ballot_count"), sketch.alias("voters")
    )
    total = subtotals.agg(
        lit("all").alias("scope"),
        coalesce(F.sum("ballot_count"), lit(0)).alias("ballot_count"),
        hll_union_agg("voters").alias("voters"),
    )
    combined = subtotals.withColumn("scope", lit("constituency")).unionByName(
        total, allowMissingColumns=True
    )
    estimate = hll_sketch_estimate("voters").alias("approx_voters")
    return combined.select("scope", "constituency_id", "ballot_count", estimate)


def estimate_delay_quantiles(messages: DataFrame) -> DataFrame:
    """Return approximate quantiles and the maximum of the cast-to-arrival delay in seconds, per constituency."""
    ballots = decode_ballots(messages, "constituency_id", "voted_time").dropna(
        subset="voted_time"
    )
    delay = unix_seconds("msg_time") - col("voted_time")
    quantiles = percentile_approx(delay, list(_QUANTILES.values()), _QUANTILE_ACCURACY)
    return ballots.groupBy("constituency_id").agg(
        count("*").alias("ballot_count"),
        *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        F.max(delay).alias("max_delay"),
    )


def find_heavy_hitter_ids(
    messages: DataFrame, fraction: float = HEAVY_HITTER_FRACTION
) -> DataFrame:
    """Return the ids estimated to appear on at least ``fraction`` of the ballots, to within ``fraction / 5``.

    At most about ``1 / fraction`` ids can qualify, so requesting twice as many from the sketch misses none. Sketches
    are merged in two stages so that no single task has to merge the sketches of all input partitions.
    """
    max_ids = math.ceil(1 / fraction)
    counters = lit(max_ids * _COUNTERS_PER_REPORTED_ID)
    ballots = decode_ballots(messages, "id").dropna(subset="id")
    partial_sketches = (
        ballots.withColumn(
            "part",
            spark_partition_id()
            % math.isqrt(shuffle_partitions(messages.sparkSession)),
        )
        .groupBy("part")
        .agg(
            count("*").alias("ballots"),
            call_function("approx_top_k_accumulate", "id", counters).alias("ids"),
        )
    )
    # Group by a constant so that an empty topic, which has no sketches to combine, produces no row.
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        F.sum("ballots").alias("ballots"),
        call_function("approx_top_k_combine", "ids", counters).alias("ids"),
    )
    estimates = call_function("approx_top_k_estimate", "ids", lit(2 * max_ids))
    frequent_ids = merged_sketch.select("ballots", inline(estimates))
    return frequent_ids.filter(col("count") >= fraction * col("ballots")).select(
        col("item").alias("voter_id"), col("count").alias("approx_ballots")
    )


def approx_distinct_voters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct voters in the ballot topic, to show how much duplicate messages inflate the count."""
    return estimate_distinct_voters(open_data(spark, data_dir).table("ballot_messages"))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail latency from casting a ballot to its arrival, per constituency."""
    return estimate_delay_quantiles(open_data(spark, data_dir).table("ballot_messages"))


def approx_frequent_voter_ids(
    spark: SparkSession, data_dir: str, fraction: float = HEAVY_HITTER_FRACTION
) -> DataFrame:
    """Return heavy-hitter voter ids in the ballot topic, such as placeholders and ids from stuck terminals."""
    return find_heavy_hitter_ids(
        open_data(spark, data_dir).table("ballot_messages"), fraction
    )
