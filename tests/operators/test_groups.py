from itertools import combinations, product

import pytest
from pyspark.sql.functions import col, lit, nullif

from tallyhouse.operators.groups import (
    first_n_per_group,
    first_per_group,
    deduplicate_within_batches,
    keep_max_per_group,
)
from tallyhouse.operators.periods import running_totals
from tallyhouse.session import overridden
from tests.support import to_multiset


def test_first_per_group_keeps_one_whole_row_per_key(spark):
    rows = [("a", 2, "x"), ("a", 1, None), (None, 5, "y"), (None, None, "z")]
    result_df = first_per_group(
        spark.createDataFrame(rows, "key string, turn int, note string"),
        ["key"],
        "turn",
    )
    assert to_multiset(result_df) == {("a", 1, None): 1, (None, None, "z"): 1}


def test_keep_max_per_group_retains_max_and_returns_only_input_rows(spark):
    boundary_values = [
        None,
        -(2**63),
        -(2**31),
        -1,
        0,
        2**31 - 1,
        2**31,
        2**32,
        2**63 - 1,
    ]
    groups = list(enumerate(combinations(product(boundary_values, boundary_values), 2)))
    rows = [(key, *pair) for key, pairs in groups for pair in pairs]
    actual = to_multiset(
        keep_max_per_group(
            spark.createDataFrame(rows, "key int, major long, minor long"),
            "major",
            "minor",
        )
    )
    assert (
        {(key, *max_pair) for key, (_, max_pair) in groups} <= set(actual) <= set(rows)
    )

    ascending_df = spark.range(900).select(
        (col("id") % 2).alias("key"), (col("id") % 7).alias("major"), "id"
    )
    assert to_multiset(keep_max_per_group(ascending_df, "major", "id")) == {
        (0, 6, 888): 1,
        (1, 6, 895): 1,
    }


@pytest.mark.parametrize("threshold", ["1000", "1"])
def test_first_n_per_group_above_and_below_group_limit_threshold(spark, threshold):
    df = spark.range(500).withColumn("is_small", col("id") < 2)
    with overridden(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": threshold}
    ):
        actual = to_multiset(
            first_n_per_group(df, ["is_small"], 3, "place", "id"), "id", "place"
        )
    assert sorted(actual.elements()) == [(0, 1), (1, 2), (2, 1), (3, 2), (4, 3)]


def test_deduplicate_within_batches_keeps_one_copy_per_partition(spark):
    df = spark.range(900, numPartitions=2).select(
        nullif(col("id") % 3, lit(0)).alias("key")
    )
    assert to_multiset(deduplicate_within_batches(df)) == {(None,): 2, (1,): 2, (2,): 2}


def test_running_totals_include_all_periods_for_every_key(spark):
    df = spark.createDataFrame(
        [("a", 1, 2), ("a", 1, 3), ("b", 7, 1)], "key string, period int, amount int"
    )
    totals = to_multiset(running_totals(df, "total", "key", "period", "amount"))
    assert sorted(totals.elements()) == [
        ("a", 1, 5, 5),
        ("a", 7, 0, 5),
        ("b", 1, 0, 0),
        ("b", 7, 1, 1),
    ]
