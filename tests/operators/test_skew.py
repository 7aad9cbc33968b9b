import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, nullif, when

from tallyhouse.operators.skew import fits_broadcast, look_up, split_hot_keys
from tallyhouse.session import overridden
from tests.support import (
    LARGE_DATA_SETTINGS,
    to_multiset,
    max_partition_size,
    get_physical_plan,
)

ROWS = 30_000


@pytest.fixture
def rows(spark):
    """Return skewed rows: a third have key 0, a sixth have a null key, and the rest have unique keys."""
    row_id = col("id")
    key = when(row_id % 3 == 0, 0).when(row_id % 6 != 1, row_id)
    return spark.range(ROWS, numPartitions=8).select(
        key.alias("key"), row_id.alias("number")
    )


@pytest.fixture
def table(spark):
    """Return a lookup table of even keys, with a narrower join key type than ``rows``."""
    return spark.range(0, ROWS, 2).select(
        col("id").cast("int").alias("key"), (-col("id")).alias("value")
    )


def test_broadcasts_table_only_within_threshold(spark, rows, table):
    assert fits_broadcast(table)
    assert "hashpartitioning" not in get_physical_plan(look_up(rows, table, ["key"]))
    assert not fits_broadcast(spark.range(10**9))
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "1kb"}):
        assert not fits_broadcast(table)


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_large_lookup_matches_join_without_partition_skew(spark, rows, table, how):
    with overridden(spark, LARGE_DATA_SETTINGS):
        joined_df = look_up(rows, table, ["key"], how)
        assert to_multiset(joined_df) == to_multiset(rows.join(table, "key", how))
        assert max_partition_size(joined_df) < ROWS / 8


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_small_input_prefilters_large_table_before_shuffle(spark, how):
    large_df = spark.range(0, 4_000_000, 2).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    small_df = spark.range(50).select(nullif(col("id") % 20, lit(0)).alias("key"))
    joined_df = look_up(small_df, large_df, ["key"], how)
    assert "BroadcastHashJoin LeftSemi" in get_physical_plan(joined_df)
    assert to_multiset(joined_df) == to_multiset(small_df.join(large_df, "key", how))
    with overridden(spark, LARGE_DATA_SETTINGS):
        assert "LeftSemi" not in get_physical_plan(
            look_up(small_df, large_df, ["key"], how)
        )


def test_group_aggregates_match_window_without_partition_skew(spark, rows):
    aggregates = {"size": count("*"), "first": F.min("number")}
    with overridden(spark, LARGE_DATA_SETTINGS):
        actual_df = (
            split_hot_keys(rows, ["key"]).with_group_facts(**aggregates).reunite()
        )
        expected_df = rows.withColumns(
            {
                name: agg.over(Window.partitionBy("key"))
                for name, agg in aggregates.items()
            }
        )
        assert to_multiset(actual_df) == to_multiset(expected_df)
        assert max_partition_size(actual_df.filter("size > 0")) < ROWS / 8


def test_only_frequent_keys_are_hot(rows):
    assert {row.key for row in split_hot_keys(rows, ["key"]).hot.collect()} == {0, None}
    assert split_hot_keys(rows, ["number"]).hot.isEmpty()
    assert split_hot_keys(rows.limit(0), ["key"]).reunite().isEmpty()
