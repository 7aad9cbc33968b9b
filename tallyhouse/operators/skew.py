"""Joins and group aggregates on skewed keys, where one value (such as a placeholder id) may dominate the table.

Adaptive query execution (AQE) detects join skew only by compressed size, which hides large numbers of identical rows,
and it never splits a window partition. Hot keys are therefore detected up front, and their rows are not shuffled by key.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import broadcast, col, desc, struct, xxhash64

from tallyhouse.session import materialize, shuffle_partitions

SAMPLE_FRACTION = 0.01

# A key with fewer sampled rows than this is too small to overload a task, regardless of its share of the data.
_MIN_SAMPLE_COUNT = 10

# Prefilter a lookup table to the required keys if it has at least this many bytes per probe-side row.
_WIDE_ROW_BYTES = 1000
_KEY_HASH_BYTES = 8


def fits_broadcast(table: DataFrame) -> bool:
    """Whether Spark's estimate of the size of ``table`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return _estimated_bytes(table) <= _broadcast_threshold(table.sparkSession)


def look_up(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    rereadable: bool = False
) -> DataFrame:
    """Left, inner or anti join potentially skewed ``rows`` to a lookup ``table`` with one row per key.

    Spark broadcasts a small table automatically. For a larger one, only the rows for hot keys are broadcast. This
    takes several passes over ``rows``, so they are materialized unless ``rereadable`` marks them as cheap to rescan.
    """
    if fits_broadcast(table):
        return rows.join(table, list(keys), how)
    return (
        split_hot_keys(rows if rereadable else materialize(rows), keys)
        .look_up(table, how)
        .reunite()
    )


@dataclass(frozen=True)
class SplitRows:
    """Rows split by key frequency: ``hot`` has the few skewed keys; no ``ordinary`` key fills a shuffle partition."""

    keys: list[str]
    is_hot: Column
    ordinary: DataFrame
    hot: DataFrame
    estimated_rows: float

    def look_up(self, table: DataFrame, how: str = "left") -> "SplitRows":
        """Join to a lookup ``table`` with one row per key, broadcasting only its rows for the hot keys."""
        return replace(
            self,
            ordinary=self.ordinary.join(self._narrowed(table), self.keys, how),
            hot=self.hot.join(broadcast(table.filter(self.is_hot)), self.keys, how),
        )

    def with_group_facts(self, **aggregates: Column) -> "SplitRows":
        """Add the named per-key aggregates to each row, using null-safe key equality.

        Ordinary keys use a window, which reuses the shuffle of a preceding ``look_up``. Hot keys use map-side
        aggregation, and the result is joined back with a broadcast.
        """
        window = Window.partitionBy(*self.keys)
        key = struct(*self.keys)
        hot_aggs = self.hot.groupBy(key.alias("_key")).agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        )
        return replace(
            self,
            ordinary=self.ordinary.withColumns(
                {name: expr.over(window) for name, expr in aggregates.items()}
            ),
            hot=self.hot.join(broadcast(hot_aggs), key == col("_key")).drop("_key"),
        )

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "SplitRows":
        """Apply ``func`` to both DataFrames. It must leave the key columns unchanged."""
        return replace(self, ordinary=func(self.ordinary), hot=func(self.hot))

    def reunite(self) -> DataFrame:
        return self.ordinary.unionByName(self.hot)

    def _narrowed(self, table: DataFrame) -> DataFrame:
        """Prefilter a large table with a semi join to reduce its shuffle, if the probe key hashes can be broadcast."""
        can_broadcast_keys = (
            self.estimated_rows * _KEY_HASH_BYTES
            <= _broadcast_threshold(table.sparkSession)
        )
        is_large_table = (
            _estimated_bytes(table) >= self.estimated_rows * _WIDE_ROW_BYTES
        )
        if not (can_broadcast_keys and is_large_table) or fits_broadcast(table):
            return table
        key_hashes = self.ordinary.select(_key_hash(self.keys).alias("_wanted"))
        return table.join(
            broadcast(key_hashes), _key_hash(self.keys) == col("_wanted"), "left_semi"
        )


def split_hot_keys(rows: DataFrame, keys: Sequence[str]) -> SplitRows:
    """Split out the hot keys: those estimated from a sample to fill over half of an average shuffle partition.

    There are fewer hot keys than twice the number of shuffle partitions, which bounds the data collected to the
    driver and later broadcast. Sampling affects only the execution plan, never the result. ``rows`` are
    scanned several times, so materialize them first if they are expensive to compute.
    """
    max_hot_keys = 2 * shuffle_partitions(rows.sparkSession)
    key_hash = _key_hash(keys)
    sample_counts = (
        rows.sample(SAMPLE_FRACTION, seed=0)
        .select(key_hash.alias("marker"))
        .rollup("marker")
        .count()
    )
    frequent_keys = sample_counts.filter(col("count") >= _MIN_SAMPLE_COUNT).orderBy(
        desc("count")
    )
    # The rollup's grand total has a null key hash, and is absent if the whole sample is below the minimum count.
    counts = dict(frequent_keys.take(max_hot_keys + 1))
    sample_size = counts.pop(None, _MIN_SAMPLE_COUNT)
    is_hot = key_hash.isin(
        [key for key, count in counts.items() if count * max_hot_keys > sample_size]
    )
    return SplitRows(
        list(keys),
        is_hot,
        rows.filter(~is_hot),
        rows.filter(is_hot),
        sample_size / SAMPLE_FRACTION,
    )


def _key_hash(keys: Sequence[str]) -> Column:
    """Return a 64-bit hash of the key columns, cast to strings so that type widening does not change it."""
    return xxhash64(*(col(name).cast("string") for name in keys))


def _estimated_bytes(table: DataFrame) -> int:
    return table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
