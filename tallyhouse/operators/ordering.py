"""Row numbering and running aggregates that avoid a window over an entire table or hot key."""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from tallyhouse.session import materialize, shuffle_partitions

_BLOCKS_PER_PARTITION = 4


def first_n(df: DataFrame, n: int, rank_col: str, *order_by: str | Column) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, numbered from 1 in a leading ``rank_col``.

    Each task keeps only its local top ``n``, and the window processes at most ``n`` rows.
    """
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(row_number.alias(rank_col), "*")


def with_row_number(
    df: DataFrame, output_col: str, *order_by: str | Column
) -> DataFrame:
    """Prepend ``output_col`` with consecutive row numbers starting at 1. ``order_by`` must have no ties.

    Rows are range-partitioned and sorted, and each partition is offset by the row count of those before it. Range
    boundaries are sampled, so the sorted rows are materialized before counting. One count per shuffle partition is
    collected to the driver.
    """
    sorted_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted_df.groupBy("_range").agg(count("*"), F.min("_serial"))
    offsets, next_row_number = [], 1
    for partition_id, row_count, min_id in sorted(partition_stats.collect()):
        empty_partition_offsets = [0] * (partition_id - len(offsets))
        offsets += [*empty_partition_offsets, next_row_number - min_id]
        next_row_number += row_count
    row_number = col("_serial") + lit(offsets).cast("array<bigint>")[col("_range")]
    return sorted_df.select(row_number.alias(output_col), *df.columns)


def with_preceding_max(
    df: DataFrame, output_col: str, value_col: str, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Add ``output_col``: the maximum ``value_col`` over rows with the same ``keys`` and a smaller ``order_col``.

    ``order_col`` must be numeric, unique and non-null; ``keys`` may be empty. Rows are split at quantiles of
    ``order_col`` into blocks of roughly equal size. Each block starts with an extra carry row holding the
    maximum of the preceding blocks, so no window spans more than one block of input rows.
    """
    blocks = _with_block(materialize(df), order_col)
    frame = (Window.unboundedPreceding, -1)
    preceding_blocks = Window.partitionBy(*keys).orderBy("_block").rowsBetween(*frame)
    preceding_rows = (
        Window.partitionBy(*keys, "_block")
        .orderBy(asc_nulls_first(order_col))
        .rowsBetween(*frame)
    )
    carry_rows = (
        blocks.groupBy(*keys, "_block")
        .agg(F.max(value_col).alias(value_col))
        .withColumn(value_col, F.max(value_col).over(preceding_blocks))
    )
    return (
        blocks.unionByName(carry_rows, allowMissingColumns=True)
        .withColumn(output_col, F.max(value_col).over(preceding_rows))
        .filter(col(order_col).isNotNull())
        .drop("_block")
    )


def _with_block(df: DataFrame, order_col: str) -> DataFrame:
    num_blocks = _BLOCKS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    quantiles = df.approxQuantile(
        order_col, [i / num_blocks for i in range(1, num_blocks)], 0.25 / num_blocks
    )
    splits = [-math.inf, *sorted(set(quantiles) or {0.0}), math.inf]
    blocks = Bucketizer(
        splits=splits, inputCol=order_col, outputCol="_block"
    ).transform(df)
    return blocks.withColumn("_block", col("_block").cast("int"))
