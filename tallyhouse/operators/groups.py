"""Per-group operators that avoid shuffling an entire group to a single task."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    min_by,
    pmod,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
    zeroifnull,
)

from tallyhouse.session import shuffle_partitions


def first_per_group(
    df: DataFrame, keys: Sequence[str], *order_by: str | Column
) -> DataFrame:
    """Return the first row of each group, sorted ascending by ``order_by`` with nulls first.

    Partial aggregation means that each task keeps only one row per group before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    first_row = min_by(struct(*value_cols), struct(*order_by))
    return (
        df.groupBy(*keys)
        .agg(first_row.alias("_first"))
        .select(*keys, "_first.*")
        .select(*df.columns)
    )


def keep_max_per_group(df: DataFrame, major_col: str, minor_col: str) -> DataFrame:
    """Deduplicate rows that differ only in two long columns, keeping the maximum ``(major_col, minor_col)``.

    Struct aggregates such as ``first_per_group`` require a sort. This pre-aggregation needs only a hash aggregate,
    because it packs the low 32 bits of both columns into one long. Rows that differ in the high 32 bits are all kept.
    """
    group_cols = [name for name in df.columns if name not in (major_col, minor_col)]
    low_mask, sign_bit = 2**32 - 1, -(2**63)
    high_bits = [
        shiftleft(shiftright(name, 32), 32).alias(name)
        for name in (major_col, minor_col)
    ]
    packed = shiftleft(zeroifnull(major_col), 32).bitwiseOR(
        zeroifnull(minor_col).bitwiseAND(low_mask)
    )
    # Flip the sign bit to compare the longs as unsigned.
    max_packed = F.max(packed.bitwiseXOR(sign_bit)).bitwiseXOR(sign_bit)
    unpacked = {
        major_col: col(major_col).bitwiseOR(shiftrightunsigned("_lowers", 32)),
        minor_col: col(minor_col).bitwiseOR(col("_lowers").bitwiseAND(low_mask)),
    }
    return (
        df.groupBy(*group_cols, *high_bits)
        .agg(max_packed.alias("_lowers"))
        .withColumns(unpacked)
        .select(*df.columns)
    )


def first_n_per_group(
    df: DataFrame, keys: Sequence[str], n: int, rank_col: str, *order_by: str | Column
) -> DataFrame:
    """Return the first ``n`` rows of each group by ``order_by``, numbered from 1 in ``rank_col``.

    Up to the window group limit threshold, Spark limits each task to ``n`` rows per group before the
    shuffle. For a larger ``n``, the same limit is first applied to salted subgroups.
    """

    def limit_per_group(source: DataFrame, *partition_by: str | Column) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_by).orderBy(*order_by)
        )
        return source.withColumn(rank_col, row_number).filter(col(rank_col) <= n)

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salt = pmod(xxhash64(*df.columns), shuffle_partitions(df.sparkSession))
        df = limit_per_group(df, *keys, salt)
    return limit_per_group(df, *keys)


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch, without a shuffle.

    On a stream, ``dropDuplicates`` sends all duplicates of a row to one task. Running this first reduces a heavily
    duplicated row to one copy per batch of a few thousand rows.
    """

    def deduplicate(batches):
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)
