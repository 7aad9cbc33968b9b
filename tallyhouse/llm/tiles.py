"""Partition the rows of an incidence matrix into blocks and find the candidate block pairs to multiply.

A tile is the product of two blocks. An off-diagonal tile includes only rows that share a prefix column with the other
block, at a position that allows enough overlap for their sizes. Nearly all such tiles are empty and are never built.
"""

from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    greatest,
    lag,
    lead,
    least,
    posexplode,
    size,
    sort_array,
    struct,
)

from tallyhouse.llm.tasks import (
    ColumnBatch,
    map_batches,
    make_grouped_map_args,
    chunk_by_size,
)
from tallyhouse.session import materialize

# A block ends at whichever limit it reaches first.
BLOCK_ROWS = 512
BLOCK_ENTRIES = 2**18

_EXTENT_COLUMNS = ("block", "least", "reach")


class Tiling:
    """The ``rows`` from ``incidence.build_candidate_rows``, sorted to colocate near-duplicates and split into blocks.

    Rows with the same ``group`` are known to be connected and need not be compared. A null group means ungrouped.
    """

    def __init__(self, rows: DataFrame, threshold: Fraction):
        self._threshold = threshold
        self._rows = materialize(_assign_blocks(rows))
        self._postings = materialize(
            _build_shared_prefix_postings(self._rows, threshold)
        )

    def most_rows_that_meet(self) -> int:
        """Return the maximum number of rows that share a prefix column spanning multiple blocks or groups."""
        return self._postings.agg(F.max("height")).first()[0] or 0

    def multiply(self, tile_func: Callable[..., ColumnBatch], schema: str) -> DataFrame:
        """Apply ``tile_func`` to every tile where two rows not already in the same group could meet the threshold."""
        # Pair the groups first to avoid self-joining the many postings of a large group.
        postings = self._postings.withColumn("group", struct("group"))
        groups = postings.select("column", "group").distinct()
        group_pairs = groups.join(
            groups.toDF("column", "other_group"), "column"
        ).filter(col("group.group").isNull() | (col("group") != col("other_group")))
        other_postings = postings.select(
            "column",
            col("group").alias("other_group"),
            struct(*_EXTENT_COLUMNS).alias("other"),
        )
        candidate_pairs = postings.join(group_pairs, ["column", "group"]).join(
            other_postings, ["column", "other_group"]
        )
        return self._product_of(candidate_pairs, tile_func, schema)

    def multiply_neighbours(
        self, tile_func: Callable[..., ColumnBatch], schema: str
    ) -> DataFrame:
        """Apply ``tile_func`` to diagonal tiles and to adjacent blocks in each column's postings. May miss pairs."""
        column_window = Window.partitionBy("column").orderBy("least", "block")
        neighbours = array(
            lag(struct(*_EXTENT_COLUMNS)).over(column_window),
            lead(struct(*_EXTENT_COLUMNS)).over(column_window),
        )
        candidate_pairs = self._postings.withColumn("other", neighbours).withColumn(
            "other", explode("other")
        )
        return self._product_of(candidate_pairs, tile_func, schema)

    def _product_of(
        self,
        candidate_pairs: DataFrame,
        tile_func: Callable[..., ColumnBatch],
        schema: str,
    ) -> DataFrame:
        other = col("other")
        sizes_compatible = (col("reach") >= other["least"]) & (
            other["reach"] >= col("least")
        )
        row_block_pairs = (
            candidate_pairs.filter((col("block") != other["block"]) & sizes_compatible)
            .groupBy("block", other["block"].alias("other"))
            .agg(array_distinct(flatten(collect_set("rows"))).alias("rows"))
            .select(explode("rows").alias("row"), "other")
        )
        tile_rows = self._rows.withColumn("other", col("block")).unionByName(
            self._rows.join(row_block_pairs, "row")
        )
        tile_cols = {
            "left": least("block", other),
            "right": greatest("block", other),
            "is_right": col("block") > other,
        }
        tiles = (
            tile_rows.withColumns(tile_cols)
            .select(*tile_cols, "row", "size", "copies", "columns")
            .groupBy("left", "right")
        )
        return tiles.applyInArrow(
            *make_grouped_map_args(
                tile_rows.sparkSession,
                partial(tile_func, threshold=self._threshold),
                schema,
            )
        )


def _assign_blocks(rows: DataFrame) -> DataFrame:
    """Add a ``block`` column that identifies each block by the id of its first row."""
    min_row_weight = BLOCK_ENTRIES // BLOCK_ROWS
    max_entries = BLOCK_ENTRIES

    def split_into_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in batches:
            for chunk in chunk_by_size(
                np.maximum(pc.list_value_length(batch["columns"]), min_row_weight),
                max_entries,
            ):
                block = {name: batch[name][chunk] for name in batch.schema.names}
                yield {**block, "block": pa.repeat(block["row"][0], len(block["row"]))}

    sort_keys = ("group", "anchor", "size", "row")
    sorted_rows = (
        rows.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("anchor")
    )
    return map_batches(
        sorted_rows, split_into_blocks, f"block long, {sorted_rows.schema.toDDL()}"
    )


def _build_shared_prefix_postings(rows: DataFrame, threshold: Fraction) -> DataFrame:
    """Build posting lists of ``rows`` per prefix column, block and group, for columns shared across blocks or groups.

    ``least`` is the smallest row size in the list. Rows of sizes a and b need an overlap of (a + b) t / (1 + t).
    If this is their first shared column, only it and later columns can contribute, so b is bounded by ``reach``.
    """
    remaining_columns = (col("shared") - col("place")).cast("long")
    max_match_size = remaining_columns * (
        threshold.numerator + threshold.denominator
    ) / threshold.numerator - col("size")
    prefixes = rows.withColumn("shared", size("columns")).select(
        "block",
        "group",
        "row",
        "size",
        "shared",
        posexplode(F.slice("columns", 1, "prefix")).alias("place", "column"),
    )
    postings = prefixes.groupBy("column", "block", "group").agg(
        sort_array(collect_list("row")).alias("rows"),
        F.min("size").alias("least"),
        F.max(max_match_size).alias("reach"),
    )
    rows_per_column = F.sum(size("rows")).over(Window.partitionBy("column"))
    return postings.withColumn("height", rows_per_column).filter(
        col("height") > size("rows")
    )
