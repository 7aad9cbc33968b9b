"""An exact Jaccard self-join on word n-grams, as a blocked product of the incidence matrix with its transpose.

1. Deduplicate identical shingle sets into one row each.
2. Drop single-entry columns, then rows left with fewer entries than the minimum overlap for their size
   (``incidence``). This removes documents that share only boilerplate.
3. Partition the remaining rows into blocks of bounded size, and pair the blocks into tiles (``tiles``).
4. Accumulate the overlaps in each tile and keep the pairs that reach the minimum overlap for their sizes
   (``tile_product``).

All bounds are exact, so there are no false negatives. No task holds more than two blocks, however large a duplicate
cluster is.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from tallyhouse.llm import tiles
from tallyhouse.llm.incidence import Shingler, build_candidate_rows
from tallyhouse.llm.tables import left_join_lookup, unique_column_name
from tallyhouse.llm.tasks import with_text_fields
from tallyhouse.llm.tile_product import (
    PAIRS_SCHEMA,
    SUMMARY_SCHEMA,
    tile_pairs,
    tile_summary,
)
from tallyhouse.operators.components import connected_components
from tallyhouse.session import materialize, overridden

DEFAULT_SHINGLE_WORDS = 5
DEFAULT_THRESHOLD = 0.75

# If a near-duplicate cluster could exceed this many rows, connect it first by comparing only neighbouring blocks.
CHAINED_FROM_ROWS = 10_000

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class JaccardJoinResult:
    """The result of ``jaccard_join``, available as connected components, match counts or matching pairs."""

    # One record per input row, with its key (``own``) and the matrix ``row`` that represents its shingle set.
    _members: DataFrame
    _rows: DataFrame
    _threshold: Fraction

    def classes(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its component) per input row."""
        return self._classed.select(
            "doc_id",
            col("size").cast("long").alias("n_shingles"),
            col("first.doc_id").alias("component_id"),
        )

    def link_counts(self) -> DataFrame:
        """Return ``doc_id`` and ``n_links`` (the number of other rows it matches directly) per input row."""
        totals = (
            self._tiling.multiply(tile_summary, SUMMARY_SCHEMA)
            .groupBy("row")
            .agg(F.sum("links").alias("links"))
        )
        n_links = col("copies") - 1 + coalesce("links", lit(0))
        return left_join_lookup(self._members, totals, ["row"]).select(
            "doc_id", n_links.alias("n_links")
        )

    def membership(self) -> DataFrame:
        """Return ``doc_id`` and ``representative_id`` (the smallest id with the same non-empty set) per input row."""
        return self._members.select(
            "doc_id", col("first.doc_id").alias("representative_id")
        )

    def pairs(self) -> DataFrame:
        """Return all matching pairs of representatives: ``left_id`` < ``right_id``, ``overlap`` and ``similarity``."""
        pairs = materialize(self._tiling.multiply(tile_pairs, PAIRS_SCHEMA))
        id_lookup = self._members.select("row", "first").distinct()
        joined = left_join_lookup(
            left_join_lookup(pairs, id_lookup.toDF("row", "one"), ["row"]),
            id_lookup.toDF("other", "two"),
            ["other"],
        )
        left = least("one", "two")["doc_id"]
        right = greatest("one", "two")["doc_id"]
        return joined.select(
            left.alias("left_id"), right.alias("right_id"), "overlap", "similarity"
        )

    @cached_property
    def _tiling(self) -> tiles.Tiling:
        return tiles.Tiling(
            self._rows.withColumn("group", lit(None).cast("long")), self._threshold
        )

    @cached_property
    def _classed(self) -> DataFrame:
        """The members, with ``first`` set to the smallest member of their connected component."""
        members = left_join_lookup(self._members, self._components(), ["row"])
        representatives = (
            members.filter(col("component").isNotNull())
            .groupBy("component")
            .agg(F.min("first").alias("least"))
        )
        return left_join_lookup(members, representatives, ["component"]).withColumn(
            "first", coalesce("least", "first")
        )

    def _components(self) -> DataFrame:
        """Return the connected ``component`` of each matched ``row``.

        A large near-duplicate cluster has a quadratic number of edges, but only a few are needed to connect it. A
        first pass finds those, and the second pass skips comparisons between the rows they already connect.
        """
        if self._tiling.most_rows_that_meet() <= CHAINED_FROM_ROWS:
            return _find_components(self._tiling.multiply(tile_summary, SUMMARY_SCHEMA))
        first_pass = materialize(
            _find_components(
                self._tiling.multiply_neighbours(tile_summary, SUMMARY_SCHEMA)
            )
        )
        large_components = (
            first_pass.groupBy("component")
            .count()
            .filter(col("count") >= tiles.BLOCK_ROWS)
        )
        groups = (
            left_join_lookup(first_pass, large_components, ["component"])
            .dropna()
            .select("row", col("component").alias("group"))
        )
        second_pass = tiles.Tiling(
            left_join_lookup(self._rows, groups, ["row"]), self._threshold
        ).multiply(tile_summary, SUMMARY_SCHEMA)
        return _find_components(second_pass.select("row", "root").union(first_pass))


def jaccard_join(
    docs: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    shingle_words: int = DEFAULT_SHINGLE_WORDS,
) -> JaccardJoinResult:
    """Match the rows of ``docs`` whose word n-gram sets have a Jaccard similarity of at least ``threshold``.

    Only ``doc_id`` and ``text`` are read. Text is ASCII-lowercased and split on ASCII whitespace. A text with fewer
    than ``shingle_words`` words has one n-gram; a null or blank text has none and never matches. Rows are treated
    individually, so duplicate rows match each other. Rows with a null id match normally and sort last. The threshold
    is converted to a fraction, so a pair exactly at the threshold matches.
    """
    return _run_jaccard_join(
        docs,
        col("doc_id").cast("long") if _can_use_doc_id_as_key(docs) else _content_key(),
        threshold,
        shingle_words,
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    shingle_words: int = DEFAULT_SHINGLE_WORDS,
) -> DataFrame:
    """Keep one row with the smallest ``doc_id`` per ``jaccard_join`` component, preserving all columns.

    Null or blank texts each form their own component and are kept, but rows with identical id and text are always
    deduplicated.
    """
    key_col = unique_column_name(docs, "own")
    is_duplicate_col = unique_column_name(docs, "is_copy")
    has_key = _can_use_doc_id_as_key(docs)
    row_key = col("doc_id").cast("long") if has_key else _content_key()
    clustered = _run_jaccard_join(docs, row_key, threshold, shingle_words)._classed
    duplicates = (
        clustered.filter(col("own") != col("first.own"))
        .select("own", lit(True))
        .distinct()
        .toDF(key_col, is_duplicate_col)
    )
    deduplicated = left_join_lookup(
        docs.withColumn(key_col, row_key), duplicates, [key_col]
    ).filter(col(is_duplicate_col).isNull())
    return (deduplicated if has_key else deduplicated.dropDuplicates([key_col])).drop(
        key_col, is_duplicate_col
    )


def _can_use_doc_id_as_key(docs: DataFrame) -> bool:
    """Check whether ``doc_id`` is a unique, non-null integer. As a row key, it compresses much better than a hash."""
    if not isinstance(docs.select("doc_id").schema[0].dataType, IntegralType):
        return False
    return (
        docs.groupBy("doc_id")
        .count()
        .filter((col("count") > 1) | col("doc_id").isNull())
        .isEmpty()
    )


def _content_key() -> Column:
    return xxhash64("doc_id", col("doc_id").isNull(), "text")


def _run_jaccard_join(
    docs: DataFrame, row_key: Column, threshold: float, shingle_words: int
) -> JaccardJoinResult:
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and an n-gram needs a word"
        )
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    shingler = Shingler(shingle_words)
    texts = docs.select("doc_id", "text", row_key.alias("own"))
    profiles = with_text_fields(
        texts, "text", shingler.profile, "size int, fingerprint binary"
    )
    profiles = materialize(profiles.drop("text"))

    sort_key = struct(col("doc_id").isNull().alias("is_null"), "doc_id", "own")
    sets = profiles.filter(col("size") > 0).groupBy("fingerprint", "size")
    sets = materialize(
        sets.agg(F.min(sort_key).alias("first"), count("*").alias("copies"))
    )
    members = left_join_lookup(
        profiles, sets.filter(col("copies") > 1).drop("size"), ["fingerprint"]
    ).withColumns(
        {"first": coalesce("first", sort_key), "copies": coalesce("copies", lit(1))}
    )

    representative_key = col("first.own")
    texts = texts.withColumnRenamed("own", "row")
    sets = sets.withColumn("row", representative_key)
    # Partitioning the full matrix is by far the largest shuffle, so clean up its files once the result is materialized.
    with overridden(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        candidate_rows = materialize(
            build_candidate_rows(texts, sets, shingler, exact_threshold)
        )
    return JaccardJoinResult(
        members.withColumn("row", representative_key), candidate_rows, exact_threshold
    )


def _find_components(summaries: DataFrame) -> DataFrame:
    edges = (
        summaries.filter(col("row") != col("root"))
        .select(lit(0).cast("long"), "row", "root")
        .distinct()
    )
    return connected_components(edges.toDF("region", "node", "neighbour")).toDF(
        "row", "component"
    )
