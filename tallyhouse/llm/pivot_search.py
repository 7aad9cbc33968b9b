"""Exact maximum inner product search using a pivot distance table (Micó, Oncina and Vidal, 1994).

The table is sorted by each vector's nearest pivots and split into blocks, so each block holds nearby vectors.

1. Search each query's home block, the one it would be sorted into. Its k-th score there is its threshold (``floor``).
2. Prune the other blocks by their extents, and route the query only to those that might reach the threshold.
3. Within a block, score candidates in order of their upper bounds until the next bound is below the k-th score.

How much the bounds (``pivot_bounds``) prune depends on the data, but the result is always exact. A task holds one block
and a bounded number of queries, so the full sets of queries, candidates and extents never have to fit in memory.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm import pivot_bounds
from tallyhouse.llm.arrays import to_lists
from tallyhouse.llm.pivot_bounds import NO_MIN_SCORE, to_padded_matrix
from tallyhouse.llm.tables import left_join_lookup, bounded_sample
from tallyhouse.llm.tasks import ColumnBatch, map_batches, make_grouped_map_args
from tallyhouse.operators.groups import first_n_per_group
from tallyhouse.operators.ordering import with_row_number
from tallyhouse.session import materialize, shuffle_partitions

NUM_PIVOTS = 32
PIVOT_SAMPLE_SIZE = 2048

CANDIDATES_PER_BLOCK = 8192
QUERIES_PER_BLOCK = 1024
EXTENTS_PER_SHELF = 8192

_INDEXED_VECTOR_SCHEMA = (
    "id long, vector array<long>, square double, distances array<float>, cell long"
)
_SEARCH_RESULT_SCHEMA = "query_id long, vec_id long, score long"


def quantize(vector: str | Column, scale: float) -> Column:
    """Multiply each component by ``scale`` and round down. Null if the vector or a component is null or not finite."""
    doubles = transform(vector, lambda component: component.cast("double"))
    is_finite = forall(doubles, lambda component: F.abs(component) < math.inf)
    return when(
        is_finite, transform(doubles, lambda component: floor(component * scale))
    )


@dataclass(frozen=True)
class PivotTable:
    """A vector index. ``rows`` holds each ``id`` and ``vector`` with its ``block`` and ``distances`` to the ``pivots``.

    ``extents`` holds per-block statistics: the first ``cell``, the maximum squared norm (``square``), and the minimum
    (``nearest``) and maximum (``farthest``) distance to each pivot.
    """

    pivots: np.ndarray
    rows: DataFrame
    extents: DataFrame

    def search(
        self, queries: DataFrame, k: int, *, skip_own_id: bool = True
    ) -> DataFrame:
        """Return each query's top ``k`` inner products as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

        If there are fewer than ``k`` candidates, all are returned; ties go to the smaller id. ``queries`` needs
        ``vec_id`` and ``vector``, and is cleaned as in ``build_pivot_table``. Scores are clamped to the range of a long.
        """
        if k < 1:
            raise ValueError(f"k must be positive, not {k}")
        search_block = partial(pivot_bounds.search_block, k=k, skip_own_id=skip_own_id)
        indexed_queries = self._with_homes(
            materialize(_with_pivot_distances(_clean_vectors(queries), self.pivots))
        )
        home_probes = indexed_queries.withColumns(
            {"block": col("home"), "floor": lit(NO_MIN_SCORE)}
        )
        home_results = materialize(
            _apply_to_query_cogroups(
                home_probes, self.rows, "block", search_block, _SEARCH_RESULT_SCHEMA
            )
        )
        other_results = _apply_to_query_cogroups(
            self._further_visits(indexed_queries, home_results, k),
            self.rows,
            "block",
            search_block,
            _SEARCH_RESULT_SCHEMA,
        )
        ranked = first_n_per_group(
            home_results.union(other_results),
            ["query_id"],
            k,
            "rank",
            desc("score"),
            "vec_id",
        )
        return ranked.select("query_id", "rank", "vec_id", "score")

    def _with_homes(self, queries: DataFrame) -> DataFrame:
        home_candidates = self._meet_extents(
            queries.select("id", "cell"), pivot_bounds.home_blocks, "id long, home long"
        )
        return materialize(
            queries.join(
                home_candidates.groupBy("id").agg(F.max("home").alias("home")), "id"
            )
        )

    def _further_visits(
        self, queries: DataFrame, home_results: DataFrame, k: int
    ) -> DataFrame:
        """Return one row per query and ``block`` that is not pruned by the query's score threshold (``floor``)."""
        kth_score = when(count("*") == k, F.min("score"))
        thresholds = home_results.groupBy(col("query_id").alias("id")).agg(
            kth_score.alias("floor")
        )
        with_thresholds = queries.join(thresholds, "id", "left").withColumn(
            "floor", coalesce("floor", lit(NO_MIN_SCORE))
        )
        routes = self._meet_extents(
            with_thresholds,
            pivot_bounds.open_blocks,
            f"{_INDEXED_VECTOR_SCHEMA}, floor long, blocks array<long>",
        )
        return materialize(routes).withColumn("block", explode("blocks")).drop("blocks")

    def _meet_extents(
        self, queries: DataFrame, func: Callable[..., ColumnBatch], schema: str
    ) -> DataFrame:
        """Apply ``func`` to all queries against all extents, one bucket (``shelf``) of extents at a time."""
        probes = queries.withColumn(
            "shelf", explode(sequence(lit(0), lit(self._shelves - 1)))
        )
        return _apply_to_query_cogroups(
            probes,
            self.extents.withColumn("shelf", col("block") % self._shelves),
            "shelf",
            func,
            schema,
        )

    @cached_property
    def _shelves(self) -> int:
        return max(math.ceil(self.extents.count() / EXTENTS_PER_SHELF), 1)


def build_pivot_table(
    vectors: DataFrame, pivots: int = NUM_PIVOTS, sample: int = PIVOT_SAMPLE_SIZE
) -> PivotTable:
    """Build an index over ``vectors``, which has an integer ``vec_id`` and an integer array ``vector``.

    Pivots are chosen by farthest-point sampling from at most ``sample`` rows. Rows with a null id, vector or component
    are dropped, and the rest are deduplicated by id, keeping the smallest vector. Short vectors are treated as
    zero-padded. Other columns are ignored.
    """
    valid_vectors = materialize(_clean_vectors(vectors))
    sampled = to_padded_matrix(
        bounded_sample(valid_vectors, sample, "id").toArrow()["vector"]
    )
    pivot_vectors = pivot_bounds.sample_farthest_points(sampled.astype(float), pivots)
    numbered = with_row_number(
        _with_pivot_distances(valid_vectors, pivot_vectors), "place", "cell", "id"
    )
    rows = numbered.withColumn(
        "block", floor((col("place") - 1) / CANDIDATES_PER_BLOCK)
    ).drop("place")

    def aggregate_per_pivot(agg_func: Callable[[Column], Column]) -> Column:
        return array(
            *(agg_func(col("distances")[pivot]) for pivot in range(len(pivot_vectors)))
        ).cast("array<float>")

    extents = rows.groupBy("block").agg(
        F.min("cell"),
        F.max("square"),
        aggregate_per_pivot(F.min),
        aggregate_per_pivot(F.max),
    )
    return PivotTable(
        pivot_vectors,
        rows,
        materialize(extents.toDF("block", "cell", "square", "nearest", "farthest")),
    )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.select(
        col("vec_id").cast("long").alias("id"), col("vector").cast("array<long>")
    )
    non_null = rows.filter(
        col("id").isNotNull()
        & forall("vector", lambda component: component.isNotNull())
    )
    return non_null.groupBy("id").agg(F.min("vector").alias("vector"))


def _with_pivot_distances(rows: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add each vector's squared norm (``square``), its ``distances`` to the pivots and the resulting ``cell``."""

    def compute_distances(batches: Iterable[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in batches:
            vectors = to_padded_matrix(batch["vector"])
            distances = pivot_bounds.pivot_distances(vectors, pivots)
            yield {
                "id": batch["id"],
                "vector": batch["vector"],
                "square": np.square(vectors, dtype=float).sum(axis=1),
                "distances": to_lists(
                    distances.ravel(), np.full(len(batch), len(pivots))
                ),
                "cell": pivot_bounds.assign_cells(distances),
            }

    return map_batches(rows, compute_distances, _INDEXED_VECTOR_SCHEMA)


def _apply_to_query_cogroups(
    probes: DataFrame,
    hosts: DataFrame,
    key: str,
    func: Callable[..., ColumnBatch],
    schema: str,
) -> DataFrame:
    """Cogroup the queries in ``probes`` with bounded groups of ``hosts`` rows by ``key``, and apply ``func`` to each.

    Each group is replicated once per ``QUERIES_PER_BLOCK`` queries, so hot keys are salted across tasks and groups
    without queries are not shuffled at all.
    """
    spark = probes.sparkSession
    num_salts = col("parts")
    salt_counts = probes.groupBy(key).agg(
        ceil(count("*") / QUERIES_PER_BLOCK).alias("parts")
    )
    num_cogroups, num_keys = (
        salt_counts.agg(F.sum(num_salts), F.max(key) + 1).fillna(1).first()
    )
    # Cogroups are small but compute-heavy, so their partitions must not be coalesced based on size.
    num_tasks = min(num_cogroups, 16 * shuffle_partitions(spark))

    def process_cogroup(cogroup: pa.Table) -> ColumnBatch:
        queries = cogroup.filter(cogroup["is_query"])
        group = cogroup.filter(pc.is_null(cogroup["is_query"]))
        return (
            func(queries, group) if len(queries) and len(group) else defaultdict(list)
        )

    combined = probes.withColumn("is_query", lit(True)).unionByName(
        hosts, allowMissingColumns=True
    )
    query_salt = array(pmod(xxhash64("id"), num_salts))
    all_salts = sequence(lit(0), num_salts - 1)
    salted = left_join_lookup(combined, salt_counts, [key]).withColumn(
        "part", explode(when(col("is_query"), query_salt).otherwise(all_salts))
    )
    task_id = ((col("part") * num_keys + col(key)) % num_tasks).cast("int")
    partitioned = salted.withColumn("task", task_id).repartitionById(num_tasks, "task")
    return partitioned.groupBy("task", key, "part").applyInArrow(
        *make_grouped_map_args(spark, process_cogroup, schema)
    )
