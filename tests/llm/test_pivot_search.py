import math
from itertools import zip_longest

import numpy as np
import pytest

from tallyhouse.llm import pivot_search, tables
from tallyhouse.llm.pivot_bounds import search_top_k, pivot_distances, score_bounds
from tallyhouse.llm.pivot_search import PivotTable, build_pivot_table, quantize
from tallyhouse.session import overridden
from tests.llm.corpora import with_clashing_columns
from tests.support import LARGE_DATA_SETTINGS, to_multiset

SCHEMA = "vec_id long, vector array<long>"


def brute_force_knn(vectors: dict[int, list[int]], k: int) -> dict:
    neighbours = {}
    for query_id, query in vectors.items():
        scores = {
            vec_id: sum(
                a * b for a, b in zip_longest(query, vectors[vec_id], fillvalue=0)
            )
            for vec_id in vectors
        }
        ranked = sorted(
            (vec_id for vec_id in vectors if vec_id != query_id),
            key=lambda x: (-scores[x], x),
        )
        neighbours |= {
            (query_id, rank, vec_id, scores[vec_id]): 1
            for rank, vec_id in enumerate(ranked[:k], 1)
        }
    return neighbours


@pytest.mark.parametrize(("width", "most"), [(2, 3), (3, 400), (40, 30), (4, 10**9)])
def test_search_matches_brute_force(spark, monkeypatch, width, most):
    monkeypatch.setattr(pivot_search, "CANDIDATES_PER_BLOCK", 120)
    monkeypatch.setattr(pivot_search, "QUERIES_PER_BLOCK", 150)
    vectors = dict(
        enumerate(
            np.random.default_rng(width).integers(-most, most, (300, width)).tolist()
        )
    )
    df = spark.createDataFrame(list(vectors.items()), SCHEMA)
    assert to_multiset(
        build_pivot_table(df, pivots=6, sample=50).search(df, 5)
    ) == brute_force_knn(vectors, 5)


def test_upper_bounds_hold_and_allow_early_termination_on_clustered_data():
    rng = np.random.default_rng(0)
    centroids = rng.integers(-500, 500, (30, 32))
    vectors = (centroids.repeat(200, axis=0) + rng.integers(-9, 9, (6000, 32))).astype(
        float
    )
    distances = pivot_distances(vectors, vectors[::150])
    sq_norms = np.square(vectors).sum(axis=1)
    for query in range(0, 6000, 600):
        bounds = score_bounds(distances[query], sq_norms[query], distances.T, sq_norms)
        exact = vectors @ vectors[query]
        _, scores, num_scored = search_top_k(
            vectors[query], vectors, np.arange(6000), bounds, 10
        )
        assert (bounds >= exact).all()
        assert scores.tolist() == sorted(exact, reverse=True)[:10]
        assert num_scored <= 300


def test_search_prunes_most_blocks_on_clustered_data(spark, monkeypatch):
    monkeypatch.setattr(pivot_search, "CANDIDATES_PER_BLOCK", 20)
    monkeypatch.setattr(pivot_search, "EXTENTS_PER_SHELF", 12)
    original_further_visits = PivotTable._further_visits
    visits = []

    def record_visits(*args):
        visits.append(original_further_visits(*args))
        return visits[-1]

    monkeypatch.setattr(PivotTable, "_further_visits", record_visits)
    centroids = 500 * np.eye(10, dtype=int).repeat(60, axis=0)
    vectors = dict(
        enumerate(
            (
                centroids + np.random.default_rng(0).integers(-9, 9, centroids.shape)
            ).tolist()
        )
    )
    df = spark.createDataFrame(list(vectors.items()), SCHEMA)
    assert to_multiset(
        build_pivot_table(df, pivots=10).search(df, 5)
    ) == brute_force_knn(vectors, 5)
    # Of the 30 blocks, a query needs only the three in its cluster, and the first pass already scans one of those.
    assert visits[0].count() <= 2 * len(vectors)


def test_search_breaks_ties_for_duplicate_vectors_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(pivot_search, "CANDIDATES_PER_BLOCK", 12)
    monkeypatch.setattr(pivot_search, "QUERIES_PER_BLOCK", 25)
    monkeypatch.setattr(tables, "BROADCAST_BYTES", -1)
    # The last block has fewer than k rows, so it provides no lower bound on the top-k scores.
    random_vectors = np.random.default_rng(0).integers(-4, 4, (99, 3)).tolist()
    vectors = {
        vec_id: vector if vec_id % 3 else [3, -2, 3]
        for vec_id, vector in enumerate(random_vectors)
    }
    df = spark.createDataFrame(list(vectors.items()), SCHEMA)
    with overridden(spark, LARGE_DATA_SETTINGS):
        table = build_pivot_table(df, pivots=4)
        assert max(to_multiset(table.rows, "block").values()) == 12
        assert to_multiset(table.search(df, 5)) == brute_force_knn(vectors, 5)


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    rows = [
        ([0.5, -0.001, 0.0],),
        ([],),
        (None,),
        ([1.0, None],),
        ([math.nan],),
        ([-math.inf],),
    ]
    quantized_df = spark.createDataFrame(rows, "embedding array<float>").select(
        quantize("embedding", 64)
    )
    assert [row[0] for row in quantized_df.collect()] == [
        [32, -1, 0],
        [],
        None,
        None,
        None,
        None,
    ]


def test_handles_edge_case_vectors_duplicates_column_collisions_and_empty_input(spark):
    valid_vectors = {1: [1, 2], 2: [1, 2], 3: [], 4: [5], 5: [0, 0, 7]}
    rows = [
        *valid_vectors.items(),
        (1, [1, 2]),
        (4, [6]),
        (None, [9, 9]),
        (6, None),
        (7, [9, None]),
    ]
    df = with_clashing_columns(
        spark.createDataFrame(rows, SCHEMA), "id", "score", "distances"
    )
    table = build_pivot_table(df)
    assert to_multiset(table.search(df, 20)) == brute_force_knn(valid_vectors, 20)
    assert to_multiset(table.search(df.filter("vec_id = 5"), 1, skip_own_id=False)) == {
        (5, 1, 5, 49): 1
    }
    assert table.search(df.limit(0), 1).collect() == []
    assert build_pivot_table(df.limit(0)).search(df, 1).collect() == []
