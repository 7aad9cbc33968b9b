"""Pivot-based bounds on inner products, and the per-task logic of the exact search.

By the triangle inequality, the distance between two vectors is at least the difference of their distances to any pivot.
The largest such difference is a lower bound on their distance d, which gives an upper bound on their inner product,
(|q|^2 + |x|^2 - d^2) / 2. The same holds for a block of candidates, given the range of its distances to each pivot.

A query's ``floor`` is a score that k candidates are known to reach. Candidates whose bound is below it are pruned.
"""

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import from_lists, to_lists
from tallyhouse.llm.tasks import ColumnBatch

_INT64_INFO = np.iinfo(np.int64)
NO_MIN_SCORE = _INT64_INFO.min

# Distances are stored as float32. Bounds are widened by this relative tolerance, which far exceeds any rounding error.
_BOUND_TOLERANCE = 1e-5


def to_padded_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a list array to a zero-padded matrix with one row per list."""
    values, lengths = from_lists(lists)
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def sample_farthest_points(sample: np.ndarray, max_points: int) -> np.ndarray:
    """Greedily select up to ``max_points`` vectors, each the farthest from those already selected."""
    selected_indices = []
    min_distances = np.full(len(sample), np.inf)
    while len(selected_indices) < max_points and min_distances.max(initial=0) > 0:
        selected_indices.append(min_distances.argmax())
        min_distances = np.minimum(
            min_distances, np.linalg.norm(sample - sample[selected_indices[-1]], axis=1)
        )
    return sample[selected_indices]


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance matrix with one row per vector and one column per pivot."""
    width = max(vectors.shape[1], pivots.shape[1])
    vectors, distances = _pad_columns(vectors, width).astype(float), np.empty(
        (len(vectors), len(pivots)), np.float32
    )
    for index, pivot in enumerate(_pad_columns(pivots, width)):
        distances[:, index] = np.linalg.norm(vectors - pivot, axis=1)
    return distances


def assign_cells(distances: np.ndarray) -> np.ndarray:
    """Encode each vector's nearest pivots, in order, as the digits of a cell id. Nearby vectors tend to get close ids."""
    base = max(distances.shape[1], 2)
    digits = np.argsort(distances, axis=1, kind="stable")[:, : 62 // base.bit_length()]
    return digits @ base ** np.arange(digits.shape[1])[::-1]


def score_bounds(
    query_distances: np.ndarray,
    query_squared_norm: float,
    distances: np.ndarray,
    squared_norms: np.ndarray,
) -> np.ndarray:
    """Return an upper bound on a query's inner product with each candidate. ``distances`` has one row per pivot."""
    diffs = distances - query_distances[:, None]
    min_distances = np.abs(diffs, out=diffs).max(axis=0, initial=0).astype(float)
    min_distances = np.maximum(
        min_distances
        - _BOUND_TOLERANCE * (min_distances + query_distances.max(initial=0)),
        0,
    )
    return np.maximum(
        (
            (query_squared_norm + squared_norms) * (1 + _BOUND_TOLERANCE)
            - min_distances**2
        )
        / 2,
        NO_MIN_SCORE,
    )


def search_top_k(
    query: np.ndarray,
    candidates: np.ndarray,
    ids: np.ndarray,
    bounds: np.ndarray,
    k: int,
    min_score: int = NO_MIN_SCORE,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the ids and scores of the top ``k`` candidates scoring at least ``min_score``, and the number scored.

    Candidates are scored in batches of increasing size, highest ``bounds`` first. A bound of negative infinity
    excludes its candidate.
    """
    best_ids = np.empty(0, np.int64)
    best_scores = np.empty(0, np.int64)
    pending = np.flatnonzero(bounds >= min_score)
    batch_size = 4 * k
    num_scored = 0
    while len(pending):
        if len(pending) > batch_size:
            pending = pending[np.argpartition(-bounds[pending], batch_size)]
        batch = pending[:batch_size]
        pending = pending[batch_size:]
        products = candidates.take(batch, axis=0) @ query
        if products.dtype == object:
            products = products.clip(_INT64_INFO.min + 1, _INT64_INFO.max)
        merged_ids = np.append(best_ids, ids[batch])
        scores = np.append(best_scores, products.astype(np.int64))
        merged_ids = merged_ids[scores >= min_score]
        scores = scores[scores >= min_score]
        order = np.lexsort((merged_ids, -scores))[:k]
        best_ids = merged_ids[order]
        best_scores = scores[order]
        if len(best_ids) == k:
            min_score = best_scores[-1]
            pending = pending[bounds[pending] >= min_score]
        batch_size = 4 * batch_size
        num_scored = num_scored + len(batch)
    return best_ids, best_scores, num_scored


def home_blocks(queries: pa.Table, extents: pa.Table) -> ColumnBatch:
    """Return each query's home block: the last in ``extents`` that starts at or before its cell, defaulting to 0."""
    extents = extents.sort_by("block")
    insertion_points = np.searchsorted(
        extents["cell"].to_numpy(), queries["cell"].to_numpy(), side="right"
    )
    return {
        "id": queries["id"].to_numpy(),
        "home": np.append(0, extents["block"].to_numpy())[insertion_points],
    }


def open_blocks(queries: pa.Table, extents: pa.Table) -> ColumnBatch:
    """Add to each query the ``blocks`` whose upper bound reaches its ``floor``, excluding its home block."""
    blocks = extents["block"].to_numpy()
    squared_norms = extents["square"].to_numpy()
    min_distances = to_padded_matrix(extents["nearest"]).T
    max_distances = to_padded_matrix(extents["farthest"]).T
    candidate_blocks = []
    for query_distances, query in zip(
        to_padded_matrix(queries["distances"]),
        queries.select(["square", "home", "floor"]).to_pylist(),
    ):
        bounds = score_bounds(
            query_distances,
            query["square"],
            query_distances[:, None].clip(min_distances, max_distances),
            squared_norms,
        )
        candidate_blocks.append(
            blocks[(bounds >= query["floor"]) & (blocks != query["home"])]
        )
    query_columns = {
        name: queries[name].combine_chunks() for name in queries.column_names
    }
    return {
        **query_columns,
        "blocks": to_lists(
            np.concatenate(candidate_blocks),
            [len(block_ids) for block_ids in candidate_blocks],
        ),
    }


def search_block(
    queries: pa.Table, block: pa.Table, k: int, skip_own_id: bool
) -> ColumnBatch:
    """Return each query's top ``k`` candidates in the block that score at least its ``floor``."""
    vectors = to_padded_matrix(
        pa.chunked_array(queries["vector"].chunks + block["vector"].chunks)
    )
    ids = block["id"].to_numpy()
    squared_norms = block["square"].to_numpy()
    # No partial sum of an inner product exceeds the largest squared norm, so the narrowest dtype holding it is exact.
    max_squared_norm = max(squared_norms.max(), queries["square"].to_numpy().max())
    vectors = vectors.astype(
        np.float32
        if max_squared_norm < 2**24
        else float if max_squared_norm < 2**52 else object
    )
    candidates = vectors[len(queries) :]
    distances = np.ascontiguousarray(to_padded_matrix(block["distances"]).T)

    results = []
    query_rows = queries.select(["id", "square", "floor"]).to_pylist()
    for query, query_distances, vector in zip(
        query_rows, to_padded_matrix(queries["distances"]), vectors
    ):
        bounds = score_bounds(
            query_distances, query["square"], distances, squared_norms
        )
        if skip_own_id:
            bounds[ids == query["id"]] = -np.inf
        best_ids, scores, _ = search_top_k(
            vector, candidates, ids, bounds, k, query["floor"]
        )
        results.append([np.full(len(scores), query["id"]), best_ids, scores])
    return dict(zip(("query_id", "vec_id", "score"), np.concatenate(results, axis=1)))


def _pad_columns(matrix: np.ndarray, width: int) -> np.ndarray:
    return np.pad(matrix, ((0, 0), (0, width - matrix.shape[1])))
