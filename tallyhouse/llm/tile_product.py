"""Compute one tile of a blocked matrix product: the pairwise overlaps between the rows of two blocks."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa

from tallyhouse.llm.arrays import (
    from_lists,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from tallyhouse.llm.tasks import ColumnBatch, chunk_by_size

PAIRS_SCHEMA = "row long, other long, overlap long, similarity double"
SUMMARY_SCHEMA = "row long, root long, links long"

# Dense multiplication is cheaper when the tile cells a column contributes to exceed both this fraction and this count.
_DENSITY_THRESHOLD = 1 / 256
_DENSE_CELLS = 16
_DENSE_COLUMN_BATCH_SIZE = 4096
_SPARSE_PRODUCT_BATCH_SIZE = 2**21


@dataclass(frozen=True)
class SparseBlock:
    """A sparse binary matrix with ``height`` rows, in coordinate (COO) format."""

    height: int
    rows: np.ndarray
    columns: np.ndarray

    def dense(self, column_ids: np.ndarray) -> np.ndarray:
        """Return the given columns as a dense matrix."""
        positions = pd.Index(column_ids).get_indexer(self.columns)
        matrix = np.zeros((self.height, len(column_ids)), np.float32)
        matrix[self.rows[positions >= 0], positions[positions >= 0]] = 1
        return matrix


def compute_overlaps(
    left: SparseBlock, right: SparseBlock, num_columns: int
) -> np.ndarray:
    """Multiply ``left`` by the transpose of ``right``, accumulating column by column."""
    overlaps = np.zeros((left.height, right.height), np.int64)
    right_counts = np.bincount(right.columns, minlength=num_columns)
    is_dense = np.bincount(left.columns, minlength=num_columns) * right_counts > max(
        overlaps.size * _DENSITY_THRESHOLD, _DENSE_CELLS
    )

    dense_columns = np.flatnonzero(is_dense)
    for start in range(0, len(dense_columns), _DENSE_COLUMN_BATCH_SIZE):
        column_ids = dense_columns[start : start + _DENSE_COLUMN_BATCH_SIZE]
        overlaps += (left.dense(column_ids) @ right.dense(column_ids).T).astype(
            np.int64
        )

    right_rows = right.rows[np.argsort(right.columns, kind="stable")]
    offsets = lengths_to_offsets(right_counts)[left.columns]
    match_counts = np.where(is_dense, 0, right_counts)[left.columns]
    for chunk in chunk_by_size(match_counts, _SPARSE_PRODUCT_BATCH_SIZE):
        flat_indices = (
            np.repeat(left.rows[chunk], match_counts[chunk]) * right.height
            + right_rows[concat_ranges(offsets[chunk], match_counts[chunk])]
        )
        overlaps += np.bincount(flat_indices, minlength=overlaps.size).reshape(
            overlaps.shape
        )
    return overlaps


def tile_pairs(tile: pa.Table, threshold: Fraction) -> ColumnBatch:
    """Return the row pairs in a tile whose Jaccard similarity is at least ``threshold``."""
    left, right, overlap, union = _find_similar_pairs(tile, threshold)
    row_ids = tile["row"].to_numpy()
    return {
        "row": row_ids[left],
        "other": row_ids[right],
        "overlap": overlap,
        "similarity": overlap / union,
    }


def tile_summary(tile: pa.Table, threshold: Fraction) -> ColumnBatch:
    """Return each linked row's number of linked documents and the smallest row id in its connected component.

    This preserves connectivity, while a tile of near-duplicates yields one row per duplicate instead of one per pair.
    """
    tile = tile.sort_by("row")
    left, right, _, _ = _find_similar_pairs(tile, threshold)
    row_ids = tile["row"].to_numpy()
    copy_counts = tile["copies"].to_numpy()
    link_counts = np.bincount(left, copy_counts[right], len(row_ids)) + np.bincount(
        right, copy_counts[left], len(row_ids)
    )
    roots = np.arange(len(row_ids))
    while (roots_differ := roots[left] != roots[right]).any():
        left = left[roots_differ]
        right = right[roots_differ]
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    is_linked = link_counts > 0
    return {
        "row": row_ids[is_linked],
        "root": row_ids[roots[is_linked]],
        "links": link_counts[is_linked].astype(np.int64),
    }


def _find_similar_pairs(tile: pa.Table, threshold: Fraction) -> tuple[np.ndarray, ...]:
    """Return the left and right indices in ``tile`` of each similar pair, with its intersection and union sizes.

    A diagonal tile has no rows marked ``is_right``, so its rows are compared with each other.
    """
    columns, lengths = from_lists(tile["columns"])
    columns, unique_columns = pd.factorize(columns)
    sizes = tile["size"].to_numpy().astype(np.int64)
    is_right = tile["is_right"].to_numpy()

    def build_block(row_indices: np.ndarray) -> SparseBlock:
        row_lengths = lengths[row_indices]
        return SparseBlock(
            len(row_indices),
            lengths_to_parent_indices(row_lengths),
            columns[
                concat_ranges(lengths_to_offsets(lengths)[row_indices], row_lengths)
            ],
        )

    left = np.flatnonzero(~is_right)
    right = np.flatnonzero(is_right) if is_right.any() else left
    overlap = compute_overlaps(
        build_block(left), build_block(right), len(unique_columns)
    )
    union = sizes[left, None] + sizes[right] - overlap
    meets_threshold = overlap * threshold.denominator >= union * threshold.numerator
    pair_indices = np.nonzero(
        meets_threshold if is_right.any() else np.triu(meets_threshold, 1)
    )
    return (
        left[pair_indices[0]],
        right[pair_indices[1]],
        overlap[pair_indices],
        union[pair_indices],
    )
