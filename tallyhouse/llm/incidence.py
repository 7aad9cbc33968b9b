"""Build the document-by-n-gram incidence matrix, pruned to the entries relevant to its product with its transpose.

Most columns have a single entry and contribute nothing to any overlap. To drop them, the matrix is partitioned into
column blocks, and only the entries of shared columns are shuffled back to their rows. For the shuffle, entries are
packed into cells, one per row chunk and column block.

Each word n-gram is represented by a 64-bit hash. For two documents of 20,000 words each, the probability that a hash
collision puts the count off by one is 1 in 10^10.
"""

import itertools
import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod
from xxhash import xxh3_128_digest

from tallyhouse.llm.arrays import (
    from_blobs,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    to_blobs,
    to_lists,
)
from tallyhouse.llm.tasks import (
    ColumnBatch,
    map_text_chunks,
    make_cogrouped_map_args,
    make_grouped_map_args,
)
from tallyhouse.llm.words import extend_hashes, ngram_hashes, split_words
from tallyhouse.session import shuffle_partitions

# Target number of matrix entries per task. Small matrices use smaller blocks, down to a minimum size.
ENTRIES_PER_BLOCK = 1_250_000
_SMALL_MATRIX_ENTRIES = 10_000

# Columns that occur this often in a sample are hot keys. Sampling only affects performance, never the result.
HOT_SAMPLE_FRACTION = 0.01
HOT_SAMPLE_COUNT = 20
MAX_HOT_COLUMNS = 2**20

# A column's document frequency (the ``heights`` field) is its number of entries. Hot columns are not counted exactly;
# this offset ranks them above all other columns.
_HOT_DOC_FREQUENCY = 2**31

_COLUMN_CELL_SCHEMA = "block int, rows binary, lengths binary, hashes binary"
_ROW_CELL_SCHEMA = "block int, column_block int, rows binary, lengths binary, columns binary, heights binary"
_ROW_SCHEMA = (
    "row long, size int, copies long, prefix int, anchor long, columns array<long>"
)


@dataclass(frozen=True)
class Shingler:
    """Extracts distinct ASCII-lowercased shingles of ``width`` words. A shorter non-blank text yields one shingle."""

    width: int

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct n-gram hashes of each text."""
        words = split_words(pc.ascii_lower(texts))
        hashes = words.hashes()
        word_offsets = lengths_to_offsets(words.counts)
        ngrams, _ = ngram_hashes(hashes, words.owners, self.width)
        ngram_offsets = lengths_to_offsets(np.maximum(words.counts - self.width + 1, 0))
        sets = [
            _deduplicate_hashes(ngrams[start:stop])
            for start, stop in itertools.pairwise(ngram_offsets.tolist())
        ]
        for text_idx in np.flatnonzero(
            (words.counts > 0) & (words.counts < self.width)
        ):
            sets[text_idx] = reduce(
                extend_hashes,
                hashes[word_offsets[text_idx] : word_offsets[text_idx + 1], None],
            )
        return sets

    def profile(self, texts: pa.Array) -> ColumnBatch:
        """Return the ``size`` and 128-bit ``fingerprint`` of each text's shingle set. Equal sets share a fingerprint."""
        sets = self.sets(texts)
        return {
            "size": [len(ngrams) for ngrams in sets],
            "fingerprint": [xxh3_128_digest(ngrams) for ngrams in sets],
        }


def build_candidate_rows(
    texts: DataFrame, sets: DataFrame, shingler: Shingler, threshold: Fraction
) -> DataFrame:
    """Return the matrix rows with enough shared columns to potentially reach ``threshold`` with another row.

    ``texts`` has a ``row`` id and a ``text``. ``sets`` has one representative ``row`` per distinct shingle set, with
    its ``size`` and number of ``copies``. The result adds:

    * ``columns``: the row's shared columns, in ascending order of document frequency;
    * ``prefix``: the prefix filter length; two rows that reach the threshold share a column in their prefixes;
    * ``anchor``: a MinHash value that near-duplicates are likely to share.
    """
    spark = texts.sparkSession
    entries = sets.agg(F.sum(col("size") * col("copies"))).first()[0] or 0
    blocks = _next_prime(
        1
        + max(
            entries // ENTRIES_PER_BLOCK,
            min(shuffle_partitions(spark), entries // _SMALL_MATRIX_ENTRIES),
        )
    )
    hot = spark.sparkContext.broadcast(_find_hot_columns(texts, shingler, entries))

    def partition_chunk(chunk: pa.Array, rows: pa.Array) -> ColumnBatch:
        return _partition_by_column(
            rows.to_numpy(), shingler.sets(chunk), hot.value, blocks
        )

    column_cells = map_text_chunks(
        texts, "text", partition_chunk, _COLUMN_CELL_SCHEMA, rows="row"
    )
    # Blocks are evenly sized, so round-robin assignment balances tasks better than hash partitioning on the block id.
    row_cells = (
        column_cells.repartitionById(
            min(blocks, 4 * shuffle_partitions(spark)), "block"
        )
        .groupBy("block")
        .applyInArrow(
            *make_grouped_map_args(
                spark,
                lambda cells: _partition_by_row(cells, hot.value, blocks),
                _ROW_CELL_SCHEMA,
            )
        )
    )
    row_metadata = sets.select(
        "row", "size", "copies", pmod("row", lit(blocks)).cast("int").alias("block")
    )
    return (
        row_cells.groupBy("block")
        .cogroup(row_metadata.groupBy("block"))
        .applyInArrow(
            *make_cogrouped_map_args(
                spark, partial(_assemble_rows, threshold=threshold), _ROW_SCHEMA
            )
        )
    )


def _deduplicate_hashes(hashes: np.ndarray) -> np.ndarray:
    hashes = np.sort(hashes)
    is_duplicate = hashes[1:] == hashes[:-1]
    return (
        np.delete(hashes, np.flatnonzero(is_duplicate))
        if is_duplicate.any()
        else hashes
    )


def _next_prime(least: int) -> int:
    """Round up to a prime (1 stays 1). A prime block count avoids skew when row ids have a constant stride."""
    return next(
        n
        for n in itertools.count(least)
        if all(n % divisor for divisor in range(2, math.isqrt(n) + 1))
    )


def _find_hot_columns(texts: DataFrame, shingler: Shingler, entries: int) -> pd.Series:
    """Return the sampled document frequency of each hot column, offset by ``_HOT_DOC_FREQUENCY`` and indexed by hash.

    Any other column is infrequent or holds less than a millionth of the ``entries``.
    """

    def count_ngrams(chunk: pa.Array) -> ColumnBatch:
        hashes, counts = np.unique(
            np.concatenate(shingler.sets(chunk)), return_counts=True
        )
        return {"hash": hashes.view(np.int64), "sightings": counts}

    sample = map_text_chunks(
        texts.sample(HOT_SAMPLE_FRACTION, seed=0),
        "text",
        count_ngrams,
        "hash long, sightings long",
    )
    min_count = max(HOT_SAMPLE_COUNT, entries * HOT_SAMPLE_FRACTION / MAX_HOT_COLUMNS)
    frequent = (
        sample.groupBy("hash")
        .agg(F.sum("sightings").alias("sightings"))
        .where(col("sightings") >= min_count)
    )
    hottest = (
        frequent.orderBy(desc("sightings"), "hash").limit(MAX_HOT_COLUMNS).toArrow()
    )
    doc_freqs = _HOT_DOC_FREQUENCY + np.minimum(
        hottest["sightings"].to_numpy(), _HOT_DOC_FREQUENCY - 1
    )
    return pd.Series(doc_freqs, hottest["hash"].to_numpy().view(np.uint64))


def _partition_by_column(
    rows: np.ndarray, sets: list[np.ndarray], hot: pd.Series, blocks: int
) -> ColumnBatch:
    """Partition the entries of ``rows`` into column blocks, salting hot columns to spread them across all blocks."""
    rows = np.repeat(rows, [len(ngrams) for ngrams in sets])
    hashes = np.concatenate(sets)
    salt = np.where(hot.index.get_indexer(hashes) >= 0, rows, 0).view(np.uint64)
    return _pack_cells((hashes + salt) % np.uint64(blocks), rows, hashes=hashes)


def _partition_by_row(cells: pa.Table, hot: pd.Series, blocks: int) -> ColumnBatch:
    """Assign ids to the shared columns of one column block and partition their entries into row blocks."""
    rows = _unpack_row_ids(cells)
    columns, hashes = pd.factorize(from_blobs(cells["hashes"], np.uint64))
    doc_freqs = np.bincount(columns).astype(np.uint32)
    # Assign ids in hash order rather than arrival order, so they are deterministic across task retries.
    shared = np.flatnonzero(doc_freqs > 1)
    column_ids = np.zeros(len(hashes), np.uint32)
    column_ids[shared[np.argsort(hashes[shared])]] = np.arange(len(shared))
    # A hot column appears in every block, so use its index in ``hot`` as a global id.
    hot_idx = hot.index.get_indexer(hashes)
    column_ids[hot_idx >= 0], doc_freqs[hot_idx >= 0] = (
        hot_idx[hot_idx >= 0],
        hot.to_numpy()[hot_idx[hot_idx >= 0]],
    )
    is_shared = doc_freqs[columns] > 1
    rows = rows[is_shared]
    columns = columns[is_shared]
    row_cells = _pack_cells(
        rows % blocks, rows, columns=column_ids[columns], heights=doc_freqs[columns]
    )
    return {
        **row_cells,
        "column_block": np.full(len(row_cells["block"]), cells["block"][0].as_py()),
    }


def _pack_cells(
    blocks: np.ndarray, rows: np.ndarray, **values: np.ndarray
) -> ColumnBatch:
    """Pack entries into one cell per block, holding their ``values`` and run-length encoded row ids."""
    order = np.argsort(
        blocks.astype(np.min_scalar_type(blocks.max(initial=0))), kind="stable"
    )
    blocks, rows = blocks[order], rows[order]
    cell_starts, entries_per_cell = find_runs(blocks)
    run_starts, run_lengths = find_runs(blocks, rows)
    _, runs_per_cell = find_runs(blocks[run_starts])
    return {
        "block": blocks[cell_starts].astype(np.int32),
        "rows": to_blobs(rows[run_starts], runs_per_cell),
        "lengths": to_blobs(run_lengths.astype(np.int32), runs_per_cell),
        **{
            name: to_blobs(array[order], entries_per_cell)
            for name, array in values.items()
        },
    }


def _unpack_row_ids(cells: pa.Table) -> np.ndarray:
    return np.repeat(
        from_blobs(cells["rows"], np.int64), from_blobs(cells["lengths"], np.int32)
    )


def _assemble_rows(cells: pa.Table, sets: pa.Table, threshold: Fraction) -> ColumnBatch:
    """Assemble one block's rows from their entries, dropping rows with too few entries to reach ``threshold``."""
    sizes = sets["size"].to_numpy().astype(np.int64)
    copies = sets["copies"].to_numpy()
    row_idx = pd.Index(sets["row"].to_numpy()).get_indexer(_unpack_row_ids(cells))
    doc_freqs = from_blobs(cells["heights"], np.uint32)
    column_blocks = np.repeat(
        cells["column_block"].to_numpy(),
        pc.binary_length(cells["heights"]).to_numpy() // 4,
    )
    id_namespaces = np.where(doc_freqs >= _HOT_DOC_FREQUENCY, 0, column_blocks + 1)
    columns = (
        from_blobs(cells["columns"], np.uint32).astype(np.int64) << 32 | id_namespaces
    )

    # Also drop columns that a set shares only with its own duplicates.
    entry_idx = np.flatnonzero(row_idx >= 0)
    entry_idx = entry_idx[
        doc_freqs[entry_idx]
        > np.minimum(copies, _HOT_DOC_FREQUENCY - 1)[row_idx[entry_idx]]
    ]
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    entry_idx = entry_idx[
        (np.bincount(row_idx[entry_idx], minlength=len(sizes)) >= min_overlap)[
            row_idx[entry_idx]
        ]
    ]
    entry_idx = entry_idx[
        np.lexsort((columns[entry_idx], doc_freqs[entry_idx], row_idx[entry_idx]))
    ]
    # Deduplicate entries, since a repeated input row emits each of them more than once.
    entry_idx = entry_idx[find_runs(row_idx[entry_idx], columns[entry_idx])[0]]
    row_idx = row_idx[entry_idx]
    columns = columns[entry_idx]

    starts, lengths = find_runs(row_idx)
    is_candidate = lengths >= min_overlap[row_idx[starts]]
    starts = starts[is_candidate]
    lengths = lengths[is_candidate]
    candidates = row_idx[starts]
    prefix_lengths = lengths - min_overlap[candidates] + 1
    # Edits introduce rare n-grams, so compute the anchor from the more frequent columns.
    suffix_hashes = pd.util.hash_array(
        columns[concat_ranges(starts + prefix_lengths - 1, min_overlap[candidates])]
    )
    return {
        "row": sets["row"].to_numpy()[candidates],
        "size": sizes[candidates],
        "copies": copies[candidates],
        "prefix": prefix_lengths,
        "anchor": np.minimum.reduceat(
            suffix_hashes, lengths_to_offsets(min_overlap[candidates])[:-1]
        ).view(np.int64),
        "columns": to_lists(columns[concat_ranges(starts, lengths)], lengths),
    }
