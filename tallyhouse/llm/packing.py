"""Sequence packing by power-of-two decomposition (Pouransari et al., "Dataset decomposition", 2024).

Each document is split into pieces of the maximum length, and the remainder into one piece per set bit of its length.
Each piece becomes its own sequence, and pieces of equal length form a bucket from which batches are sampled.
As a result, sequences never cross document boundaries and need no padding. Token ids are never shuffled.
"""

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    to_blobs,
)
from tallyhouse.llm.tables import left_join_lookup, unique_column_name
from tallyhouse.llm.tasks import ColumnBatch, map_text_chunks
from tallyhouse.llm.tokenizing import text_encoder
from tallyhouse.session import materialize

MAX_LENGTH = 4096


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    max_length: int = MAX_LENGTH,
) -> DataFrame:
    """Split documents with ``split_into_pieces`` and assign sequence ids with ``bucket_pieces``."""
    return bucket_pieces(
        split_into_pieces(docs, tokenizer_path, eos_token_id, max_length)
    )


def split_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    max_length: int = MAX_LENGTH,
) -> DataFrame:
    """Tokenize each row's ``text``, append ``eos_token_id``, and split the token ids into pieces, longest first.

    Returns ``doc_id``, the piece's ``start`` offset in its document, its ``length``, ``doc_tokens`` and the ``ids`` as
    little-endian uint32 values. Null or empty text yields one piece containing ``eos_token_id``. Every row is
    processed, so duplicate rows produce duplicate pieces and null ids stay null. Other columns are ignored.

    ``tokenizer_path`` points to a ``tokenizers`` library file. Executors do not need access to it.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError(f"max_length must be a power of two, not {max_length}")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def split_batch(texts: pa.Array, doc_ids: pa.Array) -> ColumnBatch:
        token_ids, doc_lengths = text_encoder(tokenizer_broadcast.value).encode(texts)
        token_ids = np.insert(token_ids, doc_lengths.cumsum(), eos_token_id)
        doc_lengths = doc_lengths + 1
        doc_indices, piece_lengths = split_into_powers_of_two(doc_lengths, max_length)
        return {
            "doc_id": doc_ids.take(doc_indices),
            "start": lengths_to_offsets(piece_lengths)[:-1]
            - lengths_to_offsets(doc_lengths)[doc_indices],
            "length": piece_lengths,
            "doc_tokens": doc_lengths[doc_indices],
            "ids": to_blobs(token_ids, piece_lengths),
        }

    schema = f"doc_id {docs.select('doc_id').dtypes[0][1]}, start long, length long, doc_tokens long, ids binary"
    return map_text_chunks(docs, "text", split_batch, schema, doc_ids="doc_id")


def split_into_powers_of_two(
    doc_lengths: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Decompose ``doc_lengths`` into powers of two and return each piece's document index and length."""
    powers = max_length >> np.arange(max_length.bit_length())
    counts = doc_lengths[:, None] // powers
    counts[:, 1:] %= 2
    return lengths_to_parent_indices(counts.sum(axis=1)), np.repeat(
        np.tile(powers, len(doc_lengths)), counts.ravel()
    )


def bucket_pieces(pieces: DataFrame) -> DataFrame:
    """Turn each piece into a sequence by adding an ``offset`` of 0 and a contiguous, zero-based ``sequence_id``.

    Each length bucket gets one id range, longest first. Pieces are sorted within their partitions, so only the
    piece counts per partition and length are shuffled.
    """
    partition_col, row_id_col, id_offset_col = (
        unique_column_name(pieces, name) for name in ("task", "serial", "shift")
    )
    bucketed = materialize(
        pieces.sortWithinPartitions(desc("length"), "doc_id", "start").withColumns(
            {
                partition_col: spark_partition_id(),
                row_id_col: monotonically_increasing_id(),
            }
        )
    )
    partition_counts = materialize(
        bucketed.groupBy("length", partition_col).agg(
            F.count("*").alias("pieces"), F.min(row_id_col).alias("first")
        )
    )
    # Safe to collect: there is only one bucket per power of two.
    bucket_counts = partition_counts.groupBy("length").agg(F.sum("pieces")).collect()
    bucket_offset = sum(
        (col("length") < length).cast("long") * count for length, count in bucket_counts
    )
    partition_offset = F.sum("pieces").over(
        Window.partitionBy("length").orderBy(partition_col)
    ) - col("pieces")
    id_offsets = partition_counts.select(
        "length",
        partition_col,
        (bucket_offset + partition_offset - col("first")).alias(id_offset_col),
    )
    sequences = left_join_lookup(
        bucketed, id_offsets, ["length", partition_col]
    ).withColumns(
        {
            "sequence_id": col(row_id_col) + col(id_offset_col),
            "offset": lit(0).cast("long"),
        }
    )
    return sequences.drop(partition_col, row_id_col, id_offset_col)


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write packed sequences as Parquet to a new directory, partitioned by length."""
    sequences.write.partitionBy("length").parquet(path)
