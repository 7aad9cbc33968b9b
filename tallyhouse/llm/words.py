"""Vectorized word tokenization and n-gram hashing for a batch of texts."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.arrays import lengths_to_parent_indices

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class WordBatch:
    """Dictionary-encoded words of a batch of texts, in order. String operations run once per ``vocabulary`` entry."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return lengths_to_parent_indices(self.counts)

    def hashes(self) -> np.ndarray:
        return hash_strings(self.vocabulary)[self.codes]

    def total(self, vocab_values: np.ndarray | pa.Array) -> np.ndarray:
        """Sum ``vocab_values``, which holds one value per vocabulary entry, over the words of each text."""
        return np.bincount(
            self.owners, np.asarray(vocab_values)[self.codes], len(self.counts)
        )


def split_words(texts: pa.Array) -> WordBatch:
    """Tokenize texts on ASCII whitespace."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    encoded = word_lists.flatten().dictionary_encode()
    return WordBatch(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        pc.list_value_length(word_lists).fill_null(0).to_numpy(),
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxh3_64_intdigest, np.asarray(strings.cast(pa.large_binary()))),
        np.uint64,
        len(strings),
    )


def extend_hashes(heads: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Extend each prefix hash in ``heads`` with the hash of the next word in ``words``."""
    mixed = heads * _GOLDEN_RATIO
    return (mixed ^ (mixed >> np.uint64(29))) + words


def ngram_hashes(
    word_hashes: np.ndarray, text_indices: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hash and text index of every word n-gram that does not cross a text boundary."""
    num_ngrams = max(len(word_hashes) - n + 1, 0)
    hashes = word_hashes[:num_ngrams]
    for offset in range(1, n):
        hashes = extend_hashes(hashes, word_hashes[offset : offset + num_ngrams])
    in_same_text = text_indices[:num_ngrams] == text_indices[n - 1 : n - 1 + num_ngrams]
    return hashes[in_same_text], text_indices[:num_ngrams][in_same_text]
