"""Encode full texts as little-endian unsigned 32-bit token ids."""

import os
from collections.abc import Callable
from functools import lru_cache, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyhouse.llm.arrays import lengths_to_offsets, concat_ranges
from tallyhouse.llm.words import extend_hashes, split_words

TOKEN_DTYPE = np.dtype("<u4")

# The concatenated token ids of a batch of texts or words, and the token count of each.
EncodedBatch = tuple[np.ndarray, np.ndarray]

# Word cache capacity per Python worker (about 50 MB), with the byte and token limits for a word to be cached.
_CACHED_WORDS = 2**20
_KEY_BYTES = 24
_MAX_CACHED_IDS = 12

# Uncached words are batched into texts, each followed by this separator, which is cheaper than encoding one at a time.
_WORD_SEPARATOR = "~"
_WORDS_PER_TEXT = 256

_TRAILING_PUNCTUATION_PATTERN = r"([A-Za-z])([!#$%&)*,.:;?]+)$"
_PROBE_TEXT = " Two  words,\tit's\n\n12 3. ? ! e \u0301\x0b\x0c\r<|endoftext|>; s'. é: END?! end. "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=1)
def text_encoder(definition: str) -> "TextEncoder":
    """Return the encoder for a tokenizer's JSON ``definition``, cached per worker across tasks."""
    # Spark already runs a worker on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(Tokenizer.from_str(definition))


class TextEncoder:
    """Encodes texts without adding special tokens.

    If the tokenizer uses end-of-word markers and drops whitespace, a word has the same ids in any context, including
    before a full stop. In that case recently seen words are served from a cache, which avoids most of the work.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._cache = _WordCache(self._encode_words, tokenizer.get_vocab_size())
        self._divider, _ = self._whole([_WORD_SEPARATOR])
        self._goes_by_word = (
            bool(getattr(tokenizer.model, "end_of_word_suffix", None))
            and len(self._divider) == 1
            and np.array_equal(
                self._by_word(pa.array([_PROBE_TEXT]))[0], self._whole([_PROBE_TEXT])[0]
            )
        )

    def encode(self, texts: pa.Array) -> EncodedBatch:
        return (
            self._by_word(texts)
            if self._goes_by_word
            else self._whole(texts.to_pylist())
        )

    def _whole(self, texts: list[str]) -> EncodedBatch:
        ids = [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
        return np.fromiter(chain.from_iterable(ids), TOKEN_DTYPE), np.fromiter(
            map(len, ids), np.int64
        )

    def _by_word(self, texts: pa.Array) -> EncodedBatch:
        words = split_words(texts)
        word_parts = split_words(
            pc.replace_substring_regex(
                words.vocabulary, _TRAILING_PUNCTUATION_PATTERN, r"\1 \2"
            )
        )
        ids, lengths = self._cache.encode(word_parts.vocabulary)
        for level in (word_parts, words):
            ids = ids[
                concat_ranges(
                    lengths_to_offsets(lengths)[level.codes], lengths[level.codes]
                )
            ]
            lengths = level.total(lengths).astype(np.int64)
        return ids, lengths

    def _encode_words(self, words: list[str]) -> EncodedBatch:
        batches = (
            words[start : start + _WORDS_PER_TEXT]
            for start in range(0, len(words), _WORDS_PER_TEXT)
        )
        ids, _ = self._whole(
            [f" {_WORD_SEPARATOR} ".join([*batch, ""]) for batch in batches]
        )
        is_separator = ids == self._divider
        if is_separator.sum() != len(words):
            return self._whole(words)
        return ids[~is_separator], np.diff(np.flatnonzero(is_separator), prepend=-1) - 1


class _WordCache:
    """A fixed-size, direct-mapped cache of token ids. Each word hashes to one slot and evicts its previous entry."""

    def __init__(
        self, encode_uncached: Callable[[list[str]], EncodedBatch], vocabulary_size: int
    ):
        self._encode_new = encode_uncached
        self._keys = np.zeros((_CACHED_WORDS, _KEY_BYTES // 8), np.uint64)
        self._ids = np.zeros(
            (_CACHED_WORDS, _MAX_CACHED_IDS), np.min_scalar_type(vocabulary_size)
        )
        self._lengths = np.zeros(_CACHED_WORDS, np.uint8)

    def encode(self, words: pa.Array) -> EncodedBatch:
        keys = _build_cache_keys(words)
        slots = (
            reduce(extend_hashes, [*keys.T, np.uint64(0)]) % np.uint64(len(self._keys))
        ).astype(np.intp)
        is_hit = (self._keys[slots] == keys).all(axis=1)
        misses = np.flatnonzero(~is_hit)
        lengths = self._lengths[slots].astype(np.int64)
        new_ids, lengths[misses] = self._encode_new(
            np.asarray(words.take(misses)).tolist()
        )

        ids = np.empty(lengths.sum(), TOKEN_DTYPE)
        from_cache = np.repeat(is_hit, lengths)
        ids[from_cache] = self._ids.take(
            concat_ranges(slots[is_hit] * _MAX_CACHED_IDS, lengths[is_hit])
        )
        ids[~from_cache] = new_ids

        cacheable = misses[
            (pc.binary_length(words).to_numpy()[misses] < _KEY_BYTES)
            & (lengths[misses] <= _MAX_CACHED_IDS)
        ]
        write_slots, first_indices = np.unique(slots[cacheable], return_index=True)
        cacheable = cacheable[first_indices]
        self._keys[write_slots], self._lengths[write_slots] = (
            keys[cacheable],
            lengths[cacheable],
        )
        self._ids.put(
            concat_ranges(write_slots * _MAX_CACHED_IDS, lengths[cacheable]),
            ids[
                concat_ranges(
                    lengths_to_offsets(lengths)[cacheable], lengths[cacheable]
                )
            ],
        )
        return ids, lengths


def _build_cache_keys(words: pa.Array) -> np.ndarray:
    """Build keys from each word's padded byte prefix and a trailing length byte. Cacheable words fit in full."""
    keys = (
        np.asarray(words.cast(pa.large_binary()))
        .astype(f"S{_KEY_BYTES}")
        .view(np.uint8)
        .reshape(-1, _KEY_BYTES)
    )
    keys[:, -1] = np.minimum(pc.binary_length(words), _KEY_BYTES)
    return keys.view(np.uint64)
