"""A quality classifier: logistic regression over hashed word n-grams, trained by FTRL-Proximal.

The update rule follows McMahan et al., "Ad click prediction: a view from the trenches", 2013. One model per shard is
trained on the executors and the weights are averaged. Scoring is one sparse dot product per text, with no shuffle.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tallyhouse.llm.arrays import lengths_to_offsets, find_runs
from tallyhouse.llm.calibration import sigmoid
from tallyhouse.llm.tables import labelled_sample
from tallyhouse.llm.tasks import (
    CHUNK_BYTES,
    ColumnBatch,
    make_grouped_map_args,
    chunk_by_size,
    with_text_fields,
)
from tallyhouse.llm.words import (
    WordBatch,
    extend_hashes,
    hash_strings,
    ngram_hashes,
    split_words,
)
from tallyhouse.session import materialize

MAX_EXAMPLES = 20_000
EXAMPLES_PER_SHARD = 2_500
DEFAULT_THRESHOLD = 0.7

_LETTERS_AND_DIGITS = "".join(filter(str.isalnum, map(chr, range(2**16))))


@dataclass(frozen=True)
class NgramHasher:
    """Hashes a text's n-grams of up to ``longest`` words into ``2 ** bits`` features.

    Each n-gram is counted twice: by its lowercased words, and by their word shapes, which generalise to words unseen
    in training. A feature's value is the square root of its relative frequency, which normalises for text length.
    """

    bits: int = 20
    longest: int = 2

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, feature index and value of every nonzero entry, ordered by text."""
        words = split_words(texts)
        keys = []
        for tokens in (
            hash_strings(pc.utf8_lower(words.vocabulary))[words.codes],
            _hash_word_shapes(words),
        ):
            for n in range(1, self.longest + 1):
                hashes, text_indices = ngram_hashes(tokens, words.owners, n)
                features = extend_hashes(hashes, np.uint64(0)) >> np.uint64(
                    64 - self.bits
                )
                keys.append(text_indices << self.bits | features.view(np.int64))
        keys = np.sort(
            np.concatenate(keys).astype(np.min_scalar_type(len(texts) << self.bits))
        )
        starts, counts = find_runs(keys)
        text_indices, features = np.divmod(keys[starts].astype(np.int64), 2**self.bits)
        return (
            text_indices,
            features,
            np.sqrt(counts / words.counts[text_indices], dtype=np.float32),
        )


@dataclass(frozen=True)
class FtrlParams:
    """FTRL hyperparameters. The per-feature learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``."""

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 4


@dataclass(frozen=True)
class QualityModel:
    """A sparse model of ``features`` and their ``weights``. The index after the last hashed feature is the intercept."""

    ngrams: NgramHasher
    features: np.ndarray
    weights: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        weights = np.zeros(2**self.ngrams.bits + 1, np.float32)
        weights[self.features] = self.weights
        text_indices, features, values = self.ngrams.of(texts)
        margins = np.bincount(
            text_indices, weights[features] * values, len(texts)
        ) + float(weights[-1])
        return np.where(
            np.bincount(text_indices, minlength=len(texts)) > 0, sigmoid(margins), 0.0
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = MAX_EXAMPLES,
    ngrams: NgramHasher = NgramHasher(),
    ftrl: FtrlParams = FtrlParams(),
) -> QualityModel:
    """Train on at most ``max_examples`` documents whose ``label`` in ``labels`` is 1 (high quality) or 0.

    Rows with a null or any other label are ignored. With no examples, every non-blank text scores 0.5. The model
    is bounded in size and does not depend on how the input is partitioned.
    """
    examples = materialize(labelled_sample(docs, labels, label, max_examples))
    num_shards = max(math.ceil(examples.count() / EXAMPLES_PER_SHARD), 1)
    train_shard = partial(_train_shard, ngrams=ngrams, ftrl=ftrl)
    shard_weights = (
        examples.withColumn("shard", pmod(xxhash64("doc_id"), lit(num_shards)))
        .groupBy("shard")
        .applyInArrow(
            *make_grouped_map_args(
                docs.sparkSession, train_shard, "feature long, weight double"
            )
        )
    )
    # Sum as decimals so the result does not depend on summation order.
    mean = (F.sum(col("weight").cast("decimal(18, 9)")) / num_shards).cast("float")
    averaged = (
        shard_weights.groupBy("feature")
        .agg(mean.alias("weight"))
        .toArrow()
        .sort_by("feature")
    )
    return QualityModel(
        ngrams, averaged["feature"].to_numpy(), averaged["weight"].to_numpy()
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = DEFAULT_THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Add ``score``, the probability of high quality, and ``predicted``, which is 1 if ``score >= threshold``.

    A null or blank text has no features and scores 0.
    """

    def score_batch(texts: pa.Array) -> ColumnBatch:
        scores = model.probabilities(texts)
        return {"score": scores, "predicted": (scores >= threshold).astype(np.int32)}

    return with_text_fields(docs, text, score_batch, "score double, predicted int")


def _hash_word_shapes(words: WordBatch) -> np.ndarray:
    """Hash each word's case, the suffix after its leading alphanumerics, and whether it repeats the previous word."""
    vocabulary = words.vocabulary
    suffixes = pc.utf8_ltrim(vocabulary, _LETTERS_AND_DIGITS).dictionary_encode()
    cases = np.asarray(pc.utf8_is_lower(vocabulary)) + 2 * np.asarray(
        pc.utf8_is_upper(vocabulary)
    )
    shape_hashes = extend_hashes(
        hash_strings(suffixes.dictionary)[suffixes.indices.to_numpy()],
        cases.astype(np.uint64),
    )
    is_repeat = np.zeros(len(words.codes), np.uint64)
    is_repeat[1:] = (words.codes[1:] == words.codes[:-1]) & (
        words.owners[1:] == words.owners[:-1]
    )
    return extend_hashes(shape_hashes[words.codes], is_repeat)


def _train_shard(shard: pa.Table, ngrams: NgramHasher, ftrl: FtrlParams) -> ColumnBatch:
    shard = shard.sort_by("doc_id")
    intercept_index = 2**ngrams.bits
    labels, examples = shard["label"].to_numpy(), []
    for chunk in chunk_by_size(pc.binary_length(shard["text"]).to_numpy(), CHUNK_BYTES):
        texts = shard["text"][chunk].combine_chunks()
        text_indices, features, values = ngrams.of(texts)
        for start, stop in pairwise(
            lengths_to_offsets(np.bincount(text_indices, minlength=len(texts)))
        ):
            examples.append(
                (
                    np.append(features[start:stop], intercept_index),
                    np.append(values[start:stop], np.float32(1)),
                )
            )

    def compute_weights(z: np.ndarray, grad_norm: np.ndarray) -> np.ndarray:
        return (z.clip(-ftrl.l1, ftrl.l1) - z) / (
            (ftrl.beta + grad_norm) / ftrl.alpha + ftrl.l2
        )

    # Per-feature state: summed gradients with proximal terms (z in the paper) and the L2 norm of past gradients.
    z_sums = np.zeros(intercept_index + 1)
    grad_norms = np.zeros(intercept_index + 1)
    rng = np.random.default_rng(0)
    for _ in range(ftrl.epochs):
        for index in rng.permutation(len(examples)):
            features, values = examples[index]
            z, grad_norm = z_sums[features], grad_norms[features]
            weights = compute_weights(z, grad_norm)
            gradient = (sigmoid(weights @ values) - labels[index]) * values
            grad_norms[features] = new_grad_norm = np.sqrt(grad_norm**2 + gradient**2)
            z_sums[features] = (
                z + gradient - (new_grad_norm - grad_norm) / ftrl.alpha * weights
            )

    weights = compute_weights(z_sums, grad_norms)
    return {"feature": np.flatnonzero(weights), "weight": weights[weights != 0]}
