"""Licence detection with a paragraph classifier whose predictions are confirmed by template matching.

The classifier is a multinomial logistic regression over word unigrams and bigrams. Each licence family is trained on
perturbed templates embedded in corpus paragraphs, and the "unknown" class on the corpus itself and on hard negatives.
The temperature and the bias of the unknown class are calibrated on held-out examples.
Scanning requires no shuffle.
"""

import random
import re
import string
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    get,
    greatest,
    length,
    lit,
    pmod,
    size,
    split,
    xxhash64,
)

from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    find_runs,
)
from tallyhouse.llm.calibration import softmax
from tallyhouse.llm.licence_templates import (
    GRANT_TEMPLATES,
    HARD_NEGATIVES,
    MENTION_TEMPLATES,
    LICENCE_NAMES,
    OTHER_TERMS,
    LICENCE_PASSAGES,
    get_family_templates,
)
from tallyhouse.llm.tables import bounded_sample, sanitise_text
from tallyhouse.llm.tasks import ColumnBatch, with_text_fields
from tallyhouse.llm.words import ngram_hashes, split_words

MAX_BACKGROUND_DOCS = 2_000
EXAMPLES_PER_FAMILY = 400
MIN_SIMILARITY = 0.6

CLASSES = ("unknown", *LICENCE_NAMES)

# A paragraph is a line plus its continuation lines. A line continues if it ends in a letter, a digit or a comma.
_PARAGRAPH_PATTERN = re.compile(
    r"\S.*+(?:(?:(?<=[\w,])|(?<=[\w,]\r))\n[^\S\n]*+\S.*+)*+"
)

# Case, punctuation and version numbers do not identify a family, so normalise them away. All digits map to 0.
_NORMALISATION_TABLE = bytes.maketrans(
    (string.digits + string.punctuation).encode(),
    b"0" * len(string.digits) + b" " * len(string.punctuation),
).lower()

# A paragraph fully matches a long template if they share the equivalent of this many family-specific n-grams.
_SUFFICIENT_NGRAMS = 15
_MAX_BACKGROUND_LENGTH = 2_000
_FINDINGS_SCHEMA = """
    licences array<struct<family: string, start: int, end: int, probability: double, similarity: double,
    is_confirmed: boolean>>, families array<string>
"""


@dataclass(frozen=True)
class Templates:
    """Template class labels and ``shares``, a matrix of normalised weights with shape (n-grams, templates)."""

    classes: np.ndarray
    shares: np.ndarray

    @staticmethod
    def of(family_templates: list[list[str]], vocabulary: pd.Index) -> "Templates":
        """Weight n-grams by inverse family frequency, so a licence name counts far more than "licensed under"."""
        classes = 1 + lengths_to_parent_indices(
            [len(texts) for texts in family_templates]
        )
        feature_matrix = _Entries.of(
            [text for texts in family_templates for text in texts], vocabulary
        )
        presence = feature_matrix.times(np.eye(len(vocabulary), dtype=np.float32))
        family_counts = sum(
            presence[classes == label].any(axis=0) for label in np.unique(classes)
        )
        weights = presence / np.maximum(family_counts, 1, dtype=np.float32)
        return Templates(
            classes,
            np.ascontiguousarray(
                weights.T / np.minimum(weights.sum(axis=1), _SUFFICIENT_NGRAMS)
            ),
        )

    def similarities(self, features: np.ndarray) -> np.ndarray:
        """Return the weighted overlap of a paragraph's n-grams with each template, from 0 to 1."""
        return np.minimum(self.shares[features].sum(axis=0, dtype=float), 1).round(4)


@dataclass(frozen=True)
class LicenceModel:
    """A licence classifier. ``weights`` has one row per ``vocabulary`` n-gram and one column per class in ``CLASSES``."""

    vocabulary: pd.Index
    weights: np.ndarray
    biases: np.ndarray
    templates: Templates

    def classify(self, paragraphs: list[str]) -> list[tuple[int, str, float, float]]:
        """Return the index, family, probability and template similarity of each paragraph not classified as unknown."""
        feature_matrix = _Entries.of(paragraphs, self.vocabulary)
        probabilities = softmax(feature_matrix.times(self.weights) + self.biases)
        predictions = []
        for index in np.flatnonzero(probabilities.argmax(axis=1)):
            label = probabilities[index].argmax()
            similarity = self.templates.similarities(feature_matrix.features_of(index))[
                self.templates.classes == label
            ].max()
            predictions.append(
                (
                    index,
                    CLASSES[label],
                    float(probabilities[index, label]),
                    float(similarity),
                )
            )
        return predictions


def train_licence_model(
    docs: DataFrame,
    max_background_docs: int = MAX_BACKGROUND_DOCS,
    text_col: str = "text",
) -> LicenceModel:
    """Train the classifier using one background paragraph from each of at most ``max_background_docs`` documents.

    Sampled paragraphs that resemble a template are excluded. If the corpus is empty, only the hard negatives
    represent the unknown class.
    """
    lines = F.filter(
        split(sanitise_text(text_col), "\n"),
        lambda line: length(line).between(1, _MAX_BACKGROUND_LENGTH),
    )
    sampled_line = get(
        "lines", pmod(xxhash64("lines"), greatest(size("lines"), lit(1))).cast("int")
    )
    sample = (
        bounded_sample(docs.select(text_col), max_background_docs, text_col)
        .select(lines.alias("lines"))
        .select(sampled_line)
    )
    return fit_licence_model(sorted({line for (line,) in sample.collect() if line}))


def fit_licence_model(background: list[str]) -> LicenceModel:
    """Fit and calibrate the classifier, using the ``background`` paragraphs as negative examples."""
    family_templates = [get_family_templates(family) for family in LICENCE_NAMES]
    mentions = [
        template.format(name)
        for template in MENTION_TEMPLATES
        for names in LICENCE_NAMES.values()
        for name in names
    ]
    hard_negatives = (
        HARD_NEGATIVES * 8
        + mentions
        + [grant.format(terms) for grant in GRANT_TEMPLATES for terms in OTHER_TERMS]
    )
    vocabulary = pd.Index(
        np.unique(
            _extract_ngrams(
                [
                    *hard_negatives,
                    *(text for texts in family_templates for text in texts),
                ]
            )[1]
        )
    )
    templates = Templates.of(family_templates, vocabulary)
    feature_matrix = _Entries.of(background, vocabulary)
    similarities = (
        templates.similarities(feature_matrix.features_of(row)).max()
        for row in range(len(background))
    )
    negatives = [
        paragraph
        for paragraph, similarity in zip(background, similarities)
        if similarity < MIN_SIMILARITY
    ]
    rng = random.Random(0)
    rng.shuffle(negatives)
    holdout_size = len(negatives) // 4
    paragraphs, labels = _generate_examples(
        negatives[holdout_size:], hard_negatives, EXAMPLES_PER_FAMILY, rng
    )
    model = LicenceModel(
        vocabulary,
        *_fit_softmax(_Entries.of(paragraphs, vocabulary), labels),
        templates,
    )
    return _calibrate_model(
        model,
        *_generate_examples(
            negatives[:holdout_size], hard_negatives, EXAMPLES_PER_FAMILY // 4, rng
        ),
    )


def scan_licences(
    docs: DataFrame,
    model: LicenceModel,
    min_similarity: float = MIN_SIMILARITY,
    text_col: str = "text",
) -> DataFrame:
    """Add ``licences`` (all paragraphs classified as a licence) and ``families`` (the confirmed families, sorted).

    Each finding has a ``family``, ``start`` and ``end`` offsets in code points, a ``probability`` and a ``similarity``,
    which is the paragraph's overlap with the family's closest template. ``is_confirmed`` is true if the similarity is
    at least ``min_similarity``. A paragraph has at most one family, and null or empty text has none.
    """

    def scan_batch(texts: pa.Array) -> ColumnBatch:
        paragraphs = [
            (row, match)
            for row, text in enumerate(np.asarray(texts))
            for match in _PARAGRAPH_PATTERN.finditer(text)
        ]
        findings = [[] for _ in range(len(texts))]
        for index, family, probability, similarity in model.classify(
            [match[0] for _, match in paragraphs]
        ):
            row, match = paragraphs[index]
            findings[row].append(
                (
                    family,
                    *match.span(),
                    probability,
                    similarity,
                    similarity >= min_similarity,
                )
            )
        return {
            "licences": findings,
            "families": [
                sorted({finding[0] for finding in doc_findings if finding[-1]})
                for doc_findings in findings
            ],
        }

    return with_text_fields(docs, text_col, scan_batch, _FINDINGS_SCHEMA)


@dataclass(frozen=True)
class _Entries:
    """A binary CSR matrix with ``width`` columns. ``offsets`` holds row pointers and ``features`` column indices."""

    offsets: np.ndarray
    features: np.ndarray
    width: int

    @staticmethod
    def of(paragraphs: list[str], vocabulary: pd.Index) -> "_Entries":
        """Encode each paragraph as a binary vector over the ``vocabulary`` n-grams."""
        rows, hashes = _extract_ngrams(paragraphs)
        features = vocabulary.get_indexer(hashes)
        return _Entries.at(
            rows[features >= 0],
            features[features >= 0],
            len(paragraphs),
            len(vocabulary),
        )

    @staticmethod
    def at(
        rows: np.ndarray, features: np.ndarray, num_rows: int, num_cols: int
    ) -> "_Entries":
        flat_indices = np.sort(rows * num_cols + features)
        rows, features = np.divmod(flat_indices[find_runs(flat_indices)[0]], num_cols)
        return _Entries(
            lengths_to_offsets(np.bincount(rows, minlength=num_rows)),
            features,
            num_cols,
        )

    def transposed(self) -> "_Entries":
        return _Entries.at(
            self.features,
            lengths_to_parent_indices(np.diff(self.offsets)),
            self.width,
            len(self.offsets) - 1,
        )

    def features_of(self, row: int) -> np.ndarray:
        return self.features[self.offsets[row] : self.offsets[row + 1]]

    def times(self, dense: np.ndarray) -> np.ndarray:
        nonempty_rows = np.flatnonzero(np.diff(self.offsets))
        result = np.zeros((len(self.offsets) - 1, dense.shape[1]), dense.dtype)
        result[nonempty_rows] = np.add.reduceat(
            dense.take(self.features, axis=0), self.offsets[nonempty_rows]
        )
        return result


def _extract_ngrams(paragraphs: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the paragraph index and hash of every unigram and bigram."""
    normalised = [
        paragraph.encode()
        .translate(_NORMALISATION_TABLE)
        .replace(b"licence", b"license")
        for paragraph in paragraphs
    ]
    words = split_words(pa.array(normalised, pa.binary()).cast(pa.string()))
    word_hashes = words.hashes()
    bigram_hashes, bigram_rows = ngram_hashes(word_hashes, words.owners, 2)
    return np.concatenate([words.owners, bigram_rows]), np.concatenate(
        [word_hashes, bigram_hashes]
    )


def _generate_examples(
    background: list[str],
    hard_negatives: list[str],
    examples_per_family: int,
    rng: random.Random,
) -> tuple[list[str], np.ndarray]:
    """Generate paragraphs and labels, augmenting templates with word dropout and, usually, background context."""

    def sample_context() -> list[str]:
        return rng.choice(background or [""]).split()[: rng.choice((0, 0, 3, 8, None))]

    def augment(template: str) -> str:
        words = template.split()
        retained_words = [
            word for word in words if len(words) < 8 or rng.random() > 0.05
        ]
        return " ".join([*sample_context(), *retained_words, *sample_context()])

    def sample_template(family: str) -> str:
        return rng.choice(
            [
                *map(rng.choice(GRANT_TEMPLATES).format, LICENCE_NAMES[family]),
                *LICENCE_PASSAGES.get(family, []),
            ]
        )

    negatives = [
        "",
        *background,
        *map(augment, rng.choices(hard_negatives, k=3 * examples_per_family)),
    ]
    positives = [
        augment(sample_template(family))
        for family in LICENCE_NAMES
        for _ in range(examples_per_family)
    ]
    return negatives + positives, np.repeat(
        np.arange(len(CLASSES)),
        [len(negatives), *[examples_per_family] * len(LICENCE_NAMES)],
    )


def _fit_softmax(
    feature_matrix: _Entries,
    labels: np.ndarray,
    num_steps: int = 120,
    learning_rate: float = 0.3,
    l2: float = 1e-5,
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise the cross-entropy with full-batch Adam and return the weights and biases."""
    transposed = feature_matrix.transposed()
    one_hot = np.eye(len(CLASSES), dtype=np.float32)[labels]
    weights, first_moment, second_moment = np.zeros(
        (3, feature_matrix.width + 1, len(CLASSES)), np.float32
    )
    for step in range(1, num_steps + 1):
        errors = (softmax(feature_matrix.times(weights) + weights[-1]) - one_hot) / len(
            labels
        )
        gradient = np.vstack(
            [transposed.times(errors) + l2 * weights[:-1], errors.sum(axis=0)]
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        weights -= (
            learning_rate
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
    return weights[:-1], weights[-1]


def _calibrate_model(
    model: LicenceModel, paragraphs: list[str], labels: np.ndarray
) -> LicenceModel:
    """Grid-search the logit scale and unknown-class shift that maximise held-out log-likelihood, and apply them."""
    logits = (
        _Entries.of(paragraphs, model.vocabulary).times(model.weights) + model.biases
    )
    unknown_mask = np.eye(len(CLASSES), dtype=np.float32)[0]

    def log_likelihood(params: tuple[float, float]) -> float:
        probabilities = softmax(logits * params[0] + unknown_mask * params[1])
        return np.log(probabilities[np.arange(len(labels)), labels] + 1e-12).sum()

    scale, shift = max(
        product(np.geomspace(0.5, 2, 9).tolist(), np.linspace(-3, 3, 13).tolist()),
        key=log_likelihood,
    )
    return replace(
        model,
        weights=model.weights * scale,
        biases=model.biases * scale + unknown_mask * shift,
    )
