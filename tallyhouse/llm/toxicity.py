"""Toxicity classification using gradient-boosted trees on dense document-level features, with isotonic calibration.

Features include predefined and learned lexicon densities, the proximity of abusive words to second-person words, and
the rates of uppercase words, punctuation and obfuscated words. Training features use out-of-fold lexicons to prevent
target leakage, so the trees rely on a learned lexicon only to the extent that it generalises to unseen texts.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, pmod, rtrim, xxhash64

from tallyhouse.llm import lexicons
from tallyhouse.llm.arrays import from_lists, lengths_to_parent_indices, to_lists
from tallyhouse.llm.boosting import (
    BoostingParams,
    CalibratedTrees,
    fit_calibrated_trees,
)
from tallyhouse.llm.tables import labelled_sample
from tallyhouse.llm.tasks import ColumnBatch, map_text_chunks, with_text_fields
from tallyhouse.llm.words import WordBatch, split_words
from tallyhouse.session import materialize

MAX_EXAMPLES = 20_000
MAX_CANDIDATE_TERMS = 20_000
DEFAULT_THRESHOLD = 0.5
NUM_FOLDS = 5

# An abusive word within this many words of a second-person word counts as targeting the reader.
PROXIMITY_WINDOW = 5

FEATURE_NAMES = (
    "abusive_words",
    "abusive_density",
    "insult_density",
    "profanity_density",
    "threat_density",
    "core_density",
    "broad_density",
    "broad_words",
    "second_person_density",
    "aimed_words",
    "second_person_proximity",
    "capital_rate",
    "exclamation_rate",
    "question_rate",
    "disguise_rate",
    "disguised_abuse",
    "words",
)


@dataclass(frozen=True)
class ToxicityFeatureExtractor:
    """Extracts dense text features using the learned ``core`` and ``broad`` lexicons."""

    core: list[str]
    broad: list[str]

    def of(self, texts: pa.Array) -> np.ndarray:
        """Return a feature matrix with one row per text and columns in ``FEATURE_NAMES`` order."""
        words = split_words(texts)
        spellings, is_obfuscated = lexicons.normalise_spellings(words.vocabulary)
        term_lists = (
            lexicons.INSULTS,
            lexicons.PROFANITY,
            lexicons.THREATS,
            self.core,
            self.broad,
            lexicons.SECOND_PERSON,
        )
        is_insult, is_profane, is_threat, is_core, is_broad, is_second_person = (
            lexicons.match_lexicons(spellings, *term_lists)
        )
        is_abusive = is_insult | is_profane | is_core
        targeted_counts, proximity = _second_person_proximity(
            words, is_abusive | is_threat, is_second_person
        )
        num_words = np.maximum(words.counts, 1)
        features = {
            "abusive_words": words.total(is_abusive),
            "abusive_density": words.total(is_abusive) / num_words,
            "insult_density": words.total(is_insult) / num_words,
            "profanity_density": words.total(is_profane) / num_words,
            "threat_density": words.total(is_threat) / num_words,
            "core_density": words.total(is_core) / num_words,
            "broad_density": words.total(is_broad) / num_words,
            "broad_words": words.total(is_broad),
            "second_person_density": words.total(is_second_person) / num_words,
            "aimed_words": targeted_counts,
            "second_person_proximity": proximity,
            "capital_rate": words.total(pc.utf8_is_upper(words.vocabulary)) / num_words,
            "exclamation_rate": words.total(pc.count_substring(words.vocabulary, "!"))
            / num_words,
            "question_rate": words.total(pc.count_substring(words.vocabulary, "?"))
            / num_words,
            "disguise_rate": words.total(is_obfuscated) / num_words,
            "disguised_abuse": words.total(is_obfuscated & is_abusive),
            "words": words.counts,
        }
        return np.column_stack([features[name] for name in FEATURE_NAMES])


@dataclass(frozen=True)
class ToxicityModel:
    features: ToxicityFeatureExtractor
    classifier: CalibratedTrees


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_examples: int = MAX_EXAMPLES,
    boosting: BoostingParams = BoostingParams(),
) -> ToxicityModel:
    """Train on up to ``max_examples`` documents whose ``label`` in ``labels`` is 1 (toxic) or 0.

    Texts stay on the executors; only candidate terms and features are collected to the driver. Rows with a null or
    any other label are ignored. With no training examples, every text scores 0.5.
    """
    # Assign duplicate texts to the same fold to prevent leakage across folds.
    fold = pmod(xxhash64("text"), lit(NUM_FOLDS))
    examples = materialize(
        labelled_sample(docs, labels, label, max_examples).withColumn("fold", fold)
    )
    extractor, extractors_by_fold = _fit_feature_extractors(examples)

    def extract_features(texts: pa.Array, folds: pa.Array) -> ColumnBatch:
        features = np.empty((len(texts), len(FEATURE_NAMES)))
        folds = folds.to_numpy()
        for fold_id in np.unique(folds):
            features[folds == fold_id] = extractors_by_fold[fold_id].of(
                texts.filter(folds == fold_id)
            )
        return {
            "values": to_lists(
                features.ravel(), np.full(len(texts), len(FEATURE_NAMES))
            )
        }

    training_table = _collect_without_text(
        with_text_fields(
            examples, "text", extract_features, "values array<double>", folds="fold"
        )
    )
    features = from_lists(training_table["values"])[0].reshape(-1, len(FEATURE_NAMES))
    classifier, _ = fit_calibrated_trees(
        features,
        training_table["label"].to_numpy(),
        training_table["fold"].to_numpy(),
        boosting,
    )
    return ToxicityModel(extractor, classifier)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = DEFAULT_THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Add ``score``, the probability that the text is toxic, and ``predicted``, which is 1 if ``score >= threshold``.

    Null and empty texts have all-zero features and score like very short, non-abusive texts.
    """

    def score_batch(texts: pa.Array) -> ColumnBatch:
        scores = model.classifier.probabilities(model.features.of(texts))
        return {"score": scores, "predicted": (scores >= threshold).astype(np.int32)}

    return with_text_fields(docs, text_col, score_batch, "score double, predicted int")


def _second_person_proximity(
    words: WordBatch, is_abusive: np.ndarray, is_second_person: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the count of abusive words near second-person words and their inverse minimum distance."""
    abusive_positions = np.flatnonzero(is_abusive[words.codes])
    second_person_positions = np.flatnonzero(is_second_person[words.codes])
    distances = np.full(len(abusive_positions), np.inf)
    text_indices = words.owners[abusive_positions]
    for offset in (-1, 0) if len(second_person_positions) else ():
        nearest = second_person_positions.take(
            np.searchsorted(second_person_positions, abusive_positions) + offset,
            mode="clip",
        )
        distances = np.minimum(
            distances,
            np.where(
                words.owners[nearest] == text_indices,
                abs(nearest - abusive_positions),
                np.inf,
            ),
        )
    proximity = np.zeros(len(words.counts))
    np.maximum.at(proximity, text_indices, 1 / np.maximum(distances, 1))
    return (
        np.bincount(
            text_indices[distances <= PROXIMITY_WINDOW], minlength=len(words.counts)
        ),
        proximity,
    )


def _fit_feature_extractors(
    examples: DataFrame,
) -> tuple[ToxicityFeatureExtractor, list[ToxicityFeatureExtractor]]:
    """Fit one feature extractor on all examples, and one per fold with that fold held out."""
    candidates = _select_candidate_terms(examples)

    def match_candidates(texts: pa.Array) -> ColumnBatch:
        words = split_words(texts)
        vocab_matches = lexicons.match_terms(
            lexicons.normalise_spellings(words.vocabulary)[0], candidates
        )
        text_indices, term_ids = lexicons.get_text_term_pairs(words, *vocab_matches)
        return {
            "terms": to_lists(
                term_ids.astype(np.int32),
                np.bincount(text_indices, minlength=len(texts)),
            )
        }

    matches = _collect_without_text(
        with_text_fields(examples, "text", match_candidates, "terms array<int>")
    )
    term_ids, term_counts = from_lists(matches["terms"])
    text_indices = lengths_to_parent_indices(term_counts)
    labels = matches["label"].to_numpy()
    folds = matches["fold"].to_numpy()

    def fit_extractor(held_out_fold: int | None) -> ToxicityFeatureExtractor:
        train_mask = folds[text_indices] != held_out_fold
        return ToxicityFeatureExtractor(
            *lexicons.learn_lexicons(
                candidates, text_indices[train_mask], term_ids[train_mask], labels
            )
        )

    return fit_extractor(None), [fit_extractor(fold) for fold in range(NUM_FOLDS)]


def _select_candidate_terms(examples: DataFrame) -> list[str]:
    """Select terms found in at least as many toxic texts as clean ones, by descending count difference, then length."""

    def count_terms(texts: pa.Array, labels: pa.Array) -> ColumnBatch:
        words = split_words(texts)
        vocab_indices, terms = lexicons.generate_terms(
            lexicons.normalise_spellings(words.vocabulary)[0]
        )
        terms = terms.dictionary_encode()
        text_indices, term_ids = lexicons.get_text_term_pairs(
            words, vocab_indices, terms.indices.to_numpy()
        )
        toxic_counts = np.bincount(
            term_ids[labels.to_numpy()[text_indices] == 1],
            minlength=len(terms.dictionary),
        )
        return {
            "term": terms.dictionary,
            "toxic": toxic_counts,
            "clean": np.bincount(term_ids) - toxic_counts,
        }

    partial_counts = map_text_chunks(
        examples,
        "text",
        count_terms,
        "term string, toxic long, clean long",
        labels="label",
    )
    totals = partial_counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    count_diff = col("toxic") - col("clean")
    candidates = totals.filter((col("toxic") >= 2) & (count_diff >= 0))
    top_terms = candidates.orderBy(
        count_diff.desc(), length(rtrim("term", lit("*"))).desc(), "term"
    ).take(MAX_CANDIDATE_TERMS)
    return [row["term"] for row in top_terms]


def _collect_without_text(examples: DataFrame) -> pa.Table:
    return examples.drop("text").toArrow().sort_by("doc_id")
