"""Detect and redact personal data (PII) by generating candidate spans and classifying them with boosted trees.

Email addresses, IPv4 addresses, card numbers and international phone numbers that match their strict formats are always
accepted. In addition, looser patterns generate overlapping candidates, which the trees score by format and context.
Candidates whose calibrated probability meets the threshold for their kind are added, highest probability first.
No shuffle is required.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from tallyhouse.llm.arrays import from_lists
from tallyhouse.llm.boosting import (
    BoostingParams,
    CalibratedTrees,
    fit_calibrated_trees,
)
from tallyhouse.llm.span_candidates import (
    SPAN_KINDS,
    PREFILTER_PATTERN,
    Span,
    find_strict_spans,
    find_candidate_spans,
    extract_span_features,
)
from tallyhouse.llm.span_examples import generate_synthetic_examples
from tallyhouse.llm.tables import bounded_sample
from tallyhouse.llm.tasks import ColumnBatch, map_text_chunks, with_text_fields
from tallyhouse.session import materialize

MAX_EXAMPLES = 8_000
NUM_FOLDS = 2

# Thresholds maximise an F-measure in which a false negative costs this many times as much as a false positive.
RECALL_WEIGHT = 2.0

_DEFAULT_BOOSTING_PARAMS = BoostingParams(trees=40, depth=5, rate=0.4)
_NUM_FEATURES = len(extract_span_features("0", Span("card", 0, 1)))
_CANDIDATE_BATCH_SIZE = 10_000
_FINDINGS_SCHEMA = "spans array<struct<kind: string, start: int, end: int, probability: double, is_certain: boolean>>"

Finding = tuple[str, int, int, float, bool]


@dataclass(frozen=True)
class PersonalDataDetector:
    classifier: CalibratedTrees
    thresholds: dict[str, float]

    def find(self, text: str) -> list[Finding]:
        """Return (kind, start, end, probability, is_certain) per span, sorted by start, then ``SPAN_KINDS`` order."""
        strict_spans = find_strict_spans(text)
        strict_mask = bytearray(len(text))
        accepted_mask = bytearray(len(text))
        for _, start, end in strict_spans:
            strict_mask[start:end] = b"\1" * (end - start)
        candidates = [
            span
            for span in find_candidate_spans(text)
            if strict_mask.find(0, span.start, span.end) >= 0
        ]

        findings = {span: (1.0, True) for span in strict_spans}
        ranked_candidates = sorted(
            self._accepted(text, candidates),
            key=lambda item: (-item[0], item[1].start - item[1].end),
        )
        for probability, span in ranked_candidates:
            if accepted_mask.find(1, span.start, span.end) < 0:
                accepted_mask[span.start : span.end] = b"\1" * (span.end - span.start)
                findings[span] = (probability, False)
        return [
            (*span, *findings[span]) for span in sorted(findings, key=Span.position)
        ]

    def find_all(self, texts: pa.Array) -> list[list[Finding]]:
        findings = [[] for _ in range(len(texts))]
        for index in np.flatnonzero(pc.match_substring_regex(texts, PREFILTER_PATTERN)):
            findings[index] = self.find(texts[index].as_py())
        return findings

    def _accepted(self, text: str, spans: list[Span]) -> Iterator[tuple[float, Span]]:
        for start in range(0, len(spans), _CANDIDATE_BATCH_SIZE):
            batch = spans[start : start + _CANDIDATE_BATCH_SIZE]
            probabilities = self.classifier.probabilities(
                np.array([extract_span_features(text, span) for span in batch], float)
            )
            yield from (
                (probability, span)
                for probability, span in zip(probabilities, batch)
                if probability >= self.thresholds[span.kind]
            )


def train_detector(
    examples: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    boosting_params: BoostingParams = _DEFAULT_BOOSTING_PARAMS,
) -> PersonalDataDetector:
    """Train on at most ``max_examples`` short passages, each a ``text`` annotated with all its personal data ``spans``.

    A span is a struct of ``kind``, ``start`` and ``end``; null means no spans. A candidate is labelled positive if it
    exactly matches a span. Candidates of a kind with no positive training examples are never accepted.
    """

    def featurize_batch(
        texts: pa.Array, spans: pa.Array, keys: pa.Array
    ) -> ColumnBatch:
        rows = []
        for text, annotations, key in zip(
            texts.to_pylist(), spans.to_pylist(), keys.to_pylist()
        ):
            true_spans = {
                Span(span["kind"], span["start"], span["end"])
                for span in annotations or ()
                if span
            }
            rows += [
                (
                    key,
                    span.kind,
                    int(span in true_spans),
                    extract_span_features(text, span),
                )
                for span in find_candidate_spans(text)
            ]
        keys, kinds, labels, features = zip(*rows) if rows else [()] * 4
        return {
            "key": keys,
            "kind": kinds,
            "label": labels,
            "values": list(np.array(features, float)),
        }

    sample = bounded_sample(
        materialize(examples.select("text", "spans")), max_examples, "text"
    )
    schema = "key long, kind string, label int, values array<double>"
    candidates_df = map_text_chunks(
        sample, "text", featurize_batch, schema, spans="spans", keys=xxhash64("text")
    )
    candidates = candidates_df.toArrow().sort_by("key")
    features = from_lists(candidates["values"])[0].reshape(-1, _NUM_FEATURES)
    labels = candidates["label"].to_numpy()
    classifier, held_out_probs = fit_calibrated_trees(
        features, labels, candidates["key"].to_numpy() % NUM_FOLDS, boosting_params
    )
    kinds = candidates["kind"].to_numpy()
    return PersonalDataDetector(
        classifier,
        {
            kind: _select_threshold(
                held_out_probs[kinds == kind], labels[kinds == kind]
            )
            for kind in SPAN_KINDS
        },
    )


def default_detector(spark: SparkSession) -> PersonalDataDetector:
    """Train a detector on synthetic sentences, so it is the same for every corpus."""
    return train_detector(generate_synthetic_examples(spark, MAX_EXAMPLES))


def find_personal_data(
    docs: DataFrame, detector: PersonalDataDetector, text_col: str = "text"
) -> DataFrame:
    """Add ``spans``: the ``kind``, ``start``, ``end``, ``probability`` and ``is_certain`` of each finding.

    Offsets are zero-based code point positions with an exclusive end. Strict matches (``is_certain``) may overlap
    other spans. Null or empty text has no spans.
    """
    return with_text_fields(
        docs,
        text_col,
        lambda texts: {"spans": detector.find_all(texts)},
        _FINDINGS_SCHEMA,
    )


def redact_personal_data(
    docs: DataFrame, detector: PersonalDataDetector, text_col: str = "text"
) -> DataFrame:
    """Like ``find_personal_data``, but also add ``redacted``: the text with spans replaced by tags such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's tag. Null text becomes an empty string.
    """

    def redact_batch(texts: pa.Array) -> ColumnBatch:
        findings = detector.find_all(texts)
        replacements = [
            _redact_text(texts[index].as_py(), doc_findings)
            for index, doc_findings in enumerate(findings)
            if doc_findings
        ]
        redacted = pc.replace_with_mask(
            texts, pa.array(map(bool, findings)), pa.array(replacements, texts.type)
        )
        return {"spans": findings, "redacted": redacted}

    return with_text_fields(
        docs, text_col, redact_batch, f"{_FINDINGS_SCHEMA}, redacted string"
    )


def _redact_text(text: str, findings: list[Finding]) -> str:
    parts, cursor = [], 0
    for kind, start, end, *_ in findings:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _select_threshold(probabilities: np.ndarray, labels: np.ndarray) -> float:
    """Return the threshold with the best F-measure on held-out candidates, taking the middle one on ties."""
    if not labels.any():
        return np.inf
    thresholds = np.linspace(0.05, 0.95, 19)
    predictions = probabilities >= thresholds[:, None]
    f_scores = (predictions @ labels) / (
        RECALL_WEIGHT * labels.sum() + predictions.sum(axis=1)
    )
    best_thresholds = thresholds[f_scores == f_scores.max()]
    return float(best_thresholds[len(best_thresholds) // 2])
