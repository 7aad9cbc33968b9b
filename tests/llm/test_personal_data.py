"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

import random
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.personal_data import (
    default_detector,
    find_personal_data,
    redact_personal_data,
    train_detector,
)
from tallyhouse.llm.span_candidates import find_strict_spans
from tallyhouse.llm.span_examples import SPANS_SCHEMA, generate_synthetic_sentence
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    by_id,
    make_documents,
    find_pii_brute_force,
    prose,
    with_clashing_columns,
)
from tests.support import to_multiset


@pytest.fixture(scope="module")
def detector(spark):
    return default_detector(spark)


PIECES = [
    *"a@.+- (\né٣1",
    "a@b.c",
    "1.2.3.4",
    "256",
    "0000",
    "4111 1111 1111 1111",
    "+1 (555) 010-9999",
]


@settings(max_examples=1500, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(PIECES), max_size=14).map("".join))
def test_strict_spans_match_brute_force(text):
    assert sorted(find_strict_spans(text)) == sorted(find_pii_brute_force(text))


def test_detector_has_high_precision_and_recall_on_unseen_sentences(detector):
    predicted, expected = set(), set()
    for i in range(1500):
        text, spans = generate_synthetic_sentence(random.Random(f"unseen {i}"))
        predicted |= {
            (i, *finding[:3]) for finding in detector.find(text) if not finding[-1]
        }
        expected |= {(i, *span) for span in set(spans) - set(find_strict_spans(text))}
    assert len(predicted & expected) >= 0.95 * len(expected)
    assert len(predicted & expected) >= 0.95 * len(predicted)


def test_redacts_based_on_format_and_context(spark, detector):
    cases = {
        "Write to jo@example.org 😀 or 10.0.0.1.": "Write to [EMAIL] 😀 or [IP].",
        "Reach me: jo [at] example [dot] org today": "Reach me: [EMAIL] today",
        "Please call 4155550123 or (415) 555-0199.": "Please call [PHONE] or [PHONE].",
        "Paid with 4111111111111111 4222222222222220 twice": "Paid with [CARD] [CARD] twice",
        "SSN 123-45-6789, IBAN DE89 3704 0044 0532 0130 00": "SSN [SSN], IBAN [IBAN]",
        'token = "04dbebab91ab85687d33eeaaf9ac699e1188f962"': 'token = "[SECRET]"',
        "+4111111111111111@example.org": "[EMAIL]",
    }
    non_pii_texts = [
        "Your order 4155550123 was sent on 03/11/2021 at 12:30:45.",
        "See commit 04dbebab91ab85687d33eeaaf9ac699e1188f962 of version 2.0.",
        "ISBN 9780306406158, population 1234567, years 1990 1995 2000 2005.",
        "Note: nothing here, we looked at example.com and https://example.org/page/12",
    ]
    redacted = by_id(
        redact_personal_data(make_documents(spark, [*cases, *non_pii_texts]), detector)
    )
    assert [row["redacted"] for row in redacted] == [*cases.values(), *non_pii_texts]


@pytest.mark.parametrize(
    "unit", ["a", "1", "a.", "1.", "a@", "+1 ", ":", "a at ", "-", "=", "1\n"]
)
def test_detection_takes_linear_time_on_adversarial_input(detector, unit):
    def measure_cpu_seconds(repeats: int) -> float:
        start_time = time.process_time()
        detector.find(unit * repeats + " 1 @")
        return time.process_time() - start_time

    assert measure_cpu_seconds(40_000) < 30 * measure_cpu_seconds(4_000) + 0.1


def test_detector_learns_from_custom_annotations(spark):
    rows = [
        (f"x {number} y", [("phone", 2, 9)]) for number in range(5_550_100, 5_550_150)
    ]
    rows += [(f"x {number} y", None) for number in range(55_501_000, 55_501_050)] + [
        (None, [None])
    ]
    examples = spark.createDataFrame(rows, f"text string, spans {SPANS_SCHEMA}")
    text = "z 5559999 and 55599999 and 123-45-6789"
    assert [finding[:3] for finding in train_detector(examples).find(text)] == [
        ("phone", 2, 9)
    ]
    assert train_detector(examples.limit(0)).find(f"a@b.c {text}") == [
        ("email", 0, 5, 1.0, True)
    ]


def test_handles_edge_case_texts_duplicate_rows_clashing_columns_and_empty_input(
    spark, detector
):
    long_text = prose(random.Random(8), 400_000) + " a@b.c"
    docs = spark.createDataFrame(
        [(None, text) for text in [*EDGE_CASE_TEXTS, long_text] * 2],
        "doc_id long, text string",
    )
    docs = with_clashing_columns(docs, "spans", "kind")
    annotated = find_personal_data(docs, detector)
    assert to_multiset(annotated.select("spans.end")) == {
        ((),): 2 * len(EDGE_CASE_TEXTS),
        ((len(long_text),),): 2,
    }
    assert_passed_through(annotated, "kind")
    expected = {
        **{(text, text or ""): 2 for text in EDGE_CASE_TEXTS},
        (long_text, long_text[:-5] + "[EMAIL]"): 2,
    }
    assert (
        to_multiset(redact_personal_data(docs, detector), "text", "redacted")
        == expected
    )
    assert redact_personal_data(docs.limit(0), detector).collect() == []
