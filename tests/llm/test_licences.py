import random

import pytest

from tallyhouse.llm.licence_templates import LICENCE_NAMES, get_family_templates
from tallyhouse.llm.licences import scan_licences, train_licence_model
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    by_id,
    make_documents,
    junk,
    prose,
    with_clashing_columns,
)
from tests.support import to_multiset


@pytest.fixture(scope="module")
def model(spark):
    """Train a model against a corpus in which every fifth document is itself a licence notice."""
    rng = random.Random(10)
    texts = [
        prose(rng, 80) if i % 5 else f"Released under the MIT License. {i}"
        for i in range(500)
    ]
    return train_licence_model(make_documents(spark, [*texts, *EDGE_CASE_TEXTS]))


def test_classifies_each_template_as_its_own_family(model):
    for family in LICENCE_NAMES:
        templates = get_family_templates(family)
        assert [(finding[1], finding[3]) for finding in model.classify(templates)] == [
            (family, 1.0)
        ] * len(templates)


def test_recognises_unseen_licence_notices(spark, model):
    cases = {
        "This library is released under the MIT licence, see LICENSE.txt.": ["mit"],
        "# Licensed under the Apache License,\n# Version 2.0 (the “License”)": [
            "apache"
        ],
        "The code is distributed under the GNU Lesser General Public License.": [
            "lgpl"
        ],
        "It is licensed under the GNU General Public License, version 2.": ["gpl"],
        "Photos are available under CC BY-SA 3.0 unless noted.": ["cc-by-sa"],
        "THIS!! WORK!! IS!! LICENSED!! UNDER!! CC!! BY-NC!! 4.0.!!": ["cc-by-nc"],
        "© 2020 Example Ltd. All Rights Reserved.\nParts are licensed under CC BY 4.0.": [
            "cc-by",
            "proprietary",
        ],
        "He lost his driving license and was released under supervision.": [],
        "The general public has all the rights, and the seats are reserved.": [],
        "Most developers prefer the MIT License.": [],
    }
    assert [
        row["families"]
        for row in by_id(scan_licences(make_documents(spark, cases), model))
    ] == list(cases.values())


def test_unseen_non_licence_paragraphs_have_no_findings(model):
    rng = random.Random(11)
    assert (
        model.classify(
            [
                generate(rng, rng.randrange(4, 400))
                for generate in (prose, junk)
                for _ in range(300)
            ]
        )
        == []
    )


def test_finding_has_paragraph_offsets_and_is_confirmed_only_by_template_match(
    spark, model
):
    docs = make_documents(
        spark, ["Héllo 😀.\nOur code is released under MIT terms.\nBye."]
    )
    (lenient,), (strict,) = (
        by_id(scan_licences(docs, model, threshold)) for threshold in (0.6, 1.01)
    )
    (finding,) = lenient["licences"]
    assert (
        lenient["text"][finding["start"] : finding["end"]]
        == "Our code is released under MIT terms."
    )
    assert finding["is_confirmed"] and 0.5 < finding["probability"] <= 1
    assert strict["families"] == [] and strict["licences"] == [
        finding | {"is_confirmed": False}
    ]


def test_handles_edge_case_texts_duplicate_rows_clashing_columns_and_empty_input(
    spark, model
):
    long_text = prose(random.Random(8), 400_000) + ".\nAll rights reserved."
    docs = spark.createDataFrame(
        [(None, text) for text in [*EDGE_CASE_TEXTS, long_text] * 2],
        "doc_id long, text string",
    )
    scanned = scan_licences(with_clashing_columns(docs, "families", "lines"), model)
    assert to_multiset(scanned, "families") == {
        ((),): 2 * len(EDGE_CASE_TEXTS),
        (("proprietary",),): 2,
    }
    assert_passed_through(scanned, "lines")
    assert (
        scan_licences(docs.limit(0), train_licence_model(docs.limit(0))).collect() == []
    )
