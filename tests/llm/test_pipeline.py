"""Tests for the corpus pipeline. The corpus and the email address in it are synthetic."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    by_id,
    junk,
    prose,
    with_clashing_columns,
)
from tests.support import to_multiset

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
GOOD, JUNK = range(100), range(100, 160)
EXACT_COPY, NEAR_COPY, PRIVATE = 160, 161, 162


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    rng = random.Random(13)
    folder = tmp_path_factory.mktemp("corpus")
    texts = [prose(rng, 100) for _ in GOOD] + [junk(rng, 100) for _ in JUNK]
    texts += [texts[0], texts[1] + " more", prose(rng, 100) + " jo@example.org"]
    rows = [
        (doc_id, text, "en", "b" if doc_id % 3 else "a", len(text))
        for doc_id, text in enumerate(texts)
    ]
    spark.createDataFrame(rows, SCHEMA).coalesce(2).write.parquet(
        f"{folder}/documents.parquet"
    )
    labels = [(doc_id, int(doc_id in GOOD)) for doc_id in [*GOOD, *JUNK]]
    spark.createDataFrame(labels, "doc_id long, quality int").coalesce(1).write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


def test_each_stage_processes_previous_stage_output(
    spark, data_dir, monkeypatch, tmp_path
):
    monkeypatch.setattr(
        corpus_pipeline, "new_work_folder", lambda spark, job: str(tmp_path)
    )
    sequences = corpus_pipeline.run(spark, data_dir)
    outputs = [
        spark.read.parquet(f"{tmp_path}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        output.dtypes == spark.createDataFrame([], SCHEMA).dtypes for output in outputs
    )
    filtered, deduplicated, redacted, mixed = map(by_id, outputs)

    assert [row["doc_id"] for row in filtered] == [
        *GOOD,
        EXACT_COPY,
        NEAR_COPY,
        PRIVATE,
    ]
    assert [row["doc_id"] for row in deduplicated] == [*GOOD, PRIVATE]
    assert redacted[:-1] == deduplicated[:-1]
    assert redacted[-1]["text"].endswith(" [EMAIL]") and redacted[-1]["n_chars"] == len(
        redacted[-1]["text"]
    )
    copies = Counter(row["doc_id"] for row in mixed)
    assert all(row in redacted for row in mixed) and len(mixed) == pytest.approx(
        1.5 * len(redacted), abs=1
    )
    assert {copies[row["doc_id"]] for row in redacted if row["source"] == "a"} == {2}
    assert to_multiset(sequences.filter("start = 0"), "doc_id") == {
        (doc_id,): count for doc_id, count in copies.items()
    }


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_handles_edge_case_rows_clashing_columns_and_empty_input(
    spark, data_dir, stage
):
    texts = [*EDGE_CASE_TEXTS, prose(random.Random(14), 50_000)]
    rows = [
        (doc_id, text, None, None, None) for doc_id, text in enumerate(texts)
    ] * 2 + [(None,) * 5]
    clashing_columns = (
        "score",
        "predicted",
        "spans",
        "size",
        "copies",
        "epoch",
        "original",
        "doc",
    )
    docs = with_clashing_columns(
        spark.createDataFrame(rows, SCHEMA).coalesce(2), *clashing_columns
    )
    result = stage(spark, docs, data_dir)
    if stage is corpus_pipeline.pack_sequences:
        assert result.filter("start = 0").count() == len(rows)
    else:
        assert result.dtypes == docs.dtypes
        assert set(to_multiset(result)) <= set(to_multiset(docs))
        assert_passed_through(result, *clashing_columns)
    assert stage(spark, docs.limit(0), data_dir).collect() == []
