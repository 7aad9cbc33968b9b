import random

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import quality_classifier
from tallyhouse.llm.quality_classifier import (
    FtrlParams,
    NgramHasher,
    score_quality,
    train_quality_model,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    by_id,
    make_documents,
    junk,
    prose,
    with_clashing_columns,
)
from tests.support import to_multiset, get_physical_plan

LEARNED = 300


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(7)
    labels = [int(rng.random() < 0.7) for _ in range(LEARNED + 200)]
    docs_df = make_documents(
        spark,
        [(prose if label else junk)(rng, rng.randrange(20, 200)) for label in labels],
    )
    return (
        docs_df,
        spark.createDataFrame(
            list(enumerate(labels[:LEARNED])), "doc_id long, quality int"
        ),
        labels,
    )


@pytest.fixture(scope="module")
def model(corpus):
    return train_quality_model(*corpus[:2])


def test_classifies_held_out_documents_without_shuffle(corpus, model):
    docs_df, _, labels = corpus
    scored_df = score_quality(docs_df, model)
    assert "Exchange" not in get_physical_plan(scored_df)
    rows = by_id(scored_df)
    assert all(row["predicted"] == (row["score"] >= 0.7) for row in rows)
    assert (
        np.mean(
            [row["predicted"] == label for row, label in zip(rows, labels)][LEARNED:]
        )
        >= 0.98
    )


def test_sharded_training_is_accurate_and_independent_of_partitioning(
    corpus, monkeypatch
):
    monkeypatch.setattr(quality_classifier, "EXAMPLES_PER_SHARD", 100)
    docs_df, labels_df, labels = corpus
    first = train_quality_model(docs_df, labels_df)
    second = train_quality_model(docs_df.repartition(5), labels_df.repartition(3))
    assert np.array_equal(first.features, second.features) and np.array_equal(
        first.weights, second.weights
    )
    predictions = [row["predicted"] for row in by_id(score_quality(docs_df, first))]
    assert np.mean(np.equal(predictions, labels)[LEARNED:]) >= 0.98


def test_stronger_l1_penalty_produces_sparser_model(corpus, model):
    assert (
        0
        < len(train_quality_model(*corpus[:2], ftrl=FtrlParams(l1=0.5)).weights)
        < len(model.weights) / 10
    )


def test_features_are_independent_of_other_texts_in_batch():
    hasher = NgramHasher()
    expected = hasher.of(pa.array(["b b c"]))
    row_ids, features, values = hasher.of(pa.array(["a b", "", "b b c", "c"]))
    assert np.array_equal(features[row_ids == 2], expected[1]) and np.array_equal(
        values[row_ids == 2], expected[2]
    )


def test_handles_edge_case_texts_duplicates_column_collisions_and_empty_input(
    spark, corpus, model
):
    texts = [*EDGE_CASE_TEXTS, prose(random.Random(8), 400_000)]
    docs_df = spark.createDataFrame(
        [(None, text) for text in texts * 2], "doc_id long, text string"
    )
    scored_df = score_quality(with_clashing_columns(docs_df, "score", "label"), model)
    scores = to_multiset(scored_df, "text", "score")
    assert set(scores.values()) == {2} and all(0 <= score <= 1 for _, score in scores)
    assert (
        dict(scores.keys())[None]
        == dict(scores.keys())[""]
        == 0
        < 0.7
        < dict(scores.keys())[texts[-1]]
    )
    assert_passed_through(scored_df, "label")
    assert score_quality(docs_df.limit(0), model).collect() == []
    untrained = train_quality_model(docs_df.limit(0), corpus[1])
    assert to_multiset(
        score_quality(make_documents(spark, ["any text"]), untrained),
        "score",
        "predicted",
    ) == {(0.5, 0): 1}
