import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.llm import tables
from tallyhouse.llm.mixing import (
    cyclic_weights,
    mix_sources,
    named_weights,
    explode_epochs,
)
from tallyhouse.llm.tables import uniform_hash
from tallyhouse.session import overridden
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    by_id,
    with_clashing_columns,
)
from tests.support import LARGE_DATA_SETTINGS, to_multiset

SCHEMA = "doc_id long, source string, size long, quality double"


def mix(docs, *args, **kwargs):
    return mix_sources(docs, *args, size=col("size"), quality=col("quality"), **kwargs)


def test_redistributes_excess_budget_until_no_source_exceeds_its_cap(spark):
    # In code point order, the source weights are 5, 2, 1, 5, then 2 for the null source. The total budget is 1,500.
    rows = [
        (1, "B", 50, 1.0),
        (2, "a", 100, 1.0),
        (3, "b", 400, 1.0),
        (4, "é", 250, 1.0),
        (5, None, 200, 1.0),
    ]
    mixed = by_id(
        mix(spark.createDataFrame(rows, SCHEMA), cyclic_weights((5, 2, 1)), 1.5, 2)
    )
    assert [row["target"] for row in mixed] == pytest.approx([100, 200, 300, 500, 400])
    assert [row["taken"] for row in mixed] == [100, 200, 400, 500, 400]


@pytest.mark.parametrize("as_if_large", [False, True])
def test_mix_matches_sorting_each_source_by_sampling_key(
    spark, monkeypatch, as_if_large
):
    rng = random.Random(4)
    sources = rng.choices(["hot", "small", "third", "", None], [10, 1, 3, 2, 2], k=1500)
    rows = [
        (doc_id, source, rng.randrange(60), rng.uniform(0.1, 1))
        for doc_id, source in enumerate(sources)
    ]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn(
        "draw", uniform_hash(lit(7), "doc_id", "quality")
    )
    monkeypatch.setattr(
        tables, "BROADCAST_BYTES", -1 if as_if_large else tables.BROADCAST_BYTES
    )
    with overridden(spark, LARGE_DATA_SETTINGS if as_if_large else {}):
        mixed = by_id(
            mix(
                docs.repartition(3 + as_if_large),
                cyclic_weights((1, 6, 2)),
                1.3,
                2,
                seed=7,
            )
        )

    by_source = defaultdict(list)
    for row in sorted(mixed, key=lambda row: -math.log(row["draw"]) / row["quality"]):
        by_source[row["source"]].append(row)
    assert sum(group[0]["target"] for group in by_source.values()) == pytest.approx(
        1.3 * sum(row[2] for row in rows)
    )
    for group in by_source.values():
        epochs, remaining = divmod(
            group[0]["target"], sum(row["size"] for row in group)
        )
        for row in group:
            assert row["copies"] == epochs + (
                remaining > 0 and 2 * remaining >= row["size"]
            )
            remaining -= row["size"]
        assert abs(sum(row["taken"] for row in group) - group[0]["target"]) <= 30


def test_short_documents_compensate_for_long_document_at_cutoff(spark):
    # Each source has 2,000 words, half of them in two documents. The targets cycle through 300, 1,050 and 1,650.
    sizes = [600, 400] + [5] * 200
    rows = [
        (doc_id, f"s{doc_id // len(sizes):02}", size, 1.0)
        for doc_id, size in enumerate(sizes * 30)
    ]
    docs = spark.createDataFrame(rows, SCHEMA)

    def compute_max_error(**kwargs) -> float:
        mixed = mix(docs, cyclic_weights((2, 7, 11)), 0.5, **kwargs)
        assert set(to_multiset(mixed, "copies")) == {(0,), (1,)}
        return max(
            abs(actual - target)
            for _, target, actual in to_multiset(
                mixed.groupBy("source", "target").sum("taken")
            )
        )

    assert compute_max_error(tolerance=1) > 200
    assert compute_max_error() <= 0.01 * 1650


def test_samples_documents_in_proportion_to_quality(spark):
    docs = spark.createDataFrame(
        [(doc_id, "one", 1, 1.0 + 3 * (doc_id % 2)) for doc_id in range(20_000)], SCHEMA
    )
    counts_by_quality = to_multiset(
        explode_epochs(mix(docs, named_weights({"one": 1}), 0.05)), "quality"
    )
    assert counts_by_quality.total() == 1000
    assert counts_by_quality[4.0,] / counts_by_quality[1.0,] == pytest.approx(
        4, rel=0.2
    )


def test_handles_edge_case_sizes_qualities_and_weights(spark):
    rows = [
        (1, "a", None, 1.0),
        (2, "a", -5, 1.0),
        (3, "a", 10, math.inf),
        (4, "unnamed", 10, 1.0),
        (5, "empty", 0, 1.0),
    ]
    rows += [
        (doc_id, "a", 10, quality)
        for doc_id, quality in enumerate([None, math.nan, 0.0, -1.0], 6)
    ]
    mixed = mix(
        spark.createDataFrame(rows, SCHEMA), named_weights({"a": 1, "empty": 1}), 1 / 6
    )
    assert [row["taken"] for row in by_id(mixed)] == [0, 0, 10, 0, 0, 0, 0, 0, 0]
    with pytest.raises(ValueError, match="budget"):
        mix(mixed, named_weights({}), -1)


def test_handles_edge_case_texts_duplicate_rows_clashing_columns_and_empty_input(spark):
    rows = [(None, None, text) for text in [*EDGE_CASE_TEXTS, "long " * 200_000]] * 2
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    docs = with_clashing_columns(
        docs, "size", "target", "group", "plan", "key", "weight"
    )
    mixed = mix_sources(docs, cyclic_weights([1]), budget=5, max_epochs=2)
    size_counts = Counter([0, 0, 0, 1, 3, 3, 200_000] * 2)
    assert to_multiset(explode_epochs(mixed), "size", "epoch") == {
        (size, epoch): size_counts[size] for size in size_counts for epoch in (0, 1)
    }
    assert_passed_through(mixed, "group", "plan", "key", "weight")
    assert mix_sources(docs.limit(0), cyclic_weights([1])).collect() == []
