import random
import string
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tallyhouse.llm import incidence, tables, tiles
from tallyhouse.llm import jaccard_join as join_module
from tallyhouse.llm.jaccard_join import drop_near_duplicates, jaccard_join
from tallyhouse.llm.tile_product import SparseBlock, compute_overlaps
from tallyhouse.session import overridden
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    WORD,
    assert_passed_through,
    make_documents,
    prose,
    with_clashing_columns,
)
from tests.support import LARGE_DATA_SETTINGS, to_multiset

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text: str | None, width: int) -> frozenset:
    words = WORD.findall((text or "").translate(LOWER))
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_jaccard_join(
    texts: list[str | None], threshold: Fraction, width: int
) -> tuple[dict, dict, dict]:
    """Return the connected components, node degrees, and edges between the first documents of distinct shingle sets."""
    sets = [shingles(text, width) for text in texts]
    edges = [
        (left, right)
        for left, right in combinations(range(len(sets)), 2)
        if sets[left]
        and len(sets[left] & sets[right]) >= threshold * len(sets[left] | sets[right])
    ]
    component_ids = list(range(len(sets)))
    while any(component_ids[left] != component_ids[right] for left, right in edges):
        for left, right in edges:
            component_ids[left] = component_ids[right] = min(
                component_ids[left], component_ids[right]
            )
    degrees = np.bincount(np.ravel(edges), minlength=len(sets))
    components = {
        (doc_id, len(shingle_set), component_ids[doc_id]): 1
        for doc_id, shingle_set in enumerate(sets)
    }
    first_ids = {sets.index(shingle_set) for shingle_set in sets}
    pairs = {
        (left, right, len(sets[left] & sets[right])): 1
        for left, right in edges
        if {left, right} <= first_ids
    }
    return components, dict.fromkeys(enumerate(degrees), 1), pairs


def make_corpus_with_duplicates() -> list[str | None]:
    rng = random.Random(6)

    def apply_edits(text: str, num_edits: int) -> str:
        words = text.split()
        for _ in range(num_edits):
            words[rng.randrange(len(words))] = rng.choice(["", "new", "other words"])
        return " ".join(words)

    boilerplate = prose(rng, 40)
    hot_text = prose(rng, 150)
    chain_words = prose(rng, 400).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "two words",
        "Two\twords",
        "É",
        "é",
    ]
    texts += [apply_edits(hot_text, rng.randrange(5)) for _ in range(90)]
    texts += [f"{boilerplate}\n{prose(rng, rng.randrange(30))}" for _ in range(60)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    for size in (6, 12, 30, 60, 200, 3000):
        original = prose(rng, size)
        texts += [
            original,
            original.upper(),
            *(apply_edits(original, 1 + pct * size // 100) for pct in range(5)),
        ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("threshold", "width", "as_if_large"),
    [(0.75, 5, False), (0.75, 5, True), (0.4, 2, True)],
)
def test_join_matches_brute_force(spark, monkeypatch, threshold, width, as_if_large):
    if as_if_large:
        monkeypatch.setattr(incidence, "ENTRIES_PER_BLOCK", 3000)
        monkeypatch.setattr(incidence, "HOT_SAMPLE_FRACTION", 0.5)
        monkeypatch.setattr(tiles, "BLOCK_ROWS", 16)
        monkeypatch.setattr(tiles, "BLOCK_ENTRIES", 2048)
        monkeypatch.setattr(join_module, "CHAINED_FROM_ROWS", 30)
        monkeypatch.setattr(tables, "BROADCAST_BYTES", -1)
    texts = make_corpus_with_duplicates()
    components, degrees, pairs = brute_force_jaccard_join(
        texts, Fraction(str(threshold)), width
    )
    with overridden(
        spark,
        (
            {**LARGE_DATA_SETTINGS, "spark.sql.shuffle.partitions": "3"}
            if as_if_large
            else {}
        ),
    ):
        joined = jaccard_join(make_documents(spark, texts), threshold, width)
        assert to_multiset(joined.classes()) == components
        assert to_multiset(joined.link_counts()) == degrees
        assert to_multiset(joined.pairs(), "left_id", "right_id", "overlap") == pairs


def test_long_texts_are_compared_without_truncation(spark):
    words = [f"w{i}" for i in range(400_000)]
    texts = [" ".join(words[:length]) for length in (400_000, 300_001, 225_001)]
    assert to_multiset(jaccard_join(make_documents(spark, texts)).pairs()) == {
        (0, 1, 299_997, 0.75): 1
    }


def test_similarity_threshold_is_inclusive(spark):
    joined = jaccard_join(
        make_documents(
            spark,
            ["a b c d e f g", "a b c d e f g h", "a b c d e f", "A b c d e f g h"],
        )
    )
    assert to_multiset(joined.pairs()) == {(0, 1, 3, 0.75): 1}
    assert sorted(to_multiset(joined.membership())) == [(0, 0), (1, 1), (2, 2), (3, 1)]


@pytest.mark.parametrize("density", [0.002, 0.05, 0.9])
def test_sparse_product_matches_dense_product(density):
    left, right = (
        np.random.default_rng(num_rows).random((num_rows, 5000)) < density
        for num_rows in (70, 90)
    )
    product = compute_overlaps(
        *(SparseBlock(len(matrix), *np.nonzero(matrix)) for matrix in (left, right)),
        5000,
    )
    assert (product == left.astype(int) @ right.T).all()


def test_null_and_duplicate_ids_are_treated_as_separate_rows(spark):
    text, other = (prose(random.Random(seed), 60) for seed in (1, 2))
    rows = [
        (None, text),
        (4, text + " more"),
        (4, text + " more"),
        (4, other),
        (9, other + " too"),
        (None, None),
    ]
    clashing_columns = ("row", "own", "size", "first", "is_copy")
    docs = with_clashing_columns(
        spark.createDataFrame(rows, "doc_id long, text string"), *clashing_columns
    )
    joined = jaccard_join(docs)
    assert to_multiset(joined.classes(), "doc_id", "component_id") == {
        (None, 4): 1,
        (4, 4): 3,
        (9, 4): 1,
        (None, None): 1,
    }
    assert to_multiset(joined.link_counts()) == {
        (None, 2): 1,
        (4, 2): 2,
        (4, 1): 1,
        (9, 1): 1,
        (None, 0): 1,
    }

    deduplicated = drop_near_duplicates(docs)
    assert to_multiset(deduplicated, "doc_id", "text") == {
        (4, text + " more"): 1,
        (4, other): 1,
        (None, None): 1,
    }
    assert deduplicated.columns == docs.columns
    assert_passed_through(deduplicated, *clashing_columns)


def test_handles_empty_input_and_empty_texts_and_rejects_zero_threshold(spark):
    assert jaccard_join(make_documents(spark, [])).classes().collect() == []
    assert to_multiset(
        drop_near_duplicates(make_documents(spark, [None, "", ""])), "doc_id"
    ) == {(0,): 1, (1,): 1, (2,): 1}
    with pytest.raises(ValueError, match="threshold"):
        jaccard_join(make_documents(spark, []), threshold=0)
