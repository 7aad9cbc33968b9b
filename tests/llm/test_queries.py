"""Tests for the named corpus queries against the provided datasets."""

import hashlib
import html
import re
import zlib
from collections import Counter

import duckdb
import pyarrow as pa
import pytest

from tallyhouse.llm import queries
from tallyhouse.specification import get_sql
from tests.llm.corpora import WORD, by_id, find_pii_brute_force
from tests.support import to_multiset, get_test_data_dir, read_rows

DATA = get_test_data_dir("sf0.01")


@pytest.fixture(scope="module")
def texts():
    return {row["doc_id"]: row["text"] for row in read_rows(DATA, "documents")}


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.near_duplicate_classes, "near_duplicate_classes"),
        (queries.top_inner_products, "top_inner_products"),
        (queries.quality_rule_verdicts, "quality_rule_counts"),
    ],
)
def test_query_matches_reference_sql(spark, query, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(f"{DATA}/{name}.parquet").create_view(name)
        expected = pa.table(connection.sql(get_sql(statement)))
    actual = query(spark, DATA).select(*expected.column_names).toArrow()
    assert actual.schema.types == expected.schema.types
    assert to_multiset(actual) == to_multiset(expected)


@pytest.mark.parametrize(
    ("query", "label", "fold", "folds"),
    [
        (queries.toxicity_scores, "toxic", 0, 5),
        (queries.quality_scores, "quality", 2, 4),
    ],
)
def test_classifier_precision_and_recall_on_held_out_fold(
    spark, query, label, fold, folds
):
    data_dir = get_test_data_dir("sf0.1")
    rows = by_id(query(spark, data_dir))
    labels = {row["doc_id"]: row[label] for row in read_rows(data_dir, "labels")}
    assert len(rows) == len(read_rows(data_dir, "documents"))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % folds == fold)
        for row in rows
    )
    confusion_matrix = Counter(
        (labels[row["doc_id"]], row["predicted"])
        for row in rows
        if row["held_out"] and row["doc_id"] in labels
    )
    for cls in (0, 1):
        assert confusion_matrix[cls, cls] >= 9 * max(
            confusion_matrix[cls, 1 - cls], confusion_matrix[1 - cls, cls]
        )


def test_detects_licence_notices_without_false_positives(spark, texts):
    notices = {
        "MIT License": "mit",
        "Apache": "apache",
        "GNU": "gpl",
        "BY-NC": "cc-by-nc",
        "reserved": "proprietary",
    }
    for row in by_id(queries.licence_findings(spark, DATA)):
        text = texts[row["doc_id"]]
        assert row["families"] == ",".join(
            sorted(family for notice, family in notices.items() if notice in text)
        )
        assert row["licence"] in (row["families"] or "unknown").split(",")


def test_source_mix_is_within_tolerance_of_targets(spark, texts):
    rows = by_id(queries.source_mix(spark, DATA))
    sampled_words = Counter()
    assert {row["doc_id"]: row["size"] for row in rows} == {
        key: len(WORD.findall(text)) for key, text in texts.items()
    }
    for row in rows:
        assert row["taken"] in (0, row["size"], 2 * row["size"])
        sampled_words[row["source"], row["target"]] += row["taken"]
    assert sum(target for _, target in sampled_words) == pytest.approx(
        1.5 * sum(row["size"] for row in rows)
    )
    assert all(
        word_count == pytest.approx(target, rel=0.01)
        for (_, target), word_count in sampled_words.items()
    )


def test_main_text_matches_article_content(spark):
    def extract_article(page: str) -> str:
        blocks = re.split(
            r"</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    articles = {
        (row["page_id"], row["url"], extract_article(row["html"]))
        for row in read_rows(DATA, "pages")
    }
    assert to_multiset(queries.page_main_texts(spark, DATA)) == {
        (*row, len(row[2])): 1 for row in articles
    }


def test_packed_pieces_cover_all_document_tokens(spark, texts):
    packed_lengths = Counter()
    for row in by_id(queries.packed_pieces(spark, DATA)):
        packed_lengths[row["doc_id"], row["doc_tokens"]] += row["length"]
        if row["length"] == 1:
            assert row["ids_crc32"] == zlib.crc32(b"\2\0\0\0")
    assert sorted(doc_id for doc_id, _ in packed_lengths) == sorted(texts)
    assert all(
        token_count == length for (_, token_count), length in packed_lengths.items()
    )


def test_base_pii_spans_are_counted_hashed_and_retained(spark, texts):
    kinds = ["email", "ip", "card", "phone"]
    for row in by_id(queries.personal_data_spans(spark, DATA)):
        spans = sorted(
            find_pii_brute_force(texts[row["doc_id"]]),
            key=lambda span: (span[1], kinds.index(span[0])),
        )
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in kinds] == [
            sum(span[0] == kind for span in spans) for kind in kinds
        ]
        assert set(serialized_spans) <= set(row["spans"].split(","))
