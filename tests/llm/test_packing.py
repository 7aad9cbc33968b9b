import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import tokenizing
from tallyhouse.llm.packing import (
    split_into_powers_of_two,
    pack_documents,
    write_buckets,
)
from tallyhouse.llm.tokenizing import text_encoder, resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    by_id,
    make_documents,
    prose,
    with_clashing_columns,
)
from tests.support import to_multiset, get_physical_plan

WORD_BPE = resolve_tokenizer_path("word_bpe_49k.json")
EOS_TOKEN_ID = 2


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(WORD_BPE)


def test_splits_lengths_into_powers_of_two():
    doc_indices, lengths = split_into_powers_of_two(np.array([1, 8, 21, 7]), 8)
    assert list(zip(doc_indices, lengths)) == [
        (0, 1),
        (1, 8),
        (2, 8),
        (2, 8),
        (2, 4),
        (2, 1),
        (3, 4),
        (3, 2),
        (3, 1),
    ]


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_sequences_reconstruct_document_tokens(spark, vocabulary):
    rng = random.Random(5)
    path = resolve_tokenizer_path(vocabulary)
    texts = [
        *EDGE_CASE_TEXTS,
        "an <|endoftext|> inside",
        *(prose(rng, size) for size in (3, 40, 900, 30_000)),
    ]
    sequences = by_id(
        pack_documents(make_documents(spark, texts), path, EOS_TOKEN_ID), "sequence_id"
    )
    assert [row["sequence_id"] for row in sequences] == list(range(len(sequences)))
    lengths = [row["length"] for row in sequences]
    assert lengths == sorted(lengths, reverse=True)
    assert set(lengths) <= {2**power for power in range(13)} and lengths[0] == 4096

    rebuilt = defaultdict(list)
    for row in sorted(sequences, key=lambda row: row["start"]):
        assert (row["start"], row["offset"], 4 * row["length"]) == (
            len(rebuilt[row["doc_id"]]),
            0,
            len(row["ids"]),
        )
        rebuilt[row["doc_id"]] += np.frombuffer(row["ids"], "<u4").tolist()
    expected = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    assert rebuilt == {
        doc_id: [*encoding.ids, EOS_TOKEN_ID]
        for doc_id, encoding in enumerate(expected)
    }
    assert all(row["doc_tokens"] == len(rebuilt[row["doc_id"]]) for row in sequences)


def test_per_word_encoding_matches_full_text_encoding(tokenizer, monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHED_WORDS", 50)
    encoder = text_encoder(tokenizer.to_str())
    edge_case_fragments = st.sampled_from(
        [
            " ",
            "\n",
            "\x1c",
            "\x85",
            "\xa0",
            "\u0301",
            "'s",
            "<|endoftext|>",
            "ab" * 11,
            *"'ΣİaB1~.,!#\0",
        ]
    )

    @settings(max_examples=500, deadline=None, derandomize=True, database=None)
    @given(st.lists(edge_case_fragments | st.text(max_size=5)).map("".join))
    def assert_encodings_match(text):
        assert (
            encoder.encode(pa.array([text]))[0].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )

    assert_encodings_match()


def test_writes_buckets_partitioned_by_length_without_shuffle(spark, tmp_path):
    sequences = pack_documents(
        make_documents(spark, ["a b c d e f", "a"]),
        WORD_BPE,
        EOS_TOKEN_ID,
        max_length=2,
    )
    assert "hashpartitioning" not in get_physical_plan(sequences)
    write_buckets(sequences, str(tmp_path / "buckets"))
    assert sorted(path.name for path in tmp_path.glob("buckets/length=*")) == [
        "length=1",
        "length=2",
    ]
    assert to_multiset(spark.read.parquet(str(tmp_path / "buckets")), "length") == {
        (2,): 4,
        (1,): 1,
    }


def test_handles_duplicate_rows_clashing_columns_and_empty_input(spark):
    docs = spark.createDataFrame(
        [(None, "a"), (7, "a"), (7, "a")], "doc_id long, text string"
    )
    docs = with_clashing_columns(docs, "length", "start", "texts", "doc_ids")
    sequences = pack_documents(docs, WORD_BPE, EOS_TOKEN_ID)
    assert to_multiset(sequences, "doc_id", "length") == {(None, 2): 1, (7, 2): 2}
    assert set(to_multiset(sequences, "sequence_id")) == {(0,), (1,), (2,)}
    assert pack_documents(docs.limit(0), WORD_BPE, EOS_TOKEN_ID).collect() == []
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(docs, WORD_BPE, EOS_TOKEN_ID, max_length=100)
