"""Named queries for the corpus operators. Each takes a SparkSession and a data directory and runs over a full table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    struct,
    transform,
)

from tallyhouse.llm.jaccard_join import jaccard_join
from tallyhouse.llm.licences import scan_licences, train_licence_model
from tallyhouse.llm.mixing import cyclic_weights, mix_sources, prose_weight
from tallyhouse.llm.packing import bucket_pieces, split_into_pieces
from tallyhouse.llm.personal_data import default_detector, find_personal_data
from tallyhouse.llm.pivot_search import build_pivot_table, quantize
from tallyhouse.llm.quality_classifier import (
    QualityModel,
    score_quality,
    train_quality_model,
)
from tallyhouse.llm.quality_rules import apply_quality_rules
from tallyhouse.llm.style_tree import extract_main_text
from tallyhouse.llm.tables import word_count
from tallyhouse.llm.tokenizing import resolve_tokenizer_path
from tallyhouse.llm.toxicity import score_toxicity, train_toxicity_model
from tallyhouse.session import materialize

MIX_PARAMS = {"weights": cyclic_weights((5, 2, 1)), "budget": 1.5, "max_epochs": 2}

TOKENIZER_FILENAME = "word_bpe_49k.json"
EOS_TOKEN_ID = 2

QUANTIZATION_SCALE = 64
QUERY_STRIDE = 20
NUM_NEIGHBOURS = 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labels from three of four folds."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_in_quality_holdout())
    return train_quality_model(read_corpus_table(spark, data_dir, "documents"), labels)


def licence_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's most likely confirmed licence (or ``unknown``), its paragraph and all confirmed families."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    confirmed = F.filter("licences", lambda licence: licence["is_confirmed"])
    best = array_max(
        transform(
            confirmed,
            lambda licence: struct(licence["probability"], licence.alias("it")),
        )
    )["it"]
    return scan_licences(docs, train_licence_model(docs)).select(
        "doc_id",
        coalesce(best["family"], lit("unknown")).alias("licence"),
        *(
            best[name].alias(name)
            for name in ("probability", "similarity", "start", "end")
        ),
        _join_with_commas("families"),
        (size("licences") - size(confirmed)).alias("n_unconfirmed"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic, using a model trained on four of five folds."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = in_fold(0, 5)
    model = train_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts and whether it passes the quality rules."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return apply_quality_rules(docs).select(
        "doc_id", *count_cols, "base_failed", "kept", _join_with_commas("failed_rules")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a mix of 150% of the corpus, at most two epochs per source."""
    docs = read_corpus_table(spark, data_dir, "documents")
    doc_stats = docs.select(
        "doc_id",
        "source",
        word_count("text").alias("size"),
        prose_weight("text").alias("quality"),
    )
    mixed = mix_sources(
        materialize(doc_stats), **MIX_PARAMS, size=col("size"), quality=col("quality")
    )
    return mixed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "copies",
        "quality",
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing site boilerplate."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class, based on the Jaccard similarity of five-word shingles."""
    return jaccard_join(read_corpus_table(spark, data_dir, "documents")).classes()


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each document's tokens into sequences of power-of-two length, with a checksum in place of the token ids."""
    pieces = split_into_pieces(
        read_corpus_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(TOKENIZER_FILENAME),
        EOS_TOKEN_ID,
    )
    return bucket_pieces(
        pieces.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, using the classifier from ``quality_model``."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_quality(docs, quality_model(spark, data_dir))
    return scored.select(
        "doc_id", _in_quality_holdout().alias("held_out"), "score", "predicted"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest of the ``is_certain`` spans."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    certain_spans = F.filter("spans", lambda span: span["is_certain"])

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(certain_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: str | Column) -> Column:
        return array_join(
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return find_personal_data(docs, default_detector(spark)).select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 20th embedding, return the top 20 other embeddings by inner product after quantization."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize("embedding", QUANTIZATION_SCALE).alias("vector")
    )
    return build_pivot_table(vectors).search(
        vectors.filter(col("vec_id") % QUERY_STRIDE == 0), NUM_NEIGHBOURS
    )


def _in_quality_holdout() -> Column:
    return in_fold(2, 4)


def _join_with_commas(col_name: str) -> Column:
    return array_join(col_name, ",").alias(col_name)
