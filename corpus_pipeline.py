"""Build training sequences from raw documents: filter, deduplicate, redact, mix and pack.

Run it as ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT``. ``DATA_DIR`` contains ``documents.parquet`` and
``labels.parquet``, and ``OUTPUT`` is a new directory that gets one subdirectory per sequence length.

Every stage takes ``(spark, docs, sf_dir)``, and all but the last preserve the input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size, struct, when

from tallyhouse.llm.jaccard_join import drop_near_duplicates
from tallyhouse.llm.mixing import mix_sources, explode_epochs
from tallyhouse.llm.packing import pack_documents, write_buckets
from tallyhouse.llm.personal_data import default_detector, redact_personal_data
from tallyhouse.llm.quality_classifier import score_quality
from tallyhouse.llm.queries import (
    EOS_TOKEN_ID,
    MIX_PARAMS,
    TOKENIZER_FILENAME,
    quality_model,
    read_corpus_table,
)
from tallyhouse.llm.tokenizing import resolve_tokenizer_path
from tallyhouse.session import build_session, new_work_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labelled documents in ``sf_dir``."""
    scored_df = score_quality(
        _select_with_original_row(docs, "text"), quality_model(spark, sf_dir)
    )
    return scored_df.filter(col("predicted") == 1).select("original.*")


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def redact_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with tags and update ``n_chars``. Documents with no PII or with null text are unchanged."""
    redacted_df = redact_personal_data(
        _select_with_original_row(docs, "text"), default_detector(spark)
    )
    redacted_doc = col("original").withField("text", col("redacted"))
    if "n_chars" in docs.columns:
        redacted_doc = redacted_doc.withField(
            "n_chars", length("redacted").cast(docs.schema["n_chars"].dataType)
        )
    return redacted_df.select(
        when(size("spans") > 0, redacted_doc).otherwise(col("original")).alias("doc")
    ).select("doc.*")


def mix_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source mix, emitting zero, one or two rows per document."""
    return explode_epochs(
        mix_sources(
            _select_with_original_row(docs, "doc_id", "source", "text"), **MIX_PARAMS
        )
    ).select("original.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack them into sequences, each with its token ``ids`` and their CRC32 checksum."""
    return pack_documents(
        docs, resolve_tokenizer_path(TOKENIZER_FILENAME), EOS_TOKEN_ID
    ).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("jaccard_join", keep_one_of_each_class),
    ("personal_data", redact_documents),
    ("source_mix", mix_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared work directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    work_dir = new_work_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{name}")
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output")
    args = parser.parse_args()
    write_buckets(run(build_session(), args.data_dir), args.output)


def _select_with_original_row(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus the full row as an ``original`` struct, so added columns cannot overwrite the input."""
    return docs.select(*columns, struct("*").alias("original"))


if __name__ == "__main__":
    main()
