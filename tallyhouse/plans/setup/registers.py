"""Ingestion of the party and constituency register files, each of which contains a JSON array."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, forall, isnotnull, lit, posexplode, when
from pyspark.sql.types import ArrayType

from tallyhouse.operators.decoding import with_decoded_json
from tallyhouse.schemas import TEXT, build_schema
from tallyhouse.session import new_work_folder
from tallyhouse.sources import open_data
from tallyhouse.sources.stored_table import save_table

REGISTER_ENTRY = build_schema(id=TEXT, name=TEXT, state=TEXT)


def load_register_files(spark: SparkSession, path: str, list_kind: str) -> DataFrame:
    """Read the JSON files at ``path`` (a file, directory or glob) as ``register_files`` rows.

    Spark skips zero-length files, so they produce no rows.
    """
    return spark.read.text(path, wholetext=True).select(
        col("_metadata.file_name").alias("file_name"),
        lit(list_kind).alias("list_kind"),
        col("value").alias("file_text"),
    )


def parse_register_entries(files: DataFrame) -> DataFrame:
    """Explode each readable file into one row per entry, numbered from 1 per file. Entries are not validated."""
    entries = _with_entries(files).select(
        "file_name", "list_kind", posexplode("entries").alias("index", "entry")
    )
    return entries.select(
        "file_name", (col("index") + 1).alias("entry_no"), "list_kind", "entry.*"
    )


def find_unreadable_files(files: DataFrame) -> DataFrame:
    """Return the files that are empty, truncated or otherwise not a JSON array of objects."""
    return (
        _with_entries(files)
        .filter(col("entries").isNull())
        .select("file_name", "list_kind")
    )


def import_register(files: DataFrame, output_dir: str) -> DataFrame:
    """Return the parsed register entries and record unreadable files in ``<output_dir>/unreadable_files``."""
    save_table(find_unreadable_files(files), f"{output_dir}/unreadable_files")
    return parse_register_entries(files)


def _with_entries(files: DataFrame) -> DataFrame:
    decoded = with_decoded_json(
        files, "entries", "file_text", ArrayType(REGISTER_ENTRY)
    )
    return decoded.withColumn(
        "entries", when(forall("entries", isnotnull), col("entries"))
    )


def read_register_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the party and constituency register entries as typed rows."""
    files = open_data(spark, data_dir).table("register_files")
    return import_register(files, new_work_folder(spark, "register"))
