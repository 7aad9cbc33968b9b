"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    regexp_count,
    struct,
    to_json,
    xxhash64,
)

from tallyhouse.operators.skew import look_up
from tallyhouse.session import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Maximum JSON-serialized size at which a computed table is broadcast.
BROADCAST_BYTES = 32 * 2**20

_HASH_RANGE = 2**52


def sanitise_text(text: str | Column) -> Column:
    """Convert text to valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(text), lit(""))


def word_count(text: str | Column) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return regexp_count(sanitise_text(text), lit(WORD_PATTERN)).cast("long")


def uniform_hash(*keys: str | Column) -> Column:
    """Hash ``keys`` to a deterministic pseudorandom number in the open interval (0, 1)."""
    return (pmod(xxhash64(*keys), lit(_HASH_RANGE)) + 0.5) / _HASH_RANGE


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return ``name``, appending underscores as needed to avoid colliding with a column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def with_struct_fields(rows: DataFrame, record: Column) -> DataFrame:
    """Expand an expensive struct expression into columns, replacing existing columns with the same names.

    Passing the struct through a generator prevents the optimizer from re-evaluating it for a downstream filter.
    """
    struct_col = unique_column_name(rows, "record")
    rows = rows.withColumn(struct_col, explode(array(record)))
    return rows.withColumns(
        {name: col(struct_col)[name] for name in rows.schema[struct_col].dataType.names}
    ).drop(struct_col)


def left_join_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join large ``rows`` with a computed lookup ``table`` that has one row per join key.

    The table's size is measured first. A small table is broadcast to avoid shuffling ``rows``; with a larger table,
    only rows with hot keys avoid the shuffle.
    """
    table = materialize(table)
    size_bytes = table.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    if size_bytes <= BROADCAST_BYTES:
        joined = rows.join(broadcast(table), list(keys), "left")
    else:
        joined = look_up(rows, table, keys, rereadable=True)
    output_columns = [
        *rows.columns,
        *(name for name in table.columns if name not in keys),
    ]
    return joined.select(
        *("`" + name.replace("`", "``") + "`" for name in output_columns)
    )


def bounded_sample(rows: DataFrame, most: int, *keys: str) -> DataFrame:
    """Sample up to ``most`` distinct keys with the smallest hashes, returning one row per key.

    Rows with hashes well above the expected cutoff are filtered at the scan, so only about twice the sample is sorted.
    """
    sample_hash = uniform_hash(lit("sample"), *keys)
    fraction = (2 * most + 100) / max(rows.count(), 1)
    return (
        rows.filter(sample_hash <= fraction)
        .dropDuplicates(list(keys))
        .orderBy(sample_hash)
        .limit(most)
    )


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, most: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for up to ``most`` documents labelled 0 or 1 in ``labels``.

    Conflicting labels resolve to 1, and duplicate ids resolve to the lexicographically smallest text.
    Only the sampled labels are broadcast, and only their texts are shuffled.
    """
    valid_labels = labels.filter(col(label).isin(0, 1) & col("doc_id").isNotNull())
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(label).cast("int").alias("label")
    )
    sampled_labels = broadcast(bounded_sample(doc_labels, most, "doc_id"))
    sampled_docs = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    return sampled_docs.groupBy("doc_id", "label").agg(
        F.min(sanitise_text("text")).alias("text")
    )
