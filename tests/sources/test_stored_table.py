import uuid

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit, sha1

from tallyhouse.schemas import INT, TEXT, build_schema
from tallyhouse.sources import StoredTable, stored_table
from tallyhouse.sources.stored_table import load_table, save_table
from tests.support import to_multiset

SCHEMA = build_schema(key=TEXT, value=INT)

WRITES = st.tuples(
    st.sampled_from(["replace", "append", "upsert", "retract"]),
    st.dictionaries(st.sampled_from(["a", "b", "", None]), st.integers(0, 9)),
)


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(
        spark, str(tmp_path / "a table, with spaces"), SCHEMA, key=["key"]
    )


def rows(spark, **values):
    return spark.createDataFrame(list(values.items()), SCHEMA).coalesce(1)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(st.lists(WRITES, min_size=3, max_size=5))
def test_writes_match_dict_model(spark, tmp_path_factory, writes):
    table, expected = (
        StoredTable(spark, str(tmp_path_factory.mktemp("table")), SCHEMA, key=["key"]),
        {},
    )
    for operation, values in writes:
        if operation == "append":
            values = {
                key: value for key, value in values.items() if key not in expected
            }
        getattr(table, operation)(spark.createDataFrame(list(values.items()), SCHEMA))
        if operation == "retract":
            expected = {
                key: value for key, value in expected.items() if key not in values
            }
        else:
            expected = values if operation == "replace" else expected | values
    assert to_multiset(table.read()) == dict.fromkeys(expected.items(), 1)


def test_skips_write_with_duplicate_idempotency_token(spark, table):
    table.append(rows(spark, a=1), "batch-1")
    table.clear()
    table.append(rows(spark, a=1), "batch-1")
    assert table.read().isEmpty()


def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, table):
    table.replace(rows(spark, a=1))
    failing_df = spark.range(8).select(
        lit("b").alias("key"), assert_true(col("id") < 7).alias("value")
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df, "second")
    assert to_multiset(table.read()) == {("a", 1): 1}
    table.replace(rows(spark, b=2), "second")
    assert to_multiset(table.read()) == {("b", 2): 1}


def test_read_snapshot_is_isolated_from_later_writes(spark, table):
    table.replace(rows(spark, a=1))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("value", col("value") + 1))
    assert (to_multiset(snapshot_df), to_multiset(table.read())) == (
        {("a", 1): 1},
        {("a", 2): 1},
    )


def test_compacts_upserts_after_threshold(spark, table, monkeypatch):
    monkeypatch.setattr(stored_table, "COMPACT_AFTER", 2)
    for values in ({"a": 1, "b": 1}, {"a": 2}, {"c": 3}):
        table.upsert(rows(spark, **values))
    assert table.commits()[-1].kind == "replace"
    assert to_multiset(table.read()) == {("a", 2): 1, ("b", 1): 1, ("c", 3): 1}


def test_defers_compaction_for_small_upserts_to_large_table(spark, table, monkeypatch):
    monkeypatch.setattr(stored_table, "COMPACT_AFTER", 2)
    table.replace(
        spark.range(5000).select(
            sha1(col("id").cast("string")).alias("key"), lit(0).alias("value")
        )
    )
    for value in range(4):
        table.upsert(rows(spark, a=value))
    assert [commit.kind for commit in table.commits()] == [
        "replace",
        *["upsert"] * 4,
        "replace",
    ]


def test_writer_removes_only_its_own_superseded_batches(spark, table, monkeypatch):
    monkeypatch.setattr(stored_table, "KEPT_SUPERSEDED", 1)
    stream_id = uuid.uuid4()
    StoredTable(spark, table.path, SCHEMA).replace(rows(spark, a=0), f"{stream_id}-0")
    table.replace(rows(spark, a=0), "opening")
    for batch_id in range(1, 6):
        table.replace(rows(spark, a=batch_id), f"{stream_id}-{batch_id}")
    assert [commit.token for commit in table.commits()] == [
        f"{stream_id}-0",
        "opening",
        f"{stream_id}-4",
        f"{stream_id}-5",
    ]
    assert to_multiset(table.read()) == {("a", 5): 1}


def test_loads_table_without_explicit_schema_or_key(spark, table, tmp_path):
    saved_df = save_table(rows(spark, a=1), str(tmp_path / "saved"))
    assert (
        to_multiset(load_table(spark, str(tmp_path / "saved")))
        == to_multiset(saved_df)
        == {("a", 1): 1}
    )
    table.upsert(rows(spark, a=1))
    table.upsert(rows(spark, a=2))
    assert to_multiset(load_table(spark, table.path)) == {("a", 2): 1}


def test_raises_on_missing_table_invalid_token_or_upsert_without_key(spark, table):
    with pytest.raises(FileNotFoundError):
        load_table(spark, table.path)
    with pytest.raises(ValueError, match="token"):
        table.append(rows(spark, a=1), "../elsewhere")
    with pytest.raises(ValueError, match="without a key"):
        StoredTable(spark, table.path, SCHEMA).upsert(rows(spark, a=1))
