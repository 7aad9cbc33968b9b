"""Helpers for building small inputs and for comparing results."""

import json
import os
import subprocess
import sys
from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.schemas import DATASETS
from tallyhouse.specification import get_sql

OPENING = datetime(2026, 4, 14, 7, tzinfo=UTC)
OPENING_SECOND = int(OPENING.timestamp())

# Disable automatic broadcast joins and AQE partition coalescing so that small inputs exercise the same
# execution paths as large ones.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def get_test_data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def add_file(folder: Path, name: str, rows: Iterable[Mapping]) -> None:
    """Append a Parquet file to a dataset, with a later mtime than the previous files. Missing values are null."""
    dataset_dir = folder / f"{name}.parquet"
    dataset_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(dataset_dir.iterdir()))
    # Write to a hidden file and rename it so that a running stream never reads a partial file.
    staging_path = dataset_dir / "_arriving"
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(DATASETS[name])), staging_path
    )
    os.utime(staging_path, (OPENING_SECOND + file_index, OPENING_SECOND + file_index))
    staging_path.rename(dataset_dir / f"part-{file_index:05d}.parquet")


def write_folder(folder: Path, **datasets: Iterable[Mapping]) -> str:
    """Write all datasets to a data folder, leaving unspecified ones empty."""
    for name in DATASETS:
        add_file(folder, name, datasets.get(name, []))
    return str(folder)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def make_messages(*payloads: Mapping | str | None, first_offset: int = 0) -> list[dict]:
    """Build topic messages one second apart. Mappings are serialized as JSON; other payloads are left unchanged."""
    return [
        {
            "msg_offset": offset,
            "msg_time": OPENING + timedelta(seconds=offset),
            "msg_value": (
                json.dumps(payload) if isinstance(payload, Mapping) else payload
            ),
        }
        for offset, payload in enumerate(payloads, first_offset)
    ]


def ballot(
    voter_id: str | None,
    candidate_id: str | None,
    offset_seconds: int = 0,
    constituency: str | None = "K1",
) -> dict:
    return {
        "id": voter_id,
        "candidate_id": candidate_id,
        "voted_time": OPENING_SECOND + offset_seconds,
        "constituency_id": constituency,
    }


def voter(voter_id: str | None, **overrides) -> dict:
    return {
        "id": voter_id,
        "name": f"Voter {voter_id}",
        "age": 40,
        "constituency_id": "K1",
        **overrides,
    }


def candidate(
    candidate_id: str,
    party: str | None = "P1",
    constituency: str | None = "K1",
    **overrides,
) -> dict:
    return {
        "id": candidate_id,
        "name": f"Candidate {candidate_id}",
        "age": 50,
        "party_id": party,
        "constituency_id": constituency,
        **overrides,
    }


def vote(voter_id: str, candidate_id: str, offset_seconds: int = 0) -> dict:
    return {
        "voter_id": voter_id,
        "candidate_id": candidate_id,
        "voting_time": OPENING_SECOND + offset_seconds,
    }


# Two parties and two constituencies across two states.
SMALL_ELECTION = {
    "parties": [{"id": "P1", "name": "Reds"}, {"id": "P2", "name": "Blues"}],
    "constituencies": [
        {"id": "K1", "name": "Hill", "state": "North"},
        {"id": "K2", "name": "Dale", "state": "South"},
    ],
    "candidates": [candidate("c1"), candidate("c2", "P2"), candidate("c3", "P1", "K2")],
}


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def to_multiset(data: DataFrame | pa.Table, *columns: str) -> Counter:
    """Return the rows as a multiset of tuples, optionally projected to the given columns."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    projected = table.select(columns) if columns else table
    return Counter(
        tuple(_to_hashable(value) for value in row.values())
        for row in projected.to_pylist()
    )


def max_partition_size(df: DataFrame) -> int:
    return max(size for _, size in df.groupBy(spark_partition_id()).count().collect())


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def count_rows_in_subprocess(url: str, table: str) -> int:
    """Count a table's rows in the SQLite database at ``url`` from a separate process."""
    count_expr = f"sqlite3.connect({url + '?mode=ro'!r}, uri=True).execute('SELECT COUNT(*) FROM {table}').fetchone()"
    return int(
        subprocess.check_output(
            [sys.executable, "-c", f"import sqlite3; print(*{count_expr})"], timeout=60
        )
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in DATASETS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def assert_matches_sql(df: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that the DataFrame matches the query's reference SQL result in column names, types and values."""
    actual = df.toArrow()
    expected = run_sql(get_sql(query_name), data_dir)
    assert _column_types(actual) == _column_types(expected)
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    unexpected = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert not (
        unexpected or missing
    ), f"unexpected rows: {unexpected[:3]}; missing rows: {missing[:3]}"


def _column_types(table: pa.Table) -> list[tuple[str, int]]:
    return [(column.name, column.type.id) for column in table.schema]


def _to_hashable(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return tuple(value) if isinstance(value, list) else value
