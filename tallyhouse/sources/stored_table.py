"""Parquet tables with atomic commits, so failed or retried jobs leave no partial or duplicate output.

Every write goes to a hidden staging directory that is then renamed to ``commit=<number>-<kind>-<token>``, so
readers never see a partial write. Like Spark's streaming checkpoints, this requires a file system with atomic
renames and a single writer at a time.

Commits before the latest ``replace`` are no longer read. A streaming job deletes the oldest superseded commits
that it wrote during the current run, which bounds the number of directories. No other commits are ever deleted.
"""

import logging
import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, split, struct
from pyspark.sql.types import StructField, StructType

from tallyhouse.schemas import TEXT, build_schema
from tallyhouse.sources import folders

# Compact a table every COMPACT_AFTER delta commits (those merged by key on read) if their size has reached
# COMPACTION_RATIO of the base size. Smaller deltas are compacted after COMPACT_AFTER**2 commits.
COMPACT_AFTER = 16
COMPACTION_RATIO = 0.25

# Number of superseded commits to retain for in-flight readers and batch retries.
KEPT_SUPERSEDED = 24

_COMMIT_FOLDER = re.compile(r"commit=(\d+)-(replace|append|upsert|retract)-([\w-]+)")

# A streaming query id and a batch id. Only the last batch is ever retried, so these tokens need not be retained.
_BATCH_TOKEN = re.compile(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}-\d+")

# Column metadata flag that marks the key columns in the schema Spark saves in each file.
_IN_KEY = "in_key"

_log = logging.getLogger(__name__)


class Commit(NamedTuple):
    """Metadata of a completed write, as encoded in its directory name."""

    number: int
    kind: str
    token: str

    @property
    def folder(self) -> str:
        return f"commit={self.number:010d}-{self.kind}-{self.token}"


class StoredTable:
    """A Parquet table at ``path``. ``upsert`` and ``retract`` require a ``key``, matched with null-safe equality.

    A write may carry an idempotency ``token``, such as a micro-batch identifier. A write whose token is already
    committed is skipped, which makes it safe to retry.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = list(key)
        self._own_commits: list[Commit] = []

    def replace(self, rows: DataFrame, token: str | None = None) -> None:
        """Overwrite the table with ``rows``."""
        self._write(rows, "replace", token)

    def clear(self) -> None:
        """Truncate the table, preserving its schema."""
        self.replace(self.rows_of())

    def append(
        self, rows: DataFrame, token: str | None = None, min_number: int = 0
    ) -> None:
        """Append ``rows`` in a commit numbered at least ``min_number``. In a keyed table, their keys must be new."""
        self._write(rows, "append", token, min_number)

    def append_or_set_aside(
        self, rows: DataFrame, condition: Column, unmatched_path: str
    ) -> DataFrame:
        """Append the rows matching ``condition`` and overwrite the table at ``unmatched_path`` with the rest.

        Both outputs are written in a single pass and contain all columns of ``rows``. Returns the unmatched rows.
        """
        unmatched_table = StoredTable(self.spark, unmatched_path, rows.schema)
        staging = self._new_staging()
        rows.select(
            *map(self._as_stored, rows.schema), condition.alias("own")
        ).write.partitionBy("own").parquet(staging)
        for table, partition, kind in (
            (self, "own=true", "append"),
            (unmatched_table, "own=false", "replace"),
        ):
            if partition in folders.list_names(self.spark, staging):
                folders.create(self.spark, table.path)
                table._commit(f"{staging}/{partition}", table.commits(), kind, None)
            elif table is unmatched_table:
                table.clear()
        folders.remove_owned_folder(self.spark, staging)
        return unmatched_table.read()

    def upsert(self, rows: DataFrame, token: str | None = None) -> None:
        """Insert or update ``rows`` by key. The input must have one row per key."""
        self._write(rows, "upsert", token)

    def retract(self, rows: DataFrame, token: str | None = None) -> None:
        """Delete the stored rows whose keys appear in ``rows``."""
        self._write(rows, "retract", token)

    def read(self) -> DataFrame:
        """Return a snapshot of the table, unaffected by later writes and readable while its commits are retained."""
        base, deltas = _split_active_commits(self.commits())
        if not deltas:
            return self.rows_of(*base)
        latest_row = max_by(struct("*"), "commit").alias("last")
        changes_df = (
            self._scan(deltas).groupBy(*self.key).agg(latest_row).select("last.*")
        )
        join_condition = [
            col(f"old.{name}").eqNullSafe(col(f"new.{name}")) for name in self.key
        ]
        unchanged_df = (
            self.rows_of(*base)
            .alias("old")
            .join(changes_df.alias("new"), join_condition, "left_anti")
        )
        is_retraction = split("commit", "-")[1] == "retract"
        return unchanged_df.unionByName(
            changes_df.filter(~is_retraction).drop("commit")
        )

    def commits(self) -> list[Commit]:
        """List the table's commits, oldest first."""
        matches = map(
            _COMMIT_FOLDER.fullmatch, folders.list_names(self.spark, self.path)
        )
        return [Commit(int(match[1]), match[2], match[3]) for match in matches if match]

    def commits_missing_from(self, other: "StoredTable") -> list[Commit]:
        """Return the active append commits not yet applied to ``other``, matched by token."""
        applied_tokens = {commit.token for commit in other.commits()}
        base, deltas = _split_active_commits(self.commits())
        return [
            commit
            for commit in base + deltas
            if commit.kind == "append" and commit.token not in applied_tokens
        ]

    def rows_of(self, *commits: Commit) -> DataFrame:
        """Return the rows written by the given commits."""
        if commits:
            return self._scan(commits).drop("commit")
        null_columns = [
            lit(None).cast(column.dataType).alias(column.name) for column in self.schema
        ]
        return self.spark.range(1).select(*null_columns).limit(0)

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        reader = self.spark.read.schema(build_schema(self.schema, commit=TEXT)).option(
            "basePath", self.path
        )
        return reader.parquet(*(f"{self.path}/{commit.folder}" for commit in commits))

    def _as_stored(self, column: StructField) -> Column:
        metadata = {_IN_KEY: column.name in self.key}
        return (
            col(column.name).cast(column.dataType).alias(column.name, metadata=metadata)
        )

    def _new_staging(self) -> str:
        return f"{self.path}/_staging/{uuid.uuid4().hex}"

    def _write(
        self, rows: DataFrame, kind: str, token: str | None, min_number: int = 0
    ) -> None:
        if kind in ("upsert", "retract") and not self.key:
            raise ValueError(
                f"cannot {kind}: the table at {self.path} was opened without a key"
            )
        if token and not _COMMIT_FOLDER.fullmatch(Commit(0, kind, token).folder):
            raise ValueError(
                f"a token may hold only letters, digits, '_' and '-': {token!r}"
            )
        commits = self.commits()
        if all(commit.token != token for commit in commits):
            staging = self._new_staging()
            rows.select(*map(self._as_stored, self.schema)).write.parquet(staging)
            self._commit(staging, commits, kind, token, min_number)

    def _commit(
        self,
        staging: str,
        history: list[Commit],
        kind: str,
        token: str | None,
        min_number: int = 0,
    ) -> None:
        commit = Commit(
            max(history[-1].number + 1 if history else 0, min_number),
            kind,
            token or uuid.uuid4().hex,
        )
        folders.rename(self.spark, staging, f"{self.path}/{commit.folder}")
        _log.info("wrote %s/%s", self.path, commit.folder)
        if not token or _BATCH_TOKEN.match(token):
            self._own_commits.append(commit)

        base, deltas = _split_active_commits([*history, commit])
        if kind == "replace":
            superseded = [
                own_commit
                for own_commit in self._own_commits
                if own_commit.number < commit.number
            ]
            for expired_commit in superseded[
                : max(len(superseded) - KEPT_SUPERSEDED, 0)
            ]:
                folders.remove_owned_folder(
                    self.spark, f"{self.path}/{expired_commit.folder}"
                )
                self._own_commits.remove(expired_commit)
        elif deltas and len(deltas) % COMPACT_AFTER == 0:
            if len(deltas) >= COMPACT_AFTER**2 or self._size(
                deltas
            ) >= COMPACTION_RATIO * self._size(base):
                self.replace(self.read())

    def _size(self, commits: Sequence[Commit]) -> int:
        return sum(
            folders.size(self.spark, f"{self.path}/{commit.folder}")
            for commit in commits
        )


def _split_active_commits(
    commits: Sequence[Commit],
) -> tuple[list[Commit], list[Commit]]:
    """Split the commits from the latest ``replace`` onward into base commits (unioned) and deltas (merged by key)."""
    base, deltas = [], []
    for commit in commits:
        if commit.kind == "replace" or (
            commit.kind == "upsert" and not base and not deltas
        ):
            base, deltas = [commit], []
        elif commit.kind == "append" and not deltas:
            base.append(commit)
        else:
            deltas.append(commit)
    return base, deltas


def save_table(rows: DataFrame, path: str, token: str | None = None) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and return a DataFrame that reads them back."""
    table = StoredTable(rows.sparkSession, path, rows.schema)
    table.replace(rows, token)
    return table.read()


def is_written(spark: SparkSession, path: str) -> bool:
    """Return whether the table at ``path`` has at least one commit."""
    return bool(StoredTable(spark, path, StructType()).commits())


def load_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored table at ``path``."""
    return open_table(spark, path).read()


def open_table(spark: SparkSession, path: str) -> StoredTable:
    """Open an existing table, inferring its schema and key from the latest commit."""
    commits = StoredTable(spark, path, StructType()).commits()
    if not commits:
        raise FileNotFoundError(f"no table has been written at {path}")
    schema = spark.read.parquet(f"{path}/{commits[-1].folder}").schema
    return StoredTable(
        spark,
        path,
        schema,
        key=[column.name for column in schema if column.metadata.get(_IN_KEY)],
    )
