"""A directory containing an election's tables, recorded topics and raw input datasets."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.pace import TriggerConfig
from tallyhouse.schemas import DATASETS, ELECTION_TABLES
from tallyhouse.sources import folders
from tallyhouse.sources.stored_table import StoredTable, open_table
from tallyhouse.sources.table_source import TableSource
from tallyhouse.sources.topics import FolderTopic, stream_files

_JOURNAL_DIR = "journal"


class DataFolder(TableSource):
    """A source whose datasets are either stored tables (``<name>/``) or Parquet exports (``<name>.parquet``).

    Datasets are read with their declared schemas, so query planning does not open any files.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def table(self, name: str) -> DataFrame:
        stored_table = self.stored(name)
        if stored_table.commits():
            return stored_table.read()
        return self.spark.read.schema(DATASETS[name]).parquet(self._export(name))

    def has(self, name: str) -> bool:
        return bool(
            self.stored(name).commits()
            or folders.list_names(self.spark, self._export(name))
        )

    def stored(self, name: str) -> StoredTable:
        """Return the dataset as a writable table."""
        key = ELECTION_TABLES[name].key if name in ELECTION_TABLES else ()
        return StoredTable(self.spark, f"{self.path}/{name}", DATASETS[name], key)

    def working_copy(self, name: str, source: TableSource) -> StoredTable:
        """Return the dataset as a writable table, initializing it from ``source`` if it has no commits."""
        stored_table = self.stored(name)
        if not stored_table.commits():
            stored_table.replace(source.table(name))
        return stored_table

    def journal(self, name: str, schema: StructType) -> StoredTable:
        """Return a write-ahead log, where a job records planned table changes so that a restart can complete them."""
        return StoredTable(self.spark, f"{self.path}/{_JOURNAL_DIR}/{name}", schema)

    def clear_journals(self) -> None:
        """Truncate all journals. This is required when the tables they refer to are rebuilt."""
        for name in folders.list_names(self.spark, f"{self.path}/{_JOURNAL_DIR}"):
            with suppress(FileNotFoundError):
                open_table(self.spark, f"{self.path}/{_JOURNAL_DIR}/{name}").clear()

    def topic(self, name: str) -> FolderTopic:
        return FolderTopic(self.spark, self._files(name))

    def stream(self, name: str, pace: TriggerConfig = TriggerConfig()) -> DataFrame:
        """Read an append-only dataset as a stream."""
        return stream_files(self.spark, self._files(name), DATASETS[name], pace)

    def _export(self, name: str) -> str:
        return f"{self.path}/{name}.parquet"

    def _files(self, name: str) -> str:
        """Return the root path of the dataset's files, raising ``ValueError`` if it is not append-only."""
        stored_table = self.stored(name)
        commits = stored_table.commits()
        if any(commit.kind != "append" for commit in commits[1:]):
            raise ValueError(
                f"{stored_table.path} has been rewritten, so its files cannot be followed as a log"
            )
        return stored_table.path if commits else self._export(name)
