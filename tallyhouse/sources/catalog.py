"""Election tables in the Spark catalog, bucketed so that ``voters`` and ``votes`` join without a shuffle."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schemas import ELECTION_TABLES
from tallyhouse.session import shuffle_partitions
from tallyhouse.sources.table_source import TableSource

# Join keys of the two large tables, as used by the turnout and results reports.
_VOTER_COLUMNS = {"voters": "id", "votes": "voter_id"}


@dataclass(frozen=True)
class Catalog(TableSource):
    """A table source backed by one ``namespace`` of the session catalog."""

    spark: SparkSession
    namespace: str

    def table(self, name: str) -> DataFrame:
        self.spark.catalog.refreshTable(f"{self.namespace}.{name}")
        return self.spark.table(f"{self.namespace}.{name}")

    def copy_from(self, source: TableSource) -> None:
        """Copy the five election tables from ``source``, failing if a table already exists.

        ``voters`` and ``votes`` are bucketed and sorted by voter id, with one file per shuffle partition.
        """
        num_buckets = shuffle_partitions(self.spark)
        self.spark.sql("CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(?)", [self.namespace])
        for name in ELECTION_TABLES:
            df = source.table(name)
            join_key = _VOTER_COLUMNS.get(name)
            if join_key is None:
                writer = df.write
            else:
                writer = (
                    df.repartition(num_buckets, join_key)
                    .write.bucketBy(num_buckets, join_key)
                    .sortBy(join_key)
                )
            writer.saveAsTable(f"{self.namespace}.{name}", format="parquet")
