"""The interface that jobs use to read the election tables."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame

from tallyhouse.schemas import Table


class TableSource(ABC):
    """A folder, database or catalog from which tables can be read by name."""

    @abstractmethod
    def table(self, name: str) -> DataFrame:
        """Return the current snapshot of a table. Long-running jobs must call this again to see later changes."""

    def tables(self, *names: str) -> list[DataFrame]:
        return [self.table(name) for name in names]

    def parents_of(self, table: Table) -> dict[str, DataFrame]:
        """Return the tables referenced by the foreign keys of ``table``, keyed by name."""
        return {name: self.table(name) for name in table.parents.values()}
