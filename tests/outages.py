"""Fault injection helpers that interrupt a running job to simulate a node failure."""

from collections.abc import Callable
from pathlib import Path

from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession


class SimulatedOutage(Exception):
    pass


class OutageInjector:
    """Wrap the rename that commits each write, and fail the job right after a chosen commit."""

    def __init__(self, real_rename: Callable[[SparkSession, str, str], None]):
        self._real_rename = real_rename
        self._commits_left: dict[Path, int] = {}

    def rename(self, spark: SparkSession, source: str, target: str) -> None:
        self._real_rename(spark, source, target)
        for directory in Path(target).parents:
            if directory in self._commits_left:
                self._commits_left[directory] -= 1
                if self._commits_left[directory] <= 0:
                    raise SimulatedOutage(target)

    def interrupt(
        self, job: Callable[[], object], directory: Path, after_commits: int = 1
    ) -> bool:
        """Run ``job`` and fail it after ``after_commits`` commits in ``directory``. Return False if it ends first."""
        self._commits_left[directory] = after_commits
        try:
            job()
        except (SimulatedOutage, StreamingQueryException):
            if self._commits_left[directory] > 0:
                raise
            return True
        finally:
            del self._commits_left[directory]
        return False
