"""Helpers for inspecting every physical plan a job executes, including those of intermediate actions."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from tests.support import get_physical_plan

# Plan nodes that compare all pairs of rows or call Python row by row.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)

_ACTIONS = {
    DataFrame: ("checkpoint", "collect", "count", "isEmpty", "toArrow"),
    DataFrameWriter: ("parquet", "jdbc"),
}


def assert_scalable(plan: str) -> None:
    unscalable_nodes = [node for node in UNSCALABLE_OPERATORS if node in plan]
    assert not unscalable_nodes, f"the plan has {unscalable_nodes}"


@contextmanager
def watching_plans(see: Callable[[str], None]) -> Iterator[None]:
    """Call ``see`` with the physical plan of every write, checkpoint and action, in any thread, before it runs."""

    def wrap_action(action: Callable) -> Callable:
        def wrapper(instance, *args, **kwargs):
            see(
                get_physical_plan(
                    instance._df if isinstance(instance, DataFrameWriter) else instance
                )
            )
            return action(instance, *args, **kwargs)

        return wrapper

    with ExitStack() as patches:
        for cls, method_names in _ACTIONS.items():
            for name in method_names:
                patches.enter_context(
                    patch.object(cls, name, wrap_action(getattr(cls, name)))
                )
        yield
