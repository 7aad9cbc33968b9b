"""Reference SQL for the named queries, in the DuckDB dialect.

Each ``<query>.sql`` is stored next to the query's code. It is written for clarity rather than scale, and the tests
validate the Spark job against it. A statement can include another as a subquery with a ``{name}`` placeholder.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql(name: str) -> bool:
    """Return whether ``name`` has reference SQL. Queries using random sampling, sketches or ML models have none."""
    return name in _files()


def get_sql(name: str) -> str:
    """Return the SQL for ``name`` with placeholders recursively inlined, so it references only the datasets."""
    return re.sub(
        r"\{(\w+)\}",
        lambda match: f"(\n{get_sql(match[1])})",
        _files()[name].read_text(encoding="utf-8"),
    )
