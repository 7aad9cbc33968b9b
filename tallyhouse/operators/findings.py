"""Evaluate multiple row-level checks in a single pass."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, struct, when


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; the result is false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def explode_findings(
    df: DataFrame,
    keep_cols: Sequence[str],
    checks: Sequence[tuple[Column, list[Column]]],
) -> DataFrame:
    """Return one row per input row and matching check, with ``keep_cols`` and the check's output columns.

    Each check is a condition paired with output columns, whose names and types must be the same for all checks. Most
    rows match no condition, so they are filtered out before the findings array is built.
    """
    flagged = df.filter(any_of(condition for condition, _ in checks))
    findings = array(
        *(when(condition, struct(*columns)) for condition, columns in checks)
    )
    exploded = flagged.select(*keep_cols, explode(findings).alias("_finding"))
    return exploded.filter(col("_finding").isNotNull()).select(*keep_cols, "_finding.*")
