"""Numeric column expressions for rounding, ratios and sort keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, call_function, col, pmod, when


def floor_to_multiple(value: Column, step: int) -> Column:
    """Round ``value`` down to a multiple of ``step``. Negative values round towards negative infinity."""
    bigint_value = value.cast("bigint")
    return bigint_value - pmod(bigint_value, step)


def age_decade() -> Column:
    """Round the ``age`` column down to a multiple of ten."""
    return floor_to_multiple(col("age"), 10).try_cast("int").alias("age_decade")


def descending_sort_key(column: str) -> Column:
    """Return an ascending sort key that puts the largest integer first. Unlike negation, it cannot overflow."""
    return bitwise_not(column)


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded half up to one decimal place, or null if ``total`` is 0.

    Rounding uses integer arithmetic because floating-point error can make an exact tie round the wrong way.
    """
    abs_part = F.abs(part.cast("decimal(30,0)"))
    abs_total = F.abs(total.cast("decimal(30,0)"))
    tenths = call_function("div", abs_part * 2000 + abs_total, abs_total * 2)
    return when(
        total != 0, when((part < 0) == (total < 0), tenths).otherwise(-tenths) / 10
    )
