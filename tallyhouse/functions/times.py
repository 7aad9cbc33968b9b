"""Time bucketing expressions, computed from epoch seconds so they are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    pmod,
    timestamp_seconds,
)

from tallyhouse.functions.numbers import floor_to_multiple

MINUTE = 60
QUARTER_HOUR = 15 * MINUTE
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def period_start(epoch_seconds: Column, period_seconds: int) -> Column:
    """Return the start timestamp of the UTC-aligned window of ``period_seconds`` that contains ``epoch_seconds``."""
    return timestamp_seconds(floor_to_multiple(epoch_seconds, period_seconds))


def hour_label(epoch_seconds: Column) -> Column:
    """The instant's UTC hour as text fit for a folder name, such as ``2026-04-14T07``."""
    day = date_from_unix_date(floor(epoch_seconds / DAY).cast("int"))
    hour = floor(pmod(epoch_seconds, lit(DAY)) / HOUR)
    return concat(day.cast("string"), lit("T"), lpad(hour.cast("string"), 2, "0"))
