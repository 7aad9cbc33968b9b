"""Gap-filled time series over fixed time periods.

Times are 32-bit epoch seconds, so the number of periods is bounded regardless of data volume: a few dozen for a
polling day, and fewer than five million 15-minute periods in total. This bounds both the period array and the
window partition for each key.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_set, explode, lit

from tallyhouse.session import materialize


def running_totals(
    df: DataFrame, output_col: str, key: str, period_col: str, value_col: str
) -> DataFrame:
    """Sum ``value_col`` per ``key`` for every period present in ``df``, filling missing combinations with 0.

    ``output_col`` holds the key's cumulative sum through the end of the period.
    """
    total = coalesce(F.sum(value_col), lit(0)).alias(value_col)
    period_totals = materialize(df.groupBy(key, period_col).agg(total))
    periods = period_totals.agg(collect_set(period_col)).scalar()
    spine = (
        period_totals.select(key)
        .distinct()
        .withColumn(period_col, periods)
        .withColumn(period_col, explode(period_col))
    )
    gap_filled = (
        period_totals.unionByName(spine, allowMissingColumns=True)
        .groupBy(key, period_col)
        .agg(total)
    )
    return gap_filled.withColumn(
        output_col, F.sum(value_col).over(Window.partitionBy(key).orderBy(period_col))
    )
