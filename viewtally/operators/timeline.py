"""Operators for tables with one row per minute or hour.

Their size depends on the time range, not the traffic: a year of minutes is half a million rows at any volume.
That makes ordinary window functions safe to use once the traffic has been aggregated.
"""

from pyspark.sql import DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql.functions import col, expr, unix_seconds

from viewtally.functions.aggregates import totals
from viewtally.functions.times import MINUTE, floor_timestamp
from viewtally.operators.frames import explode_range


def group_by_minute(df: DataFrame, time_col: str, *keys: str) -> GroupedData:
    """Group rows by ``keys`` and by the minute of ``time_col``, aliased as ``minute_start``."""
    return df.groupBy(*keys, floor_timestamp(time_col, MINUTE).alias("minute_start"))


def cumulative_window(time_col: str, *keys: str) -> WindowSpec:
    """Return a window spec covering the current row and all preceding rows."""
    return (
        Window.partitionBy(*keys)
        .orderBy(time_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def trailing_minutes_window(
    time_col: str, start: int, end: int, *keys: str
) -> WindowSpec:
    """Return a window spec from ``start`` through ``end`` minutes before the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(unix_seconds(time_col))
        .rangeBetween(-start * MINUTE, -end * MINUTE)
    )


def fill_missing_minutes(counts: DataFrame) -> DataFrame:
    """Sum the counts per ``minute_start`` and zero-fill any gaps between the first and last minute."""
    measures = [name for name in counts.columns if name != "minute_start"]
    minute_totals = (
        counts.groupBy(expr(f"unix_seconds(minute_start) div {MINUTE}").alias("first"))
        .agg(*totals(*measures))
        .withColumn(
            "last", expr("coalesce(lead(first) OVER (ORDER BY first) - 1, first)")
        )
    )
    return explode_range(minute_totals, "minute", col("first"), col("last")).selectExpr(
        f"timestamp_seconds(minute * {MINUTE}) AS minute_start",
        *(f"if(minute = first, {name}, 0) AS {name}" for name in measures),
    )
