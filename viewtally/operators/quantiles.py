"""Exact percentiles computed without collecting a group's values into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from viewtally.functions.aggregates import total
from viewtally.operators.frames import materialize
from viewtally.operators.ordered_scan import sum_fold, with_prefix_scan


def cumulative_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's distinct values with ``frequency``, cumulative count ``at_most`` and ``group_size``."""
    histogram = materialize(
        df.groupBy(*keys, value_col).agg(count("*").alias("frequency"))
    )
    group_sizes = histogram.groupBy(*keys).agg(F.sum("frequency").alias("group_size"))
    return (
        with_prefix_scan(histogram, keys, [value_col], below=sum_fold("frequency"))
        .withColumn("at_most", expr("coalesce(below, 0) + frequency"))
        .join(group_sizes, list(keys))
    )


def histogram_percentile(value_col: str, percent: int) -> Column:
    """Return the smallest value in a cumulative histogram with at least ``percent`` of the rows at or below it."""
    return F.min(
        when(100 * col("at_most") >= percent * col("group_size"), col(value_col))
    )


def count_above(value_col: str, threshold: int) -> Column:
    """Sum the histogram frequencies of values above ``threshold``."""
    return total(when(col(value_col) > threshold, col("frequency")))
