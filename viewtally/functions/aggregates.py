"""Aggregate expressions with null-safe defaults for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, when, zeroifnull


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return zeroifnull(F.sum(column))


def totals(*col_names: str) -> list[Column]:
    """Return the null-safe sum of each column, aliased to its original name."""
    return [total(col_name).alias(col_name) for col_name in col_names]


def totals_by_hour(col_name: str) -> Column:
    """Return an array of 24 sums of a column, one per ``hour`` of the day."""
    return array(
        *(total(when(col("hour") == hour, col(col_name))) for hour in range(24))
    )
