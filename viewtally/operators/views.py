"""Read, validate and aggregate the page views used by reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, substring, timestamp_seconds

from viewtally.config import ValidationRules, WindowRules
from viewtally.functions.pages import extract_page
from viewtally.functions.times import add_seconds, floor_timestamp
from viewtally.functions.validation import is_valid, verdict
from viewtally.sources.tables import read_table


def valid_views(
    events: DataFrame, rules: ValidationRules = ValidationRules()
) -> DataFrame:
    """Return the events that pass validation, adding ``event_ts`` as the timestamp ``event_time``."""
    return events.filter(is_valid(rules=rules)).withColumn(
        "event_time", timestamp_seconds("event_ts")
    )


def rejected_views(
    events: DataFrame, rules: ValidationRules = ValidationRules()
) -> DataFrame:
    """Return the events that fail validation, with the rejection reason in ``verdict``."""
    return events.filter(~is_valid(rules=rules)).withColumn(
        "verdict", verdict(rules=rules)
    )


def read_valid_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid rows of the ``page_views`` table."""
    return valid_views(read_table(spark, data_dir, "page_views"))


def page_visits(valid_df: DataFrame) -> DataFrame:
    """Add ``page`` to valid views, dropping rows where it would be empty."""
    # Filter on the first character to avoid extracting the page twice.
    has_page = ~substring("webpage", 1, 1).isin("", "?", "#")
    return valid_df.filter(has_page).withColumn("page", extract_page("webpage"))


def window_counts(valid_df: DataFrame, minutes: int = 1) -> DataFrame:
    """Count valid views per postcode and tumbling window, including late arrivals."""
    length_s = WindowRules(minutes).length_s
    window_end = add_seconds("window_start", length_s).alias("window_end")
    return (
        valid_df.groupBy(
            "postcode", floor_timestamp("event_time", length_s).alias("window_start")
        )
        .agg(count("*").alias("view_count"))
        .select("postcode", "window_start", window_end, "view_count")
    )
