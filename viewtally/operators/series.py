"""Operators for monitoring time series, keyed by deployment, node and metric."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from viewtally.operators.frames import materialize
from viewtally.operators.ordered_scan import max_fold, last_value_fold, with_prefix_scan

SERIES = ("deployment", "node", "metric")

UPTIME = "uptime_ms"
CHECKPOINT_DURATION = "checkpoint_duration_ms"
CONSUMER_LAG = "records_lag_max"
RECORDS_IN = "records_in_per_second"
RECORDS_OUT = "records_out_per_second"
REJECTED_COUNT = "dlq_routed_count"

SCRAPE_INTERVAL_S = 5


def is_finite() -> Column:
    """Check that ``reading`` is finite. NaN sorts above infinity in Spark, so one comparison excludes both."""
    return F.abs("reading") < float("inf")


def finite_readings(samples: DataFrame) -> DataFrame:
    """Filter out samples whose reading is null, NaN or infinite."""
    return samples.filter(is_finite())


def prepare_samples(samples: DataFrame, *metrics: str) -> DataFrame:
    """Deduplicate the finite samples of the given metrics and materialize them for ordered scans."""
    return materialize(
        finite_readings(samples).filter(col("metric").isin(*metrics)).distinct()
    )


def filter_by_metric(samples: DataFrame, metric: str) -> DataFrame:
    return samples.filter(col("metric") == metric)


def with_previous_sample(samples: DataFrame) -> DataFrame:
    """Add ``previous_at`` and ``previous_reading`` from the preceding sample in the same series."""
    return with_prefix_scan(
        samples,
        SERIES,
        ["scraped_at"],
        previous_at=max_fold("scraped_at"),
        previous_reading=last_value_fold("reading"),
    )


def with_increase(counter_samples: DataFrame) -> DataFrame:
    """Add each counter sample's ``increase``, treating a decrease as a counter reset to 0."""
    increase = "CASE WHEN reading < previous_reading THEN reading ELSE coalesce(reading - previous_reading, 0) END"
    return with_previous_sample(counter_samples).withColumn("increase", expr(increase))
