"""Alert rules over the scraped metrics of each deployment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from viewtally.functions.times import MICROS_PER_SECOND, micros_between
from viewtally.operators import series
from viewtally.operators.frames import materialize
from viewtally.operators.ordered_scan import max_fold, with_prefix_scan
from viewtally.operators.timeline import group_by_minute, trailing_minutes_window
from viewtally.sources.tables import read_table

# One missed scrape does not interrupt a period of high lag.
MAX_PAUSE_S = 2 * series.SCRAPE_INTERVAL_S


def lagging_periods(samples: DataFrame, max_lag: float, hold_s: int) -> DataFrame:
    """Find the periods in which each node's consumer lag stays above ``max_lag`` for at least ``hold_s``."""
    node_key = ["deployment", "node"]
    scraped_at = col("scraped_at")
    lag_samples = materialize(
        series.filter_by_metric(samples, series.CONSUMER_LAG).distinct()
    )
    is_high = series.is_finite() & (col("reading") > max_lag)

    # A period continues if the previous sample also exceeded the threshold and is at most MAX_PAUSE_S older.
    was_high = col("previous_high_at") == col("previous_at")
    continues_period = was_high & (
        micros_between("previous_at", scraped_at) <= MAX_PAUSE_S * MICROS_PER_SECOND
    )
    folds = {
        "previous_at": max_fold(scraped_at),
        "previous_high_at": max_fold(when(is_high, scraped_at)),
    }
    high_lag_samples = materialize(
        with_prefix_scan(lag_samples, node_key, [scraped_at], **folds)
        .filter(is_high)
        .select(
            *node_key,
            scraped_at,
            "reading",
            when(continues_period, None).otherwise(scraped_at).alias("own_start")
        )
    )

    hold_elapsed = (
        micros_between("started_at", scraped_at) >= hold_s * MICROS_PER_SECOND
    )
    return (
        with_prefix_scan(
            high_lag_samples,
            node_key,
            [scraped_at],
            earlier_start=max_fold("own_start"),
        )
        .withColumn("started_at", coalesce("own_start", "earlier_start"))
        .groupBy(*node_key, "started_at")
        .agg(
            F.min(when(hold_elapsed, scraped_at)).alias("fired_at"),
            F.max(scraped_at).alias("last_at"),
            F.max("reading").alias("peak_lag"),
        )
        .filter("fired_at IS NOT NULL")
    )


def rejection_growth(samples: DataFrame, window_minutes: int) -> DataFrame:
    """Compute, per deployment and minute, the rolling increase in rejected-event counters over ``window_minutes``."""
    counters = series.with_increase(
        series.prepare_samples(samples, series.REJECTED_COUNT)
    )
    return (
        group_by_minute(counters, "scraped_at", "deployment")
        .agg(F.sum("increase").alias("growth"))
        .withColumn(
            "growth",
            F.sum("growth").over(
                trailing_minutes_window(
                    "minute_start", window_minutes - 1, 0, "deployment"
                )
            ),
        )
    )


def consumer_lag_alerts(
    spark: SparkSession, data_dir: str, max_lag: float = 10, hold_s: int = 10
) -> DataFrame:
    """Report periods when a node's lag exceeded ``max_lag`` for at least ``hold_s``. Missing data counts as healthy."""
    return lagging_periods(
        read_table(spark, data_dir, "metric_samples"), max_lag, hold_s
    )


def dead_letter_growth_alerts(
    spark: SparkSession, data_dir: str, max_growth: float = 10, within_minutes: int = 5
) -> DataFrame:
    """Report minutes when a deployment's rejected-event growth exceeded ``max_growth``, handling counter resets."""
    growth = rejection_growth(
        read_table(spark, data_dir, "metric_samples"), within_minutes
    )
    return growth.filter(col("growth") > max_growth)
