"""Reports on the count log, in which a revised window appears again with a larger count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    struct,
    unix_millis,
    when,
)

from viewtally.config import FRESHNESS_TARGET_S
from viewtally.functions.aggregates import total, totals
from viewtally.functions.times import HOUR, MINUTE, floor_timestamp, utc_day
from viewtally.operators.decoding import decode_count_lines
from viewtally.operators.frames import ensure_min_partitions
from viewtally.operators.quantiles import (
    count_above,
    cumulative_histogram,
    histogram_percentile,
)
from viewtally.sources.tables import LINE_KEY, read_table

WINDOW_KEY = ["deployment", "postcode", "window_start", "window_end"]


def group_lines_by_window(count_log: DataFrame) -> GroupedData:
    """Parse the count log, drop malformed lines and group by window key."""
    return (
        decode_count_lines(ensure_min_partitions(count_log, "line_text"))
        .filter("is_readable")
        .groupBy(*WINDOW_KEY)
    )


def final_counts(count_log: DataFrame) -> DataFrame:
    """Return the maximum count per window, since each revision replaces the previous total."""
    return group_lines_by_window(count_log).agg(F.max("view_count").alias("view_count"))


def revisions_by_day(count_log: DataFrame) -> DataFrame:
    """Compare initial and final window counts per deployment and day."""
    return (
        group_lines_by_window(count_log)
        .agg(
            F.min("view_count").alias("first_count"),
            F.max("view_count").alias("final_count"),
            (count_distinct("view_count") - 1).alias("revisions"),
        )
        .groupBy("deployment", utc_day("window_start").alias("window_day"))
        .agg(
            count("*").alias("window_count"),
            count_if(col("revisions") > 0).alias("revised_windows"),
            F.sum("revisions").alias("revisions"),
            F.sum("first_count").alias("first_total"),
            F.sum("final_count").alias("final_total"),
            F.max(col("final_count") - col("first_count")).alias("largest_change"),
        )
    )


def roll_up(counts: DataFrame, bucket_minutes: Sequence[int]) -> DataFrame:
    """Aggregate final window counts into coarser time buckets, assigning each window by its start time."""
    bucket_start = floor_timestamp("window_start", col("bucket_minutes") * MINUTE)
    return (
        counts.withColumn("bucket_minutes", explode(lit(list(bucket_minutes))))
        .groupBy("bucket_minutes", "postcode", bucket_start.alias("bucket_start"))
        .agg(*totals("view_count"), count("*").alias("window_count"))
    )


def delays_by_hour(count_log: DataFrame, target_s: int) -> DataFrame:
    """Compute the distribution of latency from window end to first commit, per deployment and hour."""
    keys = ["deployment", "hour_start"]
    delays = (
        group_lines_by_window(count_log)
        .agg(
            (unix_millis(F.min("committed_at")) - unix_millis("window_end")).alias(
                "delay_ms"
            )
        )
        .withColumn("hour_start", floor_timestamp("window_end", HOUR))
    )
    return (
        cumulative_histogram(delays, keys, "delay_ms")
        .groupBy(*keys)
        .agg(
            F.sum("frequency").alias("window_count"),
            count_above("delay_ms", target_s * 1000).alias("breaches"),
            histogram_percentile("delay_ms", 50).alias("p50_ms"),
            histogram_percentile("delay_ms", 99).alias("p99_ms"),
            F.max("delay_ms").alias("max_ms"),
        )
    )


def faults_by_deployment(count_log: DataFrame) -> DataFrame:
    """Count integrity violations per deployment: malformed lines, duplicate results and decreasing counts.

    Premature windows were published before their end time, which indicates that the watermark advanced too far.
    """
    is_readable = col("is_readable")
    return (
        decode_count_lines(ensure_min_partitions(count_log, *LINE_KEY).distinct())
        .groupBy(*WINDOW_KEY, is_readable)
        .agg(
            count("*").alias("lines"),
            count_distinct("view_count").alias("results"),
            (
                F.max(struct("committed_at", "view_count"))["view_count"]
                < F.max("view_count")
            ).alias("has_fallen"),
            (F.min("committed_at") < col("window_end")).alias("is_premature"),
        )
        .groupBy("deployment")
        .agg(
            F.sum("lines").alias("line_count"),
            total(when(~is_readable, col("lines"))).alias("unreadable_lines"),
            total(when(is_readable, col("lines") - col("results"))).alias(
                "repeated_results"
            ),
            count_if(is_readable).alias("window_count"),
            count_if(is_readable & col("has_fallen")).alias("fallen_windows"),
            count_if(is_readable & col("is_premature")).alias("premature_windows"),
        )
    )


def window_revision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often counts were revised and how much initial results undercounted, per deployment and day."""
    return revisions_by_day(read_table(spark, data_dir, "count_log"))


def rollup_window_counts(
    spark: SparkSession, data_dir: str, bucket_minutes: Sequence[int] = (5, 60, 1440)
) -> DataFrame:
    """Compute five-minute, hourly and daily totals per postcode across deployments, without reading raw events."""
    return roll_up(
        final_counts(read_table(spark, data_dir, "count_log")), bucket_minutes
    )


def result_freshness(
    spark: SparkSession, data_dir: str, target_s: int = FRESHNESS_TARGET_S
) -> DataFrame:
    """Report the latency from window end to first visible result, per deployment and hour."""
    return delays_by_hour(read_table(spark, data_dir, "count_log"), target_s)


def count_log_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each deployment's count log for malformed, duplicate, decreasing and premature results."""
    return faults_by_deployment(read_table(spark, data_dir, "count_log"))
