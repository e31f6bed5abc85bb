"""Approximate reports built on mergeable sketches, whose memory use does not grow with traffic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    percentile_approx,
    unix_millis,
    when,
    xxhash64,
)

from viewtally.functions.sketches import user_sketch
from viewtally.functions.times import HOUR, floor_timestamp, utc_day
from viewtally.operators.timeline import cumulative_window
from viewtally.operators.views import page_visits, read_valid_views
from viewtally.session import new_run_folder
from viewtally.sinks.parts import DEFAULT_LOAD_ID, resolve_load_part, publish

# The relative rank error of a quantile sketch is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def write_audience_sketches(
    valid_df: DataFrame, sketch_dir: str, load_id: str = DEFAULT_LOAD_ID
) -> None:
    """Write one HLL sketch of users per page and day, so user IDs need not be retained."""
    by_page_day = page_visits(valid_df).groupBy(
        "page", utc_day("event_time").alias("event_day")
    )
    sketches = by_page_day.agg(user_sketch().alias("users"))
    publish(
        valid_df.sparkSession,
        sketch_dir,
        resolve_load_part(valid_df, [sketch_dir], load_id),
        sketches.write.parquet,
    )


def estimate_cumulative_reach(spark: SparkSession, sketch_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct users from stored sketches. Overlapping loads do not double-count."""
    return (
        spark.read.schema("page string, event_day date, users binary")
        .parquet(sketch_dir)
        .groupBy("page", "event_day")
        .agg(hll_union_agg("users").alias("users"))
        .select(
            "page",
            "event_day",
            hll_sketch_estimate("users").alias("day_users"),
            hll_sketch_estimate(
                hll_union_agg("users").over(cumulative_window("event_day", "page"))
            ).alias("users_to_date"),
        )
    )


def hourly_delays(valid_df: DataFrame) -> DataFrame:
    """Estimate quantiles of the event-to-arrival delay for each arrival hour."""
    delay_ms = unix_millis("arrived_at") - unix_millis("event_time")
    return (
        valid_df.groupBy(floor_timestamp("arrived_at", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("view_count"),
            percentile_approx(delay_ms, [0.5, 0.95, 0.99], QUANTILE_ACCURACY).alias(
                "ms"
            ),
            F.max(delay_ms).alias("max_ms"),
        )
        .selectExpr(
            "hour_start",
            "view_count",
            "ms[0] AS p50_ms",
            "ms[1] AS p95_ms",
            "ms[2] AS p99_ms",
            "max_ms",
        )
    )


def find_heavy_hitters(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return the values that account for at least ``min_share`` of the non-null rows, with their ``count``.

    A frequent-items sketch finds at most ``2 / min_share`` candidate hashes, with no false negatives.
    A second pass counts the candidates and puts all other rows in one group, so the long tail is never shuffled.
    """
    hashed_df = df.filter(isnotnull(column)).withColumn("hash", xxhash64(column))
    (candidates,) = hashed_df.freqItems(["hash"], min_share / 2).first()
    is_candidate = expr(f"hash IN ({', '.join(map(str, candidates)) or 'NULL'})")
    return (
        hashed_df.groupBy(when(is_candidate, col(column)).alias(column))
        .count()
        .withColumn("share", expr("count / sum(count) OVER ()"))
        .filter(isnotnull(column) & (col("share") >= min_share))
        .drop("share")
    )


def approx_user_reach(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate each page's daily and cumulative distinct users from stored HLL sketches."""
    work_dir = work_dir or new_run_folder(spark, "approx_user_reach")
    write_audience_sketches(read_valid_views(spark, data_dir), work_dir)
    return estimate_cumulative_reach(spark, work_dir)


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the hourly median and tail latency from event to broker."""
    return hourly_delays(read_valid_views(spark, data_dir))


def approx_heavy_pages(
    spark: SparkSession, data_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Find the full URLs with a minimum share of all views (0.1% by default), regardless of URL cardinality."""
    pages = find_heavy_hitters(read_valid_views(spark, data_dir), "webpage", min_share)
    return pages.withColumnRenamed("count", "approx_views")
