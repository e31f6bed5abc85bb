"""Exact traffic reports by postcode: spikes, subtotals and top pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    grouping_id,
    lit,
    regexp_extract,
    zeroifnull,
)

from viewtally.functions.times import MINUTE, floor_timestamp, utc_day
from viewtally.operators.frames import materialize
from viewtally.operators.groups import top_n_by_views
from viewtally.operators.timeline import trailing_minutes_window
from viewtally.operators.views import page_visits, read_valid_views

BASELINE_MINUTES = 60
# Subtotal grains, indexed by how many of the three grouping columns are rolled up.
GRAINS = ["postcode", "area", "day", "total"]


def find_spikes(valid_df: DataFrame, factor: int, min_views: int) -> DataFrame:
    """Find minutes whose view count reaches both ``min_views`` and ``factor`` times the postcode's trailing mean."""
    view_count = col("view_count")
    prior_views = col("prior_views")
    baseline_window = trailing_minutes_window(
        "window_start", BASELINE_MINUTES, 1, "postcode"
    )
    return (
        valid_df.groupBy(
            "postcode",
            floor_timestamp("event_time", MINUTE).alias("window_start"),
            "user_id",
        )
        .agg(count("*").alias("user_views"))
        .groupBy("postcode", "window_start")
        .agg(
            F.sum("user_views").alias("view_count"),
            count("*").alias("user_count"),
            F.max("user_views").alias("top_user_views"),
        )
        .withColumn("prior_views", zeroifnull(F.sum(view_count).over(baseline_window)))
        .filter(
            (view_count >= min_views)
            & (BASELINE_MINUTES * view_count >= factor * prior_views)
        )
        .select(
            "postcode",
            "window_start",
            view_count,
            prior_views,
            "user_count",
            "top_user_views",
        )
    )


def subtotals(valid_df: DataFrame) -> DataFrame:
    """Count views and distinct users at every grain, after pre-aggregating by day, postcode and user."""
    grain = lit(GRAINS)[bit_count(grouping_id())]
    return (
        valid_df.groupBy(
            utc_day("event_time").alias("event_day"), "postcode", "user_id"
        )
        .agg(count("*").alias("views"))
        .withColumn("area", regexp_extract("postcode", r"\A[A-Z]*", 0))
        .rollup("event_day", "area", "postcode")
        .agg(
            grain.alias("grain"),
            F.sum("views").alias("view_count"),
            count_distinct("user_id").alias("user_count"),
        )
        .select("grain", "event_day", "area", "postcode", "view_count", "user_count")
    )


def top_pages(valid_df: DataFrame, places: int) -> DataFrame:
    """Return the top ``places`` pages by view count for each postcode and day."""
    keys = ["postcode", "event_day"]
    counts = materialize(
        page_visits(valid_df)
        .groupBy("postcode", utc_day("event_time").alias("event_day"), "page")
        .agg(count("*").alias("view_count"))
    )
    return (
        top_n_by_views(counts, keys, "page", places)
        .join(counts.groupBy(*keys).agg(F.sum("view_count").alias("day_views")), keys)
        .selectExpr(
            *keys,
            "view_rank",
            "page",
            "view_count",
            "view_count / day_views AS view_share"
        )
    )


def traffic_spikes(
    spark: SparkSession, data_dir: str, factor: int = 10, min_views: int = 10
) -> DataFrame:
    """Report per-minute postcode spikes (by default, ten times the previous hour's mean) with their user counts."""
    return find_spikes(read_valid_views(spark, data_dir), factor, min_views)


def traffic_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views and exact distinct users per day, postcode area and postcode, with subtotals and a grand total."""
    return subtotals(read_valid_views(spark, data_dir))


def top_pages_per_postcode(
    spark: SparkSession, data_dir: str, places: int = 3
) -> DataFrame:
    """Report the most viewed pages (three by default) per postcode and day, with their share of views."""
    return top_pages(read_valid_views(spark, data_dir), places)
