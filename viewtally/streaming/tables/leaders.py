"""Heavy hitters per window: the top postcodes per hour, and users who flood a postcode with views.

Both jobs compute per-dimension (postcode or user) counts and window totals in one aggregation with two
grouping sets. A row with a null dimension holds the window total.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from viewtally.functions.times import HOUR, MINUTE, floor_timestamp
from viewtally.operators.groups import top_n_by_views
from viewtally.operators.views import valid_views
from viewtally.session import new_run_folder
from viewtally.sources.streams import stream_table
from viewtally.streaming.tables.base import MergingStream


class TopPostcodes(MergingStream):
    """Top N postcodes per hour, keyed by rank so that an upsert overwrites a displaced postcode."""

    schema = "hour_start timestamp, view_rank int, postcode string, view_count bigint, view_share double"
    keys = ("hour_start", "view_rank")
    stored_by = "hour_start"

    def __init__(self, spark: SparkSession, folder: str, places: int = 10) -> None:
        super().__init__(spark, folder)
        self.places = places

    def plan(self, stream: DataFrame) -> DataFrame:
        views = valid_views(stream).withColumn(
            "hour_start", floor_timestamp("event_time", HOUR)
        )
        return _count_members(views, ["hour_start"], "postcode")

    def changes(self, summary: DataFrame) -> DataFrame:
        """Re-rank the stored top N with the updated postcodes. Counts only increase, so no others can qualify."""
        hourly_totals = summary.filter("postcode IS NULL").selectExpr(
            "hour_start", "view_count AS hour_views"
        )
        previous_top_n = self.table.read_touched(hourly_totals, ["hour_start"]).select(
            *summary.columns
        )
        candidates = (
            top_n_by_views(
                summary.filter("postcode IS NOT NULL"),
                ["hour_start"],
                "postcode",
                self.places,
            )
            .drop("view_rank")
            .unionByName(previous_top_n)
            .groupBy("hour_start", "postcode")
            .agg(F.max("view_count").alias("view_count"))
        )
        return (
            top_n_by_views(candidates, ["hour_start"], "postcode", self.places)
            .join(hourly_totals, "hour_start")
            .withColumn("view_share", expr("view_count / hour_views"))
        )


class FloodAlerts(MergingStream):
    """One alert per user, postcode and minute with at least ``min_views`` views, updated as more views arrive."""

    schema = (
        "postcode string, window_start timestamp, user_id bigint,"
        " user_views bigint, window_views bigint, view_share double"
    )
    keys = ("postcode", "window_start", "user_id")
    stored_by = "window_start"

    def __init__(self, spark: SparkSession, folder: str, min_views: int = 30) -> None:
        super().__init__(spark, folder)
        self.min_views = min_views

    def plan(self, stream: DataFrame) -> DataFrame:
        views = valid_views(stream).withColumn(
            "window_start", floor_timestamp("event_time", MINUTE)
        )
        counts = _count_members(views, ["postcode", "window_start"], "user_id")
        return counts.filter(f"view_count >= {self.min_views}")

    def changes(self, summary: DataFrame) -> DataFrame:
        """Return the alerts to upsert, including existing ones whose window total changed because of other users."""
        window_keys = ["postcode", "window_start"]
        window_totals = summary.filter("user_id IS NULL").selectExpr(
            *window_keys, "view_count AS window_views"
        )
        existing_alerts = self.table.read_touched(window_totals, window_keys).select(
            *self.keys, "user_views"
        )
        return (
            summary.filter("user_id IS NOT NULL")
            .withColumnRenamed("view_count", "user_views")
            .unionByName(existing_alerts)
            .groupBy(*self.keys)
            .agg(F.max("user_views").alias("user_views"))
            .join(window_totals, window_keys)
            .withColumn("view_share", expr("user_views / window_views"))
        )


def _count_members(
    views: DataFrame, window_keys: list[str], dimension: str
) -> DataFrame:
    return views.groupingSets(
        [[*window_keys, dimension], window_keys], *window_keys, dimension
    ).agg(count("*").alias("view_count"))


def top_postcodes_stream(
    spark: SparkSession, data_dir: str, places: int = 10, work_dir: str | None = None
) -> DataFrame:
    """Maintain an hourly leaderboard of the top ``places`` postcodes by view count."""
    job = TopPostcodes(
        spark, work_dir or new_run_folder(spark, "top_postcodes"), places
    )
    return job.drain(stream_table(spark, data_dir, "page_views")).result()


def flood_alerts_stream(
    spark: SparkSession, data_dir: str, min_views: int = 30, work_dir: str | None = None
) -> DataFrame:
    """Return users with at least ``min_views`` views in one postcode and minute, and their share of its total."""
    job = FloodAlerts(
        spark, work_dir or new_run_folder(spark, "flood_alerts"), min_views
    )
    return job.drain(stream_table(spark, data_dir, "page_views")).result()
