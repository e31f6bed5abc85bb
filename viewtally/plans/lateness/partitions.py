"""Effect of topic partitions on the source watermark: lagging partitions and data loss from invalid timestamps."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    greatest,
    isnull,
    lag,
    lead,
    least,
    lit,
    struct,
    unix_seconds,
    when,
    zeroifnull,
)

from viewtally.config import ValidationRules, WindowRules
from viewtally.functions.arrival import position
from viewtally.functions.times import HOUR, floor_to_multiple, floor_timestamp
from viewtally.functions.validation import is_valid
from viewtally.operators.frames import broadcast_if_small, materialize, union_by_name
from viewtally.operators.timeline import group_by_minute, cumulative_window
from viewtally.operators.views import valid_views
from viewtally.operators.window_schedule import (
    NO_WATERMARK,
    SINGLE_LANE,
    first_arrivals,
    window_schedule,
)
from viewtally.sources.tables import read_table


def source_watermarks(events: DataFrame, bound_s: int) -> DataFrame:
    """Return the minimum and maximum partition watermarks at the end of each minute.

    Partition watermarks never decrease, so the current minimum equals the minimum of all watermarks that are
    superseded later or never. This avoids a cross join of partitions and minutes.
    """
    later_minutes = Window.orderBy(desc("minute_start")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    all_minutes = later_minutes.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    minute_stats = _watermark_changes(events, bound_s).select(
        "minute_start",
        zeroifnull(F.sum("newcomers").over(later_minutes)).alias("waiting_partitions"),
        least(
            F.min("replaced").over(later_minutes), F.min("kept").over(all_minutes)
        ).alias("slowest"),
        F.max("leading_ts").over(cumulative_window("minute_start")).alias("leading_ts"),
    )
    all_started = col("waiting_partitions") == 0
    return minute_stats.select(
        "minute_start",
        "waiting_partitions",
        when(all_started, col("slowest.mark")).alias("watermark_ts"),
        when(all_started, col("slowest.partition_id")).alias("slowest_partition"),
        "leading_ts",
    )


def _watermark_changes(events: DataFrame, bound_s: int) -> DataFrame:
    """Per minute, count new partitions and find the minimum superseded (``replaced``) and final (``kept``) watermarks."""
    partition_window = Window.partitionBy("partition_id").orderBy("minute_start")
    return (
        group_by_minute(events, "arrived_at", "partition_id")
        .agg((greatest(F.max("event_ts"), lit(0)) - bound_s).alias("mark"))
        .withColumn(
            "held",
            struct(F.max("mark").over(partition_window).alias("mark"), "partition_id"),
        )
        .withColumns(
            {
                "previous": lag("held").over(partition_window),
                "next": lead("held").over(partition_window),
            }
        )
        .groupBy("minute_start")
        .agg(
            count_if(isnull("previous")).alias("newcomers"),
            F.min("previous").alias("replaced"),
            F.min(when(isnull("next"), col("held"))).alias("kept"),
            F.max("held.mark").alias("leading_ts"),
        )
    )


def late_views_by_clock(events: DataFrame, rules: WindowRules) -> DataFrame:
    """Count valid views per arrival hour, and how many are late under each watermark strategy."""
    close_positions = materialize(_window_close_positions(events, rules))
    strategies = close_positions.drop("window_start_s").columns
    return (
        valid_views(events)
        .withColumn("window_start_s", floor_to_multiple("event_ts", rules.length_s))
        .join(broadcast_if_small(close_positions), "window_start_s", "left")
        .groupBy(floor_timestamp("arrived_at", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("valid_views"),
            *(
                count_if(position() > col(strategy)).alias(f"late_{strategy}")
                for strategy in strategies
            ),
        )
    )


def _window_close_positions(events: DataFrame, rules: WindowRules) -> DataFrame:
    """Return the arrival position at which each window closes, with one column per watermark strategy."""
    validation = ValidationRules()
    last_arrivals = dict(
        events.groupBy("partition_id").agg(unix_seconds(F.max("arrived_at"))).collect()
    )
    latest_valid_ts = max(last_arrivals.values(), default=0) + validation.max_ahead_s
    valid_times = range(validation.earliest_ts, latest_valid_ts + 1)

    partition_col = col("partition_id").alias("lane")
    is_valid_col = is_valid().alias("is_valid")
    arrivals = materialize(
        first_arrivals(
            events, rules, partition_col, is_valid_col, valid_times=valid_times
        )
    )
    global_arrivals = arrivals.withColumn("lane", lit(SINGLE_LANE))
    strategies = {
        "valid_clock": (global_arrivals.filter("is_valid"), [SINGLE_LANE]),
        "all_clock": (global_arrivals, [SINGLE_LANE]),
        "partition_clock": (arrivals, last_arrivals or [SINGLE_LANE]),
    }

    def get_close_positions(strategy: str) -> DataFrame:
        strategy_arrivals, partition_ids = strategies[strategy]
        earliest_arrivals = strategy_arrivals.groupBy("lane", "level").agg(
            F.min("reached_at").alias("reached_at")
        )
        schedule = window_schedule(
            earliest_arrivals,
            rules,
            dict.fromkeys(partition_ids, NO_WATERMARK),
            valid_times,
        )
        return schedule.select("window_start_s", col("closes_at").alias(strategy))

    pivot_exprs = (F.max(strategy).alias(strategy) for strategy in strategies)
    return (
        union_by_name(*map(get_close_positions, strategies))
        .groupBy("window_start_s")
        .agg(*pivot_exprs)
    )


def partition_watermarks(
    spark: SparkSession, data_dir: str, bound_s: int = WindowRules.bound_s
) -> DataFrame:
    """Report the source watermark and the slowest partition at the end of each minute."""
    return source_watermarks(read_table(spark, data_dir, "page_views"), bound_s)


def poisoned_watermark_loss(
    spark: SparkSession, data_dir: str, rules: WindowRules = WindowRules()
) -> DataFrame:
    """Count valid views dropped per hour when the watermark tracks valid events, all events or the slowest partition."""
    return late_views_by_clock(read_table(spark, data_dir, "page_views"), rules)
