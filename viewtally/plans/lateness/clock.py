"""Event-time clock at the arrival of each valid event, and the reports that need its exact value."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnull,
    lit,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from viewtally.config import WindowRules
from viewtally.functions.arrival import ARRIVAL_ORDER
from viewtally.functions.times import floor_to_multiple
from viewtally.operators.frames import materialize, union_by_name
from viewtally.operators.ordered_scan import max_fold, with_prefix_scan
from viewtally.operators.quantiles import (
    count_above,
    cumulative_histogram,
    histogram_percentile,
)
from viewtally.operators.views import read_valid_views
from viewtally.operators.window_schedule import (
    GRACE,
    LATE,
    ON_TIME,
    single_clock_schedule,
    with_timing,
)
from viewtally.sources.tables import RECORD_KEY


def replay_clock(
    valid_views: DataFrame, rules: WindowRules = WindowRules()
) -> DataFrame:
    """Add ``clock_ts`` (the maximum event time of earlier arrivals), ``window_end`` and ``timing`` to each view."""
    clock = col("clock_ts")
    window_start = floor_to_multiple("event_ts", rules.length_s)
    timing = (
        when(clock >= window_start + rules.closes_after_s, LATE)
        .when(clock >= window_start + rules.fires_after_s, GRACE)
        .otherwise(ON_TIME)
    )
    with_clock = with_prefix_scan(
        valid_views, [], ARRIVAL_ORDER, clock_ts=max_fold("event_ts")
    )
    return with_clock.withColumns(
        {
            "window_end": timestamp_seconds(window_start + rules.length_s),
            "timing": timing,
        }
    )


def find_advancing_and_late_views(
    valid_views: DataFrame, rules: WindowRules
) -> DataFrame:
    """Return the views that can advance the clock and the late views, each with its ``clock_ts`` on arrival.

    Only the first arrival for each second of event time can advance the clock. Its ``views`` column holds the view
    count for that second. All other views are excluded from the shuffle unless they are flagged ``is_late``.
    """
    first_arrivals = materialize(
        valid_views.groupBy("event_ts")
        .agg(
            F.min(struct(*ARRIVAL_ORDER, "user_id", "postcode")).alias("first"),
            count("*").alias("views"),
        )
        .select("first.*", "event_ts", "views", lit(False).alias("is_late"))
    )
    late_views = materialize(
        with_timing(valid_views, single_clock_schedule(first_arrivals, rules), rules)
        .filter(col("timing") == LATE)
        .select(*ARRIVAL_ORDER, "postcode", "event_ts", lit(True).alias("is_late"))
    )
    return with_prefix_scan(
        union_by_name(first_arrivals, late_views),
        [],
        [*ARRIVAL_ORDER, "is_late"],
        clock_ts=max_fold("event_ts"),
    )


def clock_jumps(valid_views: DataFrame, rules: WindowRules) -> DataFrame:
    """Return the views that caused a clock jump, with the number of late views attributed to each.

    A jump advances the clock past the view's arrival time by more than the out-of-order bound plus the grace period.
    """
    advances_clock = isnull("clock_ts") | (col("event_ts") > col("clock_ts"))
    is_jump = advances_clock & (col("ahead_s") > rules.bound_s + rules.grace_s)
    # Grouping by the clock value a jump set puts it in the same group as its late views, which avoids a join.
    return (
        find_advancing_and_late_views(valid_views, rules)
        .withColumn("ahead_s", col("event_ts") - unix_seconds("arrived_at"))
        .withColumn(
            "jump",
            when(
                is_jump,
                struct(*RECORD_KEY, "user_id", "postcode", "event_ts", "ahead_s"),
            ),
        )
        .filter(is_jump | col("is_late"))
        .groupBy(coalesce("jump.event_ts", "clock_ts"))
        .agg(F.max("jump").alias("culprit"), count_if("is_late").alias("late_views"))
        .filter("culprit IS NOT NULL")
        .select("culprit.*", "late_views")
    )


def lag_by_partition(valid_views: DataFrame) -> DataFrame:
    """Summarize, per partition, how far views lag behind the maximum event time at earlier offsets."""
    with_max_event_ts = with_prefix_scan(
        valid_views, ["partition_id"], ["record_offset"], mark=max_fold("event_ts")
    )
    lags = with_max_event_ts.withColumn(
        "lag_s", greatest(col("mark") - col("event_ts"), lit(0))
    )
    return (
        cumulative_histogram(lags, ["partition_id"], "lag_s")
        .groupBy("partition_id")
        .agg(
            F.sum("frequency").alias("view_count"),
            count_above("lag_s", 0).alias("out_of_order"),
            count_above("lag_s", 5).alias("over_5s"),
            count_above("lag_s", 35).alias("over_35s"),
            histogram_percentile("lag_s", 99).alias("p99_lag_s"),
            F.max("lag_s").alias("max_lag_s"),
        )
    )


def view_lateness(
    spark: SparkSession, data_dir: str, rules: WindowRules = WindowRules()
) -> DataFrame:
    """Classify each valid view as on time, within the grace period (revising a published count) or late."""
    replayed = replay_clock(read_valid_views(spark, data_dir), rules)
    return replayed.select(*RECORD_KEY, "clock_ts", "window_end", "timing")


def watermark_jumps(
    spark: SparkSession, data_dir: str, rules: WindowRules = WindowRules()
) -> DataFrame:
    """Report valid views whose client clock skew caused a watermark jump, and the views dropped during each jump."""
    return clock_jumps(read_valid_views(spark, data_dir), rules)


def out_of_order_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report event-time lag within each partition, to evaluate the five-second out-of-order bound."""
    return lag_by_partition(read_valid_views(spark, data_dir))
