"""Compute when each window fires and closes, and classify events by lateness.

Whether an event is late depends on the watermark at its arrival, which would seem to require a global sort.
But the watermark is monotonic, so each window only needs the two positions in arrival order at which the
watermark passes its firing and closing times. These come from one aggregation whose size depends on the
time range, not the traffic. Events are then classified without a shuffle.

Watermarks are tracked per ``lane``: each lane's watermark is its maximum event time so far, and the global
watermark is their minimum. One lane gives a single event-time clock; one per partition gives a source watermark.
"""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, desc, explode, expr, lit, when

from viewtally.config import WindowRules
from viewtally.functions.arrival import (
    max_position,
    arrival_time,
    min_position,
    position,
)
from viewtally.functions.times import floor_to_multiple
from viewtally.operators.frames import materialize
from viewtally.operators.joins import lookup_join

ON_TIME, GRACE, LATE = "on_time", "grace", "late"
SINGLE_LANE = 0
# Watermark of a lane with no events. It precedes every window, so none fires.
NO_WATERMARK = 0
# Wide enough for every valid event time, and narrow enough for arithmetic without overflow.
UNBOUNDED_TIME_RANGE = range(1 << 62)


def _floor_to_window_boundary(
    time_col: str, rules: WindowRules, valid_times: range
) -> Column:
    """Floor an event time to the latest boundary at which any window starts, fires or closes.

    Times are clamped between the start of ``valid_times`` and the close of its last window, so that
    outlier timestamps from invalid events do not create extra boundaries.
    """
    clamped_ts = f"least(greatest({time_col}, {valid_times.start}), {valid_times.stop + rules.closes_after_s})"
    offsets = (0, rules.fires_after_s, rules.closes_after_s)
    remainders = ", ".join(
        f"pmod({clamped_ts} - {offset}, {rules.length_s})" for offset in offsets
    )
    return expr(f"{clamped_ts} - least({remainders})")


def first_arrivals(
    events: DataFrame,
    rules: WindowRules,
    *keys: Column | str,
    valid_times: range = UNBOUNDED_TIME_RANGE,
) -> DataFrame:
    """Return the first arrival position (``reached_at``) per group and event-time boundary (``level``)."""
    boundary = _floor_to_window_boundary("event_ts", rules, valid_times).alias("level")
    return events.groupBy(boundary, *keys).agg(F.min(position()).alias("reached_at"))


def window_schedule(
    arrivals: DataFrame,
    rules: WindowRules,
    watermarks: Mapping[int, int],
    valid_times: range = UNBOUNDED_TIME_RANGE,
) -> DataFrame:
    """Compute ``fires_at`` and ``closes_at`` for each ``window_start_s`` that has an event.

    ``arrivals`` is ``first_arrivals`` grouped by ``lane``, and ``watermarks`` holds each lane's initial watermark.
    Times already passed map to ``min_position``, and times never reached map to ``max_position``.
    """
    lanes = arrivals.sparkSession.createDataFrame(
        pa.table({"lane": list(watermarks), "mark": list(watermarks.values())})
    )
    initial_state = lanes.select(
        "lane",
        _floor_to_window_boundary("mark", rules, valid_times).alias("level"),
        min_position().alias("reached_at"),
    )
    all_arrivals = arrivals.select(*initial_state.columns).union(initial_state)
    if len(watermarks) == 1:
        # One lane has at most three boundaries per window, and moving them to one partition now saves two shuffles.
        all_arrivals = all_arrivals.repartition(1)

    later_boundaries = (
        Window.partitionBy("lane")
        .orderBy(desc("level"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    watermark_advances = all_arrivals.select(
        "level",
        coalesce(F.min("reached_at").over(later_boundaries), max_position()).alias(
            "left_at"
        ),
    )
    # Include a row for the window start even if no event maps to that boundary.
    boundaries = (
        watermark_advances.withColumn(
            "time", explode(array("level", floor_to_multiple("level", rules.length_s)))
        )
        .groupBy("time")
        .agg(expr("max(left_at) FILTER (WHERE time = level) AS left_at"))
    )

    def get_trigger_position(offset_s: int) -> Column:
        """Return the position at which every lane has passed all boundaries before ``time + offset_s``."""
        earlier_boundaries = Window.orderBy("time").rangeBetween(
            Window.unboundedPreceding, offset_s - 1
        )
        return F.max("left_at").over(earlier_boundaries)

    return boundaries.select(
        col("time").alias("window_start_s"),
        get_trigger_position(rules.fires_after_s).alias("fires_at"),
        get_trigger_position(rules.closes_after_s).alias("closes_at"),
    ).filter(col("window_start_s") % rules.length_s == 0)


def with_timing(
    valid_df: DataFrame,
    schedule: DataFrame,
    rules: WindowRules,
    max_windows: int | None = None,
) -> DataFrame:
    """Add each valid event's window schedule and its ``timing``: on time, within the grace period or late.

    ``max_windows`` is an optional upper bound on the schedule's row count, which may avoid counting the rows.
    """
    event_position = position()
    timing = (
        when(event_position <= col("fires_at"), ON_TIME)
        .when(event_position <= col("closes_at"), GRACE)
        .otherwise(LATE)
    )
    windowed_df = valid_df.withColumn(
        "window_start_s", floor_to_multiple("event_ts", rules.length_s)
    )
    scheduled_df = lookup_join(
        windowed_df,
        schedule,
        ["window_start_s"],
        ["record_offset"],
        "left",
        max_windows,
    )
    return scheduled_df.withColumn("timing", timing)


def single_clock_schedule(events: DataFrame, rules: WindowRules) -> DataFrame:
    """Materialize the window schedule of stored events under a single watermark, for joining back to them."""
    arrivals = first_arrivals(events, rules).withColumn("lane", lit(SINGLE_LANE))
    return materialize(window_schedule(arrivals, rules, {SINGLE_LANE: NO_WATERMARK}))


def replay_windows(valid_df: DataFrame, rules: WindowRules) -> DataFrame:
    """Apply ``with_timing`` to stored views and add ``emitted_at``, when each view first appears in a result."""
    timing = col("timing")
    emitted_at = when(timing == ON_TIME, arrival_time("fires_at")).when(
        timing == GRACE, col("arrived_at")
    )
    return with_timing(
        valid_df, single_clock_schedule(valid_df, rules), rules
    ).withColumn("emitted_at", emitted_at)
