"""Parameter sweep of window lengths, out-of-order bounds and grace periods over the same traffic."""

from collections.abc import Sequence
from dataclasses import asdict
from itertools import product
from math import gcd

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    lit,
    map_from_arrays,
    struct,
    when,
)

from viewtally.config import WindowRules
from viewtally.functions.times import MINUTE, floor_to_multiple
from viewtally.operators.views import read_valid_views
from viewtally.plans.lateness.clock import find_advancing_and_late_views


def sweep_settings(
    valid_views: DataFrame, candidates: Sequence[WindowRules]
) -> DataFrame:
    """Count on-time, grace-period and late views for each candidate, and the windows undercounted as a result."""
    window_lengths = sorted({rules.minutes for rules in candidates})
    delays = sorted(
        {
            delay
            for rules in candidates
            for delay in (rules.bound_s, rules.bound_s + rules.grace_s)
        }
    )
    settings = valid_views.sparkSession.createDataFrame(
        pa.Table.from_pylist([asdict(rules) for rules in candidates]),
        "minutes int, bound_s int, grace_s int",
    ).withColumnRenamed("minutes", "window_minutes")
    after_firing = col("overdue")[col("bound_s")]
    after_closing = col("overdue")[col("bound_s") + col("grace_s")]
    return (
        settings.join(
            _overdue_by_length(valid_views, window_lengths, delays),
            "window_minutes",
            "left",
        )
        .select(
            *settings.columns,
            (col("views") - after_firing["views"]).alias("on_time_views"),
            (after_firing["views"] - after_closing["views"]).alias("grace_views"),
            after_closing["views"].alias("late_views"),
            after_closing["windows"].alias("short_windows"),
        )
        .fillna(0)
    )


def _overdue_by_length(
    valid_views: DataFrame, window_lengths: list[int], delays: list[int]
) -> DataFrame:
    """For each window length, map each delay to the count of views at least that overdue and of affected windows.

    A view's overdue time is the clock on arrival minus its window end. The clock is the same under every setting,
    so it is replayed once, and only for views that are late under rules at least as strict as every candidate.
    """
    strictest_rules = WindowRules(gcd(*window_lengths), bound_s=min(delays), grace_s=0)
    length_s = col("window_minutes") * MINUTE
    is_late = col("is_late")
    overdue_s = col("clock_ts") - col("window_end_s")

    def count_overdue(delay: int) -> Column:
        overdue_views = col(f"overdue_{delay}")
        return struct(
            F.sum(overdue_views).alias("views"),
            count_if(overdue_views > 0).alias("windows"),
        )

    return (
        find_advancing_and_late_views(valid_views, strictest_rules)
        .withColumn("window_minutes", explode(lit(window_lengths)))
        .withColumn(
            "window_end_s",
            when(is_late, floor_to_multiple("event_ts", length_s) + length_s),
        )
        .groupBy("window_minutes", when(is_late, col("postcode")), "window_end_s")
        .agg(
            F.sum("views").alias("views"),
            *(
                count_if(overdue_s >= delay).alias(f"overdue_{delay}")
                for delay in delays
            ),
        )
        .groupBy("window_minutes")
        .agg(
            F.sum("views").alias("views"),
            map_from_arrays(lit(delays), array(*map(count_overdue, delays))).alias(
                "overdue"
            ),
        )
    )


def lateness_setting_sweep(
    spark: SparkSession,
    data_dir: str,
    window_minutes: Sequence[int] = (1, 5),
    bounds_s: Sequence[int] = (0, 5, 30),
    graces_s: Sequence[int] = (0, 30, 300),
) -> DataFrame:
    """Report revisions and dropped views for each combination of window length, out-of-order bound and grace period."""
    candidates = [
        WindowRules(*setting) for setting in product(window_minutes, bounds_s, graces_s)
    ]
    return sweep_settings(read_valid_views(spark, data_dir), candidates)
