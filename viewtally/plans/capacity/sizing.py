"""Estimate state size, worker count and partition count from observed traffic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, greatest, length

from viewtally.config import WindowRules
from viewtally.functions.aggregates import total, totals
from viewtally.functions.arrival import arrival_time
from viewtally.functions.times import HOUR, floor_timestamp
from viewtally.operators.frames import union_by_name
from viewtally.operators.timeline import group_by_minute, cumulative_window
from viewtally.operators.views import read_valid_views
from viewtally.operators.window_schedule import LATE, replay_windows
from viewtally.sources.tables import read_table

# Capacity planning assumptions: state size per open window, and sustained throughput per worker and per partition.
STATE_BYTES_PER_WINDOW = 100
WORKER_RECORDS_PER_S = 5_000
PARTITION_BYTES_PER_S = 10_000_000


def state_by_minute(views: DataFrame, rules: WindowRules) -> DataFrame:
    """Compute per-minute state as running totals of each postcode window's open and release deltas."""
    deltas = (
        replay_windows(views, rules)
        .filter(col("timing") != LATE)
        .groupBy("postcode", "window_start_s")
        .agg(
            F.min("arrived_at").alias("opened_at"),
            F.min(arrival_time("closes_at")).alias("released_at"),
        )
        .selectExpr(
            "stack(2, opened_at, 1, 0, released_at, -1, 1) AS (changed_at, live_windows, released_windows)"
        )
        .filter("changed_at IS NOT NULL")
    )
    active_minutes = (
        group_by_minute(views, "arrived_at")
        .count()
        .selectExpr("minute_start AS changed_at")
    )
    measures = ["live_windows", "released_windows"]
    return (
        group_by_minute(union_by_name(deltas, active_minutes), "changed_at")
        .agg(*totals(*measures))
        .withColumns(
            {
                name: F.sum(name).over(cumulative_window("minute_start"))
                for name in measures
            }
        )
        .withColumn("state_bytes", col("live_windows") * STATE_BYTES_PER_WINDOW)
    )


def hourly_peaks(records: DataFrame) -> DataFrame:
    """Compute hourly totals, peak per-second throughput, and the workers and partitions needed to sustain it."""
    workers = ceil(col("peak_records_per_s") / WORKER_RECORDS_PER_S)
    partitions = greatest(
        workers, ceil(col("peak_bytes_per_s") / PARTITION_BYTES_PER_S)
    )
    return (
        records.groupBy(floor_timestamp("arrived_at", 1).alias("second"))
        .agg(
            count("*").alias("record_count"),
            total(length("payload")).alias("payload_bytes"),
        )
        .groupBy(floor_timestamp("second", HOUR).alias("hour_start"))
        .agg(
            *totals("record_count", "payload_bytes"),
            F.max("record_count").alias("peak_records_per_s"),
            F.max("payload_bytes").alias("peak_bytes_per_s"),
        )
        .withColumns({"workers_needed": workers, "partitions_needed": partitions})
    )


def live_window_load(
    spark: SparkSession, data_dir: str, rules: WindowRules = WindowRules()
) -> DataFrame:
    """Report how many postcode windows the count job holds in state and has released at the end of each minute."""
    return state_by_minute(read_valid_views(spark, data_dir), rules)


def peak_load_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the binary topic's hourly peak message and byte rates, and the workers and partitions required."""
    return hourly_peaks(read_table(spark, data_dir, "topic_records"))
