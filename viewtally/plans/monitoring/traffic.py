"""Service level indicators computed directly from event traffic at minute granularity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    try_divide,
    unix_millis,
    when,
)

from viewtally.config import ERROR_BUDGET_ONE_IN, FRESHNESS_TARGET_S, WindowRules
from viewtally.functions.times import HOUR, MINUTE, floor_timestamp, utc_day
from viewtally.functions.validation import is_valid
from viewtally.operators.frames import union_by_name
from viewtally.operators.timeline import (
    group_by_minute,
    fill_missing_minutes,
    trailing_minutes_window,
    cumulative_window,
)
from viewtally.operators.views import read_valid_views, valid_views
from viewtally.operators.window_schedule import GRACE, replay_windows
from viewtally.sources.tables import read_table


def throughput_by_minute(events: DataFrame, rules: WindowRules) -> DataFrame:
    """Count the events received and the results emitted by the count job in each minute."""
    published = replay_windows(valid_views(events), rules).filter(
        "emitted_at IS NOT NULL"
    )
    # A window emits one result for all its on-time events, plus one per event arriving in the grace period.
    results = group_by_minute(
        published, "emitted_at", "postcode", "window_start_s", "timing"
    ).agg(when(col("timing") == GRACE, count("*")).otherwise(1).alias("records_out"))
    arrivals = group_by_minute(events, "arrived_at").agg(count("*").alias("records_in"))
    return fill_missing_minutes(
        union_by_name(arrivals, results.select("minute_start", "records_out"))
    ).withColumns(
        {
            "in_per_second": col("records_in") / MINUTE,
            "out_per_second": col("records_out") / MINUTE,
        }
    )


def latency_by_hour(views: DataFrame, rules: WindowRules, budget_s: int) -> DataFrame:
    """Aggregate latency from each valid view's event time to the first result that includes it, by arrival hour."""
    latency_ms = unix_millis("emitted_at") - unix_millis("event_time")
    return (
        replay_windows(views, rules)
        .groupBy(floor_timestamp("arrived_at", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("view_count"),
            count("emitted_at").alias("published_views"),
            count_if(latency_ms > budget_s * 1000).alias("slow_views"),
            avg(latency_ms).alias("mean_ms"),
            F.max(latency_ms).alias("max_ms"),
        )
    )


def rejections_in_last_hour(events: DataFrame) -> DataFrame:
    """Compute the event count and rejection ratio for each minute over a trailing 60-minute window."""
    records_in = col("records_in")
    rejected = col("rejected")
    minute_counts = group_by_minute(events, "arrived_at").agg(
        count("*").alias("records_in"), count_if(~is_valid()).alias("rejected")
    )
    last_hour = trailing_minutes_window("minute_start", 59, 0)
    return (
        fill_missing_minutes(minute_counts)
        .withColumns(
            {
                "records_in": F.sum(records_in).over(last_hour),
                "rejected": F.sum(rejected).over(last_hour),
            }
        )
        .withColumn("rejected_ratio", try_divide(rejected, records_in))
        .withColumn(
            "is_breach",
            (records_in > 0) & (ERROR_BUDGET_ONE_IN * rejected >= records_in),
        )
    )


def availability_by_day(records: DataFrame) -> DataFrame:
    """Compute daily availability as the share of minutes with records, from the first arrival through the last."""
    observed = col("observed_minutes")
    idle = col("idle_minutes")
    minute_counts = fill_missing_minutes(
        group_by_minute(records, "arrived_at").agg(count("*").alias("records"))
    )
    # Gaps and islands: the running record count is constant during an outage, so it groups that outage's idle minutes.
    return (
        minute_counts.withColumn("arrival_day", utc_day("minute_start"))
        .withColumn(
            "records_so_far",
            F.sum("records").over(cumulative_window("minute_start", "arrival_day")),
        )
        .groupBy("arrival_day", "records_so_far")
        .agg(
            count("*").alias("minutes"),
            count_if(col("records") == 0).alias("outage_minutes"),
        )
        .groupBy("arrival_day")
        .agg(
            F.sum("minutes").alias("observed_minutes"),
            F.sum("outage_minutes").alias("idle_minutes"),
            F.max("outage_minutes").alias("longest_outage_minutes"),
        )
        .select(
            "arrival_day",
            observed,
            (observed - idle).alias("active_minutes"),
            ((observed - idle) / observed).alias("availability"),
            (ERROR_BUDGET_ONE_IN * idle / observed).alias("budget_used"),
            (ERROR_BUDGET_ONE_IN * idle <= observed).alias("target_met"),
            "longest_outage_minutes",
        )
    )


def throughput_per_minute(
    spark: SparkSession, data_dir: str, rules: WindowRules = WindowRules()
) -> DataFrame:
    """Report the number of input events and emitted window results per minute."""
    return throughput_by_minute(read_table(spark, data_dir, "page_views"), rules)


def view_to_result_latency(
    spark: SparkSession,
    data_dir: str,
    rules: WindowRules = WindowRules(),
    budget_s: int = FRESHNESS_TARGET_S,
) -> DataFrame:
    """Report hourly view-to-result latency, which increases when traffic is low."""
    return latency_by_hour(read_valid_views(spark, data_dir), rules, budget_s)


def dead_letter_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rejection ratio over a rolling hour against the SLO of under 0.1%."""
    return rejections_in_last_hour(read_table(spark, data_dir, "page_views"))


def ingestion_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily ingestion availability against the 99.9% SLO, with error budget usage and the longest outage."""
    return availability_by_day(read_table(spark, data_dir, "page_views"))
