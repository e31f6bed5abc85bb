"""SLO, checkpoint and restart recovery reports built from each deployment's scraped metrics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lag,
    try_divide,
    unix_micros,
    when,
)

from viewtally.config import ERROR_BUDGET_ONE_IN
from viewtally.functions.aggregates import totals
from viewtally.functions.times import MINUTE, floor_timestamp, utc_day
from viewtally.operators import series
from viewtally.operators.frames import materialize, union_by_name
from viewtally.operators.ordered_scan import smallest, with_prefix_scan
from viewtally.operators.timeline import group_by_minute
from viewtally.sources.tables import read_table

CHECKPOINT_TIMEOUT_MS = 60_000
RECOVERY_OBJECTIVE_MS = 60_000


def daily_scorecards(samples: DataFrame) -> DataFrame:
    """Evaluate the availability and checkpoint SLOs per deployment and day."""
    span_minutes = f"(unix_seconds(max(minute_start)) - unix_seconds(min(minute_start))) div {MINUTE} + 1"
    idle_minutes = col("observed_minutes") - col("flowing_minutes")
    records_in = col("inflow") * series.SCRAPE_INTERVAL_S
    return (
        _health_by_minute(samples)
        .groupBy("deployment", utc_day("minute_start").alias("scrape_day"))
        .agg(
            expr(span_minutes).alias("observed_minutes"),
            count_if("is_flowing").alias("flowing_minutes"),
            *totals(
                "inflow", "rejected", "checkpoint_samples", "slow_checkpoint_samples"
            ),
        )
        .select(
            "deployment",
            "scrape_day",
            "observed_minutes",
            "flowing_minutes",
            (ERROR_BUDGET_ONE_IN * idle_minutes <= col("observed_minutes")).alias(
                "availability_met"
            ),
            "rejected",
            when(records_in > 0, col("rejected") / records_in).alias("rejected_ratio"),
            "slow_checkpoint_samples",
            when(
                col("checkpoint_samples") > 0, col("slow_checkpoint_samples") == 0
            ).alias("checkpoints_met"),
        )
    )


def _health_by_minute(samples: DataFrame) -> DataFrame:
    metric = col("metric")
    reading = col("reading")
    counters = series.with_increase(
        series.prepare_samples(samples, series.REJECTED_COUNT)
    )
    # Only readings that are summed or counted need deduplication. The rest just mark a minute as observed.
    finite = series.finite_readings(samples)
    needs_dedup = metric.isin(series.RECORDS_IN, series.CHECKPOINT_DURATION)
    readings = union_by_name(
        counters, finite.filter(needs_dedup).distinct(), finite.filter(~needs_dedup)
    )
    input_rate = when(metric == series.RECORDS_IN, reading)
    is_checkpoint = metric == series.CHECKPOINT_DURATION
    return group_by_minute(readings, "scraped_at", "deployment").agg(
        bool_or(input_rate > 0).alias("is_flowing"),
        F.sum(input_rate).alias("inflow"),
        F.sum("increase").alias("rejected"),
        count_if(is_checkpoint).alias("checkpoint_samples"),
        count_if(is_checkpoint & (reading >= CHECKPOINT_TIMEOUT_MS)).alias(
            "slow_checkpoint_samples"
        ),
    )


def checkpoint_durations(samples: DataFrame, period_minutes: int) -> DataFrame:
    """Compare each deployment's checkpoint durations per period with the timeout and the previous non-empty period."""
    durations = series.finite_readings(
        series.filter_by_metric(samples, series.CHECKPOINT_DURATION)
    ).distinct()
    previous_mean = lag("mean_ms").over(
        Window.partitionBy("deployment").orderBy("period_start")
    )
    return (
        durations.groupBy(
            "deployment",
            floor_timestamp("scraped_at", period_minutes * MINUTE).alias(
                "period_start"
            ),
        )
        .agg(
            count("*").alias("sample_count"),
            avg("reading").alias("mean_ms"),
            F.max("reading").alias("max_ms"),
        )
        .withColumn("timeout_share", col("max_ms") / CHECKPOINT_TIMEOUT_MS)
        .withColumn("growth_factor", try_divide("mean_ms", previous_mean))
    )


def find_restart_recoveries(samples: DataFrame) -> DataFrame:
    """Detect restarts from uptime resets and find the next sample with input on any node of the same deployment."""
    samples = series.prepare_samples(samples, series.UPTIME, series.RECORDS_IN)
    restarts = materialize(
        series.with_previous_sample(series.filter_by_metric(samples, series.UPTIME))
        .filter("reading < previous_reading")
        .selectExpr(
            "deployment", "node", "scraped_at", "previous_reading AS uptime_before_ms"
        )
    )
    active_samples = series.filter_by_metric(samples, series.RECORDS_IN).filter(
        "reading > 0"
    )
    events = union_by_name(
        restarts,
        active_samples.selectExpr(
            "deployment", "node", "scraped_at", "scraped_at AS flowed_at"
        ),
    )
    # Scan in descending time order with restarts first on ties, so each restart sees only strictly later samples.
    time_desc = [-unix_micros("scraped_at"), isnotnull("flowed_at"), "node"]
    return (
        with_prefix_scan(
            events, ["deployment"], time_desc, recovered_at=smallest("flowed_at")
        )
        .filter("flowed_at IS NULL")
        .selectExpr(
            "deployment",
            "node",
            "scraped_at AS restarted_at",
            "uptime_before_ms",
            "recovered_at",
            "(unix_micros(recovered_at) - unix_micros(scraped_at)) div 1000 AS recovery_ms",
        )
    )


def service_level_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion availability, dead-letter ratio and checkpoint timeout compliance per deployment and day."""
    return daily_scorecards(read_table(spark, data_dir, "metric_samples"))


def checkpoint_duration_trend(
    spark: SparkSession, data_dir: str, period_minutes: int = 15
) -> DataFrame:
    """Report checkpoint duration trends, to detect growing state or slow storage before checkpoints time out."""
    return checkpoint_durations(
        read_table(spark, data_dir, "metric_samples"), period_minutes
    )


def restart_recovery_times(
    spark: SparkSession, data_dir: str, objective_ms: int = RECOVERY_OBJECTIVE_MS
) -> DataFrame:
    """Report each restart detected in the uptime metric and the time until ingestion resumed."""
    restarts = find_restart_recoveries(read_table(spark, data_dir, "metric_samples"))
    return restarts.withColumn("objective_met", col("recovery_ms") <= objective_ms)
