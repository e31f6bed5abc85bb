"""Per-minute anomaly detection on deployment metrics, using per-series baselines rather than static thresholds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    col,
    expr,
    greatest,
    lit,
    percentile_approx,
    sinh,
    when,
)

from viewtally.operators import series
from viewtally.operators.frames import materialize
from viewtally.operators.timeline import group_by_minute
from viewtally.sources.tables import read_table

# Lag and checkpoint duration are anomalous only when high; throughput can be anomalous in either direction.
RISING_METRICS = (series.CONSUMER_LAG, series.CHECKPOINT_DURATION)
FLOW_METRICS = (series.RECORDS_IN, series.RECORDS_OUT)
# The interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349
# Lower bound on the spread, so that a near-constant series still tolerates about 10% noise.
MIN_SPREAD = 0.1


def minute_levels(samples: DataFrame) -> DataFrame:
    """Compute each monitored series' mean ``reading`` per minute and its log-scaled (asinh) ``level``."""
    monitored_samples = (
        series.finite_readings(samples)
        .filter(col("metric").isin(*RISING_METRICS, *FLOW_METRICS))
        .distinct()
    )
    return (
        group_by_minute(monitored_samples, "scraped_at", *series.SERIES)
        .agg(avg("reading").alias("reading"))
        .withColumn("level", asinh("reading"))
    )


def fit_baselines(levels: DataFrame) -> DataFrame:
    """Estimate each series' median (``usual_level``) and ``spread`` from quartiles, for robustness to outliers."""
    return (
        levels.groupBy(*series.SERIES)
        .agg(percentile_approx("level", [0.25, 0.5, 0.75]).alias("quartiles"))
        .selectExpr(
            *series.SERIES,
            "quartiles[1] AS usual_level",
            f"greatest((quartiles[2] - quartiles[0]) / {NORMAL_IQR}, {MIN_SPREAD}) AS spread",
        )
    )


def score_anomalies(
    levels: DataFrame, baselines: DataFrame, threshold: float
) -> DataFrame:
    """Score each deployment and minute by the most anomalous robust z-score among its series."""
    z_score = expr("(level - usual_level) / spread")
    is_one_sided = col("metric").isin(*RISING_METRICS)
    score = when(is_one_sided, greatest(z_score, lit(0.0))).otherwise(F.abs(z_score))
    return (
        levels.join(baselines, list(series.SERIES))
        .withColumns({"anomaly_score": score, "usual_reading": sinh("usual_level")})
        .groupBy("deployment", "minute_start")
        .agg(
            expr(
                "max(struct(anomaly_score, metric, node, reading, usual_reading)) AS worst"
            )
        )
        .selectExpr(
            "deployment",
            "minute_start",
            "worst.*",
            f"worst.anomaly_score >= {threshold} AS is_anomaly",
        )
    )


def metric_anomaly_scores(
    spark: SparkSession, data_dir: str, threshold: float = 4.0
) -> DataFrame:
    """Score each deployment's lag, throughput and checkpoint metrics per minute and report the most anomalous series."""
    levels = materialize(minute_levels(read_table(spark, data_dir, "metric_samples")))
    return score_anomalies(levels, fit_baselines(levels), threshold)
