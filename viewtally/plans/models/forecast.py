"""Next-day hourly traffic forecast per postcode, for capacity planning."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    ln,
    posexplode,
    timestamp_seconds,
    when,
)

from viewtally.functions.aggregates import totals_by_hour
from viewtally.functions.times import (
    DAY,
    HOUR,
    day_start_epoch_seconds,
    utc_day,
    utc_hour_of_day,
)
from viewtally.operators.frames import materialize
from viewtally.operators.views import read_valid_views

FORECAST_DAY = date(2025, 4, 1)
# A postcode's hourly profile outweighs the site-wide prior once its history exceeds this many views.
PRIOR_VIEWS = 300
# Views per user and hour count fully up to this threshold and are damped logarithmically above it,
# so that a single user's burst is not mistaken for a daily peak.
USUAL_USER_VIEWS = 20


def forecast_day(history: DataFrame) -> DataFrame:
    """Compute ``predicted_views`` for each postcode in ``history`` and each ``hour`` of the day.

    The prediction is the postcode's daily volume multiplied by its share of views in that hour. Low-traffic
    postcodes have too few views for a reliable hourly profile, so each is shrunk towards the site-wide profile.
    """
    hourly_views = materialize(_damped_hourly_views(history))
    views = col("views")
    prior = PRIOR_VIEWS * lit(_site_hourly_profile(hourly_views))[col("hour")]
    hourly_share = (col("hour_views") + prior) / (views + PRIOR_VIEWS)
    return (
        hourly_views.groupBy("postcode")
        .agg(F.sum(views).alias("views"), totals_by_hour("views").alias("by_hour"))
        .select("postcode", views, posexplode("by_hour").alias("hour", "hour_views"))
        .select(
            "postcode",
            "hour",
            (views / _effective_days(hourly_views) * hourly_share).alias(
                "predicted_views"
            ),
        )
    )


def backtest(valid_views: DataFrame, day: date) -> DataFrame:
    """Forecast ``day`` using only data available before it, alongside actual views and a previous-day baseline."""
    day_start = day_start_epoch_seconds(day)
    event_ts = col("event_ts")
    is_before_cutoff = (col("arrived_at") < timestamp_seconds(lit(day_start))) & (
        event_ts < day_start
    )
    observed = (
        valid_views.filter((event_ts >= day_start - DAY) & (event_ts < day_start + DAY))
        .groupBy("postcode", utc_hour_of_day("event_time").alias("hour"))
        .agg(
            count_if(event_ts >= day_start).alias("actual_views"),
            count_if(is_before_cutoff).alias("baseline_views"),
        )
    )
    hour_start = timestamp_seconds(day_start + col("hour").cast("bigint") * HOUR)
    return (
        forecast_day(valid_views.filter(is_before_cutoff))
        .join(observed, ["postcode", "hour"], "left")
        .select(
            "postcode",
            hour_start.alias("hour_start"),
            "actual_views",
            "baseline_views",
            "predicted_views",
        )
        .fillna(0, ["actual_views", "baseline_views"])
    )


def _damped_hourly_views(history: DataFrame) -> DataFrame:
    views = col("user_views")
    damped = when(views <= USUAL_USER_VIEWS, views).otherwise(
        USUAL_USER_VIEWS * (1 + ln(views / USUAL_USER_VIEWS))
    )
    return (
        history.withColumns(
            {"day": utc_day("event_time"), "hour": utc_hour_of_day("event_time")}
        )
        .groupBy("postcode", "day", "hour", "user_id")
        .agg(count("*").alias("user_views"))
        .groupBy("postcode", "day", "hour")
        .agg(F.sum(damped).alias("views"))
    )


def _site_hourly_profile(hourly_views: DataFrame) -> list[float]:
    (hourly_totals,) = hourly_views.agg(totals_by_hour("views")).first()
    return [views / (sum(hourly_totals) or 1) for views in hourly_totals]


def _effective_days(hourly_views: DataFrame) -> float:
    """Return the number of days of history, weighted by traffic so that an isolated old event does not add a day."""
    daily_views = hourly_views.groupBy("day").agg(F.sum("views").alias("views"))
    (days,) = daily_views.agg(
        F.pow(F.sum("views"), 2) / F.sum(F.pow("views", 2))
    ).first()
    return days or 1.0


def traffic_forecast(
    spark: SparkSession, data_dir: str, day: date = FORECAST_DAY
) -> DataFrame:
    """Report the hourly forecast for ``day`` from earlier data, alongside actual views and a previous-day baseline."""
    return backtest(read_valid_views(spark, data_dir), day)
