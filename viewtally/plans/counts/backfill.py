"""Build the minute-count table from daily incremental loads that may update earlier event days."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, timestamp_seconds

from viewtally.functions.times import (
    DAY,
    MINUTE,
    day_start_epoch_seconds,
    floor_timestamp,
    utc_day,
)
from viewtally.operators.frames import cached
from viewtally.operators.views import rejected_views, valid_views
from viewtally.session import new_run_folder, run_concurrently
from viewtally.sinks.keyed_table import KeyedTable
from viewtally.sources.tables import RECORD_KEY, SCHEMAS, read_table

_KEYS = ["postcode", "window_start", "load_day"]
_SCHEMA = (
    "postcode string, window_start timestamp, load_day timestamp, view_count bigint"
)


class DailyCountTable:
    """Minute counts partitioned by event day and loaded by arrival day.

    The table stores a partial count per window and load, and each load atomically replaces its own partial counts.
    Loads can therefore run in any order, be interrupted, and be rerun, even after their day has received more views.
    """

    def __init__(self, spark: SparkSession, folder: str, quarantine: str) -> None:
        self.spark = spark
        self.table = KeyedTable(spark, folder, _SCHEMA, _KEYS, stored_by="window_start")
        rejected_schema = f"{SCHEMAS['page_views']}, verdict string"
        self.quarantine = KeyedTable(
            spark,
            quarantine,
            rejected_schema,
            ["arrived_at", *RECORD_KEY],
            stored_by="arrived_at",
        )

    def backfill(self, events: DataFrame, days: Iterable[date] | None = None) -> None:
        """Load the given arrival days (all by default), skipping days with no events."""
        load_days = None if days is None else list(days)
        if load_days == []:
            return
        if load_days:
            events = _filter_by_arrival_day(
                events, min(load_days), max(load_days)
            ).filter(utc_day("arrived_at").isin(load_days))
        staged = self.stage(events)
        for day in load_days or staged.days():
            self.load(staged.read(days=[day]))

    def stage(self, events: DataFrame) -> KeyedTable:
        """Quarantine invalid events and count valid ones by arrival day. Each step covers all days in one scan."""
        staged = KeyedTable(
            self.spark,
            new_run_folder(self.spark, "daily_counts"),
            _SCHEMA,
            _KEYS,
            "load_day",
        )
        minute = floor_timestamp("event_time", MINUTE)
        day = floor_timestamp("arrived_at", DAY)
        counts = (
            valid_views(events)
            .groupBy("postcode", minute, day)
            .count()
            .toDF(*staged.columns)
        )
        with cached(counts), cached(rejected_views(events)) as rejected:
            run_concurrently(
                self.spark,
                lambda: staged.upsert(counts),
                lambda: self.quarantine.insert_new(rejected),
            )
        return staged

    def load(self, counts: DataFrame) -> None:
        """Upsert one day's new or changed staged counts. Unaffected event days are neither read nor written."""
        self.table.upsert(
            counts.join(
                self.table.read_touched(counts, _KEYS), counts.columns, "left_anti"
            )
        )

    def read(self) -> DataFrame:
        """Return each window's view count, number of contributing loads and latest load day."""
        windows = self.table.read().groupBy(
            "postcode", "window_start", utc_day("window_start").alias("event_day")
        )
        return windows.agg(
            F.sum("view_count").alias("view_count"),
            count("*").alias("load_count"),
            utc_day(F.max("load_day")).alias("last_load_day"),
        )


def _filter_by_arrival_day(
    events: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Filter on an ``arrived_at`` range so that predicate pushdown can skip other days."""
    start = timestamp_seconds(lit(day_start_epoch_seconds(first_day)))
    end = timestamp_seconds(lit(day_start_epoch_seconds(last_day) + DAY))
    return events.filter((col("arrived_at") >= start) & (col("arrived_at") < end))


def daily_count_backfill(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Backfill the minute-count table day by day, rerun the first load to simulate a retry, and return the table."""
    work_dir = work_dir or new_run_folder(spark, "daily_count_backfill")
    events = read_table(spark, data_dir, "page_views")
    counts = DailyCountTable(spark, f"{work_dir}/counts", f"{work_dir}/quarantine")
    staged = counts.stage(events)
    for day in staged.days() + staged.days()[:1]:
        counts.load(staged.read(days=[day]))
    return counts.read()
