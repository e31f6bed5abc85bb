"""Per-user state: event-time sessions and view counters with a TTL."""

import math
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    explode,
    expr,
    greatest,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
)

from viewtally.functions.arrival import VISIT_ORDER
from viewtally.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    MINUTE,
    add_seconds,
    floor_timestamp,
)
from viewtally.operators.frames import union_by_name
from viewtally.operators.spans import with_chain_start
from viewtally.operators.views import valid_views
from viewtally.session import new_run_folder
from viewtally.sinks.keyed_table import DELETED_COLUMN
from viewtally.sources.streams import stream_table
from viewtally.streaming.tables.base import MergingStream

_VIEW_STRUCT_TYPE = (
    "struct<event_ts bigint, arrived_at timestamp, partition_id bigint, record_offset bigint,"
    " postcode string, webpage string>"
)


class UserSessions(MergingStream):
    """Sessions that end after ``gap_s`` seconds of inactivity. A late view may extend one or merge several.

    ``session_window`` either drops late rows or rewrites all sessions in every batch, so sessions are
    merged in the table instead, rewriting only those a batch affects. Sessions are stored as daily segments
    so that a batch reads only its own day partitions. Segments are merged across midnight on read.
    """

    schema = (
        "user_id bigint, session_start timestamp, session_end timestamp, view_count bigint,"
        f" first_view {_VIEW_STRUCT_TYPE}, last_view {_VIEW_STRUCT_TYPE}"
    )
    keys = ("user_id", "session_start")
    stored_by = "session_start"

    def __init__(
        self, spark: SparkSession, folder: str, gap_s: int = 30 * MINUTE
    ) -> None:
        super().__init__(spark, folder)
        self.gap_s = gap_s

    def plan(self, stream: DataFrame) -> DataFrame:
        view = struct(*VISIT_ORDER, "postcode", "webpage")
        return valid_views(stream).select("user_id", "event_time", view.alias("view"))

    def summarise(self, batch: DataFrame) -> DataFrame:
        """Pre-aggregate into ``gap_s`` time buckets, since a user's views in one bucket always share a session."""
        bucket_start = greatest(
            floor_timestamp("event_time", self.gap_s),
            floor_timestamp("event_time", DAY),
        )
        buckets = batch.groupBy("user_id", bucket_start.alias("slot"))
        return buckets.agg(
            *_session_aggregates("event_time", "event_time", lit(1), "view", "view")
        ).drop("slot")

    def changes(self, summary: DataFrame) -> DataFrame:
        existing = self.table.read_touched(summary, ["user_id"])
        spans = union_by_name(
            summary.withColumn("is_new", lit(True)),
            existing.withColumn("is_new", lit(False)),
        )
        # Merge each span into its session. If a stored span's start changes, also emit a tombstone for its old key.
        start_changed = ~col("is_new") & (col("session_start") != col("chain_start"))
        session_key = when(col(DELETED_COLUMN), col("session_start")).otherwise(
            col("chain_start")
        )
        return (
            self._chained(
                spans.withColumn("day_start", floor_timestamp("session_start", DAY)),
                "day_start",
            )
            .withColumn(
                DELETED_COLUMN,
                explode(
                    when(start_changed, lit([False, True])).otherwise(lit([False]))
                ),
            )
            .groupBy("user_id", DELETED_COLUMN, session_key)
            .agg(
                *_session_aggregates(
                    "session_start",
                    "session_end",
                    "view_count",
                    "first_view",
                    "last_view",
                ),
                bool_or("is_new").alias("is_touched"),
            )
            .filter(col("is_touched") | col(DELETED_COLUMN))
        )

    def result(self) -> DataFrame:
        """Merge daily segments into sessions.

        A segment with a non-null user and no midnight within ``gap_s`` is already complete, so it skips the sort.
        """
        padded_start = add_seconds("session_start", -self.gap_s)
        padded_end = add_seconds("session_end", self.gap_s)
        is_complete = isnotnull("user_id") & (
            floor_timestamp(padded_start, DAY) == floor_timestamp(padded_end, DAY)
        )
        # Segments only grow, so once one is near midnight, all its later versions also match this filter.
        grouped = self._chained(self.table.read(~is_complete)).groupBy(
            "user_id", "chain_start"
        )
        merged = grouped.agg(
            *_session_aggregates(
                "session_start", "session_end", "view_count", "first_view", "last_view"
            )
        )
        return union_by_name(self.table.read().filter(is_complete), merged).selectExpr(
            *self.keys,
            "session_end",
            "view_count",
            "first_view.postcode AS entry_postcode",
            "first_view.webpage AS entry_webpage",
            "last_view.webpage AS exit_webpage",
        )

    def _chained(self, spans: DataFrame, *extra_keys: str) -> DataFrame:
        return with_chain_start(
            spans,
            ["user_id", *extra_keys],
            "session_start",
            "session_end",
            self.gap_s * MICROS_PER_SECOND,
        )


def _session_aggregates(
    start: str, end: str, view_count: Column | str, first_view: str, last_view: str
) -> list[Column]:
    return [
        F.min(start).alias("session_start"),
        F.max(end).alias("session_end"),
        F.sum(view_count).alias("view_count"),
        F.min(first_view).alias("first_view"),
        F.max(last_view).alias("last_view"),
    ]


class UserCounters(MergingStream):
    """Per-user view counters that expire ``ttl_s`` seconds after the last arrival. Requires input in arrival order.

    A batch writes only changed counters, partitioned by the day of their last arrival. A partition is dropped once
    all its counters are expired or superseded. Expiry is based on arrival time, so replays are deterministic.
    """

    schema = "user_id bigint, last_day timestamp, view_count bigint, counting_since timestamp, last_seen_at timestamp"
    keys = ("user_id", "last_day")
    stored_by = "last_day"

    def __init__(self, spark: SparkSession, folder: str, ttl_s: int = DAY) -> None:
        super().__init__(spark, folder)
        self.ttl_s = ttl_s

    def narrow(self, records: DataFrame) -> DataFrame:
        return records.drop("webpage")

    def plan(self, stream: DataFrame) -> DataFrame:
        return valid_views(stream).selectExpr(
            "user_id",
            "1L AS view_count",
            "arrived_at AS counting_since",
            "arrived_at AS last_seen_at",
        )

    def summarise(self, batch: DataFrame) -> DataFrame:
        return _merge_counters(batch, floor_timestamp("last_seen_at", self.ttl_s))

    def changes(self, summary: DataFrame) -> DataFrame:
        spans = union_by_name(
            summary,
            _latest_counters(self.table.read(matching=summary.select("user_id"))),
        )
        sessionised = with_chain_start(
            spans,
            ["user_id"],
            "counting_since",
            "last_seen_at",
            self.ttl_s * MICROS_PER_SECOND,
        )
        return _latest_counters(
            _merge_counters(sessionised, col("chain_start"))
        ).withColumn("last_day", floor_timestamp("last_seen_at", DAY))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        super().process(batch, batch_id)
        if (days := self.table.days()) and days[0] < self._first_live_day():
            self.compact()

    def compact(self) -> None:
        self.table.compact(self._first_live_day())

    def result(self) -> DataFrame:
        counters = self.table.read()
        (max_arrival_us,) = counters.agg(
            expr("coalesce(unix_micros(max(last_seen_at)), 0)")
        ).first()
        return _latest_counters(
            counters.filter(
                f"unix_micros(last_seen_at) > {max_arrival_us - self.ttl_s * MICROS_PER_SECOND}"
            )
        )

    def _first_live_day(self) -> date | None:
        days = self.table.days()
        return days[-1] - timedelta(days=math.ceil(self.ttl_s / DAY)) if days else None


def _latest_counters(counters: DataFrame) -> DataFrame:
    """Return the latest counter for each user."""
    value_columns = ("view_count", "counting_since", "last_seen_at")
    return counters.groupBy("user_id").agg(
        *(max_by(name, "last_seen_at").alias(name) for name in value_columns)
    )


def _merge_counters(counters: DataFrame, group_key: Column) -> DataFrame:
    return (
        counters.groupBy("user_id", group_key.alias("span"))
        .agg(
            F.sum("view_count").alias("view_count"),
            F.min("counting_since").alias("counting_since"),
            F.max("last_seen_at").alias("last_seen_at"),
        )
        .drop("span")
    )


def user_sessions_stream(
    spark: SparkSession,
    data_dir: str,
    gap_s: int = 30 * MINUTE,
    work_dir: str | None = None,
) -> DataFrame:
    """Return each user's sessions with entry and exit pages, using an inactivity gap of ``gap_s`` seconds."""
    job = UserSessions(spark, work_dir or new_run_folder(spark, "user_sessions"), gap_s)
    return job.drain(stream_table(spark, data_dir, "page_views")).result()


def user_counters_stream(
    spark: SparkSession, data_dir: str, ttl_s: int = DAY, work_dir: str | None = None
) -> DataFrame:
    """Return running view counts for users active in the last ``ttl_s`` seconds (24 hours by default)."""
    job = UserCounters(spark, work_dir or new_run_folder(spark, "user_counters"), ttl_s)
    return job.replay(data_dir, "page_views").result()
