"""View counts per postcode and window that include every valid event, however late it arrives."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_estimate,
    lit,
    timestamp_seconds,
    when,
    window,
)

from viewtally.functions.aggregates import totals
from viewtally.functions.sketches import user_sketch
from viewtally.functions.times import HOUR, MINUTE, floor_timestamp
from viewtally.functions.validation import is_valid
from viewtally.operators.avro_decoding import decode_avro_events
from viewtally.operators.decoding import OK, decode_json_events
from viewtally.operators.frames import union_by_name
from viewtally.operators.views import valid_views
from viewtally.session import new_run_folder
from viewtally.sources.registry import read_stored_schemas
from viewtally.sources.streams import stream_table
from viewtally.streaming.tables.base import (
    MergingStream,
    TableStream,
    deduplicate_stream,
)


class SlidingCounts(TableStream):
    """View counts per postcode over sliding windows."""

    schema = "postcode string, window_start timestamp, window_end timestamp, view_count bigint"
    keys = ("postcode", "window_start")
    stored_by = "window_start"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window_minutes: int = 5,
        slide_minutes: int = 1,
    ) -> None:
        super().__init__(spark, folder)
        self.window = window(
            "event_time", f"{window_minutes} minutes", f"{slide_minutes} minutes"
        )

    def plan(self, stream: DataFrame) -> DataFrame:
        return (
            valid_views(stream)
            .groupBy("postcode", self.window)
            .agg(count("*").alias("view_count"))
            .withColumns(
                {"window_start": col("window.start"), "window_end": col("window.end")}
            )
        )


class DeduplicatedCounts(MergingStream):
    """Per-minute counts of deduplicated events. Deduplication state is never evicted from the state store."""

    schema = (
        "postcode string, window_start timestamp, view_count bigint, row_count bigint"
    )
    keys = ("postcode", "window_start")
    stored_by = "window_start"

    def plan(self, stream: DataFrame) -> DataFrame:
        views = valid_views(stream).select(
            "user_id", "postcode", "webpage", "event_time"
        )
        return union_by_name(
            deduplicate_stream(views).selectExpr(
                "postcode", "event_time", "1 AS view_count"
            ),
            views.selectExpr("postcode", "event_time", "1 AS row_count"),
        )

    def summarise(self, batch: DataFrame) -> DataFrame:
        window_start = floor_timestamp("event_time", MINUTE).alias("window_start")
        return batch.groupBy("postcode", window_start).agg(
            *totals("view_count", "row_count")
        )

    def changes(self, summary: DataFrame) -> DataFrame:
        return self.combined(summary, totals("view_count", "row_count"))

    def result(self) -> DataFrame:
        return self.table.read().selectExpr(
            *self.keys, "view_count", "row_count - view_count AS duplicates_dropped"
        )


class HourlyUsers(TableStream):
    """Exact view counts and approximate distinct users per postcode and hour, using one HLL sketch per window."""

    schema = (
        "postcode string, hour_start timestamp, view_count bigint, approx_users bigint"
    )
    keys = ("postcode", "hour_start")
    stored_by = "hour_start"

    def plan(self, stream: DataFrame) -> DataFrame:
        grouped = valid_views(stream).groupBy(
            "postcode", floor_timestamp("event_time", HOUR).alias("hour_start")
        )
        return grouped.agg(
            count("*").alias("view_count"),
            hll_sketch_estimate(user_sketch()).alias("approx_users"),
        )


class TwoTopicCounts(TableStream):
    """Per-minute counts across the Avro and JSON topics, read and checkpointed by a single query.

    Undecodable and invalid records are counted in the same aggregation, grouped by arrival minute.
    """

    schema = "outcome string, postcode string, window_start timestamp, binary_views bigint, json_views bigint"
    keys = ("outcome", "postcode", "window_start")
    stored_by = "window_start"

    @staticmethod
    def decoded(
        avro_records: DataFrame, json_messages: DataFrame, schemas: Mapping[int, str]
    ) -> DataFrame:
        """Decode the Avro and JSON streams and union them into the job's input."""
        return union_by_name(
            decode_avro_events(avro_records, schemas)
            .drop("payload")
            .withColumn("is_binary", lit(True)),
            decode_json_events(json_messages)
            .drop("payload")
            .withColumn("is_binary", lit(False)),
        )

    def plan(self, stream: DataFrame) -> DataFrame:
        outcome = (
            when(col("status") != OK, "undecodable")
            .when(is_valid(), "counted")
            .otherwise("invalid")
        )
        is_counted = col("outcome") == "counted"
        record_time = when(is_counted, timestamp_seconds("event_ts")).otherwise(
            col("arrived_at")
        )
        return (
            stream.withColumn("outcome", outcome)
            .groupBy(
                "outcome",
                when(is_counted, col("postcode")).alias("postcode"),
                floor_timestamp(record_time, MINUTE).alias("window_start"),
            )
            .agg(
                expr("count_if(is_binary) AS binary_views"),
                expr("count_if(NOT is_binary) AS json_views"),
            )
        )

    def result(self) -> DataFrame:
        valid_counts = self.table.read(col("outcome") == "counted")
        return valid_counts.drop("outcome").withColumn(
            "view_count", expr("binary_views + json_views")
        )

    def faults(self) -> DataFrame:
        """Return the total number of undecodable and invalid records for each topic."""
        rejected = self.table.read(col("outcome") != "counted").groupBy("outcome")
        return rejected.agg(
            F.sum("binary_views").alias("binary_records"),
            F.sum("json_views").alias("json_records"),
        )


def sliding_counts_stream(
    spark: SparkSession,
    data_dir: str,
    window_minutes: int = 5,
    slide_minutes: int = 1,
    work_dir: str | None = None,
) -> DataFrame:
    """Count views per postcode over sliding windows (by default, five minutes with a one-minute slide)."""
    work_dir = work_dir or new_run_folder(spark, "sliding_counts")
    job = SlidingCounts(spark, work_dir, window_minutes, slide_minutes)
    return job.drain(stream_table(spark, data_dir, "page_views")).result()


def deduplicated_counts_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count deduplicated views per minute, so events resent after a producer restart do not inflate the counts."""
    job = DeduplicatedCounts(
        spark, work_dir or new_run_folder(spark, "deduplicated_counts")
    )
    return job.drain(stream_table(spark, data_dir, "page_views")).result()


def approx_hourly_users_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate distinct users per postcode and hour, using bounded memory per window."""
    job = HourlyUsers(spark, work_dir or new_run_folder(spark, "hourly_users"))
    return job.drain(stream_table(spark, data_dir, "page_views")).result()


def two_topic_counts_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count views per minute across both topics while producers migrate from JSON to Avro."""
    events = TwoTopicCounts.decoded(
        stream_table(spark, data_dir, "topic_records"),
        stream_table(spark, data_dir, "json_messages"),
        read_stored_schemas(spark, data_dir),
    )
    return (
        TwoTopicCounts(spark, work_dir or new_run_folder(spark, "two_topic_counts"))
        .drain(events)
        .result()
    )
