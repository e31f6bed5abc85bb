"""Streaming counts of records dropped before windowing because they fail validation or decoding."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, length, when

from viewtally.functions.aggregates import total
from viewtally.functions.times import HOUR, floor_timestamp
from viewtally.functions.validation import BLANK_POSTCODE, FUTURE, TOO_OLD
from viewtally.operators.avro_decoding import decode_avro_events
from viewtally.operators.decoding import OK
from viewtally.operators.timeline import group_by_minute, cumulative_window
from viewtally.operators.views import rejected_views
from viewtally.session import new_run_folder
from viewtally.sources.registry import read_stored_schemas
from viewtally.sources.streams import stream_table
from viewtally.streaming.tables.base import TableStream


class RejectedViews(TableStream):
    """Rejections per minute and reason. The running total is computed on read, so a late record updates one row."""

    schema = "minute_start timestamp, blank_count bigint, too_old_count bigint, future_count bigint"
    keys = ("minute_start",)
    stored_by = "minute_start"

    def plan(self, stream: DataFrame) -> DataFrame:
        reasons = {
            "blank_count": BLANK_POSTCODE,
            "too_old_count": TOO_OLD,
            "future_count": FUTURE,
        }
        return group_by_minute(rejected_views(stream), "arrived_at").agg(
            *(
                count_if(col("verdict") == reason).alias(name)
                for name, reason in reasons.items()
            )
        )

    def result(self) -> DataFrame:
        rejected_count = expr("sum(blank_count + too_old_count + future_count)")
        return self.table.read().withColumn(
            "dlq_routed_count", rejected_count.over(cumulative_window("minute_start"))
        )


class DecodeFailures(TableStream):
    """Avro record counts and decode failures per partition and hour."""

    schema = "partition_id bigint, hour_start timestamp, record_count bigint, failures bigint, failed_bytes bigint"
    keys = ("partition_id", "hour_start")
    stored_by = "hour_start"

    def __init__(
        self, spark: SparkSession, folder: str, schemas: Mapping[int, str]
    ) -> None:
        super().__init__(spark, folder)
        self.schemas = schemas

    def plan(self, stream: DataFrame) -> DataFrame:
        is_failure = col("status") != OK
        return (
            decode_avro_events(stream, self.schemas)
            .groupBy(
                "partition_id", floor_timestamp("arrived_at", HOUR).alias("hour_start")
            )
            .agg(
                count("*").alias("record_count"),
                count_if(is_failure).alias("failures"),
                total(when(is_failure, length("payload"))).alias("failed_bytes"),
            )
        )

    def result(self) -> DataFrame:
        running_total = F.sum("failures").over(
            cumulative_window("hour_start", "partition_id")
        )
        return self.table.read().withColumn("failures_so_far", running_total)


def rejected_view_counter(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the cumulative count of events rejected by validation, with a per-minute breakdown by reason."""
    job = RejectedViews(spark, work_dir or new_run_folder(spark, "rejected_views"))
    return job.drain(stream_table(spark, data_dir, "page_views")).result()


def decode_failure_counter(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the running count and the payload size of undecodable records per partition and hour."""
    job = DecodeFailures(
        spark,
        work_dir or new_run_folder(spark, "decode_failures"),
        read_stored_schemas(spark, data_dir),
    )
    return job.drain(stream_table(spark, data_dir, "topic_records")).result()
