"""Streaming tables built from the service's own output: its count log and its monitoring samples."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by

from viewtally.operators.decoding import decode_count_lines
from viewtally.operators.frames import cached, ensure_min_partitions
from viewtally.operators.series import SERIES, finite_readings
from viewtally.operators.timeline import group_by_minute
from viewtally.session import new_run_folder
from viewtally.sinks.keyed_table import KeyedTable
from viewtally.sources.streams import stream_table
from viewtally.sources.tables import LINE_KEY, SCHEMAS
from viewtally.streaming.tables.base import MergingStream, deduplicate_stream


class LatestCounts(MergingStream):
    """The current count for each window in the count log. Malformed lines are written to ``quarantine``."""

    schema = (
        "deployment string, postcode string, window_start timestamp, window_end timestamp,"
        " view_count bigint, updated_at timestamp"
    )
    keys = ("deployment", "postcode", "window_start", "window_end")
    stored_by = "window_start"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.quarantine = KeyedTable(
            spark, f"{folder}/quarantine", SCHEMAS["count_log"], LINE_KEY
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(
            decode_count_lines(ensure_min_partitions(batch, *LINE_KEY))
        ) as lines:
            self.quarantine.upsert(
                lines.filter("NOT is_readable").select(*batch.columns).distinct(),
                batch_id,
            )
            super().apply(lines.filter("is_readable"), batch_id)

    def compact(self) -> None:
        super().compact()
        self.quarantine.compact()

    def summarise(self, batch: DataFrame) -> DataFrame:
        return (
            batch.withColumnRenamed("committed_at", "updated_at")
            .groupBy(*self.keys)
            .agg(*self._largest_count())
        )

    def changes(self, summary: DataFrame) -> DataFrame:
        return self.combined(summary, self._largest_count())

    @staticmethod
    def _largest_count() -> list[Column]:
        return [
            expr("max(view_count) AS view_count"),
            expr("min(struct(-view_count, updated_at)).updated_at AS updated_at"),
        ]


class MetricRollup(MergingStream):
    """One summary row per series and minute. Samples are deduplicated across batches using the state store."""

    schema = (
        "deployment string, node string, metric string, minute_start timestamp, sample_count bigint,"
        " min_reading double, max_reading double, reading_sum double, last_reading double, last_at timestamp"
    )
    keys = (*SERIES, "minute_start")
    stored_by = "minute_start"

    def plan(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(finite_readings(stream))

    def summarise(self, batch: DataFrame) -> DataFrame:
        initial_stats = dict.fromkeys(
            ["min_reading", "max_reading", "reading_sum", "last_reading"],
            col("reading"),
        )
        samples = batch.withColumns(
            initial_stats | {"sample_count": lit(1), "last_at": col("scraped_at")}
        )
        return group_by_minute(samples, "scraped_at", *SERIES).agg(
            *self._merged_summary()
        )

    def changes(self, summary: DataFrame) -> DataFrame:
        return self.combined(summary, self._merged_summary())

    def result(self) -> DataFrame:
        summaries = self.table.read().withColumn(
            "mean_reading", col("reading_sum") / col("sample_count")
        )
        reading_columns = ["min_reading", "max_reading", "mean_reading", "last_reading"]
        return summaries.select(*self.keys, "sample_count", *reading_columns)

    @staticmethod
    def _merged_summary() -> list[Column]:
        return [
            F.sum("sample_count").alias("sample_count"),
            F.min("min_reading").alias("min_reading"),
            F.max("max_reading").alias("max_reading"),
            F.sum("reading_sum").alias("reading_sum"),
            max_by("last_reading", "last_at").alias("last_reading"),
            F.max("last_at").alias("last_at"),
        ]


def latest_counts_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the append-only count log into a table of each window's current count."""
    job = LatestCounts(spark, work_dir or new_run_folder(spark, "latest_counts"))
    return job.drain(stream_table(spark, data_dir, "count_log")).result()


def metric_rollup_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain a one-minute rollup of each monitoring series, merging late samples and ignoring duplicates."""
    job = MetricRollup(spark, work_dir or new_run_folder(spark, "metric_rollup"))
    return job.drain(stream_table(spark, data_dir, "metric_samples")).result()
