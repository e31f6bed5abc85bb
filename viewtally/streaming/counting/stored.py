"""Run the count job on stored topics and read back its outputs.

Each job writes its outputs and checkpoint to ``work_dir``, and resumes when rerun with the same directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_seconds, when

from viewtally.config import CountSettings, OutputFolders, WindowRules
from viewtally.functions.aggregates import totals
from viewtally.operators.frames import union_by_name
from viewtally.operators.views import window_counts
from viewtally.operators.window_schedule import LATE
from viewtally.session import new_run_folder, run_concurrently
from viewtally.sinks.lines import (
    read_count_lines,
    read_current_counts,
    read_event_lines,
    read_lines,
)
from viewtally.sources.registry import read_stored_schemas
from viewtally.sources.tables import read_table
from viewtally.streaming.counting.count_job import CountJob
from viewtally.streaming.counting.formats import avro_format, json_payloads


def count_binary_topic(
    spark: SparkSession,
    data_dir: str,
    folders: OutputFolders,
    checkpoint: str,
    settings: CountSettings = CountSettings(),
) -> CountJob:
    """Run the production job on ``topic_records`` to completion. The event-time clock follows the slowest partition."""
    partition_ids_df = (
        read_table(spark, data_dir, "topic_records").select("partition_id").distinct()
    )
    job = CountJob(spark, folders, checkpoint, settings, source_partitions=())
    stream_df, schemas, partitions = run_concurrently(
        spark,
        lambda: job.take_in(data_dir, "topic_records"),
        lambda: read_stored_schemas(spark, data_dir),
        partition_ids_df.collect,
    )
    job.message_format = avro_format(lambda _: schemas)
    job.source_partitions = [partition.partition_id for partition in partitions]
    return job.drain(stream_df).finish()


def count_json_topic(
    spark: SparkSession,
    data_dir: str,
    folders: OutputFolders,
    checkpoint: str,
    settings: CountSettings = CountSettings(),
) -> CountJob:
    """Run the job on ``json_messages`` to completion, preserving the original payloads."""
    job = CountJob(spark, folders, checkpoint, settings, message_format=json_payloads)
    return job.replay(data_dir, "json_messages").finish()


def count_decoded_topic(
    spark: SparkSession,
    data_dir: str,
    folders: OutputFolders,
    checkpoint: str,
    settings: CountSettings = CountSettings(),
) -> CountJob:
    """Run the job on ``page_views`` to completion."""
    return (
        CountJob(spark, folders, checkpoint, settings)
        .replay(data_dir, "page_views")
        .finish()
    )


def topic_count_job(
    spark: SparkSession,
    data_dir: str,
    window_minutes: int = 1,
    work_dir: str | None = None,
) -> DataFrame:
    """Decode, archive, validate and count the binary topic. Return each window's latest published count."""
    work_dir = work_dir or new_run_folder(spark, "topic_count_job")
    folders = OutputFolders.under(work_dir)
    count_binary_topic(
        spark,
        data_dir,
        folders,
        f"{work_dir}/checkpoint",
        CountSettings(WindowRules(window_minutes)),
    )
    return read_current_counts(spark, folders.counts).drop("count_lines")


def json_count_job(
    spark: SparkSession,
    data_dir: str,
    window_minutes: int = 1,
    work_dir: str | None = None,
) -> DataFrame:
    """Archive, validate and count the JSON topic. Return each window's view, late-event and output line counts."""
    work_dir = work_dir or new_run_folder(spark, "json_count_job")
    folders = OutputFolders.under(work_dir)
    count_json_topic(
        spark,
        data_dir,
        folders,
        f"{work_dir}/checkpoint",
        CountSettings(WindowRules(window_minutes)),
    )
    return read_counts_with_late(spark, folders, window_minutes)


def read_counts_with_late(
    spark: SparkSession, folders: OutputFolders, window_minutes: int
) -> DataFrame:
    """Return each window's current view count, late-event count and number of published count lines."""
    late_df = read_event_lines(spark, folders.dead_letters, "reason").filter(
        col("reason") == LATE
    )
    late_counts_df = window_counts(
        late_df.withColumn("event_time", timestamp_seconds("event_ts")), window_minutes
    )
    return (
        union_by_name(
            read_current_counts(spark, folders.counts),
            late_counts_df.withColumnRenamed("view_count", "late_count"),
        )
        .groupBy("postcode", "window_start", "window_end")
        .agg(*totals("view_count", "late_count", "count_lines"))
    )


def emission_log_stream(
    spark: SparkSession,
    data_dir: str,
    rules: WindowRules = WindowRules(),
    work_dir: str | None = None,
) -> DataFrame:
    """Return all published minute counts: each window's initial result and one revision per event in the grace period."""
    work_dir = work_dir or new_run_folder(spark, "emission_log_stream")
    folders = OutputFolders(counts=f"{work_dir}/counts")
    count_decoded_topic(
        spark, data_dir, folders, f"{work_dir}/checkpoint", CountSettings(rules)
    )
    return read_count_lines(spark, folders.counts).drop("line_text")


def dead_letter_stream(
    spark: SparkSession,
    data_dir: str,
    rules: WindowRules = WindowRules(),
    work_dir: str | None = None,
) -> DataFrame:
    """Route invalid and late events to one dead-letter folder and return its lines with their reasons."""
    work_dir = work_dir or new_run_folder(spark, "dead_letter_stream")
    folders = OutputFolders(dead_letters=f"{work_dir}/dead_letters")
    count_decoded_topic(
        spark, data_dir, folders, f"{work_dir}/checkpoint", CountSettings(rules)
    )
    kind = when(col("reason") == LATE, "late").otherwise("invalid")
    return read_lines(spark, folders.dead_letters, "reason").select(
        kind.alias("kind"), "reason", "line_text"
    )


def five_minute_count_stream(
    spark: SparkSession,
    data_dir: str,
    window_minutes: int = 5,
    work_dir: str | None = None,
) -> DataFrame:
    """Count views per window (five minutes by default) and return each final result with its JSON line."""
    work_dir = work_dir or new_run_folder(spark, "five_minute_count_stream")
    folders = OutputFolders(counts=f"{work_dir}/counts")
    settings = CountSettings(WindowRules(window_minutes), final_only=True)
    count_decoded_topic(spark, data_dir, folders, f"{work_dir}/checkpoint", settings)
    return read_count_lines(spark, folders.counts).select(
        "postcode", "window_start", "view_count", "line_text"
    )


def closed_windows_stream(
    spark: SparkSession,
    data_dir: str,
    rules: WindowRules = WindowRules(),
    work_dir: str | None = None,
) -> DataFrame:
    """Publish each minute count once it is final. Open windows remain in the checkpoint."""
    work_dir = work_dir or new_run_folder(spark, "closed_windows_stream")
    folders = OutputFolders(counts=f"{work_dir}/counts")
    job = CountJob(
        spark, folders, f"{work_dir}/checkpoint", CountSettings(rules, final_only=True)
    )
    job.replay(data_dir, "page_views")
    return read_count_lines(spark, folders.counts).drop("emission", "line_text")
