"""Checkpoint recovery test and output reconciliation for the count job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from viewtally.config import OutputFolders
from viewtally.functions.aggregates import totals
from viewtally.functions.times import DAY
from viewtally.operators.frames import union_by_name
from viewtally.operators.window_schedule import LATE
from viewtally.session import new_run_folder
from viewtally.sinks.lines import read_current_counts, read_event_lines
from viewtally.sources.streams import replay_topic
from viewtally.streaming.counting.count_job import CountJob
from viewtally.streaming.job import stop_when


def reconcile_outputs(spark: SparkSession, folders: OutputFolders) -> DataFrame:
    """Return per-postcode totals for a job's raw, dead-letter and count outputs.

    No records were lost or duplicated if ``raw_lines = invalid_lines + late_lines + counted_views``.
    """
    is_late = col("reason") == LATE
    raw_df = read_event_lines(spark, folders.raw).select(
        "postcode", lit(1).alias("raw_lines")
    )
    dead_letters_df = read_event_lines(spark, folders.dead_letters, "reason").select(
        "postcode",
        (~is_late).cast("int").alias("invalid_lines"),
        is_late.cast("int").alias("late_lines"),
    )
    counts_df = read_current_counts(spark, folders.counts).withColumnRenamed(
        "view_count", "counted_views"
    )
    return (
        union_by_name(raw_df, dead_letters_df, counts_df)
        .groupBy("postcode")
        .agg(
            *totals(
                "raw_lines",
                "invalid_lines",
                "late_lines",
                "counted_views",
                "count_lines",
            )
        )
    )


def restart_count_job(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Test recovery by stopping the count job midway, restarting it from its checkpoint and reconciling its outputs."""
    work_dir = work_dir or new_run_folder(spark, "restart_count_job")
    folders = OutputFolders.under(work_dir)
    checkpoint = f"{work_dir}/checkpoint"

    # Stop the first job after one batch, leaving unread input and open windows.
    first_job = CountJob(spark, folders, checkpoint)
    first_job.interval_s = DAY
    stream_df = replay_topic(
        spark,
        data_dir,
        "page_views",
        first_job.replay_folder,
        first_job.narrow,
        min_batches=2,
    )
    query = first_job.start(stream_df)
    stop_when(query, lambda: query.lastProgress is not None)

    # Use a new job instance so that all state is restored from the checkpoint.
    CountJob(spark, folders, checkpoint).replay(data_dir, "page_views").finish()
    return reconcile_outputs(spark, folders)
