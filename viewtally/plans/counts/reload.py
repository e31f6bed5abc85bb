"""Batch counts over a bounded set of events. The input is complete, so no event is treated as late."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from viewtally.config import OutputFolders, ValidationRules
from viewtally.functions.lines import format_count_line, format_event_line
from viewtally.operators.frames import union_by_name
from viewtally.operators.views import (
    read_valid_views,
    rejected_views,
    valid_views,
    window_counts,
)
from viewtally.session import new_run_folder, run_concurrently
from viewtally.sinks.lines import publish_lines, read_lines
from viewtally.sinks.parts import DEFAULT_LOAD_ID, resolve_load_part
from viewtally.sources.tables import read_table

# Reloads are not latency-sensitive, so their files can be larger than streaming output: about 120 MB.
LINES_PER_FILE = 1_000_000


def reload_views(
    events: DataFrame,
    folders: OutputFolders,
    window_minutes: int = 1,
    rules: ValidationRules = ValidationRules(),
    load_id: str = DEFAULT_LOAD_ID,
) -> None:
    """Write the raw, count and dead-letter lines for stored views. Rerunning a load is idempotent."""
    outputs = [
        (folders.raw, events.select(format_event_line())),
        (
            folders.counts,
            window_counts(valid_views(events, rules), window_minutes).select(
                format_count_line()
            ),
        ),
        (
            folders.dead_letters,
            rejected_views(events, rules).hint("rebalance").select(format_event_line()),
        ),
    ]
    part = resolve_load_part(
        events,
        [folder for folder, _ in outputs if folder],
        load_id,
        window_minutes,
        rules,
    )
    publish = partial(publish_lines, part=part, lines_per_file=LINES_PER_FILE)
    write_tasks = [
        partial(publish, lines.toDF("line_text"), folder)
        for folder, lines in outputs
        if folder
    ]
    run_concurrently(events.sparkSession, *write_tasks)


def postcode_minute_counts(
    spark: SparkSession, data_dir: str, window_minutes: int = 1
) -> DataFrame:
    """Count page views per postcode and tumbling window (one minute by default)."""
    return window_counts(read_valid_views(spark, data_dir), window_minutes)


def bounded_count_job(
    spark: SparkSession,
    data_dir: str,
    window_minutes: int = 1,
    work_dir: str | None = None,
) -> DataFrame:
    """Reload the stored page views into raw, count and dead-letter folders and return all output lines."""
    folders = OutputFolders.under(
        work_dir or new_run_folder(spark, "bounded_count_job")
    )
    reload_views(read_table(spark, data_dir, "page_views"), folders, window_minutes)
    sinks = {
        "raw": folders.raw,
        "counts": folders.counts,
        "dead_letter": folders.dead_letters,
    }
    lines = (
        read_lines(spark, folder).withColumn("sink", lit(sink))
        for sink, folder in sinks.items()
    )
    return union_by_name(*lines).select("sink", "line_text")
