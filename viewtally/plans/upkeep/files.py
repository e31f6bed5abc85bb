"""Compaction and retention of the collected count and dead-letter files. Both write copies and delete nothing."""

from collections.abc import Mapping
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    create_map,
    expr,
    least,
    lit,
    octet_length,
    timestamp_seconds,
    unix_date,
)

from viewtally.config import MEBIBYTE
from viewtally.functions.times import DAY, HOUR, utc_day, utc_hour_of_day
from viewtally.operators.frames import materialize, union_by_name
from viewtally.session import new_run_folder, run_concurrently
from viewtally.sinks.parts import DEFAULT_LOAD_ID, resolve_load_part, publish
from viewtally.sinks.sized_files import files_needed, split_into_files
from viewtally.sources.tables import LINE_KEY, SCHEMAS, read_table

SINK_TABLES = {"counts": "count_log", "dead_letter": "dead_letters"}
RETENTION = {"counts": timedelta(days=365), "dead_letter": timedelta(days=30)}
RETENTION_TIME = datetime(2025, 4, 2, tzinfo=UTC)
COMPACTED_TEXT_BYTES = 512 * MEBIBYTE

_FILE_KEY = ["sink", "deployment", "file_path"]
_PARTITION_COLUMNS = ["sink", "date", "hour"]


def read_collected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the collected lines with their ``sink``. Some files were collected twice, so rows may be duplicated."""
    sink_dfs = (
        read_table(spark, data_dir, table).withColumn("sink", lit(sink))
        for sink, table in SINK_TABLES.items()
    )
    return union_by_name(*sink_dfs)


def compact_lines(
    lines: DataFrame,
    folder: str,
    text_bytes_per_file: int = COMPACTED_TEXT_BYTES,
    load_id: str = DEFAULT_LOAD_ID,
) -> DataFrame:
    """Deduplicate and compact lines into Parquet files partitioned by sink, date and hour, and return a summary.

    Each partition's output file count is based on its text size and capped at its input file count.
    """
    spark = lines.sparkSession
    part = resolve_load_part(lines, [folder], load_id, text_bytes_per_file)
    lines = lines.withColumns(
        {"date": utc_day("committed_at"), "hour": utc_hour_of_day("committed_at")}
    )
    hourly_stats = materialize(
        lines.groupBy(*_PARTITION_COLUMNS).agg(
            count_distinct("deployment", "file_path").alias("files_before"),
            files_needed(F.sum(octet_length("line_text")), text_bytes_per_file).alias(
                "files_needed"
            ),
        )
    )
    file_counts = hourly_stats.select(
        *_PARTITION_COLUMNS, least("files_before", "files_needed").alias("file_count")
    )
    repartitioned = split_into_files(lines.distinct(), file_counts, LINE_KEY)
    sorted_lines = repartitioned.sortWithinPartitions(*_PARTITION_COLUMNS, *LINE_KEY)
    publish(
        spark, folder, part, sorted_lines.write.partitionBy(*_PARTITION_COLUMNS).parquet
    )

    hour_start = timestamp_seconds(
        unix_date("date").cast("bigint") * DAY + col("hour") * HOUR
    )
    return hourly_stats.join(
        _summarize_compacted_hours(spark, f"{folder}/{part}"), _PARTITION_COLUMNS
    ).select(
        "sink",
        hour_start.alias("hour_start"),
        "files_before",
        "files_after",
        "line_count",
        "text_bytes",
    )


def _summarize_compacted_hours(spark: SparkSession, folder: str) -> DataFrame:
    return (
        spark.read.schema(f"{SCHEMAS['count_log']}, sink string, date date, hour int")
        .parquet(folder)
        .select(
            *_PARTITION_COLUMNS,
            "line_text",
            col("_metadata.file_path").alias("compacted_file"),
        )
        .groupBy(*_PARTITION_COLUMNS)
        .agg(
            count_distinct("compacted_file").alias("files_after"),
            count("*").alias("line_count"),
            F.sum(octet_length("line_text")).alias("text_bytes"),
        )
    )


def apply_retention(
    lines: DataFrame,
    archive_dir: str,
    manifest_dir: str,
    now: datetime,
    retention: Mapping[str, timedelta] = RETENTION,
) -> DataFrame:
    """Archive the lines of files retained as of ``now``, write a manifest of expired files and summarize both.

    A file expires as a whole once its latest line is older than its sink's retention period.
    """
    spark = lines.sparkSession
    part = f"as_of={now.astimezone(UTC):%Y%m%dT%H%M%SZ}"
    cutoffs = create_map(
        *(lit(item) for sink, ttl in retention.items() for item in (sink, now - ttl))
    )
    file_stats = materialize(
        lines.select(
            *_FILE_KEY,
            "line_no",
            "committed_at",
            (octet_length("line_text") + 1).alias("line_bytes"),
        )
        .distinct()
        .groupBy(*_FILE_KEY)
        .agg(
            F.max("committed_at").alias("last_committed_at"),
            count("*").alias("line_count"),
            F.sum("line_bytes").alias("file_bytes"),
        )
        .withColumn(
            "is_expired",
            coalesce(col("last_committed_at") < cutoffs[col("sink")], lit(False)),
        )
    )
    expired_files = file_stats.filter("is_expired").drop("is_expired")
    retained_lines = lines.join(expired_files, _FILE_KEY, "left_anti").distinct()
    run_concurrently(
        spark,
        lambda: publish(
            spark, archive_dir, part, retained_lines.write.partitionBy("sink").parquet
        ),
        lambda: publish(spark, manifest_dir, part, expired_files.write.parquet),
    )
    return file_stats.groupBy("sink", "deployment").agg(
        expr("count_if(NOT is_expired) AS kept_files"),
        expr("count_if(is_expired) AS expired_files"),
        expr("sum(if(is_expired, 0, line_count)) AS kept_lines"),
        expr("sum(if(is_expired, line_count, 0)) AS expired_lines"),
        expr("sum(if(is_expired, file_bytes, 0)) AS freed_bytes"),
    )


def compact_output_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compact small count and dead-letter files and return the file and line counts per hour."""
    return compact_lines(
        read_collected_lines(spark, data_dir),
        work_dir or new_run_folder(spark, "compact_output_files"),
    )


def expire_old_outputs(
    spark: SparkSession,
    data_dir: str,
    now: datetime = RETENTION_TIME,
    work_dir: str | None = None,
) -> DataFrame:
    """Retain counts for a year and dead letters for 30 days, and return retained and expired totals per deployment."""
    work_dir = work_dir or new_run_folder(spark, "expire_old_outputs")
    return apply_retention(
        read_collected_lines(spark, data_dir),
        f"{work_dir}/archive",
        f"{work_dir}/expired_files",
        now,
    )
