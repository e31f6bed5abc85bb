"""A line-delimited UTF-8 text sink, and readers for the count job's outputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from viewtally import storage
from viewtally.functions.lines import (
    parse_count_line,
    parse_event_line,
    strip_late_prefix,
)
from viewtally.operators.frames import empty_frame, with_columns_once
from viewtally.sinks.parts import publish


def publish_lines(
    lines: DataFrame, folder: str, part: str, lines_per_file: int = 0
) -> bool:
    """Publish ``line_text`` as one part, partitioned by all other columns, and return whether the part is new."""
    partition_columns = [name for name in lines.columns if name != "line_text"]
    writer = lines.write.partitionBy(*partition_columns).option(
        "maxRecordsPerFile", lines_per_file
    )
    return publish(lines.sparkSession, folder, part, writer.text)


def read_lines(spark: SparkSession, folder: str, *partition_columns: str) -> DataFrame:
    """Read a folder's published lines as ``line_text``, with their ``file_path`` and the given partition columns."""
    if storage.exists(spark, folder):
        df = spark.read.text(folder)
        if set(partition_columns) <= set(df.columns) or df.inputFiles():
            partition_exprs = (
                f"string({column}) AS {column}" for column in partition_columns
            )
            return df.selectExpr(
                *partition_exprs, "_metadata.file_path", "value AS line_text"
            )
    return empty_frame(
        spark,
        ", ".join(
            f"{name} string" for name in (*partition_columns, "file_path", "line_text")
        ),
    )


def read_event_lines(
    spark: SparkSession, folder: str, *partition_columns: str
) -> DataFrame:
    """Read the events in a raw or dead-letter folder, with the given partition columns."""
    lines = read_lines(spark, folder, *partition_columns).withColumn(
        "event", parse_event_line(strip_late_prefix("line_text"))
    )
    return lines.select(*partition_columns, "event.*").withColumnRenamed(
        "timestamp", "event_ts"
    )


def read_count_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all results published by a streaming count job, including revisions."""
    lines = with_columns_once(
        read_lines(spark, folder, "emission"), line=parse_count_line("line_text")
    )
    return lines.selectExpr(
        "line.postcode",
        "line.window_start",
        "line.window_end",
        "line.count AS view_count",
        "emission",
        "line_text",
    )


def read_current_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each window's current count and number of emitted lines. A revision replaces the previous total."""
    return (
        read_count_lines(spark, folder)
        .groupBy("postcode", "window_start", "window_end")
        .agg(F.max("view_count").alias("view_count"), count("*").alias("count_lines"))
    )
