"""Correct published counts with late events from the dead-letter output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    struct,
    timestamp_seconds,
    when,
)

from viewtally.functions.aggregates import totals
from viewtally.functions.times import MINUTE, add_seconds, floor_timestamp
from viewtally.functions.validation import is_valid
from viewtally.operators.decoding import OK, decode_dead_letters
from viewtally.plans.counts.published import WINDOW_KEY, final_counts
from viewtally.session import new_run_folder
from viewtally.sinks.keyed_table import DELETED_COLUMN, KeyedTable
from viewtally.sources.tables import LINE_KEY, read_table

_COUNTS_SCHEMA = (
    "deployment string, postcode string, window_start timestamp, window_end timestamp,"
    " is_logged boolean, published_count bigint, late_count bigint"
)
_LEDGER_SCHEMA = "deployment string, file_path string, line_no bigint, postcode string, event_ts bigint"


class CorrectedCounts:
    """A table of published counts, and a ledger of the late events that have been merged into it.

    Late counts are never incremented; they are recomputed from the ledger, which is keyed by dead-letter file and line.
    Merges are therefore idempotent and safe to retry after a failure.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = KeyedTable(spark, f"{folder}/counts", _COUNTS_SCHEMA, WINDOW_KEY)
        self.ledger = KeyedTable(
            spark, f"{folder}/late_events", _LEDGER_SCHEMA, LINE_KEY
        )

    def store_published(self, count_log: DataFrame) -> None:
        """Upsert new and revised windows from the count log."""
        self.table.upsert(
            final_counts(count_log)
            .join(self.table.read(), WINDOW_KEY, "left")
            .filter("is_logged IS NOT TRUE OR view_count > published_count")
            .withColumns({"is_logged": lit(True), "published_count": col("view_count")})
            .fillna({"late_count": 0})
        )

    def merge(self, dead_letters: DataFrame) -> None:
        """Update windows that have new late events, and insert those that were never published.

        An inserted window is deleted if its events are reassigned to a window that is logged later.
        """
        is_late_event = (
            col("was_late") & (col("status") == OK) & is_valid("committed_at")
        )
        self.ledger.insert_new(decode_dead_letters(dead_letters).filter(is_late_event))
        existing = self.table.read()
        self.table.upsert(
            late_counts(self.ledger.read(), existing.filter("is_logged"))
            .join(
                existing.withColumnRenamed("late_count", "merged_before"),
                WINDOW_KEY,
                "full",
            )
            .fillna({"is_logged": False, "published_count": 0, "late_count": 0})
            .filter("late_count IS DISTINCT FROM merged_before")
            .withColumn(DELETED_COLUMN, expr("late_count = 0 AND NOT is_logged"))
        )

    def read(self) -> DataFrame:
        """Return each window's published count, late-event count and corrected total."""
        return (
            self.table.read()
            .drop("is_logged")
            .withColumn("view_count", expr("published_count + late_count"))
        )


def late_counts(events: DataFrame, windows: DataFrame) -> DataFrame:
    """Count events by deployment, postcode and containing window, falling back to a one-minute window."""
    counts_by_second = events.groupBy("deployment", "postcode", "event_ts").agg(
        count("*").alias("late_count")
    )
    minute_start = floor_timestamp(timestamp_seconds("event_ts"), MINUTE)
    return (
        _with_containing_window(counts_by_second, windows)
        .groupBy(
            "deployment",
            "postcode",
            coalesce("holder.window_start", minute_start).alias("window_start"),
            coalesce("holder.window_end", add_seconds(minute_start, MINUTE)).alias(
                "window_end"
            ),
        )
        .agg(*totals("late_count"))
    )


def _with_containing_window(
    counts_by_second: DataFrame, windows: DataFrame
) -> DataFrame:
    """Add the window containing each ``event_ts``, preferring the latest start, then the earliest end.

    A binned range join avoids pairing each timestamp with every window of its postcode. Each window's bin size
    is its length rounded up to a power of two, so it overlaps at most two bins. Each timestamp probes one bin
    per distinct bin size, of which there are at most 64.
    """
    binned = (
        windows.filter("window_start < window_end")
        .selectExpr(
            *WINDOW_KEY,
            "unix_seconds(window_start) AS first_ts",
            "unix_seconds(window_end) - 1 AS last_ts",
        )
        .withColumn("bin_bits", expr("length(bin(last_ts - first_ts))"))
        .withColumn(
            "bin", expr("explode(sequence(first_ts >> bin_bits, last_ts >> bin_bits))")
        )
    )
    bin_bits = [row.bin_bits for row in binned.select("bin_bits").distinct().collect()]
    in_window = col("event_ts").between(col("first_ts"), col("last_ts"))
    return (
        counts_by_second.withColumn("bin_bits", explode(lit(bin_bits or [0])))
        .withColumn("bin", expr("event_ts >> bin_bits"))
        .join(binned, ["deployment", "postcode", "bin_bits", "bin"], "left")
        .groupBy(*counts_by_second.columns)
        .agg(
            F.min(
                when(in_window, struct(-col("first_ts"), "window_end", "window_start"))
            ).alias("holder")
        )
    )


def late_correction_merge(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store the published counts, merge in late dead-letter events, and return the corrected table."""
    counts = CorrectedCounts(
        spark, work_dir or new_run_folder(spark, "late_correction_merge")
    )
    counts.store_published(read_table(spark, data_dir, "count_log"))
    counts.merge(read_table(spark, data_dir, "dead_letters"))
    return counts.read()
