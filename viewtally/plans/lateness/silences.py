"""Detection of idle partitions, which stall the source watermark while other partitions keep delivering records."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    isnotnull,
    lag,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from viewtally.config import FRESHNESS_TARGET_S
from viewtally.functions.times import MICROS_PER_SECOND, micros_between, floor_timestamp
from viewtally.operators.frames import broadcast_if_small, materialize, union_by_name
from viewtally.operators.ordered_scan import sum_fold, with_prefix_scan
from viewtally.sources.tables import read_table


def find_arrival_gaps(records: DataFrame, min_silence_s: int) -> DataFrame:
    """Find gaps longer than ``min_silence_s`` between consecutive arrivals in each partition."""
    partition_window = Window.partitionBy("partition_id").orderBy("last_at")
    # Such a gap cannot fit inside a bucket of min_silence_s, so only each bucket's first and last arrivals are needed.
    return (
        records.groupBy("partition_id", floor_timestamp("arrived_at", min_silence_s))
        .agg(
            F.min("arrived_at").alias("silent_until"),
            F.max("arrived_at").alias("last_at"),
        )
        .select(
            "partition_id",
            lag("last_at").over(partition_window).alias("silent_from"),
            "silent_until",
        )
        .filter(
            micros_between("silent_from", "silent_until")
            > min_silence_s * MICROS_PER_SECOND
        )
    )


def with_records_during_gap(gaps: DataFrame, records: DataFrame) -> DataFrame:
    """Add ``other_records``, the number of arrivals during each gap, as a difference of cumulative counts."""
    gap_start = struct(
        timestamp_micros(unix_micros("silent_from") + 1).alias("instant"),
        lit(-1).alias("sign"),
    )
    gap_end = struct(col("silent_until").alias("instant"), lit(1).alias("sign"))
    boundaries = materialize(gaps.select("*", inline(array(gap_start, gap_end))))
    return (
        _with_arrivals_before(boundaries, records)
        .groupBy(*gaps.columns)
        .agg(F.sum(col("sign") * col("arrivals_before")).alias("other_records"))
    )


def _with_arrivals_before(boundaries: DataFrame, records: DataFrame) -> DataFrame:
    """Add the number of records that arrived before each boundary's ``instant``.

    Only seconds that contain a boundary need exact arrival times; every other second is pre-aggregated to one row.
    """
    exact_seconds = boundaries.select(
        floor_timestamp("instant", 1).alias("second"), lit(True).alias("is_exact")
    ).distinct()
    arrival_counts = materialize(
        records.withColumn("second", floor_timestamp("arrived_at", 1))
        .join(broadcast_if_small(exact_seconds, boundaries.count()), "second", "left")
        .groupBy(
            when(col("is_exact"), col("arrived_at"))
            .otherwise(col("second"))
            .alias("instant")
        )
        .agg(count("*").alias("arrivals"))
    )
    arrivals_last_order = ["instant", isnotnull("arrivals")]
    scanned = with_prefix_scan(
        union_by_name(boundaries, arrival_counts),
        [],
        arrivals_last_order,
        arrivals_before=sum_fold("arrivals"),
    )
    return scanned.filter("arrivals IS NULL")


def idle_partitions(
    spark: SparkSession, data_dir: str, min_silence_s: int = FRESHNESS_TARGET_S
) -> DataFrame:
    """Report partition idle periods that exceed the freshness target, and the number of records delayed by each."""
    records = read_table(spark, data_dir, "page_views")
    return with_records_during_gap(find_arrival_gaps(records, min_silence_s), records)
