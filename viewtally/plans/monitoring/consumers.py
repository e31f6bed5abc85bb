"""Consumer group lag and backlog metrics.

Lag is computed with an as-of lookup. Records are pre-aggregated to one row per run of consecutive records with no
commit boundary inside it, then sorted together with the commits. This avoids both a full sort of the topic and a
range join between commits and records.
"""

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    collect_set,
    count,
    isnull,
    length,
    min_by,
    shiftright,
    size,
    unix_micros,
    when,
)

from viewtally.functions.aggregates import total
from viewtally.functions.times import HOUR, add_seconds
from viewtally.operators.frames import broadcast_if_small, materialize, union_by_name
from viewtally.operators.joins import lookup_join
from viewtally.operators.offsets import committed_positions
from viewtally.operators.ordered_scan import (
    Fold,
    max_fold,
    last_value_fold,
    with_prefix_scan,
)
from viewtally.session import run_concurrently
from viewtally.sources.tables import read_table

# Each record is compared only with commits in the same bucket, which spans about nine minutes or 4,096 offsets.
TIME_STRETCH_BITS, OFFSET_STRETCH_BITS = 29, 12
TOPIC_RETENTION_HOURS = 7 * 24


def lag_at_commits(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Return the offset lag at each commit and the arrival time of its oldest unread record."""
    commits = materialize(commits.distinct())
    commit_count = commits.count()

    def group_into_runs(
        position: Column, boundary: Column, bucket_bits: int
    ) -> GroupedData:
        """Group records by partition, bucket and the number of commit boundaries preceding them in that bucket."""
        buckets = commits.groupBy(
            "partition_id", shiftright(boundary, bucket_bits).alias("stretch")
        )
        boundaries = broadcast_if_small(
            buckets.agg(collect_set(boundary).alias("cuts")), commit_count
        )
        return (
            records.withColumn("stretch", shiftright(position, bucket_bits))
            .join(boundaries, ["partition_id", "stretch"], "left")
            .groupBy(
                "partition_id",
                "stretch",
                size(F.filter("cuts", lambda x: x < position)).alias("run"),
            )
        )

    def find_last_offsets() -> DataFrame:
        time_runs = group_into_runs(
            unix_micros("arrived_at"), unix_micros("committed_at"), TIME_STRETCH_BITS
        )
        run_ends = time_runs.agg(
            F.max("arrived_at").alias("arrived_at"),
            F.max("record_offset").alias("record_offset"),
        )
        sort_key = coalesce("arrived_at", "committed_at")
        return _aggregate_preceding_records(
            commits, run_ends, sort_key, last_offset=max_fold("record_offset")
        )

    def find_first_unread() -> DataFrame:
        offset_runs = group_into_runs(
            col("record_offset"), col("next_offset") - 1, OFFSET_STRETCH_BITS
        )
        first_arrival = min_by("arrived_at", "record_offset").alias("arrived_at")
        run_starts = offset_runs.agg(
            first_arrival, F.min("record_offset").alias("record_offset")
        )
        offset_desc = bitwise_not(coalesce("record_offset", "next_offset"))
        return _aggregate_preceding_records(
            commits, run_starts, offset_desc, unread_since=last_value_fold("arrived_at")
        )

    last_offsets, first_unread = run_concurrently(
        commits.sparkSession, find_last_offsets, find_first_unread
    )
    log_end = col("last_offset") + 1
    is_lagging = log_end > col("next_offset")
    return last_offsets.join(first_unread, commits.columns).select(
        *commits.columns,
        log_end.alias("log_end"),
        when(is_lagging, log_end - col("next_offset"))
        .otherwise(0)
        .alias("lag_offsets"),
        when(is_lagging, col("unread_since")).alias("waiting_since"),
    )


def backlog_at_positions(
    commits: DataFrame, records: DataFrame, retention_hours: int
) -> DataFrame:
    """Return each group's backlog and its earliest expiry time, for every partition with a committed offset."""
    positions = materialize(committed_positions(commits))
    unread = (
        lookup_join(records, positions, ["partition_id"], ["record_offset"])
        .filter("record_offset >= next_offset")
        .groupBy(*positions.columns)
        .agg(
            count("*").alias("unread_records"),
            total(length("payload")).alias("unread_bytes"),
            F.min("arrived_at").alias("oldest_unread_at"),
        )
    )
    backlog = positions.join(unread, positions.columns, "left")
    expires_at = add_seconds("oldest_unread_at", retention_hours * HOUR)
    return backlog.fillna(0, ["unread_records", "unread_bytes"]).withColumn(
        "expires_at", expires_at
    )


def _aggregate_preceding_records(
    commits: DataFrame, records: DataFrame, sort_key: Column, **folds: Fold
) -> DataFrame:
    """Add running aggregates to each commit, over the records in its partition at or before it by ``sort_key``."""
    is_commit = isnull("record_offset")
    total_order = [sort_key, is_commit, coalesce("record_offset", "next_offset")]
    scanned = with_prefix_scan(
        union_by_name(commits, materialize(records)),
        ["partition_id"],
        total_order,
        **folds,
    )
    return scanned.filter(is_commit).select(*commits.columns, *folds)


def commit_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each consumer group's lag on the binary topic at every commit, in offsets and waiting time."""
    return lag_at_commits(
        read_table(spark, data_dir, "offset_commits"),
        read_table(spark, data_dir, "topic_records"),
    )


def unread_backlog(
    spark: SparkSession, data_dir: str, retention_hours: int = TOPIC_RETENTION_HOURS
) -> DataFrame:
    """Report each consumer group's unread backlog and when topic retention starts deleting it."""
    commits = read_table(spark, data_dir, "offset_commits")
    records = read_table(spark, data_dir, "topic_records")
    return backlog_at_positions(commits, records, retention_hours)
