"""Consumer offset tracking and gap detection for a partitioned log."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lag,
    min_by,
    shiftright,
    struct,
    when,
)

from viewtally.operators.frames import broadcast_if_small, materialize, union_by_name
from viewtally.operators.ordered_scan import max_fold, with_prefix_scan

# Offsets are aggregated in buckets of 2^6. Larger buckets mean fewer groups, but each is more likely to contain a gap.
OFFSET_BUCKET_BITS = 6


def committed_positions(commits: DataFrame) -> DataFrame:
    """Return the most recently committed ``next_offset`` per consumer group and partition, so rewinds are respected."""
    last_commit = F.max(struct("committed_at", "next_offset"))
    return commits.groupBy("consumer_group", "partition_id").agg(
        last_commit["next_offset"].alias("next_offset")
    )


def log_bounds(records: DataFrame) -> DataFrame:
    """Return each partition's ``earliest`` offset and exclusive ``end_offset``."""
    return records.groupBy("partition_id").agg(
        F.min("record_offset").alias("earliest"),
        (F.max("record_offset") + 1).alias("end_offset"),
    )


def unread_ranges(
    bounds: DataFrame, positions: DataFrame, keys: Sequence[str] = ("partition_id",)
) -> DataFrame:
    """Return the unread offset range for each row of ``log_bounds``.

    A range starts at the committed offset, or at the earliest offset if the commit is missing or out of range.
    """
    is_in_range = col("next_offset").between(col("earliest"), col("end_offset"))
    return bounds.join(positions, list(keys), "left").select(
        *keys,
        when(is_in_range, "commit").otherwise("earliest").alias("started_from"),
        when(is_in_range, col("next_offset"))
        .otherwise(col("earliest"))
        .alias("start_offset"),
        "end_offset",
    )


def within_offsets(ranges: Mapping[int, range]) -> Column:
    """Build a filter for each partition's offset range, using simple comparisons to allow row group pruning."""

    def combine_with_or(predicates: Sequence[str]) -> str:
        mid = len(predicates) // 2
        return (
            f"({combine_with_or(predicates[:mid])} OR {combine_with_or(predicates[mid:])})"
            if mid
            else predicates[0]
        )

    predicates = [
        f"partition_id = {partition}L AND record_offset >= {offsets.start}L AND record_offset <= {offsets.stop - 1}L"
        for partition, offsets in ranges.items()
        if offsets
    ]
    return expr(combine_with_or(predicates or ["false"]))


def missing_offsets(records: DataFrame, log_keys: Sequence[str]) -> DataFrame:
    """Find the offset gaps in each log identified by ``log_keys``, with the arrival time of the record after each gap.

    Offsets are unique, so a count shows which buckets are contiguous. Only the records in the
    remaining buckets need to be sorted.
    """
    bucket_keys = [*log_keys, "stretch"]
    records = records.withColumn(
        "stretch", shiftright("record_offset", OFFSET_BUCKET_BITS)
    )
    buckets = materialize(
        records.groupBy(*bucket_keys).agg(
            F.min("record_offset").alias("first"),
            F.max("record_offset").alias("last"),
            min_by("arrived_at", "record_offset").alias("arrived_at"),
            (count("*") > F.max("record_offset") - F.min("record_offset")).alias(
                "is_whole"
            ),
        )
    )
    between_buckets = with_prefix_scan(
        buckets, log_keys, ["stretch"], previous=max_fold("last")
    )

    buckets_with_gaps = broadcast_if_small(
        buckets.filter("NOT is_whole").select(*bucket_keys)
    )
    within_buckets = records.join(buckets_with_gaps, bucket_keys, "left_semi").select(
        *log_keys,
        "arrived_at",
        col("record_offset").alias("first"),
        lag("record_offset")
        .over(Window.partitionBy(*bucket_keys).orderBy("record_offset"))
        .alias("previous"),
    )
    return (
        union_by_name(between_buckets, within_buckets)
        .filter("first > previous + 1")
        .selectExpr(
            *log_keys,
            "previous + 1 AS first_missing",
            "first - 1 AS last_missing",
            "first - previous - 1 AS missing_count",
            "arrived_at AS noticed_at",
        )
    )
