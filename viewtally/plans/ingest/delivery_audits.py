"""Audit topics for exactly-once delivery by detecting offset gaps and duplicate events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from viewtally.functions.aggregates import totals
from viewtally.functions.arrival import ARRIVAL_ORDER
from viewtally.functions.times import MICROS_PER_SECOND, floor_timestamp
from viewtally.operators.frames import materialize, union_by_name
from viewtally.operators.offsets import missing_offsets
from viewtally.operators.ordered_scan import max_fold, with_prefix_scan
from viewtally.operators.spans import with_chain_start
from viewtally.sources.tables import EVENT_FIELDS, TOPICS, read_table


def find_duplicate_views(events: DataFrame) -> DataFrame:
    """Return rows that duplicate an earlier event from any partition."""
    flagged = with_prefix_scan(
        events, EVENT_FIELDS, ARRIVAL_ORDER, is_resent=max_fold(lit(True))
    )
    return flagged.filter("is_resent").drop("is_resent")


def find_resend_bursts(duplicates: DataFrame, max_pause_s: int) -> DataFrame:
    """Sessionize each partition's duplicates into bursts with at most ``max_pause_s`` between consecutive rows."""
    bucket_keys = ["partition_id", "slot"]
    per_user = materialize(
        duplicates.withColumn("slot", floor_timestamp("arrived_at", max_pause_s))
        .groupBy(*bucket_keys, "user_id")
        .agg(
            F.min("arrived_at").alias("started_at"),
            F.max("arrived_at").alias("ended_at"),
            count("*").alias("resent_count"),
        )
    )
    time_bounds = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    ]
    buckets = per_user.groupBy(*bucket_keys).agg(*time_bounds)
    bursts = with_chain_start(
        buckets,
        ["partition_id"],
        "started_at",
        "ended_at",
        max_pause_s * MICROS_PER_SECOND + 1,
    )
    return (
        per_user.join(bursts.select(*bucket_keys, "chain_start"), bucket_keys)
        .groupBy("partition_id", "chain_start")
        .agg(
            *time_bounds,
            *totals("resent_count"),
            count_distinct("user_id").alias("user_count")
        )
        .drop("chain_start")
    )


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing offset ranges per topic and partition to check completeness before a replay."""
    topics = (
        read_table(spark, data_dir, topic).select(
            lit(topic).alias("topic_table"), *ARRIVAL_ORDER
        )
        for topic in TOPICS
    )
    return missing_offsets(union_by_name(*topics), ["topic_table", "partition_id"])


def duplicate_bursts(
    spark: SparkSession, data_dir: str, max_pause_s: int = 10
) -> DataFrame:
    """Report bursts of duplicate events caused by producer restarts, per partition."""
    return find_resend_bursts(
        find_duplicate_views(read_table(spark, data_dir, "page_views")), max_pause_s
    )
