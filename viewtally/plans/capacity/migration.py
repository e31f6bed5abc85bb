"""Migrate a topic and its consumer group offsets to a topic with a different partition count."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, explode, length, lit, pmod

from viewtally.functions.aggregates import total
from viewtally.functions.arrival import ARRIVAL_ORDER
from viewtally.functions.partitioner import key_hash
from viewtally.operators.frames import materialize
from viewtally.operators.joins import lookup_join
from viewtally.operators.offsets import committed_positions, log_bounds, unread_ranges
from viewtally.operators.ordered_scan import sum_fold, with_prefix_scan
from viewtally.session import new_run_folder
from viewtally.sinks.parts import DEFAULT_LOAD_ID, resolve_load_part, publish
from viewtally.sources.tables import SCHEMAS, read_table

_MIGRATED_RECORD_SCHEMA = (
    f"{SCHEMAS['topic_records']}, target_offset bigint, target_partition int"
)
_POSITION_SCHEMA = "consumer_group string, target_partition int, next_offset bigint, unread_records bigint"


def migrate_topic(
    records: DataFrame, commits: DataFrame, destination: str, partitions: int
) -> DataFrame:
    """Write ``<destination>/records``, then ``<destination>/positions``; return group offsets per target partition.

    A target partition interleaves source partitions that a group has consumed to different offsets. The group resumes
    at its first unread record, so it skips none but may reprocess some. Rerunning or resuming is idempotent.
    """
    spark = records.sparkSession
    part = resolve_load_part(records, [destination], DEFAULT_LOAD_ID, partitions)

    def write_records(path: str) -> None:
        _assign_target_offsets(records, partitions).write.partitionBy(
            "target_partition"
        ).parquet(path)

    publish(spark, f"{destination}/records", part, write_records)
    migrated = spark.read.schema(_MIGRATED_RECORD_SCHEMA).parquet(
        f"{destination}/records/{part}"
    )
    size_aggs = count("*").alias("record_count"), total(length("payload")).alias(
        "payload_bytes"
    )
    targets = spark.range(partitions).selectExpr("int(id) AS target_partition")
    targets = materialize(
        targets.join(
            migrated.groupBy("target_partition").agg(*size_aggs),
            "target_partition",
            "left",
        )
    )
    targets = targets.fillna(0)

    def write_positions(path: str) -> None:
        _translate_consumer_offsets(migrated, commits, targets).write.parquet(path)

    publish(spark, f"{destination}/positions", part, write_positions)
    positions = spark.read.schema(_POSITION_SCHEMA).parquet(
        f"{destination}/positions/{part}"
    )
    return positions.join(targets, "target_partition").selectExpr(
        "consumer_group",
        *targets.columns,
        "next_offset",
        "unread_records",
        "record_count - next_offset - unread_records AS reread_records",
    )


def _assign_target_offsets(records: DataFrame, partitions: int) -> DataFrame:
    """Assign target partitions by key hash, as the broker would, and contiguous offsets in arrival order."""
    target_partition = pmod(
        coalesce(key_hash("record_key"), "partition_id"), lit(partitions)
    ).cast("int")
    assigned = records.withColumn("target_partition", target_partition)
    with_offsets = with_prefix_scan(
        assigned, ["target_partition"], ARRIVAL_ORDER, target_offset=sum_fold(lit(1))
    )
    return with_offsets.fillna({"target_offset": 0})


def _translate_consumer_offsets(
    migrated: DataFrame, commits: DataFrame, targets: DataFrame
) -> DataFrame:
    positions = materialize(committed_positions(commits))
    groups = [
        group for (group,) in positions.select("consumer_group").distinct().collect()
    ]
    exploded_groups = explode(lit(groups).cast("array<string>"))
    bounds = log_bounds(migrated).withColumn("consumer_group", exploded_groups)
    start_offsets = materialize(
        unread_ranges(bounds, positions, ["consumer_group", "partition_id"])
    )
    unread = (
        lookup_join(migrated, start_offsets, ["partition_id"], ["record_offset"])
        .filter("record_offset >= start_offset")
        .groupBy("consumer_group", "target_partition")
        .agg(F.min("target_offset").alias("first_unread"), count("*").alias("unread"))
    )
    target_positions = targets.withColumn("consumer_group", exploded_groups).join(
        unread, unread.columns[:2], "left"
    )
    return target_positions.selectExpr(
        "consumer_group",
        "target_partition",
        "coalesce(first_unread, record_count) AS next_offset",
        "zeroifnull(unread) AS unread_records",
    )


def topic_migration_job(
    spark: SparkSession,
    data_dir: str,
    partitions: int = 48,
    work_dir: str | None = None,
) -> DataFrame:
    """Migrate the binary topic to more partitions and return each group's new offsets and reread counts."""
    records = read_table(spark, data_dir, "topic_records")
    commits = read_table(spark, data_dir, "offset_commits")
    return migrate_topic(
        records,
        commits,
        work_dir or new_run_folder(spark, "topic_migration_job"),
        partitions,
    )
