"""Resume consuming a topic from a consumer group's committed offsets."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from viewtally import storage
from viewtally.operators.frames import empty_frame
from viewtally.operators.offsets import (
    committed_positions,
    log_bounds,
    unread_ranges,
    within_offsets,
)
from viewtally.session import new_run_folder
from viewtally.sinks.parts import publish
from viewtally.sources.streams import stream_table
from viewtally.sources.tables import SCHEMAS, read_table
from viewtally.streaming.job import StreamJob

_OFFSET_RANGES_SCHEMA = (
    "partition_id bigint, started_from string, start_offset bigint, end_offset bigint"
)


class _OffsetRangeCopyJob(StreamJob):
    """Copies the records within the given offset ranges to a folder."""

    def __init__(
        self,
        spark: SparkSession,
        ranges: Mapping[int, range],
        folder: str,
        checkpoint: str,
    ) -> None:
        super().__init__(spark, checkpoint)
        self.ranges = ranges
        self.folder = folder

    def plan(self, stream: DataFrame) -> DataFrame:
        return stream.filter(within_offsets(self.ranges))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        publish(self.spark, self.folder, self.part_name(batch_id), batch.write.parquet)

    def copied(self) -> DataFrame:
        if not storage.exists(self.spark, self.folder):
            return empty_frame(self.spark, SCHEMAS["topic_records"])
        return self.spark.read.schema(SCHEMAS["topic_records"]).parquet(self.folder)


def consume_topic(
    spark: SparkSession, data_dir: str, group: str, output_dir: str, checkpoint: str
) -> DataFrame:
    """Copy the records that ``group`` has not consumed to ``output_dir`` and return per-partition statistics.

    Each run persists its offset ranges first, so an interrupted run resumes with the same ranges. The end
    offsets are committed only after all output is published, and the next run starts from them.
    """
    completed_runs = storage.list_names(spark, f"{checkpoint}/positions")
    run_name = f"run={len(completed_runs):06d}"
    if completed_runs:
        committed_offsets = spark.read.parquet(
            f"{checkpoint}/positions/{completed_runs[-1]}"
        )
    else:
        commits = read_table(spark, data_dir, "offset_commits")
        committed_offsets = committed_positions(
            commits.filter(col("consumer_group") == group)
        )
    pending_ranges = unread_ranges(
        log_bounds(read_table(spark, data_dir, "topic_records")), committed_offsets
    )
    publish(spark, f"{checkpoint}/ranges", run_name, pending_ranges.write.parquet)
    ranges = spark.read.schema(_OFFSET_RANGES_SCHEMA).parquet(
        f"{checkpoint}/ranges/{run_name}"
    )

    ranges_by_partition = {
        row.partition_id: range(row.start_offset, row.end_offset)
        for row in ranges.collect()
    }
    copy_job = _OffsetRangeCopyJob(
        spark,
        ranges_by_partition,
        f"{output_dir}/{run_name}",
        f"{checkpoint}/{run_name}",
    )
    if any(ranges_by_partition.values()):
        copy_job.drain(stream_table(spark, data_dir, "topic_records"))
    next_offsets = ranges.selectExpr("partition_id", "end_offset AS next_offset")
    publish(spark, f"{checkpoint}/positions", run_name, next_offsets.write.parquet)

    partition_stats = (
        copy_job.copied()
        .groupBy("partition_id")
        .agg(
            expr("count(*) AS records_read"),
            expr("sum(length(payload)) AS payload_bytes"),
        )
    )
    return ranges.join(partition_stats, "partition_id", "left").fillna(
        0, ["records_read", "payload_bytes"]
    )


def resume_from_commits(
    spark: SparkSession,
    data_dir: str,
    group: str = "view-counter",
    work_dir: str | None = None,
) -> DataFrame:
    """Consume the rest of the topic from the group's committed offsets, falling back to the earliest offset."""
    work_dir = work_dir or new_run_folder(spark, "resume_from_commits")
    return consume_topic(
        spark, data_dir, group, f"{work_dir}/records", f"{work_dir}/checkpoint"
    )
