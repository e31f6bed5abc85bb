"""Run the count job as a consumer group, either continuously against a broker and schema registry or on a backlog."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from viewtally import storage
from viewtally.config import CountSettings, OutputFolders
from viewtally.functions.aggregates import totals
from viewtally.functions.validation import VALID
from viewtally.operators.frames import cached, empty_frame, union_by_name
from viewtally.operators.offsets import unread_ranges
from viewtally.session import new_run_folder
from viewtally.sinks.parts import publish
from viewtally.sources.broker import Topic
from viewtally.sources.groups import ConsumerGroup, StoredTopic
from viewtally.sources.registry import Registry, read_stored_schemas
from viewtally.streaming.counting.count_job import CountJob
from viewtally.streaming.counting.formats import Format, avro_format, json_payloads
from viewtally.streaming.counting.progress import WRITTEN

_COUNTERS = (
    "records_in",
    "undecodable_records",
    "invalid_views",
    "late_views",
    "counted_views",
)
_BATCH_METRICS_SCHEMA = ", ".join(
    f"{name} bigint" for name in ("partition_id", "next_offset", *_COUNTERS)
)


class GroupCountJob(CountJob):
    """Count job that starts from a consumer group's offsets and commits new ones after publishing each batch.

    The broker splits a backlog into batches by offset, so some partitions run ahead of others. The event-time clock
    therefore follows the slowest partition. Use ``single_clock`` for topics with idle partitions.
    Validation treats a record's broker timestamp as the current time, so the topic should use ``LogAppendTime``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folders: OutputFolders,
        checkpoint: str,
        settings: CountSettings = CountSettings(),
        *,
        group: ConsumerGroup,
        message_format: Format,
        single_clock: bool = False,
    ) -> None:
        partitions = None if single_clock else ()
        super().__init__(
            spark,
            folders,
            checkpoint,
            settings,
            message_format=message_format,
            source_partitions=partitions,
        )
        self.group = group
        self._metrics_folder = f"{checkpoint}/partition_metrics"
        self._positions: dict[int, int] = {}

    def subscribe(self, topic: Topic | StoredTopic) -> StreamingQuery:
        """Start a query that counts the topic's views until stopped."""
        return self.start(self.join(topic))

    def join(self, topic: Topic | StoredTopic) -> DataFrame:
        """Return a stream of the group's unconsumed records from all partitions of the topic.

        A partition without a valid committed offset starts at its earliest record. Later runs resume from the checkpoint.
        """

        def initialize_start_offsets(path: str) -> None:
            unread_ranges(
                topic.log_bounds(self.spark), self.group.positions(self.spark)
            ).write.parquet(path)
            self.group.commit(
                self.spark.read.parquet(path).withColumnRenamed(
                    "start_offset", "next_offset"
                )
            )

        publish(self.spark, self.checkpoint, "start", initialize_start_offsets)
        start_offsets = dict(self._start_offsets().collect())
        self._positions = dict(
            self.group.positions(self.spark)
            .select("partition_id", "next_offset")
            .collect()
        )
        if self.source_partitions is not None:
            self.source_partitions = list(start_offsets)
        return topic.stream(self.spark, self.group.name, start_offsets)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process the batch, caching it so that schema lookup and decoding share one fetch from the broker."""
        with cached(batch_df):
            super().process(batch_df, batch_id)

    def after_outputs(
        self, batch_id: int, records_df: DataFrame, late_df: DataFrame
    ) -> None:
        consumed_df = records_df.selectExpr(
            "partition_id",
            "record_offset + 1 AS next_offset",
            "1 AS records_in",
            "int(is_dropped) AS undecodable_records",
            f"int(verdict != '{VALID}' AND NOT is_dropped) AS invalid_views",
            f"int(verdict = '{VALID}') AS counted_views",
        )
        outcomes_df = union_by_name(
            consumed_df,
            late_df.selectExpr(
                "partition_id", "1 AS late_views", "-1 AS counted_views"
            ),
        )
        metrics_df = outcomes_df.groupBy("partition_id").agg(
            F.max("next_offset").alias("next_offset"), *totals(*_COUNTERS)
        )
        part = self.part_name(batch_id)
        publish(self.spark, self._metrics_folder, part, metrics_df.write.parquet)
        published_df = self.spark.read.schema(_BATCH_METRICS_SCHEMA).parquet(
            f"{self._metrics_folder}/{part}"
        )
        for partition, next_offset, *_ in published_df.collect():
            self._positions[partition] = max(
                next_offset, self._positions.get(partition, next_offset)
            )
        offsets = pa.table(
            {
                "partition_id": list(self._positions),
                "next_offset": list(self._positions.values()),
            }
        )
        self.group.commit(self.spark.createDataFrame(offsets))

    def partition_report(self) -> DataFrame:
        """Return the start offset, committed offset and record counters for each partition."""
        metrics_df = empty_frame(self.spark, _BATCH_METRICS_SCHEMA)
        if storage.exists(self.spark, self._metrics_folder):
            metrics_df = self.spark.read.schema(_BATCH_METRICS_SCHEMA).parquet(
                self._metrics_folder
            )
        committed_df = self.group.positions(self.spark).selectExpr(
            "partition_id", "next_offset AS saved_offset"
        )
        return (
            union_by_name(self._start_offsets(), metrics_df)
            .groupBy("partition_id")
            .agg(F.max("start_offset").alias("start_offset"), *totals(*_COUNTERS))
            .join(committed_df, "partition_id")
            .select("partition_id", "start_offset", "saved_offset", *_COUNTERS)
        )

    def _start_offsets(self) -> DataFrame:
        return self.spark.read.schema(
            "partition_id bigint, start_offset bigint"
        ).parquet(f"{self.checkpoint}/start")


def live_count_job(
    spark: SparkSession,
    folders: OutputFolders,
    checkpoint: str,
    group: ConsumerGroup,
    settings: CountSettings = CountSettings(),
    *,
    registry: Registry | None = None,
    single_clock: bool = False,
) -> GroupCountJob:
    """Create a count job for Avro payloads, or for JSON payloads if no ``registry`` is given."""
    message_format = avro_format(registry.schemas_of) if registry else json_payloads
    return GroupCountJob(
        spark,
        folders,
        checkpoint,
        settings,
        group=group,
        message_format=message_format,
        single_clock=single_clock,
    )


def catch_up_count_job(
    spark: SparkSession,
    data_dir: str,
    group: str = "view-counter",
    work_dir: str | None = None,
) -> DataFrame:
    """Count a stopped consumer group's backlog and return the offsets and counters for each partition."""
    work_dir = work_dir or new_run_folder(spark, "catch_up_count_job")
    schemas = read_stored_schemas(spark, data_dir)
    job = GroupCountJob(
        spark,
        OutputFolders.under(work_dir),
        f"{work_dir}/checkpoint",
        group=ConsumerGroup(group, work_dir, inherited_dir=data_dir),
        message_format=avro_format(lambda _: schemas),
    )
    job.drain(
        job.join(StoredTopic(data_dir, "topic_records", job.replay_folder))
    ).finish()
    return job.partition_report().withColumn(
        "job_records_out", lit(job.counters().get(WRITTEN, 0)).cast("bigint")
    )
