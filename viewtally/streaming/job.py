"""Base class and helpers for streaming jobs: checkpointing, query execution and idempotent batches."""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from viewtally import storage
from viewtally.config import CHECKPOINT_INTERVAL_S, MEBIBYTE
from viewtally.session import (
    SHUFFLE_PARTITIONS,
    default_settings,
    limited_settings,
    get_shuffle_partitions,
)
from viewtally.sources.streams import replay_topic

STREAM_SETTINGS = {
    # Keep state in RocksDB so it is bounded by disk rather than heap, and checkpoint only the changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Batches are cached for only seconds, and compression would double the cost of caching them.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Let AQE coalesce small cached aggregates; otherwise each batch writes a tiny file per partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}
# By default each core gets its whole share of a batch at once, and sorted or aggregated rows take more than
# ten times their stored size. These limits split a larger batch into more tasks instead of larger ones.
TASK_LIMITS = {
    "spark.sql.files.maxPartitionBytes": 16 * MEBIBYTE,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 * MEBIBYTE,
}
POLL_INTERVAL_S = 0.05
# Batch size scales with the core count, so shuffle partitions scale with cores rather than total input size.
PARTITIONS_PER_CORE = 16
# Spark's default partition count. Always allowed, since the cluster may not have all its executors yet.
USUAL_PARTITIONS = 200


class StreamJob(ABC):
    """Base class for a streaming query that passes each micro-batch to ``process``.

    After a failure Spark retries the last batch with the same id and rows. Jobs name their output
    after the batch id, which gives exactly-once semantics. The checkpoint is never deleted.

    Every batch runs one task per state partition regardless of row count, and each task sends the driver a metric
    for every partition. Streams therefore cap the session's shuffle partition count, which is sized for full tables.
    """

    output_mode = "append"
    interval_s = CHECKPOINT_INTERVAL_S

    def __init__(self, spark: SparkSession, checkpoint: str) -> None:
        self.spark = spark
        self.checkpoint = checkpoint
        self.replay_folder = f"{checkpoint}/replay"

    def narrow(self, records_df: DataFrame) -> DataFrame:
        """Prune a stored topic to the rows and columns the job needs, so that a replay sorts less data."""
        return records_df

    def plan(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that Spark runs incrementally before ``process``."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Publish the outputs of one micro-batch."""

    def start(self, stream_df: DataFrame) -> StreamingQuery:
        """Start a query that triggers a batch and a checkpoint every ``interval_s`` seconds until stopped."""
        return self._start(stream_df, processingTime=f"{self.interval_s} seconds")

    def drain(self, stream_df: DataFrame, most_partitions: int | None = None) -> Self:
        """Process all currently available data, checkpointing after each batch, then stop.

        ``most_partitions`` overrides the default shuffle partition limit for a new checkpoint.
        """
        # File sources split each batch using this session, not the query's clone, so keep the limits until the query ends.
        with limited_settings(self.spark, TASK_LIMITS):
            query = self._start(stream_df, most_partitions, availableNow=True)
            try:
                query.awaitTermination()
            finally:
                query.stop()
        return self

    def take_in(self, data_dir: str, topic: str) -> DataFrame:
        """Sort and stage a stored topic's new files in the checkpoint, and return a stream of all staged records."""
        return replay_topic(
            self.spark, data_dir, topic, self.replay_folder, self.narrow
        )

    def replay(self, data_dir: str, topic: str) -> Self:
        """Process a stored topic in arrival order, resuming from the checkpoint."""
        return self.drain(self.take_in(data_dir, topic))

    def part_name(self, batch_id: int | str) -> str:
        """Return the name of a batch's output part, unique across jobs that share a folder."""
        return f"batch={self._job_id}-{batch_id:0>9}"

    @cached_property
    def _job_id(self) -> str:
        return storage.get_or_create_json(
            self.spark, f"{self.checkpoint}/job_id.json", uuid.uuid4().hex[:12]
        )

    def _start(
        self,
        stream_df: DataFrame,
        most_partitions: int | None = None,
        **trigger: str | bool,
    ) -> StreamingQuery:
        writer = (
            self.plan(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.checkpoint}/query")
            .foreachBatch(self.process)
            .trigger(**trigger)
        )
        # The number of state partitions is fixed when a checkpoint is first used.
        shuffle_conf = {SHUFFLE_PARTITIONS: str(get_shuffle_partitions(self.spark))}
        default_limit = max(
            USUAL_PARTITIONS,
            PARTITIONS_PER_CORE * self.spark.sparkContext.defaultParallelism,
        )
        limits = {SHUFFLE_PARTITIONS: most_partitions or default_limit}
        with default_settings(
            self.spark, STREAM_SETTINGS | shuffle_conf
        ), limited_settings(self.spark, limits):
            return writer.start()


def stop_when(query: StreamingQuery, is_done: Callable[[], bool]) -> None:
    """Stop a running query between batches once ``is_done`` returns true or no data is available."""
    try:
        while not query.awaitTermination(POLL_INTERVAL_S):
            was_done, status = is_done(), query.status
            if status["message"].startswith("Waiting") and (
                was_done or not status["isDataAvailable"]
            ):
                return
    finally:
        query.stop()


def advance_state(batch_df: DataFrame) -> None:
    """Write an already published batch to the no-op sink, since the state store advances only if the retry is computed."""
    batch_df.write.format("noop").mode("append").save()
