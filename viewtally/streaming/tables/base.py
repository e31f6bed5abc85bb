"""Base classes for streaming jobs that write to a single keyed table."""

from abc import abstractmethod
from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from viewtally.operators.frames import cached
from viewtally.sinks.keyed_table import KeyedTable
from viewtally.streaming.job import StreamJob, advance_state


class TableStream(StreamJob):
    """Upserts the rows updated by a streaming aggregation. The table and checkpoint are both stored in ``folder``.

    Partial aggregation runs before the shuffle, so a hot key costs one row per task. Late rows are never
    dropped, so state grows with the number of keys. The table is partitioned by day on the ``stored_by`` key,
    so compaction rewrites only the partitions that have changed.
    """

    output_mode = "update"
    # Readers merge all versions since the last compaction. This compacts hourly at the default trigger interval.
    batches_per_compaction = 360
    schema: ClassVar[str]
    keys: ClassVar[Sequence[str]]
    stored_by: ClassVar[str]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, f"{folder}/checkpoint")
        self.table = KeyedTable(
            spark, f"{folder}/table", self.schema, self.keys, self.stored_by
        )

    def result(self) -> DataFrame:
        """Return the current contents of the table."""
        return self.table.read()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch as table version ``batch_id``. The upsert must be the batch's last write."""
        with cached(batch_df) as changes_df:
            self.table.upsert(changes_df, batch_id)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has(batch_id):
            advance_state(batch_df)
        else:
            self.apply(batch_df, batch_id)
        if (batch_id + 1) % self.batches_per_compaction == 0:
            self.compact()

    def compact(self) -> None:
        """Compact the table versions written by the job."""
        self.table.compact()


class MergingStream(TableStream):
    """A table stream whose changes depend on the table's existing rows.

    Each batch reads only the day partitions it affects.
    """

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        """Reduce a batch to the input for ``changes``. The result is computed only once."""
        return batch_df

    @abstractmethod
    def changes(self, summary_df: DataFrame) -> DataFrame:
        """Return the rows to upsert."""

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(self.summarise(batch_df)) as summary_df:
            self.table.upsert(self.changes(summary_df), batch_id)

    def combined(
        self, partials_df: DataFrame, aggregates: Sequence[Column]
    ) -> DataFrame:
        """Merge partial aggregates (one row per key) with the existing rows for the same keys."""
        if self.table.is_empty():
            return partials_df
        return (
            partials_df.unionByName(self.table.read_touched(partials_df, self.keys))
            .groupBy(*self.keys)
            .agg(*aggregates)
        )


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears. Requires update output mode.

    ``dropDuplicates`` sends every duplicate of a row to one task, whereas an aggregation combines them before the
    shuffle. In a stream, ``current_timestamp`` is the batch timestamp, which stays the same when a batch is retried.
    """
    return (
        stream_df.withColumn("batch_time", current_timestamp())
        .groupBy(*stream_df.columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )
