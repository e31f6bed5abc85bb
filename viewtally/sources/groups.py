"""Consumer groups with table-backed offsets, and a stored topic that they can consume like a Kafka topic."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit

from viewtally import storage
from viewtally.operators.frames import empty_frame, union_by_name
from viewtally.operators.offsets import committed_positions, log_bounds, within_offsets
from viewtally.sources.streams import replay_topic
from viewtally.sources.tables import SCHEMAS, read_table, table_path

_LONG_MIN = -(1 << 63)


@dataclass(frozen=True)
class ConsumerGroup:
    """A consumer group that commits to the ``offset_commits`` table in ``data_dir``, which the lag reports read.

    ``inherited_dir`` may hold another such table with the commits of a consumer that this group replaces.
    """

    name: str
    data_dir: str
    inherited_dir: str | None = None

    def positions(self, spark: SparkSession) -> DataFrame:
        """Return the last committed ``next_offset`` per partition, falling back to the inherited offset."""
        offsets_df = self._positions_in(spark, self.data_dir)
        return union_by_name(
            offsets_df,
            self._positions_in(spark, self.inherited_dir).join(
                offsets_df, "partition_id", "left_anti"
            ),
        )

    def commit(self, offsets_df: DataFrame) -> None:
        """Append a commit of ``next_offset`` for each ``partition_id``. Committing an offset twice is safe."""
        group_col = lit(self.name).alias("consumer_group")
        committed_at = current_timestamp().alias("committed_at")
        commits_df = offsets_df.select(
            group_col, "partition_id", committed_at, "next_offset"
        )
        commits_df.coalesce(1).write.mode("append").parquet(
            table_path(self.data_dir, "offset_commits")
        )

    def _positions_in(self, spark: SparkSession, data_dir: str | None) -> DataFrame:
        commits_df = empty_frame(spark, SCHEMAS["offset_commits"])
        if data_dir and storage.exists(spark, table_path(data_dir, "offset_commits")):
            commits_df = read_table(spark, data_dir, "offset_commits")
        return committed_positions(
            commits_df.filter(col("consumer_group") == self.name)
        )


@dataclass(frozen=True)
class StoredTopic:
    """A topic stored as a table in ``data_dir``. It is sorted into ``replay_folder`` and streamed in arrival order."""

    data_dir: str
    name: str
    replay_folder: str

    def log_bounds(self, spark: SparkSession) -> DataFrame:
        return log_bounds(read_table(spark, self.data_dir, self.name))

    def stream(
        self, spark: SparkSession, group_id: str, start_offsets: Mapping[int, int]
    ) -> DataFrame:
        """Stream records from ``start_offsets``. ``group_id`` is ignored, as any group may read a stored topic."""
        is_skipped = within_offsets(
            {
                partition: range(_LONG_MIN, start)
                for partition, start in start_offsets.items()
            }
        )
        return replay_topic(
            spark,
            self.data_dir,
            self.name,
            self.replay_folder,
            lambda df: df.filter(~is_skipped),
        )
