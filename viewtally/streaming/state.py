"""Job state persisted as a table between micro-batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from viewtally import storage
from viewtally.operators.frames import empty_frame
from viewtally.sinks.parts import publish, read_report


class SavedState:
    """Snapshots of the state rows and global metadata after each batch.

    Spark's state store cannot hold an event-time clock that is shared by all keys and advances within a batch.
    A table in the checkpoint folder can, and a retried batch reads the previous batch's snapshot unchanged.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self._saved_here: list[int] = []

    def last_batch(self) -> int:
        """Return the id of the latest batch with saved state, or -1 if there is none."""
        parts = storage.list_names(self.spark, self.folder)
        return int(parts[-1].removeprefix("batch=")) if parts else -1

    def rows(self, batch_id: int) -> DataFrame:
        if batch_id < 0:
            return empty_frame(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            f"{self.folder}/{_batch_part_name(batch_id)}"
        )

    def facts(self, batch_id: int) -> dict:
        return (
            read_report(self.spark, self.folder, _batch_part_name(batch_id))
            if batch_id >= 0
            else {}
        )

    def save(
        self, batch_id: int, state_df: DataFrame, get_metadata: Callable[[], dict]
    ) -> bool:
        """Save a batch's state snapshot and delete this run's snapshots that are no longer needed for recovery.

        ``get_metadata`` is called after the rows are written. Returns false for a retried batch that was already saved.
        """

        def write_snapshot(path: str) -> dict:
            state_df.write.parquet(path)
            return get_metadata()

        is_new = publish(
            self.spark, self.folder, _batch_part_name(batch_id), write_snapshot
        )
        if is_new:
            self._saved_here.append(batch_id)
        while self._saved_here and self._saved_here[0] < batch_id - 1:
            storage.remove_owned_folder(
                self.spark, f"{self.folder}/{_batch_part_name(self._saved_here.pop(0))}"
            )
        return is_new


def _batch_part_name(batch_id: int) -> str:
    return f"batch={batch_id:012d}"
