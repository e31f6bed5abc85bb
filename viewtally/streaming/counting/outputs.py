"""The count job's raw, dead-letter and count outputs. Each batch adds write-once parts to each folder."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from viewtally.config import CountSettings, OutputFolders
from viewtally.functions.lines import format_count_line
from viewtally.functions.times import hour_label
from viewtally.functions.validation import VALID
from viewtally.operators.window_schedule import LATE
from viewtally.sinks.parts import PartWriter, publish, publish_in_subfolders
from viewtally.sinks.sized_files import Volume, sized_line_writer
from viewtally.sources.tables import RECORD_KEY

Volumes = Mapping[int | str, Volume]


def dead_letters(records_df: DataFrame, late_text: Column) -> DataFrame:
    """Return rejected and late records with a ``reason``. Rejected ones keep their line; late ones use ``late_text``."""
    is_rejected = (col("verdict") != VALID) & ~col("is_dropped")
    reason = when(is_rejected, col("verdict")).otherwise(LATE).alias("reason")
    line = when(is_rejected, col("line_text")).otherwise(late_text).alias("line_text")
    return records_df.filter(is_rejected | (col("timing") == LATE)).select(
        *RECORD_KEY, reason, line
    )


@dataclass(frozen=True)
class BatchOutputs:
    """Publishes one batch's lines under the name ``part``, skipping outputs that have no folder or no lines.

    Raw lines are partitioned by arrival hour. Results and dead letters are written under ``hour``, the hour of the
    batch's last arrival. The volumes give the size of each output partition, which determines its file count.
    """

    folders: OutputFolders
    settings: CountSettings
    hour: str
    part: str

    def publish_raw(self, records_df: DataFrame, volumes: Volumes) -> None:
        """Publish all records that were not dropped, including invalid ones."""
        if self.folders.raw and volumes:
            writer = self._writer(
                records_df.filter("NOT is_dropped"),
                "hour",
                volumes,
                RECORD_KEY,
                hour_label,
            )
            publish_in_subfolders(
                records_df.sparkSession, self.folders.raw, self.part, writer
            )

    def publish_dead_letters(
        self, dead_letters_df: DataFrame, volumes: Volumes
    ) -> None:
        """Publish rejected records and late events, partitioned by reason."""
        if self.folders.dead_letters and volumes:
            writer = self._writer(dead_letters_df, "reason", volumes, RECORD_KEY)
            publish(
                dead_letters_df.sparkSession,
                self.folders.dead_letters,
                f"hour={self.hour}/{self.part}",
                writer,
            )

    def publish_counts(self, results_df: DataFrame, volumes: Volumes) -> None:
        """Publish window results, partitioned by emission type."""
        if self.folders.counts and volumes:
            writer = self._writer(
                results_df.withColumn("line_text", format_count_line()),
                "emission",
                volumes,
                ["line_text"],
            )
            publish(
                results_df.sparkSession,
                self.folders.counts,
                f"hour={self.hour}/{self.part}",
                writer,
            )

    def _writer(
        self,
        lines_df: DataFrame,
        partition_col: str,
        volumes: Volumes,
        key_cols: Sequence[str],
        label_fn: Callable = col,
    ) -> PartWriter:
        max_bytes = self.settings.rolling.max_bytes
        partition_label = label_fn(partition_col).alias(partition_col)
        return sized_line_writer(
            lines_df,
            partition_col,
            volumes,
            max_bytes,
            key_cols,
            partition_label,
            "line_text",
        ).text
