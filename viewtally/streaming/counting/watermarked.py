"""Final window counts using Spark's built-in watermark, for when low-latency results and revisions are not needed."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, unix_seconds, when, window

from viewtally.config import CountSettings, OutputFolders, WindowRules
from viewtally.functions.lines import format_count_line, format_late_line
from viewtally.functions.times import floor_to_multiple
from viewtally.operators.emissions import FINAL
from viewtally.operators.frames import union_by_name
from viewtally.operators.views import valid_views
from viewtally.operators.window_schedule import LATE
from viewtally.session import new_run_folder
from viewtally.sinks.parts import publish_each
from viewtally.streaming.counting.stored import read_counts_with_late
from viewtally.streaming.job import StreamJob


class WatermarkedCounts(StreamJob):
    """Publishes each window once the watermark has passed it, then evicts its state.

    This is a single aggregation backed by Spark's state store, making it the cheapest way to count a stream. A view
    is dead-lettered as late if it *arrives* after its window's grace period. The watermark delay also covers how far
    a valid event time may be ahead of its arrival, so Spark never drops a view and results do not depend on batch size.
    """

    def __init__(
        self,
        spark: SparkSession,
        folders: OutputFolders,
        checkpoint: str,
        settings: CountSettings = CountSettings(),
    ) -> None:
        super().__init__(spark, checkpoint)
        self.folders = folders
        self.settings = settings
        rules = settings.windows
        late_cutoff_s = floor_to_multiple(
            unix_seconds("arrived_at") - (rules.bound_s + rules.grace_s), rules.length_s
        )
        self._is_late = col("event_ts") < late_cutoff_s

    def narrow(self, records_df: DataFrame) -> DataFrame:
        """Null out the user and page unless the record is late, since only dead letters need them."""
        return records_df.withColumns(
            {name: when(self._is_late, col(name)) for name in ("user_id", "webpage")}
        )

    def plan(self, stream_df: DataFrame) -> DataFrame:
        rules = self.settings.windows
        validation = self.settings.validation
        views_df = valid_views(stream_df, validation)
        counts_df = (
            views_df.filter(~self._is_late)
            .withWatermark(
                "event_time",
                f"{validation.max_ahead_s + rules.bound_s + rules.grace_s} seconds",
            )
            .groupBy("postcode", window("event_time", f"{rules.minutes} minutes"))
            .agg(count("*").alias("view_count"))
            .withColumns(
                {"window_start": col("window.start"), "window_end": col("window.end")}
            )
        )
        return union_by_name(
            counts_df.select(
                lit(FINAL).alias("kind"), format_count_line().alias("line_text")
            ),
            views_df.filter(self._is_late).select(
                lit(LATE).alias("kind"), format_late_line().alias("line_text")
            ),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        part = self.part_name(batch_id)
        target_paths = {
            f"kind={FINAL}": f"{self.folders.counts}/{part}/emission={FINAL}",
            f"kind={LATE}": f"{self.folders.dead_letters}/{part}/reason={LATE}",
        }
        publish_each(
            self.spark,
            self.folders.counts,
            batch_df.write.partitionBy("kind").text,
            target_paths.get,
        )

    def replay(self, data_dir: str, topic: str) -> Self:
        """Replay with at most one partition per core, as there are many small batches and state holds only open windows."""
        stream_df = self.take_in(data_dir, topic)
        return self.drain(
            stream_df, most_partitions=self.spark.sparkContext.defaultParallelism
        )


def watermarked_counts_stream(
    spark: SparkSession,
    data_dir: str,
    rules: WindowRules = WindowRules(),
    work_dir: str | None = None,
) -> DataFrame:
    """Publish each final minute count once, at minimal cost. Return the view and late-event counts per window."""
    work_dir = work_dir or new_run_folder(spark, "watermarked_counts_stream")
    folders = OutputFolders.under(work_dir)
    WatermarkedCounts(
        spark, folders, f"{work_dir}/checkpoint", CountSettings(rules)
    ).replay(data_dir, "page_views")
    return read_counts_with_late(spark, folders, rules.minutes).drop("count_lines")
