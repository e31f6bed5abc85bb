"""Audit archive: every decoded event, valid or not, written as JSON lines partitioned by arrival hour."""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, substring_index

from viewtally import storage
from viewtally.config import RollingPolicy
from viewtally.functions.lines import format_event_line, event_line_bytes, file_bytes
from viewtally.functions.times import hour_label, epoch_hour
from viewtally.operators.frames import empty_frame
from viewtally.session import new_run_folder
from viewtally.sinks.lines import read_lines
from viewtally.sinks.parts import publish_in_subfolders
from viewtally.sinks.sized_files import Volume, sized_line_writer
from viewtally.sources.streams import stream_table
from viewtally.sources.tables import RECORD_KEY, read_table
from viewtally.streaming.job import StreamJob, stop_when

_PUBLICATION_SCHEMA = "part string, opened_s double, published_s double"


class RawArchive(StreamJob):
    """Writes ``<folder>/hour=yyyy-MM-dd--HH/batch=.../part-*.txt``. Files become visible only once complete.

    Each file is closed and published by the batch that opened it. The rolling policy's time limits
    therefore set the trigger interval, and its size limit sets a batch's file count per hour partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        checkpoint: str,
        rolling: RollingPolicy = RollingPolicy(),
    ) -> None:
        super().__init__(spark, checkpoint)
        self.folder = folder
        self.rolling = rolling
        self.interval_s = rolling.interval_s
        self.lines_archived = 0
        self._publications = f"{checkpoint}/publications"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        opened_s = time.time()
        part_name = self.part_name(batch_id)
        events = batch.withColumn("hour", epoch_hour("arrived_at"))
        hourly_stats = (
            events.groupBy("hour").agg(count("*"), F.sum(event_line_bytes())).collect()
        )
        volumes = {hour: Volume(*stats) for hour, *stats in hourly_stats}
        partition_col = hour_label("hour").alias("hour")
        writer = sized_line_writer(
            events,
            "hour",
            volumes,
            self.rolling.max_bytes,
            RECORD_KEY,
            partition_col,
            format_event_line(),
        )
        publish_in_subfolders(self.spark, self.folder, part_name, writer.text)
        publication = {
            "part": part_name,
            "opened_s": opened_s,
            "published_s": time.time(),
        }
        storage.get_or_create_json(
            self.spark, f"{self._publications}/{batch_id}.json", publication
        )
        self.lines_archived += sum(volume.lines for volume in volumes.values())

    def lines(self) -> DataFrame:
        """Return the published lines with their hour partition and file path."""
        return read_lines(self.spark, self.folder, "hour").withColumnRenamed(
            "hour", "hour_folder"
        )

    def files(self) -> DataFrame:
        """Return each published file with its size and its batch's wall-clock start and publish times."""
        publications = empty_frame(self.spark, _PUBLICATION_SCHEMA)
        if storage.exists(self.spark, self._publications):
            publications = self.spark.read.json(
                self._publications, _PUBLICATION_SCHEMA, pathGlobFilter="*.json"
            )
        return (
            self.lines()
            .groupBy(substring_index("file_path", "/", -3).alias("file_name"))
            .agg(
                count("*").alias("line_count"),
                F.sum(file_bytes("line_text")).alias("file_bytes"),
            )
            .join(publications, expr("part = split_part(file_name, '/', 2)"), "left")
            .selectExpr(
                "file_name",
                "timestamp_seconds(opened_s) AS opened_at",
                "timestamp_seconds(published_s) AS published_at",
                "line_count",
                "file_bytes",
            )
        )


def raw_archive_stream(
    spark: SparkSession,
    data_dir: str,
    max_bytes: int = RollingPolicy.max_bytes,
    work_dir: str | None = None,
) -> DataFrame:
    """Archive every page view exactly once, partitioned by hour, and return the archived lines."""
    work_dir = work_dir or new_run_folder(spark, "raw_archive")
    archive = RawArchive(
        spark,
        f"{work_dir}/raw",
        f"{work_dir}/checkpoint",
        RollingPolicy(max_bytes=max_bytes),
    )
    return (
        archive.drain(stream_table(spark, data_dir, "page_views"))
        .lines()
        .drop("file_path")
    )


def timed_file_rolling(
    spark: SparkSession,
    data_dir: str,
    rolling: RollingPolicy = RollingPolicy(),
    work_dir: str | None = None,
) -> DataFrame:
    """Run the archive on a processing-time trigger and return the published files.

    By default, files roll over within 30 seconds or at 10 MiB.
    """
    work_dir = work_dir or new_run_folder(spark, "timed_file_rolling")
    archive = RawArchive(spark, f"{work_dir}/raw", f"{work_dir}/checkpoint", rolling)
    pending_count = (
        read_table(spark, data_dir, "page_views").count() - archive.lines().count()
    )
    stop_when(
        archive.start(stream_table(spark, data_dir, "page_views")),
        lambda: archive.lines_archived == pending_count,
    )
    return archive.files()
