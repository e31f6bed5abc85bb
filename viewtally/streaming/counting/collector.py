"""Ingestion of count job output into the ``count_log`` and ``dead_letters`` tables used by reports and repairs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode, regexp_replace, split

from viewtally.config import OutputFolders
from viewtally.sources.tables import table_path
from viewtally.streaming.job import StreamJob


class LineCollector(StreamJob):
    """Splits whole text files into lines and appends them to a table with their file path and line number.

    A retried batch appends duplicate rows. All readers of these tables deduplicate on the line key.
    """

    def __init__(
        self, spark: SparkSession, deployment: str, table: str, checkpoint: str
    ) -> None:
        super().__init__(spark, checkpoint)
        self.deployment = deployment
        self.table = table

    def plan(self, stream: DataFrame) -> DataFrame:
        lines = split(regexp_replace("value", r"\n\z", ""), "\n")
        return (
            stream.filter("value != ''")
            .select(
                "_metadata.file_path",
                "_metadata.file_modification_time",
                posexplode(lines),
            )
            .select(
                lit(self.deployment).alias("deployment"),
                "file_path",
                (col("pos") + 1).cast("bigint").alias("line_no"),
                col("file_modification_time").alias("committed_at"),
                col("col").alias("line_text"),
            )
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(self.table)


def collect_outputs(
    spark: SparkSession,
    folders: OutputFolders,
    deployment: str,
    data_dir: str,
    checkpoint: str,
) -> None:
    """Incrementally load new count and dead-letter files into the tables in ``data_dir``.

    Each file is read whole to number its lines; the job's rolling policy keeps the files small.
    """
    for table, folder in {
        "count_log": folders.counts,
        "dead_letters": folders.dead_letters,
    }.items():
        if folder:
            files_df = spark.readStream.text(
                folder, wholetext=True, recursiveFileLookup=True
            )
            LineCollector(
                spark, deployment, table_path(data_dir, table), f"{checkpoint}/{table}"
            ).drain(files_df)
