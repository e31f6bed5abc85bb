"""Streaming readers for stored tables, either unordered or in broker arrival order."""

import math
import time
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from viewtally import storage
from viewtally.config import MEBIBYTE
from viewtally.functions.arrival import ARRIVAL_ORDER
from viewtally.sinks.parts import publish, read_report
from viewtally.sources.tables import SCHEMAS, read_table, table_path

# Parquet bytes per core per micro-batch when streaming a table.
BATCH_BYTES_PER_CORE = 64 * MEBIBYTE
# The equivalent for topic replay: about 120,000 records, or one checkpoint interval of work for the count job.
REPLAY_BYTES_PER_CORE = 2 * MEBIBYTE


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table's files as they are discovered, in micro-batches sized to the cluster."""
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # Use a glob so that the file source accepts a single file as well as a folder.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))


def replay_topic(
    spark: SparkSession,
    data_dir: str,
    name: str,
    folder: str,
    narrow: Callable[[DataFrame], DataFrame] = lambda df: df,
    min_batches: int = 1,
) -> DataFrame:
    """Replay a stored topic as a stream whose micro-batches follow arrival order.

    Stored rows are unordered, so files not yet ingested are range-partitioned by arrival order into ``folder``,
    after ``narrow`` drops the rows and columns that the job does not need. Each micro-batch reads one file
    per core. Files added to the topic later are replayed after everything already ingested.
    """
    records = narrow(read_table(spark, data_dir, name))
    manifests = [
        read_report(spark, folder, part) for part in storage.list_names(spark, folder)
    ]
    ingested_files = {
        path: size for manifest in manifests for path, size in manifest["files"].items()
    }
    source_files = storage.input_sizes(records)
    is_rewritten = any(
        ingested_files.get(path, size) != size for path, size in source_files.items()
    )
    if is_rewritten or any(
        manifest["columns"] != records.columns for manifest in manifests
    ):
        raise ValueError(
            f"what {folder} took in from {name} has changed since; replay it with a new checkpoint"
        )

    num_cores = spark.sparkContext.defaultParallelism
    new_files = {
        path: size for path, size in source_files.items() if path not in ingested_files
    }
    if new_files or not manifests:
        new_df = (
            narrow(spark.read.schema(SCHEMAS[name]).parquet(*new_files))
            if manifests
            else records
        )
        num_batches = max(
            min_batches,
            math.ceil(sum(new_files.values()) / (num_cores * REPLAY_BYTES_PER_CORE)),
        )
        partitioned_df = new_df.repartitionByRange(
            num_batches * num_cores, *ARRIVAL_ORDER
        )
        first_ms = max(
            [
                time.time_ns() // 1_000_000,
                *(manifest["next_ms"] for manifest in manifests),
            ]
        )
        publish(
            spark,
            folder,
            f"intake={len(manifests):09d}",
            partial(_write_in_order, partitioned_df, new_files, first_ms),
        )
    reader = spark.readStream.schema(records.schema).options(
        maxFilesPerTrigger=num_cores, recursiveFileLookup=True
    )
    return reader.parquet(folder)


def _write_in_order(
    in_ranges: DataFrame, sources: Mapping[str, int], first_ms: int, path: str
) -> dict:
    """Write one file per range partition and return the ingestion manifest.

    Spark's file source orders by modification time, so each file gets a later timestamp than the previous one.
    """
    spark = in_ranges.sparkSession
    in_ranges.write.option("maxRecordsPerFile", 0).parquet(path)
    file_names = sorted(
        storage.list_names(spark, path), key=lambda name: int(name.split("-")[1])
    )
    for index, name in enumerate(file_names):
        storage.set_modified_at(spark, f"{path}/{name}", first_ms + index)
    return {
        "files": sources,
        "columns": in_ranges.columns,
        "next_ms": first_ms + len(file_names),
    }
