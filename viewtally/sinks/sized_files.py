"""Repartitioning helpers that control how many files a partitioned write produces in each folder."""

import json
import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    from_json,
    greatest,
    lit,
    map_from_entries,
    pmod,
    xxhash64,
)

from viewtally.operators.frames import broadcast_if_small
from viewtally.session import get_shuffle_partitions

# Rows are assigned to files by hash, so aim below the size limit to leave headroom for uneven distribution.
TARGET_FILL_RATIO = 0.9


class Volume(NamedTuple):
    """A line count and the total size of those lines in bytes."""

    lines: int = 0
    size: int = 0

    def plus(self, lines: int, size: int) -> "Volume":
        return Volume(self.lines + lines, self.size + size)


def sized_line_writer(
    df: DataFrame,
    partition_col: str,
    volumes: Mapping,
    max_bytes: int,
    hash_cols: Sequence[str],
    *output_cols: Column | str,
) -> DataFrameWriter:
    """Return a writer partitioned by ``partition_col``, with each partition's file count derived from ``volumes``.

    Rows are hashed on ``hash_cols``, so a run of long lines is spread across a partition's files. ``output_cols``
    are the partition value and the line text, which are computed after the shuffle.
    """
    file_plan = []
    total_files = 0
    total_volume = Volume()
    for key, volume in volumes.items():
        num_files = max(1, math.ceil(volume.size / (TARGET_FILL_RATIO * max_bytes)))
        file_plan.append({"key": key, "value": [total_files, num_files]})
        total_files = total_files + num_files
        total_volume = total_volume.plus(*volume)
    num_tasks = max(
        [
            1,
            min(total_files, get_shuffle_partitions(df.sparkSession)),
            *(entry["value"][1] for entry in file_plan),
        ]
    )
    plan_schema = (
        f"array<struct<key: {dict(df.dtypes)[partition_col]}, value: array<int>>>"
    )
    file_range = map_from_entries(from_json(lit(json.dumps(file_plan)), plan_schema))[
        col(partition_col)
    ]
    task_id = (
        (file_range[0] + pmod(xxhash64(*hash_cols), file_range[1])) % num_tasks
    ).cast("int")
    writer = (
        df.repartitionById(num_tasks, task_id)
        .select(*output_cols)
        .write.partitionBy(partition_col)
    )
    return writer.option(
        "maxRecordsPerFile",
        max(1, max_bytes * total_volume.lines // max(total_volume.size, 1)),
    )


def files_needed(total_bytes: Column, max_file_bytes: int) -> Column:
    """Return the number of files needed to keep each below the size limit (at least one)."""
    return greatest(ceil(total_bytes / (TARGET_FILL_RATIO * max_file_bytes)), lit(1))


def split_into_files(
    df: DataFrame, plan_df: DataFrame, hash_cols: Sequence[str]
) -> DataFrame:
    """Repartition ``df`` so that each output partition is spread over ``file_count`` tasks, one per file.

    ``plan_df`` holds ``file_count`` and the partition columns; it is read twice, so it should be cached or
    checkpointed. ``hash_cols`` should identify a row. Even a skewed partition gets as many tasks as files.
    """
    partition_cols = plan_df.drop("file_count").columns
    num_partitions, max_file_count = plan_df.agg(
        count("*"), F.max("file_count")
    ).first()
    num_tasks = max(max_file_count or 1, get_shuffle_partitions(df.sparkSession))
    task_id = pmod(
        F.hash(*partition_cols) + pmod(xxhash64(*hash_cols), col("file_count")),
        lit(num_tasks),
    )
    joined_df = df.join(broadcast_if_small(plan_df, num_partitions), partition_cols)
    return joined_df.repartitionById(num_tasks, task_id.cast("int")).drop("file_count")
