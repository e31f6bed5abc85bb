"""Skew-tolerant prefix scans: running aggregates that do not need all of a key's rows in one task.

A window function sorts each key in one task, which fails for hot keys (such as a user with a third of all
views) and for global orderings such as arrival order. This module samples the data to find hot keys and splits
them into blocks of consecutive rows. Blocks are scanned in parallel, then combined with the aggregate of the
preceding blocks. Block boundaries only affect load balancing; the result is always exact.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    from_json,
    get,
    greatest,
    isnotnull,
    last,
    least,
    lit,
    max_by,
    pmod,
    row_number,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from viewtally.session import get_shuffle_partitions

BLOCKS_PER_TASK = 2
SAMPLES_PER_BLOCK = 32
MIN_BLOCK_ROWS = 5_000

_JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class Fold:
    """An associative aggregation of ``value`` that ignores nulls, defined by block, window and merge functions."""

    value: Column | str
    of_block: Callable[[Column | str], Column]
    over_rows: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def max_fold(value: Column | str) -> Fold:
    """Return a fold for the running maximum."""
    return Fold(value, F.max, F.max, greatest)


def smallest(value: Column | str) -> Fold:
    """Return a fold for the running minimum."""
    return Fold(value, F.min, F.min, least)


def sum_fold(value: Column | str) -> Fold:
    """Return a fold for the running total."""
    return Fold(value, F.sum, F.sum, lambda acc, x: coalesce(acc + x, acc, x))


def last_value_fold(value: Column | str) -> Fold:
    """Return a fold for the last non-null value."""
    return Fold(
        value,
        of_block=lambda col: max_by(col, when(isnotnull(col), F.col("_place"))),
        over_rows=lambda col: last(col, ignorenulls=True),
        combine=lambda acc, x: coalesce(x, acc),
    )


def with_prefix_scan(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], **folds: Fold
) -> DataFrame:
    """Add one column per fold, aggregating the preceding rows with the same key; null if there are none.

    The ``order_by`` columns must be ascending, non-null and jointly unique within a key. ``df`` is shuffled once
    but read up to four times, so anything costlier than a table scan should be materialized first.
    """
    key_hash = xxhash64(*keys) if keys else lit(0)
    order_cols = (F.col(col) if isinstance(col, str) else col for col in order_by)
    sort_key = struct(
        key_hash.alias("key_hash"),
        *(col.alias(f"step{i}") for i, col in enumerate(order_cols)),
    )
    keyed_df = df.withColumn("_place", sort_key)
    num_partitions = get_shuffle_partitions(df.sparkSession)
    boundaries = _sample_block_boundaries(keyed_df, num_partitions)
    if not boundaries:
        return _scan(df, keys, order_by, folds)

    # Assign each key's blocks to partitions round-robin, which balances them better than hashing.
    blocks = _with_block_id(keyed_df, [boundary.place for boundary in boundaries])
    partition_id = pmod(
        pmod(key_hash, lit(num_partitions)) + F.col("_block"), lit(num_partitions)
    ).cast("int")
    partitioned_df = blocks.withColumn("_task", partition_id).repartitionById(
        num_partitions, "_task"
    )
    scanned_df = _scan(partitioned_df, [*keys, "_block", "_task"], order_by, folds)
    hot_key_df = blocks.filter(
        key_hash.isin(*{boundary.key_hash for boundary in boundaries})
    )
    return _merge_preceding_blocks(scanned_df, hot_key_df, keys, folds).select(
        *df.columns, *folds
    )


def assign_range_buckets(
    df: DataFrame, order_by: Sequence[str], num_partitions: int
) -> tuple[DataFrame, int]:
    """Return ``df`` with a zero-based range bucket ID (``stretch``) following ``order_by``, and the bucket count.

    Buckets are the blocks of a prefix scan over ``num_partitions``. ``df`` is counted and sampled, but not shuffled.
    """
    keyed_df = df.withColumn("_place", struct(lit(0).alias("key_hash"), *order_by))
    boundaries = [
        boundary.place
        for boundary in _sample_block_boundaries(keyed_df, num_partitions)
    ]
    return (
        _with_block_id(keyed_df, boundaries).select(
            *df.columns, F.col("_block").alias("stretch")
        ),
        len(boundaries) + 1,
    )


def _preceding_rows_window(
    keys: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    folds: Mapping[str, Fold],
) -> DataFrame:
    window = _preceding_rows_window(keys, order_by)
    return df.withColumns(
        {name: fold.over_rows(fold.value).over(window) for name, fold in folds.items()}
    )


def _sample_block_boundaries(keyed_df: DataFrame, num_partitions: int) -> list[Row]:
    """Sample ascending, JSON-encoded sort keys that split hot keys into blocks.

    The number of boundaries scales with ``num_partitions`` rather than the data size.
    """
    row_count = keyed_df.count()
    rows_per_block = max(
        MIN_BLOCK_ROWS, row_count // (BLOCKS_PER_TASK * num_partitions)
    )
    if row_count <= rows_per_block:
        return []
    samples_per_block = min(SAMPLES_PER_BLOCK, rows_per_block)
    return (
        keyed_df.select("_place")
        .sample(samples_per_block / rows_per_block, seed=0)
        .repartition(1)
        .withColumn(
            "nth",
            row_number().over(Window.partitionBy("_place.key_hash").orderBy("_place")),
        )
        .filter(F.col("nth") % samples_per_block == 0)
        .sortWithinPartitions("_place")
        .select(
            "_place.key_hash", to_json("_place", _JSON_TIMESTAMP_OPTIONS).alias("place")
        )
        .collect()
    )


def _with_block_id(keyed_df: DataFrame, boundaries: Sequence[str]) -> DataFrame:
    """Assign block IDs by binary search over ``boundaries``, unrolled into one codegen step per level."""
    pivots_type = ArrayType(keyed_df.schema["_place"].dataType)
    blocks = keyed_df.withColumn("_block", lit(0))
    for level in reversed(range(len(boundaries).bit_length())):
        level_boundaries = boundaries[2**level - 1 :: 2 ** (level + 1)]
        pivots = from_json(lit(f"[{','.join(level_boundaries)}]"), pivots_type)
        branch_bit = when(get(pivots, "_block") <= F.col("_place"), 1).otherwise(0)
        blocks = blocks.withColumn("_block", 2 * F.col("_block") + branch_bit)
    return blocks


def _merge_preceding_blocks(
    scanned_df: DataFrame,
    hot_key_df: DataFrame,
    keys: Sequence[str],
    folds: Mapping[str, Fold],
) -> DataFrame:
    """Combine each block's partial results with the aggregate of its key's preceding blocks.

    Only keys that were split are aggregated, so at most two rows per boundary are broadcast.
    """
    block_id = struct(*keys, "_block").alias("_block_id")
    window = _preceding_rows_window(keys, ["_block"])
    block_prefixes = (
        hot_key_df.groupBy(*keys, "_block")
        .agg(*(fold.of_block(fold.value).alias(name) for name, fold in folds.items()))
        .select(
            block_id,
            *(
                fold.over_rows(name).over(window).alias(f"_{name}")
                for name, fold in folds.items()
            ),
        )
    )
    return (
        scanned_df.select("*", block_id)
        .join(broadcast(block_prefixes), "_block_id", "left")
        .withColumns(
            {
                name: fold.combine(F.col(f"_{name}"), F.col(name))
                for name, fold in folds.items()
            }
        )
    )
