"""DataFrame helpers for checkpointing, caching, broadcasting and partitioning."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    inline,
    least,
    lit,
    sequence,
    struct,
)
from pyspark.sql.types import StructType

from viewtally.session import shared_folder

# About 100 MB for rows of a few fixed-width columns.
MAX_BROADCAST_ROWS = 1_000_000
RANGE_PIECE = 50_000


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder to truncate lineage and survive executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the ``with`` block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def broadcast_if_small(rows: DataFrame, row_count: int | None = None) -> DataFrame:
    """Add a broadcast hint to avoid a shuffle if the row count is small enough. Assumes narrow, fixed-width rows."""
    row_count = rows.count() if row_count is None else row_count
    return broadcast(rows) if row_count <= MAX_BROADCAST_ROWS else rows


def ensure_min_partitions(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a scan that has too few splits for the cluster, before expensive per-row work.

    ``partition_cols`` should have high cardinality. A large scan already has enough splits and is returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *partition_cols)
        if 2 * df.rdd.getNumPartitions() < parallelism
        else df
    )


def with_columns_once(rows: DataFrame, **values: Column) -> DataFrame:
    """Add columns like ``withColumns``, without re-evaluating expensive expressions in downstream filters.

    Predicate pushdown copies a projection's expressions into each filter, which then recomputes them.
    Wrapping the expressions in a generator blocks that pushdown.
    """
    passthrough_cols = [name for name in rows.columns if name not in values]
    return rows.select(
        *passthrough_cols,
        inline(array(struct(*(value.alias(name) for name, value in values.items())))),
    )


def explode_range(
    rows: DataFrame,
    name: str,
    first: Column,
    last: Column,
    max_length: int | None = None,
) -> DataFrame:
    """Explode each row into one row per integer from ``first`` to ``last``, inclusive.

    Long ranges are split into chunks and rebalanced across tasks. The shuffle is skipped if ``max_length``
    shows that every range fits in one chunk.
    """
    if max_length is not None and max_length <= RANGE_PIECE:
        return rows.filter(first <= last).withColumn(
            name, explode(sequence(first, last))
        )
    chunks = rows.filter(first <= last).withColumn(
        name, explode(sequence(first, last, lit(RANGE_PIECE)))
    )
    chunk_end = least(col(name) + (RANGE_PIECE - 1), last)
    return chunks.hint("rebalance").withColumn(name, explode(sequence(name, chunk_end)))


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    fields = StructType.fromDDL(schema).fields
    return (
        spark.range(0)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in fields))
        .limit(0)
    )


def union_by_name(df: DataFrame, *others: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    for other in others:
        df = df.unionByName(other, allowMissingColumns=True)
    return df
