"""Joins that tolerate skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, lit, octet_length, pmod, xxhash64

from viewtally.session import get_shuffle_partitions

MAX_BROADCAST_BYTES = 64 * 2**20
# Estimated size in a hash table of a row with a few fixed-width columns.
ROW_BYTES = 64


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a table of fixed-width, string and binary columns is small enough to broadcast."""
    byte_lengths = (
        coalesce(octet_length(name), lit(0))
        for name, dtype in table.dtypes
        if dtype in ("string", "binary")
    )
    estimated_bytes = table.agg(
        F.sum(sum(byte_lengths, lit(ROW_BYTES).cast("long")))
    ).first()[0]
    return (estimated_bytes or 0) <= MAX_BROADCAST_BYTES


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[Column | str],
    how: str = "inner",
    max_table_rows: int | None = None,
) -> DataFrame:
    """Inner- or left-join ``df`` to a lookup ``table`` that has few rows per join key.

    The table is broadcast if its estimated size allows. Otherwise ``df`` is salted by ``salt_cols``, which
    should vary within each key, and the table's rows are replicated only to the salts in use. Both sides are
    read twice, so anything costlier than a scan should be materialized first. For a fixed-width table, pass
    ``max_table_rows``, an upper bound on its row count, to skip size estimation when the bound is small enough.
    """
    if (
        max_table_rows is not None and max_table_rows * ROW_BYTES <= MAX_BROADCAST_BYTES
    ) or fits_broadcast(table):
        return df.join(broadcast(table), list(keys), how)
    salted_df = df.withColumn(
        "_salt",
        pmod(xxhash64(*salt_cols), lit(get_shuffle_partitions(df.sparkSession))),
    )
    salted_keys = [*keys, "_salt"]
    replicated_table = (
        salted_df.select(*salted_keys)
        .distinct()
        .join(table, list(keys))
        .repartition(*salted_keys)
    )
    return salted_df.join(replicated_table, salted_keys, how).drop("_salt")
