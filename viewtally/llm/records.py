"""Helpers for computing results on a narrow projection and joining them back to the source rows.

Ids may be null or duplicated, so rows are keyed by a 128-bit hash of all their values. Unlike a generated id,
this key is deterministic across scans and task retries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    first,
    lit,
    sequence,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from viewtally.operators.frames import broadcast_if_small, explode_range, materialize

ROW_KEY = "row_key"
REPEATS_PER_TASK = 20_000


def _quoted_column(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")


def alias_input_columns(df: DataFrame) -> list[Column]:
    """Alias all columns by position to avoid name collisions with an operator's intermediate columns."""
    return [
        _quoted_column(name).alias(f"aside_{i}") for i, name in enumerate(df.columns)
    ]


def restore_input_columns(
    input_df: DataFrame, aliased_df: DataFrame, *extra_columns: str
) -> DataFrame:
    """Select the input columns under their original names, plus ``extra_columns``, which win on name collisions."""
    columns = {
        name.lower(): col(f"aside_{i}").alias(name)
        for i, name in enumerate(input_df.columns)
    }
    return aliased_df.select(
        *(columns | {name: col(name) for name in extra_columns}).values()
    )


def row_key(df: DataFrame) -> Column:
    """Return a 128-bit hash of all columns, so that identical rows share a key."""
    values = []
    for field in df.schema:
        column = _quoted_column(field.name)
        is_nested = isinstance(
            field.dataType, ArrayType | MapType | StructType | VariantType
        )
        values += [column.isNull(), to_json(column) if is_nested else column]
    return struct(
        xxhash64(lit(0), *values).alias("high"), xxhash64(lit(1), *values).alias("low")
    )


def select_with_row_key(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``row_key`` and the given ``columns``."""
    return df.select(row_key(df).alias(ROW_KEY), *columns)


def ledger(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Materialize ``select_with_row_key``, adding a zero-based ``repeat`` index to distinguish duplicate rows."""
    projected = select_with_row_key(df, *columns)
    row_counts = projected.groupBy(*projected.columns).agg(count("*").alias("repeats"))
    return materialize(
        explode_range(row_counts, "repeat", lit(0), col("repeats") - 1).drop("repeats")
    )


def join_source_rows(
    df: DataFrame, entries: DataFrame, *extra_columns: str
) -> DataFrame:
    """Join each of the ``entries`` (``row_key``, ``repeat``) to its source row, keeping the entry's ``extra_columns``.

    Source rows are deduplicated in a single shuffle. Entries for a heavily repeated row are split across tasks.
    """
    entries = materialize(
        entries.selectExpr(
            ROW_KEY, f"repeat div {REPEATS_PER_TASK} AS piece", *extra_columns
        )
    )
    keyed_df = select_with_row_key(df, *alias_input_columns(df))
    max_salt = expr(f"count(*) div {REPEATS_PER_TASK} AS last_piece")
    deduplicated = keyed_df.groupBy(ROW_KEY).agg(
        max_salt, *(first(name).alias(name) for name in keyed_df.columns[1:])
    )
    if entries.filter("piece > 0").isEmpty():
        joined = deduplicated.join(entries, ROW_KEY)
    else:
        salted = deduplicated.withColumn(
            "piece", explode(sequence(lit(0), "last_piece"))
        )
        joined = salted.repartition(ROW_KEY, "piece").join(entries, [ROW_KEY, "piece"])
    return restore_input_columns(df, joined, *extra_columns)


def anti_join_rows(df: DataFrame, entries: DataFrame) -> DataFrame:
    """Drop rows whose key is in the materialized ``entries``. Small key sets are broadcast to avoid a shuffle."""
    excluded_keys = broadcast_if_small(entries.select(ROW_KEY))
    return restore_input_columns(
        df,
        select_with_row_key(df, *alias_input_columns(df)).join(
            excluded_keys, ROW_KEY, "left_anti"
        ),
    )
