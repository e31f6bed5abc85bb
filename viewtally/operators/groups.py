"""Share-of-total and top-N operations for groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, row_number

from viewtally.operators.frames import materialize
from viewtally.operators.joins import lookup_join


def with_share(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add each row's share of its group's total.

    Uses an aggregation and a lookup join instead of a window, so large groups stay distributed across tasks.
    """
    df = materialize(df)
    group_totals = materialize(
        df.groupBy(*keys).agg(F.sum(value_col).alias("group_total"))
    )
    return lookup_join(df, group_totals, keys, df.columns).selectExpr(
        *df.columns, f"{value_col} / group_total AS {output_col}"
    )


def top_n_by_views(
    counts: DataFrame, keys: Sequence[str], item_col: str, n: int
) -> DataFrame:
    """Return the top ``n`` rows per group by ``view_count`` with their ``view_rank``, breaking ties by ``item_col``.

    Spark applies the limit within each partition before the shuffle, so large groups do not cause skew.
    """
    rank_window = Window.partitionBy(*keys).orderBy(desc("view_count"), item_col)
    return counts.withColumn("view_rank", row_number().over(rank_window)).filter(
        f"view_rank <= {n}"
    )
