"""Gap-based sessionization for user sessions, bursts and counters that expire after inactivity.

Rows less than one gap apart always share a session, so callers first aggregate them into time buckets as
long as the gap. A key then has at most one span per bucket, regardless of its row count, and can safely be
processed with a window function.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros, when


def with_chain_start(
    spans: DataFrame, keys: Sequence[str], start_col: str, end_col: str, gap_us: int
) -> DataFrame:
    """Add ``chain_start``, each span's session start. A gap of ``gap_us`` or more starts a new session for the key.

    Spans run from timestamp ``start_col`` through ``end_col`` and may overlap.
    """
    window = Window.partitionBy(*keys).orderBy(start_col)
    max_previous_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = unix_micros(start_col) - unix_micros(max_previous_end) < gap_us
    with_starts = spans.withColumn(
        "chain_start", when(is_same_session, None).otherwise(col(start_col))
    )
    return with_starts.withColumn("chain_start", F.max("chain_start").over(window))
