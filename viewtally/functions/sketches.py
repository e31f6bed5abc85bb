"""Mergeable sketches for approximate distinct user counts."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg

# 2^14 HyperLogLog registers: at most 16 KiB for a standard error of 0.8%. Counts are exact at low cardinality.
LOG2_REGISTERS = 14


def user_sketch() -> Column:
    """Aggregate ``user_id`` into a HyperLogLog sketch for estimating the number of distinct users."""
    return hll_sketch_agg("user_id", LOG2_REGISTERS)
