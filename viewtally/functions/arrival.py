"""Arrival order: the total ordering of a topic's records shared by all jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, timestamp_micros, when

ARRIVAL_ORDER = ("arrived_at", "partition_id", "record_offset")
# Order a user's page views by event time; arrival order breaks ties within the same second.
VISIT_ORDER = ("event_ts", *ARRIVAL_ORDER)

_LONG_MAX = (1 << 63) - 1


def _make_position(
    micros: str | int, partition_id: str | int, record_offset: str | int
) -> Column:
    return expr(
        f"named_struct('micros', bigint({micros}), 'partition_id', bigint({partition_id}),"
        f" 'record_offset', bigint({record_offset}))"
    )


def position() -> Column:
    """Return a record's position in arrival order as a sortable struct."""
    return _make_position("unix_micros(arrived_at)", "partition_id", "record_offset")


def min_position() -> Column:
    """Return a sentinel position that sorts before every record."""
    return _make_position(-_LONG_MAX, 0, 0)


def max_position() -> Column:
    """Return a sentinel position that sorts after every record."""
    return _make_position(_LONG_MAX, 0, 0)


def arrival_time(position_col: str) -> Column:
    """Extract the arrival timestamp from a position; null for ``min_position`` and ``max_position``."""
    micros = col(position_col)["micros"]
    return when(F.abs(micros) < _LONG_MAX, timestamp_micros(micros))
