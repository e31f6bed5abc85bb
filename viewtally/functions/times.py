"""UTC calendar arithmetic on epoch seconds."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

MINUTE = 60
HOUR = 3_600
DAY = 86_400
MICROS_PER_SECOND = 1_000_000


def day_start_epoch_seconds(day: date) -> int:
    """Return the start of a UTC day in epoch seconds."""
    return (day - date(1970, 1, 1)).days * DAY


def floor_to_multiple(value: Column | str, step: Column | int) -> Column:
    """Round ``value`` down to the nearest multiple of ``step``."""
    value = col(value) if isinstance(value, str) else value
    return value - pmod(value, lit(step))


def floor_timestamp(timestamp: Column | str, step_s: Column | int) -> Column:
    """Round a timestamp down to the start of its epoch-aligned interval of ``step_s`` seconds."""
    return timestamp_seconds(floor_to_multiple(unix_seconds(timestamp), step_s))


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    return timestamp_micros(unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def utc_day(timestamp: Column | str) -> Column:
    return date_from_unix_date(floor(unix_seconds(timestamp) / DAY).cast("int"))


def utc_hour_of_day(timestamp: Column | str) -> Column:
    return (pmod(unix_seconds(timestamp), lit(DAY)) / HOUR).cast("int")


def epoch_hour(timestamp: str) -> Column:
    """Return whole hours since the epoch, which are cheaper to shuffle and group by than a string label."""
    return expr(f"floor(unix_seconds({timestamp}) / {HOUR})")


def hour_label(number: str) -> Column:
    """Format an ``epoch_hour`` as its directory name, ``yyyy-MM-dd--HH``."""
    day = f"date_from_unix_date(int(floor({number} / 24)))"
    hour = f"lpad(string(pmod({number}, 24)), 2, '0')"
    return expr(f"concat(string({day}), '--', {hour})")
