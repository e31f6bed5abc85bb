"""Line formatting and parsing for the raw, count and dead-letter outputs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    from_json,
    lit,
    octet_length,
    struct,
    substr,
    to_json,
    when,
)

LATE_PREFIX = "[LATE] "

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss'Z'",
}
_EVENT_LINE_SCHEMA = "user_id bigint, postcode string, webpage string, timestamp bigint"
_ESCAPED_CHAR_PATTERN = r'["\\\x00-\x1F]'
# The fixed-length parts of a line, used to compute its size.
_EVENT_LINE_TEMPLATE = '{"user_id":,"postcode":"","webpage":"","timestamp":}\n'
_WINDOW_BOUNDS_TEMPLATE = (
    ',"window_start":"yyyy-MM-ddTHH:mm:ssZ","window_end":"yyyy-MM-ddTHH:mm:ssZ"'
)


def format_json_line(*fields: Column | str) -> Column:
    """Serialize fields as compact, single-line JSON, preserving nulls and escaping line breaks."""
    return to_json(struct(*fields), _JSON_OPTIONS)


def format_event_line() -> Column:
    """Serialize an event for the archive, writing ``event_ts`` under its payload field name, ``timestamp``."""
    return format_json_line(
        "user_id", "postcode", "webpage", col("event_ts").alias("timestamp")
    )


def file_bytes(line: Column | str) -> Column:
    """Return the size of a line in bytes, including the trailing newline."""
    return octet_length(line) + 1


def event_line_bytes() -> Column:
    """Compute ``file_bytes`` of ``format_event_line``, serializing only rows with escaped characters or nulls."""
    values = concat("user_id", "postcode", "webpage", "event_ts")
    is_plain = ~values.rlike(_ESCAPED_CHAR_PATTERN)
    return when(is_plain, octet_length(values) + len(_EVENT_LINE_TEMPLATE)).otherwise(
        file_bytes(format_event_line())
    )


def format_late_line() -> Column:
    """Format the dead-letter record for an event that arrived too late to be counted."""
    return concat(lit(LATE_PREFIX), format_event_line())


def format_count_line() -> Column:
    """Serialize a window's view count, with the window bounds in UTC."""
    return format_json_line(
        "postcode", "window_start", "window_end", col("view_count").alias("count")
    )


def count_line_bytes(view_count: Column) -> Column:
    """Compute ``file_bytes`` of ``format_count_line`` without formatting the fixed-length window bounds."""
    return file_bytes(format_json_line("postcode", view_count.alias("count"))) + len(
        _WINDOW_BOUNDS_TEMPLATE
    )


def is_late_line(line: str) -> Column:
    return col(line).startswith(LATE_PREFIX)


def strip_late_prefix(line: str) -> Column:
    return when(is_late_line(line), substr(line, lit(len(LATE_PREFIX) + 1))).otherwise(
        col(line)
    )


def parse_event_line(line: Column | str) -> Column:
    """Parse ``format_event_line`` output. Use ``operators.decoding`` for untrusted input."""
    return from_json(line, _EVENT_LINE_SCHEMA)


def parse_count_line(line: str) -> Column:
    """Parse ``format_count_line`` output by field position. Use ``operators.decoding`` for untrusted input."""

    def quoted_value_sql(nth_from_end: int) -> str:
        return f"""substring_index(substring_index({line}, '"', -{nth_from_end}), '"', 1)"""

    postcode = f"if(contains({line}, chr(92)), get_json_object({line}, '$.postcode'), {quoted_value_sql(12)})"
    return expr(
        f"struct({postcode} AS postcode, timestamp({quoted_value_sql(8)}) AS window_start, timestamp({quoted_value_sql(4)}) AS window_end,"
        f" bigint(btrim(substring_index({line}, ':', -1), '}}')) AS count)"
    )
