"""Decode JSON events, dead letters and count lines. Invalid input is flagged with a status and never fails a task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from viewtally.functions.lines import is_late_line, strip_late_prefix
from viewtally.operators.frames import with_columns_once
from viewtally.operators.strict_json import LONG, STRING, with_json_record

OK = "ok"
EVENT_JSON_FIELDS = {
    "user_id": LONG,
    "postcode": STRING,
    "webpage": STRING,
    "timestamp": LONG,
}
COUNT_JSON_FIELDS = {
    "postcode": STRING,
    "window_start": STRING,
    "window_end": STRING,
    "count": LONG,
}

_UTC_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"


def decode_json_events(
    messages: DataFrame, json_col: Column | None = None
) -> DataFrame:
    """Decode ``json_col`` (``payload`` by default) into ``status`` and the four event fields.

    The status is ``malformed`` unless the text is a single strict JSON object, ``bad_field`` if a declared field
    has the wrong type or a numeric field is missing, and otherwise ``ok``. Event fields are null unless it is ``ok``.
    """
    is_ok = "NOT record.is_mistyped AND record.user_id IS NOT NULL AND record.timestamp IS NOT NULL"
    return with_json_record(
        messages, col("payload") if json_col is None else json_col, EVENT_JSON_FIELDS
    ).selectExpr(
        *messages.columns,
        f"CASE WHEN record IS NULL THEN 'malformed' WHEN {is_ok} THEN '{OK}' ELSE 'bad_field' END AS status",
        f"if({is_ok}, record.user_id, NULL) AS user_id",
        f"if({is_ok}, record.postcode, NULL) AS postcode",
        f"if({is_ok}, record.webpage, NULL) AS webpage",
        f"if({is_ok}, record.timestamp, NULL) AS event_ts",
    )


def decode_dead_letters(dead_letters: DataFrame) -> DataFrame:
    """Deduplicate collected dead letters, then add ``was_late`` and the decoded event fields."""
    flagged_df = dead_letters.distinct().withColumn(
        "was_late", is_late_line("line_text")
    )
    return decode_json_events(flagged_df, strip_late_prefix("line_text"))


def decode_count_lines(lines: DataFrame) -> DataFrame:
    """Parse each collected count line into window result columns and an ``is_readable`` flag."""
    result_columns = {
        "postcode": col("record.postcode"),
        "window_start": _parse_utc_timestamp(col("record.window_start")),
        "window_end": _parse_utc_timestamp(col("record.window_end")),
        "view_count": col("record.count"),
    }
    is_complete = " AND ".join(f"{name} IS NOT NULL" for name in result_columns)
    return (
        with_columns_once(
            with_json_record(lines, col("line_text"), COUNT_JSON_FIELDS),
            **result_columns,
        )
        .withColumn("is_readable", expr(f"{is_complete} AND view_count >= 0"))
        .drop("record")
    )


def _parse_utc_timestamp(text: Column) -> Column:
    return when(text.rlike(_UTC_TIMESTAMP_PATTERN), text.try_cast("timestamp"))
