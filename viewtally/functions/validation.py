"""Validation rules that an event must pass to be counted."""

from pyspark.sql import Column
from pyspark.sql.functions import col, unix_seconds, when

from viewtally.config import ValidationRules

# Code points treated as whitespace. Excludes no-break and zero-width spaces.
WHITE_SPACE = r"\x09-\x0D\x1C-\x20\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}"
# A postcode district: one or two letters, a digit, and at most one more letter or digit.
DISTRICT_PATTERN = "[A-Z]{1,2}[0-9][A-Z0-9]?"

VALID = "valid"
BLANK_POSTCODE = "blank_postcode"
BAD_POSTCODE = "bad_postcode"
TOO_OLD = "too_old"
FUTURE = "future"


def is_blank(text: Column) -> Column:
    """Check for null, empty or whitespace-only text. A leading visible ASCII character skips the expensive regex."""
    return text.isNull() | ~(text.between("!", "~") | text.rlike(f"[^{WHITE_SPACE}]"))


def matches_whole(text: Column, pattern: str) -> Column:
    """Check for a full match of ``pattern``. Unlike ``^`` and ``$``, these anchors reject a trailing line break."""
    return text.rlike(rf"\A(?:{pattern})\z")


def verdict(
    now: Column | str = "arrived_at", rules: ValidationRules = ValidationRules()
) -> Column:
    """Return the first validation rule that ``postcode`` or ``event_ts`` fails, or ``'valid'``.

    ``now`` is a timestamp stored with the row, not the wall clock, so the result is deterministic across
    task retries and batch replays. ``event_ts`` is only used in comparisons, so it cannot cause an overflow.
    """
    postcode = col("postcode")
    event_ts = col("event_ts")
    failure_reason = when(is_blank(postcode), BLANK_POSTCODE)
    if rules.postcode_pattern:
        failure_reason = failure_reason.when(
            ~matches_whole(postcode, rules.postcode_pattern), BAD_POSTCODE
        )
    return (
        failure_reason.when(event_ts < rules.earliest_ts, TOO_OLD)
        .when(event_ts > unix_seconds(now) + rules.max_ahead_s, FUTURE)
        .otherwise(VALID)
    )


def is_valid(
    now: Column | str = "arrived_at", rules: ValidationRules = ValidationRules()
) -> Column:
    """Return the equivalent of ``verdict(now, rules) = 'valid'`` as a conjunction that allows predicate pushdown."""
    postcode = col("postcode")
    in_range = col("event_ts").between(
        rules.earliest_ts, unix_seconds(now) + rules.max_ahead_s
    )
    predicate = in_range & ~is_blank(postcode)
    return (
        predicate & matches_whole(postcode, rules.postcode_pattern)
        if rules.postcode_pattern
        else predicate
    )
