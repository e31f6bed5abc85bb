"""Emit window results and maintain open-window state as the clock advances."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from viewtally.config import WindowRules
from viewtally.functions.aggregates import totals
from viewtally.operators.frames import explode_range, union_by_name
from viewtally.operators.window_schedule import GRACE, LATE, ON_TIME

FINAL = "final"
OPEN_WINDOWS_SCHEMA = "postcode string, window_start_s bigint, view_count bigint"
END_OF_TIME = (1 << 63) - 1


def update_window_counts(
    open_windows: DataFrame,
    timed_events: DataFrame | None = None,
    **extra_measures: Column,
) -> DataFrame:
    """Merge a step's events, classified by ``with_timing``, into the open windows and sum their ``extra_measures``.

    For each window, ``settled`` is its count before this step's ``revisions``. ``late_views`` counts the events
    that missed the grace period.
    """
    state_df = open_windows.selectExpr(
        "postcode", "window_start_s", "view_count AS settled", "0L AS revisions"
    )
    if timed_events is None:
        return state_df
    timings = {"settled": ON_TIME, "revisions": GRACE, "late_views": LATE}
    measures = {
        name: expr(f"int(timing = '{timing}')") for name, timing in timings.items()
    } | extra_measures
    events = timed_events.select(
        "postcode",
        "window_start_s",
        *(value.alias(name) for name, value in measures.items()),
    )
    return (
        union_by_name(events, state_df)
        .groupBy("postcode", "window_start_s")
        .agg(*totals(*measures))
    )


@dataclass(frozen=True)
class ClockStep:
    """A clock advance from ``before`` to ``after``, applied to aggregated windows.

    Emits one result for each window that fires, and the updated total for each revision. With ``final_only``,
    emits one result for each window that closes instead.
    """

    rules: WindowRules
    final_only: bool
    before: int
    after: int

    def results(self, windows: DataFrame, revision_count: int) -> DataFrame:
        """Return the results with their ``emission`` type. ``revision_count`` is the total across all ``windows``."""
        emission, count_expr, is_due = self._first_result()
        results = self._as_results(windows.filter(is_due), count_expr, emission)
        if not revision_count:
            return results
        first_total = expr("settled + 1")
        last_total = expr("settled + revisions")
        revisions = explode_range(
            windows, "running_total", first_total, last_total, revision_count
        )
        return union_by_name(
            results, self._as_results(revisions, "running_total", GRACE)
        )

    def result_counts(self) -> dict[str, Column]:
        """Return expressions for the number of ``results`` per window, keyed by emission type."""
        emission, _, is_due = self._first_result()
        return {emission: expr(f"int({is_due})")} | (
            {} if self.final_only else {GRACE: col("revisions")}
        )

    def still_open(self, windows: DataFrame) -> DataFrame:
        """Return the window state for the next step, evicting windows whose grace period has ended."""
        return windows.filter(
            f"window_start_s + {self.rules.closes_after_s} > {self.after}"
        ).selectExpr("postcode", "window_start_s", "settled + revisions AS view_count")

    @property
    def first_emission(self) -> str:
        return FINAL if self.final_only else ON_TIME

    def _first_result(self) -> tuple[str, str, str]:
        """Return the emission type of a window's first result, and SQL for its count and whether it is due this step."""
        count_expr = "settled + revisions" if self.final_only else "settled"
        emit_time = f"window_start_s + {self.rules.closes_after_s if self.final_only else self.rules.fires_after_s}"
        return (
            self.first_emission,
            count_expr,
            f"{self.before} < {emit_time} AND {emit_time} <= {self.after} AND {count_expr} > 0",
        )

    def _as_results(
        self, windows: DataFrame, count_expr: str, emission: str
    ) -> DataFrame:
        return windows.selectExpr(
            "postcode",
            "timestamp_seconds(window_start_s) AS window_start",
            f"timestamp_seconds(window_start_s + {self.rules.length_s}) AS window_end",
            f"{count_expr} AS view_count",
            f"'{emission}' AS emission",
        )
