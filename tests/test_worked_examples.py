"""Boundary tests for reports, using small inputs and hand-computed expected rows."""

from datetime import date

import pytest

from tests.by_hand import MICROS_PER_SECOND, View
from tests.compare import assert_same_rows, collect_rows
from tests.made_up import START_EPOCH_S, write_tables
from viewtally.catalog import JOBS


def at(offset_s: float) -> int:
    """Return the time ``offset_s`` seconds after ``START_EPOCH_S`` (23:30), in epoch microseconds."""
    return START_EPOCH_S * MICROS_PER_SECOND + round(offset_s * MICROS_PER_SECOND)


HOUR_START = at(-1800)


def make_views(*rows: tuple) -> list[View]:
    """Build views from tuples of arrival second, event second and, optionally, partition and postcode."""
    rows_with_defaults = [(*row, *(0, "QA1")[len(row) - 2 :]) for row in rows]
    return [
        View(
            partition,
            offset,
            at(arrival_s),
            1,
            postcode,
            "shop.example/home",
            START_EPOCH_S + event_s,
        )
        for offset, (arrival_s, event_s, partition, postcode) in enumerate(
            rows_with_defaults
        )
    ]


def make_metric_samples(
    metric: str, readings: dict[float, float | None], node: str = "worker-1"
) -> list[tuple]:
    return [
        ("shop", node, metric, at(offset_s), reading)
        for offset_s, reading in readings.items()
    ]


def count_log(*lines: tuple[str, int, float]) -> list[tuple]:
    """Build count log rows for the 23:30 window from (postcode, count, commit second) tuples."""
    window_bounds = (
        '"window_start":"2025-03-29T23:30:00Z","window_end":"2025-03-29T23:31:00Z"'
    )
    return [
        (
            "shop",
            "file",
            line_number,
            at(commit_s),
            f'{{"postcode":"{postcode}",{window_bounds},"count":{count}}}',
        )
        for line_number, (postcode, count, commit_s) in enumerate(lines)
    ]


# The first window fires on the third view, is updated by the fifth, and closes before the seventh arrives.
SINGLE_WINDOW_VIEWS = make_views(
    (10, 10), (64, 64), (65, 65), (94, 94), (94, 20), (95, 95), (96, 30), (245, 245)
)


@pytest.fixture
def check(spark, tmp_path):
    def assert_job_output(job_name, expected, settings=(), **tables):
        assert_same_rows(
            collect_rows(
                JOBS[job_name](spark, write_tables(tmp_path, **tables), *settings)
            ),
            expected,
        )

    return assert_job_output


def test_throughput_counts_results_by_emission_minute(check):
    minute_counts = [(0, 1, 0), (60, 6, 2), (120, 0, 0), (180, 0, 0), (240, 1, 1)]
    expected = [
        (at(minute), input_count, output_count, input_count / 60, output_count / 60)
        for minute, input_count, output_count in minute_counts
    ]
    check("throughput_per_minute", expected, page_views=SINGLE_WINDOW_VIEWS)


def test_dead_letter_ratio_breaches_at_one_in_a_thousand_over_rolling_hour(check):
    rows = make_views(*[(0, 0)] * 999, (0, 0, 0, " "), (60, 60), (3720, 3720))
    expected = [
        (at(0), 1000, 1, 0.001, True),
        *((at(60 * n), 1001, 1, 1 / 1001, False) for n in range(1, 60)),
    ]
    expected += [
        (at(3600), 1, 0, 0.0, False),
        (at(3660), 0, 0, None, False),
        (at(3720), 1, 0, 0.0, False),
    ]
    check("dead_letter_ratio", expected, page_views=rows)


def test_outage_is_split_at_midnight(check):
    expected = [
        (date(2025, 3, 29), 5, 2, 0.4, 600.0, False, 2),
        (date(2025, 3, 30), 2, 1, 0.5, 500.0, False, 1),
    ]
    check(
        "ingestion_availability",
        expected,
        page_views=make_views((1500, 0), (1679.9, 0, 0, ""), (1860, 0)),
    )


def test_freshness_is_breached_just_after_two_minutes(check):
    lines = count_log(("A", 1, 180), ("A", 2, 999), ("B", 1, 180.001), ("C", 1, 59))
    check(
        "result_freshness",
        [("shop", HOUR_START, 3, 1, 120_000, 120_001, 120_001)],
        count_log=lines,
    )


def test_lag_alert_requires_ten_consecutive_seconds_above_threshold(check):
    readings = {
        0: 10,
        5: 11,
        10: 30,
        15: 12,
        25: 11,
        35.1: 99,
        40: 99,
        45: 99,
        50: None,
        55: 99,
    }
    expected = [("shop", "worker-1", at(5), at(15), at(25), 30.0)]
    check(
        "consumer_lag_alerts",
        expected,
        metric_samples=make_metric_samples("records_lag_max", readings),
    )


def test_dead_letter_growth_handles_counter_reset_in_five_minute_window(check):
    samples = make_metric_samples(
        "dlq_routed_count", {0: 100, 5: 107, 60: 3, 240: 4, 300: 4}
    )
    check(
        "dead_letter_growth_alerts", [("shop", at(240), 11.0)], metric_samples=samples
    )


def test_lateness_at_window_fire_and_close_boundaries(check):
    classifications = [
        (10, 120),
        (64, 120),
        (65, 120),
        (94, 60, "grace"),
        (94, 120),
        (95, 60, "late"),
        (95, 300),
    ]
    expected = [(0, 0, None, at(60), "on_time")]
    expected += [
        (0, n, START_EPOCH_S + row[0], at(row[1]), (*row, "on_time")[2])
        for n, row in enumerate(classifications, 1)
    ]
    check("view_lateness", expected, page_views=SINGLE_WINDOW_VIEWS)


def test_watermark_jump_requires_event_more_than_35_seconds_ahead(check):
    rows = make_views(
        (0, 35), (59, 95), (59, 59), (60, 95), (61, 60), (62, 0), (96, 96), (97, 0)
    )
    check(
        "watermark_jumps",
        [(0, 1, 1, "QA1", START_EPOCH_S + 95, 36, 2)],
        page_views=rows,
    )


def test_out_of_order_events_are_measured_per_partition(check):
    rows = make_views((99, 99), (99, 94), (99, 93), (99, 64), (99, 63), (99, 0, 1))
    check(
        "out_of_order_profile",
        [(0, 5, 4, 3, 1, 36, 36), (1, 1, 0, 0, 0, 0, 0)],
        page_views=rows,
    )


def test_source_watermark_waits_for_every_partition(check):
    expected = [
        (at(0), 1, None, None, START_EPOCH_S + 45),
        (at(60), 0, START_EPOCH_S + 45, 0, START_EPOCH_S + 55),
        (at(120), 0, START_EPOCH_S + 55, 1, START_EPOCH_S + 115),
    ]
    check(
        "partition_watermarks",
        expected,
        page_views=make_views((50, 50), (60, 60, 1), (120, 120, 0, "")),
    )


def test_far_future_timestamp_affects_only_unfiltered_global_watermark(check):
    rows = make_views((0, 0, 1), (1, 9999), (2, 2, 1), (95, 95), (96, 3, 1))
    check("poisoned_watermark_loss", [(HOUR_START, 4, 1, 3, 0)], page_views=rows)


def test_partition_is_idle_after_more_than_two_minutes(check):
    rows = make_views(
        (0, 0), (120, 0), (120, 0, 1), (130, 0, 1), (240.5, 0, 1), (240.5, 0)
    )
    check("idle_partitions", [(0, at(120), at(240.5), 1)], page_views=rows)


def test_lateness_sweep_varies_watermark_delay_and_grace_period(check):
    expected = [
        (1, 4, 30, 6, 0, 2, 1),
        (1, 4, 32, 6, 2, 0, 0),
        (1, 35, 30, 7, 1, 0, 0),
        (1, 35, 32, 7, 1, 0, 0),
    ]
    check(
        "lateness_setting_sweep",
        expected,
        ([1], [4, 35], [30, 32]),
        page_views=SINGLE_WINDOW_VIEWS,
    )


def test_idle_timeout_reduces_stalls_but_increases_late_views(check):
    rows = make_views((0, 0, 1), (0, 0), (100, 100), (200, 200), (201, 1, 1))
    outcomes = [(200, 5, 1, 2), (202, 5, 0, 4), (None, 5, 0, 4)]
    expected = [(scope, *outcome) for scope in ("all", "valid") for outcome in outcomes]
    check("idle_timeout_sweep", expected, ([200, 202],), page_views=rows)


def test_view_latency_is_measured_until_window_fires(check):
    latencies_s = [55, 181, 180, 151, 74, 150]
    expected = [(HOUR_START, 8, 6, 4, 1000 * sum(latencies_s) / 6, 181_000)]
    check("view_to_result_latency", expected, page_views=SINGLE_WINDOW_VIEWS)


TOPIC_RECORDS = [
    (0, 10, at(0), "k", b"a"),
    (0, 11, at(5), "k", b"bb"),
    (0, 15, at(9), "k", None),
    (1, 7, at(9), "k", b"ccc"),
]
COMMITS = [
    ("g", 0, at(-1), 10),
    ("g", 0, at(5), 11),
    ("g", 0, at(9), 12),
    ("g", 0, at(10), 11),
    ("g", 1, at(9), 99),
]


def test_commit_lag_includes_records_arriving_at_commit_time(check):
    lags = [
        (None, 0, None),
        (12, 1, at(5)),
        (16, 4, at(9)),
        (16, 5, at(5)),
        (8, 0, None),
    ]
    expected = [(*commit, *lag) for commit, lag in zip(COMMITS, lags, strict=True)]
    check(
        "commit_lag",
        expected,
        topic_records=TOPIC_RECORDS,
        offset_commits=COMMITS + COMMITS[:1],
    )


def test_backlog_reflects_offset_rewind(check):
    expected = [
        ("g", 0, 11, 2, 2, at(5), at(5 + 7 * 86_400)),
        ("g", 1, 99, 0, 0, None, None),
    ]
    check(
        "unread_backlog", expected, topic_records=TOPIC_RECORDS, offset_commits=COMMITS
    )


def test_ingest_rates_count_bytes_and_not_characters(check):
    expected = [
        ("topic_records", at(0), 4 / 60, 0.1, 2, 0.75),
        ("json_messages", at(60), 1 / 60, 0.05, 1, 1.0),
    ]
    check(
        "broker_ingest_rates",
        expected,
        topic_records=TOPIC_RECORDS,
        json_messages=[(0, 0, at(60), None, "€")],
    )


def test_funnel_requires_steps_in_order(check):
    journeys = [
        "item/1 basket home pay thanks",
        "basket item/1 pay",
        "item/2?x basket#y thanks",
        "home",
    ]
    steps = [
        (user_id, path)
        for user_id, journey in enumerate(journeys)
        for path in journey.split()
    ]
    rows = [
        View(0, n, at(n), user_id, "QA1", f"shop.example/{path}", START_EPOCH_S + n)
        for n, (user_id, path) in enumerate(steps)
    ]
    check(
        "payment_funnel", [("QA1", date(2025, 3, 29), 4, 3, 2, 1, 1)], page_views=rows
    )


def test_stricter_rules_reject_future_timestamps_and_bad_postcodes(check):
    rows = make_views(
        (0, 60), (0, 61), (0, 3600, 0, "QB2"), (0, 3601), (0, 0, 0, "qa1")
    )
    transitions = [
        ("valid", "valid", 1, 1),
        ("valid", "future", 2, 2),
        ("future", "future", 1, 1),
    ]
    expected = [
        (date(2025, 3, 29), *transition)
        for transition in [*transitions, ("valid", "bad_postcode", 1, 1)]
    ]
    check("validation_rule_impact", expected, page_views=rows)


def test_count_log_integrity_detects_each_violation(check):
    # Synthetic violations: a duplicate result, a decreasing count, a premature result and a malformed line.
    lines = count_log(
        ("A", 1, 60),
        ("A", 1, 70),
        ("B", 5, 60),
        ("B", 4, 70),
        ("C", 1, 59.9),
        ('"', 1, 60),
    )
    check(
        "count_log_integrity", [("shop", 6, 1, 1, 3, 1, 1)], count_log=lines + lines[:1]
    )


def test_checkpoint_duration_trend_reports_slowdown(check):
    durations = make_metric_samples(
        "checkpoint_duration_ms",
        {0: 1000, 899: 3000, 900: 6000, 905: float("nan")},
        "manager",
    )
    expected = [
        ("shop", at(0), 2, 2000.0, 3000.0, 0.05, None),
        ("shop", at(900), 1, 6000.0, 6000.0, 0.1, 3.0),
    ]
    check("checkpoint_duration_trend", expected, metric_samples=durations)
