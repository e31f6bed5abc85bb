"""Test graph jobs against Python references, and approximate aggregations against exact results."""

import math
from collections import Counter, defaultdict
from itertools import combinations

from tests.by_hand import View, find_connected_components
from tests.compare import assert_same_rows, collect_rows, run_sql, read_table_rows
from viewtally.catalog import JOBS
from viewtally.operators.views import valid_views
from viewtally.plans.audience.estimates import (
    find_heavy_hitters,
    estimate_cumulative_reach,
    write_audience_sketches,
)


def assert_estimates_within_tolerance(pairs):
    pairs = list(pairs)
    assert all(
        abs(estimate - exact) <= max(0.15 * exact, 5) for estimate, exact in pairs
    )
    assert sum(
        abs(estimate - exact) <= max(0.05 * exact, 2) for estimate, exact in pairs
    ) >= 0.99 * len(pairs)


def test_page_importance(spark, data_dir):
    transitions = collect_rows(
        run_sql(data_dir, "page_transitions").select(
            ["from_page", "to_page", "move_share"]
        )
    )
    pages = {page for transition in transitions for page in transition[:2]}
    dangling_pages = pages - {transition[0] for transition in transitions}
    scores = dict.fromkeys(pages, 1 / len(pages))
    for _ in range(20):
        contributions = dict.fromkeys(
            pages, sum(scores[page] for page in dangling_pages) / len(pages)
        )
        for source, target, probability in transitions:
            contributions[target] += scores[source] * probability
        scores = {
            page: 0.15 / len(pages) + 0.85 * contributions[page] for page in pages
        }
    assert_same_rows(
        collect_rows(JOBS["page_importance"](spark, data_dir)), scores.items()
    )


def test_linked_postcode_groups(spark, data_dir):
    audiences = defaultdict(set)
    for view in map(View._make, read_table_rows(data_dir, "page_views")):
        if view.is_valid:
            audiences[view.postcode].add(view.user_id)
    edges = [
        (left, right)
        for left, right in combinations(audiences, 2)
        if 50 * len(audiences[left] & audiences[right])
        >= max(100, min(len(audiences[left]), len(audiences[right])))
    ]
    roots = find_connected_components(audiences, edges)
    component_sizes = Counter(roots.values())
    expected = [
        (postcode, len(audiences[postcode]), root, component_sizes[root])
        for postcode, root in roots.items()
    ]
    assert_same_rows(
        collect_rows(JOBS["linked_postcode_groups"](spark, data_dir)), expected
    )


def test_hourly_users(spark, data_dir):
    exact_rows = sorted(collect_rows(run_sql(data_dir, "exact_hourly_users")))
    estimates = sorted(
        collect_rows(JOBS["approx_hourly_users_stream"](spark, data_dir))
    )
    assert [row[:3] for row in estimates] == [row[:3] for row in exact_rows]
    assert_estimates_within_tolerance(
        (estimate[3], row[3])
        for estimate, row in zip(estimates, exact_rows, strict=True)
    )


def test_user_reach(spark, data_dir):
    exact_rows = sorted(collect_rows(run_sql(data_dir, "exact_user_reach")))
    estimates = sorted(collect_rows(JOBS["approx_user_reach"](spark, data_dir)))
    assert [row[:2] for row in estimates] == [row[:2] for row in exact_rows]
    for column in (2, 3):
        assert_estimates_within_tolerance(
            (estimate[column], row[column])
            for estimate, row in zip(estimates, exact_rows, strict=True)
        )


def test_large_audience_sketches_are_accurate_and_bounded_in_size(spark, tmp_path):
    views_df = spark.range(400_000).selectExpr(
        "id % 300000 AS user_id",
        "'QA1' AS postcode",
        "'home' AS webpage",
        "1700000000 + id div 200000 * 86400 AS event_ts",
        "timestamp_seconds(1800000000) AS arrived_at",
    )
    for load_id in ("first", "overlapping"):
        write_audience_sketches(valid_views(views_df), str(tmp_path), load_id)
    first_day, second_day = (
        estimate_cumulative_reach(spark, str(tmp_path)).orderBy("event_day").collect()
    )
    estimates = (
        first_day.users_to_date,
        second_day.day_users,
        second_day.users_to_date,
    )
    assert_estimates_within_tolerance(
        zip(estimates, (200_000, 200_000, 300_000), strict=True)
    )
    assert spark.read.parquet(str(tmp_path)).filter("length(users) > 17000").isEmpty()


def test_delay_quantiles(spark, data_dir):
    delays_by_hour = dict(collect_rows(run_sql(data_dir, "sorted_hourly_delays")))
    for hour, count, *quantiles, max_delay in collect_rows(
        JOBS["approx_delay_quantiles"](spark, data_dir)
    ):
        delays = delays_by_hour.pop(hour)
        assert (count, max_delay) == (len(delays), delays[-1])
        for estimate, probability in zip(quantiles, (0.5, 0.95, 0.99), strict=True):
            low, high = (
                delays[math.ceil((probability + error) * count) - 1]
                for error in (-0.005, 0.005)
            )
            assert low <= estimate <= high
    assert not delays_by_hour


def test_finds_heavy_hitters_in_long_tailed_data(spark):
    item_expr = "CASE WHEN id % 1000 = 0 THEN 'even' WHEN id < 202 THEN 'early' ELSE string(id) END AS item"
    items_df = spark.range(200_000).selectExpr(item_expr)
    assert_same_rows(
        collect_rows(find_heavy_hitters(items_df, "item", 0.001)),
        [("even", 200), ("early", 201)],
    )
