"""Test the idle timeout sweep against a record-by-record reference implementation."""

import math
import random

import pytest

from tests.by_hand import MICROS_PER_SECOND, View, sort_by_arrival
from tests.compare import assert_same_rows, collect_rows, read_table_rows
from tests.made_up import START_EPOCH_S, write_tables
from tests.watch import watching
from viewtally.plans.lateness import idleness


def replay(views, partitions, timeout_s):
    max_event_ts = dict.fromkeys(partitions, -math.inf)
    last_arrival = dict.fromkeys(partitions, views[0].arrived_at)
    watermark, previous_partition, late_count, stalled_count = -math.inf, None, 0, 0
    for view in views:
        idle_cutoff = view.arrived_at - (timeout_s or math.inf) * MICROS_PER_SECOND
        watermark = max(
            watermark,
            min(
                max_event_ts[p]
                for p in partitions
                if p == previous_partition or last_arrival[p] > idle_cutoff
            ),
        )
        late_count += view.is_valid and watermark >= view.event_ts // 60 * 60 + 95
        stalled_count += (
            view.is_valid and view.arrived_at > (watermark + 120) * MICROS_PER_SECOND
        )
        previous_partition = view.partition_id
        max_event_ts[previous_partition], last_arrival[previous_partition] = (
            max(max_event_ts[previous_partition], view.event_ts),
            view.arrived_at,
        )
    return sum(view.is_valid for view in views), late_count, stalled_count


def compute_expected_sweep(views):
    views, partitions = sort_by_arrival(views), {view.partition_id for view in views}
    return [
        (scope, timeout_s, *replay(scoped_views, partitions, timeout_s))
        for scope, scoped_views in {
            "all": views,
            "valid": [view for view in views if view.is_valid],
        }.items()
        for timeout_s in (10, 30, 120, 600, None)
    ]


def test_sweep_matches_reference_across_many_blocks(spark, monkeypatch, data_dir):
    views = list(map(View._make, read_table_rows(data_dir, "page_views")))
    monkeypatch.setattr(idleness, "BLOCK_RECORDS", len(views) // 50)
    assert_same_rows(
        collect_rows(idleness.idle_timeout_sweep(spark, data_dir)),
        compute_expected_sweep(views),
    )


def test_each_record_is_shuffled_once(spark, sample_dir):
    with watching(spark) as metrics:
        idleness.idle_timeout_sweep(spark, sample_dir).collect()
    assert (
        1
        <= metrics.shuffled_rows() / len(read_table_rows(sample_dir, "page_views"))
        < 1.1
    )


@pytest.mark.parametrize("last_postcode", ["QA1", None])
def test_sweep_handles_idle_partitions_ties_and_duplicates_across_blocks(
    spark, tmp_path, monkeypatch, small_blocks, last_postcode
):
    # Synthetic traffic: leading invalid records, a burst with one arrival time, and partitions that go idle or start late.
    phases = [
        (60, [0, 1], [0, 1], [None, " "]),
        (150, [0, 1, 1, 1, 2], [0, 0, 1, 10, 30, 120], ["QA1", "QA1", None]),
        (150, [1, 1, 1, 2], [0], ["QA1"]),
        (150, [1, 2], [0, 5, 10, 600], ["QA1", "QA1", ""]),
        (30, [3], [1, 10], [last_postcode]),
        (60, [0, 1], [1, 30], ["QA1"]),
    ]
    choice = random.Random(7).choice
    now = START_EPOCH_S
    views = []
    for count, partitions, gaps_s, postcodes in phases:
        for _ in range(count):
            now += choice(gaps_s)
            event_ts = now - choice([-40, 0, 0, 35, 95, 130, 700])
            views.append(
                View(
                    choice(partitions),
                    len(views),
                    now * MICROS_PER_SECOND,
                    1,
                    choice(postcodes),
                    None,
                    event_ts,
                )
            )
    views += views[::7]
    monkeypatch.setattr(idleness, "BLOCK_RECORDS", 5)
    actual = idleness.idle_timeout_sweep(
        spark, write_tables(tmp_path, page_views=views)
    )
    assert_same_rows(collect_rows(actual), compute_expected_sweep(views))


def test_null_partition_ids_are_treated_as_one_partition(
    spark, tmp_path, small_blocks, any_join
):
    views = [
        View(
            0 if n % 20 else None,
            n,
            (START_EPOCH_S + 9 * n) * MICROS_PER_SECOND,
            1,
            "QA1",
            None,
            START_EPOCH_S + 9 * n - n % 4 * 50,
        )
        for n in range(100)
    ]
    actual = idleness.idle_timeout_sweep(
        spark, write_tables(tmp_path, page_views=views)
    )
    assert_same_rows(collect_rows(actual), compute_expected_sweep(views))
