"""Table streams produce the same result across multiple micro-batches, a failure and restarts."""

import re
from collections import Counter
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from tests import by_hand
from tests.by_hand import MICROS_PER_SECOND, View, sort_by_arrival
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    read_table_rows,
)
from tests.failures import inject_failure_before_commit
from tests.made_up import (
    START_EPOCH_S,
    WRITER_SCHEMAS,
    MicroBatchSource,
    split_into_thirds,
    make_views_at,
    write_rows,
)
from tests.watch import watching
from viewtally.catalog import JOBS
from viewtally.sources.registry import read_stored_schemas
from viewtally.sources.streams import stream_table
from viewtally.streaming.tables.counts import (
    DeduplicatedCounts,
    HourlyUsers,
    SlidingCounts,
    TwoTopicCounts,
    two_topic_counts_stream,
)
from viewtally.streaming.tables.faults import RejectedViews
from viewtally.streaming.tables.leaders import FloodAlerts, TopPostcodes
from viewtally.streaming.tables.service import LatestCounts, MetricRollup
from viewtally.streaming.tables.users import UserCounters, UserSessions


@pytest.mark.parametrize(
    ("job_type", "table", "statement"),
    [
        (SlidingCounts, "page_views", "sliding_counts_stream"),
        (DeduplicatedCounts, "page_views", "deduplicated_counts_stream"),
        (RejectedViews, "page_views", "rejected_view_counter"),
        (TopPostcodes, "page_views", "top_postcodes_stream"),
        (FloodAlerts, "page_views", "flood_alerts_stream"),
        (UserSessions, "page_views", "user_sessions_stream"),
        (UserCounters, "page_views", "user_counters_stream"),
        (LatestCounts, "count_log", "latest_counts_upsert"),
        (MetricRollup, "metric_samples", "metric_rollup_stream"),
    ],
)
def test_result_matches_sql_across_batches_and_restarts(
    spark, tmp_path, awkward_dir, awkward_tables, job_type, table, statement
):
    rows = (
        sort_by_arrival(awkward_tables[table])
        if job_type is UserCounters
        else awkward_tables[table]
    )
    first, second, third = split_into_thirds(rows)
    source = MicroBatchSource(spark, tmp_path, table)
    work_dir = str(tmp_path / "job")

    job_type(spark, work_dir).drain(source.add(first))
    inject_failure_before_commit(job_type(spark, work_dir), source.add(second))
    job = job_type(spark, work_dir).drain(source.add([], third))
    assert_matches_sql(job.result(), awkward_dir, statement)


@pytest.mark.parametrize(
    "job_type",
    [DeduplicatedCounts, HourlyUsers, UserSessions, partial(FloodAlerts, min_views=1)],
)
def test_very_late_view_touches_only_its_day_partition(spark, tmp_path, job_type):
    stale_s = -1_000 * 86_400
    job = job_type(spark, str(tmp_path / "job"))
    source = MicroBatchSource(spark, tmp_path)
    job.batches_per_compaction = 2
    job.drain(source.add(make_views_at(stale_s, *range(-5 * 86_400, 1, 86_400))))
    with watching(spark) as tracker:
        job.drain(source.add(make_views_at(stale_s + 1, 1)))

    affected_partitions = {"day=2022-07-03", "day=2025-03-29"}
    assert (
        set(re.findall(r"day=[\d-]+", " ".join(tracker.scans_of(job.table.folder))))
        == affected_partitions
    )
    assert {
        path.name for path in Path(job.table.folder).glob("*-complete/day=*")
    } == affected_partitions
    count_col = "user_views" if "user_views" in job.result().columns else "view_count"
    assert (
        sorted(collect_rows(job.result().select(count_col))) == [(1,)] * 5 + [(2,)] * 2
    )


def test_batch_writes_only_changed_counters_and_drops_expired_partitions(
    spark, tmp_path
):
    def make_user_views(day, *user_ids):
        return [
            View(
                0,
                user_id,
                (START_EPOCH_S + day * 86_400) * MICROS_PER_SECOND,
                user_id,
                "QA1",
                None,
                START_EPOCH_S,
            )
            for user_id in user_ids
        ]

    job = UserCounters(spark, str(tmp_path / "job"))
    source = MicroBatchSource(spark, tmp_path)
    job.drain(source.add(make_user_views(0, *range(50)), make_user_views(0, 7)))
    assert spark.read.parquet(f"{job.table.folder}/version={1:012d}").select(
        "view_count"
    ).collect() == [(2,)]
    assert [
        row.user_id
        for row in job.drain(source.add(make_user_views(2, 8))).table.read().collect()
    ] == [8]
    assert {path.name for path in Path(job.table.folder).glob("*/day=*")} == {
        "day=2025-03-31"
    }


def test_long_running_job_compacts_table(spark, tmp_path, awkward_dir, awkward_tables):
    job = RejectedViews(spark, str(tmp_path / "job"))
    job.batches_per_compaction = 2
    result = job.drain(
        MicroBatchSource(spark, tmp_path).add(
            *split_into_thirds(awkward_tables["page_views"])
        )
    ).result()
    assert_matches_sql(result, awkward_dir, "rejected_view_counter")
    versions_per_day = Counter(
        partition_dir.name
        for partition_dir in {Path(path).parent for path in result.inputFiles()}
    )
    assert max(versions_per_day.values()) == 2


def test_rerun_with_same_work_dir_reads_only_new_files(
    spark, tmp_path, awkward_dir, awkward_tables
):
    views = awkward_tables["page_views"]
    for name, rows in {"monday": views[:400], "tuesday": views[400:]}.items():
        write_rows(
            tmp_path / "page_views.parquet" / f"{name}.parquet", "page_views", rows
        )
        result = JOBS["sliding_counts_stream"](
            spark, str(tmp_path), work_dir=str(tmp_path / "job")
        )
    assert_matches_sql(result, awkward_dir, "sliding_counts_stream")


def test_state_store_uses_fewer_partitions_than_large_table_shuffles(
    spark, tmp_path, monkeypatch, wide_shuffles
):
    monkeypatch.setattr("viewtally.streaming.job.USUAL_PARTITIONS", 2)
    monkeypatch.setattr("viewtally.streaming.job.PARTITIONS_PER_CORE", 2)
    job = SlidingCounts(spark, str(tmp_path / "job")).drain(
        MicroBatchSource(spark, tmp_path).add(make_views_at(1, 2))
    )
    assert collect_rows(job.result().select("view_count")) == [(2,)] * 5
    state_partitions = list(Path(job.checkpoint).glob("query/state/0/[0-9]*"))
    assert len(state_partitions) == 2 * spark.sparkContext.defaultParallelism


def test_late_view_merges_two_sessions(spark, tmp_path):
    first_view, last_view, separate_view, late_view = make_views_at(
        0, 3_000, 4_800, 1_500
    )
    source = MicroBatchSource(spark, tmp_path)
    job = UserSessions(spark, str(tmp_path / "job"))
    assert (
        job.drain(source.add([first_view, last_view, separate_view])).result().count()
        == 3
    )
    expected = [
        (
            1,
            START_EPOCH_S * MICROS_PER_SECOND,
            (START_EPOCH_S + 3_000) * MICROS_PER_SECOND,
            3,
            "QA1",
            first_view.webpage,
            last_view.webpage,
        ),
        (
            1,
            (START_EPOCH_S + 4_800) * MICROS_PER_SECOND,
            (START_EPOCH_S + 4_800) * MICROS_PER_SECOND,
            1,
            "QA1",
            separate_view.webpage,
            separate_view.webpage,
        ),
    ]
    assert_same_rows(
        collect_rows(job.drain(source.add([late_view])).result()), expected
    )


def test_rows_per_task_stay_constant_as_batch_grows(spark, tmp_path):
    max_partition_sizes = []

    class InstrumentedSessions(UserSessions):
        def summarise(self, batch_df):
            max_partition_sizes.append(
                max(
                    row_count
                    for _, row_count in batch_df.groupBy(spark_partition_id())
                    .count()
                    .collect()
                )
            )
            return super().summarise(batch_df)

    for num_files in (20, 40):
        data_dir = tmp_path / str(num_files)
        for view in make_views_at(*range(num_files)):
            write_rows(
                data_dir / "page_views.parquet" / f"{view.record_offset}.parquet",
                "page_views",
                [view],
            )
        job = InstrumentedSessions(spark, str(data_dir / "job")).drain(
            stream_table(spark, str(data_dir), "page_views")
        )
        assert collect_rows(job.result().select("view_count")) == [(num_files,)]
    small_batch_max, large_batch_max = max_partition_sizes
    assert large_batch_max == small_batch_max


def test_session_merge_shuffles_only_sessions_near_midnight(spark, tmp_path):
    midnight = (START_EPOCH_S // 86_400 + 1) * 86_400
    offsets_by_user = {
        1: (-1_799, 0),
        2: (-1_800, 0),
        3: (-1, 1_798),
        4: (-1, 1_799),
        5: range(1_800, 80_000, 2_000),
    }
    visits = [
        (user_id, midnight + offset_s)
        for user_id, offsets in offsets_by_user.items()
        for offset_s in offsets
    ]
    views = [
        View(0, n, event_ts * MICROS_PER_SECOND, user_id, "QA1", None, event_ts)
        for n, (user_id, event_ts) in enumerate(visits)
    ]
    job = UserSessions(spark, str(tmp_path / "job")).drain(
        MicroBatchSource(spark, tmp_path).add(views)
    )
    with watching(spark) as tracker:
        sessions = collect_rows(job.result().select("user_id", "view_count"))
    assert Counter(sessions) == {(1, 2): 1, (2, 1): 2, (3, 2): 1, (4, 1): 2, (5, 1): 40}
    assert tracker.shuffled_rows() == 8


def test_updated_sessions_merge_across_midnight_without_pre_shuffle_sort(
    spark, tmp_path
):
    midnight = (START_EPOCH_S // 86_400 + 1) * 86_400 - START_EPOCH_S
    views = make_views_at(
        *(midnight + offset_s for offset_s in (-2_000, 100, -500, -3_000))
    )
    job = UserSessions(spark, str(tmp_path / "job")).drain(
        MicroBatchSource(spark, tmp_path).add(views[:2], views[2:3], views[3:])
    )
    with watching(spark) as tracker:
        sessions = collect_rows(
            job.result().select("session_start", "session_end", "view_count")
        )
    assert sessions == [
        (
            views[3].event_ts * MICROS_PER_SECOND,
            views[1].event_ts * MICROS_PER_SECOND,
            4,
        )
    ]
    assert "WindowGroupLimit" not in " ".join(tracker.plans())


def test_outranked_postcode_is_removed_from_leaderboard(spark, tmp_path):
    first_batch = make_views_at(1, 2, postcode="A1") + make_views_at(3, postcode="B1")
    stream = MicroBatchSource(spark, tmp_path).add(
        first_batch, make_views_at(4, 5, postcode="B1")
    )
    top_postcodes = (
        TopPostcodes(spark, str(tmp_path / "job"), places=1).drain(stream).result()
    )
    assert collect_rows(top_postcodes.drop("hour_start")) == [(1, "B1", 3, 0.6)]


def test_flood_alert_updates_when_window_total_changes(spark, tmp_path):
    *flood_views, other_user_view = make_views_at(*range(31))
    stream = MicroBatchSource(spark, tmp_path).add(
        flood_views, [other_user_view._replace(user_id=2)]
    )
    alerts = FloodAlerts(spark, str(tmp_path / "job")).drain(stream).result()
    assert collect_rows(alerts) == [
        ("QA1", START_EPOCH_S * MICROS_PER_SECOND, 1, 30, 31, 30 / 31)
    ]


def test_counters_expire_after_exactly_a_day(spark, tmp_path):
    start = START_EPOCH_S * MICROS_PER_SECOND
    day = 86_400 * MICROS_PER_SECOND
    arrivals = [
        (1, start),
        (2, start),
        (3, start + 1),
        (4, start + 1),
        (1, start + day),
        (3, start + day),
    ]
    views = [
        View(0, n, arrived_at, user_id, "QA1", None, START_EPOCH_S)
        for n, (user_id, arrived_at) in enumerate(arrivals)
    ]
    job = UserCounters(spark, str(tmp_path / "job")).drain(
        MicroBatchSource(spark, tmp_path).add(views[:4], views[4:])
    )
    expected = [
        (1, 1, start + day, start + day),
        (3, 2, start + 1, start + day),
        (4, 1, start + 1, start + 1),
    ]
    assert_same_rows(collect_rows(job.result()), expected)


def test_malformed_count_lines_are_quarantined_once(spark, tmp_path):
    truncated_line = ("a", "f", 1, 0, '{"postcode":"QA')  # Synthetic malformed record
    job = LatestCounts(spark, str(tmp_path / "job"))
    job.drain(
        MicroBatchSource(spark, tmp_path, "count_log").add(
            [truncated_line, truncated_line], [truncated_line]
        )
    )
    assert collect_rows(job.quarantine.read()) == [truncated_line]
    assert job.result().isEmpty()


def _expected_two_topic_counts(binary_views, json_views):
    binary_counts, json_counts = (
        Counter(
            (view.postcode, view.event_ts // 60 * 60 * MICROS_PER_SECOND)
            for view in views
            if view.is_valid
        )
        for views in (binary_views, json_views)
    )
    return [
        (*window, binary_counts[window], json_counts[window], total)
        for window, total in (binary_counts + json_counts).items()
    ]


def test_counts_views_from_two_stored_topics(spark, sample_dir):
    binary_views = by_hand.decode_views(
        read_table_rows(sample_dir, "topic_records"),
        read_stored_schemas(spark, sample_dir),
    )
    json_views = by_hand.decode_views(read_table_rows(sample_dir, "json_messages"))
    assert_same_rows(
        collect_rows(two_topic_counts_stream(spark, sample_dir)),
        _expected_two_topic_counts(binary_views, json_views),
    )


def test_both_topics_resume_after_failure(spark, tmp_path, awkward_tables):
    records = awkward_tables["topic_records"]
    messages = awkward_tables["json_messages"]
    events = TwoTopicCounts.decoded(
        MicroBatchSource(spark, tmp_path, "topic_records").add(
            *split_into_thirds(records)
        ),
        MicroBatchSource(spark, tmp_path, "json_messages").add(
            messages[:9], messages[9:]
        ),
        WRITER_SCHEMAS,
    )
    inject_failure_before_commit(TwoTopicCounts(spark, str(tmp_path / "job")), events)
    job = TwoTopicCounts(spark, str(tmp_path / "job")).drain(events)

    views_by_topic = by_hand.decode_views(
        records, WRITER_SCHEMAS
    ), by_hand.decode_views(messages)
    assert_same_rows(
        collect_rows(job.result()), _expected_two_topic_counts(*views_by_topic)
    )
    expected_errors = [
        (
            "undecodable",
            len(records) - len(views_by_topic[0]),
            len(messages) - len(views_by_topic[1]),
        ),
        (
            "invalid",
            *(sum(not view.is_valid for view in views) for views in views_by_topic),
        ),
    ]
    assert_same_rows(collect_rows(job.faults()), expected_errors)
