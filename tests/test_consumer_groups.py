"""Tests for consumer group offsets, topic migration and recovery from failed sends."""

from collections import Counter, defaultdict
from functools import partial

import pytest

from tests import by_hand
from tests.by_hand import MICROS_PER_SECOND, View, encode_avro, sort_by_arrival, murmur2
from tests.compare import assert_same_rows, collect_rows, read_table_rows
from tests.failures import inject_failure_before_commit
from tests.made_up import START_EPOCH_S, WRITER_SCHEMAS, MicroBatchSource
from tests.stand_ins import FakeTopic
from tests.watch import watching
from viewtally.catalog import JOBS
from viewtally.config import OutputFolders
from viewtally.plans.ingest.delivery import deliver_views, read_delivery_log
from viewtally.sinks.lines import read_lines
from viewtally.sources import streams
from viewtally.sources.groups import ConsumerGroup
from viewtally.sources.registry import read_stored_schemas
from viewtally.sources.tables import read_table
from viewtally.streaming.counting.live import live_count_job


def expected_start_offsets(records, commits, group):
    offsets = defaultdict(list)
    for partition, offset, *_ in records:
        offsets[partition].append(offset)
    committed = {
        partition: next_offset
        for name, partition, _, next_offset in sorted(commits)
        if name == group
    }
    return {
        partition: (
            committed[partition]
            if min(retained)
            <= committed.get(partition, min(retained) - 1)
            <= max(retained) + 1
            else min(retained)
        )
        for partition, retained in offsets.items()
    }


def partition_for_key(key, num_partitions):
    return (murmur2(key) & 0x7FFFFFFF) % num_partitions


def make_on_time_messages(partition):
    views = (
        View(
            partition,
            n,
            (START_EPOCH_S + 10 * n) * MICROS_PER_SECOND,
            1,
            "QA1",
            "page",
            START_EPOCH_S + 10 * n,
        )
        for n in range(60)
    )
    return [(*view[:3], view.postcode, view.line) for view in views]


def test_skewed_batches_commit_offsets_without_late_events(spark, tmp_path, logins):
    fast = make_on_time_messages(0)
    slow = make_on_time_messages(1)
    batches = [fast[:50] + slow[:10], fast[50:] + slow[10:]]
    group = ConsumerGroup("counter", str(tmp_path))
    folders = OutputFolders.under(str(tmp_path))
    group.commit(spark.sql("SELECT 0L AS partition_id, 5L AS next_offset"))
    new_job = partial(
        live_count_job, spark, folders, str(tmp_path / "checkpoint"), group
    )
    topic = FakeTopic(
        inbox=MicroBatchSource(spark, tmp_path, "json_messages"), batches=batches
    )

    failing_job = new_job()
    inject_failure_before_commit(failing_job, failing_job.join(topic))
    assert sorted(collect_rows(group.positions(spark))) == [
        ("counter", 0, 50),
        ("counter", 1, 10),
    ]
    job = new_job()
    job.drain(job.join(topic))
    assert sorted(collect_rows(job.partition_report())) == [
        (0, 5, 60, 55, 0, 0, 0, 55),
        (1, 0, 60, 60, 0, 0, 0, 60),
    ]
    assert (
        job.counters()["records_out"] == read_lines(spark, folders.counts).count() == 9
    )

    successor_job = live_count_job(spark, folders, str(tmp_path / "successor"), group)
    replayed_topic = FakeTopic(
        inbox=MicroBatchSource(spark, tmp_path / "again", "json_messages"),
        batches=batches,
    )
    successor_job.drain(successor_job.join(replayed_topic))
    assert read_lines(spark, folders.raw).count() == 115


def test_multi_batch_catch_up_is_idempotent(spark, tmp_path, monkeypatch, data_dir):
    records = read_table_rows(data_dir, "topic_records")
    commits = read_table_rows(data_dir, "offset_commits")
    monkeypatch.setattr(streams, "REPLAY_BYTES_PER_CORE", 3 * len(records))
    start_offsets = expected_start_offsets(records, commits, "view-counter")
    unread_records = [
        record for record in records if record[1] >= start_offsets[record[0]]
    ]
    views = by_hand.decode_views(unread_records, read_stored_schemas(spark, data_dir))
    reference = by_hand.count_stream(views, partitions=start_offsets)
    row_sets = (unread_records, views, reference.invalid, reference.late)
    expected = []
    for partition, start_offset in start_offsets.items():
        read, decoded, invalid, late = (
            sum(row[0] == partition for row in rows) for rows in row_sets
        )
        end_offset = max(record[1] for record in records if record[0] == partition) + 1
        outcome_counts = (read - decoded, invalid, late, decoded - invalid - late)
        expected.append(
            (
                partition,
                start_offset,
                end_offset,
                read,
                *outcome_counts,
                len(reference.emissions),
            )
        )
    for _ in range(2):
        assert_same_rows(
            collect_rows(
                JOBS["catch_up_count_job"](spark, data_dir, work_dir=str(tmp_path))
            ),
            expected,
        )
        assert read_lines(spark, str(tmp_path / "counts")).count() == len(
            reference.emissions
        )


def test_topic_migration_does_not_skip_unread_records(spark, tmp_path, data_dir):
    records = read_table_rows(data_dir, "topic_records")
    commits = read_table_rows(data_dir, "offset_commits")
    target_partitions = [[] for _ in range(48)]
    for record in sort_by_arrival(records):
        target_partitions[
            record[0] % 48 if record[3] is None else partition_for_key(record[3], 48)
        ].append(record)
    expected = []
    for group in {commit[0] for commit in commits}:
        start_offsets = expected_start_offsets(records, commits, group)
        for partition, rows in enumerate(target_partitions):
            unread_offsets = [
                offset
                for offset, record in enumerate(rows)
                if record[1] >= start_offsets[record[0]]
            ]
            next_offset = min(unread_offsets, default=len(rows))
            payload_bytes = sum(len(record[4] or b"") for record in rows)
            expected.append(
                (
                    group,
                    partition,
                    len(rows),
                    payload_bytes,
                    next_offset,
                    len(unread_offsets),
                    len(rows) - next_offset - len(unread_offsets),
                )
            )
    migrated_records = [
        (*record, offset, partition)
        for partition, rows in enumerate(target_partitions)
        for offset, record in enumerate(rows)
    ]
    for _ in range(2):
        assert_same_rows(
            collect_rows(
                JOBS["topic_migration_job"](spark, data_dir, work_dir=str(tmp_path))
            ),
            expected,
        )
        assert_same_rows(
            collect_rows(spark.read.parquet(str(tmp_path / "records")).drop("load")),
            migrated_records,
        )


def test_publish_recovery_reports_each_delivery_outcome(
    spark, awkward_dir, awkward_tables
):
    expected = []
    for view in awkward_tables["page_views"]:
        outcome = ("unencodable" if None in view else "refused", 0, None, None)
        if (
            None not in view
            and (payload_bytes := len(encode_avro(11, WRITER_SCHEMAS[11], view.event)))
            <= 1024
        ):
            partition = partition_for_key(view.postcode, 3)
            outcome = (
                "second_run" if partition == 2 else "first_run",
                1,
                partition,
                payload_bytes,
            )
        expected.append((*view[:2], *outcome))
    assert len({row[2] for row in expected}) == 4
    assert_same_rows(
        collect_rows(JOBS["publish_recovery_job"](spark, awkward_dir)), expected
    )


def test_failed_sends_are_logged_counted_and_retried_without_duplicates(
    spark, tmp_path, caplog, logins, awkward_dir
):
    views_df = read_table(spark, awkward_dir, "page_views")
    received = []
    partition_counts = Counter(
        partition_for_key(row[4], 3) if None not in row else None
        for row in collect_rows(views_df)
    )
    reports = [
        deliver_views(
            views_df,
            FakeTopic(offline_partitions=offline, received=received),
            str(tmp_path),
        )
        for offline in ([0], [], [])
    ]
    assert [list(report.values()) for report in reports] == [
        [
            partition_counts[1] + partition_counts[2],
            partition_counts[0],
            partition_counts[None],
        ],
        [partition_counts[0], 0, partition_counts[None]],
        [0, 0, partition_counts[None]],
    ]
    assert (
        len(received) == partition_counts[0] + partition_counts[1] + partition_counts[2]
    )
    assert (
        f"{partition_counts[0]} records were refused (partition_unavailable)"
        in caplog.text
    )
    assert (
        read_delivery_log(spark, str(tmp_path))
        .dropna(subset=["user_id", "refusal"])
        .count()
        == partition_counts[0]
        > 0
    )


@pytest.mark.parametrize(("name", "scans"), [("commit_lag", 2), ("unread_backlog", 1)])
def test_topic_is_scanned_at_most_twice(spark, sample_dir, name, scans):
    with watching(spark) as profile:
        JOBS[name](spark, sample_dir).collect()
    assert len(profile.scans_of("topic_records")) == scans


def test_consumer_reads_payloads_only_for_unread_offsets(spark, tmp_path, sample_dir):
    def capture_topic_scan_plans():
        with watching(spark) as profile:
            JOBS["resume_from_commits"](
                spark, sample_dir, work_dir=str(tmp_path)
            ).collect()
        return [plan for plan in profile.plans() if "topic_records.parquet" in plan]

    bounds_plan, copy_plan = capture_topic_scan_plans()
    assert (
        "payload:binary" not in bounds_plan
        and "GreaterThanOrEqual(record_offset" in copy_plan
    )
    (bounds_plan,) = capture_topic_scan_plans()
    assert "payload:binary" not in bounds_plan
