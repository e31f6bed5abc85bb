"""Tests for persisted job outputs and idempotent reruns."""

import time
from datetime import UTC, datetime
from pathlib import Path

import pytest

from tests.by_hand import MICROS_PER_SECOND, View, decode_views
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    read_table_rows,
)
from tests.failures import inject_failure_before_commit
from tests.made_up import (
    START_EPOCH_S,
    MicroBatchSource,
    split_into_thirds,
    make_views_at,
    write_tables,
)
from tests.watch import watching
from viewtally.catalog import JOBS
from viewtally.config import OutputFolders, RollingPolicy
from viewtally.plans.counts.backfill import DailyCountTable
from viewtally.plans.counts.corrections import CorrectedCounts
from viewtally.plans.counts.reload import reload_views
from viewtally.plans.ingest.exports import write_keyed_records, write_redacted
from viewtally.plans.ingest.intake import split_by_verdict
from viewtally.plans.upkeep.dead_letters import DeadLetterReplay
from viewtally.plans.upkeep.files import (
    apply_retention,
    read_collected_lines,
    compact_lines,
    compact_output_files,
)
from viewtally.sinks.keyed_table import KeyedTable
from viewtally.sinks.lines import read_lines
from viewtally.sources.tables import LINE_KEY, read_table
from viewtally.streaming.topics.archive import (
    RawArchive,
    raw_archive_stream,
    timed_file_rolling,
)
from viewtally.streaming.topics.consumer import consume_topic

NOW = datetime(2025, 4, 2, tzinfo=UTC)
SMALL_FILE_ROLLING_POLICY = RollingPolicy(max_bytes=200_000)


def test_keyed_table_upserts_deletes_and_compacts(spark, tmp_path):
    def make_changes(values):
        return spark.sql(f"SELECT * FROM VALUES {values} AS t(key, value, is_deleted)")

    table = KeyedTable(spark, str(tmp_path), "key string, value bigint", ["key"])
    assert table.read().isEmpty()
    table.upsert(
        make_changes("('a', 1, false), ('b', 1, false), (NULL, 1, false)"), version=0
    )
    table.upsert(
        make_changes("('a', 2, false), ('b', 1, true), (NULL, 2, false)"), version=1
    )
    table.upsert(make_changes("('a', 9, false)"), version=1)
    assert_same_rows(collect_rows(table.read()), [("a", 2), (None, 2)])

    table.compact()
    table.insert_new(make_changes("('a', 3, false), ('b', 3, false)"))
    assert_same_rows(collect_rows(table.read()), [("a", 2), ("b", 3), (None, 2)])
    assert len({Path(path).parent for path in table.read().inputFiles()}) == 2


def test_reload_handles_invalid_views_and_is_idempotent(spark, tmp_path):
    views = (
        make_views_at(0, 10, 70)
        + make_views_at(20, postcode="QB2")
        + make_views_at(0, postcode="")
        + make_views_at(0, postcode="  ")
    )
    views += [
        views[0]._replace(event_ts=1_500_000_000),
        views[0]._replace(event_ts=START_EPOCH_S + 7_200),
    ]
    views_df = read_table(spark, write_tables(tmp_path, page_views=views), "page_views")
    folders = OutputFolders.under(str(tmp_path))
    window = '"window_start":"2025-03-29T23:30:00Z","window_end":"2025-03-29T23:35:00Z"'
    for _ in range(2):
        reload_views(views_df, folders, window_minutes=5)
        assert read_lines(spark, folders.raw).count() == 8
        assert read_lines(spark, folders.dead_letters).count() == 4
        assert sorted(
            collect_rows(read_lines(spark, folders.counts).select("line_text"))
        ) == [
            (f'{{"postcode":"QA1",{window},"count":3}}',),
            (f'{{"postcode":"QB2",{window},"count":1}}',),
        ]


def test_views_are_routed_unchanged_to_valid_or_quarantine(
    spark, tmp_path, awkward_dir, awkward_tables
):
    valid_dir = str(tmp_path / "valid")
    quarantine_dir = str(tmp_path / "quarantine")
    split_by_verdict(
        read_table(spark, awkward_dir, "page_views"), valid_dir, quarantine_dir
    )
    for output_dir, is_valid in [(valid_dir, True), (quarantine_dir, False)]:
        expected = [
            view for view in awkward_tables["page_views"] if view.is_valid == is_valid
        ]
        assert_same_rows(
            collect_rows(spark.read.parquet(output_dir).select(*View._fields)), expected
        )


def test_exports_report_written_and_withheld_counts(
    spark, tmp_path, awkward_dir, awkward_tables
):
    views = awkward_tables["page_views"]
    messages = awkward_tables["json_messages"]
    incomplete_count = sum(None in view for view in views)
    decodable_count = len(decode_views(messages))
    for _ in range(2):
        report = write_keyed_records(
            read_table(spark, awkward_dir, "page_views"), str(tmp_path / "topic")
        )
        assert report == {
            "written": len(views) - incomplete_count,
            "withheld": incomplete_count,
        }
        report = write_redacted(
            read_table(spark, awkward_dir, "json_messages"), str(tmp_path / "export")
        )
        assert report == {
            "written": decodable_count,
            "withheld": len(messages) - decodable_count,
        }


def test_archive_recovers_from_failure_before_commit(
    spark, tmp_path, awkward_dir, awkward_tables
):
    folders = str(tmp_path / "raw"), str(tmp_path / "checkpoint")
    stream = MicroBatchSource(spark, tmp_path).add(
        *split_into_thirds(awkward_tables["page_views"]), []
    )
    inject_failure_before_commit(RawArchive(spark, *folders), stream)
    lines = RawArchive(spark, *folders).drain(stream).lines()
    assert_matches_sql(lines.drop("file_path"), awkward_dir, "raw_archive_stream")


def test_archive_splits_large_hourly_partition_by_size(spark, tmp_path):
    data_dir = write_tables(tmp_path, page_views=make_views_at(*[0] * 12_000))
    assert (
        raw_archive_stream(
            spark, data_dir, max_bytes=100_000, work_dir=str(tmp_path / "job")
        ).count()
        == 12_000
    )
    assert all(
        50_000 < path.stat().st_size <= 100_000 for path in tmp_path.rglob("*.txt")
    )


def test_archive_files_roll_by_size_and_time(spark, tmp_path):
    policy = RollingPolicy(max_age_s=60, max_idle_s=1, max_bytes=100_000)
    archive = RawArchive(
        spark, str(tmp_path / "raw"), str(tmp_path / "checkpoint"), policy
    )
    query = archive.start(
        MicroBatchSource(spark, tmp_path).add(make_views_at(*[0] * 12_000))
    )
    try:
        deadline = time.monotonic() + 120
        while query.lastProgress is None and time.monotonic() < deadline:
            time.sleep(0.1)
        files = archive.files().collect()
        assert query.isActive
    finally:
        query.stop()
    assert sum(file.line_count for file in files) == 12_000
    assert sorted(file.file_bytes for file in files) == sorted(
        path.stat().st_size for path in tmp_path.rglob("*.txt")
    )
    assert all(
        policy.max_bytes / 2 < file.file_bytes <= policy.max_bytes for file in files
    )


def test_rolled_files_report_actual_sizes_and_timestamps(spark, tmp_path):
    views = [view._replace(webpage='"\n' * 500) for view in make_views_at(*[0] * 1_000)]
    started_us = time.time_ns() // 1_000
    report = timed_file_rolling(
        spark,
        write_tables(tmp_path, page_views=views),
        SMALL_FILE_ROLLING_POLICY,
        str(tmp_path / "job"),
    )
    files = collect_rows(report)
    assert sum(file[3] for file in files) == 1_000
    for name, opened_at, published_at, _, size in files:
        file_stat = (tmp_path / "job" / "raw" / name).stat()
        assert SMALL_FILE_ROLLING_POLICY.max_bytes >= size == file_stat.st_size
        assert (
            started_us
            < opened_at
            < file_stat.st_mtime_ns // 1_000
            < published_at
            < opened_at + 30 * MICROS_PER_SECOND
        )


def test_consumer_reads_each_record_exactly_once(spark, tmp_path):
    records = [
        (partition, offset, 0, None, b"xy")
        for partition in (0, 1, 2)
        for offset in (10, 11, 13)
    ]
    commits = [
        ("g", 0, 1, 14),
        ("g", 0, 2, 11),
        ("g", 1, 1, 15),
        ("g", 2, 1, 14),
        ("other", 1, 9, 13),
    ]
    output_dir = str(tmp_path / "records")
    checkpoint_dir = str(tmp_path / "checkpoint")

    def consume():
        data_dir = write_tables(
            tmp_path / f"data-{len(records)}",
            topic_records=records,
            offset_commits=commits,
        )
        return sorted(
            collect_rows(
                consume_topic(spark, data_dir, "g", output_dir, checkpoint_dir)
            )
        )

    assert consume() == [
        (0, "commit", 11, 14, 2, 4),
        (1, "earliest", 10, 14, 3, 6),
        (2, "commit", 14, 14, 0, 0),
    ]
    assert consume() == [(partition, "commit", 14, 14, 0, 0) for partition in (0, 1, 2)]
    records.append((2, 20, 0, None, None))
    assert consume()[2] == (2, "commit", 14, 21, 1, 0)
    assert spark.read.parquet(output_dir).count() == 6


def test_backfill_is_idempotent_and_order_independent(spark, tmp_path, awkward_dir):
    views = read_table(spark, awkward_dir, "page_views")
    folders = str(tmp_path / "counts"), str(tmp_path / "quarantine")
    days = sorted(
        {
            datetime.fromtimestamp(row[2] // MICROS_PER_SECOND, UTC).date()
            for row in collect_rows(views)
        }
    )
    DailyCountTable(spark, *folders).backfill(views, days[1:2])
    resumed = DailyCountTable(spark, *folders)
    resumed.backfill(views, reversed(days))
    assert_matches_sql(resumed.read(), awkward_dir, "daily_count_backfill")
    assert spark.read.parquet(folders[1]).count() == sum(
        not View(*row).is_valid for row in collect_rows(views)
    )


def test_backfill_fully_reloads_day_with_new_views(spark, tmp_path):
    counts = DailyCountTable(
        spark, str(tmp_path / "counts"), str(tmp_path / "quarantine")
    )
    views = [
        view._replace(postcode="" if n % 3 == 2 else "QA1")
        for n, view in enumerate(make_views_at(*range(6)))
    ]
    for num_rows, expected in [(3, (2, 1)), (6, (4, 2)), (6, (4, 2))]:
        counts.backfill(
            read_table(
                spark,
                write_tables(tmp_path / str(num_rows), page_views=views[:num_rows]),
                "page_views",
            )
        )
        assert (
            counts.read().first().view_count,
            counts.quarantine.read().count(),
        ) == expected


def test_backfill_scans_source_twice_regardless_of_day_count(spark, sample_dir):
    with watching(spark) as metrics:
        JOBS["daily_count_backfill"](spark, sample_dir).collect()
    assert len(metrics.scans_of("page_views")) == 2


@pytest.mark.parametrize(
    "name",
    [
        "bounded_count_job",
        "validate_views",
        "publish_keyed_records",
        "redacted_raw_export",
        "approx_user_reach",
        "compact_output_files",
    ],
)
def test_load_rerun_raises_if_input_changed(spark, tmp_path, awkward_tables, name):
    def run_load(num_rows):
        data_dir = write_tables(
            tmp_path,
            **{table: rows[:num_rows] for table, rows in awkward_tables.items()},
        )
        JOBS[name](spark, data_dir, work_dir=str(tmp_path / "job"))

    run_load(5)
    with pytest.raises(ValueError, match="other input or settings"):
        run_load(50)


def test_load_rerun_raises_if_settings_changed(spark, tmp_path, awkward_dir):
    views = read_table(spark, awkward_dir, "page_views")
    folders = OutputFolders(counts=str(tmp_path))
    reload_views(views, folders, window_minutes=1)
    with pytest.raises(ValueError, match="other input or settings"):
        reload_views(views, folders, window_minutes=5)
    reload_views(views, folders, window_minutes=5, load_id="longer")


def test_late_dead_letters_are_merged_exactly_once(spark, tmp_path, awkward_dir):
    dead_letters = read_table(spark, awkward_dir, "dead_letters")
    counts = CorrectedCounts(spark, str(tmp_path))
    counts.store_published(read_table(spark, awkward_dir, "count_log"))
    for batch in (
        dead_letters.filter("line_no < 200"),
        dead_letters.filter("line_no >= 100"),
        dead_letters,
    ):
        counts.merge(batch)
    assert_matches_sql(counts.read(), awkward_dir, "late_correction_merge")


def test_windows_published_after_merge_include_late_dead_letters(
    spark, tmp_path, awkward_dir
):
    count_log, dead_letters = (
        read_table(spark, awkward_dir, name) for name in ("count_log", "dead_letters")
    )
    counts = CorrectedCounts(spark, str(tmp_path))
    for batch in (count_log.filter("line_no < 40"), count_log.filter("line_no >= 40")):
        counts.store_published(batch)
        counts.merge(dead_letters)
    assert_matches_sql(counts.read(), awkward_dir, "late_correction_merge")


def test_dead_letter_replay_does_not_publish_duplicates(
    spark, tmp_path, awkward_dir, awkward_tables
):
    dead_letters = read_table(spark, awkward_dir, "dead_letters")
    job = DeadLetterReplay(spark, str(tmp_path / "topic"), str(tmp_path / "quarantine"))
    job.replay(dead_letters.filter("line_no < 200"), NOW)
    job.replay(dead_letters, NOW)
    assert_matches_sql(job.published_events(), awkward_dir, "dead_letter_replay")
    published_keys = {row[:3] for row in collect_rows(job.published_events())}
    unpublished = {
        row for row in awkward_tables["dead_letters"] if row[:3] not in published_keys
    }
    assert_same_rows(collect_rows(job.quarantine.read()), unpublished)


def test_future_dated_dead_letter_is_released_from_quarantine_once_valid(
    spark, tmp_path
):
    (view,) = make_views_at(0)
    dead_letters = read_table(
        spark,
        write_tables(tmp_path, dead_letters=[("a", "f", 1, 0, view.line)]),
        "dead_letters",
    )
    job = DeadLetterReplay(spark, str(tmp_path / "topic"), str(tmp_path / "quarantine"))
    job.replay(dead_letters, datetime(2025, 1, 1, tzinfo=UTC))
    assert (job.published_events().count(), job.quarantine.read().count()) == (0, 1)
    job.replay(dead_letters, NOW)
    assert (job.published_events().count(), job.quarantine.read().count()) == (1, 0)


def test_compaction_report(spark, data_dir):
    report = compact_output_files(spark, data_dir)
    assert_matches_sql(report.drop("files_after"), data_dir, "hourly_line_totals")
    assert report.filter("files_after != 1").isEmpty()


def test_compaction_splits_large_hourly_partitions_and_preserves_all_lines(
    spark, tmp_path, awkward_dir
):
    lines = read_collected_lines(spark, awkward_dir)
    for _ in range(2):
        report = compact_lines(
            lines, str(tmp_path), text_bytes_per_file=2_000
        ).collect()
        assert all(1 <= row.files_after <= row.files_before for row in report)
        assert max(row.files_after for row in report) > 4
        assert_same_rows(
            collect_rows(spark.read.parquet(str(tmp_path)).select(*lines.columns)),
            set(collect_rows(lines)),
        )


def test_retention_archives_exactly_the_unexpired_files(
    spark, tmp_path, awkward_dir, awkward_tables
):
    archive_dir = str(tmp_path / "archive")
    expired_manifest_dir = str(tmp_path / "expired")
    lines = read_collected_lines(spark, awkward_dir).select(
        "sink", *LINE_KEY, "committed_at", "line_text"
    )
    report = apply_retention(lines, archive_dir, expired_manifest_dir, NOW).collect()
    expired_files = set(
        collect_rows(
            spark.read.parquet(expired_manifest_dir).select(*lines.columns[:3])
        )
    )
    assert len(expired_files) == sum(row.expired_files for row in report) > 0
    retained_lines = {
        line for line in collect_rows(lines) if line[:3] not in expired_files
    }
    assert_same_rows(
        collect_rows(spark.read.parquet(archive_dir).select(*lines.columns)),
        retained_lines,
    )
    assert read_table_rows(awkward_dir, "count_log") == awkward_tables["count_log"]
