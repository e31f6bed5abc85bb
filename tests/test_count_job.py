"""Tests that the streaming count job keeps per-event semantics across batch boundaries, restarts and failures."""

import json
from collections import Counter
from dataclasses import astuple
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests import by_hand
from tests.by_hand import MICROS_PER_SECOND, View, sort_by_arrival
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    read_table_rows,
)
from tests.failures import inject_failure_before_commit, fail_first_task_attempts
from tests.made_up import (
    START_EPOCH_S,
    WRITER_SCHEMAS,
    MicroBatchSource,
    split_into_thirds,
    make_views_at,
    write_rows,
    write_tables,
)
from tests.watch import watching
from viewtally import storage
from viewtally.catalog import JOBS
from viewtally.config import (
    CountSettings,
    OutputFolders,
    RollingPolicy,
    ValidationRules,
    WindowRules,
)
from viewtally.sinks.lines import read_count_lines, read_lines
from viewtally.sources import streams
from viewtally.sources.registry import read_stored_schemas
from viewtally.streaming.counting.count_job import CountJob
from viewtally.streaming.counting.formats import avro_format
from viewtally.streaming.counting.stored import (
    count_json_topic,
    emission_log_stream,
    topic_count_job,
)
from viewtally.streaming.counting.watermarked import (
    WatermarkedCounts,
    watermarked_counts_stream,
)
from viewtally.streaming.job import stop_when


@pytest.fixture
def folders(tmp_path):
    return OutputFolders.under(str(tmp_path))


@pytest.fixture
def new_job(spark, tmp_path, folders):
    return partial(CountJob, spark, folders, str(tmp_path / "checkpoint"))


@pytest.fixture
def new_letter_job(spark, tmp_path, folders):
    return partial(
        CountJob,
        spark,
        OutputFolders(dead_letters=folders.dead_letters),
        str(tmp_path / "checkpoint"),
    )


@pytest.fixture
def inbox(spark, tmp_path):
    return MicroBatchSource(spark, tmp_path)


def read_sorted_lines(spark, folder):
    return sorted(
        line for (line,) in collect_rows(read_lines(spark, folder).select("line_text"))
    )


def collect_window_results(job):
    """Return published results as sorted (window start in seconds after START_EPOCH_S, count, emission) tuples."""
    rows = collect_rows(
        read_count_lines(job.spark, job.folders.counts).select(
            "window_start", "view_count", "emission"
        )
    )
    return sorted(
        (start // MICROS_PER_SECOND - START_EPOCH_S, count, emission)
        for start, count, emission in rows
    )


def assert_outputs(job, views, expected):
    assert read_sorted_lines(job.spark, job.folders.raw) == sorted(
        view.line for view in views
    )
    dead_letters = [view.line for view in expected.invalid] + [
        f"[LATE] {view.line}" for view in expected.late
    ]
    assert read_sorted_lines(job.spark, job.folders.dead_letters) == sorted(
        dead_letters
    )
    assert_same_rows(
        collect_rows(read_count_lines(job.spark, job.folders.counts).drop("line_text")),
        expected.emissions,
    )
    assert job.counters()["dlq_routed_count"] == len(expected.invalid)
    assert job.counters()["late_routed_count"] == len(expected.late)
    assert job.counters()["records_out"] == len(expected.emissions)


def test_window_fires_updates_within_grace_period_and_closes(spark, new_job, inbox):
    views = make_views_at(10, 64, 65, 20, 94, 30, 95, 31, 200)

    job = new_job().drain(inbox.add(views[:2]))
    assert collect_window_results(job) == []

    job = new_job().drain(inbox.add(views[2:5]))
    assert collect_window_results(job) == [(0, 1, "on_time"), (0, 2, "grace")]
    assert_same_rows(
        collect_rows(job.open_windows()),
        [("QA1", START_EPOCH_S, 2), ("QA1", START_EPOCH_S + 60, 3)],
    )

    job = new_job().drain(inbox.add([], views[5:]))
    assert collect_window_results(job) == [
        (0, 1, "on_time"),
        (0, 2, "grace"),
        (0, 3, "grace"),
        (60, 4, "on_time"),
    ]
    assert collect_rows(job.open_windows()) == [("QA1", START_EPOCH_S + 180, 1)]
    assert read_sorted_lines(spark, job.folders.dead_letters) == [
        f"[LATE] {views[7].line}"
    ]

    for _ in range(2):
        new_job().drain(inbox.stream).finish()
        assert collect_window_results(job)[4:] == [(180, 1, "on_time")]
    assert read_sorted_lines(spark, job.folders.counts)[0] == (
        '{"postcode":"QA1","window_start":"2025-03-29T23:30:00Z","window_end":"2025-03-29T23:31:00Z","count":1}'
    )
    with pytest.raises(StreamingQueryException, match="needs a new checkpoint"):
        new_job().drain(inbox.add(views))


def test_output_is_exactly_once_across_failures(
    new_job, inbox, awkward_tables, monkeypatch
):
    views = sort_by_arrival(awkward_tables["page_views"])
    first_batch, second_batch, third_batch = split_into_thirds(views)
    inject_failure_before_commit(new_job(), inbox.add(first_batch))

    original_move = storage.move

    def fail_to_publish_counts(spark, source, target):
        if "/counts/" in target:
            raise OSError("outage made up for the test")
        original_move(spark, source, target)

    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="outage"
    ):
        patched.setattr(storage, "move", fail_to_publish_counts)
        new_job().drain(inbox.add(second_batch))

    job = new_job()
    job.drain(inbox.add(third_batch)).finish()
    assert list(
        Path(job.folders.counts).glob("_staging/**/*.txt")
    ), "the failed attempt left files behind"
    assert_outputs(job, views, by_hand.count_stream(views))


def test_cached_window_counts_are_scanned_only_for_state_and_results(
    spark, new_job, inbox
):
    views = make_views_at(10, 64, 65, 20, 94, 30, 95, 31, 200)
    with watching(spark) as profile:
        job = new_job().drain(inbox.add(views))
    assert profile.passes_over_cache("settled") == 2
    assert_outputs(job.finish(), views, by_hand.count_stream(views))


@pytest.mark.parametrize("failing", ["windows", "dead_letters"])
def test_retried_batch_of_edge_cases_yields_same_outputs_and_counters(
    new_job, inbox, monkeypatch, failing
):
    views = (
        make_views_at(10, 65, 20, 95, 31)
        + make_views_at(5, postcode=None)
        + make_views_at(6, postcode="")
    )
    views = [
        view._replace(record_offset=n, webpage=None) for n, view in enumerate(views)
    ]
    views += [views[2], views[4], views[5]]
    original_move = storage.move

    def fail_to_publish(spark, source, target):
        if f"/{failing}/" in target:
            raise OSError("outage made up for the test")
        original_move(spark, source, target)

    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="outage"
    ):
        patched.setattr(storage, "move", fail_to_publish)
        new_job().drain(inbox.add(views))
    assert_outputs(
        new_job().drain(inbox.add([])).finish(), views, by_hand.count_stream(views)
    )


def test_dlq_only_job_classifies_each_batch_once(spark, new_letter_job, inbox):
    views = make_views_at(10, 95, 31) + make_views_at(200, postcode=" ")
    with watching(spark) as profile:
        job = new_letter_job().drain(inbox.add(views))
    assert profile.joins_run() == 1
    assert not any("hashpartitioning(postcode" in plan for plan in profile.plans())
    assert read_sorted_lines(spark, job.folders.dead_letters) == [
        f"[LATE] {views[2].line}",
        views[3].line,
    ]


def test_dlq_only_job_routes_edge_cases_exactly_once_across_failure(
    spark, new_letter_job, inbox, any_join
):
    # Synthetic edge cases: null strings, timestamps at both int64 limits, and duplicate records.
    views = [
        view._replace(webpage=None)
        for view in make_views_at(10, 95, 31, 32, 33, 34, 35, 96)
    ]
    views[3] = views[3]._replace(postcode=None)
    views[4], views[5] = views[4]._replace(event_ts=-(2**63)), views[5]._replace(
        event_ts=2**63 - 1
    )
    batches = [views[:2], views[2:4] * 2, views[4:6], [], views[6:]]
    new_letter_job().drain(inbox.add(batches[0]))
    inject_failure_before_commit(new_letter_job(), inbox.add(batches[1]))
    job = new_letter_job().drain(inbox.add(*batches[2:])).finish()

    dead_letters = [views[n].line for n in (3, 3, 4, 5)] + [
        f"[LATE] {views[n].line}" for n in (2, 2, 6)
    ]
    assert read_sorted_lines(spark, job.folders.dead_letters) == sorted(dead_letters)
    counters = job.counters()
    assert (
        counters["dlq_routed_count"],
        counters["late_routed_count"],
        counters["records_out"],
    ) == (4, 3, 0)
    assert collect_rows(job.open_windows()) == []


@pytest.mark.parametrize(
    "rules", [WindowRules(), WindowRules(minutes=7, bound_s=0, grace_s=500)]
)
def test_avro_topic_watermark_follows_slowest_partition(
    spark, tmp_path, new_job, awkward_tables, rules
):
    records = sort_by_arrival(awkward_tables["topic_records"])
    stream = MicroBatchSource(spark, tmp_path, "topic_records").add(
        records[:30], records[30:333], records[333:]
    )
    message_format = avro_format(lambda _: WRITER_SCHEMAS)
    job = (
        new_job(
            CountSettings(rules),
            message_format=message_format,
            source_partitions=[0, 1, 5],
        )
        .drain(stream)
        .finish()
    )

    views = by_hand.decode_views(records, WRITER_SCHEMAS)
    assert_outputs(job, views, by_hand.count_stream(views, rules, partitions=[0, 1, 5]))
    assert job.counters()["dropped_count"] == len(records) - len(views)
    assert len(storage.list_names(spark, job.state.folder)) == 2


def test_final_results_are_published_once(spark, new_job, inbox, awkward_tables):
    views = sort_by_arrival(awkward_tables["page_views"])
    rules = WindowRules(minutes=5)
    job = new_job(CountSettings(rules, final_only=True))
    job.drain(inbox.add(views[:450], views[450:])).finish()
    expected = [
        (*window, total, "final")
        for window, total in by_hand.count_stream(views, rules).totals.items()
    ]
    assert_same_rows(
        collect_rows(read_count_lines(spark, job.folders.counts).drop("line_text")),
        expected,
    )


def test_stored_avro_topic_counts_match_reference(spark, data_dir):
    records = read_table_rows(data_dir, "topic_records")
    views = by_hand.decode_views(records, read_stored_schemas(spark, data_dir))
    totals = by_hand.count_stream(
        views, partitions={record[0] for record in records}
    ).totals
    assert_same_rows(
        collect_rows(topic_count_job(spark, data_dir)),
        [(*window, total) for window, total in totals.items()],
    )


def test_json_payloads_are_written_verbatim(
    spark, tmp_path, folders, awkward_dir, awkward_tables
):
    job = count_json_topic(spark, awkward_dir, folders, str(tmp_path / "checkpoint"))

    messages = awkward_tables["json_messages"]
    views = by_hand.decode_views(messages)
    valid_record_ids = {view[:2] for view in views if view.is_valid}
    payloads = {
        message[:2]: message[4] for message in messages if message[4] is not None
    }
    rejected_payloads = [
        payload
        for record_id, payload in payloads.items()
        if record_id not in valid_record_ids
    ]
    late_lines = [f"[LATE] {view.line}" for view in by_hand.count_stream(views).late]
    assert read_sorted_lines(spark, folders.raw) == sorted(payloads.values())
    assert read_sorted_lines(spark, folders.dead_letters) == sorted(
        rejected_payloads + late_lines
    )
    assert job.counters()["dlq_routed_count"] == len(rejected_payloads)
    assert job.counters()["dropped_count"] == len(messages) - len(payloads) > 0


def test_raw_files_roll_near_size_limit(new_job, inbox):
    job = new_job(CountSettings(rolling=RollingPolicy(max_bytes=2_000))).drain(
        inbox.add(make_views_at(*range(400)))
    )
    sizes = [path.stat().st_size for path in Path(job.folders.raw).rglob("*.txt")]
    assert 1_500 < max(sizes) <= 2_000


def test_all_outputs_roll_near_size_limit_with_consecutive_long_escaped_lines(
    new_job, inbox
):
    def with_long_escaped_fields(views):
        return [
            view._replace(webpage='"\n' * 500, postcode=view.postcode and "\x01" * 200)
            for view in views
        ]

    valid = make_views_at(*range(0, 60_000, 60))
    invalid = make_views_at(*range(1_000), postcode="")
    views = (
        valid
        + with_long_escaped_fields(valid[-1:] * 400)
        + with_long_escaped_fields(valid)
        + with_long_escaped_fields(invalid)
        + invalid
    )
    views = [
        view._replace(record_offset=n, arrived_at=views[0].arrived_at + n)
        for n, view in enumerate(views)
    ]
    settings = CountSettings(
        WindowRules(grace_s=30_000), rolling=RollingPolicy(max_bytes=200_000)
    )
    job = new_job(settings).drain(inbox.add(views)).finish()
    for folder in astuple(job.folders):
        assert (
            100_000
            < max(path.stat().st_size for path in Path(folder).rglob("*.txt"))
            < 250_000
        )


def test_raw_lines_are_partitioned_by_arrival_hour(spark, new_job, inbox):
    views = make_views_at(1_799) + make_views_at(1_800) + make_views_at(90_000)
    job = new_job().drain(inbox.add(views))
    hour_by_line = dict(
        collect_rows(
            read_lines(spark, job.folders.raw, "hour").select("line_text", "hour")
        )
    )
    assert [hour_by_line[view.line] for view in views] == [
        "2025-03-29--23",
        "2025-03-30--00",
        "2025-03-31--00",
    ]


def test_small_batch_writes_one_counts_file_and_one_state_file(new_job, inbox):
    views = [
        view for i in range(40) for view in make_views_at(0, 100, postcode=f"P{i}")
    ]
    job = new_job().drain(
        inbox.add([view._replace(record_offset=n) for n, view in enumerate(views)])
    )
    assert (
        len(list(Path(job.folders.counts).rglob("*.txt")))
        == len(job.open_windows().inputFiles())
        == 1
    )


def test_checkpoint_rejects_changed_window_rules(new_job):
    assert new_job().interval_s == 10
    with pytest.raises(ValueError, match="checkpoint holds windows"):
        new_job(CountSettings(WindowRules(minutes=5)))


def test_validation_rules_can_change_on_restart(new_job, inbox):
    views = make_views_at(0, postcode="qa1") + make_views_at(-START_EPOCH_S + 1_000)
    assert new_job().drain(inbox.add(views)).counters()["too_old"] == 1

    updated_rules = ValidationRules(earliest_ts=0, postcode_pattern="[A-Z]+[0-9]")
    counters = (
        new_job(CountSettings(validation=updated_rules))
        .drain(inbox.add(views))
        .counters()
    )
    assert (
        counters["too_old"],
        counters["bad_postcode"],
        counters["late_routed_count"],
    ) == (1, 1, 1)


def test_batch_without_valid_events_does_not_advance_watermark(new_job, inbox):
    views = make_views_at(10) + make_views_at(500, postcode=" ") + make_views_at(20)
    job = new_job().drain(inbox.add(*([view] for view in views))).finish()
    assert collect_window_results(job) == [(0, 2, "on_time")]


def test_task_retries_do_not_change_output(new_job, inbox, awkward_tables):
    views = awkward_tables["page_views"]
    job = new_job().drain(fail_first_task_attempts(inbox.add(views))).finish()
    assert_outputs(job, views, by_hand.count_stream(views))


def test_replay_delivers_batches_in_arrival_order(
    spark, tmp_path, awkward_dir, awkward_tables
):
    batches = []
    replay = partial(
        streams.replay_topic,
        spark,
        awkward_dir,
        "page_views",
        str(tmp_path / "replay"),
        min_batches=4,
    )
    # The first run stages the topic and stops without consuming the stream.
    replay()
    writer = replay().writeStream.foreachBatch(
        lambda batch_df, _: batches.append(sort_by_arrival(collect_rows(batch_df)))
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path / "query")
    ).awaitTermination()
    assert len(batches) == 4
    assert [View(*row) for batch in batches for row in batch] == sort_by_arrival(
        awkward_tables["page_views"]
    )


def test_replay_rejects_modified_source_file(spark, tmp_path):
    def write_and_replay(views):
        data_dir = write_tables(tmp_path, page_views=views)
        return streams.replay_topic(
            spark, data_dir, "page_views", str(tmp_path / "replay")
        )

    write_and_replay(make_views_at(1, 2))
    with pytest.raises(ValueError, match="has changed"):
        write_and_replay(make_views_at(1, 2, 3))


def test_multi_batch_replay_is_idempotent(spark, tmp_path, monkeypatch, awkward_dir):
    topic_bytes = storage.size_in_bytes(spark, f"{awkward_dir}/page_views.parquet")
    monkeypatch.setattr(streams, "REPLAY_BYTES_PER_CORE", topic_bytes // 10)
    for _ in range(2):
        emissions_df = emission_log_stream(spark, awkward_dir, work_dir=str(tmp_path))
        assert_matches_sql(emissions_df, awkward_dir, "emission_log_stream")
    assert len(storage.list_names(spark, f"{tmp_path}/checkpoint/query/commits")) == 3


@pytest.mark.parametrize("bytes_per_core", [2_000, 2**20])
@pytest.mark.parametrize("name", ["closed_windows_stream", "user_counters_stream"])
def test_rerun_ingests_appended_files(
    spark, tmp_path, monkeypatch, awkward_dir, name, bytes_per_core
):
    monkeypatch.setattr(streams, "REPLAY_BYTES_PER_CORE", bytes_per_core)
    views = sort_by_arrival(read_table_rows(awkward_dir, "page_views"))
    for day, rows in {"sunday": views[:400], "monday": views[400:]}.items():
        write_rows(
            tmp_path / "page_views.parquet" / f"{day}.parquet", "page_views", rows[::-1]
        )
        result_df = JOBS[name](spark, str(tmp_path), work_dir=str(tmp_path / "job"))
    assert_matches_sql(result_df, awkward_dir, name)


def test_running_job_commits_every_ten_seconds(new_job, inbox):
    job = new_job()
    query = job.start(inbox.add(*([view] for view in make_views_at(1, 2, 3))))
    commits_dir = Path(job.checkpoint, "query", "commits")
    stop_when(query, (commits_dir / "2").exists)
    batch_metadata = (
        (commits_dir.parent / "offsets" / batch_id).read_text().splitlines()[1]
        for batch_id in "02"
    )
    first_ms, third_ms = (
        json.loads(entry)["batchTimestampMs"] for entry in batch_metadata
    )
    assert (commits_dir / "2").exists() and third_ms // 10_000 - first_ms // 10_000 == 2


def test_watermark_closes_windows_and_routes_late_views_to_dlq(
    spark, tmp_path, folders, inbox
):
    new_watermarked_job = partial(
        WatermarkedCounts, spark, folders, str(tmp_path / "checkpoint")
    )
    times = [
        (10, 10),
        (94, 3_694),
        (94, 30),
        (95, 31),
        (95, 3_695),
        (96, 32),
        (154, 70),
        (155, 3_755),
    ]
    views = [
        View(
            0,
            n,
            (START_EPOCH_S + arrival_s) * MICROS_PER_SECOND,
            1,
            "QA1",
            "",
            START_EPOCH_S + event_s,
        )
        for n, (arrival_s, event_s) in enumerate(times)
    ]
    new_watermarked_job().drain(inbox.add(views[:2], [], views[2:5]))
    inject_failure_before_commit(new_watermarked_job(), inbox.add(views[5:7]))
    new_watermarked_job().drain(inbox.stream).drain(inbox.add(views[7:]))
    published = collect_rows(
        read_count_lines(spark, folders.counts).select("window_start", "view_count")
    )
    assert sorted(published) == [
        (START_EPOCH_S * MICROS_PER_SECOND, 2),
        ((START_EPOCH_S + 60) * MICROS_PER_SECOND, 1),
    ]
    assert read_sorted_lines(spark, folders.dead_letters) == [
        f"[LATE] {views[n].line}" for n in (3, 5)
    ]


@pytest.mark.parametrize("bytes_per_core", [30_000, 2**20])
def test_watermarked_counts_are_independent_of_batch_size(
    spark, monkeypatch, sample_dir, bytes_per_core
):
    monkeypatch.setattr(streams, "REPLAY_BYTES_PER_CORE", bytes_per_core)
    valid = [
        view
        for view in map(View._make, read_table_rows(sample_dir, "page_views"))
        if view.is_valid
    ]
    max_event_ts = max(view.event_ts for view in valid)
    closed_counts = Counter()
    late_counts = Counter()
    for view in valid:
        start = view.event_ts // 60 * 60
        window = (
            view.postcode,
            start * MICROS_PER_SECOND,
            (start + 60) * MICROS_PER_SECOND,
        )
        if view.arrived_at >= (start + 95) * MICROS_PER_SECOND:
            late_counts[window] += 1
        elif start + 95 + 3_600 <= max_event_ts:
            closed_counts[window] += 1
    expected = [
        (*window, closed_counts[window], late_counts[window])
        for window in closed_counts + late_counts
    ]
    assert_same_rows(
        collect_rows(watermarked_counts_stream(spark, sample_dir)), expected
    )


def test_watermarked_replay_uses_one_state_partition_per_core(
    spark, tmp_path, wide_shuffles
):
    views = [
        View(
            0,
            n,
            (START_EPOCH_S + event_s) * MICROS_PER_SECOND,
            1,
            "QA1",
            "",
            START_EPOCH_S + event_s,
        )
        for n, event_s in enumerate([1, 2, 4_000])
    ]
    write_rows(tmp_path / "page_views.parquet" / "monday.parquet", "page_views", views)
    counts_df = watermarked_counts_stream(
        spark, str(tmp_path), work_dir=str(tmp_path / "job")
    )
    assert collect_rows(counts_df) == [
        (
            "QA1",
            START_EPOCH_S * MICROS_PER_SECOND,
            (START_EPOCH_S + 60) * MICROS_PER_SECOND,
            2,
            0,
        )
    ]
    state_partitions = storage.list_names(
        spark, f"{tmp_path}/job/checkpoint/query/state/0"
    )
    assert len(state_partitions) == spark.sparkContext.defaultParallelism
    assert spark.conf.get("spark.sql.shuffle.partitions") == wide_shuffles
