"""End-to-end tests for the CLI commands. All host names are fake."""

import json
from datetime import UTC, datetime

import pytest

from tests import by_hand
from tests.compare import assert_matches_sql
from tests.stand_ins import FakeTopic
from viewtally import cli
from viewtally.catalog import JOBS
from viewtally.config import ValidationRules, WindowRules
from viewtally.options import kwargs_from_args
from viewtally.plans.counts.backfill import DailyCountTable
from viewtally.plans.ingest.intake import STRICT_RULES
from viewtally.sinks.lines import read_lines
from viewtally.sources.tables import read_table


@pytest.fixture
def command(spark, monkeypatch, capsys):
    """Provide a function that runs a CLI command on the shared SparkSession and returns its stdout."""
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)

    def run(*arguments):
        cli.main(list(map(str, arguments)))
        return capsys.readouterr().out

    return run


@pytest.fixture
def outputs(tmp_path):
    return [f"--{name}={tmp_path / name}" for name in ("raw", "counts", "dead-letters")]


def test_jobs_are_listed(command):
    assert [line.split(":")[0] for line in command("jobs").splitlines()] == list(JOBS)


def test_run_writes_the_result(spark, tmp_path, command, awkward_dir):
    command(
        "run",
        "postcode_minute_counts",
        "--data-dir",
        awkward_dir,
        "--output",
        tmp_path / "result",
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "result")),
        awkward_dir,
        "postcode_minute_counts",
    )


@pytest.mark.parametrize(
    ("arguments", "expected"),
    [
        (
            "emission_log_stream --grace-s 9 --work-dir w",
            {"rules": WindowRules(grace_s=9), "work_dir": "w"},
        ),
        ("rollup_window_counts --bucket-minutes 2 10", {"bucket_minutes": [2, 10]}),
        (
            "expire_old_outputs --now 2026-01-02",
            {"now": datetime(2026, 1, 2, tzinfo=UTC), "work_dir": None},
        ),
        (
            "validation_rule_impact --max-ahead-s 5",
            {
                "proposed": ValidationRules(
                    max_ahead_s=5, postcode_pattern=STRICT_RULES.postcode_pattern
                )
            },
        ),
    ],
)
def test_cli_options_map_to_job_kwargs(arguments, expected):
    args = cli.build_parser().parse_args(
        ["run", *arguments.split(), "--data-dir", "tables"]
    )
    assert kwargs_from_args(args, JOBS[args.job]) == expected


def test_count_reads_settings_file_and_status_reports_metrics(
    tmp_path, command, outputs, awkward_dir, awkward_tables
):
    settings_path = tmp_path / "settings.txt"
    checkpoint_arg = f"--checkpoint={tmp_path / 'checkpoint'}"
    settings_path.write_text("--window-minutes=5\n")
    stdout = command(
        "count",
        "page_views",
        "--data-dir",
        awkward_dir,
        f"@{settings_path}",
        checkpoint_arg,
        *outputs,
    )
    late_views = by_hand.count_stream(
        awkward_tables["page_views"], WindowRules(minutes=5)
    ).late
    assert json.loads(stdout)["late_routed_count"] == len(late_views)
    assert (
        f"viewtally_late_routed_count {len(late_views)}"
        in command("status", checkpoint_arg).splitlines()
    )


def test_late_correction_of_collected_outputs_matches_exact_counts(
    spark, tmp_path, command, outputs, awkward_dir
):
    command(
        "count",
        "page_views",
        "--data-dir",
        awkward_dir,
        "--checkpoint",
        tmp_path / "job",
        *outputs,
    )
    # Simulate an uncommitted staging file left behind by a crash.
    (tmp_path / "counts" / "_staging" / "part.txt").write_text("cut")
    tables_dir = str(tmp_path / "tables")
    collector_args = ["--checkpoint", tmp_path / "collector", "--deployment", "shop"]
    for _ in range(2):
        command("collect", "--data-dir", tables_dir, *collector_args, *outputs[1:])

    assert (
        read_table(spark, tables_dir, "count_log").count()
        == read_lines(spark, str(tmp_path / "counts")).count()
    )
    corrected_df = JOBS["late_correction_merge"](spark, tables_dir).drop(
        "deployment", "published_count", "late_count"
    )
    assert_matches_sql(corrected_df, awkward_dir, "postcode_minute_counts")


def test_reload_applies_custom_validation_rules(
    spark, tmp_path, command, outputs, awkward_dir, awkward_tables
):
    command("reload", "--data-dir", awkward_dir, "--postcode-pattern", "QA1", *outputs)
    rejected_count = sum(
        not view.is_valid or view.postcode != "QA1"
        for view in awkward_tables["page_views"]
    )
    assert read_lines(spark, str(tmp_path / "dead-letters")).count() == rejected_count


def test_backfill_loads_only_the_requested_day(spark, tmp_path, command, awkward_dir):
    table_path = str(tmp_path / "table")
    quarantine_path = str(tmp_path / "quarantine")
    command(
        "backfill",
        "--data-dir",
        awkward_dir,
        "--table",
        table_path,
        "--quarantine",
        quarantine_path,
        "--day",
        "2025-03-30",
    )
    load_days = (
        DailyCountTable(spark, table_path, quarantine_path)
        .read()
        .select("last_load_day")
        .distinct()
        .collect()
    )
    assert [str(day) for (day,) in load_days] == ["2025-03-30"]


def test_publish_sends_only_encodable_records(
    tmp_path, monkeypatch, command, logins, awkward_dir, awkward_tables
):
    fake_topic = FakeTopic()
    monkeypatch.setattr(cli, "_topic", lambda _: fake_topic)
    topic_args = ["--servers", "broker.example:9092", "--topic", "views"]
    stdout = command(
        "publish",
        "--data-dir",
        awkward_dir,
        *topic_args,
        "--schema-id",
        11,
        "--delivery-log",
        tmp_path,
    )
    unencodable_count = sum(None in view for view in awkward_tables["page_views"])
    sent_count = len(awkward_tables["page_views"]) - unencodable_count
    assert json.loads(stdout) == {
        "acknowledged": sent_count,
        "refused": 0,
        "unencodable": unencodable_count,
    }
    assert len(fake_topic.received) == sent_count
