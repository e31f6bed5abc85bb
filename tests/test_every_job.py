"""Tests for invariants shared by all jobs and for the physical plans that matter most at scale."""

import re
from pathlib import Path

import pytest

from tests.made_up import write_tables
from viewtally.catalog import JOBS
from viewtally.sources.tables import SCHEMAS

# These jobs emit a row per setting or partition, even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {
    "lateness_setting_sweep": 18,
    "idle_timeout_sweep": 10,
    "repartition_load": 87,
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, ()))


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(job_name):
        JOBS[job_name](spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert re.findall(r"^- `(\w+)`°?: ", readme, re.MULTILINE) == list(JOBS)


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables(spark, empty_dir, name):
    assert len(JOBS[name](spark, empty_dir).collect()) == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )


def test_minute_counts_use_column_pruning_and_partial_aggregation(plan_of):
    plan = plan_of("postcode_minute_counts")
    assert (
        "ReadSchema: struct<arrived_at:timestamp,postcode:string,event_ts:bigint>"
        in plan
    )
    assert "GreaterThanOrEqual(event_ts,1577836800)" in plan
    assert "partial_count" in plan
    assert count_shuffles(plan) == 1


def test_avro_records_are_decoded_in_one_pass_over_arrow_batches(plan_of):
    plan = plan_of("decode_topic_records")
    assert re.findall(r"^\(\d+\) (\w*Python\w*)", plan, re.MULTILINE) == [
        "ArrowEvalPython"
    ]
    assert count_shuffles(plan) == 0


def test_json_is_decoded_in_the_jvm(plan_of):
    assert "Python" not in plan_of("decode_json_messages")


def test_top_pages_apply_window_group_limit_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 3, Partial", plan_of("top_pages_per_postcode"))
