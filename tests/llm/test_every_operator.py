"""Tests for invariants shared by all corpus operators, regardless of any extra input columns."""

import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    create_df,
    make_edge_case_rows,
    prose,
    create_df_with_conflicting_columns,
)
from viewtally.llm import __main__ as command_line
from viewtally.llm.chat import format_chats
from viewtally.llm.decontamination import drop_contaminated, find_contamination
from viewtally.llm.license_scan import scan_licenses
from viewtally.llm.line_dedup import drop_common_lines
from viewtally.llm.mixing import Mixture, mix_documents, mix_report
from viewtally.llm.quality import drop_low_quality, judge_quality, text_signals
from viewtally.llm.secret_scan import with_secrets
from viewtally.llm.sharding import shard_records
from viewtally.llm.simhash import drop_near_duplicates, near_duplicate_groups
from viewtally.llm.toxicity import fit_toxicity, with_toxicity

SINGLE_EPOCH_MIXTURE = Mixture((1,), max_epochs=1)


def make_benchmark(docs):
    return create_df(docs.sparkSession, [(1, prose(910), None)]).withColumnRenamed(
        "doc_id", "item_id"
    )


# Operators that return input rows, as (operator, added columns, expected row count for the edge-case rows).
ROW_OPERATORS = {
    "near duplicates": (drop_near_duplicates, [], 12),
    "secrets": (with_secrets, ["secrets"], 19),
    "mixing": (
        lambda docs: mix_documents(docs, SINGLE_EPOCH_MIXTURE),
        ["epoch", "mix_offset"],
        15,
    ),
    "decontamination": (
        lambda docs: drop_contaminated(docs, make_benchmark(docs)),
        [],
        18,
    ),
    "lines": (drop_common_lines, ["n_lines", "n_dropped"], 19),
    "chats": (format_chats, ["turns", "chat", "assistant_spans"], 19),
    "toxicity": (
        lambda docs: with_toxicity(docs, fit_toxicity(docs)),
        ["toxicity"],
        19,
    ),
    "sharding": (lambda docs: shard_records(docs, 3), ["shard", "slot"], 19),
    "quality": (drop_low_quality, [], 10),
}
REPORTS = {
    "near duplicates": near_duplicate_groups,
    "licences": scan_licenses,
    "mixing": lambda docs: mix_report(docs, SINGLE_EPOCH_MIXTURE),
    "decontamination": lambda docs: find_contamination(docs, make_benchmark(docs)),
    "quality": judge_quality,
}


@pytest.mark.parametrize("name", ROW_OPERATORS)
def test_extra_columns_pass_through_despite_name_conflicts(spark, name):
    operator, added_columns, row_count = ROW_OPERATORS[name]
    docs = create_df_with_conflicting_columns(spark, make_edge_case_rows())
    result = operator(docs).toArrow()
    passthrough_columns = [
        column for column in docs.columns if column.lower() not in added_columns
    ]
    assert sorted(result.column_names) == sorted(passthrough_columns + added_columns)
    assert all(
        result[column].to_pylist() == ["extra"] * row_count
        for column in passthrough_columns[3:-1]
    )
    assert operator(create_df_with_conflicting_columns(spark, [])).collect() == []


@pytest.mark.parametrize("name", REPORTS)
def test_reports_return_one_row_per_input_row(spark, name):
    ids = (
        REPORTS[name](create_df_with_conflicting_columns(spark, make_edge_case_rows()))
        .toArrow()["doc_id"]
        .to_pylist()
    )
    assert sorted(ids, key=str) == sorted(
        (row[0] for row in make_edge_case_rows()), key=str
    )
    assert REPORTS[name](create_df(spark, [])).collect() == []


@pytest.mark.parametrize("operator", [with_secrets, text_signals])
def test_secret_and_quality_plans_have_no_python_udfs_or_shuffles(
    spark, corpus_dir, capsys, operator
):
    operator(spark.read.parquet(f"{corpus_dir}/documents.parquet")).explain()
    plan = capsys.readouterr().out
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))


def test_cli_writes_report(spark, tmp_path, monkeypatch, corpus_dir, corpus_rows):
    monkeypatch.setattr(command_line, "build_session", lambda _: spark)
    command_line.main(
        [
            "shard_placements",
            "--data-dir",
            corpus_dir,
            "--output",
            str(tmp_path / "report"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "report")).count() == len(corpus_rows)


def test_rows_differing_only_in_nested_values_or_null_positions_remain_distinct(spark):
    rows = [
        (1, None, "x", ["a, b"]),
        (1, "x", None, ["a, b"]),
        (1, "x", None, ["a", "b"]),
        (1, "x", None, [None]),
    ]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, source string, tags array<string>"
    )
    assert_same_rows(collect_rows(shard_records(docs, 2).drop("shard", "slot")), rows)
