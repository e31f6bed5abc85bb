"""Tests that validate each pipeline stage's output against that stage's input."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.compare import assert_same_rows, collect_rows
from tests.llm import brute_force
from viewtally.llm.decontamination import find_contamination
from viewtally.llm.mixing import mix_report
from viewtally.llm.quality import judge_quality
from viewtally.llm.queries import MIXTURE
from viewtally.llm.tables import read_corpus_table


@pytest.fixture(scope="module")
def tables(spark, corpus_dir, tmp_path_factory):
    """Run the pipeline and return the input documents followed by each stage's output."""
    output_dir = tmp_path_factory.mktemp("pipeline")
    shards_df = corpus_pipeline.run_pipeline(spark, corpus_dir, str(output_dir))
    stage_dfs = [
        spark.read.parquet(f"{output_dir}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    return [read_corpus_table(spark, corpus_dir, "documents"), *stage_dfs, shards_df]


def collect_doc_ids(docs):
    return collect_rows(docs.select("doc_id"))


def test_intermediate_stages_preserve_schema(tables):
    assert [table.dtypes for table in tables[1:-1]] == [tables[0].dtypes] * 4


def test_quality_filter_drops_rejected_documents(tables):
    assert_same_rows(
        collect_doc_ids(tables[1]),
        collect_doc_ids(judge_quality(tables[0]).filter("kept")),
    )


def test_deduplication_keeps_lowest_id_per_cluster(tables):
    fingerprints = [
        (doc_id, brute_force.simhash(text))
        for doc_id, text, _ in collect_rows(tables[1])
    ]
    clusters = set(
        brute_force.hamming_components((value for _, value in fingerprints), 3).values()
    )
    expected_ids = [
        (
            min(
                {doc_id for doc_id, value in fingerprints if value in cluster} - {None},
                default=None,
            ),
        )
        for cluster in clusters
    ]
    assert len(expected_ids) < len(fingerprints)
    assert_same_rows(collect_doc_ids(tables[2]), expected_ids)


def test_decontamination_drops_contaminated_documents(spark, corpus_dir, tables):
    clean_ids = collect_doc_ids(
        find_contamination(
            tables[2], read_corpus_table(spark, corpus_dir, "benchmark")
        ).filter("n_hit = 0")
    )
    assert len(clean_ids) < tables[2].count()
    assert_same_rows(collect_doc_ids(tables[3]), clean_ids)


def test_document_repeat_counts_match_mix_report(tables):
    repeat_counts = collect_rows(
        mix_report(tables[3], MIXTURE).selectExpr("doc_id", "taken div size")
    )
    assert {count for _, count in repeat_counts} == {0, 1, 2, 3}
    assert_same_rows(
        collect_doc_ids(tables[4]),
        [(doc_id,) for doc_id, count in repeat_counts for _ in range(count)],
    )


def test_sharding_preserves_rows_and_assigns_unique_contiguous_slots(tables):
    assert_same_rows(
        collect_rows(tables[5].drop("shard", "slot")), collect_rows(tables[4])
    )
    assignments = collect_rows(tables[5].select("shard", "slot"))
    shard_sizes = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, slot) for shard in range(40) for slot in range(shard_sizes[shard])
    ]


def test_empty_corpus_produces_no_shards(spark, corpus_dir, tmp_path):
    for name in ("documents", "benchmark"):
        read_corpus_table(spark, corpus_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect() == []
