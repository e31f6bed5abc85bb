"""Test SimHash clusters against reference fingerprints and brute-force pairwise comparison."""

import random

import pyarrow as pa
import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.llm import brute_force
from tests.llm.corpus import create_df, make_document_rows, prose
from viewtally.llm import simhash
from viewtally.llm.queries import simhash_components
from viewtally.operators.graphs import connected_components


def test_corpus_fingerprints_and_components_match_reference(
    spark, corpus_dir, corpus_rows
):
    fingerprints = [
        (doc_id, brute_force.simhash(text)) for doc_id, text, _ in corpus_rows
    ]
    components = brute_force.hamming_components((value for _, value in fingerprints), 3)
    expected = []
    for doc_id, value in fingerprints:
        member_ids = [
            other_id
            for other_id, other_value in fingerprints
            if other_value in components[value]
        ]
        expected.append(
            (
                doc_id,
                f"{value:016x}",
                min(set(member_ids) - {None}, default=None),
                len(member_ids),
            )
        )
    assert_same_rows(collect_rows(simhash_components(spark, corpus_dir)), expected)


@pytest.mark.parametrize(("max_distance", "segments"), [(3, 2), (3, 5), (4, 3)])
def test_oversized_buckets_preserve_connectivity(
    spark, monkeypatch, max_distance, segments
):
    monkeypatch.setattr(simhash, "PAGE_SIZE", 3)
    rng = random.Random(1)
    fingerprints = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(20))]
    for _ in range(500):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    signed = sorted({value - 2**63 for value in fingerprints})

    edges_df = simhash.find_hamming_edges(
        spark.createDataFrame(pa.table({"fingerprint": signed})), max_distance, segments
    )
    components = brute_force.hamming_components(signed, max_distance)
    expected = [
        (value, min(component))
        for value, component in components.items()
        if value != min(component)
    ]
    assert_same_rows(collect_rows(connected_components(edges_df)), expected)


def test_dense_cluster_yields_far_fewer_edges_than_matching_pairs(spark):
    cluster = [
        1 << high_bit | 1 << low_bit
        for high_bit in range(62)
        for low_bit in range(high_bit + 1)
    ]
    edges_df = simhash.find_hamming_edges(
        spark.createDataFrame(pa.table({"fingerprint": cluster})), 3, 2
    )
    assert len(cluster) <= edges_df.count() < 20 * len(cluster)


def test_deduplication_keeps_exactly_one_row_per_cluster(spark, any_join):
    original = prose(1, 3000)
    rows = make_document_rows(
        [
            prose(0),
            original + " Postscript.",
            original,
            original.replace("the", "THE"),
            None,
            " ",
        ]
    )
    rows += [(7, prose(7), "web")] * 3 + [
        (None, prose(7), "web"),
        (None, prose(8), "web"),
        (7, prose(9), "web"),
    ]
    expected = [rows[0], rows[1], rows[4], rows[6], rows[-2], rows[-1]]
    assert_same_rows(
        collect_rows(simhash.drop_near_duplicates(create_df(spark, rows))), expected
    )
