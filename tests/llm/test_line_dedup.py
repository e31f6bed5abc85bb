"""Tests for line deduplication against SQL, with broadcast and sharded lookups, and for the perfect hash."""

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_matches_sql, collect_rows
from tests.llm.corpus import create_df, make_document_rows
from viewtally.llm import line_dedup
from viewtally.llm.kernels.perfect_hash import CountArrays, build_shard
from viewtally.llm.line_dedup import drop_common_lines, index_lines
from viewtally.llm.queries import deduplicated_lines


@pytest.fixture(params=["in place", "at the shards"])
def any_probing(request, monkeypatch):
    if request.param == "at the shards":
        monkeypatch.setattr(line_dedup, "MAX_BROADCAST_BYTES", -1)
        monkeypatch.setattr(line_dedup, "LINES_PER_SHARD", 50)
        monkeypatch.setattr(line_dedup, "PROBES_PER_GROUP", 500)


def test_deduplicated_lines_match_sql(spark, corpus_dir, any_probing):
    assert_matches_sql(
        deduplicated_lines(spark, corpus_dir), corpus_dir, "deduplicated_lines"
    )


def test_threshold_uses_document_frequency_not_occurrence_count(spark, any_probing):
    texts = [
        "Menu\nown\n\nÉ",
        " MENU\r\nown\nown\nown\n\né",
        "\né\nmenu\t\nMenu",
        "menu",
        "",
        None,
    ]
    deduplicated_df = drop_common_lines(
        create_df(spark, make_document_rows(texts)), min_documents=3
    ).orderBy("doc_id")
    assert collect_rows(deduplicated_df.select("text", "n_lines", "n_dropped")) == [
        ("own\n\nÉ", 4, 1),
        ("own\nown\nown\n\né", 6, 1),
        ("\né", 4, 2),
        ("", 1, 1),
        ("", 1, 0),
        (None, 1, 0),
    ]


def test_index_is_reusable_across_corpora_and_thresholds(spark):
    index = index_lines(create_df(spark, make_document_rows(["a\nb\nc", "a\nb", "a"])))
    other_docs = create_df(spark, make_document_rows(["a\nb\nc\nd"]))
    deduplicated_texts = [
        drop_common_lines(other_docs, threshold, index=index).first().text
        for threshold in (2, 3, 4)
    ]
    assert deduplicated_texts == ["c\nd", "b\nc\nd", "a\nb\nc\nd"]
    with pytest.raises(ValueError):
        drop_common_lines(other_docs, 1, index=index)


def test_broadcast_lookup_avoids_shuffle(spark, capsys):
    drop_common_lines(create_df(spark, make_document_rows(["a", "a"]))).explain()
    assert "Exchange" not in capsys.readouterr().out


def test_hash_is_minimal_perfect_and_compact():
    rng = np.random.default_rng(0)
    hashes, fingerprints = rng.integers(-(2**63), 2**63, (2, 50_000))
    hashes[:100] = hashes[0]
    keys = pa.table(
        {
            "hash": hashes,
            "fingerprint": fingerprints,
            "count": np.arange(50_000),
            "shard": hashes % 3,
        }
    )
    shards = [
        build_shard(keys.filter(hashes % 3 == shard)).to_pylist()[0]
        for shard in (2, 0, 1)
    ]
    arrays = CountArrays.of(shards, 3)
    assert sorted(arrays.slots(hashes, fingerprints)) == list(range(50_000))
    assert arrays.probe(keys["hash"], keys["fingerprint"]).tolist() == list(
        range(50_000)
    )
    assert not arrays.probe(keys["hash"], pa.array(fingerprints ^ 1)).any()
    assert 8 * arrays.cells.nbytes < 3.5 * 50_000
