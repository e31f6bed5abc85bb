"""Test shard assignment against a rendezvous hashing reference, and key movement after resharding."""

import math
import struct
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql.functions import col

from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import create_df, make_document_rows
from viewtally.llm import records
from viewtally.llm.queries import shard_placements
from viewtally.llm.sharding import shard_for_key, shard_records, write_shards


def compute_rendezvous_shard(key, shard_count):
    key_hash = 42 if key is None else xxhash.xxh64_intdigest(str(key).encode(), 42)
    seed = xxhash.xxh64_intdigest(struct.pack("<Q", key_hash), 42)
    return max(
        range(shard_count),
        key=lambda shard: xxhash.xxh64_intdigest(struct.pack("<i", shard), seed),
    )


def assert_contiguous_slots(placements):
    slots_by_shard = defaultdict(list)
    for shard, slot in placements:
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_corpus_placements_match_reference(
    spark, corpus_dir, corpus_rows, small_blocks
):
    placements = collect_rows(shard_placements(spark, corpus_dir))
    expected = []
    for doc_id, text, _ in corpus_rows:
        data = (text or "").encode()
        expected.append(
            (
                doc_id,
                len(data) + 16,
                zlib.crc32(data),
                "key",
                *(compute_rendezvous_shard(doc_id, n) for n in (40, 41)),
            )
        )
    assert_same_rows([row[:5] + row[6:] for row in placements], expected)
    assert_contiguous_slots(row[4:6] for row in placements)


def test_shard_sizes_follow_weights_and_resharding_moves_minimal_keys(spark):
    weights = {3: 1, 10: 2, 11: 5}
    layouts = [weights, weights | {12: 2}, {3: 1, 11: 5}, weights | {3: 4}]
    before, after_add, after_remove, after_reweight = zip(
        *collect_rows(
            spark.range(40_000)
            .select(*(shard_for_key(col("id"), layout) for layout in layouts))
            .toDF(*"abcd")
        ),
        strict=True,
    )
    assert all(
        math.isclose(count, 5000 * weights[shard], rel_tol=0.05)
        for shard, count in Counter(before).items()
    )

    def count_moves(after):
        return Counter(
            (old, new) for old, new in zip(before, after, strict=True) if old != new
        )

    assert {new for _, new in count_moves(after_add)} == {12} and count_moves(
        after_add
    ).total() == pytest.approx(8000, rel=0.05)
    assert {old for old, _ in count_moves(after_remove)} == {10}
    assert {new for _, new in count_moves(after_reweight)} == {3}


def test_hot_key_is_numbered_in_chunks_and_written_in_slot_order(
    spark, small_blocks, monkeypatch, tmp_path
):
    monkeypatch.setattr(records, "REPEATS_PER_TASK", 16)
    rows = (
        make_document_rows(map(str, range(200)))
        + [(7, "same", "web")] * 100
        + [(None, str(n), None) for n in range(100)]
    )
    sharded_df = shard_records(create_df(spark, rows), 5)
    placements = collect_rows(sharded_df)
    assert_same_rows([row[:3] for row in placements], rows)
    assert_contiguous_slots(row[3:] for row in placements)
    assert_same_rows(
        collect_rows(shard_records(create_df(spark, rows[::-1]).repartition(3), 5)),
        placements,
    )

    write_shards(sharded_df, str(tmp_path / "shards"))
    for shard, count in Counter(row[3] for row in placements).items():
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(count))


@pytest.mark.parametrize("shards", [0, {1: 1, 2: 0}])
def test_rejects_invalid_shard_count_or_weights(spark, shards):
    with pytest.raises(ValueError):
        shard_for_key(col("doc_id"), shards)
