"""Test the distributed operators against pure-Python reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import col, count, spark_partition_id

from tests.by_hand import find_connected_components
from tests.compare import assert_same_rows, collect_rows
from tests.watch import watching
from viewtally.operators import frames, graphs, overlaps
from viewtally.operators.graphs import connected_components, page_rank
from viewtally.operators.joins import lookup_join
from viewtally.operators.offsets import missing_offsets
from viewtally.operators.ordered_scan import (
    max_fold,
    last_value_fold,
    smallest,
    sum_fold,
    with_prefix_scan,
)
from viewtally.operators.overlaps import cluster_overlapping_sets


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_prefix_scan_is_exact_across_blocks(spark, small_blocks, keys):
    rng = random.Random(0)
    rows = []
    expected = []
    values_by_key = defaultdict(list)
    for n in range(1_500):
        key = rng.choice(["hot", "hot", None, f"cold{rng.randrange(50)}"])
        value = rng.choice([None] * 9 + [n % 97 - 50])
        rows.append((key, n // 100, f"é{n:04}", value))
        preceding = values_by_key[key if keys else "all"]
        aggregates = (
            (max(preceding), min(preceding), sum(preceding), preceding[-1])
            if preceding
            else [None] * 4
        )
        expected.append((*rows[-1], *aggregates))
        preceding += [] if value is None else [value]

    shuffled = spark.createDataFrame(
        rng.sample(rows, len(rows)), "key string, major int, minor string, value bigint"
    )
    folds = {
        "top": max_fold("value"),
        "bottom": smallest("value"),
        "total": sum_fold("value"),
        "last": last_value_fold("value"),
    }
    assert_same_rows(
        collect_rows(with_prefix_scan(shuffled, keys, ["major", "minor"], **folds)),
        expected,
    )


def test_prefix_scan_distributes_hot_key_across_partitions(spark):
    df = spark.range(600_000).selectExpr(
        "'hot' AS key", "0 AS instant", "xxhash64(id) AS offset"
    )
    scanned = with_prefix_scan(
        df, ["key"], ["instant", "offset"], previous=max_fold("offset")
    )
    partition_counts = scanned.groupBy(spark_partition_id()).agg(
        count("previous").alias("rows")
    )
    assert max(partition.rows for partition in partition_counts.collect()) < 300_000


def test_missing_offsets_finds_gaps_within_and_between_blocks(spark):
    offsets = [
        -65,
        -64,
        -1,
        *range(64),
        65,
        127,
        129,
        *range(192, 256),
        2**40,
        2**63 - 1,
    ]
    records = spark.createDataFrame(
        [(0, offset, offset) for offset in offsets],
        ["log", "record_offset", "arrived_at"],
    )
    gaps = [
        (0, low + 1, high - 1, high - low - 1, high)
        for low, high in pairwise(offsets)
        if high > low + 1
    ]
    assert_same_rows(collect_rows(missing_offsets(records, ["log"])), gaps)


def test_explode_range_covers_each_number_once(spark, monkeypatch):
    monkeypatch.setattr(frames, "RANGE_PIECE", 4)
    ranges = [(1, 0), (5, 5), (-3, 4), (0, 8)]
    numbers = frames.explode_range(
        spark.createDataFrame(ranges, "a bigint, b bigint"), "n", col("a"), col("b")
    )
    assert_same_rows(
        collect_rows(numbers), [(a, b, n) for a, b in ranges for n in range(a, b + 1)]
    )


def test_only_small_tables_are_marked_for_broadcast(spark):
    large = spark.range(frames.MAX_BROADCAST_ROWS + 1)
    small = spark.range(10)
    assert frames.broadcast_if_small(large) is large
    assert frames.broadcast_if_small(small) is not small


def test_connected_components_handles_long_chains_and_cycles(spark, any_join):
    shuffled_nodes = random.Random(0).sample(range(100, 160), 60)
    edges = [
        *pairwise(range(60)),
        *pairwise(shuffled_nodes),
        (200, 201),
        (201, 202),
        (202, 200),
        (201, 200),
        (300, 300),
    ]
    roots = find_connected_components({node for edge in edges for node in edge}, edges)
    edges_df = spark.createDataFrame(edges, "a bigint, b bigint")
    components = connected_components(edges_df)
    assert_same_rows(
        collect_rows(components),
        [(node, root) for node, root in roots.items() if node != root],
    )


@pytest.mark.parametrize("max_narrow", [1, 3])
def test_overlap_clustering_handles_high_frequency_members(
    spark, monkeypatch, max_narrow
):
    monkeypatch.setattr(overlaps, "CLASSES_PER_PAGE", 5)
    rng = random.Random(max_narrow)
    sets = {
        f"s{n:02}": {-1, *rng.sample(range(600), rng.randrange(1, 12))}
        for n in range(50)
    }
    for crawler_id, num_sets in [(-2, 12), (-3, 8)]:
        for name in rng.sample(sorted(sets), num_sets):
            sets[name].add(crawler_id)
    edges = [
        (left, right)
        for left, right in combinations(sets, 2)
        if len(sets[left] & sets[right])
        >= max(2, 0.37 * min(len(sets[left]), len(sets[right])))
    ]
    roots = find_connected_components(sets, edges)
    assert 5 < len(Counter(roots.values())) < 45

    memberships = [(name, member) for name in sets for member in sets[name]]
    members = spark.createDataFrame(memberships, "set string, member bigint")
    clusters = cluster_overlapping_sets(
        frames.materialize(members), min_shared=2, min_percent=37, max_narrow=max_narrow
    )
    assert_same_rows(
        collect_rows(clusters), [(name, len(sets[name]), roots[name]) for name in sets]
    )


def test_overlap_clustering_avoids_join_explosion_from_shared_crawlers(spark):
    # Every set contains one crawler from each of two groups. Sets of 150 members need three in common, so none of them are linked.
    large_set_crawlers = spark.range(3_000).selectExpr(
        "string(id) AS set", "explode(array(-1 - id % 3, -10 - id % 5)) AS member"
    )
    small_set_crawlers = spark.range(3_000).selectExpr(
        "concat('s', id)", "explode(array(-100 - id % 3, -110 - id % 5))"
    )
    unique_members = spark.range(3_000 * 148).selectExpr("string(id % 3000)", "id")
    members = frames.materialize(
        large_set_crawlers.union(small_set_crawlers).union(unique_members)
    )
    with watching(spark) as metrics:
        clusters = collect_rows(
            cluster_overlapping_sets(members, min_shared=2, min_percent=2)
        )
    roots = {n: min(f"s{set_id}" for set_id in range(n, 3_000, 15)) for n in range(15)}
    expected = [
        row
        for n in range(3_000)
        for row in ((str(n), 150, str(n)), (f"s{n}", 2, roots[n % 15]))
    ]
    assert_same_rows(clusters, expected)
    assert metrics.most_joined_rows() <= 12_000


def test_lookup_join_distributes_hot_key_across_partitions(spark, any_join):
    skewed_df = spark.range(40_000).selectExpr(
        "if(id % 10 = 0, nullif(id % 70, 0), 5) AS key", "id"
    )
    lookup_df = spark.range(50).selectExpr("id AS key", "string(id) AS name")
    spark.conf.set("spark.sql.adaptive.enabled", False)
    try:
        joined = collect_rows(
            lookup_join(skewed_df, lookup_df, ["key"], ["id"], "left").withColumn(
                "task", spark_partition_id()
            )
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert_same_rows(
        [row[:3] for row in joined],
        collect_rows(skewed_df.join(lookup_df, "key", "left")),
    )
    assert max(Counter(row[3] for row in joined).values()) < 30_000


def test_page_rank_is_unchanged_when_hubs_are_split(spark, monkeypatch, any_join):
    monkeypatch.setattr(graphs, "EDGES_PER_PIECE", 2)
    edges = [("hub", f"leaf{n}", n + 1) for n in range(4)] + [("leaf0", "hub", 7)]
    scores = page_rank(
        spark.createDataFrame(edges, "source string, target string, weight long"),
        1,
        damping=0.5,
    )
    assert_same_rows(
        collect_rows(scores),
        [("hub", 0.26), *((f"leaf{n}", 0.17 + 0.01 * n) for n in range(4))],
    )
