"""Iterative graph algorithms on edge tables. Every iteration is checkpointed to the shared folder."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
)

from viewtally.operators.frames import broadcast_if_small, cached, materialize
from viewtally.operators.joins import lookup_join
from viewtally.session import get_shuffle_partitions

# A high-degree node's outgoing edges are split into chunks of about this size, and its score is replicated to each.
EDGES_PER_PIECE = 100_000


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node`` in ``edges`` (``source``, ``target``, ``weight``).

    Scores sum to 1, so the rank mass lost to damping and dangling nodes is derived from a single observed
    total and redistributed uniformly.
    Edges are partitioned by source once; only scores are exchanged in each iteration.
    """
    edges = materialize(edges)
    out_edges = edges.selectExpr("source AS node", "weight", "1 AS edges")
    endpoints_by_node = out_edges.union(edges.selectExpr("target", "0", "0")).groupBy(
        "node"
    )
    node_stats = endpoints_by_node.agg(
        expr("sum(weight) AS total"),
        expr(f"sum(edges) div {EDGES_PER_PIECE} + 1 AS pieces"),
    )
    nodes = materialize(node_stats.withColumn("id", monotonically_increasing_id()))
    node_count = nodes.count()
    if node_count == 0:
        return nodes.select("node", lit(0.0).alias("score"))

    num_partitions = min(
        get_shuffle_partitions(edges.sparkSession),
        (edges.count() + node_count) // EDGES_PER_PIECE + 1,
    )
    edges_by_source = materialize(_build_indexed_edges(edges, nodes)).repartition(
        num_partitions, "id", "piece"
    )
    scores = nodes.select("id", "pieces", lit(1 / node_count).alias("score"))
    with cached(edges_by_source.sortWithinPartitions("id", "piece")) as cached_edges:
        for _ in range(iterations):
            observation = Observation()
            replicated_scores = scores.selectExpr(
                "id", "explode(sequence(0, pieces - 1)) AS piece", "score"
            )
            contributions = materialize(
                cached_edges.join(
                    broadcast_if_small(replicated_scores, node_count), ["id", "piece"]
                )
                .groupBy(col("target_id").alias("id"), "pieces")
                .agg((damping * F.sum(col("share") * col("score"))).alias("score"))
                .observe(observation, F.sum("score").alias("total"))
            )
            teleport_score = (1 - observation.get["total"]) / node_count
            scores = contributions.withColumn("score", col("score") + teleport_score)
    return nodes.join(scores, "id").select("node", "score")


def _build_indexed_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Key edges by source ``id`` and chunk (``piece``), with normalized weight (``share``) and the target's ``pieces``."""
    targets = nodes.selectExpr("node AS target", "id AS target_id", "pieces")
    indexed_edges = lookup_join(
        edges, nodes.withColumnRenamed("node", "source"), ["source"], ["target"]
    ).selectExpr(
        "id",
        "pmod(xxhash64(target), pieces) AS piece",
        "weight / total AS share",
        "target",
    )
    # Zero-weight self-loops keep nodes without incoming edges in every aggregation.
    self_loops = nodes.selectExpr(
        "id", "0L AS piece", "0D AS share", "id AS target_id", "pieces"
    )
    return (
        lookup_join(indexed_edges, targets, ["target"], ["id"])
        .drop("target")
        .unionByName(self_loops)
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` has two columns of comparable nodes. Large-star and small-star steps (Kiveris et al., 2014)
    alternate until the graph is a set of stars. A chain's length is roughly halved in each iteration.
    """
    current_edges = _canonicalize_edges(
        edges.select(greatest(*edges.columns), least(*edges.columns))
    )
    while True:
        neighbourhoods = materialize(
            current_edges.union(current_edges.select("root", "node"))
            .groupBy("node")
            .agg(
                least("node", F.min("root")).alias("smallest"),
                count("*").alias("degree"),
            )
        )
        if neighbourhoods.filter("smallest < node AND degree > 1").isEmpty():
            return current_edges
        current_edges = _small_star(_large_star(current_edges, neighbourhoods))


def _large_star(edges: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    root_minimums = neighbourhoods.selectExpr("node AS root", "smallest")
    return _canonicalize_edges(
        lookup_join(edges, root_minimums, ["root"], ["node"]).select("node", "smallest")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = materialize(
        edges.groupBy("node").agg(F.min("root").alias("smallest"))
    )
    return _canonicalize_edges(
        lookup_join(edges, min_neighbours, ["node"], ["root"])
        .select("root", "smallest")
        .union(min_neighbours)
    )


def _canonicalize_edges(pairs: DataFrame) -> DataFrame:
    return materialize(pairs.toDF("node", "root").filter("root < node").distinct())
