"""Exact clustering of sets by overlap, without an all-pairs join on high-degree members.

Two sets are linked if their overlap meets the smaller set's threshold (``need``). Most members are low-degree
(*narrow*): they belong to few sets, so the self-join yields a bounded number of rows per membership. A high-degree
(*wide*) member, such as a crawler that visits every postcode, would pair all sets. Three exact steps avoid that:

* Equivalence classes. Sets with the same wide members are compared as one, using their lowest threshold.
* Prefix filtering. A class with threshold n can exclude its n - 1 highest-degree members from candidate
  generation, as they cannot form a link alone. They are only used to verify pairs found through other members.
* Anchoring. A class with remaining wide members is first tested against the largest class that contains one of
  them. Classes linked to the same anchor are already in the same component and are not compared.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    count,
    explode,
    expr,
    lit,
    negative,
    xxhash64,
)

from viewtally.operators.frames import materialize, union_by_name
from viewtally.operators.graphs import connected_components
from viewtally.operators.joins import lookup_join
from viewtally.operators.ordered_scan import sum_fold, with_prefix_scan

MAX_NARROW_SETS = 32
# Classes sharing a wide member are salted into buckets of about this size to spread the join across tasks.
CLASSES_PER_PAGE = 1_000

_PAIR_COLUMNS = ["set", "partner", "need"]


def cluster_overlapping_sets(
    memberships: DataFrame,
    min_shared: int,
    min_percent: int,
    max_narrow: int = MAX_NARROW_SETS,
) -> DataFrame:
    """Return each ``set`` with its ``size`` and ``root``, the minimum set ID in its connected component.

    ``memberships`` must hold distinct, materialized rows of ``set`` and ``member``. A link requires an overlap of
    ``min_shared`` members and ``min_percent`` of the smaller set. ``max_narrow`` affects only performance.
    """
    min_overlap = expr(
        f"greatest({min_shared}, (count(*) * {min_percent} + 99) div 100) AS need"
    )
    sizes = materialize(
        memberships.groupBy("set").agg(expr("count(*) AS size"), min_overlap)
    )
    degrees = materialize(
        memberships.groupBy("member")
        .agg(count("*").alias("degree"))
        .filter("degree > 1")
    )
    shared = materialize(
        lookup_join(
            lookup_join(memberships, degrees, ["member"], ["set"]),
            sizes,
            ["set"],
            ["member"],
        )
    )
    narrow_df = shared.filter(f"degree <= {max_narrow}")
    wide_df = shared.filter(f"degree > {max_narrow}")
    pair_counts = (
        _join_larger_sets(narrow_df, narrow_df, ["member"])
        .groupBy(*_PAIR_COLUMNS)
        .count()
    )
    links = (
        pair_counts.filter("count >= need")
        if wide_df.isEmpty()
        else _links_with_wide_members(materialize(pair_counts), wide_df)
    )
    roots = connected_components(links.select("set", "partner")).withColumnRenamed(
        "node", "set"
    )
    return sizes.join(roots, "set", "left").selectExpr(
        "set", "size", "coalesce(root, set) AS root"
    )


def _join_larger_sets(
    probes: DataFrame, memberships: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Return one row per member that a probe set shares with a larger set, breaking size ties by set ID."""
    partners = memberships.selectExpr(
        *join_keys, "set AS partner", "size AS partner_size"
    )
    is_smaller = "size < partner_size OR (size = partner_size AND set < partner)"
    return probes.join(partners, join_keys).filter(is_smaller).select(*_PAIR_COLUMNS)


def _filter_shared_members(candidates: DataFrame, memberships: DataFrame) -> DataFrame:
    return candidates.join(
        memberships.selectExpr("set AS partner", "member"),
        ["partner", "member"],
        "left_semi",
    )


def _verify_candidate_pairs(
    pair_counts: DataFrame, deferred_df: DataFrame, wide_df: DataFrame
) -> DataFrame:
    """Return the pairs that meet their threshold, also counting ``deferred_df`` members for those below it."""
    deferred_counts = materialize(
        deferred_df.groupBy("set").agg(count("*").alias("reserve"))
    )
    candidates = lookup_join(pair_counts, deferred_counts, ["set"], ["partner"]).filter(
        "count < need AND count + reserve >= need"
    )
    deferred_matches = _filter_shared_members(
        candidates.join(deferred_df.select("set", "member"), "set"), wide_df
    )
    updated_counts = deferred_matches.groupBy(*_PAIR_COLUMNS).agg(
        (F.max("count") + count("*")).alias("count")
    )
    return union_by_name(pair_counts, updated_counts).filter("count >= need")


def _links_with_wide_members(narrow_counts: DataFrame, wide_df: DataFrame) -> DataFrame:
    """Return all links involving a narrow member, plus enough wide-only links to preserve connectivity.

    A class is represented by its smallest set. If wide members alone link it to any set, they also link it to every
    set in both classes. Such classes are therefore internally connected, and linking their representatives suffices.
    """
    signature = (
        bit_xor(xxhash64(lit(half), "member")).alias(f"half{half}") for half in (0, 1)
    )
    set_signatures = materialize(
        wide_df.groupBy("set", "size", "need").agg(
            *signature, count("*").alias("wide_members")
        )
    )
    representatives = materialize(
        set_signatures.groupBy("half0", "half1").agg(
            expr("min(struct(size, set)).set AS partner")
        )
    )
    classes = materialize(
        lookup_join(set_signatures, representatives, ["half0", "half1"], ["set"])
    )
    representative_sets = classes.filter("set = partner")
    class_links = materialize(
        _class_links(
            lookup_join(wide_df, representative_sets.select("set"), ["set"], ["member"])
        )
    )
    linked_classes = class_links.select(
        explode(array("set", "partner")).alias("partner")
    )
    connected_classes = materialize(
        union_by_name(
            linked_classes,
            representative_sets.filter("wide_members >= need").select("partner"),
        ).distinct()
    )
    return union_by_name(
        _verify_candidate_pairs(narrow_counts, wide_df, wide_df),
        class_links,
        lookup_join(classes, connected_classes, ["partner"], ["set"]),
    )


def _class_links(wide_df: DataFrame) -> DataFrame:
    ranked = with_prefix_scan(
        materialize(wide_df),
        ["set"],
        [negative("degree"), "member"],
        wider=sum_fold(lit(1)),
    )
    wide_df = materialize(
        ranked.withColumn("is_aside", expr("coalesce(wider, 0) < need - 1"))
    )
    anchor_links = materialize(_anchor_links(wide_df))
    pair_counts = materialize(
        _matches_across_anchors(wide_df, anchor_links).groupBy(*_PAIR_COLUMNS).count()
    )
    return union_by_name(
        anchor_links,
        _verify_candidate_pairs(pair_counts, wide_df.filter("is_aside"), wide_df),
    )


def _anchor_links(wide_df: DataFrame) -> DataFrame:
    """Link each set to the largest set containing one of its prefix members, if their overlap meets the threshold."""
    max_per_member = wide_df.groupBy("member").agg(
        expr("max(struct(size, set)) AS holder")
    )
    largest_sets = materialize(
        max_per_member.selectExpr(
            "member", "holder.size AS holder_size", "holder.set AS holder"
        )
    )
    anchors = materialize(
        lookup_join(wide_df.filter("NOT is_aside"), largest_sets, ["member"], ["set"])
        .groupBy("set")
        .agg(expr("max(struct(holder_size, holder)).holder AS partner"))
        .filter("set != partner")
    )
    shared_members = _filter_shared_members(
        lookup_join(wide_df, anchors, ["set"], ["member"]), wide_df
    )
    return shared_members.groupBy(*_PAIR_COLUMNS).count().filter("count >= need")


def _matches_across_anchors(wide_df: DataFrame, anchor_links: DataFrame) -> DataFrame:
    """Join sets on wide members, skipping pairs already connected through the same anchor."""
    salt = expr(f"pmod(xxhash64(set), degree div {CLASSES_PER_PAGE} + 1) AS page")
    with_anchors = lookup_join(
        wide_df, anchor_links.select("set", "partner"), ["set"], ["member"], "left"
    )
    salted_df = materialize(
        with_anchors.select(
            *wide_df.columns, coalesce("partner", "set").alias("anchor"), salt
        )
    )
    member_salts = materialize(salted_df.select("member", "page").distinct())
    prefix_members = (
        salted_df.filter("NOT is_aside")
        .drop("page")
        .withColumnRenamed("anchor", "own_anchor")
    )
    probes = (
        lookup_join(prefix_members, member_salts, ["member"], ["set"])
        .join(
            salted_df.select("member", "page", "anchor").distinct(), ["member", "page"]
        )
        .filter("anchor != own_anchor")
    )
    return _join_larger_sets(probes, salted_df, ["member", "page", "anchor"])
