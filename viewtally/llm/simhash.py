"""Near-duplicate detection using SimHash and multi-index hashing (Norouzi et al., 2012).

Fingerprints within a small Hamming distance are even closer in at least one of their segments. Each distinct
fingerprint therefore probes a small Hamming ball around each segment, and candidates are verified against
the full distance. Two 32-bit segments keep buckets to a few entries even with billions of documents.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    expr,
    get,
    greatest,
    isnull,
    lit,
    pmod,
    size,
    struct,
    transform,
    xxhash64,
)

from viewtally.llm.expressions import ascii_lower, bind_once, split_words
from viewtally.llm.kernels.fingerprints import majority_bits, spanning_stars
from viewtally.llm.records import ROW_KEY, join_source_rows, select_with_row_key
from viewtally.operators.frames import materialize, with_columns_once
from viewtally.operators.graphs import connected_components
from viewtally.operators.joins import lookup_join

# To limit skew, oversized buckets are split across tasks in pages of about this many fingerprints.
PAGE_SIZE = 256
_BUCKET_COLUMNS = ["segment", "bucket"]


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Compute each row's ``fingerprint``: the bits set in over half of its ASCII-lowercased shingles' XXH64 hashes.

    Text with fewer than ``shingle_words`` words forms a single shingle. Null or blank text has fingerprint 0.
    """

    def hash_shingles(words: Column) -> Column:
        def hash_shingle(first_word: Column, i: Column) -> Column:
            return xxhash64(
                concat_ws(
                    " ",
                    first_word,
                    *(get(words, i + offset) for offset in range(1, shingle_words)),
                )
            )

        return transform(
            F.slice(words, 1, greatest(size(words) - (shingle_words - 1), lit(1))),
            hash_shingle,
        )

    hashes = bind_once(split_words(ascii_lower(col("text"))), hash_shingles)
    hashed_docs = with_columns_once(
        select_with_row_key(docs, "doc_id", "text"), hashes=hashes
    )
    return hashed_docs.select(
        ROW_KEY,
        "doc_id",
        arrow_udf(majority_bits, "long")("hashes").alias("fingerprint"),
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, segments: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size``.

    Fingerprints within Hamming distance ``max_distance`` are connected. ``component_id`` is the smallest id in the
    connected component, or null if all its ids are null. Null and blank texts are clustered like any others.
    Duplicate rows are preserved and counted. ``segments`` affects performance but not the result.
    """
    fingerprints_df, groups = _cluster_fingerprints(
        docs, shingle_words, max_distance, segments
    )
    return lookup_join(
        fingerprints_df, groups.drop("keeper"), ["fingerprint"], [ROW_KEY], "left"
    ).selectExpr(
        "doc_id",
        "fingerprint",
        "coalesce(component_id, doc_id) AS component_id",
        "coalesce(component_size, 1) AS component_size",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, segments: int = 2
) -> DataFrame:
    """Keep only the row with the smallest id in each of the ``near_duplicate_groups``, breaking ties by row key."""
    fingerprints_df, groups = _cluster_fingerprints(
        docs, shingle_words, max_distance, segments
    )
    joined = lookup_join(
        fingerprints_df,
        groups.select("fingerprint", "keeper"),
        ["fingerprint"],
        [ROW_KEY],
        "left",
    )
    return join_source_rows(
        docs,
        joined.selectExpr(
            f"coalesce(keeper, {ROW_KEY}) AS {ROW_KEY}", "0 AS repeat"
        ).distinct(),
    )


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int, segments: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-row fingerprints and a fingerprint-to-component mapping that omits singletons (most rows)."""
    fingerprints_df = materialize(fingerprints(docs, shingle_words))
    sort_key = struct(isnull("doc_id"), "doc_id", ROW_KEY)
    nodes = materialize(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("n")
        )
    )
    roots = connected_components(
        find_hamming_edges(nodes.select("fingerprint"), max_distance, segments)
    )
    root_lookup = roots.union(roots.select("root", "root").distinct()).toDF(
        "fingerprint", "root"
    )
    members = nodes.join(root_lookup, "fingerprint", "left").filter(
        "n > 1 OR root IS NOT NULL"
    )
    members = materialize(members.withColumn("root", coalesce("root", "fingerprint")))
    components = members.groupBy("root").agg(
        F.min("first")["doc_id"].alias("component_id"),
        F.min("first")[ROW_KEY].alias("keeper"),
        F.sum("n").alias("component_size"),
    )
    groups = lookup_join(
        members.select("fingerprint", "root"),
        materialize(components),
        ["root"],
        ["fingerprint"],
    )
    return fingerprints_df, materialize(groups.drop("root"))


def find_hamming_edges(
    fingerprints_df: DataFrame, max_distance: int, segments: int
) -> DataFrame:
    """Return edges with the same connectivity as all pairs of distinct fingerprints within ``max_distance`` bits.

    Pairs are never exploded into rows: each probe joins to a whole bucket page, and each batch of verified
    neighbours is contracted to star graphs before being shuffled.
    """
    probe_masks = _hamming_balls(max_distance, segments)
    entries = _assign_buckets(
        fingerprints_df,
        [
            (segment_mask, flip_mask)
            for segment_mask, flip_mask in probe_masks
            if flip_mask == 0
        ],
    )
    page_counts = entries.groupBy(*_BUCKET_COLUMNS).agg(
        ceil(F.count("*") / PAGE_SIZE).alias("pages")
    )
    skewed_buckets = materialize(page_counts.filter("pages > 1"))

    def with_page_count(df: DataFrame) -> DataFrame:
        return lookup_join(
            df, skewed_buckets, _BUCKET_COLUMNS, ["fingerprint"], "left"
        ).fillna({"pages": 1})

    bucket_index = (
        with_page_count(entries)
        .groupBy(*_BUCKET_COLUMNS, pmod(xxhash64("fingerprint"), "pages").alias("page"))
        .agg(collect_list("fingerprint").alias("members"))
    )
    probes = with_page_count(_assign_buckets(fingerprints_df, probe_masks)).withColumn(
        "page", expr("explode(sequence(0, pages - 1))")
    )
    matches = expr(
        f"filter(members, other -> bit_count(other ^ fingerprint) BETWEEN 1 AND {max_distance})"
    )
    neighbours = probes.join(bucket_index, [*_BUCKET_COLUMNS, "page"]).select(
        "fingerprint", matches.alias("near")
    )
    return neighbours.filter("size(near) > 0").mapInArrow(
        spanning_stars, "node long, root long"
    )


def _hamming_balls(max_distance: int, segments: int) -> list[tuple[int, int]]:
    """Return the (segment mask, flip mask) pairs that enumerate each segment's Hamming ball.

    The sum of (radius + 1) over all segments is ``max_distance + 1``, so no matching pair can exceed every radius.
    """
    if not (0 <= max_distance < 64 and 1 <= segments <= 64):
        raise ValueError("max_distance must be 0 to 63, and segments 1 to 64")
    bit_values = [*(2**bit for bit in range(63)), -(2**63)]
    probe_masks = []
    for segment in range(segments):
        bits = bit_values[64 * segment // segments : 64 * (segment + 1) // segments]
        radius = (max_distance - segment) // segments
        probe_masks += [
            (sum(bits), sum(flipped))
            for count in range(radius + 1)
            for flipped in combinations(bits, count)
        ]
    return probe_masks


def _assign_buckets(
    fingerprints_df: DataFrame, probe_masks: list[tuple[int, int]]
) -> DataFrame:
    """Explode each fingerprint into its probe buckets, skipping higher buckets so each bucket pair is probed once."""
    masks_sql = ", ".join(
        f"struct({segment_mask}L, {flip_mask}L)"
        for segment_mask, flip_mask in probe_masks
    )
    return (
        fingerprints_df.selectExpr(
            "fingerprint", f"inline(array({masks_sql})) AS (segment, flip)"
        )
        .selectExpr(
            "fingerprint", "segment", "(fingerprint & segment) ^ flip AS bucket"
        )
        .filter("bucket <= (fingerprint & segment)")
    )
