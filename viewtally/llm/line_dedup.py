"""Remove boilerplate lines shared by many documents, such as menus and footers, without joining on lines.

Distinct lines are counted by a 128-bit hash. Each shard has a minimal perfect hash that indexes a fingerprint array
and a count array (about 12.5 bytes per line), which are probed for each line's document frequency. Most lines occur
in only one document and need not be stored: a lookup miss already shows that the line is not common.
"""

import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    arrow_udf,
    btrim,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    inline,
    isnotnull,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from viewtally.llm.expressions import WHITE_SPACE, ascii_lower, bind_once, split_lines
from viewtally.llm.kernels.perfect_hash import MAX_COUNT, CountArrays, build_shard
from viewtally.llm.records import (
    ROW_KEY,
    select_with_row_key,
    restore_input_columns,
    alias_input_columns,
)
from viewtally.operators.frames import (
    broadcast_if_small,
    materialize,
    with_columns_once,
)
from viewtally.session import get_shuffle_partitions

LINES_PER_SHARD = 1_000_000
PROBES_PER_GROUP = 2_000_000
MAX_BROADCAST_BYTES = 64 * 2**20
_SHARD_SCHEMA = "shard long, level_bits array<long>, bits binary, fingerprints binary, counts binary"


@dataclass(frozen=True)
class LineIndex:
    """Document frequencies of lines found in at least ``least_count`` documents. ``shards`` has one row per shard."""

    shards: DataFrame
    shard_count: int
    least_count: int

    def size_in_bytes(self) -> int:
        sizes = (
            octet_length(name).cast("long")
            for name in ("bits", "fingerprints", "counts")
        )
        return self.shards.agg(F.sum(sum(sizes))).first()[0] or 0


def index_lines(
    docs: DataFrame, min_length: int = 1, least_count: int = 2
) -> LineIndex:
    """Build an index of the number of rows containing each line key of at least ``min_length`` code points."""
    keys = array_distinct(
        F.filter(_line_keys(col("text")), lambda key: length(key) >= min_length)
    )
    counts_df = (
        docs.select(inline(transform(keys, _hash_line_key)))
        .groupBy("hash", "fingerprint")
        .count()
    )
    counts_df = materialize(counts_df.filter(col("count") >= least_count))
    shard_count = max(
        math.ceil(counts_df.count() / LINES_PER_SHARD),
        get_shuffle_partitions(docs.sparkSession),
    )
    sharded_df = counts_df.withColumn("shard", pmod("hash", lit(shard_count)))
    return LineIndex(
        materialize(
            sharded_df.groupBy("shard").applyInArrow(build_shard, _SHARD_SCHEMA)
        ),
        shard_count,
        least_count,
    )


def drop_common_lines(
    docs: DataFrame,
    min_documents: int = 10,
    min_length: int = 1,
    index: LineIndex | None = None,
) -> DataFrame:
    """Remove common lines from each row's ``text``, and add ``n_lines`` (before removal) and ``n_dropped``.

    A line's key is the line with whitespace trimmed and A-Z lowercased. Every occurrence of a line is removed if its
    key has at least ``min_length`` code points and appears in at least ``min_documents`` rows; duplicate rows count
    separately. A null or empty text counts as one empty line, and nulls are preserved. Pass an ``index`` to use
    precomputed counts from this or another corpus.
    """
    if not (index.least_count if index else 1) <= min_documents <= MAX_COUNT:
        raise ValueError(
            f"the index cannot tell which lines are in {min_documents} documents"
        )
    index = index or index_lines(docs, min_length, least_count=min(min_documents, 2))
    rows = select_with_row_key(docs, *alias_input_columns(docs), "text")
    probe_index = (
        _probe_broadcast_index
        if index.size_in_bytes() <= MAX_BROADCAST_BYTES
        else _probe_sharded_index
    )
    flagged_df = probe_index(rows, index, min_documents)

    def rebuild_text(lines: Column) -> Column:
        positions = array_except(sequence(lit(0), size(lines) - 1), "common")
        return array_join(transform(positions, lambda position: lines[position]), "\n")

    output_columns = {
        "text": when(isnotnull("text"), bind_once(split_lines("text"), rebuild_text)),
        "n_lines": size(split_lines("text")).cast("long"),
        "n_dropped": size("common").cast("long"),
    }
    return restore_input_columns(
        docs, flagged_df.withColumns(output_columns), *output_columns
    )


def _line_keys(text: Column) -> Column:
    return transform(
        split_lines(ascii_lower(text)), lambda line: btrim(line, lit(WHITE_SPACE))
    )


def _hash_line_key(key: Column) -> Column:
    return struct(
        xxhash64(key).alias("hash"), xxhash64(lit(1), key).alias("fingerprint")
    )


def _probe_broadcast_index(rows: DataFrame, index: LineIndex, least: int) -> DataFrame:
    """Add the positions of the ``common`` lines, broadcasting the index to avoid a shuffle."""
    arrays = CountArrays.of(index.shards.toArrow().to_pylist(), index.shard_count)
    arrays_bc = rows.sparkSession.sparkContext.broadcast(tuple(arrays))
    probe_udf = arrow_udf(
        lambda keys: CountArrays(*arrays_bc.value).positions_reaching(keys, least),
        "array<int>",
    )
    hashed_df = with_columns_once(
        rows, keys=transform(_line_keys(col("text")), _hash_line_key)
    )
    return hashed_df.withColumn("common", probe_udf("keys"))


def _probe_sharded_index(rows: DataFrame, index: LineIndex, least: int) -> DataFrame:
    """Add the positions of the ``common`` lines when the index is too large to broadcast.

    Line hashes are shuffled to their shard, and only the hits are joined back. To handle skew, probes are salted and
    each shard is replicated once per ``PROBES_PER_GROUP`` probes, so a hot key adds replicas instead of larger groups.
    """
    shard_count = index.shard_count

    def find_hits(probes: pa.Table, shards: pa.Table) -> pa.Table:
        counts = CountArrays.of(shards.to_pylist(), shard_count).probe(
            probes["hash"], probes["fingerprint"]
        )
        return probes.select([ROW_KEY, "pos"]).filter(pa.array(counts >= least))

    probes_df = rows.select(
        ROW_KEY, posexplode(transform(_line_keys(col("text")), _hash_line_key))
    )
    shard = pmod("col.hash", lit(shard_count)).alias("shard")
    probes_df = materialize(
        probes_df.select(
            ROW_KEY, "pos", "col.*", shard, monotonically_increasing_id().alias("id")
        )
    )
    replica_counts_df = probes_df.groupBy("shard").agg(
        ceil(count("*") / PROBES_PER_GROUP).alias("copies")
    )
    replica_counts_df = broadcast_if_small(materialize(replica_counts_df))
    salted_df = (
        probes_df.join(replica_counts_df, "shard")
        .withColumn("copy", pmod(xxhash64("id"), "copies"))
        .drop("id", "copies")
    )
    replicas_df = index.shards.join(replica_counts_df, "shard").withColumn(
        "copy", expr("explode(sequence(0, copies - 1))")
    )
    cogrouped = salted_df.groupBy("shard", "copy").cogroup(
        replicas_df.groupBy("shard", "copy")
    )
    hits_df = cogrouped.applyInArrow(find_hits, salted_df.select(ROW_KEY, "pos").schema)
    common_df = hits_df.groupBy(ROW_KEY).agg(collect_set("pos").alias("common"))
    return rows.join(common_df, ROW_KEY, "left").withColumn(
        "common", coalesce("common", array())
    )
