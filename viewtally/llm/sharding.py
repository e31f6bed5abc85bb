"""Sharding by weighted rendezvous hashing (Thaler and Ravishankar, 1998; Schindelhauer and Schomaker, 2005).

Each record goes to the shard with the highest score for its key. A score depends only on the key and the shard's
own id and weight, so adding, removing or reweighting one shard moves records only into or out of that shard.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    lit,
    ln,
    map_entries,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from viewtally.llm.expressions import bind_once, literal_map
from viewtally.llm.records import ROW_KEY, join_source_rows, ledger
from viewtally.operators.ordered_scan import sum_fold, with_prefix_scan

ShardSpec = int | Mapping[int, float]


def shard_for_key(key: Column, shards: ShardSpec) -> Column:
    """Return the shard id for a key. ``shards`` is either a shard count or a mapping of shard id to weight.

    A shard's expected fraction of the keys is proportional to its weight. Keys are hashed as strings, so widening
    their type does not change assignments. Null is a valid key.
    """
    weights = dict.fromkeys(range(shards), 1) if isinstance(shards, int) else shards
    if not weights or min(weights.values()) <= 0:
        raise ValueError(
            "there must be at least one shard, and every weight must be positive"
        )

    def select_shard(key_hash: Column) -> Column:
        def score_shard(shard: Column) -> Column:
            uniform = (
                shiftrightunsigned(xxhash64(key_hash, shard.key), 12) + 0.5
            ) / 2**52
            return struct(
                (-shard.value / ln(uniform)).alias("score"), shard.key.alias("shard")
            )

        return array_max(
            transform(
                map_entries(literal_map(weights, "map<int, double>")), score_shard
            )
        ).shard

    return bind_once(xxhash64(key.cast("string")), select_shard)


def assign_shard_slots(
    df: DataFrame, shards: ShardSpec, *columns: Column | str, key: str = "doc_id"
) -> DataFrame:
    """Return each row's ``shard``, its contiguous zero-based ``slot`` in that shard, and the given ``columns``.

    Slots are ordered by a hash of the whole row, which is pseudorandom but reproducible. Duplicate rows are spread
    within one shard. Each shard is numbered in parallel. Text is only hashed, so its content is unrestricted.
    """
    entries = ledger(df, *columns, shard_for_key(col(key), shards).alias("shard"))
    sort_keys = [xxhash64(ROW_KEY, "repeat"), ROW_KEY, "repeat"]
    return with_prefix_scan(
        entries, ["shard"], sort_keys, slot=sum_fold(lit(1))
    ).fillna({"slot": 0})


def shard_records(df: DataFrame, shards: ShardSpec, key: str = "doc_id") -> DataFrame:
    """Add the ``shard`` and ``slot`` columns from ``assign_shard_slots`` to every row."""
    return join_source_rows(
        df, assign_shard_slots(df, shards, key=key), "shard", "slot"
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write the output of ``shard_records`` to a new directory as Parquet, partitioned by shard and sorted by slot."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)
