"""Record key hashing that matches the broker's default partitioner."""

import struct
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.types import IntegerType

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The 32-bit MurmurHash2 seed and multiplier used by the broker's clients.
SEED = 0x9747B28C
MULTIPLIER = 0x5BD1E995


def key_hash(key: str) -> Column:
    """Compute the MurmurHash2 of the UTF-8 bytes in column ``key``, with the sign bit cleared.

    A record's partition is this value modulo the number of partitions. A UDF is needed because Spark's built-in
    hash is MurmurHash3. Keys repeat often, so each distinct key is hashed once per Arrow batch.
    """
    return arrow_udf(_hash_keys, IntegerType())(col(key).cast("binary"))


def _hash_keys(keys: pa.Array) -> pa.Array:
    encoded = keys.dictionary_encode()
    hashes = [_murmur2(key) & 0x7FFFFFFF for key in encoded.dictionary.to_pylist()]
    return pa.array(hashes, pa.int32()).take(encoded.indices)


def _murmur2(key: bytes) -> int:
    word_count, tail_bytes = divmod(len(key), 4)
    value = SEED ^ len(key)
    for word in map(_mix_block, struct.unpack_from(f"<{word_count}I", key)):
        value = _mix_block(value) ^ _mix_block(word ^ (word >> 24))
    if tail_bytes:
        value = _mix_block(value ^ int.from_bytes(key[-tail_bytes:], "little"))
    value = _mix_block(value ^ (value >> 13))
    return value ^ (value >> 15)


def _mix_block(value: int) -> int:
    return (value * MULTIPLIER) & 0xFFFFFFFF
