"""A sharded minimal perfect hash function (Limasset et al., 2017) that indexes fingerprint and count arrays.

Each level of a shard is a bit array with a bit set wherever exactly one key hashes; colliding keys move to the next
level. A key's slot is its bit's rank (the number of preceding set bits). The function uses about 3.3 bits per key.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from viewtally.llm.kernels.arrays import (
    group_into_lists,
    list_lengths,
    mix64,
    lengths_to_offsets,
)

BITS_PER_KEY_AND_LEVEL = 2
MAX_COUNT = 2**32 - 1


def _bit_position(
    hashes: np.ndarray,
    fingerprints: np.ndarray,
    level: int,
    level_bits: np.ndarray | int,
) -> np.ndarray:
    level_hashes = mix64(
        mix64(hashes.view(np.uint64) + level) ^ fingerprints.view(np.uint64)
    )
    return (level_hashes >> 1).view(np.int64) % level_bits


def build_shard(keys: pa.Table) -> pa.Table:
    """Build a single-row index from a ``shard``'s distinct keys (``hash``, ``fingerprint``) and their ``count``."""
    hashes, fingerprints, counts = (
        keys[name].to_numpy() for name in ("hash", "fingerprint", "count")
    )
    pending = np.arange(len(keys))
    levels = []
    assigned = []
    while len(pending):
        level_bits = 64 * (BITS_PER_KEY_AND_LEVEL * len(pending) // 64 + 1)
        positions = _bit_position(
            hashes[pending], fingerprints[pending], len(levels), level_bits
        )
        levels.append(np.bincount(positions, minlength=level_bits) == 1)
        collision_free = levels[-1][positions]
        assigned.append(pending[collision_free][np.argsort(positions[collision_free])])
        pending = pending[~collision_free]
    slot_order = np.concatenate(assigned)
    shard = {
        "shard": keys["shard"][0].as_py(),
        "level_bits": [len(level) for level in levels],
        "bits": np.packbits(np.concatenate(levels), bitorder="little").tobytes(),
        "fingerprints": fingerprints[slot_order].astype("<i8").tobytes(),
        "counts": np.minimum(counts[slot_order], MAX_COUNT).astype("<u4").tobytes(),
    }
    return pa.Table.from_pylist([shard])


class CountArrays(NamedTuple):
    """Shards concatenated for single-pass lookups. ``ranks`` counts the set bits before each 64-bit cell."""

    level_bits: np.ndarray
    level_starts: np.ndarray
    cells: np.ndarray
    ranks: np.ndarray
    fingerprints: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, shards: Sequence[dict], shard_count: int) -> "CountArrays":
        """Build the lookup arrays from some or all of the ``shard_count`` shards."""

        def concat_buffers(field: str, dtype: str) -> np.ndarray:
            return np.frombuffer(b"".join(shard[field] for shard in shards), dtype)

        shards = sorted(shards, key=lambda shard: shard["shard"])
        level_bits = np.zeros(
            (
                shard_count,
                max((len(shard["level_bits"]) for shard in shards), default=0),
            ),
            np.int64,
        )
        for shard in shards:
            level_bits[shard["shard"], : len(shard["level_bits"])] = shard["level_bits"]
        level_starts = lengths_to_offsets(level_bits.ravel())[:-1].reshape(
            level_bits.shape
        )
        cells = concat_buffers("bits", "<u8")
        ranks = lengths_to_offsets(np.bitwise_count(cells))
        return cls(
            level_bits,
            level_starts,
            cells,
            ranks,
            concat_buffers("fingerprints", "<i8"),
            concat_buffers("counts", "<u4"),
        )

    def slots(self, hashes: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        """Return each key's slot. An unknown key maps to -1 or to a stored key's slot (a false positive)."""
        shard_count, num_levels = self.level_bits.shape
        shards = hashes % shard_count
        slots = np.full(len(hashes), -1)
        pending = np.arange(len(hashes))
        for level in range(num_levels):
            pending = pending[self.level_bits[shards[pending], level] > 0]
            positions = _bit_position(
                hashes[pending],
                fingerprints[pending],
                level,
                self.level_bits[shards[pending], level],
            )
            cell, bit = np.divmod(
                self.level_starts[shards[pending], level] + positions, 64
            )
            prefix_bits = self.cells[cell] << (63 - bit).astype(np.uint64)
            is_set = prefix_bits >> 63 == 1
            slots[pending[is_set]] = (
                self.ranks[cell] + np.bitwise_count(prefix_bits) - 1
            )[is_set]
            pending = pending[~is_set]
        return slots

    def probe(self, hashes: pa.Array, fingerprints: pa.Array) -> np.ndarray:
        """Look up the count for each key, returning 0 for unknown keys."""
        fingerprints = fingerprints.to_numpy()
        slots = self.slots(hashes.to_numpy(), fingerprints)
        matches = np.flatnonzero(slots >= 0)
        matches = matches[self.fingerprints[slots[matches]] == fingerprints[matches]]
        counts = np.zeros(len(slots), np.int64)
        counts[matches] = self.counts[slots[matches]]
        return counts

    def positions_reaching(self, key_lists: pa.Array, min_count: int) -> pa.Array:
        """For each list of keys, return the positions of those with a count of at least ``min_count``."""
        offsets = lengths_to_offsets(list_lengths(key_lists))
        matches = np.flatnonzero(
            self.probe(*key_lists.flatten().flatten()) >= min_count
        )
        list_indices = np.searchsorted(offsets, matches, "right") - 1
        return group_into_lists(
            (matches - offsets[list_indices]).astype(np.int32),
            list_indices,
            len(key_lists),
        )
