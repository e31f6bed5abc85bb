"""Helpers for hashing and for converting between Arrow list arrays and flat NumPy arrays."""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2**20
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MULTIPLIERS[1]
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_lengths(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def group_into_lists(
    values: pa.Array | np.ndarray, parent_indices: np.ndarray, list_count: int
) -> pa.Array:
    """Group ``values`` into lists by ``parent_indices``, which must be sorted in ascending order."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(parent_indices, minlength=list_count)).astype(
            np.int32
        ),
        values,
    )


def apply_in_slices(
    func: Callable[[pa.Array], pa.Array], rows: pa.Array, row_bytes: np.ndarray
) -> pa.Array:
    """Apply ``func`` to row-aligned slices of about 1 MiB to bound memory use and improve cache locality."""
    boundaries = (
        np.flatnonzero(np.diff(np.cumsum(row_bytes, dtype=np.int64) // SLICE_BYTES)) + 1
    )
    return pa.concat_arrays(
        [func(rows[start:end]) for start, end in pairwise([0, *boundaries, len(rows)])]
    )
