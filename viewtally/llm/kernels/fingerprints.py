"""Bitwise majority voting and edge contraction kernels for SimHash."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from viewtally.llm.kernels.arrays import (
    apply_in_slices,
    list_lengths,
    lengths_to_offsets,
)


def majority_bits(hash_lists: pa.Array) -> pa.Array:
    """For each list of 64-bit hashes, return the bits that are set in more than half of them."""
    return apply_in_slices(_majority_bits, hash_lists, 8 * list_lengths(hash_lists))


def _majority_bits(hash_lists: pa.Array) -> pa.Array:
    lengths = list_lengths(hash_lists)
    non_empty = lengths > 0
    starts = lengths_to_offsets(lengths)[:-1][non_empty]
    hashes = hash_lists.flatten().to_numpy()
    fingerprints = np.zeros(len(lengths), np.int64)
    for bit in range(64):
        votes = np.add.reduceat((hashes >> bit) & 1, starts)
        fingerprints[non_empty] |= (2 * votes > lengths[non_empty]).astype(
            np.int64
        ) << bit
    return pa.array(fingerprints)


def spanning_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each batch of adjacency lists to one (node, root) edge per node, preserving connected components."""
    for batch in batches:
        sources, neighbours = batch.columns
        endpoints = [
            np.repeat(sources.to_numpy(), list_lengths(neighbours)),
            neighbours.flatten().to_numpy(),
        ]
        nodes, edges = np.unique(np.concatenate(endpoints), return_inverse=True)
        edges = edges.reshape(2, -1)
        roots = np.arange(len(nodes))
        while (edges := edges[:, edges[0] != edges[1]]).size:
            np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
            while (roots != roots[roots]).any():
                roots = roots[roots]
            edges = roots[edges]
        yield pa.record_batch({"node": nodes, "root": nodes[roots]})
