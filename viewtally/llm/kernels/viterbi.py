"""Viterbi decoding for a hidden Markov model, vectorized over a batch of sequences."""

import numpy as np
import pyarrow as pa

from viewtally.llm.kernels.arrays import list_lengths, lengths_to_offsets


def viterbi_decode(
    sequences: pa.Array,
    start: np.ndarray,
    transitions: np.ndarray,
    emissions: np.ndarray,
) -> pa.Array:
    """Return the most likely state sequence for each symbol sequence. Ties resolve to the lowest state index.

    Parameters are log probabilities: ``start[state]``, ``transitions[state, next state]``, ``emissions[symbol, state]``.
    """
    lengths = list_lengths(sequences)
    symbols = sequences.flatten().to_numpy()
    offsets = lengths_to_offsets(lengths)
    longest_first = np.argsort(-lengths)
    start_offsets = offsets[longest_first]
    active_counts = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=0))
    )

    scores = np.tile(start, (len(lengths), 1))
    backpointers = np.zeros((len(symbols), len(start)), np.int8)
    for step, num_active in enumerate(active_counts):
        positions = start_offsets[:num_active] + step
        if step:
            path_scores = scores[:num_active, :, None] + transitions
            backpointers[positions], scores[:num_active] = path_scores.argmax(
                axis=1
            ), path_scores.max(axis=1)
        scores[:num_active] += emissions[symbols[positions]]

    states = np.zeros(len(symbols), np.int32)
    current_states = scores.argmax(axis=1)
    for step in reversed(range(len(active_counts))):
        num_active = active_counts[step]
        positions = start_offsets[:num_active] + step
        states[positions] = current_states[:num_active]
        current_states[:num_active] = backpointers[positions, states[positions]]
    return pa.ListArray.from_arrays(offsets.astype(np.int32), states)
