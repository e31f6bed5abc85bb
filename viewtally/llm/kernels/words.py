"""Vectorized word tokenization and hashing. A word is a run of digits, ASCII letters and non-ASCII characters."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from viewtally.llm.kernels.arrays import (
    GOLDEN_GAMMA,
    apply_in_slices,
    mix64,
    lengths_to_offsets,
)

# Byte lookup table that lowercases A-Z and maps word separators to 0.
_BYTE_NORMALIZATION_TABLE = np.array(
    [
        byte if byte > 127 or chr(byte).isalnum() else 0
        for byte in bytes(range(256)).lower()
    ],
    np.uint8,
)
_PREFIX_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


class TokenizedTexts:
    """The flattened words of a batch of texts. Text ``n`` spans words ``offsets[n]`` up to ``offsets[n + 1]``."""

    def __init__(self, texts: pa.Array):
        padded = pc.binary_join_element_wise(
            "", texts.cast(pa.string()).fill_null(""), " "
        )
        text_starts = lengths_to_offsets(pc.binary_length(padded).to_numpy())
        normalized = np.pad(
            _BYTE_NORMALIZATION_TABLE[
                np.frombuffer(padded.buffers()[2], np.uint8, text_starts[-1])
            ],
            (0, 8),
        )
        boundaries = np.flatnonzero(np.diff(normalized != 0)) + 1
        self._starts = boundaries[::2]
        self._lengths = boundaries[1::2] - boundaries[::2]
        self._eight_bytes_at = np.ndarray(
            len(normalized) - 7, "<u8", normalized, strides=1
        )
        self.offsets = np.searchsorted(self._starts, text_starts)
        self.counts = np.diff(self.offsets)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word in ``positions``."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word, computed in 8-byte chunks."""
        hashes = mix64(self._bytes(self._starts, self._lengths))
        long_words = np.flatnonzero(self._lengths > 8)
        chunk_counts = (self._lengths[long_words] - 1) // 8
        chunk_starts = lengths_to_offsets(chunk_counts)[:-1]
        word_indices = np.repeat(long_words, chunk_counts)
        byte_offsets = 8 * (
            np.arange(len(word_indices)) - np.repeat(chunk_starts, chunk_counts) + 1
        )
        chunks = self._bytes(
            self._starts[word_indices] + byte_offsets,
            self._lengths[word_indices] - byte_offsets,
        )
        hashes[long_words] += np.add.reduceat(
            mix64(chunks + byte_offsets.astype(np.uint64) * GOLDEN_GAMMA), chunk_starts
        )
        return hashes

    def stem_hashes(self, stem_bytes: int) -> np.ndarray:
        """Hash the first ``stem_bytes`` bytes (at most 8) of each word. Shorter words get their whole-word hash."""
        stems = self._bytes(self._starts, np.minimum(self._lengths, stem_bytes))
        return mix64(stems + (self._lengths >= stem_bytes) * GOLDEN_GAMMA)

    def _bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self._eight_bytes_at[starts] & _PREFIX_MASKS[np.minimum(lengths, 8)]


def map_words(func: Callable[[TokenizedTexts], pa.Array], texts: pa.Array) -> pa.Array:
    """Tokenize ``texts`` in slices and apply ``func`` to each slice, producing one value per text."""
    return apply_in_slices(
        lambda batch: func(TokenizedTexts(batch)),
        texts,
        pc.binary_length(texts).fill_null(0).to_numpy(),
    )
