"""Positions and hashes of word shingles, prefiltered within each task by a Bloom filter."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from viewtally.llm.kernels.arrays import group_into_lists, mix64
from viewtally.llm.kernels.words import TokenizedTexts, map_words

# A hash's low bits select a 64-bit cell of the filter; the six bits at each shift select a bit within that cell.
BLOOM_SHIFTS = (34, 40, 46, 52, 58)


def shingle_postings(
    texts: pa.Array, widths: Sequence[int], bloom: np.ndarray | None = None
) -> pa.Array:
    """Return each text's ``n_words`` and ``postings``: the ``position``, ``width`` and hash of every ``shingle``.

    ``widths`` are the shingle sizes in words. The number of cells in ``bloom`` must be a power of two.
    """

    def build_postings(words: TokenizedTexts) -> pa.Array:
        hashes = words.hashes()
        shingles = np.zeros_like(hashes)
        chunks = [np.zeros((3, 0), np.int64)]
        for width in range(1, max(widths, default=0) + 1):
            last_word_hashes = hashes[width - 1 :]
            shingles = mix64(shingles[: len(last_word_hashes)]) + last_word_hashes
            if width in widths:
                positions = (
                    np.arange(len(shingles))
                    if bloom is None
                    else _probe_bloom_filter(bloom, shingles)
                )
                positions = positions[
                    positions + width <= words.offsets[words.owners(positions) + 1]
                ]
                chunks.append(
                    np.stack(
                        [
                            positions,
                            np.full_like(positions, width),
                            shingles[positions].view(np.int64),
                        ]
                    )
                )
        table = np.hstack(chunks)
        positions, width, shingle = np.ascontiguousarray(table[:, np.argsort(table[0])])
        text_indices = words.owners(positions)
        postings = pa.StructArray.from_arrays(
            [positions - words.offsets[text_indices], width, shingle],
            ["position", "width", "shingle"],
        )
        posting_lists = group_into_lists(postings, text_indices, len(words.counts))
        return pa.StructArray.from_arrays(
            [words.counts, posting_lists], ["n_words", "postings"]
        )

    return map_words(build_postings, texts)


def _probe_bloom_filter(bloom: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    cells = bloom[(hashes & (len(bloom) - 1)).view(np.int64)]
    candidates = np.flatnonzero(cells)
    for shift in BLOOM_SHIFTS:
        candidates = candidates[
            (cells[candidates] >> ((hashes[candidates] >> shift) & 63)) & 1 == 1
        ]
    return candidates
