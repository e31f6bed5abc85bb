"""Term extraction for lexicons and classifiers: lowercased words, plus stems that match their inflections."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from viewtally.llm.kernels.arrays import group_into_lists, mix64
from viewtally.llm.kernels.words import TokenizedTexts, map_words

STEM_BYTES = (7, 5, 4)
_NON_ASCII_PUNCTUATION = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{3003}]"
_LOW_BITS_MASK = 2**18 - 1


def _normalize_texts(texts: pa.Array) -> pa.Array:
    return pc.utf8_lower(pc.replace_substring_regex(texts, _NON_ASCII_PUNCTUATION, " "))


def _extract_terms(words: TokenizedTexts) -> list[np.ndarray]:
    """Return the whole-word and stem hashes, ordered from most to least specific."""
    return [
        hashes.view(np.int64)
        for hashes in (words.hashes(), *map(words.stem_hashes, STEM_BYTES))
    ]


def word_terms(text: str) -> list[int]:
    """Return the whole-word term hashes of ``text``."""
    return (
        TokenizedTexts(_normalize_texts(pa.array([text])))
        .hashes()
        .view(np.int64)
        .tolist()
    )


def all_terms(texts: pa.Array) -> pa.Array:
    """Return the term hashes of each text, including duplicates."""

    def build_term_lists(words: TokenizedTexts) -> pa.Array:
        terms = np.column_stack(_extract_terms(words))
        return pa.ListArray.from_arrays(
            (words.offsets * terms.shape[1]).astype(np.int32), terms.ravel()
        )

    return map_words(build_term_lists, _normalize_texts(texts))


def family_of(texts: pa.Array) -> pa.Array:
    """Return the MinHash of each text's word trigrams, which near-duplicates are likely to share."""

    def compute_minhash(words: TokenizedTexts) -> pa.Array:
        hashes = words.hashes()
        words_remaining = (
            np.repeat(words.offsets[1:], words.counts) - np.arange(len(hashes)) - 1
        )
        trigrams = hashes
        for shift in (1, 2):
            trigrams = mix64(trigrams) + np.roll(hashes, -shift) * (
                words_remaining >= shift
            )
        minhashes = np.zeros(len(words.counts), np.uint64)
        has_words = words.counts > 0
        minhashes[has_words] = np.minimum.reduceat(
            trigrams, words.offsets[:-1][has_words]
        )
        return pa.array(minhashes.view(np.int64))

    return map_words(compute_minhash, texts)


def count_vocabulary_terms(texts: pa.Array, vocabulary: Sequence[int]) -> pa.Array:
    """Return each text's ``n_words`` and ``hits``: a ``count`` per ``term`` (an index into the sorted ``vocabulary``).

    Each word is counted once, under its most specific term that is in the vocabulary.
    """
    vocab_hashes = np.array(vocabulary, np.int64)
    prefilter = np.zeros(_LOW_BITS_MASK + 1, bool)
    prefilter[vocab_hashes & _LOW_BITS_MASK] = True

    def count_terms(words: TokenizedTexts) -> pa.Array:
        term_ids = np.full(words.offsets[-1], -1)
        for terms in reversed(_extract_terms(words)):
            positions = np.flatnonzero(prefilter[terms & _LOW_BITS_MASK])
            positions = positions[np.isin(terms[positions], vocab_hashes)]
            term_ids[positions] = np.searchsorted(vocab_hashes, terms[positions])
        positions = np.flatnonzero(term_ids >= 0)
        text_term_keys, counts = np.unique(
            (words.owners(positions) << 32) | term_ids[positions], return_counts=True
        )
        hits = pa.StructArray.from_arrays(
            [text_term_keys.astype(np.int32), counts], ["term", "count"]
        )
        hit_lists = group_into_lists(hits, text_term_keys >> 32, len(words.counts))
        return pa.StructArray.from_arrays(
            [words.counts, hit_lists], ["n_words", "hits"]
        )

    return map_words(count_terms, _normalize_texts(texts))


def match_patterns(texts: pa.Array, patterns: Sequence[str]) -> pa.Array:
    """For each text, return whether each RE2 pattern occurs in it. RE2 runs in linear time on any input."""
    matches = np.array(
        [
            pc.match_substring_regex(texts.fill_null(""), pattern)
            for pattern in patterns
        ],
        bool,
    )
    return group_into_lists(
        matches.T.ravel(), np.repeat(np.arange(len(texts)), len(patterns)), len(texts)
    )
