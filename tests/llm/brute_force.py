"""Brute-force reference implementations of the corpus operators, processing one text or pair at a time."""

import re
from collections import Counter
from collections.abc import Iterable, Mapping
from fractions import Fraction
from itertools import combinations

import xxhash


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def simhash(text: str | None, shingle_size: int = 3) -> int:
    tokens = [word.encode().lower() for word in words(text)]
    starts = range(max(len(tokens) - shingle_size + 1, 1) if tokens else 0)
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(tokens[start : start + shingle_size]), 42)
        for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def hamming_components(
    fingerprints: Iterable[int], max_distance: int
) -> dict[int, frozenset[int]]:
    """Map each fingerprint to its connected component, using all-pairs Hamming distances."""
    components = {fingerprint: {fingerprint} for fingerprint in fingerprints}
    for left, right in combinations(components, 2):
        if ((left ^ right) % 2**64).bit_count() <= max_distance and components[
            left
        ] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {
        fingerprint: frozenset(component)
        for fingerprint, component in components.items()
    }


def compute_quality_counts(text: str | None) -> tuple[int, int, int, int, int, bool]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:], strict=False))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            start + i
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for i in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    is_rejected = len(tokens) < 50 or 100 * n_repeated > 50 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        is_rejected,
    )


def find_known_secrets(text: str | None) -> list[tuple[str, int, int]]:
    rules = (
        (
            "assign",
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            12,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    )
    spans = [
        (secret_type, *match.span())
        for secret_type, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def sliding_windows(items: list, length: int) -> list[list]:
    return [items[start : start + length] for start in range(len(items) - length + 1)]


def find_contaminated_positions(
    text: str | None,
    window: list[str],
    shingle_size: int,
    min_share: Fraction,
    max_drift: int,
) -> set[int]:
    """Return the word positions covered by passages of ``text`` that match the benchmark window.

    A passage matches if it contains at least ``min_share`` of the window's shingles, each within ``max_drift``
    positions of its offset in the window.
    """
    shingle_size = min(shingle_size, len(window))
    window_shingles = sliding_windows(window, shingle_size)
    positions = set()
    for start, passage in enumerate(sliding_windows(words(text), len(window))):
        passage_shingles = sliding_windows(passage, shingle_size)
        n_matched = sum(
            shingle in passage_shingles[max(i - max_drift, 0) : i + max_drift + 1]
            for i, shingle in enumerate(window_shingles)
        )
        if n_matched >= min_share * len(window_shingles):
            positions.update(range(start, start + len(window)))
    return positions


def compute_source_targets(
    sizes: Mapping, weights: Mapping, budget: float, max_epochs: int
) -> dict:
    """Allocate the budget by weight, capping sources at ``max_epochs`` and iteratively redistributing the excess."""
    targets = {}
    while uncapped := [
        source for source in sizes if source not in targets and weights[source]
    ]:
        budget_per_weight = (budget - sum(targets.values())) / sum(
            weights[source] for source in uncapped
        )
        over_cap = [
            source
            for source in uncapped
            if budget_per_weight * weights[source] > max_epochs * sizes[source]
        ]
        targets |= {source: max_epochs * sizes[source] for source in over_cap}
        if not over_cap:
            targets |= {
                source: budget_per_weight * weights[source] for source in uncapped
            }
    return {source: float(targets.get(source, 0)) for source in sizes}
