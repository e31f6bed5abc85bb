"""Tests for benchmark decontamination against a SQL join of all passages, brute force and hand-computed cases."""

import random
from fractions import Fraction

import pyarrow as pa
import pytest

from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.llm.brute_force import find_contaminated_positions, sliding_windows
from tests.llm.corpus import create_df, make_document_rows, prose
from viewtally.llm import decontamination
from viewtally.llm.decontamination import (
    ContainmentCriteria,
    drop_contaminated,
    find_contamination,
)
from viewtally.llm.queries import benchmark_hits

BENCHMARK_SCHEMA = pa.schema({"item_id": pa.string(), "text": pa.string()})
LETTERS = "a b c d e f g h i j k l"


def test_benchmark_hits_match_sql(spark, corpus_dir, any_join):
    hits_df = benchmark_hits(spark, corpus_dir)
    assert_matches_sql(hits_df, corpus_dir, "benchmark_hits")
    assert 0 < hits_df.filter("contaminated").count() < 200


@pytest.mark.parametrize(
    ("shingle_words", "bloom_cells"), [(4, 2**16), (1, 1), (12, 2)]
)
def test_reports_hit_spans_and_item_ids(spark, monkeypatch, shingle_words, bloom_cells):
    monkeypatch.setattr(decontamination, "MAX_BLOOM_CELLS", bloom_cells)
    items = [
        ("long", LETTERS),
        ("twin", LETTERS[2:-2]),
        ("short", "Élan, VITAL!"),
        (None, "solo"),
        ("none", "--"),
    ]
    cases = [
        ("x A-b,c.d e\nf_g h i j y", [(1, 11)], ["long"]),
        (f"{LETTERS} x {LETTERS[4:]}", [(0, 12), (13, 23)], ["long", "twin"]),
        ("a b c d e f g h i", [], []),
        ("j i h g f e d c b a", [], []),
        ("a b c d e x g h i j k l", [], []),
        ("Élan vital Élan vital élan vital", [(0, 4)], ["short"]),
        ("Élan", [], []),
        ("vital solo", [(1, 2)], []),
        (None, [], []),
    ]
    docs = create_df(spark, make_document_rows(text for text, _, _ in cases))
    rows = (
        find_contamination(
            docs, create_df(spark, items, BENCHMARK_SCHEMA), shingle_words=shingle_words
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [(list(map(tuple, row.hit_spans)), row.item_ids) for row in rows] == [
        case[1:] for case in cases
    ]
    assert [(row.n_words, row.n_hit) for row in rows[:3]] == [
        (12, 10),
        (23, 22),
        (9, 0),
    ]


def test_drops_only_contaminated_rows_when_ids_are_duplicated(spark, any_join):
    clean_rows = [
        (1, prose(1), "web"),
        (None, prose(2), None),
        (3, None, "web"),
        (3, None, "web"),
    ]
    docs = create_df(
        spark,
        [
            *clean_rows,
            (1, f"{prose(3, 20_000)} {LETTERS}", "web"),
            (None, LETTERS, None),
        ],
    )
    assert_same_rows(
        collect_rows(
            drop_contaminated(
                docs, create_df(spark, [("item", LETTERS)], BENCHMARK_SCHEMA)
            )
        ),
        clean_rows,
    )


def test_empty_benchmark_produces_no_hits(spark):
    hits_df = find_contamination(
        create_df(spark, make_document_rows([LETTERS])),
        create_df(spark, [], BENCHMARK_SCHEMA),
    )
    assert collect_rows(hits_df) == [(0, 12, 0, [], [])]


def apply_random_edits(words: list[str], rng: random.Random) -> list[str]:
    """Return a copy of ``words`` with up to three random insertions, deletions or substitutions."""
    words = words.copy()
    for _ in range(rng.randrange(4)):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = ["x"] * rng.randrange(2)
    return words


@pytest.mark.parametrize(
    ("window_words", "width", "share", "drift"),
    [(10, 2, "0.7", 0), (None, 3, "0.6", 2), (None, 4, "0.28", 99)],
)
def test_partial_containment_matches_brute_force(
    spark, window_words, width, share, drift
):
    rng = random.Random(5)
    vocabulary = LETTERS.split()
    items = {
        f"item{length}": rng.choices(vocabulary, k=length)
        for length in (2, 5, 9, 16, 28)
    }

    def generate_padding() -> list[str]:
        return rng.choices(vocabulary, k=rng.choice((0, 1, 12)))

    texts = [
        " ".join(
            generate_padding() + apply_random_edits(item, rng) + generate_padding()
        )
        for item in items.values()
        for _ in range(12)
    ]
    texts += [None, "", texts[-1]]

    def find_expected_positions(item: list[str], text: str | None) -> set[int]:
        windows = sliding_windows(item, min(window_words or len(item), len(item)))
        return set().union(
            *(
                find_contaminated_positions(text, window, width, Fraction(share), drift)
                for window in windows
            )
        )

    benchmark_df = create_df(
        spark,
        [(name, " ".join(item)) for name, item in items.items()],
        BENCHMARK_SCHEMA,
    )
    docs = create_df(spark, make_document_rows(texts))
    containment = ContainmentCriteria(float(share), drift)
    rows = (
        find_contamination(docs, benchmark_df, window_words, width, containment)
        .orderBy("doc_id")
        .collect()
    )
    for text, row in zip(texts, rows, strict=True):
        expected = {
            name: positions
            for name, item in items.items()
            if (positions := find_expected_positions(item, text))
        }
        assert {
            position for span in row.hit_spans for position in range(*span)
        } == set().union(*expected.values())
        assert row.item_ids == sorted(expected)
    assert 20 < sum(row.n_hit > 0 for row in rows) < len(texts) - 2


def test_detects_edited_item_but_ignores_scattered_words(spark, any_join):
    scattered_row = (0, "a b c x x x x d e f x x x x g h i x x x x j k l", "web")
    docs = create_df(
        spark,
        [
            scattered_row,
            (1, "a b c d e x f g h i j k l", "web"),
            (2, "a b c d e x g h i j k l", "web"),
        ],
    )
    clean_df = drop_contaminated(
        docs,
        create_df(spark, [("item", LETTERS)], BENCHMARK_SCHEMA),
        None,
        2,
        ContainmentCriteria(0.7, max_drift=1),
    )
    assert collect_rows(clean_df) == [scattered_row]


@pytest.mark.parametrize(("share", "drift"), [(0, 0), (1.1, 0), (1, -1)])
def test_rejects_invalid_containment_criteria(share, drift):
    with pytest.raises(ValueError, match="min_share"):
        ContainmentCriteria(share, drift)
