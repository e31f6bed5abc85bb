"""Test source token targets against an iterative reallocation reference, and the proportions of the mix."""

from collections import Counter, defaultdict
from itertools import accumulate, cycle

import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.llm import brute_force
from tests.llm.corpus import create_df
from viewtally.llm import records
from viewtally.llm.mixing import Mixture, mix_documents, mix_report
from viewtally.llm.queries import source_mix


def make_documents_by_source(**counts):
    sources = [source for source, count in counts.items() for _ in range(count)]
    return [
        (doc_id, "word " * (1 + doc_id % 9), source)
        for doc_id, source in enumerate(sources)
    ]


def test_corpus_targets_and_sampled_tokens_match_reference(
    spark, corpus_dir, corpus_rows
):
    source_sizes, max_doc_size = Counter(), 0
    for _, text, source in corpus_rows:
        source_sizes[source] += len(brute_force.words(text))
        max_doc_size = max(max_doc_size, len(brute_force.words(text)))
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source)),
            cycle((5, 2, 1)),
        )
    )
    targets = brute_force.compute_source_targets(
        source_sizes, weights, source_sizes.total(), 3
    )
    report = collect_rows(source_mix(spark, corpus_dir))

    expected = [
        (row[0], len(brute_force.words(row[1])), source_sizes[row[2]], targets[row[2]])
        for row in corpus_rows
    ]
    assert_same_rows([row[:4] for row in report], expected)
    assert all(
        sampled_tokens in (0, size, 2 * size, 3 * size)
        for _, size, _, _, sampled_tokens, _ in report
    )
    for source, target in targets.items():
        source_rows = [row for row in report if row[5] == source]
        assert sum(row[4] for row in source_rows) == pytest.approx(
            target, abs=max(row[1] for row in source_rows) + 0.1 * target
        )
    assert sum(row[4] for row in report) == pytest.approx(
        source_sizes.total(), abs=max_doc_size / 2
    )


def test_every_prefix_of_the_mix_matches_target_proportions(
    spark, small_blocks, any_join
):
    rows = make_documents_by_source(web=900, books=200, rare=10, unwanted=50)
    mixture = Mixture(
        {"web": 1, "books": 2, "rare": 5, "absent": 9}, budget=0.5, max_epochs=2
    )
    mix = mix_documents(create_df(spark, rows), mixture).orderBy("mix_offset").collect()

    source_sizes = Counter()
    for _, text, source in rows:
        source_sizes[source] += len(text.split())
    targets = brute_force.compute_source_targets(
        source_sizes, defaultdict(int, mixture.weights), source_sizes.total() / 2, 2
    )
    assert [row.mix_offset for row in mix] == list(
        accumulate((len(row.text.split()) for row in mix[:-1]), initial=0)
    )
    sampled_tokens = Counter()
    for row in mix:
        sampled_tokens[row.source] += len(row.text.split())
        progress = sampled_tokens.total() / sum(targets.values())
        assert all(
            abs(sampled_tokens[source] - progress * target) < 20
            for source, target in targets.items()
        )
    assert (
        sampled_tokens["rare"] == 2 * source_sizes["rare"]
        and sampled_tokens["unwanted"] == 0
    )
    assert len({(row.doc_id, row.epoch) for row in mix}) == len(mix)
    web_doc_ids = [row.doc_id for row in mix if row.source == "web"]
    assert web_doc_ids != sorted(web_doc_ids)


def test_mix_is_independent_of_row_order(spark, small_blocks):
    rows = make_documents_by_source(a=150, b=40) + [(None, "no id", None)] * 30
    mixture = Mixture({"a": 1, "b": 1, None: 1})
    baseline = collect_rows(mix_report(create_df(spark, rows), mixture))
    assert_same_rows(
        collect_rows(mix_report(create_df(spark, rows[::-1]).repartition(7), mixture)),
        baseline,
    )
    assert sum(row[-1] for row in baseline if row[2] is None) == 3 * 60


def test_heavily_duplicated_rows_are_sampled_individually(spark, monkeypatch):
    monkeypatch.setattr(records, "REPEATS_PER_TASK", 16)
    rows = [(1, "same", "a")] * 300 + [(doc_id, "other", "b") for doc_id in range(100)]
    mixed_df = mix_documents(create_df(spark, rows), Mixture((1, 3)), with_order=False)
    assert Counter(source for _, _, source in collect_rows(mixed_df)) == {
        "a": 100,
        "b": 300,
    }


@pytest.mark.parametrize(
    "settings",
    [{"weights": ()}, {"weights": (1, -1)}, {"weights": (1,), "max_epochs": 0}],
)
def test_rejects_invalid_mixture_settings(settings):
    with pytest.raises(ValueError):
        Mixture(**settings)
