"""Test quality counts against a Python reference, verdicts against labels, and accuracy estimates on simulated votes."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, sha1

from tests.compare import assert_same_rows, collect_rows, read_table_rows
from tests.llm import brute_force
from tests.llm.corpus import create_df, make_document_rows, prose
from viewtally.llm.quality import (
    drop_low_quality,
    estimate_accuracies,
    judge_quality,
    text_signals,
)
from viewtally.llm.queries import quality_verdicts


def test_corpus_counts_match_reference_and_verdicts_match_labels(
    spark, corpus_dir, corpus_rows
):
    verdicts = collect_rows(quality_verdicts(spark, corpus_dir))
    expected = [
        (doc_id, *brute_force.compute_quality_counts(text))
        for doc_id, text, _ in corpus_rows
    ]
    assert_same_rows([row[:7] for row in verdicts], expected)
    assert not any(base_failed and kept for *_, base_failed, kept, _ in verdicts)

    labels = {
        doc_id: quality for doc_id, quality, _ in read_table_rows(corpus_dir, "labels")
    }
    assert (
        np.mean(
            [
                row[7] == labels[row[0]]
                for row in verdicts
                if row[0] in labels and not row[6]
            ]
        )
        > 0.99
    )


def test_counts_repeated_words_in_overlapping_and_adjacent_ngrams(spark):
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices(["a", "b", "c", "A"], k=length))
        for length in range(40)
        for _ in range(5)
    ]
    texts += ["a a a", "a a a a", "a b c x a b c"]
    actual = collect_rows(
        text_signals(create_df(spark, make_document_rows(texts)))
        .orderBy("doc_id")
        .select("n_repeat_words")
    )
    assert actual == [brute_force.compute_quality_counts(text)[4:5] for text in texts]
    assert actual[-3:] == [(0,), (4,), (6,)]


def test_ngram_hash_collisions_are_not_counted_as_repeats(spark):
    words_df = spark.range(300_000).select(sha1(col("id").cast("string")).alias("word"))
    words_by_hash_df = words_df.groupBy(F.hash("word", lit("b"), lit("c"))).agg(
        collect_list("word").alias("words")
    )
    word_a, word_b = words_by_hash_df.filter("size(words) = 2").first().words
    assert (
        text_signals(
            create_df(spark, make_document_rows([f"{word_a} b c {word_b} b c"]))
        )
        .first()
        .n_repeat_words
        == 0
    )


def test_accuracies_are_recovered_without_labels(spark):
    rng = np.random.default_rng(0)
    accuracies = [0.95, 0.85, 0.75, 0.6, 0.9]
    true_labels = np.where(rng.random((20_000, 1)) < 0.7, 1, -1)
    votes = np.where(
        rng.random((20_000, 5)) < accuracies, true_labels, -true_labels
    ) * (rng.random((20_000, 5)) < 0.7)
    class_prior, estimates = estimate_accuracies(
        spark.createDataFrame(pa.table({"votes": votes.tolist()})), 5
    )
    assert [class_prior, *estimates] == pytest.approx([0.7, *accuracies], abs=0.02)


def test_tolerates_one_negative_vote_but_rejects_low_quality_text(spark):
    # The defects in these texts are synthetic.
    unpunctuated = prose(100).replace(".", "")
    low_quality = [
        " | ".join(prose(101).split()),
        "$$$ ".join(prose(102).split()),
        "!! ".join(prose(103).upper().split()),
    ]
    texts = [
        unpunctuated,
        prose(104, 50),
        prose(105, 49),
        *low_quality,
        *map(prose, range(40)),
    ]
    rows = (
        judge_quality(create_df(spark, make_document_rows(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept for row in rows] == [True, True, False, False, False, False] + [
        True
    ] * 40
    assert -1 in rows[0].votes
    assert [row.doc_id for row in rows if row.base_failed] == [2]


def test_keeps_all_clean_documents(spark, any_join):
    clean_rows = [
        *make_document_rows(map(prose, range(60))),
        (1, prose(1), "web"),
        (None, prose(99), None),
    ]
    assert_same_rows(
        collect_rows(
            drop_low_quality(create_df(spark, [*clean_rows, (1, None, "web")]))
        ),
        clean_rows,
    )
