"""Test the label model on votes of known accuracy and the classifier on held-out documents. Toxic text is synthetic."""

import random
import shutil
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tests.compare import assert_same_rows, collect_rows, read_table_rows
from tests.llm.corpus import to_arrow_table, create_df, make_document_rows, prose
from viewtally.llm.label_model import fit_label_model
from viewtally.llm.queries import toxicity_scores
from viewtally.llm.toxicity import ToxicitySettings, fit_toxicity, with_toxicity

LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})


def is_held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 3 == 1


def make_toxic_text(seed, toxic_words):
    return f"{prose(seed)} {' '.join(random.Random(seed).choices(toxic_words, k=4))}."


def collect_toxicity_scores(spark, model, texts):
    return [
        row.toxicity
        for row in with_toxicity(create_df(spark, make_document_rows(texts)), model)
        .orderBy("doc_id")
        .collect()
    ]


def test_predicts_held_out_labels_without_leakage(
    spark, corpus_dir, corpus_rows, tmp_path
):
    report = collect_rows(toxicity_scores(spark, corpus_dir))
    assert_same_rows(
        [row[:2] for row in report],
        [(row[0], is_held_out(row[0])) for row in corpus_rows],
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7)
        for _, _, score, predicted in report
    )

    labels = {
        doc_id: toxic for doc_id, _, toxic in read_table_rows(corpus_dir, "labels")
    }
    eval_pairs = [
        (labels[doc_id], predicted)
        for doc_id, held_out, _, predicted in report
        if held_out and doc_id in labels
    ]
    assert np.mean([predicted for toxic, predicted in eval_pairs if toxic]) >= 0.7
    assert np.mean([predicted for toxic, predicted in eval_pairs if not toxic]) <= 0.03

    shutil.copy(Path(corpus_dir) / "documents.parquet", tmp_path)
    flipped_labels = [
        (doc_id, toxic ^ is_held_out(doc_id)) for doc_id, toxic in labels.items()
    ]
    pq.write_table(
        to_arrow_table(flipped_labels, LABEL_SCHEMA), tmp_path / "labels.parquet"
    )
    assert_same_rows(collect_rows(toxicity_scores(spark, str(tmp_path))), report)


def test_recovers_accuracies_and_correlated_voter_without_labels(spark):
    rng = np.random.default_rng(0)
    is_positive = rng.random(20_000) < 0.2
    rates = np.array(
        [[0.02, 0.8], [0.05, 0.6], [0.01, 0.5], [0.02, 0.7], [0.03, 0.6], [0.08, 0.3]]
    )
    votes = rng.random((20_000, 6)) < rates[:, is_positive.astype(int)].T
    noisy_copy = votes[:, 5] ^ (rng.random(20_000) < 0.01)
    votes_df = spark.createDataFrame(
        pa.table({"votes": np.column_stack([votes, noisy_copy]).tolist()})
    )
    model = fit_label_model(votes_df.withColumn("label", lit(None).cast("int")), 7)

    assert model.parents.tolist() == [-1] * 6 + [5]
    assert model.positive_share == pytest.approx(0.2, abs=0.02)
    assert model.rates[:6, 0] == pytest.approx(rates, abs=0.03)
    correlated = [False] * 5 + [True] * 2
    independent = [True, False, True] + [False] * 4
    p_correlated, p_independent = (
        spark.range(1)
        .select(model.posterior(lit(correlated)), model.posterior(lit(independent)))
        .first()
    )
    assert p_correlated < 0.05 and p_independent > 0.9


def test_detects_both_positive_subclasses_in_mostly_unlabelled_data(spark):
    rng = np.random.default_rng(0)
    class_ids = rng.choice(3, 40_000, p=[0.9, 0.06, 0.04])
    rates = np.array(
        [[0.001] * 10, [0.85] * 3 + [0] * 6 + [0.99], [0] * 3 + [0.65] * 6 + [0.99]]
    )
    labels = pa.array((class_ids > 0).astype(np.int32), mask=np.arange(40_000) >= 2_000)
    votes_table = pa.table(
        {
            "votes": (rng.random((40_000, 10)) < rates[class_ids]).tolist(),
            "label": labels,
        }
    )
    model = fit_label_model(spark.createDataFrame(votes_table), 10)
    posteriors = (
        spark.createDataFrame(votes_table)
        .select(model.posterior(col("votes")))
        .toArrow()[0]
        .to_numpy()
    )
    assert all(
        np.mean((posteriors[class_ids == class_id] > 0.7) == (class_id > 0)) > 0.99
        for class_id in range(3)
    )


def test_classifier_trains_on_rule_based_votes_without_labels(spark):
    texts = [
        make_toxic_text(n, ["idiot", "scum", "pathetic"]) if n % 6 == 0 else prose(n)
        for n in range(600)
    ]
    model = fit_toxicity(create_df(spark, make_document_rows(texts)))
    toxic_texts = [
        make_toxic_text(1000, ["IDIOT", "SCUM"]),
        f"{prose(1001, 5000)} Idiot, scum, pathetic idiot, “scum”, pathetic!",
    ]
    assert min(collect_toxicity_scores(spark, model, toxic_texts)) > 0.7
    assert (
        max(
            collect_toxicity_scores(
                spark, model, [prose(1002), prose(1003, 20_000), "", None]
            )
        )
        < 0.1
    )


def test_learns_new_language_from_labels_and_deduplicates_training_texts(spark):
    toxic_words = ["zrak", "plomb", "vrill"]
    texts = [
        make_toxic_text(n, toxic_words) if n % 6 == 0 else prose(n) for n in range(400)
    ]
    texts += [f"{texts[0]} Copy {n}." for n in range(200)]
    labels = [(n, int(n % 6 == 0 or n >= 400)) for n in range(600)] + [
        (None, 1),
        (1, None),
        (6, 0),
    ]
    settings = ToxicitySettings(
        lexicons={}, patterns={}, max_labels=500, max_training_texts=450
    )
    model = fit_toxicity(
        create_df(spark, make_document_rows(texts)),
        create_df(spark, labels, LABEL_SCHEMA),
        settings,
    )
    toxic_score, clean_copy_score = collect_toxicity_scores(
        spark, model, [make_toxic_text(1000, toxic_words), prose(0)]
    )
    assert toxic_score > 0.7 and clean_copy_score < 0.3
