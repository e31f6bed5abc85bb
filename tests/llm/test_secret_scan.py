"""Test known secret patterns against Python regexes, and the randomness checks on random and non-random tokens.

All credentials in this module are fake.
"""

import hashlib
import random
from collections import Counter
from itertools import pairwise
from statistics import pstdev

import pytest
from pyspark.sql.functions import col, lit

from tests.compare import assert_same_rows, collect_rows
from tests.llm import brute_force
from tests.llm.corpus import create_df, make_document_rows
from viewtally.llm.queries import secret_spans
from viewtally.llm.secret_scan import (
    ALPHABETS,
    detect_encoding,
    randomness_p_value,
    randomness_scores,
    with_secrets,
)

TEXT_FRAGMENTS = [
    *(
        "token",
        "PassWord",
        "passwd",
        "api_key",
        "APIKEY",
        "ſecret",
        "secret",
        "=",
        ": ",
        " = ",
        '"',
        "'",
        " ",
        "\n",
    ),
    *(
        "AKIA",
        "EXAMPLE",
        "MADEUP0",
        "0123abcd",
        "deadbeef0",
        "not.a/real+key",
        "😀",
        "é",
    ),
]
IDENTIFIER_PARTS = "abstract session factory request handler internal listener transaction resource settings reader".split()


def collect_secret_spans(spark, texts):
    rows = (
        with_secrets(create_df(spark, make_document_rows(texts)))
        .orderBy("doc_id")
        .collect()
    )
    return [[tuple(span) for span in row.secrets] for row in rows]


def generate_random_tokens(alphabet, length, count):
    rng = random.Random(f"{alphabet}{length}")
    return ["".join(rng.choices(alphabet, k=length)) for _ in range(count)]


def test_known_patterns_in_corpus_match_reference(spark, corpus_dir, corpus_rows):
    expected = []
    for doc_id, text, _ in corpus_rows:
        spans = brute_force.find_known_secrets(text)
        kind_counts = Counter(kind for kind, _, _ in spans)
        digest = hashlib.sha256(
            ",".join("{}:{}:{}".format(*span) for span in spans).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                kind_counts["assign"],
                kind_counts["access"],
                kind_counts["hex"],
                digest,
            )
        )
    assert_same_rows(
        collect_rows(secret_spans(spark, corpus_dir).drop("spans", "n_random")),
        expected,
    )


def test_known_patterns_at_length_boundaries_and_in_random_contexts(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=40)) for _ in range(600)]
    texts += [
        f"token={'x' * 11} token={'x' * 12}",
        f"AKIA{'Z' * 13} AKIA{'Z' * 14}",
        f"{'a' * 15} {'a' * 16}",
    ]
    texts += [
        "token=secret = the.failed.match.took.my.name",
        "0123456789abcdef 😀 " * 20_000,
    ]
    actual = [
        [span for span in spans if span[0] != "random"]
        for spans in collect_secret_spans(spark, texts)
    ]
    assert actual == [brute_force.find_known_secrets(text) for text in texts]
    assert actual[600:604] == [
        [("assign", 18, 36)],
        [("access", 18, 36)],
        [("hex", 16, 32)],
        [],
    ]


def test_flags_random_tokens_but_not_identifiers_or_patterned_strings(spark):
    rng = random.Random(1)
    keys = [
        token
        for alphabet in ALPHABETS.values()
        for n in (24, 40, 88)
        for token in generate_random_tokens(alphabet, n, 20)
    ]
    identifiers = [
        separator.join(rng.sample(IDENTIFIER_PARTS, 4))
        for separator in "-_/"
        for _ in range(60)
    ]
    identifiers += [
        "".join(map(str.title, rng.sample(IDENTIFIER_PARTS, 4))) for _ in range(60)
    ]
    patterned = [
        "abcdefghijklmnopqrstuvwxyz0123456789",
        "A1" * 16,
        "0" * 31 + "f",
        "antidisestablishmentarianism",
    ]
    tokens = keys + identifiers + patterned
    actual = collect_secret_spans(spark, [f"é {token}." for token in tokens])
    flagged = {
        token
        for token, spans in zip(tokens, actual, strict=True)
        if ("random", 2, 2 + len(token)) in spans
    }
    assert len(flagged & set(keys)) >= 0.96 * len(keys)
    assert len(flagged & set(identifiers)) <= 0.03 * len(identifiers)
    assert not flagged & set(patterned)


def test_randomness_scores_match_formulas(spark):
    alphabet = ALPHABETS["hex"]
    (token,) = generate_random_tokens(alphabet, 50, 1)
    values = [(alphabet.index(symbol) - 7.5) / pstdev(range(16)) for symbol in token]
    chi_squared = sum(
        (token.count(symbol) - 50 / 16) ** 2 / (50 / 16) for symbol in alphabet
    )
    variance = 2 * 15 * 49 / 50
    third_moment = 4 * 15 * 49 * 110 / 50**2
    dof = 8 * variance**3 / third_moment**2
    adjusted_chi_squared = dof + (chi_squared - 15) * (2 * dof / variance) ** 0.5
    expected = (
        ((adjusted_chi_squared / dof) ** (1 / 3) - (1 - 2 / 9 / dof))
        / (2 / 9 / dof) ** 0.5,
        (sum((prev > 0) != (curr > 0) for prev, curr in pairwise(values)) - 49 / 2)
        / 3.5,
        sum(prev * curr for prev, curr in pairwise(values)) / 7,
    )
    result_df = spark.range(1).select(
        randomness_scores(lit(token), lit(alphabet)), detect_encoding(lit(token))
    )
    scores, encoding = result_df.first()
    assert (tuple(scores), encoding) == (pytest.approx(expected), "hex")


@pytest.mark.parametrize(
    ("encoding", "length"), [("hex", 32), ("base64", 20), ("base62", 200)]
)
def test_random_tokens_rarely_get_small_p_values(spark, encoding, length):
    tokens_df = create_df(
        spark,
        make_document_rows(generate_random_tokens(ALPHABETS[encoding], length, 2000)),
    )
    p_values = [
        p
        for (p,) in collect_rows(
            tokens_df.select(randomness_p_value(col("text"), lit(ALPHABETS[encoding])))
        )
    ]
    assert 0.015 < sum(p <= 0.05 for p in p_values) / len(p_values) < 0.06
