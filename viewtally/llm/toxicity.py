"""Weakly supervised toxicity scoring with labeling functions, a label model and a linear classifier.

The labeling functions are hand-written English lexicons and patterns, plus lexicons induced from any available
labels, which extend coverage to other languages. The label model learns their weights over the whole corpus. The
classifier then learns per-term weights from its posteriors, so inference does not need the labeling functions.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    explode_outer,
    get,
    greatest,
    isnull,
    lit,
    ln,
    min_by,
    pmod,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from viewtally.llm.expressions import sigmoid, total
from viewtally.llm.kernels.arrays import list_lengths
from viewtally.llm.kernels.terms import (
    all_terms,
    family_of,
    count_vocabulary_terms,
    match_patterns,
    word_terms,
)
from viewtally.llm.label_model import LabelModel, fit_label_model
from viewtally.llm.records import restore_input_columns, alias_input_columns
from viewtally.operators.frames import empty_frame, materialize

# Abusive English words, by category.
LEXICONS = {
    "insults": "idiot idiots idiotic imbecile moron morons moronic stupid dumb dimwit halfwit cretin",
    "name_calling": "loser losers clown clowns jerk creep freak scum scumbag vermin trash",
    "contempt": "worthless pathetic disgusting despicable repulsive vile filthy",
    "profanity": "fuck fucking fucker shit bullshit asshole bastard bitch dickhead wanker",
}
# Abusive phrases, as RE2 patterns.
PATTERNS = {
    "personal_attack": r"(?i)\byou(?:'re| are)?(?: such| so)?(?: an?)? (?:idiot|moron|loser|stupid|worthless|pathetic)",
    "threat": r"(?i)\b(?:i(?:'ll| will)|gonna) (?:kill|hurt|beat|destroy) you\b|\bkill yourself\b",
    "dismissal": r"(?i)\b(?:shut up|get lost|go to hell|drop dead|nobody likes you|i hate you)\b",
    "masked_profanity": r"(?i)\b(?:f[*#@]{1,3}c?k|sh[*#@!1]t|b[*#@!1]tch|a[$*]{2}hole)",
}
INDUCED_LEXICONS = 6
# A lexicon votes toxic above one hit per WORDS_PER_HIT words. An extra labeling function requires at least two
# hits across all lexicons and at least one per WORDS_PER_DENSE_HIT words.
WORDS_PER_HIT, WORDS_PER_DENSE_HIT = 2000, 200
# Minimum precision (toxic fraction of the texts containing a term) for lexicon terms and classifier features.
LEXICON_PRECISION, FEATURE_PRECISION = 0.75, 0.5
RIDGE, GRADIENT_STEPS = 0.05, 500


@dataclass(frozen=True)
class ToxicitySettings:
    """Hand-written labeling functions and training size limits.

    At most ``max_labels`` labels are used, and the classifier trains on at most ``max_training_texts`` texts and
    ``max_terms`` terms in addition to the lexicon terms. Both samples are hash-based. The label model uses all rows.
    """

    lexicons: Mapping[str, str] = field(default_factory=LEXICONS.copy)
    patterns: Mapping[str, str] = field(default_factory=PATTERNS.copy)
    max_labels: int = 100_000
    max_training_texts: int = 50_000
    max_terms: int = 2_000


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression over a sorted ``vocabulary``, and the label model that produced its soft labels."""

    vocabulary: Sequence[int]
    weights: Sequence[float]
    bias: float
    label_model: LabelModel


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Fit a toxicity model on the texts in ``docs`` and optional ``labels`` (``doc_id``, ``toxic``).

    Label rows with nulls are ignored. Conflicting labels are resolved by majority vote, with ties counted as toxic.
    Exact and near duplicates count as one training example. With no documents, the model gives every text a low score.
    """
    docs_with_labels = docs.select("doc_id", "text").join(
        _sample_known_labels(docs, labels, settings.max_labels), "doc_id", "left"
    )
    examples = _deduplicate_texts(
        docs_with_labels.filter("label IS NOT NULL")
    ).withColumnRenamed("label", "target")
    induced_terms = _select_predictive_terms(
        examples, LEXICON_PRECISION, settings.max_terms
    )
    lexicons = [word_terms(words) for words in settings.lexicons.values()]
    lexicons += [
        induced_terms[offset::INDUCED_LEXICONS] for offset in range(INDUCED_LEXICONS)
    ]
    patterns = list(settings.patterns.values())
    label_model = fit_label_model(
        _with_votes(docs_with_labels, lexicons, patterns),
        len(lexicons) + 1 + len(patterns),
    )

    sample = _with_votes(
        _deduplicate_texts(
            _sample_by_hash(docs_with_labels, settings.max_training_texts)
        ),
        lexicons,
        patterns,
    )
    target = coalesce(col("label").cast("double"), label_model.posterior(col("votes")))
    training_df = _limit_by_hash(
        materialize(sample.withColumn("target", target)), settings.max_training_texts
    )
    vocabulary = sorted(
        set(
            _select_predictive_terms(training_df, FEATURE_PRECISION, settings.max_terms)
        ).union(*lexicons)
    )
    return ToxicityModel(
        vocabulary, *_fit_logistic_regression(training_df, vocabulary), label_model
    )


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1 to every row, based only on its full text.

    Null texts, empty texts and texts with no vocabulary terms get the model's base score.
    """
    weights = lit(np.array(model.weights, float))
    matches_df = docs.select(
        *alias_input_columns(docs), _match_vocabulary(model.vocabulary)
    )
    contributions = transform(
        _extract_features(), lambda feature: feature.value * get(weights, feature.term)
    )
    return restore_input_columns(
        docs,
        matches_df.withColumn("toxicity", sigmoid(model.bias + total(contributions))),
        "toxicity",
    )


def _sample_known_labels(
    docs: DataFrame, labels: DataFrame | None, limit: int
) -> DataFrame:
    labels = (
        empty_frame(docs.sparkSession, "doc_id long, toxic int")
        if labels is None
        else labels
    )
    majority_label = (avg(col("toxic").cast("int")) >= 0.5).cast("int")
    doc_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(majority_label.alias("label"))
    )
    return broadcast(
        materialize(doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(limit))
    )


def _deduplicate_texts(texts: DataFrame) -> DataFrame:
    """Keep one ``text`` and ``label`` per near-duplicate group, so repetition does not make its terms look predictive."""
    fingerprinted_df = texts.select(
        "text", "label", arrow_udf(family_of, "long")("text").alias("family")
    )
    precedence = struct(isnull("label"), xxhash64("text"), "label")
    deduplicated_df = fingerprinted_df.groupBy("family").agg(
        min_by(struct("text", "label"), precedence).alias("chosen")
    )
    return deduplicated_df.select("family", "chosen.*")


def _sample_by_hash(texts: DataFrame, sample_size: int) -> DataFrame:
    """Sample approximately ``sample_size`` texts by hash, without shuffling them."""
    return texts.filter(
        pmod(xxhash64("text"), lit(2**50)) < sample_size / max(texts.count(), 1) * 2**50
    )


def _limit_by_hash(texts: DataFrame, limit: int) -> DataFrame:
    """Return at most ``limit`` texts, sorting only their hashes."""
    selected_keys = texts.select("family").orderBy(xxhash64("family")).limit(limit)
    return texts.join(broadcast(materialize(selected_keys)), "family", "left_semi")


def _select_predictive_terms(
    examples: DataFrame, min_precision: float, limit: int
) -> list[int]:
    """Return the terms most associated with a high ``target``, strongest first.

    Each term is scored by the log-likelihood ratio of its rate against the base rate. The threshold grows with the
    number of examples, because more candidate terms produce more chance associations.
    """
    # Decimal sums are order-independent, which keeps term selection deterministic.
    target = col("target").cast("decimal(7, 6)")
    rate = col("rate")
    # Append a null sentinel term to every text; its group gives the overall count and rate.
    terms = array_append(
        array_distinct(arrow_udf(all_terms, "array<long>")("text")),
        lit(None).cast("long"),
    )
    term_stats = materialize(
        examples.select("target", explode_outer(terms).alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("texts"), avg(target).cast("double").alias("rate"))
        .filter(isnull("term") | ((rate >= min_precision) & (col("texts") > 1)))
    )
    _, count, mean = term_stats.filter("term IS NULL").first() or (None, 0, 0)
    base_rate = (count * mean + 0.5) / (count + 1)
    llr = col("texts") * (
        rate * ln(rate / base_rate)
        + (1 - rate) * ln((1 - rate + 1e-9) / (1 - base_rate))
    )
    predictive_terms = term_stats.dropna().filter(
        (rate >= base_rate) & (llr >= np.log1p(count))
    )
    return [
        row.term
        for row in predictive_terms.orderBy(llr.desc(), "term").limit(limit).collect()
    ]


def _match_vocabulary(vocabulary: Sequence[int]) -> Column:
    return_type = "struct<n_words: long, hits: array<struct<term: int, count: long>>>"
    return arrow_udf(
        lambda texts: count_vocabulary_terms(texts, vocabulary), return_type
    )("text").alias("found")


def _with_votes(
    texts: DataFrame, lexicons: Sequence[Sequence[int]], patterns: Sequence[str]
) -> DataFrame:
    """Add a boolean ``votes`` array: one vote per lexicon, one for their combined hit density, and one per pattern."""
    vocabulary = sorted(set().union(*lexicons))
    term_to_lexicon = {
        term: lexicon_id
        for lexicon_id, terms in reversed(list(enumerate(lexicons)))
        for term in terms
    }
    lexicon_ids = lit(
        np.array([term_to_lexicon[term] for term in vocabulary], np.int32)
    )
    word_count = col("found.n_words")

    def compute_lexicon_vote(lexicon_id: int) -> Column:
        lexicon_hits = F.filter(
            "found.hits", lambda hit: get(lexicon_ids, hit.term) == lexicon_id
        )
        return total(lexicon_hits["count"]) * WORDS_PER_HIT > word_count

    density_vote = total(col("found.hits.count")) >= greatest(
        word_count / WORDS_PER_DENSE_HIT, lit(2)
    )
    pattern_votes = arrow_udf(
        lambda texts: match_patterns(texts, patterns), "array<boolean>"
    )("text")
    votes = concat(
        array(*map(compute_lexicon_vote, range(len(lexicons))), density_vote), "matched"
    )
    return texts.select(
        "*", _match_vocabulary(vocabulary), pattern_votes.alias("matched")
    ).select(*texts.columns, votes.alias("votes"))


def _extract_features() -> Column:
    """Compute each matched ``term``'s feature ``value``: sublinear term frequency with length normalization."""
    length_norm = F.pow(1 + col("found.n_words") / 1000, 0.25)
    return transform(
        "found.hits",
        lambda hit: struct(
            hit.term.alias("term"), (sqrt(hit["count"]) / length_norm).alias("value")
        ),
    )


def _fit_logistic_regression(
    training_df: DataFrame, vocabulary: Sequence[int]
) -> tuple[list[float], float]:
    """Fit weights and bias on the size-limited sample, minimizing cross-entropy with resilient propagation (Rprop)."""
    sample = training_df.select(
        "target", xxhash64("text").alias("order"), _match_vocabulary(vocabulary)
    )
    sample = (
        sample.select("target", "order", _extract_features().alias("features"))
        .toArrow()
        .sort_by("order")
    )
    features = sample["features"].combine_chunks()
    targets = sample["target"].to_numpy()
    term_indices, values = (child.to_numpy() for child in features.flatten().flatten())
    row_indices = np.repeat(np.arange(len(targets)), list_lengths(features))

    initial_weights = np.append(np.zeros(len(vocabulary)), -3.0)
    weights = initial_weights.copy()
    step_sizes = np.full(len(initial_weights), 0.1)
    direction = np.zeros(len(initial_weights))
    for _ in range(GRADIENT_STEPS):
        log_odds = weights[-1] + np.bincount(
            row_indices, weights[term_indices] * values, len(targets)
        )
        errors = (1 + np.tanh(log_odds / 2)) / 2 - targets
        gradient = np.append(
            np.bincount(term_indices, errors[row_indices] * values, len(vocabulary)),
            errors.sum(),
        )
        prev_direction = direction
        direction = np.sign(gradient + RIDGE * (weights - initial_weights))
        step_sizes = np.minimum(
            step_sizes * np.where(direction == prev_direction, 1.2, 0.5), 1.0
        )
        weights -= step_sizes * direction
    return weights[:-1].tolist(), float(weights[-1])
