"""Quality filtering by weak supervision (Dawid and Skene, 1979; Ratner et al., 2016), using only built-in expressions.

Each rule is a labelling function that votes good, votes bad, or abstains. Expectation-maximisation estimates each
rule's accuracy from their agreement across the corpus, and documents are scored by their posterior probability of
being good. Unlike requiring all rules to pass, this tolerates a single misfiring rule. No labels are needed.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_prepend,
    col,
    concat_ws,
    expr,
    get,
    greatest,
    least,
    length,
    lit,
    posexplode,
    regexp_count,
    right,
    rtrim,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from viewtally.llm.expressions import (
    WHITE_SPACE,
    bind_once,
    split_lines,
    null_to_empty,
    sigmoid,
    total,
    split_words,
)
from viewtally.llm.records import ROW_KEY, select_with_row_key, anti_join_rows
from viewtally.operators.frames import materialize, with_columns_once

REPEAT_WINDOW = 3
SENTENCE_END_PATTERN = "[.!?…。！？]"
SHORT_NON_WORD_PATTERN = r"(?<![^ ])[^\p{L} ]{1,3}+(?![^ ])"
NOISY_WORD_PATTERN = (
    r"""(?:[^\p{L}\p{M}\p{N}\p{Pd}\p{Pi}\p{Pf} .,;:!?¡¿'"()]|[!?]{2})[^ ]*+"""
)
# Prior on each rule's accuracy, and the weight of that prior in pseudo-votes.
PRIOR_ACCURACY, PRIOR_VOTES = 0.75, 10
# Clamp accuracies so that no rule gets a negative weight or dominates all the others.
MIN_ACCURACY, MAX_ACCURACY = 0.5, 0.99
MAX_ITERATIONS, TOLERANCE = 50, 1e-3


@dataclass(frozen=True)
class QualityRule:
    """A pair of SQL predicates on the ``text_signals`` columns. The rule abstains if neither is true."""

    name: str
    bad: str
    good: str = "false"

    def vote(self) -> Column:
        return (
            when(col("n_words") == 0, 0)
            .when(expr(self.bad), -1)
            .when(expr(self.good), 1)
            .otherwise(0)
        )


RULES = (
    QualityRule("symbols", bad="n_symbols > 0.1 * n_words"),
    QualityRule(
        "letters",
        bad="n_non_letters > 0.25 * word_chars",
        good="n_non_letters < 0.1 * word_chars",
    ),
    QualityRule(
        "plain_words",
        bad="n_odd_words > 0.25 * n_words",
        good="n_odd_words < 0.1 * n_words",
    ),
    QualityRule("letterless_words", bad="n_letterless_words > 0.2 * n_words"),
    QualityRule("punctuation_runs", bad="n_punctuation_runs > 0.2 * n_words"),
    QualityRule("capitals", bad="n_capitals > 0.4 * word_chars"),
    QualityRule(
        "word_length", bad="word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"
    ),
    QualityRule(
        "function_words",
        bad="n_short_words < 0.04 * n_words",
        good="n_short_words > 0.15 * n_words",
    ),
    QualityRule(
        "vocabulary",
        bad="n_distinct_words < pow(n_words, 0.75)",
        good="n_distinct_words > pow(n_words, 0.92)",
    ),
    QualityRule("repeated_phrases", bad="n_repeat_words > 0.3 * n_words"),
    QualityRule("repeated_lines", bad="n_dup_lines > 0.3 * n_lines"),
    QualityRule(
        "sentence_ends", bad="n_open_lines > 0.7 * n_lines", good="n_open_lines = 0"
    ),
)


@dataclass(frozen=True)
class QualityPolicy:
    """Documents below ``min_words`` or above ``max_repeat_percent`` always fail; the ``rules`` score the rest."""

    rules: Sequence[QualityRule] = RULES
    min_probability: float = 0.5
    min_words: int = 50
    max_repeat_percent: int = 50


def judge_quality(
    docs: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return each row's ``text_signals``, rule ``votes``, ``quality`` probability, ``base_failed`` and ``kept``.

    Null text has zero words. With zero words, all rules abstain and the row fails unless ``min_words`` is 0.
    Duplicate rows are preserved and get the same result. Empty input produces empty output.
    """
    votes_df = materialize(
        text_signals(docs).withColumn(
            "votes", array(*(rule.vote() for rule in policy.rules))
        )
    )
    too_repetitive = 100 * col("n_repeat_words") > policy.max_repeat_percent * col(
        "n_words"
    )
    return (
        votes_df.withColumn(
            "quality", _posterior(*estimate_accuracies(votes_df, len(policy.rules)))
        )
        .withColumn("base_failed", (col("n_words") < policy.min_words) | too_repetitive)
        .withColumn(
            "kept", ~col("base_failed") & (col("quality") >= policy.min_probability)
        )
    )


def drop_low_quality(
    docs: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return the rows that ``judge_quality`` marks as ``kept``."""
    return anti_join_rows(docs, judge_quality(docs, policy).filter("NOT kept"))


def estimate_accuracies(
    votes_df: DataFrame, rule_count: int
) -> tuple[float, list[float]]:
    """Estimate the fraction of good documents and each rule's accuracy from all rows' ``votes`` (1, -1 or 0).

    EM iterates over the counts of distinct vote patterns, of which there are at most 3 ** ``rule_count``.
    """
    pattern_counts = materialize(
        votes_df.groupBy("votes").count().repartition(1).sortWithinPartitions("votes")
    )
    # Estimate the class prior as the accuracy of a dummy voter that always votes good.
    exploded_votes = pattern_counts.select(
        "*", posexplode(array_prepend("votes", 1)).alias("voter", "vote")
    ).filter("vote != 0")
    estimates = [PRIOR_ACCURACY] * (1 + rule_count)
    for _ in range(MAX_ITERATIONS):
        p_good = _posterior(estimates[0], estimates[1:])
        expected_correct = F.sum(
            col("count") * when(col("vote") > 0, p_good).otherwise(1 - p_good)
        )
        accuracy = (expected_correct + PRIOR_ACCURACY * PRIOR_VOTES) / (
            F.sum("count") + PRIOR_VOTES
        )
        prev_estimates = estimates
        estimates = estimates.copy()
        for voter, estimate in (
            exploded_votes.coalesce(1).groupBy("voter").agg(accuracy).collect()
        ):
            estimates[voter] = min(
                max(estimate, MIN_ACCURACY if voter else 1 - MAX_ACCURACY), MAX_ACCURACY
            )
        if math.dist(prev_estimates, estimates) < TOLERANCE:
            break
    return estimates[0], estimates[1:]


def _posterior(class_prior: float, accuracies: Sequence[float]) -> Column:
    prior_log_odds, *weights = (
        math.log(p / (1 - p)) for p in (class_prior, *accuracies)
    )
    return sigmoid(
        prior_log_odds
        + total(zip_with("votes", lit(weights), lambda vote, weight: vote * weight))
    )


def text_signals(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and the counts used by the quality rules, computed over the full text.

    Words are split on ASCII whitespace, and blank lines are ignored. ``n_repeat_words`` counts the words covered
    by repeated trigrams. ``n_odd_words`` counts words with symbols or punctuation atypical of prose.
    ``n_short_words`` counts words of up to three letters, a language-independent proxy for function words.
    """
    texts = select_with_row_key(docs, "doc_id", null_to_empty("text").alias("text"))
    lines = F.filter(split_lines("text"), lambda line: line.rlike(f"[^{WHITE_SPACE}]"))
    tokenized = with_columns_once(
        texts, words=split_words(col("text")), lines=lines
    ).drop("text")
    # Most words contain only lowercase letters, so the regex counts can skip them.
    non_lowercase_words = F.filter("words", lambda word: word.rlike(r"[^\p{Ll}]"))
    tokenized = with_columns_once(
        tokenized,
        marked=array_join(non_lowercase_words, " "),
        windows=_sorted_window_hashes(col("words")),
    )

    def count_matches(pattern: str) -> Column:
        return regexp_count("marked", lit(pattern))

    signals = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": count_matches("[#*$%&|<>]"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words"), col("windows")),
        "n_lines": size("lines"),
        "n_open_lines": size(
            F.filter(
                "lines",
                lambda line: ~right(rtrim(line), lit(3)).rlike(SENTENCE_END_PATTERN),
            )
        ),
        "n_distinct_words": size(array_distinct("words")),
        "n_short_words": size(F.filter("words", lambda word: length(word) <= 3))
        - count_matches(SHORT_NON_WORD_PATTERN),
        "n_odd_words": count_matches(NOISY_WORD_PATTERN),
        "n_letterless_words": count_matches(r"(?<![^ ])[^\p{L} ]++(?![^ ])"),
        "n_non_letters": count_matches(r"[^\p{L}\p{M} ]"),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_punctuation_runs": count_matches(r"([^\p{L}\p{N} .])\1[^ ]*+"),
    }
    return tokenized.select(
        ROW_KEY,
        "doc_id",
        *(signal.cast("long").alias(name) for name, signal in signals.items()),
    )


def _window_at(words: Column, start: Column) -> list[Column]:
    return [get(words, start + offset) for offset in range(REPEAT_WINDOW)]


def _sorted_window_hashes(words: Column) -> Column:
    """Pack each window's hash (high 32 bits) and position (low bits) into a long, then sort to group equal hashes."""
    start_words = F.slice(words, 1, greatest(size(words) - (REPEAT_WINDOW - 1), lit(0)))
    packed = transform(
        start_words,
        lambda _, i: shiftleft(F.hash(*_window_at(words, i)).cast("long"), 32) + i,
    )
    return sort_array(packed)


def _count_repeated_words(words: Column, windows: Column) -> Column:
    """Count the words covered by repeated windows, comparing text only for windows with duplicate hashes."""

    def unpack_window(window: Column) -> Column:
        start = window.bitwiseAND(2**31 - 1).cast("int")
        return struct(
            concat_ws(" ", *_window_at(words, start)).alias("text"),
            start.alias("start"),
        )

    def count_covered_words(starts: Column) -> Column:
        word_counts = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
        )
        return total(word_counts)

    candidates = sort_array(
        transform(
            _find_duplicates(windows, lambda window: shiftright(window, 32)),
            unpack_window,
        )
    )
    return bind_once(
        sort_array(_find_duplicates(candidates, lambda window: window.text).start),
        count_covered_words,
    )


def _find_duplicates(sorted_items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the array elements whose key is not unique. The array must already be sorted by ``key``."""

    def keep_duplicates(items: Column) -> Column:
        return F.filter(
            items,
            lambda item, i: (key(item) == key(get(items, i - 1)))
            | (key(item) == key(get(items, i + 1))),
        )

    return bind_once(sorted_items, keep_duplicates)
