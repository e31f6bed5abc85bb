"""Secret detection by known patterns and a battery of randomness tests, using only built-in expressions.

Keys are randomly generated, unlike identifiers, paths and slugs. Each long token is assigned the narrowest matching
encoding and tested against the null hypothesis that it is random over that alphabet: a chi-squared uniformity test,
a runs test about the alphabet's midpoint, and a serial correlation test. Tokens shown to be non-random are rejected.

The Benjamini-Hochberg procedure, applied across the corpus, bounds the expected fraction of rejected tokens that are
truly random. It is stratified by encoding and length bucket, since the tests have far less power on short tokens.
"""

import math
import re
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    cbrt,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    exp,
    explode_outer,
    floor,
    get,
    inline,
    instr,
    isnotnull,
    least,
    lit,
    log2,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from viewtally.llm.expressions import (
    bind_once,
    literal_map,
    null_to_empty,
    running_totals,
    total,
)

# Known patterns: credential assignments, cloud access key ids, and long hexadecimal strings.
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_LENGTH = 12
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{14,}"
HEX_STRING_PATTERN = "[0-9a-f]{16,}"
SECRET_KINDS = ("assign", "access", "hex", "random")

# The tests have little power below 20 characters. Plain words and numbers are not candidates.
TOKEN_PATTERN = "[A-Za-z0-9+/_-]{20,}"
WORD_OR_NUMBER_PATTERN = "^(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+)$"
_ALPHANUMERIC = digits + ascii_uppercase + ascii_lowercase
# Encoding alphabets, narrowest first. Each has an even number of symbols.
ALPHABETS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": "234567" + ascii_uppercase,
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": _ALPHANUMERIC,
    "base64": _ALPHANUMERIC + "+/",
    "base64url": _ALPHANUMERIC + "-_",
    "mixed": _ALPHANUMERIC + "+/-_",
}
# Round p-values up to a logarithmic grid to keep their histogram small for any corpus size.
LEVELS_PER_HALVING, MAX_LEVEL = 4, 240


def with_secrets(docs: DataFrame, false_discovery_rate: float = 0.05) -> DataFrame:
    """Add a ``secrets`` array of spans (``kind``, ``start``, ``end``), ordered by start and then kind.

    Offsets are zero-based code points, with exclusive ends. Spans can overlap only if their kinds differ.
    Null or empty text has no spans, and duplicate rows get the same spans. The text is scanned twice,
    first to compute the corpus-wide p-value thresholds, and is never shuffled.
    """
    thresholds = literal_map(
        _compute_rejection_thresholds(docs, false_discovery_rate), "map<string, long>"
    )

    def is_random(token: Column) -> Column:
        is_rejected = bind_once(
            _score_token(token), lambda score: score.level >= thresholds[score.stratum]
        )
        return _is_candidate(token) & ~coalesce(is_rejected, lit(False))

    def is_long_value(match: Column) -> Column:
        return (
            F.length(regexp_extract(match, ASSIGNMENT_PATTERN, 2))
            >= MIN_ASSIGNED_LENGTH
        )

    def resolve_kind(span: Column) -> Column:
        kind = get(lit(list(SECRET_KINDS)), span.rank)
        return struct(
            kind.alias("kind"), span.start.alias("start"), span.end.alias("end")
        )

    text = null_to_empty("text")
    spans = concat(
        _find_match_spans(text, "assign", ASSIGNMENT_PATTERN, is_long_value),
        _find_match_spans(text, "access", ACCESS_KEY_PATTERN),
        _find_match_spans(text, "hex", HEX_STRING_PATTERN),
        _find_match_spans(text, "random", TOKEN_PATTERN, is_random),
    )
    return docs.withColumn("secrets", transform(sort_array(spans), resolve_kind))


def _find_match_spans(
    text: Column,
    kind: str,
    pattern: str,
    predicate: Callable[[Column], Column] = isnotnull,
) -> Column:
    """Return the spans of matches that satisfy ``predicate``. End offsets are cumulative gap and match lengths."""

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = running_totals(
            zip_with(gaps, matches, lambda gap, match: F.length(gap) + F.length(match))
        )

        def build_span(match: Column, end: Column) -> Column:
            fields = (
                (end - F.length(match)).alias("start"),
                lit(SECRET_KINDS.index(kind)).alias("rank"),
                end.alias("end"),
            )
            return when(predicate(match), struct(*fields))

        return when(
            size(matches) > 0, array_compact(zip_with(matches, ends, build_span))
        ).otherwise(array())

    return bind_once(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def _is_candidate(token: Column) -> Column:
    return ~token.rlike(WORD_OR_NUMBER_PATTERN)


def _compute_rejection_thresholds(
    docs: DataFrame, false_discovery_rate: float
) -> dict[str, int]:
    """Return the minimum ``level`` at which each stratum's tokens are rejected. Collects fewer than 300 rows."""
    tokens = docs.select(
        explode_outer(regexp_extract_all("text", lit(TOKEN_PATTERN), 0)).alias("token")
    )
    scores = tokens.filter(_is_candidate(col("token"))).select(
        inline(array(_score_token(col("token"))))
    )
    stratum_window = Window.partitionBy("stratum")
    rank_share = F.sum("count").over(stratum_window.orderBy(desc("level"))) / F.sum(
        "count"
    ).over(stratum_window)
    level_counts = (
        scores.groupBy("stratum", "level").count().withColumn("rank_share", rank_share)
    )
    p_value = F.pow(lit(0.5), col("level") / LEVELS_PER_HALVING)
    significant_levels = level_counts.filter(
        p_value <= false_discovery_rate * col("rank_share")
    )
    return dict(significant_levels.groupBy("stratum").agg(F.min("level")).collect())


def _score_token(token: Column) -> Column:
    """Return the token's ``stratum`` and ``level``, a quantized negative log p-value (higher is less random)."""

    def score_with_encoding(encoding: Column) -> Column:
        p_value = randomness_p_value(
            token, literal_map(ALPHABETS, "map<string, string>")[encoding]
        )
        level = floor(least(-log2(p_value) * LEVELS_PER_HALVING, lit(MAX_LEVEL)))
        stratum = concat_ws("/", encoding, floor(log2(F.length(token))))
        return struct(stratum.alias("stratum"), level.alias("level"))

    return bind_once(detect_encoding(token), score_with_encoding)


def detect_encoding(token: Column) -> Column:
    """Return the name of the narrowest alphabet containing all of the token's characters, or null if none does."""
    candidates = (
        when(~token.rlike(f"[^{re.escape(alphabet)}]"), name)
        for name, alphabet in ALPHABETS.items()
    )
    return coalesce(*candidates)


def randomness_p_value(token: Column, alphabet: Column) -> Column:
    """Return the smallest p-value of the three tests, Bonferroni-corrected because they are not independent."""

    def combine_p_values(scores: Column) -> Column:
        two_sided = (
            2 * _normal_survival_function(F.abs(score))
            for score in (scores.runs, scores.serial)
        )
        return least(
            3 * least(_normal_survival_function(scores.uniformity), *two_sided),
            lit(1.0),
        )

    return bind_once(randomness_scores(token, alphabet), combine_p_values)


def randomness_scores(token: Column, alphabet: Column) -> Column:
    """Return ``uniformity``, ``runs`` and ``serial`` z-scores, each roughly standard normal for a random token."""
    length = F.length(token).cast("double")
    n_symbols = F.length(alphabet).cast("double")
    counts = transform(
        split(alphabet, ""), lambda symbol: length - F.length(replace(token, symbol))
    )
    chi_squared = (
        total(transform(counts, lambda count: count * count)) * n_symbols / length
        - length
    )
    # With low expected counts, the statistic is more skewed than its asymptotic distribution. Match its first three
    # moments to a chi-squared distribution, then apply the Wilson-Hilferty transform to make it approximately normal.
    dof = (
        4 * (n_symbols - 1) * (length - 1) * length / (2 * length + n_symbols - 6) ** 2
    )
    excess = (chi_squared - (n_symbols - 1)) / sqrt(
        (n_symbols - 1) * (length - 1) / length * dof
    )
    uniformity = (cbrt(1 + excess) - 1 + 2 / (9 * dof)) * sqrt(9 * dof / 2)

    def standardize(symbol: Column) -> Column:
        return (instr(alphabet, symbol) - (n_symbols + 1) / 2) / sqrt(
            (n_symbols * n_symbols - 1) / 12
        )

    def multiply_adjacent(values: Column) -> Column:
        return array_compact(
            transform(values, lambda value, i: value * get(values, i + 1))
        )

    def compute_scores(products: Column) -> Column:
        # A new run starts where adjacent symbols lie on opposite sides of the midpoint, expected for half of all pairs.
        sign_changes = size(F.filter(products, lambda product: product < 0))
        return struct(
            uniformity.alias("uniformity"),
            ((2 * sign_changes - (length - 1)) / sqrt(length - 1)).alias("runs"),
            (total(products) / sqrt(length - 1)).alias("serial"),
        )

    return bind_once(
        bind_once(transform(split(token, ""), standardize), multiply_adjacent),
        compute_scores,
    )


def _normal_survival_function(z: Column) -> Column:
    """Approximate P(Z > ``z``) for a standard normal Z, to within 0.3% (Börjesson and Sundberg, 1979)."""
    density = exp(-z * z / 2) / math.sqrt(2 * math.pi)
    tail = density / (0.661 * F.abs(z) + 0.339 * sqrt(z * z + 5.51))
    return when(z >= 0, tail).otherwise(1 - tail)
