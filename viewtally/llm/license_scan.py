"""License detection using digests of normalized text.

Normalization loosely follows the SPDX matching guidelines: it lowercases the text, strips punctuation, whitespace,
copyright lines and list bullets, and standardizes spelling. The SHA-256 digest is then hash-joined to those of the
known licenses. Licenses are usually embedded in longer documents, so besides the full text, every span of whole
lines with the prefix and length of a known license is also looked up. Only complete licenses or notices match.
"""

from collections import defaultdict
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_position,
    bool_or,
    coalesce,
    col,
    collect_set,
    count_if,
    expr,
    flatten,
    get,
    inline_outer,
    isnotnull,
    lit,
    lower,
    lpad,
    octet_length,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from viewtally.llm.expressions import (
    bind_once,
    split_lines,
    null_to_empty,
    running_totals,
)
from viewtally.llm.known_licenses import known_licenses
from viewtally.llm.records import ROW_KEY, select_with_row_key
from viewtally.operators.frames import (
    broadcast_if_small,
    explode_range,
    materialize,
    with_columns_once,
)

# Maps spellings that are equivalent in a license to their canonical form.
SPELLING_VARIANTS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authoris": "authoriz",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "owner": "holder",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}
_LINE_START_PATTERN = r"(?dm)^[^\p{L}\p{N}\n©(]*+"
COPYRIGHT_LINE_PATTERN = (
    _LINE_START_PATTERN + r"(?:copyright:? *(?:\(c\)|©|\d{4}|[<\[{])|©|\(c\) *\d{4}).*"
)
BULLET_PATTERN = _LINE_START_PATTERN + r"\(?(?:\d\d?|[a-z])[.)] +(?=\p{L})"
PREFIX_BYTES = 12


def scan_licenses(
    docs: DataFrame, known: Sequence[tuple[str, str]] | None = None
) -> DataFrame:
    """Return each row's ``doc_id``, normalized text ``digest``, ``matches``, ``license`` and ``is_license_text``.

    ``known`` holds (identifier, text) pairs and defaults to ``known_licenses``. Each match has a zero-based starting
    ``line``, a ``license`` and a normalized ``length``. The row's ``license`` comes from its longest match (the last
    by name on a tie), or is null if none. ``is_license_text`` is true when the full text matches. Null texts are
    treated as empty and never match. Duplicate rows are preserved. Document text is never shuffled.
    """
    digests_df = _build_license_digests(
        docs.sparkSession, known_licenses() if known is None else known
    )
    normalized_df = with_columns_once(
        select_with_row_key(docs, "doc_id", "text"), lines=normalize_lines(col("text"))
    )
    passages_df = normalized_df.select(
        ROW_KEY,
        "doc_id",
        inline_outer(_candidate_passages(*_build_prefix_index(digests_df))),
    )
    joined_df = passages_df.join(
        broadcast_if_small(digests_df.select("digest", "license")), "digest", "left"
    )

    is_full_text = col("entire")
    is_match = isnotnull("license")
    results_df = (
        joined_df.filter(is_full_text | is_match)
        .groupBy(ROW_KEY, "doc_id")
        .agg(
            F.max(when(is_full_text, col("digest"))).alias("digest"),
            sort_array(
                collect_set(when(is_match, struct("line", "license", "length")))
            ).alias("matches"),
            F.max(when(is_match, struct("length", "license")))["license"].alias(
                "license"
            ),
            bool_or(is_full_text & is_match).alias("is_license_text"),
            count_if(is_full_text).alias("repeats"),
        )
    )
    return explode_range(results_df, "repeat", lit(1), col("repeats")).drop(
        ROW_KEY, "repeat", "repeats"
    )


def normalize_lines(text: Column) -> Column:
    """Split text into lines normalized to lowercase letters and digits, with canonical spelling."""
    cleaned = regexp_replace(
        lower(null_to_empty(text)), f"{COPYRIGHT_LINE_PATTERN}|{BULLET_PATTERN}", ""
    )
    for variant, canonical in SPELLING_VARIANTS.items():
        cleaned = replace(cleaned, lit(variant), lit(canonical))
    return split_lines(regexp_replace(cleaned, r"[^\p{L}\p{N}\n]+", ""))


def _build_license_digests(
    spark: SparkSession, known: Sequence[tuple[str, str]]
) -> DataFrame:
    """Hash and deduplicate the normalized texts in ``known``, keeping the first identifier by name for each."""
    columns = [pa.array([entry[i] for entry in known], pa.string()) for i in (0, 1)]
    licenses_df = spark.createDataFrame(pa.table(columns, ["license", "text"]))
    normalized_df = with_columns_once(
        licenses_df, text=array_join(normalize_lines(col("text")), "").cast("binary")
    )
    grouped = normalized_df.filter("length(text) > 0").groupBy(
        sha2("text", 256).alias("digest"),
        substring("text", 1, PREFIX_BYTES).alias("opening"),
        F.length("text").alias("length"),
    )
    return materialize(grouped.agg(F.min("license").alias("license")))


def _build_prefix_index(digests_df: DataFrame) -> tuple[int, Column]:
    """Return a prefix size in bytes that fits all known texts, and a literal map from prefix to text lengths."""
    rows = digests_df.select("opening", "length").distinct().collect()
    prefix_bytes = min([PREFIX_BYTES, *(length for _, length in rows)])
    lengths_by_prefix = defaultdict(set)
    for prefix, length in rows:
        lengths_by_prefix[prefix[:prefix_bytes].hex().upper()].add(length)
    entries = ", ".join(
        f"'{prefix}', array({', '.join(map(str, lengths))})"
        for prefix, lengths in lengths_by_prefix.items()
    )
    return prefix_bytes, expr(f"map({entries})").cast("map<string, array<int>>")


def _candidate_passages(prefix_bytes: int, lengths_by_prefix: Column) -> Column:
    """Return passages for the full text of ``lines`` and each shorter span of whole lines that may match a license."""

    def to_passage(line: Column, content: Column, is_full_text: bool) -> Column:
        fields = sha2(content, 256).alias("digest"), F.length(content).alias("length")
        return struct(
            line.cast("int").alias("line"), *fields, lit(is_full_text).alias("entire")
        )

    def extract_passages(doc: Column) -> Column:
        def find_spans(end: Column, line: Column) -> Column:
            start = end - get(doc.sizes, line) + 1
            lengths = when(
                start <= end,
                lengths_by_prefix[F.hex(substring(doc.text, start, prefix_bytes))],
            )

            def is_valid_length(length: Column) -> Column:
                at_line_end = substring(doc.line_ends, start + length - 1, 1) == lit(
                    b"$"
                )
                return at_line_end & (length < F.length(doc.text))

            valid_lengths = F.filter(coalesce(lengths, array()), is_valid_length)
            return transform(
                valid_lengths,
                lambda length: to_passage(
                    line, substring(doc.text, start, length), False
                ),
            )

        first_line = (
            array_position(transform(doc.sizes, lambda size: size > 0), True) - 1
        )
        spans = flatten(transform(running_totals(doc.sizes), find_spans))
        return array_append(spans, to_passage(first_line, doc.text, True))

    # Cast both strings to binary so they can be sliced at any offset without scanning from the start.
    line_ends = transform(
        "lines", lambda line: lpad(lit("$"), octet_length(line), lit("-"))
    )
    doc_fields = (
        array_join("lines", "").cast("binary").alias("text"),
        array_join(line_ends, "").cast("binary").alias("line_ends"),
        transform("lines", lambda line: octet_length(line)).alias("sizes"),
    )
    return bind_once(struct(*doc_fields), extract_passages)
