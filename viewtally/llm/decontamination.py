"""Benchmark decontamination using a prefix-filtered set similarity join (Chaudhuri et al., 2006; Xiao et al., 2008).

Each window of a benchmark item is a set of word shingles, ordered by ascending corpus frequency. A passage missing at
most k of them must contain one of the k + 1 rarest, the window's prefix. Documents are joined on the prefixes,
candidates are pruned by length and position, and the remainder are verified by computing containment on their words.

Words are runs of digits, ASCII letters and non-ASCII characters, with A to Z lowercased. The corpus is scanned
twice, once to count shingles and once to probe. The only text shuffled is the context around a match.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    arrow_udf,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from viewtally.llm.expressions import ascii_lower, bind_once, literal_map, split_words
from viewtally.llm.kernels.shingles import BLOOM_SHIFTS, shingle_postings
from viewtally.llm.records import ROW_KEY, select_with_row_key, anti_join_rows
from viewtally.operators.frames import materialize, with_columns_once
from viewtally.operators.joins import lookup_join

SEPARATORS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"
# Cells are 8 bytes, so the filter takes 0.5 to 32 MiB. A saturated filter only sends more postings to the join.
MIN_BLOOM_CELLS, MAX_BLOOM_CELLS = 2**16, 2**22
_POSTINGS_SCHEMA = "struct<n_words: long, postings: array<struct<position: long, width: long, shingle: long>>>"


@dataclass(frozen=True)
class ContainmentCriteria:
    """Thresholds for matching a window against a passage with the same number of words.

    The passage must contain at least ``min_share`` of the window's shingles, each within ``max_drift`` words of its
    position in the window. A lower share tolerates substituted words; drift tolerates insertions and deletions.
    """

    min_share: float = 1.0
    max_drift: int = 0

    def __post_init__(self):
        if not 0 < self.min_share <= 1 or self.max_drift < 0:
            raise ValueError(
                "min_share must be above 0 and at most 1, and max_drift must not be negative"
            )

    def needed(self, shingle_count: Column) -> Column:
        """Return the required number of matches. Rounding stops float error from pushing e.g. 0.28 * 25 above 7."""
        return greatest(
            ceil(F.round(self.min_share * shingle_count, 9)).cast("int"), lit(1)
        )

    def holds(self, wanted: Column, found: Column) -> Column:
        """Check whether a passage's shingles (``found``) contain enough of a window's shingles (``wanted``)."""

        def is_within_drift(shingle: Column, index: Column) -> Column:
            start = greatest(index - self.max_drift, lit(0))
            return array_contains(
                F.slice(found, start + 1, index - start + self.max_drift + 1), shingle
            )

        return size(F.filter(wanted, is_within_drift)) >= self.needed(size(wanted))


EXACT_MATCH = ContainmentCriteria()


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int | None = 10,
    shingle_words: int = 4,
    containment: ContainmentCriteria = EXACT_MATCH,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``n_hit``, ``hit_spans`` (half-open word ranges) and ``item_ids``.

    A window is ``window_words`` consecutive words of a ``benchmark`` item (``item_id``, ``text``), or the whole
    item if it is shorter or ``window_words`` is None. A word is a hit if it is in a passage matching any window.
    Null texts have no words, so they never match on either side. Duplicate item IDs are listed once, and
    items with a null ID produce hits but are not listed. Duplicate rows are preserved. For exact matching,
    ``shingle_words`` affects performance but not the result.
    """
    candidates, hits = _find_benchmark_matches(
        docs, benchmark, window_words, shingle_words, containment
    )
    docs_with_hits = candidates.drop("postings").join(hits, ROW_KEY, "left")
    hit_words = coalesce("hit_words", array())
    return docs_with_hits.select(
        "doc_id",
        "n_words",
        size(hit_words).cast("long").alias("n_hit"),
        bind_once(hit_words, _positions_to_spans).alias("hit_spans"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int | None = 10,
    shingle_words: int = 4,
    containment: ContainmentCriteria = EXACT_MATCH,
) -> DataFrame:
    """Return the rows for which ``find_contamination`` reports no hits."""
    _, hits = _find_benchmark_matches(
        docs, benchmark, window_words, shingle_words, containment
    )
    return anti_join_rows(docs, materialize(hits.select(ROW_KEY)))


def _find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int | None,
    shingle_words: int,
    containment: ContainmentCriteria,
) -> tuple[DataFrame, DataFrame]:
    """Return all rows with their candidate postings, and the hit positions and item IDs of rows matching a window."""
    if shingle_words < 1 or (window_words is not None and window_words < 1):
        raise ValueError("windows and shingles need at least one word")
    item_windows = materialize(_build_item_windows(benchmark, window_words))
    windows = item_windows.select(
        "window", "length", least("length", lit(shingle_words)).alias("width")
    )
    max_length_by_width = dict(windows.groupBy("width").agg(F.max("length")).collect())
    prefixes = materialize(
        _select_prefix_shingles(
            windows.distinct(), docs, list(max_length_by_width), containment
        )
    )
    candidates = materialize(
        _find_candidate_postings(
            docs, max_length_by_width, _build_bloom_filter(prefixes)
        )
    )

    postings = candidates.select(ROW_KEY, "n_words", inline("postings"))
    occurrences = _verify_candidates(
        lookup_join(postings, prefixes, ["shingle"], [ROW_KEY, "position"]), containment
    )
    hit_positions = transform(
        collect_set(struct("start", "length")),
        lambda hit: sequence(hit.start, hit.start + hit.length - 1),
    )
    hits = (
        lookup_join(
            occurrences, item_windows.drop("length"), ["window"], [ROW_KEY, "start"]
        )
        .groupBy(ROW_KEY)
        .agg(
            sort_array(array_distinct(flatten(hit_positions))).alias("hit_words"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )
    return candidates, hits


def _verify_candidates(
    candidates: DataFrame, containment: ContainmentCriteria
) -> DataFrame:
    """Return the ``start`` of each passage around a matched prefix shingle that meets the containment criteria.

    A passage must lie within its document and cover the shingle within ``max_drift`` of its offset in the window.
    """

    def build_shingles(words: Column) -> Column:
        starts = expr("sequence(1, length - width + 1)")
        return transform(
            starts, lambda start: array_join(F.slice(words, start, col("width")), " ")
        )

    min_start = expr(
        f"greatest(0, position + width - length, position - offset - {containment.max_drift})"
    )
    max_start = expr(
        f"least(int(n_words) - length, position, position - offset + {containment.max_drift})"
    )
    passages = with_columns_once(
        candidates.filter(min_start <= max_start).withColumn(
            "start", explode(sequence(min_start, max_start))
        ),
        wanted=bind_once(split("window", " "), build_shingles),
        found=bind_once(
            expr("slice(context, start - context_start + 1, length)"), build_shingles
        ),
    )
    return passages.filter(containment.holds(col("wanted"), col("found"))).select(
        ROW_KEY, "window", "start", "length"
    )


def _tokenize(text: str) -> Column:
    return split_words(ascii_lower(col(text)), SEPARATORS)


def _extract_postings(
    text: str, widths: Sequence[int], bloom: Broadcast | None = None
) -> Column:
    postings_udf = arrow_udf(
        lambda texts: shingle_postings(texts, widths, bloom and bloom.value),
        _POSTINGS_SCHEMA,
    )
    # Mark as nondeterministic so the filter Spark infers from a later explode does not evaluate the UDF again.
    return postings_udf.asNondeterministic()(text)


def _build_item_windows(benchmark: DataFrame, window_words: int | None) -> DataFrame:
    """Return each item's distinct windows as space-joined strings, with their ``length`` in words."""

    def build_windows(words: Column) -> Column:
        length = least(size(words), lit(window_words))

        def window_at(start: Column) -> Column:
            return struct(
                array_join(F.slice(words, start, length), " ").alias("window"),
                length.alias("length"),
            )

        return transform(sequence(lit(1), size(words) - length + 1), window_at)

    return (
        benchmark.select("item_id", inline(bind_once(_tokenize("text"), build_windows)))
        .filter("length > 0")
        .distinct()
    )


def _select_prefix_shingles(
    windows: DataFrame,
    docs: DataFrame,
    widths: Sequence[int],
    containment: ContainmentCriteria,
) -> DataFrame:
    """Select each window's prefix by lowest corpus frequency, returning each ``shingle`` and its window ``offset``."""
    window_shingles = materialize(
        windows.withColumn(
            "token", explode(_extract_postings("window", widths).postings)
        )
        .filter("token.width = width")
        .selectExpr(
            "window",
            "length",
            "width",
            "token.shingle",
            "int(token.position) AS offset",
        )
    )
    corpus_shingles = docs.select(
        explode(
            _extract_postings(
                "text", widths, _build_bloom_filter(window_shingles)
            ).postings.shingle
        )
    )
    frequencies = materialize(
        corpus_shingles.toDF("shingle").groupBy("shingle").count()
    )
    sort_key = struct(coalesce("count", lit(0)), "shingle", "offset")
    with_counts = lookup_join(
        window_shingles, frequencies, ["shingle"], ["window"], "left"
    )
    ordered = with_counts.groupBy(*windows.columns).agg(
        sort_array(collect_list(sort_key)).alias("tokens")
    )
    prefix = F.slice(
        "tokens", 1, size("tokens") - containment.needed(size("tokens")) + 1
    )
    return ordered.withColumn("token", explode(prefix)).select(
        *windows.columns, "token.shingle", "token.offset"
    )


def _build_bloom_filter(shingles: DataFrame) -> Broadcast:
    """Build and broadcast a bounded-size Bloom filter over the ``shingle`` column."""
    cell_count = min(
        max(2 ** shingles.count().bit_length(), MIN_BLOOM_CELLS), MAX_BLOOM_CELLS
    )
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(shingle, {shift}) & 63))"
        for shift in BLOOM_SHIFTS
    )
    cell_masks = (
        shingles.groupBy(col("shingle").bitwiseAND(cell_count - 1))
        .agg(bit_or(expr(mask_sql)))
        .toArrow()
    )
    cells = np.zeros(cell_count, np.int64)
    cells[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy()
    return shingles.sparkSession.sparkContext.broadcast(cells.view(np.uint64))


def _find_candidate_postings(
    docs: DataFrame, max_length_by_width: Mapping[int, int], bloom: Broadcast
) -> DataFrame:
    """Return each row's candidate prefix postings, each with the ``context`` words an enclosing window could cover.

    ``max_length_by_width`` maps each shingle width to the length of the longest window that uses it.
    """

    def add_contexts(words: Column) -> Column:
        def add_context(posting: Column) -> Column:
            position = posting.position.cast("int")
            width = posting.width.cast("int")
            radius = literal_map(max_length_by_width, "map<int, int>")[width] - width
            start = greatest(position - radius, lit(0))
            return struct(
                posting.shingle.alias("shingle"),
                position.alias("position"),
                start.alias("context_start"),
                F.slice(words, start + 1, width + 2 * radius).alias("context"),
            )

        return transform("found.postings", add_context)

    scanned = select_with_row_key(
        docs,
        "doc_id",
        "text",
        _extract_postings("text", list(max_length_by_width), bloom).alias("found"),
    )
    postings = when(
        size("found.postings") > 0, bind_once(_tokenize("text"), add_contexts)
    )
    return scanned.select(
        ROW_KEY, "doc_id", "found.n_words", postings.alias("postings")
    )


def _positions_to_spans(positions: Column) -> Column:
    """Merge sorted, distinct positions into contiguous half-open spans."""
    starts = F.filter(
        positions,
        lambda position, index: ~get(positions, index - 1).eqNullSafe(position - 1),
    )
    ends = F.filter(
        positions,
        lambda position, index: ~get(positions, index + 1).eqNullSafe(position + 1),
    )
    return zip_with(
        starts,
        ends,
        lambda start, last: struct(start.alias("start"), (last + 1).alias("end")),
    )
