"""Reports that run each corpus operator with its production settings on a directory of stored tables.

Reports contain digests instead of text, so that two runs can be compared without moving the corpus.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    format_string,
    lit,
    octet_length,
    sha2,
    sort_array,
    transform,
)

from viewtally.llm.decontamination import find_contamination
from viewtally.llm.expressions import null_to_empty
from viewtally.llm.license_scan import scan_licenses
from viewtally.llm.line_dedup import drop_common_lines
from viewtally.llm.mixing import Mixture, mix_report
from viewtally.llm.quality import judge_quality
from viewtally.llm.secret_scan import with_secrets
from viewtally.llm.sharding import assign_shard_slots, shard_for_key
from viewtally.llm.simhash import near_duplicate_groups
from viewtally.llm.tables import read_corpus_table, read_documents
from viewtally.llm.toxicity import fit_toxicity, with_toxicity

MIXTURE = Mixture(weights=(5, 2, 1), budget=1.0, max_epochs=3)
SHARD_COUNT = 40
RECORD_OVERHEAD_BYTES = 16
TOXICITY_THRESHOLD = 0.7


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint, and the smallest id among its near duplicates."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the known licenses and notices found in each document, along with the best match."""
    licenses = array_join(sort_array(array_distinct("matches.license")), ",")
    scanned = scan_licenses(read_documents(spark, data_dir))
    match_count = F.size("matches").cast("long").alias("n_matches")
    return scanned.select(
        "doc_id",
        "license",
        licenses.alias("licenses"),
        match_count,
        "is_license_text",
        "digest",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of known secret patterns and random-looking tokens in each document."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return with_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, ("assign", "access", "hex")),
        sha2(
            format_spans(F.filter("secrets", lambda span: span.kind != "random")), 256
        ).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        count_spans("random"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a mixture that weights the sources 5, 2 and 1 in turn."""
    report = mix_report(read_documents(spark, data_dir, "source"), MIXTURE)
    return report.select("doc_id", "size", "source_size", "target", "taken", "source")


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each document's words are covered by benchmark 10-grams, and which items they match."""
    contamination = find_contamination(
        read_documents(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    item_ids = sort_array(col("item_ids").cast("array<string>"))
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(item_ids).cast("long").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's line counts and digest after dropping lines that occur in ten or more documents."""
    cleaned = drop_common_lines(read_documents(spark, data_dir))
    return cleaned.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(null_to_empty("text"), 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity score. Labels for a third of the documents are held out for evaluation."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))
    docs = read_documents(spark, data_dir)
    model = fit_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return with_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def shard_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's shard and slot, and the shard it would be assigned if one more were added."""
    text = null_to_empty("text")
    size = octet_length(text).cast("long") + RECORD_OVERHEAD_BYTES
    docs = read_documents(spark, data_dir)
    assignments = assign_shard_slots(
        docs, SHARD_COUNT, "doc_id", size.alias("size"), crc32(text).alias("text_crc32")
    )
    shard_after_resize = shard_for_key(col("doc_id"), SHARD_COUNT + 1).alias(
        "grown_shard"
    )
    return assignments.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("key").alias("law"),
        "shard",
        "slot",
        shard_after_resize,
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's basic quality signals, filter result and quality probability."""
    signal_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return judge_quality(read_documents(spark, data_dir)).select(
        "doc_id", *signal_columns, "base_failed", "kept", "quality"
    )


REPORTS = (
    simhash_components,
    document_licenses,
    secret_spans,
    source_mix,
    benchmark_hits,
    deduplicated_lines,
    toxicity_scores,
    shard_placements,
    quality_verdicts,
)
