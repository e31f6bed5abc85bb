"""Mix sources to target weights using weighted fair queueing (Demers et al., 1989).

Each source is a queue of shuffled documents, repeated for a number of epochs. A document's virtual finish time is
the source's cumulative token count, including that document, divided by the source's target. Sorting by finish time
keeps sources in their target proportions throughout the mix, which is truncated at the budget. Tokens are words.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    get,
    least,
    lit,
    sequence,
    size,
    transform_keys,
    try_divide,
    when,
    xxhash64,
)

from viewtally.llm.expressions import literal_map, null_to_empty, split_words
from viewtally.llm.records import ROW_KEY, join_source_rows, ledger
from viewtally.operators.frames import materialize
from viewtally.operators.joins import lookup_join
from viewtally.operators.ordered_scan import sum_fold, with_prefix_scan


@dataclass(frozen=True)
class Mixture:
    """Configuration for a data mixture.

    ``weights`` maps sources (``None`` for the null source) to weights; unlisted sources are excluded. A sequence of
    weights is assigned round-robin to the sources in code-point order, null last. ``budget`` is the token budget as a
    multiple of the corpus size. No source is read more than ``max_epochs`` times; its shortfall is redistributed.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: int = 3

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.budget < 0 or self.max_epochs < 1:
            raise ValueError(
                "a mixture needs weights and a budget that are not negative, and at least one epoch"
            )


def mix_documents(
    docs: DataFrame, mixture: Mixture, with_order: bool = True
) -> DataFrame:
    """Return the mixed dataset, with one row each time a document is sampled. See ``mix_report`` for edge cases.

    ``with_order`` adds ``epoch`` and ``mix_offset``, the number of preceding tokens and the sort key for training.
    """
    order_columns = ("epoch", "mix_offset") if with_order else ()
    return join_source_rows(
        docs,
        _schedule_documents(_build_source_queues(docs, mixture), mixture),
        *order_columns
    )


def mix_report(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, ``source``, ``source_size``, source ``target`` and tokens ``taken``.

    Documents are never split, so a source can miss its target by about one document. Null texts and texts without
    words have size 0 and are never sampled. Null is treated as its own source. Duplicate rows are queued separately,
    and finish time ties are broken by content, so results are deterministic regardless of partitioning.
    """
    queues_df = _build_source_queues(docs, mixture)
    sampled_tokens_df = (
        _schedule_documents(queues_df, mixture)
        .groupBy(ROW_KEY, "repeat")
        .agg(F.sum("size").alias("taken"))
    )
    report_df = queues_df.join(sampled_tokens_df, [ROW_KEY, "repeat"], "left").fillna(
        {"taken": 0}
    )
    return report_df.select(
        "doc_id", "size", "source", "source_size", "target", "taken"
    )


def _build_source_queues(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return each document with its source's target and the tokens ``ahead`` of it in the source's shuffled queue."""
    source = col("source").cast("string")
    token_count = size(split_words(col("text"))).cast("long")
    entries_df = ledger(
        docs,
        "doc_id",
        "source",
        _source_queue_key(source).alias("queue"),
        token_count.alias("size"),
    )
    sort_keys = [xxhash64("doc_id", "repeat"), ROW_KEY, "repeat"]
    joined_df = lookup_join(
        entries_df,
        _compute_source_targets(entries_df, mixture),
        ["queue"],
        [ROW_KEY, "repeat"],
    )
    return materialize(
        with_prefix_scan(
            joined_df, ["queue"], sort_keys, ahead=sum_fold("size")
        ).fillna({"ahead": 0})
    )


def _source_queue_key(source: Column) -> Column:
    """Return a non-null key for each source that sorts the null source last."""
    return concat(when(source.isNull(), "1").otherwise("0"), null_to_empty(source))


def _compute_source_targets(entries_df: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute each queue's ``source_size`` and token ``target`` using the water-filling algorithm.

    Sources are exhausted in order of capacity per unit weight. For each source, assuming all earlier ones are
    exhausted gives a candidate water level (tokens per unit weight) for the rest. The actual level is the maximum.
    """
    sources_df = _with_source_weights(
        materialize(
            entries_df.groupBy("queue").agg(F.sum("size").alias("source_size"))
        ),
        mixture.weights,
    )
    sources_df = materialize(
        sources_df.withColumn("capacity", mixture.max_epochs * col("source_size"))
    )
    total_tokens, total_weight = (
        value or 0
        for value in sources_df.agg(F.sum("source_size"), F.sum("weight")).first()
    )
    cumulative_df = with_prefix_scan(
        sources_df.filter("weight > 0"),
        [],
        [col("capacity") / col("weight"), "queue"],
        dry_tokens=sum_fold("capacity"),
        dry_weight=sum_fold("weight"),
    ).fillna(0, ["dry_tokens", "dry_weight"])
    tokens_per_weight = try_divide(
        mixture.budget * total_tokens - col("dry_tokens"),
        total_weight - col("dry_weight"),
    )
    water_level = cumulative_df.agg(F.max(tokens_per_weight)).first()[0] or 0.0
    return sources_df.select(
        "queue",
        "source_size",
        least("capacity", water_level * col("weight")).alias("target"),
    )


def _with_source_weights(
    sources_df: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        named_weights = {
            source: weight for source, weight in weights.items() if source is not None
        }
        queue_weights = transform_keys(
            literal_map(named_weights, "map<string, double>"),
            lambda source, _: _source_queue_key(source),
        )
        null_weight = when(
            col("queue") == _source_queue_key(lit(None)), float(weights.get(None, 0))
        )
        return sources_df.withColumn(
            "weight", coalesce(null_weight, queue_weights[col("queue")], lit(0.0))
        )
    ranked_df = with_prefix_scan(
        sources_df, [], ["queue"], rank=sum_fold(lit(1))
    ).fillna({"rank": 0})
    weight_index = (col("rank") % len(weights)).cast("int")
    return ranked_df.withColumn(
        "weight", get(lit([float(weight) for weight in weights]), weight_index)
    )


def _schedule_documents(queues_df: DataFrame, mixture: Mixture) -> DataFrame:
    """Return the document samples that fit at least halfway in the budget, with their ``epoch`` and ``mix_offset``.

    The ordered scan range-partitions by finish time, sorts each range in a task, and carries token totals across them.
    """
    token_budget = mixture.budget * (queues_df.agg(F.sum("size")).first()[0] or 0)
    candidates_df = (
        queues_df.filter("size > 0 AND target > 0")
        .withColumn("epoch", explode(sequence(lit(0), lit(mixture.max_epochs - 1))))
        .selectExpr(
            ROW_KEY,
            "repeat",
            "epoch",
            "size",
            "(epoch * source_size + ahead + size) / target AS finish",
        )
    )
    schedule_df = with_prefix_scan(
        candidates_df,
        [],
        ["finish", ROW_KEY, "repeat", "epoch"],
        mix_offset=sum_fold("size"),
    )
    return schedule_df.fillna({"mix_offset": 0}).filter(
        col("mix_offset") + col("size") / 2 <= token_budget
    )
