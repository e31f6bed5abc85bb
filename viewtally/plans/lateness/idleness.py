"""Effect of an idle timeout on the per-partition watermark: shorter stalls, but more late events.

Between consecutive records, a partition holds the watermark at its maximum event time (``mark``) until it has been
idle for the timeout. Records are split into blocks by arrival order. Each block receives the watermark holds that
overlap it and computes the minimum hold at each record. The maximum watermark of earlier blocks is then carried in.

Records are shuffled once, into arrival-order range buckets (``stretch``). Each bucket opens with one record per
partition summarizing that partition's earlier records, so each task computes ranks, holds and blocks independently.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    lit,
    posexplode,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    unix_seconds,
)

from viewtally.config import FRESHNESS_TARGET_S, WindowRules
from viewtally.functions.range_minima import range_minima
from viewtally.functions.times import MICROS_PER_SECOND, floor_to_multiple
from viewtally.functions.validation import is_valid
from viewtally.operators.frames import materialize, union_by_name
from viewtally.operators.joins import lookup_join
from viewtally.operators.ordered_scan import (
    assign_range_buckets,
    max_fold,
    smallest,
    sum_fold,
    with_prefix_scan,
)
from viewtally.session import get_shuffle_partitions
from viewtally.sources.tables import RECORD_KEY, read_table

SCOPES = ("all", "valid")
BLOCK_RECORDS = 100_000
# Each task sorts its records three times, so it is sized at a quarter of a normal shuffle partition.
TASKS_PER_SHUFFLE_PARTITION = 4
_NO_CLOCK, _NEVER_US = -(1 << 63), 1 << 62
_SETTING_KEY = ["clock_scope", "setting"]
_COUNT_COLUMNS = ["valid_views", "late_views", "stalled_views"]
_BLOCK_KEY = ["stretch", "block"]
_ARRIVAL_ORDER = ["arrived_us", *RECORD_KEY]


def sweep_idle_timeouts(
    events: DataFrame,
    timeouts_s: Sequence[int | None],
    rules: WindowRules,
    stall_s: int,
) -> DataFrame:
    """Count valid, late and stalled views per idle timeout and clock scope. ``None`` disables the timeout."""
    watermark_cols = _watermark_column_names(timeouts_s)
    watermarks = materialize(
        _watermarks_within_blocks(_partition_watermark_holds(events), timeouts_s)
    )
    block_maxima = materialize(
        watermarks.groupBy("clock_scope", *_BLOCK_KEY).agg(
            *(F.max(name).alias(name) for name in watermark_cols)
        )
    )
    folds = {f"carried_{name}": max_fold(name) for name in watermark_cols}
    prefix_maxima = materialize(
        with_prefix_scan(block_maxima, ["clock_scope"], _BLOCK_KEY, **folds).drop(
            *watermark_cols
        )
    )

    def count_outcomes(setting: int, watermark_col: str) -> Column:
        clock = greatest(watermark_col, f"carried_{watermark_col}")
        is_late = (
            clock
            >= floor_to_multiple("event_ts", rules.length_s) + rules.closes_after_s
        )
        is_stalled = (
            clock <= unix_seconds(timestamp_micros(col("arrived_us") - 1)) - stall_s
        )
        counts = zip(
            _COUNT_COLUMNS,
            (F.count("*"), count_if(is_late), count_if(is_stalled)),
            strict=True,
        )
        return struct(
            lit(setting).alias("setting"),
            *(count.alias(name) for name, count in counts),
        )

    outcome_counts = (
        lookup_join(
            watermarks.filter("is_valid"),
            prefix_maxima,
            ["clock_scope", *_BLOCK_KEY],
            ["arrived_us"],
        )
        .groupBy("clock_scope")
        .agg(
            array(
                *(
                    count_outcomes(setting, name)
                    for setting, name in enumerate(watermark_cols)
                )
            ).alias("outcomes")
        )
        .select("clock_scope", inline("outcomes"))
    )
    scopes = events.sparkSession.range(1).select(
        explode(lit(list(SCOPES))).alias("clock_scope")
    )
    timeouts = posexplode(lit(list(timeouts_s)).cast("array<int>")).alias(
        "setting", "idle_timeout_s"
    )
    return (
        scopes.select("*", timeouts)
        .join(outcome_counts, _SETTING_KEY, "left")
        .fillna(0, _COUNT_COLUMNS)
        .drop("setting")
    )


def _watermark_column_names(timeouts_s: Sequence[int | None]) -> list[str]:
    return [f"level_{setting}" for setting in range(len(timeouts_s))]


def _partition_watermark_holds(events: DataFrame) -> DataFrame:
    """Return each replayed record with its arrival ``rank`` and its partition's watermark hold.

    The hold starts at rank ``held_from``, with maximum event time ``mark`` and last arrival time ``seen_us``.
    ``first_rank`` is the first rank in the record's range bucket. The result includes the closing records from
    ``_range_boundary_records``.
    """
    records = events.select(
        *RECORD_KEY,
        "event_ts",
        unix_micros("arrived_at").alias("arrived_us"),
        is_valid().alias("is_valid"),
    )
    num_tasks = TASKS_PER_SHUFFLE_PARTITION * get_shuffle_partitions(
        events.sparkSession
    )
    bucketed, num_buckets = assign_range_buckets(records, _ARRIVAL_ORDER, num_tasks)
    repartitioned = union_by_name(
        bucketed, _range_boundary_records(bucketed, num_buckets)
    ).repartitionById(min(num_tasks, num_buckets), "stretch")
    replayed = _explode_clock_scopes(repartitioned).filter(
        "opens_scope IS NULL OR opens_scope = clock_scope"
    )

    preceding_rows = Window.rowsBetween(Window.unboundedPreceding, -1)
    bucket_window = preceding_rows.partitionBy("stretch", "clock_scope").orderBy(
        *_ARRIVAL_ORDER
    )
    weight = coalesce("stands_for", lit(1))
    rank_exprs = {
        "rank": F.sum(weight).over(bucket_window),
        "first_rank": F.sum("stands_for").over(bucket_window),
        "first_us": F.min(coalesce("first_us", "arrived_us")).over(bucket_window),
    }
    ranked = replayed.withColumns(rank_exprs).fillna({"rank": 0, "first_rank": 0})

    partition_window = preceding_rows.partitionBy(
        "partition_id", "stretch", "clock_scope"
    ).orderBy("rank")
    hold_exprs = {
        "mark": F.max("event_ts").over(partition_window),
        "held_from": F.max(col("rank") + weight).over(partition_window),
        "seen_us": coalesce(
            F.max("arrived_us").over(partition_window), "first_us", "arrived_us"
        ),
    }
    with_holds = ranked.withColumns(hold_exprs).fillna(
        {"mark": _NO_CLOCK, "held_from": 0}
    )
    return with_holds.filter("stands_for IS NULL").drop(
        *RECORD_KEY, "first_us", "opens_scope", "stands_for"
    )


def _explode_clock_scopes(records: DataFrame) -> DataFrame:
    """Emit one copy of each record for every ``clock_scope`` that includes it."""
    scoped = records.withColumn("clock_scope", explode(lit(list(SCOPES))))
    return scoped.filter("clock_scope = 'all' OR is_valid IS NOT FALSE")


def _range_boundary_records(records: DataFrame, num_buckets: int) -> DataFrame:
    """Build the synthetic opening and closing records for each range bucket and partition.

    An opening record summarizes its partition's records in earlier buckets for one scope: their count
    (``stands_for``), maximum event time and last arrival time, so it sorts before the bucket's own records. A closing
    record is a sentinel that sorts last and represents the watermark hold after its partition's last record.
    """
    summaries = materialize(
        _explode_clock_scopes(records)
        .groupBy("clock_scope", "partition_id", "stretch")
        .agg(
            F.count("*").alias("records"),
            F.min("arrived_us").alias("earliest_us"),
            F.max("arrived_us").alias("latest_us"),
            F.max("event_ts").alias("latest_ts"),
        )
    )
    partitions = summaries.select("partition_id").distinct()
    partition_buckets = partitions.withColumn(
        "stretch", explode(sequence(lit(0), lit(num_buckets - 1)))
    )
    bucket_starts = partition_buckets.withColumns(
        {"clock_scope": explode(lit(list(SCOPES))), "records": lit(0)}
    )
    opening_records = with_prefix_scan(
        materialize(union_by_name(bucket_starts, summaries)),
        ["clock_scope", "partition_id"],
        ["stretch", "records"],
        stands_for=sum_fold("records"),
        first_us=smallest("earliest_us"),
        arrived_us=max_fold("latest_us"),
        event_ts=max_fold("latest_ts"),
    ).filter("records = 0 AND stands_for > 0")
    opens_scope = col("clock_scope").alias("opens_scope")
    return union_by_name(
        opening_records.select(
            *partition_buckets.columns,
            "arrived_us",
            "event_ts",
            "first_us",
            "stands_for",
            opens_scope,
        ),
        partition_buckets.withColumn("arrived_us", lit(_NEVER_US)),
    )


def _watermarks_within_blocks(
    holds: DataFrame, timeouts_s: Sequence[int | None]
) -> DataFrame:
    """Compute each record's block-local watermark per timeout, as the running maximum of the minimum hold."""
    watermark_cols = _watermark_column_names(timeouts_s)
    block_size = BLOCK_RECORDS
    passthrough_cols = [
        "clock_scope",
        *_BLOCK_KEY,
        "arrived_us",
        "event_ts",
        "is_valid",
    ]

    def compute_block_watermarks(block: pa.Table) -> pa.Table:
        block = block.sort_by("rank")
        base_rank = block["rank"][0].as_py()
        starts = block["held_from"].to_numpy() - base_rank
        ends = block["rank"].to_numpy() + 1 - base_rank
        block_rows = block.slice(
            0, np.count_nonzero(ends <= block_size - base_rank % block_size)
        )
        watermarks = []
        for timeout_s in timeouts_s:
            idle_from = len(block_rows)
            if timeout_s is not None:
                idle_from = (
                    block_rows["arrived_us"]
                    .to_numpy()
                    .searchsorted(
                        block["seen_us"].to_numpy() + timeout_s * MICROS_PER_SECOND
                    )
                )
            # The partition of the immediately preceding record is never idle.
            held_until = np.minimum(ends, np.maximum(idle_from, starts + 1))
            min_holds = range_minima(
                len(block_rows),
                np.maximum(starts, 0),
                held_until,
                block["mark"].to_numpy(),
            )
            watermarks.append(np.maximum.accumulate(min_holds))
        return pa.table(
            [*block_rows.select(passthrough_cols).columns, *watermarks],
            names=[*passthrough_cols, *watermark_cols],
        )

    first_block = f"greatest(held_from, first_rank) div {block_size}"
    block_ids = expr(f"explode(sequence({first_block}, rank div {block_size}))")
    schema = "clock_scope string, stretch int, block long, arrived_us long, event_ts long, is_valid boolean"
    schema += "".join(f", {name} long" for name in watermark_cols)
    with_watermarks = (
        holds.withColumn("block", block_ids)
        .groupBy(*_BLOCK_KEY, "clock_scope")
        .applyInArrow(compute_block_watermarks, schema)
    )
    # Drop closing records: partitions appear idle there, which must not advance the watermark of later buckets.
    return with_watermarks.filter(col("arrived_us") < _NEVER_US)


def idle_timeout_sweep(
    spark: SparkSession,
    data_dir: str,
    timeouts_s: Sequence[int] = (10, 30, 120, 600),
    rules: WindowRules = WindowRules(),
    stall_s: int = FRESHNESS_TARGET_S,
) -> DataFrame:
    """Report late and stalled views under the per-partition watermark, for each idle timeout and for no timeout."""
    return sweep_idle_timeouts(
        read_table(spark, data_dir, "page_views"), [*timeouts_s, None], rules, stall_s
    )
