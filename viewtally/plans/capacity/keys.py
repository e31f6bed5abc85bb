"""Postcode key skew and its effect on the job and the keyed topic's partitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    lit,
    min_by,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from viewtally.functions.aggregates import total, totals
from viewtally.functions.partitioner import key_hash
from viewtally.operators.frames import materialize, union_by_name
from viewtally.operators.ordered_scan import sum_fold, with_prefix_scan
from viewtally.operators.views import read_valid_views, window_counts
from viewtally.sources.tables import read_table


def rank_postcodes(valid_df: DataFrame) -> DataFrame:
    """Rank postcodes by descending view count, with their individual and cumulative share of views."""
    view_count = col("view_count")
    postcodes = materialize(
        window_counts(valid_df)
        .groupBy("postcode")
        .agg(
            F.sum(view_count).alias("view_count"),
            F.max(view_count).alias("peak_minute_views"),
            min_by("window_start", struct(-view_count, "window_start")).alias(
                "peak_minute"
            ),
        )
    )
    (total_views,) = postcodes.agg(total(view_count)).first()
    ranked = with_prefix_scan(
        postcodes,
        [],
        [-view_count, "postcode"],
        places_ahead=sum_fold(lit(1)),
        views_ahead=sum_fold(view_count),
    )
    return ranked.select(
        "postcode",
        view_count,
        (view_count / total_views).alias("view_share"),
        (zeroifnull("places_ahead") + 1).alias("view_rank"),
        ((zeroifnull("views_ahead") + view_count) / total_views).alias(
            "cumulative_share"
        ),
        "peak_minute_views",
        "peak_minute",
    )


def partition_loads(events: DataFrame, partition_totals: Sequence[int]) -> DataFrame:
    """Compute per-partition load for each partition count. Moved records are relative to the first count."""
    key_counts = (
        events.filter("postcode IS NOT NULL")
        .groupBy("postcode")
        .agg(count("*").alias("record_count"))
    )
    target_partition = col("key_hash") % col("partition_total")
    current_partition = col("key_hash") % partition_totals[0]
    assignments = (
        key_counts.withColumn("key_hash", key_hash("postcode"))
        .withColumn("partition_total", explode(lit(list(partition_totals))))
        .select(
            "partition_total",
            target_partition.alias("target_partition"),
            "record_count",
            lit(1).alias("key_count"),
            when(target_partition != current_partition, col("record_count")).alias(
                "moved_records"
            ),
        )
    )
    all_partitions = (
        events.sparkSession.range(partition_count, numPartitions=1).selectExpr(
            f"{partition_count} AS partition_total", "int(id) AS target_partition"
        )
        for partition_count in partition_totals
    )
    mean_load = avg("record_count").over(Window.partitionBy("partition_total"))
    return (
        union_by_name(assignments, *all_partitions)
        .groupBy("partition_total", "target_partition")
        .agg(*totals("record_count", "key_count", "moved_records"))
        .withColumn("load_factor", try_divide("record_count", mean_load))
    )


def postcode_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank postcodes by share of traffic, with their peak minute, to identify hot keys."""
    return rank_postcodes(read_valid_views(spark, data_dir))


def repartition_load(
    spark: SparkSession,
    data_dir: str,
    partition_totals: Sequence[int] = (3, 12, 24, 48),
) -> DataFrame:
    """Report partition load and moved records if the keyed topic grows from the first partition count to another."""
    return partition_loads(read_table(spark, data_dir, "page_views"), partition_totals)
