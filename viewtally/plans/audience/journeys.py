"""Clickstream and funnel reports. Views are processed in parallel even for skewed users such as bots."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    regexp_extract,
    struct,
    when,
)

from viewtally.functions.arrival import VISIT_ORDER
from viewtally.functions.times import MINUTE, utc_day
from viewtally.operators.frames import materialize, union_by_name, with_columns_once
from viewtally.operators.graphs import page_rank
from viewtally.operators.groups import with_share
from viewtally.operators.ordered_scan import max_fold, last_value_fold, with_prefix_scan
from viewtally.operators.views import page_visits, read_valid_views

MAX_TRANSITION_GAP_S = 30 * MINUTE
# Matches the funnel step in the path after the host: anything under /item/, then /basket, /pay and /thanks.
FUNNEL_STEP_PATTERN = r"\A[^/?#]*+/(item(?=/)|(?:basket|pay|thanks)(?![^?#]))"


def page_moves(valid_df: DataFrame) -> DataFrame:
    """Compute the count and mean time gap of each page-to-page transition in users' consecutive views."""
    visits = page_visits(valid_df)
    return (
        with_prefix_scan(
            visits,
            ["user_id"],
            VISIT_ORDER,
            from_page=last_value_fold("page"),
            from_ts=max_fold("event_ts"),
        )
        .withColumn("gap_s", col("event_ts") - col("from_ts"))
        .filter(
            (col("from_page") != col("page")) & (col("gap_s") < MAX_TRANSITION_GAP_S)
        )
        .groupBy("from_page", col("page").alias("to_page"))
        .agg(count("*").alias("move_count"), avg("gap_s").alias("mean_gap_s"))
    )


def funnel_counts(valid_df: DataFrame) -> DataFrame:
    """Count users per postcode and day, and how many of them reach each funnel step in order.

    Evaluating the funnel from both ends needs only aggregates, not an ordered scan of a user's views. The first
    item view determines the earliest qualifying basket, and the last confirmation the latest qualifying payment.
    A user completes the funnel if that payment follows that basket.
    """
    visitor_keys = ["postcode", "event_day", "user_id"]
    sort_key = struct(*VISIT_ORDER)
    views = with_columns_once(
        valid_df,
        event_day=utc_day("event_time"),
        step=regexp_extract("webpage", FUNNEL_STEP_PATTERN, 1),
    )

    def step_sort_key(step: str, condition: Column | bool = True) -> Column:
        return when((col("step") == step) & condition, sort_key)

    visitors = materialize(
        views.groupBy(*visitor_keys).agg(
            F.min(step_sort_key("item")).alias("item"),
            F.max(step_sort_key("thanks")).alias("thanks"),
        )
    )
    # Grouping by a struct forces a new shuffle, which lets Spark split join partitions skewed by bots.
    checkouts = (
        views.filter(col("step").isin("basket", "pay"))
        .join(visitors.filter("item IS NOT NULL"), visitor_keys)
        .groupBy(struct(*visitor_keys).alias("visitor"))
        .agg(
            F.min(step_sort_key("basket", sort_key > col("item"))).alias("basket"),
            F.max(step_sort_key("pay")).alias("payment"),
            F.max(step_sort_key("pay", sort_key < col("thanks"))).alias(
                "confirmed_payment"
            ),
        )
        .select(
            "visitor.postcode",
            "visitor.event_day",
            "basket",
            "payment",
            "confirmed_payment",
        )
    )
    return (
        union_by_name(visitors, checkouts)
        .groupBy("postcode", "event_day")
        .agg(
            count("user_id").alias("user_count"),
            count("item").alias("item_users"),
            count("basket").alias("basket_users"),
            count_if(col("payment") > col("basket")).alias("pay_users"),
            count_if(col("confirmed_payment") > col("basket")).alias("thanks_users"),
        )
    )


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report page transitions with their mean time gap and share of the source page's outgoing transitions."""
    return with_share(
        page_moves(read_valid_views(spark, data_dir)),
        ["from_page"],
        "move_count",
        "move_share",
    )


def page_importance(
    spark: SparkSession, data_dir: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score pages with PageRank over the observed transitions, weighted by transition count."""
    transitions = page_moves(read_valid_views(spark, data_dir))
    edges = transitions.selectExpr(
        "from_page AS source", "to_page AS target", "move_count AS weight"
    )
    return page_rank(edges, iterations, damping).toDF("page", "importance")


def payment_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per postcode and day at each funnel step: item, basket, payment and confirmation."""
    return funnel_counts(read_valid_views(spark, data_dir))
