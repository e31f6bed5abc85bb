"""Bot detection from browsing patterns, so that bot traffic can be excluded from view counts."""

from datetime import UTC, datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    exp,
    expr,
    isnull,
    lit,
    when,
    zeroifnull,
)

from viewtally.functions.aggregates import total
from viewtally.functions.arrival import VISIT_ORDER
from viewtally.functions.pages import extract_path
from viewtally.functions.times import MINUTE, floor_timestamp, utc_hour_of_day
from viewtally.operators.frames import materialize
from viewtally.operators.joins import lookup_join
from viewtally.operators.ordered_scan import max_fold, with_prefix_scan
from viewtally.operators.views import read_valid_views
from viewtally.sources.tables import read_table

TEST_FROM = datetime(2025, 4, 7, tzinfo=UTC)
MAX_PAUSE_S = 30 * MINUTE

# Bots view many pages, at short or regular intervals, at any hour, and rarely check out.
FEATURES = {
    "log_views": "ln(count(*))",
    "mean_log_pause": "avg(ln(1 + pause_s))",
    "pause_spread": "stddev_pop(ln(1 + pause_s))",
    "instant_share": "count_if(pause_s <= 2) / count(*)",
    "quick_share": "count_if(pause_s <= 8) / count(*)",
    "visit_start_share": "count_if(pause_s IS NULL) / count(*)",
    "home_share": "count_if(path = '/home') / count(*)",
    "aisle_share": "count_if(startswith(path, '/aisle/')) / count(*)",
    "item_share": "count_if(startswith(path, '/item/')) / count(*)",
    "search_share": "count_if(path = '/find') / count(*)",
    "checkout_share": "count_if(path IN ('/basket', '/pay', '/thanks')) / count(*)",
    "night_share": "count_if(hour < 6) / count(*)",
}


def browsing_features(valid_views: DataFrame) -> DataFrame:
    """Compute ``view_count`` and the ``features`` array for each user."""
    gap_s = col("event_ts") - col("previous_ts")
    features = array(*(zeroifnull(expr(feature)) for feature in FEATURES.values()))
    return (
        with_prefix_scan(
            valid_views, ["user_id"], VISIT_ORDER, previous_ts=max_fold("event_ts")
        )
        .select(
            "user_id",
            when(gap_s < MAX_PAUSE_S, gap_s).alias("pause_s"),
            extract_path("webpage").alias("path"),
            utc_hour_of_day("event_time").alias("hour"),
        )
        .groupBy("user_id")
        .agg(count("*").alias("view_count"), features.alias("features"))
    )


def latest_verdicts(reviews: DataFrame, test_from: datetime) -> DataFrame:
    """Return each user's latest non-null label, assigned to the train or test split by review time."""
    return (
        reviews.filter("is_bot IS NOT NULL")
        .groupBy("user_id")
        .agg(expr("max(struct(reviewed_at, is_bot)) AS verdict"))
        .select(
            "user_id",
            "verdict.is_bot",
            when(col("verdict.reviewed_at") < test_from, "train")
            .otherwise("test")
            .alias("data_split"),
        )
    )


def score_users(users: DataFrame) -> DataFrame:
    """Add ``bot_score`` from a logistic regression fitted on the ``train`` split, or 0.5 if it lacks either class."""
    users = materialize(users)
    training_data = users.filter("data_split = 'train'").select(
        array_to_vector("features").alias("features"), expr("double(is_bot) AS label")
    )
    if training_data.select("label").distinct().count() < 2:
        return users.withColumn("bot_score", lit(0.5))
    model = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4).fit(training_data)
    # Apply the coefficients as column expressions to keep scoring within whole-stage codegen.
    terms = (
        float(weight) * col("features")[index]
        for index, weight in enumerate(model.coefficients)
    )
    return users.withColumn(
        "bot_score", 1 / (1 + exp(-sum(terms, lit(model.intercept))))
    )


def bot_scores(
    valid_views: DataFrame, reviews: DataFrame, test_from: datetime
) -> DataFrame:
    """Return the bot score and review label, if any, for every user in ``valid_views``."""
    users = browsing_features(valid_views).join(
        latest_verdicts(reviews, test_from), "user_id", "left"
    )
    scored = score_users(users.fillna({"data_split": "unlabelled"}))
    return scored.select("user_id", "view_count", "is_bot", "data_split", "bot_score")


def counts_by_user_type(
    valid_views: DataFrame, users: DataFrame, max_score: float
) -> DataFrame:
    """Count human and bot views per postcode and minute. A user's review label takes precedence over their score."""
    bots = users.filter(coalesce("is_bot", col("bot_score") > max_score))
    bots = materialize(bots.select("user_id", lit(True).alias("is_bot")))
    grouped_views = valid_views.groupBy(
        "postcode",
        floor_timestamp("event_time", MINUTE).alias("window_start"),
        "user_id",
    )
    return (
        lookup_join(
            grouped_views.agg(count("*").alias("views")),
            bots,
            ["user_id"],
            ["postcode", "window_start"],
            "left",
        )
        .groupBy("postcode", "window_start")
        .agg(
            total(when(isnull("is_bot"), col("views"))).alias("human_views"),
            total(when(col("is_bot"), col("views"))).alias("bot_views"),
        )
    )


def bot_user_scores(
    spark: SparkSession, data_dir: str, test_from: datetime = TEST_FROM
) -> DataFrame:
    """Score every user with a bot classifier trained on the users reviewed before ``test_from``."""
    return bot_scores(
        read_valid_views(spark, data_dir),
        read_table(spark, data_dir, "user_reviews"),
        test_from,
    )


def human_minute_counts(
    spark: SparkSession,
    data_dir: str,
    max_score: float = 0.5,
    test_from: datetime = TEST_FROM,
) -> DataFrame:
    """Report per-minute view counts, with known and predicted bots counted separately."""
    return counts_by_user_type(
        read_valid_views(spark, data_dir),
        bot_user_scores(spark, data_dir, test_from),
        max_score,
    )
