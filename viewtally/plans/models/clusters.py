"""K-means clustering of postcodes by hourly traffic profile."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    count,
    lit,
    sqrt,
    transform,
    zip_with,
)

from viewtally.functions.aggregates import totals_by_hour
from viewtally.functions.times import utc_hour_of_day
from viewtally.operators.frames import materialize
from viewtally.operators.views import read_valid_views
from viewtally.session import run_concurrently

MAX_ITERATIONS = 100
STARTS = 4


def daily_profiles(valid_views: DataFrame, min_views: int) -> DataFrame:
    """Compute the share of views in each of the 24 hours, for each postcode with at least ``min_views`` views."""
    return (
        valid_views.groupBy("postcode", utc_hour_of_day("event_time").alias("hour"))
        .agg(count("*").alias("views"))
        .groupBy("postcode")
        .agg(
            F.sum("views").alias("view_count"), totals_by_hour("views").alias("profile")
        )
        .filter(col("view_count") >= min_views)
        .withColumn(
            "profile", transform("profile", lambda views: views / col("view_count"))
        )
    )


def cluster_profiles(profiles: DataFrame, clusters: int) -> DataFrame:
    """Add each profile's k-means ``cluster_no`` and ``centre_distance``, its Euclidean distance to the centroid."""
    profiles = materialize(profiles)
    if profiles.isEmpty():
        return profiles.withColumns({"cluster_no": lit(0), "centre_distance": lit(0.0)})
    points = profiles.withColumn("features", array_to_vector("profile"))
    assignments = _fit_best_kmeans(points, clusters).transform(points)
    centroids = assignments.groupBy("cluster_no").agg(
        vector_to_array(Summarizer.mean(col("features"))).alias("centre")
    )
    squared_diffs = zip_with(
        "profile", "centre", lambda share, mean: F.pow(share - mean, 2)
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    # Safe to broadcast: there is only one centroid per cluster.
    with_centroid = assignments.join(broadcast(centroids), "cluster_no")
    return with_centroid.select(
        *profiles.columns, "cluster_no", distance.alias("centre_distance")
    )


def _fit_best_kmeans(points: DataFrame, clusters: int) -> KMeansModel:
    """Return the best of several k-means runs, since a single run may produce an empty or outlier-only cluster."""

    def fit_with_seed(seed: int) -> KMeansModel:
        # The default solver fails if there are fewer distinct points than clusters.
        k_means = KMeans(
            k=clusters,
            predictionCol="cluster_no",
            maxIter=MAX_ITERATIONS,
            seed=seed,
            solver="row",
        )
        return k_means.fit(points)

    def score_model(model: KMeansModel) -> tuple[int, float]:
        return (
            sum(size > 0 for size in model.summary.clusterSizes),
            -model.summary.trainingCost,
        )

    return max(
        run_concurrently(
            points.sparkSession,
            *(partial(fit_with_seed, seed) for seed in range(STARTS))
        ),
        key=score_model,
    )


def postcode_profile_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 3, min_views: int = 50
) -> DataFrame:
    """Cluster postcodes by their hourly traffic profiles."""
    return cluster_profiles(
        daily_profiles(read_valid_views(spark, data_dir), min_views), clusters
    ).drop("profile")
