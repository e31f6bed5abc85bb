"""Catchment areas: clusters of postcodes linked, directly or transitively, by shared visitors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from viewtally.operators.frames import materialize
from viewtally.operators.joins import lookup_join
from viewtally.operators.overlaps import cluster_overlapping_sets
from viewtally.operators.views import read_valid_views


def catchment_areas(valid_df: DataFrame, min_users: int, min_percent: int) -> DataFrame:
    """Assign each postcode to a catchment area, identified by the area's minimum postcode."""
    memberships = materialize(
        valid_df.selectExpr("postcode AS set", "user_id AS member").distinct()
    )
    postcodes = materialize(
        cluster_overlapping_sets(memberships, min_users, min_percent)
    )
    group_sizes = materialize(
        postcodes.groupBy("root").agg(count("*").alias("group_size"))
    )
    return lookup_join(postcodes, group_sizes, ["root"], ["set"]).selectExpr(
        "set AS postcode",
        "size AS audience_size",
        "root AS group_postcode",
        "group_size",
    )


def linked_postcode_groups(
    spark: SparkSession, data_dir: str, min_users: int = 2, min_percent: int = 2
) -> DataFrame:
    """Group postcodes into catchment areas. By default, a link needs two shared users and 2% of the smaller audience."""
    return catchment_areas(read_valid_views(spark, data_dir), min_users, min_percent)
