"""Data quality audits of producer records: schemas, fields, keys and postcodes."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnull,
    lit,
    struct,
    translate,
    trim,
    when,
)

from viewtally.functions.aggregates import total
from viewtally.functions.avro import extract_schema_id
from viewtally.functions.times import utc_day
from viewtally.functions.validation import DISTRICT_PATTERN, matches_whole
from viewtally.operators.avro_decoding import EVENT_AVRO_FIELDS, decode_avro_events
from viewtally.operators.decoding import OK
from viewtally.operators.frames import ensure_min_partitions
from viewtally.operators.groups import with_share
from viewtally.operators.strict_json import json_type, with_json_fields
from viewtally.operators.views import read_valid_views
from viewtally.sources.registry import read_stored_schemas
from viewtally.sources.tables import RECORD_KEY, read_table


def schemas_by_day(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Count records per day and header schema id, enriched with schema registry metadata."""
    usage = (
        records.groupBy(
            utc_day("arrived_at").alias("arrival_day"),
            extract_schema_id("payload").alias("schema_id"),
        )
        .agg(
            count("*").alias("record_count"),
            F.min("arrived_at").alias("first_at"),
            F.max("arrived_at").alias("last_at"),
        )
        .filter("schema_id IS NOT NULL")
    )
    return (
        with_share(usage, ["arrival_day"], "record_count", "day_share")
        .join(registry, "schema_id", "left")
        .select(
            "arrival_day",
            "schema_id",
            "subject",
            "version_no",
            "record_count",
            "first_at",
            "last_at",
            "day_share",
        )
    )


def fields_by_day(messages: DataFrame) -> DataFrame:
    """Count JSON objects per day, top-level field and type, flagging field/type pairs declared in the event schema."""
    declared_fields = [
        struct(lit(name), lit(field_type))
        for name, field_type in EVENT_AVRO_FIELDS.items()
    ]
    return (
        with_json_fields(messages, col("payload"))
        .select(
            utc_day("arrived_at").alias("arrival_day"),
            explode("fields").alias("field_name", "value"),
        )
        .groupBy("arrival_day", "field_name", json_type("value").alias("json_type"))
        .agg(count("*").alias("message_count"))
        .withColumn(
            "is_declared", struct("field_name", "json_type").isin(*declared_fields)
        )
    )


def keys_by_postcode(decoded: DataFrame) -> DataFrame:
    """Count successfully decoded records, null keys, mismatched keys and distinct partitions per postcode."""
    return (
        decoded.filter(col("status") == OK)
        .groupBy("postcode")
        .agg(
            count("*").alias("record_count"),
            count_if(isnull("record_key")).alias("null_keys"),
            count_if(col("record_key") != col("postcode")).alias("wrong_keys"),
            count_distinct("partition_id").alias("partition_count"),
        )
    )


def spellings_by_postcode(views: DataFrame) -> DataFrame:
    """Count valid views and spelling variants per canonical (trimmed, uppercase) postcode."""
    canonical = col("canonical_postcode")
    return (
        views.groupBy("postcode")
        .agg(count("*").alias("views"))
        .withColumn(
            "canonical_postcode",
            translate(trim("postcode"), ascii_lowercase, ascii_uppercase),
        )
        .groupBy(canonical)
        .agg(
            F.sum("views").alias("view_count"),
            count("*").alias("spellings"),
            total(when(col("postcode") != canonical, col("views"))).alias(
                "variant_views"
            ),
        )
        .withColumn("well_formed", matches_whole(canonical, DISTRICT_PATTERN))
    )


def schema_version_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily usage of registered and unregistered schema ids to track a rollout."""
    return schemas_by_day(
        read_table(spark, data_dir, "topic_records"),
        read_table(spark, data_dir, "schema_versions"),
    )


def json_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report top-level JSON fields and types per day to detect schema drift: renamed, new or retyped fields."""
    return fields_by_day(
        ensure_min_partitions(read_table(spark, data_dir, "json_messages"), *RECORD_KEY)
    )


def record_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null or mismatched record keys and the partition count for each postcode."""
    records = read_table(spark, data_dir, "topic_records")
    return keys_by_postcode(
        decode_avro_events(records, read_stored_schemas(spark, data_dir))
    )


def postcode_spelling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many valid views use padded, lowercase or malformed variants of each postcode."""
    return spellings_by_postcode(read_valid_views(spark, data_dir))
