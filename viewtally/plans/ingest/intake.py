"""Record-level decoding and validation of stored topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit, timestamp_seconds

from viewtally.config import ValidationRules
from viewtally.functions.times import MINUTE, utc_day
from viewtally.functions.validation import DISTRICT_PATTERN, VALID, is_valid, verdict
from viewtally.operators.avro_decoding import decode_avro_events
from viewtally.operators.decoding import decode_json_events
from viewtally.operators.frames import union_by_name, ensure_min_partitions
from viewtally.operators.views import rejected_views
from viewtally.session import new_run_folder, run_concurrently
from viewtally.sinks.parts import DEFAULT_LOAD_ID, resolve_load_part, publish
from viewtally.sources.registry import read_stored_schemas
from viewtally.sources.tables import EVENT_FIELDS, RECORD_KEY, SCHEMAS, read_table

# Reject malformed postcodes, and future timestamps from client clock skew, which make other events late.
STRICT_RULES = ValidationRules(max_ahead_s=MINUTE, postcode_pattern=DISTRICT_PATTERN)


def split_by_verdict(
    events: DataFrame,
    valid_folder: str,
    quarantine: str,
    rules: ValidationRules = ValidationRules(),
    load_id: str = DEFAULT_LOAD_ID,
) -> None:
    """Write valid views unchanged to ``valid_folder`` and quarantine invalid views with their rejection reason."""
    spark = events.sparkSession
    part = resolve_load_part(events, [valid_folder, quarantine], load_id, rules)
    run_concurrently(
        spark,
        lambda: publish(
            spark,
            valid_folder,
            part,
            events.filter(is_valid(rules=rules)).write.parquet,
        ),
        lambda: publish(
            spark,
            quarantine,
            part,
            rejected_views(events, rules).hint("rebalance").write.parquet,
        ),
    )


def compare_verdicts(
    events: DataFrame, current: ValidationRules, proposed: ValidationRules
) -> DataFrame:
    """Count events and distinct postcodes by arrival day and validation result under current and proposed rules."""
    return events.groupBy(
        utc_day("arrived_at").alias("arrival_day"),
        verdict(rules=current).alias("present_verdict"),
        verdict(rules=proposed).alias("proposed_verdict"),
    ).agg(
        count("*").alias("view_count"),
        count_distinct("postcode").alias("postcode_count"),
    )


def decode_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each binary record with its writer schema, returning the event or an error status."""
    events = decode_avro_events(
        read_table(spark, data_dir, "topic_records"),
        read_stored_schemas(spark, data_dir),
    )
    return events.select(*RECORD_KEY, "status", *EVENT_FIELDS)


def decode_json_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each JSON message, returning the event or an error status."""
    events = decode_json_events(
        ensure_min_partitions(read_table(spark, data_dir, "json_messages"), *RECORD_KEY)
    )
    return events.select(*RECORD_KEY, "status", *EVENT_FIELDS)


def validate_views(
    spark: SparkSession,
    data_dir: str,
    rules: ValidationRules = ValidationRules(),
    work_dir: str | None = None,
) -> DataFrame:
    """Split page views into valid and quarantined sets and return each row's validation result and event time."""
    work_dir = work_dir or new_run_folder(spark, "validate_views")
    split_by_verdict(
        read_table(spark, data_dir, "page_views"),
        f"{work_dir}/valid",
        f"{work_dir}/quarantine",
        rules,
    )
    valid = spark.read.schema(SCHEMAS["page_views"]).parquet(f"{work_dir}/valid")
    rejected = spark.read.schema(f"{SCHEMAS['page_views']}, verdict string").parquet(
        f"{work_dir}/quarantine"
    )
    return union_by_name(
        valid.select(
            *RECORD_KEY,
            lit(VALID).alias("verdict"),
            timestamp_seconds("event_ts").alias("event_time"),
        ),
        rejected.select(*RECORD_KEY, "verdict"),
    )


def validation_rule_impact(
    spark: SparkSession, data_dir: str, proposed: ValidationRules = STRICT_RULES
) -> DataFrame:
    """Report how many validation results would change under the proposed rules, before they are rolled out."""
    return compare_verdicts(
        read_table(spark, data_dir, "page_views"), ValidationRules(), proposed
    )
