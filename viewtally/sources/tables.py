"""Stored tables and their declared schemas. Each table is a file or folder at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

_RECORD_METADATA_SCHEMA = (
    "partition_id bigint, record_offset bigint, arrived_at timestamp"
)
_COLLECTED_LINE_SCHEMA = "deployment string, file_path string, line_no bigint, committed_at timestamp, line_text string"

EVENT_FIELDS = ("user_id", "postcode", "webpage", "event_ts")
RECORD_KEY = ("partition_id", "record_offset")
LINE_KEY = ("deployment", "file_path", "line_no")
TOPICS = ("page_views", "topic_records", "json_messages")

SCHEMAS = {
    "page_views": f"{_RECORD_METADATA_SCHEMA}, user_id bigint, postcode string, webpage string, event_ts bigint",
    "topic_records": f"{_RECORD_METADATA_SCHEMA}, record_key string, payload binary",
    "json_messages": f"{_RECORD_METADATA_SCHEMA}, record_key string, payload string",
    "schema_versions": "schema_id bigint, subject string, version_no int, schema_text string",
    "offset_commits": "consumer_group string, partition_id bigint, committed_at timestamp, next_offset bigint",
    "metric_samples": "deployment string, node string, metric string, scraped_at timestamp, reading double",
    "count_log": _COLLECTED_LINE_SCHEMA,
    "dead_letters": _COLLECTED_LINE_SCHEMA,
    "user_reviews": "user_id bigint, reviewed_at timestamp, is_bot boolean",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
