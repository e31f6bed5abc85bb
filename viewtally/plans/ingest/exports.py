"""Export events to a keyed topic or to a redacted dataset for sharing."""

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, expr

from viewtally.functions.avro import encode_event
from viewtally.functions.lines import format_json_line
from viewtally.functions.partitioner import key_hash
from viewtally.operators.decoding import OK, decode_json_events
from viewtally.operators.frames import ensure_min_partitions
from viewtally.session import new_run_folder
from viewtally.sinks.folder_topic import FolderTopic
from viewtally.sinks.parts import (
    DEFAULT_LOAD_ID,
    resolve_load_part,
    publish,
    read_report,
)
from viewtally.sources.tables import RECORD_KEY, read_table

log = logging.getLogger(__name__)

# The registry id of the first event schema, and the topic's partition count.
EVENT_SCHEMA_ID = 11
TOPIC_PARTITIONS = 3


def is_encodable() -> Column:
    """Check that all event fields are non-null, as the event schema requires."""
    return expr(
        "user_id IS NOT NULL AND postcode IS NOT NULL AND webpage IS NOT NULL AND event_ts IS NOT NULL"
    )


def keyed_records(
    views: DataFrame,
    schema_id: int = EVENT_SCHEMA_ID,
    partitions: int = TOPIC_PARTITIONS,
    *passthrough_cols: str
) -> DataFrame:
    """Serialize encodable views as binary records keyed by postcode, with the partition the broker would assign."""
    return views.filter(is_encodable()).select(
        *RECORD_KEY,
        *passthrough_cols,
        col("postcode").alias("record_key"),
        encode_event(schema_id).alias("payload"),
        (key_hash("postcode") % partitions).cast("int").alias("target_partition"),
    )


def write_keyed_records(
    views: DataFrame,
    folder: str,
    schema_id: int = EVENT_SCHEMA_ID,
    partitions: int = TOPIC_PARTITIONS,
    load_id: str = DEFAULT_LOAD_ID,
) -> dict[str, int]:
    """Write views to a folder-backed topic and return the ``written`` and ``withheld`` counts."""

    def write(df: DataFrame, path: str) -> None:
        keyed_records(df, schema_id, partitions).write.partitionBy(
            "target_partition"
        ).parquet(path)

    return _export(
        views,
        is_encodable(),
        write,
        folder,
        resolve_load_part(views, [folder], load_id, schema_id, partitions),
    )


def write_redacted(
    messages: DataFrame, folder: str, load_id: str = DEFAULT_LOAD_ID
) -> dict[str, int]:
    """Write JSON messages without ``user_id`` and return the ``written`` and ``withheld`` counts.

    Lines are rebuilt from the remaining declared fields, so unknown fields cannot leak data either.
    Payloads that fail to decode cannot be redacted and are withheld.
    """

    def write(events: DataFrame, path: str) -> None:
        line = format_json_line(
            "postcode", "webpage", col("event_ts").alias("timestamp")
        )
        events.select(*RECORD_KEY, line.alias("line_text")).write.parquet(path)

    decoded = decode_json_events(ensure_min_partitions(messages, *RECORD_KEY))
    return _export(
        decoded,
        col("status") == OK,
        write,
        folder,
        resolve_load_part(messages, [folder], load_id),
    )


def _export(
    df: DataFrame,
    predicate: Column,
    write: Callable[[DataFrame, str], None],
    folder: str,
    part: str,
) -> dict[str, int]:
    """Publish rows matching ``predicate``, counting written and withheld rows in the same pass."""

    def write_and_count(path: str) -> dict[str, int]:
        counts = Observation()
        observed = df.observe(
            counts,
            count_if(predicate).alias("written"),
            count_if(~predicate).alias("withheld"),
        )
        write(observed.filter(predicate), path)
        return counts.get

    publish(df.sparkSession, folder, part, write_and_count)
    report = read_report(df.sparkSession, folder, part)
    log.info("%s: %s", folder, report)
    return report


def publish_keyed_records(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish page views as binary records hash-partitioned by postcode and return the records."""
    topic = work_dir or new_run_folder(spark, "publish_keyed_records")
    write_keyed_records(read_table(spark, data_dir, "page_views"), topic)
    records = FolderTopic(topic).records(spark)
    return records.selectExpr(
        *RECORD_KEY, "record_key", "hex(payload) AS payload_hex", "target_partition"
    )


def redacted_raw_export(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export the JSON events without the PII field ``user_id`` and return the exported lines."""
    export_folder = work_dir or new_run_folder(spark, "redacted_raw_export")
    write_redacted(read_table(spark, data_dir, "json_messages"), export_folder)
    lines = spark.read.schema(
        "partition_id bigint, record_offset bigint, line_text string"
    ).parquet(export_folder)
    return lines.select(*RECORD_KEY, "line_text")
