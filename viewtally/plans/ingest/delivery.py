"""Publish views to a topic that may reject records, retrying only unacknowledged records on a rerun."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnull, length, lit, when

from viewtally import storage
from viewtally.functions.aggregates import total
from viewtally.operators.frames import empty_frame, union_by_name
from viewtally.plans.ingest.exports import (
    EVENT_SCHEMA_ID,
    TOPIC_PARTITIONS,
    is_encodable,
    keyed_records,
)
from viewtally.session import new_run_folder
from viewtally.sinks.folder_topic import FolderTopic
from viewtally.sinks.parts import publish
from viewtally.sources.broker import Topic
from viewtally.sources.tables import RECORD_KEY, read_table

log = logging.getLogger(__name__)

ACKNOWLEDGED = "acknowledged"
REFUSED = "refused"
UNENCODABLE = "unencodable"
_DELIVERY_LOG_SCHEMA = "partition_id bigint, record_offset bigint, user_id bigint, status string, refusal string, run int"


def deliver_views(
    views: DataFrame,
    topic: Topic | FolderTopic,
    log_folder: str,
    schema_id: int = EVENT_SCHEMA_ID,
    partitions: int = TOPIC_PARTITIONS,
) -> dict[str, int]:
    """Send views not yet acknowledged in the delivery log and return this run's counts by status.

    Every send result is logged. Rejections include the user and reason and do not abort the load. Delivery is
    at-least-once: if a run fails between sending and logging, the next run resends its records.
    """
    spark = views.sparkSession
    run = len(storage.list_names(spark, log_folder))
    delivered = read_delivery_log(spark, log_folder).filter(
        col("status") == ACKNOWLEDGED
    )
    pending = views.join(delivered, list(RECORD_KEY), "left_anti")
    send_results = topic.send(keyed_records(pending, schema_id, partitions, "user_id"))
    entries = union_by_name(
        send_results.withColumn(
            "status", when(isnull("refusal"), ACKNOWLEDGED).otherwise(REFUSED)
        ),
        views.filter(~is_encodable()).withColumn("status", lit(UNENCODABLE)),
    )
    publish(
        spark,
        log_folder,
        f"run={run}",
        entries.select(*RECORD_KEY, "user_id", "status", "refusal").write.parquet,
    )

    counts = dict.fromkeys((ACKNOWLEDGED, REFUSED, UNENCODABLE), 0)
    run_entries = read_delivery_log(spark, log_folder).filter(col("run") == run)
    for status, reason, count in (
        run_entries.groupBy("status", "refusal").count().collect()
    ):
        counts[status] += count
        if reason:
            log.warning(
                "%d records were refused (%s); %s/run=%d lists them",
                count,
                reason,
                log_folder,
                run,
            )
    return counts


def read_delivery_log(spark: SparkSession, log_folder: str) -> DataFrame:
    """Read the delivery ``status`` of each view processed by each ``run`` (numbered from 0)."""
    if not storage.list_names(spark, log_folder):
        return empty_frame(spark, _DELIVERY_LOG_SCHEMA)
    return spark.read.schema(_DELIVERY_LOG_SCHEMA).parquet(log_folder)


def publish_recovery_job(
    spark: SparkSession,
    data_dir: str,
    max_payload_bytes: int = 1024,
    offline_partition: int = 2,
    work_dir: str | None = None,
) -> DataFrame:
    """Publish during a simulated partition outage, retry, and return each view's outcome and copy count."""
    work_dir = work_dir or new_run_folder(spark, "publish_recovery_job")
    topic = FolderTopic(f"{work_dir}/topic", max_payload_bytes)
    log_folder = f"{work_dir}/delivery_log"
    for destination in (replace(topic, offline_partitions=[offline_partition]), topic):
        deliver_views(
            read_table(spark, data_dir, "page_views"), destination, log_folder
        )

    first_ack_run = F.min(when(col("status") == ACKNOWLEDGED, col("run")))
    outcome = when(first_ack_run == 0, "first_run").when(
        first_ack_run > 0, "second_run"
    )
    outcome = outcome.when(bool_or(col("status") == REFUSED), REFUSED).otherwise(
        UNENCODABLE
    )
    return (
        union_by_name(
            read_delivery_log(spark, log_folder),
            topic.records(spark).withColumn("copies", lit(1)),
        )
        .groupBy(*RECORD_KEY)
        .agg(
            outcome.alias("outcome"),
            total("copies").alias("topic_copies"),
            F.max("target_partition").alias("target_partition"),
            F.max(length("payload")).cast("bigint").alias("payload_bytes"),
        )
    )
