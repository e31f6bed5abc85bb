"""Broker ingest rates, including messages that downstream consumers cannot decode."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, octet_length

from viewtally.functions.aggregates import total
from viewtally.functions.times import MINUTE
from viewtally.operators.frames import union_by_name
from viewtally.operators.timeline import group_by_minute
from viewtally.sources.tables import read_table

UNDECODED_TOPICS = ("topic_records", "json_messages")


def ingest_rates(records: DataFrame) -> DataFrame:
    """Compute a topic's mean ingest rates and partition skew for each minute that has records."""
    return (
        group_by_minute(records, "arrived_at", "partition_id")
        .agg(
            count("*").alias("messages"), total(octet_length("payload")).alias("bytes")
        )
        .groupBy("minute_start")
        .agg(
            (F.sum("messages") / MINUTE).alias("messages_per_second"),
            (F.sum("bytes") / MINUTE).alias("bytes_per_second"),
            count("*").alias("active_partitions"),
            (F.max("messages") / F.sum("messages")).alias("busiest_partition_share"),
        )
    )


def broker_ingest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report messages and bytes per second by topic and minute, for comparison with the job's throughput."""
    rates = (
        ingest_rates(read_table(spark, data_dir, topic)).select(
            lit(topic).alias("topic_table"), "*"
        )
        for topic in UNDECODED_TOPICS
    )
    return union_by_name(*rates)
