"""A folder-backed topic for keyed records, used to dry-run a load without a broker."""

import uuid
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from viewtally.operators.frames import materialize
from viewtally.sinks.parts import publish
from viewtally.sources.broker import MAX_RECORD_BYTES, TOO_LARGE, UNAVAILABLE

_RECORD_SCHEMA = "partition_id bigint, record_offset bigint, record_key string, payload binary, target_partition int"


@dataclass(frozen=True)
class FolderTopic:
    """Simulates a broker topic, rejecting oversized payloads and records sent to offline partitions."""

    folder: str
    max_payload_bytes: int = MAX_RECORD_BYTES
    offline_partitions: Collection[int] = ()

    def send(self, records: DataFrame) -> DataFrame:
        """Append the accepted records and return all ``records`` with a ``refusal`` column, null if accepted."""
        is_offline = col("target_partition").isin(list(self.offline_partitions))
        rejection_reason = when(
            length("payload") > self.max_payload_bytes, TOO_LARGE
        ).when(is_offline, UNAVAILABLE)
        results = materialize(records.withColumn("refusal", rejection_reason))
        accepted = results.filter("refusal IS NULL").select(
            *(field.split()[0] for field in _RECORD_SCHEMA.split(", "))
        )
        writer = accepted.write.partitionBy("target_partition")
        publish(
            records.sparkSession, self.folder, f"load={uuid.uuid4()}", writer.parquet
        )
        return results

    def records(self, spark: SparkSession) -> DataFrame:
        """Read all records in the topic, each with the partition and offset of its source view."""
        return spark.read.schema(_RECORD_SCHEMA).parquet(self.folder).drop("load")
