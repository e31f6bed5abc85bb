"""Kafka topic access with SASL/PLAIN authentication. Requires the ``spark-sql-kafka`` connector on the cluster."""

import json
import logging
from collections.abc import Mapping
from dataclasses import dataclass

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, octet_length, when

from viewtally.operators.frames import materialize
from viewtally.sources.credentials import Credentials

log = logging.getLogger(__name__)

CREDENTIALS_ENV_PREFIX = "VIEWTALLY_BROKER"
SECURITY_PROTOCOLS = ("SASL_PLAINTEXT", "SASL_SSL")
# Records per core per micro-batch when consuming a backlog: roughly one checkpoint interval of work.
RECORDS_PER_CORE = 120_000
# The producer's default maximum request size, minus the framing overhead of one record.
MAX_RECORD_BYTES = 1_048_000
TOO_LARGE = "record_too_large"
UNAVAILABLE = "partition_unavailable"


@dataclass(frozen=True)
class Topic:
    """Connection settings for a Kafka topic. Credentials are read from the environment at connection time.

    Only ``log_bounds``, ``read_stream`` and ``write`` contact the broker directly.
    """

    servers: str
    name: str
    security_protocol: str = "SASL_PLAINTEXT"

    def client_options(self) -> dict[str, str]:
        """Return the shared connector options. In plans and logs, Spark redacts any value that mentions a password."""
        credentials = Credentials.required(CREDENTIALS_ENV_PREFIX)
        return {
            "kafka.bootstrap.servers": self.servers,
            "kafka.security.protocol": self.security_protocol,
            "kafka.sasl.mechanism": "PLAIN",
            "kafka.sasl.jaas.config": (
                "org.apache.kafka.common.security.plain.PlainLoginModule required "
                f"username={_quote(credentials.username)} password={_quote(credentials.password)};"
            ),
        }

    def consumer_options(
        self,
        group_id: str | None = None,
        start_offsets: Mapping[int, int] | None = None,
    ) -> dict[str, str]:
        """Return options to consume from ``start_offsets`` (default: earliest). A checkpoint takes precedence."""
        starting_offsets = (
            json.dumps({self.name: dict(start_offsets)})
            if start_offsets
            else "earliest"
        )
        options = self.client_options() | {
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
        }
        return options | {"kafka.group.id": group_id} if group_id else options

    def producer_options(self) -> dict[str, str]:
        return self.client_options() | {
            "topic": self.name,
            "kafka.acks": "all",
            "kafka.enable.idempotence": "true",
        }

    def stream(
        self, spark: SparkSession, group_id: str, start_offsets: Mapping[int, int]
    ) -> DataFrame:
        """Stream records from ``start_offsets``, using the schema of a stored topic."""
        return self.read_stream(
            spark, self.consumer_options(group_id, start_offsets)
        ).selectExpr(
            "bigint(partition) AS partition_id",
            "offset AS record_offset",
            "timestamp AS arrived_at",
            "string(key) AS record_key",
            "value AS payload",
        )

    def send(self, records: DataFrame) -> DataFrame:
        """Produce ``record_key`` and ``payload``. Return the records with a ``refusal`` reason, null if acknowledged.

        The connector fails a write as a whole, so each ``target_partition`` is written separately, and a failure
        marks all of its records as refused. Some may still have been delivered, as may those of a retried task.
        """
        is_too_large = octet_length("record_key") + length("payload") > MAX_RECORD_BYTES
        records = materialize(records)
        failed_partitions = []
        for (partition,) in sorted(
            records.select("target_partition").distinct().collect()
        ):
            partition_df = records.filter(
                (col("target_partition") == partition) & ~is_too_large
            )
            try:
                self.write(
                    partition_df.selectExpr("record_key AS key", "payload AS value"),
                    self.producer_options(),
                )
            except Py4JError:
                log.exception(
                    "partition %d of %s did not take its records", partition, self.name
                )
                failed_partitions.append(partition)
        reason = when(is_too_large, TOO_LARGE).when(
            col("target_partition").isin(failed_partitions), UNAVAILABLE
        )
        return records.withColumn("refusal", reason)

    def log_bounds(self, spark: SparkSession) -> DataFrame:
        """Fetch the ``earliest`` offset and ``end_offset`` per ``partition_id`` using the connector's Kafka client."""
        config = {
            name.removeprefix("kafka."): value
            for name, value in self.client_options().items()
        }
        kafka = spark._jvm.org.apache.kafka
        deserializer = kafka.common.serialization.ByteArrayDeserializer()
        consumer = kafka.clients.consumer.KafkaConsumer(
            config, deserializer, deserializer
        )
        try:
            partitions = [
                kafka.common.TopicPartition(self.name, info.partition())
                for info in consumer.partitionsFor(self.name)
            ]
            earliest_offsets = consumer.beginningOffsets(partitions)
            end_offsets = consumer.endOffsets(partitions)
            bounds = [
                (tp.partition(), earliest_offsets.get(tp), end_offsets.get(tp))
                for tp in partitions
            ]
        finally:
            consumer.close()
        return spark.createDataFrame(
            bounds, "partition_id bigint, earliest bigint, end_offset bigint"
        )

    def read_stream(self, spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
        """Read the topic as a stream of raw connector rows. A hot partition's offset range is split across tasks."""
        num_cores = spark.sparkContext.defaultParallelism
        batch_options = {
            "minPartitions": num_cores,
            "maxOffsetsPerTrigger": num_cores * RECORDS_PER_CORE,
        }
        return (
            spark.readStream.format("kafka").options(**batch_options, **options).load()
        )

    def write(self, kafka_df: DataFrame, options: Mapping[str, str]) -> None:
        kafka_df.write.format("kafka").options(**options).save()


def _quote(text: str) -> str:
    return '"' + text.replace("\\", "\\\\").replace('"', '\\"') + '"'
