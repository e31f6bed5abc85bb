"""Offline fakes for the Kafka broker and schema registry. All host names and failures are synthetic."""

import io
import json
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from urllib.error import HTTPError
from urllib.request import Request

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from tests.by_hand import murmur2
from tests.made_up import WRITER_SCHEMAS, MicroBatchSource
from viewtally.sources.broker import Topic


@dataclass(frozen=True)
class FakeTopic(Topic):
    """A fake topic that streams each of ``batches`` as one micro-batch and stores written rows in ``received``."""

    servers: str = "broker.example:9092"
    name: str = "views"
    inbox: MicroBatchSource | None = None
    batches: Sequence[Sequence[tuple]] = ()
    offline_partitions: Collection[int] = ()
    received: list[tuple] = field(default_factory=list)

    def log_bounds(self, spark: SparkSession) -> DataFrame:
        offsets_by_partition = {}
        for partition, offset, *_ in (
            record for batch in self.batches for record in batch
        ):
            offsets_by_partition.setdefault(partition, []).append(offset)
        bounds = [
            (partition, min(offsets), max(offsets) + 1)
            for partition, offsets in offsets_by_partition.items()
        ]
        empty_bounds = [(partition, 0, 0) for partition in range(3)]
        return spark.createDataFrame(
            bounds or empty_bounds,
            "partition_id bigint, earliest bigint, end_offset bigint",
        )

    def read_stream(self, spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
        starting_offsets = json.loads(options["startingOffsets"])[self.name]
        unread_batches = (
            [
                record
                for record in batch
                if record[1] >= starting_offsets[str(record[0])]
            ]
            for batch in self.batches
        )
        return self.inbox.add(*list(unread_batches)[self.inbox.files :]).selectExpr(
            "binary(record_key) AS key",
            "payload AS value",
            "int(partition_id) AS partition",
            "record_offset AS offset",
            "arrived_at AS timestamp",
        )

    def write(self, records_df: DataFrame, options: Mapping[str, str]) -> None:
        rows = records_df.collect()
        if any(
            (murmur2(row.key) & 0x7FFFFFFF) % 3 in self.offline_partitions
            for row in rows
        ):
            raise Py4JError("no leader for this partition")
        self.received.extend(rows)


def registry_answer(request: Request, timeout: float) -> io.StringIO:
    schema = WRITER_SCHEMAS.get(int(request.full_url.rpartition("/")[2]))
    if schema is None:
        raise HTTPError(request.full_url, 404, "", {}, None)
    return io.StringIO(json.dumps({"schema": schema}))
