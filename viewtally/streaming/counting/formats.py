"""Input message formats for the count job.

A format adds the event fields to a batch, plus three columns: ``status``, which is ``ok`` or the
decoding error; ``is_dropped``, which flags records excluded from all outputs; and ``as_received``,
the original text, if any, to archive and dead-letter instead of the formatted event line.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit

from viewtally.operators.avro_decoding import decode_avro_events
from viewtally.operators.decoding import OK, decode_json_events

Format = Callable[[DataFrame], DataFrame]


def decoded_events(batch: DataFrame) -> DataFrame:
    """Add the format columns to events that are already decoded."""
    return batch.withColumns(
        {"status": lit(OK), "is_dropped": lit(False), "as_received": _null_string()}
    )


def json_payloads(batch: DataFrame) -> DataFrame:
    """Decode JSON payloads, keeping the original text. Malformed payloads are rejected; only nulls are dropped."""
    events_df = decode_json_events(
        batch.withColumn("payload", col("payload").cast("string"))
    )
    return events_df.withColumns(
        {"is_dropped": isnull("payload"), "as_received": col("payload")}
    )


def avro_format(get_schemas: Callable[[DataFrame], Mapping[int, str]]) -> Format:
    """Return a format for Avro payloads framed with a schema id. Undecodable ones have no text form and are dropped.

    ``get_schemas`` is called for every batch, so versions registered while the job runs are picked up.
    """

    def decode(batch: DataFrame) -> DataFrame:
        events_df = decode_avro_events(batch, get_schemas(batch))
        return events_df.withColumns(
            {"is_dropped": col("status") != OK, "as_received": _null_string()}
        )

    return decode


def _null_string() -> Column:
    return lit(None).cast("string")
