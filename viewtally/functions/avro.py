"""Avro payloads in the schema registry wire format.

A payload is a magic byte (0), a four-byte big-endian schema id and one Avro binary record. In the record, a long
is encoded as a zigzag varint, and a string as its byte length (a long) followed by its UTF-8 bytes.
"""

from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col, concat, expr, lit, octet_length
from pyspark.sql.types import BinaryType

from viewtally.functions.avro_arrays import zigzag_varints

HEADER_BYTES = 5


def extract_schema_id(payload_col: str) -> Column:
    """Extract the signed schema id from the header of ``payload_col``; null if the header is missing or invalid."""
    unsigned_id = f"bigint(conv(hex(substring({payload_col}, 2, 4)), 16, 10))"
    has_header = f"length({payload_col}) >= {HEADER_BYTES} AND substring({payload_col}, 1, 1) = X'00'"
    return expr(f"if({has_header}, ({unsigned_id} << 32) >> 32, NULL)")


def encode_event(schema_id: int) -> Column:
    """Encode ``user_id``, ``postcode``, ``webpage`` and ``event_ts`` as an Avro payload. All must be non-null."""
    encode_long = arrow_udf(zigzag_varints, BinaryType())

    def encode_string(col_name: str) -> Column:
        return concat(encode_long(octet_length(col_name)), col(col_name).cast("binary"))

    header = lit(b"\x00" + schema_id.to_bytes(4, "big", signed=True))
    return concat(
        header,
        encode_long("user_id"),
        encode_string("postcode"),
        encode_string("webpage"),
        encode_long("event_ts"),
    )
