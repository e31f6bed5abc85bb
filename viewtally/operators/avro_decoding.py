"""Decode schema-framed Avro events, handling all registered schema versions in a single pass."""

import json
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8, substring, when
from pyspark.sql.types import StructType

from viewtally.functions.avro import HEADER_BYTES, extract_schema_id
from viewtally.functions.avro_arrays import FIXED_SIZES, AvroType, scan_records
from viewtally.operators.decoding import OK
from viewtally.operators.frames import with_columns_once

# The fields of an event and their Avro types.
EVENT_AVRO_FIELDS = {
    "user_id": "long",
    "postcode": "string",
    "webpage": "string",
    "timestamp": "long",
}


def parse_event_layout(schema_text: str) -> dict[str, AvroType] | None:
    """Return a writer schema's field types in order, or None if it is recursive or not an event record."""
    primitives = {
        name: name for name in ("int", "long", "string", "bytes", *FIXED_SIZES)
    }
    try:
        record = _resolve_type(json.loads(schema_text), primitives)
        layout = {field["name"]: field["type"] for field in record["fields"]}
    except (ValueError, KeyError, TypeError):
        return None
    return (
        layout
        if all(
            layout.get(name) == avro_type
            for name, avro_type in EVENT_AVRO_FIELDS.items()
        )
        else None
    )


def _resolve_type(avro_type: AvroType, known_types: dict[str, AvroType]) -> AvroType:
    """Resolve named type references and drop annotations. New definitions are added to ``known_types``."""
    match avro_type:
        case [*branches]:
            return [_resolve_type(branch, known_types) for branch in branches]
        case {"type": "array", "items": element_type}:
            return {"type": "array", "items": _resolve_type(element_type, known_types)}
        case {"type": "map", "values": element_type}:
            return {"type": "map", "values": _resolve_type(element_type, known_types)}
        case {"type": "record" | "enum" | "fixed"}:
            fields = [
                field | {"type": _resolve_type(field["type"], known_types)}
                for field in avro_type.get("fields", [])
            ]
            definition = known_types[_simple_name(avro_type.get("name"))] = (
                avro_type | {"fields": fields}
            )
            return definition
        case {"type": underlying_type}:
            return _resolve_type(underlying_type, known_types)
    return known_types[_simple_name(avro_type)]


def _simple_name(name: object) -> str:
    return str(name).rpartition(".")[2]


def decode_avro_events(records: DataFrame, schemas: Mapping[int, str]) -> DataFrame:
    """Decode ``payload`` into ``status`` and the four event fields, which are null unless the status is ``ok``.

    The other statuses are ``bad_header``, ``unknown_schema`` (the ID is not in ``schemas``),
    ``wrong_schema`` (the schema is not an event record) and ``bad_body`` (a field is truncated or invalid).
    Fields are matched by name; other fields and trailing bytes are dropped.
    """
    layouts = {
        schema_id: layout
        for schema_id, text in schemas.items()
        if (layout := parse_event_layout(text))
    }
    schema_id = col("schema_id")
    status = (
        when(schema_id.isNull(), "bad_header")
        .when(~schema_id.isin(*schemas), "unknown_schema")
        .when(~schema_id.isin(*layouts), "wrong_schema")
        .when(col("body.is_broken"), "bad_body")
        .otherwise(OK)
    )
    scanned_df = (
        records.withColumn("schema_id", extract_schema_id("payload"))
        .withColumn("body", _scan_payload_body(layouts))
        .withColumn("status", status)
    )
    event_columns = {
        "user_id": col("body.user_id"),
        "postcode": _extract_string_field("postcode"),
        "webpage": _extract_string_field("webpage"),
        "event_ts": col("body.timestamp"),
    }
    fields = {
        name: when(col("status") == OK, value) for name, value in event_columns.items()
    }
    return with_columns_once(scanned_df, status=col("status"), **fields).drop(
        "schema_id", "body"
    )


def _scan_payload_body(layouts: Mapping[int, Mapping[str, AvroType]]) -> Column:
    fields_ddl = ", ".join(
        f"{name} bigint, {name}_end bigint" for name in EVENT_AVRO_FIELDS
    )

    @arrow_udf(StructType.fromDDL(f"is_broken boolean, {fields_ddl}"))
    def scan(schema_ids: pa.Array, payloads: pa.Array) -> pa.Array:
        return scan_records(
            schema_ids, payloads, layouts, list(EVENT_AVRO_FIELDS), HEADER_BYTES
        )

    return scan("schema_id", "payload")


def _extract_string_field(name: str) -> Column:
    """Extract a string from the payload using its scanned size and end offset. Malformed UTF-8 becomes U+FFFD."""
    size = col("body")[name]
    end = col("body")[f"{name}_end"]
    return make_valid_utf8(substring("payload", end - size + 1, size).cast("string"))
