"""Naive record-at-a-time reference implementations used to verify the library's results."""

import io
import json
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from viewtally.config import WindowRules

MICROS_PER_SECOND = 1_000_000
NULL_EVENT_FIELDS = (None, None, None, None)
EVENT_FIELD_TYPES = {
    "user_id": "long",
    "postcode": "string",
    "webpage": "string",
    "timestamp": "long",
}


class View(NamedTuple):
    partition_id: int
    record_offset: int
    arrived_at: int
    user_id: int
    postcode: str | None
    webpage: str | None
    event_ts: int

    @property
    def event(self) -> dict:
        return dict(zip(EVENT_FIELD_TYPES, self[3:], strict=True))

    @property
    def line(self) -> str:
        return json.dumps(self.event, separators=(",", ":"), ensure_ascii=False)

    @property
    def is_valid(self) -> bool:
        has_postcode = any(
            not char.isspace() or char in "\x85\xa0\u2007\u202f"
            for char in self.postcode or ""
        )
        return (
            has_postcode
            and 1_577_836_800
            <= self.event_ts
            <= self.arrived_at // MICROS_PER_SECOND + 3_600
        )


def sort_by_arrival(records: Iterable[tuple]) -> list:
    return sorted(records, key=lambda record: (record[2], record[0], record[1]))


def varint(number: int) -> bytes:
    zigzag = 2 * number if number >= 0 else -2 * number - 1
    encoded = bytearray()
    while zigzag > 127:
        zigzag, low_bits = divmod(zigzag, 128)
        encoded.append(128 + low_bits)
    return bytes([*encoded, zigzag])


def encode_avro(schema_id: int, schema_json: str, values: Mapping) -> bytes:
    def encode_value(avro_type, value) -> bytes:
        if isinstance(avro_type, list):
            return (
                varint(0)
                if value is None
                else varint(1) + encode_value("string", value)
            )
        return (
            varint(value)
            if avro_type == "long"
            else varint(len(value.encode())) + value.encode()
        )

    fields = json.loads(schema_json)["fields"]
    body = b"".join(
        encode_value(avro_field["type"], values.get(avro_field["name"]))
        for avro_field in fields
    )
    return b"\x00" + schema_id.to_bytes(4, "big", signed=True) + body


def _read_avro(body: io.BytesIO, avro_type):
    if isinstance(avro_type, list):
        return _read_avro(body, dict(enumerate(avro_type))[_read_avro(body, "long")])
    if avro_type == "null":
        return None
    if avro_type == "string":
        size = _read_avro(body, "long")
        if not 0 <= size <= len(body.getvalue()) - body.tell():
            raise LookupError("impossible length")
        return body.read(size).decode(errors="replace")
    zigzag = 0
    for index in range(10):
        byte = body.read(1)[0]
        zigzag = (zigzag + byte % 128 * 128**index) % 2**64
        if byte < 128:
            return -(zigzag + 1) // 2 if zigzag % 2 else zigzag // 2
    raise LookupError("integer too long")


def decode_avro(payload: bytes | None, schemas: Mapping[int, str]) -> tuple:
    if not payload or len(payload) < 5 or payload[0]:
        return "bad_header", *NULL_EVENT_FIELDS
    schema_id = int.from_bytes(payload[1:5], "big", signed=True)
    if schema_id not in schemas:
        return "unknown_schema", *NULL_EVENT_FIELDS
    field_types = {
        avro_field["name"]: avro_field["type"]
        for avro_field in json.loads(schemas[schema_id])["fields"]
    }
    if any(
        field_types.get(name) != avro_type
        for name, avro_type in EVENT_FIELD_TYPES.items()
    ):
        return "wrong_schema", *NULL_EVENT_FIELDS
    body = io.BytesIO(payload[5:])
    try:
        values = {
            name: _read_avro(body, avro_type) for name, avro_type in field_types.items()
        }
    except LookupError:
        return "bad_body", *NULL_EVENT_FIELDS
    return "ok", *(values[name] for name in EVENT_FIELD_TYPES)


def decode_json(payload: str | None) -> tuple:
    try:
        fields = json.loads(payload or "", parse_constant=int)
    except ValueError:
        fields = None
    if not isinstance(fields, dict):
        return "malformed", *NULL_EVENT_FIELDS
    long_values = [fields.get("user_id"), fields.get("timestamp")]
    string_values = [fields.get("postcode"), fields.get("webpage")]
    if any(
        type(number) is not int or not -(2**63) <= number < 2**63
        for number in long_values
    ):
        return "bad_field", *NULL_EVENT_FIELDS
    if any(not isinstance(text, str | None) for text in string_values):
        return "bad_field", *NULL_EVENT_FIELDS
    return "ok", *(fields.get(name) for name in EVENT_FIELD_TYPES)


def decode_views(
    records: Iterable[tuple], schemas: Mapping[int, str] | None = None
) -> list[View]:
    """Decode records as Avro, or as JSON if no schemas are given, skipping those that fail to decode."""
    decoded = (
        (record, decode_avro(record[4], schemas) if schemas else decode_json(record[4]))
        for record in records
    )
    return [
        View(*record[:3], *event)
        for record, (status, *event) in decoded
        if status == "ok"
    ]


def murmur2(key: str) -> int:
    data, multiplier = key.encode(), 0x5BD1E995
    tail_start = len(data) - len(data) % 4
    state = 0x9747B28C ^ len(data)
    for start in range(0, tail_start, 4):
        word = int.from_bytes(data[start : start + 4], "little") * multiplier % 2**32
        state = (state * multiplier ^ (word ^ word >> 24) * multiplier) % 2**32
    if data[tail_start:]:
        state = (
            (state ^ int.from_bytes(data[tail_start:], "little")) * multiplier % 2**32
        )
    state = (state ^ state >> 13) * multiplier % 2**32
    return (state ^ state >> 15) % 2**31


@dataclass
class CountResult:
    """Expected output of the count job. Window keys are ``(postcode, start, end)``, in epoch microseconds."""

    totals: Counter = field(default_factory=Counter)
    emissions: list[tuple] = field(default_factory=list)
    invalid: list[View] = field(default_factory=list)
    late: list[View] = field(default_factory=list)


def count_stream(
    views: Iterable[View],
    rules: WindowRules = WindowRules(),
    partitions: Iterable[int] = (),
) -> CountResult:
    """Compute windowed counts one event at a time, in arrival order.

    By default, a single global watermark advances on valid events only. If ``partitions`` is given, every event
    advances its own partition's watermark, and the minimum across partitions is used.
    """
    result, on_time_counts = CountResult(), Counter()
    watermarks = dict.fromkeys(partitions or [None], 0)
    for view in sort_by_arrival(views):
        start = view.event_ts // rules.length_s * rules.length_s
        window = (
            view.postcode,
            start * MICROS_PER_SECOND,
            (start + rules.length_s) * MICROS_PER_SECOND,
        )
        lateness_s = min(watermarks.values()) - start - rules.length_s
        if not view.is_valid:
            result.invalid.append(view)
        elif lateness_s >= rules.bound_s + rules.grace_s:
            result.late.append(view)
        else:
            result.totals[window] += 1
            if lateness_s >= rules.bound_s:
                result.emissions.append((*window, result.totals[window], "grace"))
            else:
                on_time_counts[window] += 1
        if partitions or view.is_valid:
            watermark_key = view.partition_id if partitions else None
            watermarks[watermark_key] = max(watermarks[watermark_key], view.event_ts)
    result.emissions += [
        (*window, total, "on_time") for window, total in on_time_counts.items()
    ]
    return result


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
