"""Vectorized Avro varint encoding and decoding over Arrow batches.

Built-in expressions are several times slower for this byte-level work, and ``from_avro`` requires an extra
module on the cluster and supports only one writer schema. Strings are never copied here: the JVM slices them
from the payload when decoding and concatenates them into it when encoding.
"""

import sys
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# An Avro schema type: a type name, a list of union branches, or a complex type definition.
AvroType = str | list | dict

# Encoded size in bytes of Avro's fixed-width primitives.
FIXED_SIZES = {"null": 0, "boolean": 1, "float": 4, "double": 8}


class _PayloadCursors:
    """Tracks a read offset per payload. Reading past the end of a payload marks it as broken."""

    def __init__(self, payloads: pa.Array, header_bytes: int) -> None:
        payloads = payloads.cast(pa.large_binary())
        _, offsets, data = payloads.buffers()
        bounds = np.frombuffer(
            offsets, np.int64, len(payloads) + 1, 8 * payloads.offset
        )
        self.data = np.frombuffer(data or b"", np.uint8)
        self.start, self.end = bounds[:-1], bounds[1:]
        self.at = self.start + header_bytes
        self.broken = np.zeros(len(payloads), bool)

    def value(self, rows: np.ndarray, avro_type: AvroType) -> np.ndarray | None:
        """Advance ``rows`` past one value. Return the value for integers, or the byte length for strings and bytes."""
        match avro_type:
            case "int" | "long" | {"type": "enum"}:
                return self._varint(rows)
            case "string" | "bytes":
                size = self._varint(rows)
                self._skip(rows, size)
                return size
            case [*branches]:
                branch_indices = self._varint(rows)
                self.broken[
                    rows[(branch_indices < 0) | (branch_indices >= len(branches))]
                ] = True
                for index, branch in enumerate(branches):
                    self.value(rows[branch_indices == index], branch)
            case {"type": "record", "fields": fields}:
                for field in fields:
                    self.value(rows, field["type"])
            case {"type": "array", "items": item_type}:
                self._collection(rows, [item_type])
            case {"type": "map", "values": item_type}:
                self._collection(rows, ["string", item_type])
            case {"type": "fixed", "size": size}:
                self._skip(rows, size)
            case _:
                self._skip(rows, FIXED_SIZES[avro_type])
        return None

    def _collection(self, rows: np.ndarray, entry_types: Sequence[AvroType]) -> None:
        """Skip array or map blocks until a zero count. A negative count is followed by the block's size in bytes."""
        while rows.size:
            counts = self._varint(rows)
            self.value(rows[counts < 0], "bytes")
            active_rows = rows[counts > 0]
            remaining = counts[counts > 0]
            while active_rows.size:
                prev_offsets = self.at[active_rows]
                for avro_type in entry_types:
                    self.value(active_rows, avro_type)
                has_more = (
                    (remaining > 1)
                    & (self.at[active_rows] > prev_offsets)
                    & ~self.broken[active_rows]
                )
                active_rows = active_rows[has_more]
                remaining = remaining[has_more] - 1
            rows = rows[(counts != 0) & ~self.broken[rows]]

    def _varint(self, rows: np.ndarray) -> np.ndarray:
        bits = np.zeros(len(rows), np.uint64)
        pending = np.arange(len(rows))
        for shift in range(0, 70, 7):
            self._skip(rows[pending], 1)
            pending = pending[~self.broken[rows[pending]]]
            byte = self.data[self.at[rows[pending]] - 1]
            bits[pending] |= (byte & 127).astype(np.uint64) << np.uint64(shift)
            pending = pending[byte > 127]
        self.broken[rows[pending]] = True
        return (bits >> np.uint64(1)).view(np.int64) ^ -(bits.view(np.int64) & 1)

    def _skip(self, rows: np.ndarray, size: np.ndarray | int) -> None:
        in_bounds = (size >= 0) & (size <= self.end[rows] - self.at[rows])
        self.broken[rows[~in_bounds]] = True
        self.at[rows] += size * in_bounds


def scan_records(
    schema_ids: pa.Array,
    payloads: pa.Array,
    layouts: Mapping[int, Mapping[str, AvroType]],
    selected_fields: Sequence[str],
    header_bytes: int,
) -> pa.StructArray:
    """Return each payload's ``is_broken`` flag, plus the value (or byte length) and end offset of selected fields."""
    cursors = _PayloadCursors(payloads, header_bytes)
    columns = {
        name + suffix: np.zeros(len(payloads), np.int64)
        for name in selected_fields
        for suffix in ("", "_end")
    }
    ids = schema_ids.to_numpy(zero_copy_only=False)
    for schema_id in layouts.keys() & set(schema_ids.unique().to_pylist()):
        rows = np.flatnonzero(ids == schema_id)
        for name, avro_type in layouts[schema_id].items():
            values = cursors.value(rows, avro_type)
            if name in selected_fields:
                columns[name][rows] = values
                columns[f"{name}_end"][rows] = cursors.at[rows] - cursors.start[rows]
    return pa.StructArray.from_arrays(
        [cursors.broken, *columns.values()], ["is_broken", *columns]
    )


def zigzag_varints(longs: pa.Array) -> pa.Array:
    """Encode each long as a minimal-length zigzag varint."""
    values = longs.cast(pa.int64()).to_numpy()
    bits = ((values << 1) ^ (values >> 63)).view(np.uint64)
    shifted = bits[:, None] >> np.arange(0, 70, 7, dtype=np.uint64)
    encoded = shifted.astype(np.uint8) & 127 | (shifted > 127).astype(np.uint8) << 7
    byte_mask = shifted > 0
    byte_mask[:, 0] = True
    offsets = np.concatenate([[0], byte_mask.sum(axis=1).cumsum()]).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(encoded[byte_mask])]
    return pa.Array.from_buffers(pa.binary(), len(values), buffers)
