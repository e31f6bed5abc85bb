"""Small test tables covering ties, boundary values and malformed records. All rows and faults are synthetic."""

import json
import os
import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.by_hand import (
    EVENT_FIELD_TYPES,
    MICROS_PER_SECOND,
    View,
    encode_avro,
    varint,
)
from viewtally.sources.tables import SCHEMAS

# 2025-03-29T23:30:00Z, shortly before a day boundary.
START_EPOCH_S = 1_743_291_000
LONG_MAX = 2**63 - 1

POSTCODES = ["QA1", "QA1", "QA1", "QA1", "QB2", "QB2", "X9Z", "VV1"]
EDGE_CASE_POSTCODES = [
    None,
    "",
    " \t",
    "\u2003",
    "\xa0",
    " qa1 ",
    "QA1\n",
    'Q"\\1',
    "é1",
    "\uffff",
    "😀",
    "a/b=c",
]
PAGES = [
    f"shop.example/{path}"
    for path in ("home", "item/1", "item/2?x=/pay", "basket", "pay#top", "thanks")
]
EDGE_CASE_PAGES = [
    None,
    "",
    "?q",
    "no-slash",
    "a/b/pay",
    "shop.example/pay\n",
    "x/\r\x01\u2028😀",
    "x/" + "y" * 20_000,
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_avro_schema(**field_types) -> str:
    fields = [
        {"name": name, "type": field_type} for name, field_type in field_types.items()
    ]
    return json.dumps({"type": "record", "name": "Made", "fields": fields})


WRITER_SCHEMAS = {
    11: make_avro_schema(**EVENT_FIELD_TYPES),
    -7: make_avro_schema(**EVENT_FIELD_TYPES, referrer=["null", "string"]),
    70_000: make_avro_schema(
        timestamp="long",
        referrer=["null", "string"],
        webpage="string",
        user_id="long",
        postcode="string",
    ),
    40: make_avro_schema(**EVENT_FIELD_TYPES | {"postcode": ["null", "string"]}),
}


def write_rows(path: Path, table: str, rows: Sequence[tuple]) -> None:
    columns = [column.split() for column in SCHEMAS[table].split(", ")]
    arrays = {
        name: pa.array([row[index] for row in rows], _ARROW_TYPES[dtype])
        for index, (name, dtype) in enumerate(columns)
    }
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(arrays), path)


def write_tables(data_dir: Path, **tables: Sequence[tuple]) -> str:
    for name, rows in tables.items():
        write_rows(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


class MicroBatchSource:
    """A file-based streaming source that emits one micro-batch for each batch passed to ``add``."""

    def __init__(
        self, spark: SparkSession, base_dir: Path, table: str = "page_views"
    ) -> None:
        self.folder = base_dir / f"inbox-{table}"
        self.table = table
        self.files = 0
        self.folder.mkdir(parents=True)
        reader = spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", 1)
        self.stream: DataFrame = reader.parquet(str(self.folder))

    def add(self, *batches: Sequence[tuple]) -> DataFrame:
        for rows in batches:
            self.files += 1
            path = self.folder / f"{self.files}.parquet"
            write_rows(path, self.table, rows)
            os.utime(path, (START_EPOCH_S + self.files, START_EPOCH_S + self.files))
        return self.stream


def split_into_thirds(rows: Sequence) -> list[Sequence]:
    third = len(rows) // 3
    return [rows[:third], rows[third : 2 * third], rows[2 * third :]]


def make_views_at(*seconds: int, postcode: str = "QA1") -> list[View]:
    """Build one user's views in the given arrival order, with event times in seconds after ``START_EPOCH_S``."""
    now = (START_EPOCH_S + max(seconds)) * MICROS_PER_SECOND
    return [
        View(0, n, now + n, 1, postcode, f"shop.example/{n}", START_EPOCH_S + second)
        for n, second in enumerate(seconds)
    ]


def generate_edge_case_views(seed: int, count: int) -> list[View]:
    """Generate skewed views: one user accounts for about a third, and offsets do not always follow arrival order."""
    rng = random.Random(seed)
    now = START_EPOCH_S * MICROS_PER_SECOND
    offsets = {0: 0, 1: 2**32 - 50, 5: 900}
    views = []
    for n in range(count):
        now += rng.choice(
            [
                0,
                0,
                0,
                MICROS_PER_SECOND // 2,
                MICROS_PER_SECOND,
                MICROS_PER_SECOND,
                5 * MICROS_PER_SECOND,
                10 * MICROS_PER_SECOND,
            ]
        )
        if n % 60 == 59:
            now += rng.choice(
                [
                    120 * MICROS_PER_SECOND,
                    120 * MICROS_PER_SECOND + 1,
                    1_799 * MICROS_PER_SECOND,
                    1_800 * MICROS_PER_SECOND,
                ]
            )
        if n % 250 == 249:
            now += 86_400 * MICROS_PER_SECOND
        now_s = now // MICROS_PER_SECOND
        event_ts = now_s - rng.choice(
            [0, 0, 0, 0, 1, 4, 5, 6, 20, 34, 35, 36, 60, 65, 95, 400, -3]
        )
        if rng.random() < 0.08:
            outlier_ts = [
                0,
                -1,
                1_577_836_799,
                1_577_836_800,
                -LONG_MAX - 1,
                now_s - 90_000,
                now_s + 36,
                now_s + 90,
            ]
            far_future_ts = [now_s + 3_600, now_s + 3_601, now_s * 1000, LONG_MAX]
            event_ts = rng.choice(outlier_ts if n < 0.8 * count else far_future_ts)
        event = (
            (
                7
                if rng.random() < 1 / 3
                else rng.choice([-LONG_MAX - 1, LONG_MAX, *range(12)])
            ),
            rng.choice(POSTCODES if rng.random() < 0.85 else EDGE_CASE_POSTCODES),
            rng.choice(PAGES if rng.random() < 0.9 else EDGE_CASE_PAGES),
            event_ts,
        )
        if views and rng.random() < 0.15:
            event = rng.choice(views[-10:] if rng.random() < 0.7 else views)[3:]
        partition = rng.choice([0, 1, 1, 5] if n > 40 else [0, 1])
        for _ in range(35 if n in (100, 300) else 1):
            offsets[partition] += rng.choice([1] * 20 + [2, 70])
            views.append(View(partition, offsets[partition], now, *event))
        if n % 97 == 96:
            views[-1] = views[-1]._replace(record_offset=10**12 - n)
    rng.shuffle(views)
    return views


def _generate_binary_records(rng: random.Random) -> list[tuple]:
    records = []
    for view in generate_edge_case_views(seed=2, count=500):
        schema_id = rng.choice([11, -7, 70_000] * 10 + [40])
        string_fields = {
            "postcode": view.postcode or "",
            "webpage": view.webpage or "",
            "referrer": rng.choice([None, "r"]),
        }
        payload = encode_avro(
            schema_id, WRITER_SCHEMAS[schema_id], view.event | string_fields
        )
        corrupt_payloads = [None, b"", payload[:4], payload[:-1]]
        corrupt_payloads += [
            payload + b"!",
            b"\x00\xff" + payload,
            payload[:6] + varint(-2),
        ]
        key = rng.choice([view.postcode] * 8 + [None, "ZZ9"])
        records.append(
            (
                *view[:3],
                key,
                rng.choice(corrupt_payloads) if rng.random() < 0.1 else payload,
            )
        )
    return records


def _generate_json_payload(rng: random.Random, view: View) -> str:
    payload_variants = [
        json.dumps(view.event),
        json.dumps(
            {"extra": {"user_id": [1.5]}, "flag": True, "list": []} | view.event,
            sort_keys=True,
        ),
        json.dumps(
            view.event
            | {
                rng.choice(list(EVENT_FIELD_TYPES)): rng.choice(
                    [None, "12", 1.0, 2**63, 2**70]
                )
            }
        ),
        json.dumps({"user_id": view.user_id, "timestamp": view.event_ts}),
        f" {view.line} ",
        f"{view.line} x",
        f"[{view.line}]",
        f"[LATE] {view.line}",
        view.line[:-1],
        "",
    ]
    return view.line if rng.random() < 0.75 else rng.choice(payload_variants)


def _generate_commits(rng: random.Random, records: Sequence[tuple]) -> list[tuple]:
    commits = []
    for _ in range(90):
        partition, offset, arrived_at = rng.choice(records)[:3]
        group = rng.choice(
            ["view-counter", "View-Counter", "archiver"]
            if partition != 5
            else ["archiver"]
        )
        committed_at = arrived_at + rng.choice(
            [0, -1, 60 * MICROS_PER_SECOND, -(10**6) * MICROS_PER_SECOND]
        )
        commits += [
            (group, partition, committed_at, offset + delta)
            for delta in rng.sample([0, 1, -3, -5_000], 2)
        ]
    return [
        *commits,
        *commits[:5],
        ("view-counter", 99, START_EPOCH_S * MICROS_PER_SECOND, 5),
    ]


def _generate_metric_samples(rng: random.Random) -> list[tuple]:
    values_by_metric = {
        "records_lag_max": [0, 10, 11, 11, 50, 50, 900, 900],
        "records_in_per_second": [0] * 12 + [2.5],
        "records_out_per_second": [1],
        "checkpoint_duration_ms": [100] * 30 + [59_999, 60_000],
        "uptime_ms": None,
        "dlq_routed_count": None,
    }
    samples = []
    for deployment, node in [("a", "one"), ("a", "two"), ("A ", "one")]:
        for metric, gauge_values in values_by_metric.items():
            if deployment != "a" and metric in (
                "checkpoint_duration_ms",
                "records_in_per_second",
            ):
                continue
            now = (START_EPOCH_S + 1_200) * MICROS_PER_SECOND
            counter = 0
            for _ in range(120):
                now += rng.choice(
                    [5 * MICROS_PER_SECOND] * 12
                    + [
                        10 * MICROS_PER_SECOND,
                        10 * MICROS_PER_SECOND + 1,
                        10 * MICROS_PER_SECOND - 1,
                        290 * MICROS_PER_SECOND,
                    ]
                )
                counter = (
                    counter + rng.randrange(3)
                    if rng.random() < 0.93
                    else rng.randrange(3)
                )
                reading = float(rng.choice(gauge_values) if gauge_values else counter)
                if rng.random() < 0.08:
                    reading = rng.choice(
                        [None, float("nan"), float("inf"), float("-inf")]
                    )
                samples += [(deployment, node, metric, now, reading)] * rng.choice(
                    [1, 1, 1, 2]
                )
    rng.shuffle(samples)
    return samples


def _generate_collected_lines(rng: random.Random, lines: Sequence[str]) -> list[tuple]:
    """Assign lines to random files, duplicating some rows and committing some at a retention boundary."""
    april_2 = 1_743_552_000 * MICROS_PER_SECOND
    retention_boundaries = [
        april_2 - days * 86_400 * MICROS_PER_SECOND + delta
        for days in (30, 365)
        for delta in (-1, 0)
    ]
    rows = []
    for line_no, line in enumerate(lines):
        file_no = rng.randrange(20)
        if file_no < len(retention_boundaries):
            committed_at = retention_boundaries[file_no]
        else:
            committed_at = (
                START_EPOCH_S + rng.randrange(3_000)
            ) * MICROS_PER_SECOND + rng.choice([0, 999])
        rows += [
            (rng.choice("aab"), f"f/{file_no}", line_no, committed_at, line)
        ] * rng.choice([1, 1, 1, 2])
    rng.shuffle(rows)
    return rows


def _generate_count_lines(rng: random.Random) -> list[str]:
    lines = []
    for _ in range(300):
        minute = rng.randrange(30, 42)
        second = rng.choice(["00", "00", "00", "17"])
        result = {
            "postcode": rng.choice([*POSTCODES, "", 'Q"\\1']),
            "window_start": f"2025-03-29T23:{minute}:{second}Z",
            "window_end": f"2025-03-29T23:{minute + rng.choice([1, 1, 1, 1, 5, 0])}:{second}Z",
            "count": rng.randrange(5),
        }
        invalid_fields = [
            {"count": -1},
            {"count": 1.0},
            {"count": "1"},
            {"postcode": None},
        ]
        invalid_fields += [{"window_end": "2025-02-30T00:00:00Z"}]
        line = json.dumps(
            result | (rng.choice(invalid_fields) if rng.random() < 0.1 else {}),
            sort_keys=rng.random() < 0.1,
        )
        lines.append(
            line
            if rng.random() < 0.95
            else rng.choice(["", line[:40], line.replace("Z", "")])
        )
    return lines


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(0)
    records = _generate_binary_records(rng)
    messages = [
        (
            *view[:3],
            None,
            _generate_json_payload(rng, view) if rng.random() < 0.98 else None,
        )
        for view in generate_edge_case_views(3, 500)
    ]
    dead_letters = [
        rng.choice(["", "[LATE] "]) + _generate_json_payload(rng, view)
        for view in generate_edge_case_views(4, 400)
    ]
    review_times = [
        (1_743_984_000 + delta) * MICROS_PER_SECOND for delta in (-9, -1, 0)
    ]
    return {
        "page_views": generate_edge_case_views(seed=1, count=900),
        "topic_records": records,
        "schema_versions": [
            (schema_id, "made-up", n, schema)
            for n, (schema_id, schema) in enumerate(WRITER_SCHEMAS.items())
        ],
        "json_messages": messages,
        "offset_commits": _generate_commits(rng, records),
        "metric_samples": _generate_metric_samples(rng),
        "count_log": _generate_collected_lines(rng, _generate_count_lines(rng)),
        "dead_letters": _generate_collected_lines(rng, dead_letters),
        "user_reviews": [
            (
                rng.randrange(14),
                rng.choice(review_times),
                rng.choice([None, True, False]),
            )
            for _ in range(30)
        ],
    }
