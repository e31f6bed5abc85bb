"""Tests for payload decoding, validation and line formats. All corrupt payloads are synthetic."""

import json
import random
from collections import Counter, defaultdict

import pytest

from tests import by_hand
from tests.by_hand import EVENT_FIELD_TYPES, MICROS_PER_SECOND, View, varint
from tests.compare import assert_same_rows, collect_rows, read_table_rows
from tests.made_up import (
    LONG_MAX,
    START_EPOCH_S,
    WRITER_SCHEMAS,
    make_avro_schema,
    write_tables,
)
from viewtally.catalog import JOBS
from viewtally.functions.lines import (
    format_count_line,
    count_line_bytes,
    format_event_line,
    event_line_bytes,
    file_bytes,
    parse_count_line,
)
from viewtally.functions.partitioner import key_hash
from viewtally.functions.validation import is_valid, verdict
from viewtally.operators.avro_decoding import decode_avro_events, parse_event_layout
from viewtally.operators.decoding import decode_count_lines, decode_json_events
from viewtally.operators.views import valid_views, window_counts
from viewtally.sources.registry import read_stored_schemas
from viewtally.sources.tables import read_table


@pytest.fixture
def table(spark, tmp_path):
    return lambda name, rows: read_table(
        spark, write_tables(tmp_path, **{name: rows}), name
    )


def test_validation_verdicts_at_boundary_values(table):
    cases = [
        ("QA1", START_EPOCH_S, "valid"),
        ("QA1", 1_577_836_800, "valid"),
        ("QA1", 1_577_836_799, "too_old"),
        ("QA1", 0, "too_old"),
        ("QA1", -LONG_MAX - 1, "too_old"),
        ("QA1", START_EPOCH_S + 3_600, "valid"),
        ("QA1", START_EPOCH_S + 3_601, "future"),
        ("QA1", LONG_MAX, "future"),
        *(
            (blank, 0, "blank_postcode")
            for blank in (None, "", "  ", "\t\n", "\u2003", "\x1c", "\u3000")
        ),
        *(
            (space, START_EPOCH_S, "valid")
            for space in ("\xa0", "\u2007", "\u200b", "\x85")
        ),
    ]
    views = table(
        "page_views",
        [
            (0, 0, START_EPOCH_S * MICROS_PER_SECOND + 999_999, 1, postcode, None, ts)
            for postcode, ts, _ in cases
        ],
    )
    validated = views.select("postcode", "event_ts", verdict(), is_valid())
    assert_same_rows(
        collect_rows(validated), [(*case, case[2] == "valid") for case in cases]
    )


def test_event_line_escapes_only_required_characters(table):
    views = table(
        "page_views", [(0, 0, 0, -1, None, 'a/"\\\b\t\n\f\r\x1f\x7fé😀', LONG_MAX)]
    )
    webpage = r"a/\"\\\b\t\n\f\r\u001F" + "\x7fé😀"
    expected = (
        f'{{"user_id":-1,"postcode":null,"webpage":"{webpage}","timestamp":{LONG_MAX}}}'
    )
    assert collect_rows(views.select(format_event_line())) == [(expected,)]


def test_json_decoding_is_strict(table):
    valid_json = '{"user_id":1,"postcode":"QA1","webpage":"a","timestamp":2}'
    numbers = [
        "-0",
        "02",
        "2.0",
        "2e0",
        "+2",
        "NaN",
        '"2"',
        "true",
        "[2]",
        "null",
        "1e999",
        "9" * 18,
        "9" * 19,
    ]
    numbers += [str(LONG_MAX), str(-LONG_MAX - 1), str(-LONG_MAX - 2)]
    texts = [
        r'"Q\/"',
        r'"😀"',
        r'"\ud83d\ude00"',
        r'"\x"',
        '"\t"',
        '"a"b"',
        "'a'",
        "{}",
        "7",
        '""',
        '":, }"',
    ]
    suffixes = [
        "}\n",
        "} x",
        "}{}",
        "},1",
        "},1]",
        "}]",
        ",}",
        "}//",
        ',"timestamp":3}',
        ',"user_id":null}',
    ]
    suffixes += [
        ',"x":{"a":1,"a":2}}',
        ',"user_id":5}',
        r',"user\u005fid":5}',
        ',"Postcode":5}',
        ',"x":Infinity}',
    ]
    payloads = [
        None,
        "",
        " ",
        "null",
        "7",
        "{}",
        f"[{valid_json}]",
        f"\ufeff{valid_json}",
        f"\r\n\t {valid_json}",
        json.dumps(valid_json),
    ]
    payloads += [valid_json.replace(":2", f":{number}") for number in numbers]
    payloads += [valid_json.replace('"QA1"', text) for text in texts]
    payloads += [valid_json[:-1] + suffix for suffix in suffixes]
    payloads += [valid_json[:length] for length in range(len(valid_json))]

    messages = table(
        "json_messages", [(0, 0, 0, None, payload) for payload in payloads]
    )
    events = decode_json_events(messages.select("payload"))
    assert_same_rows(
        collect_rows(events),
        [(payload, *by_hand.decode_json(payload)) for payload in payloads],
    )


def test_count_lines_require_valid_timestamps_and_non_negative_integer_count(table):
    line = '{"postcode":"QA1","window_start":"2024-02-29T23:59:00Z","window_end":"2024-03-01T00:00:00Z","count":0}'
    corruptions = [
        ("02-29", "02-30"),
        ("23:59:00", "24:00:00"),
        ("59:00", "59:60"),
        ("00Z", "00"),
        ("T23", " 23"),
    ]
    corruptions += [
        ("2024-02", "2024-2"),
        (":0}", ":-1}"),
        (":0}", ":0.0}"),
        ('"QA1"', "null"),
        ("QA1", 'Q"1'),
    ]
    lines = [line, *(line.replace(*corruption) for corruption in corruptions)]
    decoded = decode_count_lines(
        table("count_log", [("a", "f", 1, 0, text) for text in lines])
    )
    assert_same_rows(
        collect_rows(decoded.select("line_text", "is_readable")),
        [(text, text == line) for text in lines],
    )


def test_avro_decoding_matches_reference_on_fuzzed_payloads(table):
    rng = random.Random(0)
    event = {
        "user_id": -LONG_MAX - 1,
        "postcode": "é1😀",
        "webpage": "日本/ü",
        "timestamp": LONG_MAX,
        "referrer": "r",
    }
    payloads = [None, b"\x00\x00\x00\x00\x0b" + b"\x80" * 10 + b"\x00" * 4]
    for schema_id, schema in WRITER_SCHEMAS.items():
        encoded = by_hand.encode_avro(schema_id, schema, event)
        payloads += [encoded[:length] for length in range(len(encoded) + 1)]
        for pos in rng.choices(range(len(encoded)), k=1_000):
            payloads.append(
                encoded[:pos]
                + rng.randbytes(2)
                + encoded[pos + 2 :]
                + rng.randbytes(rng.randrange(3))
            )

    records = table(
        "topic_records", [(0, 0, 0, None, payload) for payload in payloads]
    ).select("payload")
    expected = [
        (payload, *by_hand.decode_avro(payload, WRITER_SCHEMAS)) for payload in payloads
    ]
    assert {row[1] for row in expected} == {
        "ok",
        "bad_header",
        "unknown_schema",
        "wrong_schema",
        "bad_body",
    }
    assert_same_rows(
        collect_rows(decode_avro_events(records, WRITER_SCHEMAS)), expected
    )


def test_new_fields_of_other_primitive_types_are_skipped(table):
    date_type = {"type": "int", "logicalType": "date"}
    schema = make_avro_schema(
        flag="boolean", price=["double", "null"], day=date_type, **EVENT_FIELD_TYPES
    )
    event = by_hand.encode_avro(
        1,
        WRITER_SCHEMAS[11],
        {"user_id": 3, "postcode": "P", "webpage": "w", "timestamp": 4},
    )
    payload = event[:5] + b"\x01" + varint(0) + bytes(8) + varint(20_000) + event[5:]
    records = table("topic_records", [(0, 0, 0, None, payload)]).select("payload")
    assert collect_rows(decode_avro_events(records, {1: schema})) == [
        (payload, "ok", 3, "P", "w", 4)
    ]
    assert collect_rows(decode_avro_events(records, {}).select("status")) == [
        ("unknown_schema",)
    ]


def test_new_fields_of_complex_types_are_skipped(table):
    enum_type = {"type": "enum", "name": "shop.Kind", "symbols": ["PHONE", "DESK"]}
    record_type = {
        "type": "record",
        "name": "Device",
        "fields": [{"name": "user_id", "type": enum_type}],
    }
    schema = make_avro_schema(
        device=record_type,
        others={"type": "array", "items": ["null", "Device", "shop.Kind"]},
        tags={"type": "map", "values": {"type": "fixed", "name": "Pair", "size": 2}},
        nothing={"type": "array", "items": "null"},
        **EVENT_FIELD_TYPES,
    )
    event = by_hand.encode_avro(
        1,
        WRITER_SCHEMAS[11],
        {"user_id": 3, "postcode": "P", "webpage": "w", "timestamp": 4},
    )
    array_bytes = b"".join(map(varint, [2, 0, 1, 1, -1, 2, 2, 0, 0]))
    map_bytes = varint(1) + varint(1) + b"k" + b"vv" + varint(0)
    populated = (
        event[:5]
        + varint(1)
        + array_bytes
        + map_bytes
        + varint(2**60)
        + varint(0)
        + event[5:]
    )
    empty = event[:5] + bytes(4) + event[5:]
    truncated = [populated[:length] for length in range(5, len(populated))]

    records = table(
        "topic_records",
        [(0, 0, 0, None, payload) for payload in (populated, empty, *truncated)],
    ).select("payload")
    expected = [(payload, "ok", 3, "P", "w", 4) for payload in (populated, empty)]
    expected += [
        (payload, "bad_body", *by_hand.NULL_EVENT_FIELDS) for payload in truncated
    ]
    assert_same_rows(collect_rows(decode_avro_events(records, {1: schema})), expected)


@pytest.mark.parametrize(
    "schema",
    [
        *("", '"long"', "[]", "{}", "7"),
        make_avro_schema(**EVENT_FIELD_TYPES | {"user_id": "int"}),
        make_avro_schema(**EVENT_FIELD_TYPES, other="Undefined"),
        make_avro_schema(**EVENT_FIELD_TYPES, previous=["null", "Made"]),
    ],
)
def test_parse_event_layout_returns_none_for_unsupported_schemas(schema):
    assert parse_event_layout(schema) is None


def test_avro_topic_reports_match_reference(spark, data_dir):
    schemas = read_stored_schemas(spark, data_dir)
    records = read_table_rows(data_dir, "topic_records")
    decoded = [by_hand.decode_avro(record[4], schemas) for record in records]
    expected = [
        (*record[:2], *event) for record, event in zip(records, decoded, strict=True)
    ]
    assert_same_rows(
        collect_rows(JOBS["decode_topic_records"](spark, data_dir)), expected
    )

    keys_by_postcode = defaultdict(list)
    partitions_by_postcode = defaultdict(set)
    hourly_failure_sizes = defaultdict(list)
    for (partition, _, arrived_at, key, payload), (status, _, postcode, *_) in zip(
        records, decoded, strict=True
    ):
        hour = arrived_at - arrived_at % (3_600 * MICROS_PER_SECOND)
        hourly_failure_sizes[partition, hour].append(
            None if status == "ok" else len(payload or b"")
        )
        if status == "ok":
            keys_by_postcode[postcode].append(key)
            partitions_by_postcode[postcode].add(partition)
    expected_audit = []
    for postcode, keys in keys_by_postcode.items():
        mismatch_count = sum(key not in (None, postcode) for key in keys)
        expected_audit.append(
            (
                postcode,
                len(keys),
                keys.count(None),
                mismatch_count,
                len(partitions_by_postcode[postcode]),
            )
        )
    assert_same_rows(
        collect_rows(JOBS["record_key_audit"](spark, data_dir)), expected_audit
    )

    cumulative_failures = Counter()
    expected_failures = []
    for (partition, hour), sizes in sorted(hourly_failure_sizes.items()):
        failed_sizes = [size for size in sizes if size is not None]
        cumulative_failures[partition] += len(failed_sizes)
        expected_failures.append(
            (
                partition,
                hour,
                len(sizes),
                len(failed_sizes),
                sum(failed_sizes),
                cumulative_failures[partition],
            )
        )
    assert_same_rows(
        collect_rows(JOBS["decode_failure_counter"](spark, data_dir)), expected_failures
    )


def test_key_hash_matches_kafka_murmur2_test_vectors(spark):
    reference_hashes = {
        "21": -973932308,
        "foobar": -790332482,
        "a-little-bit-long-string": -985981536,
        "abc": 479470107,
    }
    keys = spark.createDataFrame([(key,) for key in reference_hashes], "key string")
    hashes = dict(collect_rows(keys.select("key", key_hash("key"))))
    assert hashes == {key: value % 2**31 for key, value in reference_hashes.items()}


def test_published_records_match_reference(spark, data_dir):
    expected = [
        (
            *view[:2],
            view.postcode,
            by_hand.encode_avro(11, WRITER_SCHEMAS[11], view.event).hex().upper(),
            by_hand.murmur2(view.postcode) % 3,
        )
        for view in map(View._make, read_table_rows(data_dir, "page_views"))
        if None not in view
    ]
    assert_same_rows(
        collect_rows(JOBS["publish_keyed_records"](spark, data_dir)), expected
    )


def test_repartition_load_matches_reference(spark, data_dir):
    record_counts = Counter(
        row[4] for row in read_table_rows(data_dir, "page_views") if row[4] is not None
    )
    hashes = {key: by_hand.murmur2(key) for key in record_counts}
    expected = []
    for num_partitions in (3, 12, 24, 48):
        for partition in range(num_partitions):
            keys = [
                key
                for key in record_counts
                if hashes[key] % num_partitions == partition
            ]
            load = sum(record_counts[key] for key in keys)
            moved_count = sum(
                record_counts[key] for key in keys if hashes[key] % 3 != partition
            )
            expected.append(
                (
                    num_partitions,
                    partition,
                    load,
                    len(keys),
                    moved_count,
                    load * num_partitions / record_counts.total(),
                )
            )
    assert_same_rows(collect_rows(JOBS["repartition_load"](spark, data_dir)), expected)


def test_line_sizes_are_exact_and_count_lines_round_trip(spark, awkward_dir):
    views = read_table(spark, awkward_dir, "page_views")
    assert views.filter(
        ~event_line_bytes().eqNullSafe(file_bytes(format_event_line()))
    ).isEmpty()
    counts = window_counts(valid_views(views))
    formatted = counts.withColumn("line_text", format_count_line())
    assert formatted.filter(
        count_line_bytes(formatted.view_count) != file_bytes("line_text")
    ).isEmpty()
    parsed = formatted.select(parse_count_line("line_text").alias("line")).select(
        "line.*"
    )
    assert_same_rows(collect_rows(parsed), collect_rows(counts))
