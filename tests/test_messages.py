"""Frames and payloads, against a byte-at-a-time implementation. The damaged records are made up for the tests."""

import json
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugeline.model import ConfigError
from gaugeline.operators import messages
from gaugeline.plans.topics import decode_by_writer_schema, encode_sensor_topics
from gaugeline.plans.topics_sql import RECORDS_AS_WRITTEN
from gaugeline.sources.registry import SchemaRegistry, SchemaVersion
from gaugeline.sources.tables import create_local_dataframe
from tests.support import (
    Reading,
    archive,
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    to_tuples,
)
from tests.wire import REGISTRY, decode_payload, schema_no, varint, write_frame

HEADER = bytes(5)
VALID_FRAME = write_frame(1, 7, "pump", 1.5)

_LONGS = st.integers(-(2**63), 2**63 - 1)
_FRAMES = st.builds(
    write_frame, st.just(0), _LONGS, st.none() | st.text(), st.none() | st.floats()
)


def decoded(spark, values, topic="pressure", schemas=None):
    records = create_local_dataframe(
        spark, [(topic, value) for value in values], "topic string, record_value binary"
    )
    return to_tuples(
        messages.decode(records, schemas or REGISTRY.newest()).select(
            "reason", "ts", "label", "val"
        )
    )


def make_schema_version(*fields):
    avro_fields = [{"name": name, "type": field_type} for name, field_type in fields]
    return SchemaVersion(
        300, "pressure-value", 1, json.dumps({"type": "record", "fields": avro_fields})
    )


def test_encodes_readings_to_expected_bytes(spark):
    latest_schema = REGISTRY.newest()["pressure"]
    registry = SchemaRegistry(
        [SchemaVersion(300, latest_schema.subject, 1, latest_schema.schema_text)]
    )
    records = messages.encode_readings(
        archive(spark, [Reading(1, None, "a"), Reading(-1, -math.nan, None)]), registry
    )
    assert [value.hex() for (value,) in to_tuples(records.select("record_value"))] == [
        "000000012c0202026100",
        "000000012c010002000000000000f87f",
    ]


def test_decode_reports_failure_reasons(spark):
    expected_reasons = {
        None: "no_value",
        b"": "short_header",
        HEADER[:4]: "short_header",
        b"\x01" + VALID_FRAME[1:]: "bad_magic",
        HEADER: "bad_payload",
        VALID_FRAME[:-1]: "bad_payload",
        HEADER + varint(7) + varint(2): "bad_payload",
        HEADER + varint(7) + varint(1) + varint(-1) + bytes(9): "bad_payload",
        HEADER + varint(7) + varint(1) + varint(2**63 - 1) + bytes(9): "bad_payload",
        HEADER + b"\xff" * 40: "bad_payload",
        VALID_FRAME: None,
        VALID_FRAME + b"left over": None,
    }
    assert [row[0] for row in decoded(spark, expected_reasons)] == list(
        expected_reasons.values()
    )
    assert decoded(spark, [VALID_FRAME], topic="Pressure") == [
        ("no_schema", None, None, None)
    ]


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(frames=st.lists(_FRAMES, min_size=20, max_size=40))
def test_decoding_complete_and_truncated_frames_matches_reference(spark, frames):
    values = [
        frame[:length]
        for frame in frames
        for length in range(len(HEADER), len(frame) + 1)
    ]
    readings = (decode_payload(value[len(HEADER) :]) for value in values)
    expected = [
        (None, *reading) if reading else ("bad_payload", None, None, None)
        for reading in readings
    ]
    assert repr(decoded(spark, values)) == repr(expected)


def test_corrupt_byte_affects_only_its_own_record(spark):
    offsets = range(len(HEADER), len(VALID_FRAME))
    values = [
        VALID_FRAME[:offset] + bytes([byte]) + VALID_FRAME[offset + 1 :]
        for offset in offsets
        for byte in range(256)
    ]
    expected = [
        decode_payload(value[len(HEADER) :]) or (None, None, None) for value in values
    ]
    assert repr([row[1:] for row in decoded(spark, values)]) == repr(expected)


@pytest.mark.parametrize(
    ("topic", "message", "rows"),
    [
        (
            "pressureMean",
            messages.MEAN_FORMAT,
            [("pümp", -60, None, 2**31 - 1), (None, 2**40, math.inf, 0)],
        ),
        (
            "events",
            messages.EVENT_FORMAT,
            [("x" * 20_000, 20390, True), ("", -1, False)],
        ),
        (
            "humidityAugumented",
            messages.ENRICHED_FORMAT,
            [("fan", 0, math.nan, None), (None, 1, 0.5, "leak")],
        ),
        (
            "performance",
            messages.PERFORMANCE_FORMAT,
            [("reactor", -(2**63), 5e-324), ("", 2**63 - 1, None)],
        ),
    ],
)
def test_output_messages_round_trip(spark, topic, message, rows):
    column_types = dict(message.values())
    schema = ", ".join(
        f"{name} {data_type}"
        for name, data_type in {"topic": "string", **column_types}.items()
    )
    df = create_local_dataframe(spark, [(topic, *row) for row in rows], schema)
    records = messages.encode(df, REGISTRY.newest(), message, "topic")
    assert_same_rows(
        messages.decode(records, REGISTRY.newest(), message).select(*column_types),
        rows,
        tolerance=0,
    )


def test_decode_uses_field_layout_from_schema(spark):
    data_schema = {"type": "record", "fields": [{"name": "pressure", "type": "int"}]}
    reordered_schema = make_schema_version(
        ("data", data_schema),
        ("site", "string"),
        ("label", ["string", "null"]),
        ("timestamp", "long"),
    )
    value = (
        HEADER
        + varint(12)
        + varint(1)
        + b"A"
        + varint(0)
        + varint(3)
        + b"fan"
        + varint(-9)
    )
    assert decoded(spark, [value], schemas={"pressure": reordered_schema}) == [
        (None, -9, "fan", 12.0)
    ]


def test_unsupported_schema_raises_only_when_its_topic_is_requested(spark):
    unsupported_schema = make_schema_version(
        ("timestamp", "long"), ("samples", {"type": "array", "items": "double"})
    )
    registry = SchemaRegistry([unsupported_schema, REGISTRY.newest()["noise"]])
    with pytest.raises(ConfigError, match="samples"):
        registry.newest(["pressure"])
    assert decoded(spark, [VALID_FRAME], "noise", registry.newest()) == [
        (None, 7, "pump", 1.5)
    ]
    assert decoded(spark, [VALID_FRAME], "pressure", registry.newest()) == [
        ("no_schema", None, None, None)
    ]


def test_decode_tolerates_other_message_types(spark):
    mean_frame = (
        HEADER
        + varint(1)
        + varint(3)
        + b"fan"
        + varint(2**60 + 1)
        + varint(0)
        + varint(4)
    )
    assert [row[:3] for row in decoded(spark, [mean_frame], "pressureMean")] == [
        (None, None, None)
    ]


def test_archive_encoding_matches_reference(spark, either_dir):
    readings = connect_duckdb(either_dir).sql("""
        SELECT reading_id, sensor_type, record_key, schema_no, ts, label, val
        FROM sensor_readings JOIN schema_versions ON subject = sensor_type || '-value'
        QUALIFY version_no = max(version_no) OVER (PARTITION BY subject)
    """)
    expected = [
        (
            *key_fields,
            write_frame(schema_id, ts, label, val if val == val else math.nan)
            .hex()
            .upper(),
        )
        for *key_fields, schema_id, ts, label, val in readings.fetchall()
    ]
    assert_same_rows(encode_sensor_topics(spark, either_dir), expected)


def test_decode_works_with_ansi_disabled_and_small_arrow_batches(spark, odd_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", False)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    assert_matches_sql(
        decode_by_writer_schema(session, odd_dir), RECORDS_AS_WRITTEN, odd_dir
    )


def test_outdated_frame_is_recovered_with_writer_schema(spark):
    v1_frame = write_frame(schema_no("pressure", 1), 7, "pump", 0.1, "<f")
    schema = "topic string, partition_no bigint, offset_no bigint, record_value binary"
    recovered = messages.decode_with_writer_schema(
        create_local_dataframe(spark, [("pressure", 0, 0, v1_frame)], schema), REGISTRY
    )
    assert decoded(spark, [v1_frame]) == [("bad_payload", None, None, None)]
    assert to_tuples(recovered.select("outcome", "version_no", "val")) == [
        ("ok", 1, 0.10000000149011612)
    ]
