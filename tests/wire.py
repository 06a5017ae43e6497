"""Byte-level reference encoder and decoder for sensor frames, plus a schema registry, used to verify the library."""

import json
import struct

from gaugeline.model import GAS_COMPONENTS, MAIN_TYPES
from gaugeline.sources.registry import SchemaRegistry, SchemaVersion

SENSOR_TYPES = (*MAIN_TYPES, "flowRate", "noise", "torque")


def _make_record_schema(**fields) -> dict:
    avro_fields = [
        {"name": name, "type": avro_type} for name, avro_type in fields.items()
    ]
    return {"type": "record", "name": "Message", "fields": avro_fields}


def _iter_schemas():
    nullable_string = ["null", "string"]
    for name in SENSOR_TYPES:
        float_schema, double_schema = (
            _make_record_schema(**{name: ["null", avro_type]})
            for avro_type in ("float", "double")
        )
        yield name, 1, _make_record_schema(
            timestamp="long", label=nullable_string, data=float_schema
        )
        yield name, 2, _make_record_schema(
            timestamp="long", label=nullable_string, data=double_schema
        )
        yield f"{name}Mean", 1, _make_record_schema(
            data=_make_record_schema(
                label=nullable_string, timestamp="long", data=float_schema
            ),
            count="int",
        )
        yield f"{name}Augumented", 1, _make_record_schema(
            label=nullable_string,
            timestamp="long",
            data=float_schema,
            predictedState=nullable_string,
        )
    yield "events", 1, _make_record_schema(
        title="string", timestamp="long", is_alert="boolean"
    )
    yield "performance", 1, _make_record_schema(
        label="string", timestamp="long", efficiency=["null", "double"]
    )


VERSIONS = [
    SchemaVersion(
        70_001 * index - 100_000, f"{topic}-value", version_no, json.dumps(schema)
    )
    for index, (topic, version_no, schema) in enumerate(_iter_schemas())
]
REGISTRY = SchemaRegistry(VERSIONS)

# A multi-field sensor whose mean schema lists the fields in reverse order.
_GAS = _make_record_schema(**dict.fromkeys(GAS_COMPONENTS, ["null", "double"]))
_REVERSED_GAS = _make_record_schema(
    **dict.fromkeys(GAS_COMPONENTS[::-1], ["null", "float"])
)
_GAS_MEANS = _make_record_schema(label="string", timestamp="long", data=_REVERSED_GAS)
GAS_VERSIONS = [
    SchemaVersion(
        11,
        "plant.Gas",
        1,
        json.dumps(
            _make_record_schema(timestamp="long", label=["null", "string"], data=_GAS)
        ),
    ),
    SchemaVersion(
        12,
        "gasMean-value",
        1,
        json.dumps(_make_record_schema(data=_GAS_MEANS, count="int")),
    ),
]


def schema_no(topic: str, version_no: int = 2) -> int:
    return next(
        (
            entry.schema_no
            for entry in VERSIONS
            if (entry.topic, entry.version_no) == (topic, version_no)
        ),
        5,
    )


def varint(number: int) -> bytes:
    remaining = 2 * number if number >= 0 else -2 * number - 1
    encoded = []
    while remaining > 127:
        remaining, low_bits = divmod(remaining, 128)
        encoded.append(128 + low_bits)
    return bytes([*encoded, remaining])


def write_frame(
    number: int, ts: int, label: str | bytes | None, val: float | None, code: str = "<d"
) -> bytes:
    label_bytes = label.encode() if isinstance(label, str) else label
    return b"".join(
        [
            struct.pack(">bi", 0, number),
            varint(ts),
            (
                b"\x00"
                if label_bytes is None
                else b"\x02" + varint(len(label_bytes)) + label_bytes
            ),
            b"\x00" if val is None else b"\x02" + struct.pack(code, val),
        ]
    )


def decode_payload(payload: bytes) -> tuple | None:
    """Decode (timestamp, label, value) from the start of a payload, or return None if it is truncated or malformed."""
    byte_iter = iter(payload)

    def read_varint(max_bytes: int) -> int:
        unsigned = 0
        for index in range(max_bytes):
            byte = next(byte_iter)
            unsigned = (unsigned + (byte % 128 << 7 * index)) % 2**64
            if byte < 128:
                return -(unsigned + 1) // 2 if unsigned % 2 else unsigned // 2
        raise ValueError("too long a number")

    def read_bytes(size: int) -> bytes:
        if size < 0:
            raise ValueError("a negative length")
        return bytes([next(byte_iter) for _ in range(size)])

    try:
        ts = read_varint(10)
        label = (
            read_bytes(read_varint(10)).decode(errors="replace")
            if (0, 1).index(read_varint(5))
            else None
        )
        return (
            ts,
            label,
            (
                struct.unpack("<d", read_bytes(8))[0]
                if (0, 1).index(read_varint(5))
                else None
            ),
        )
    except (StopIteration, ValueError):
        return None
