"""A small plant whose tables are full of awkward rows. All of it, damaged records too, is made up for the tests."""

import math
import random
from dataclasses import astuple
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from gaugeline.functions.clock import DAY, date_to_epoch_seconds
from gaugeline.model import GAS_COMPONENTS, MAIN_TYPES
from gaugeline.plans.rehearsal import READINGS_CUTOFF, RECORDS_CUTOFF
from tests.wire import SENSOR_TYPES, VERSIONS, schema_no, write_frame

_TEXT = pa.string()
_LONG = pa.int64()
_DOUBLE = pa.float64()
_FLAG = pa.bool_()
_INSTANT = pa.timestamp("us", "UTC")
_GAS = pa.struct(dict.fromkeys(GAS_COMPONENTS, _DOUBLE))
_SAMPLE = {"label": _TEXT, "ts": _LONG, "gas": _GAS, "received_at": _INSTANT}
COLUMNS = {
    "sensor_readings": {
        "reading_id": _LONG,
        **dict.fromkeys(["sensor_type", "record_key", "label"], _TEXT),
        "ts": _LONG,
        "val": _DOUBLE,
        "received_at": _INSTANT,
    },
    "topic_records": {
        "topic": _TEXT,
        **dict.fromkeys(["partition_no", "offset_no"], _LONG),
        "broker_time": _INSTANT,
        **dict.fromkeys(["record_key", "record_value"], pa.binary()),
    },
    "reactor_inlet": {"inlet_id": _LONG, **_SAMPLE},
    "reactor_outlet": {"outlet_id": _LONG, **_SAMPLE},
    "inspections": {
        "inspection_id": _LONG,
        "equipment_type": _TEXT,
        "event_timestamp": _INSTANT,
        **dict.fromkeys(MAIN_TYPES, pa.float32()),
        "found_status": _TEXT,
    },
    "schema_versions": {
        "schema_no": _LONG,
        "subject": _TEXT,
        "version_no": pa.int32(),
        "schema_text": _TEXT,
    },
    "mean_settings": {
        "sensor_type": _TEXT,
        "enabled": _FLAG,
        "window_seconds": pa.int32(),
        "topic_postfix": _TEXT,
        "label_list": pa.list_(_TEXT),
        "debug_enabled": _FLAG,
    },
    "event_settings": {
        "sensor_type": _TEXT,
        "enabled": _FLAG,
        **dict.fromkeys(
            ["threshold", "warning_threshold", "critical_threshold"], _DOUBLE
        ),
        "cooldown_ms": _LONG,
        "debug_enabled": _FLAG,
    },
}

_EDGE_CASE_LABELS = [
    None,
    "",
    "  ",
    " PUMP ",
    "Pump",
    "pümp",
    "pümp",
    "a/b='c',%s\n",
    "x" * 300,
    "null",
]
_EDGE_CASE_VALUES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    -999.0,
    16777215.0,
    0.0,
    -0.0,
    0.0005,
]
_EDGE_CASE_KEYS = [None, "", "reused"]

MEAN_SETTINGS = [
    ("pressure", True, 120, "-mean", ["pump", "fan", "pump", None, "clock"], True),
    ("temperature", True, 90, "", _EDGE_CASE_LABELS, False),
    ("humidity", True, 30, "-mean", ["pump", "Pump", "clock"], False),
    ("vibration", True, 0, "-mean", ["pump"], False),
    ("flowRate", True, 600, "/../flow", ["fan"], False),
    ("noise", False, 60, "-mean", ["pump"], False),
    ("torque", True, -5, "-mean", [], False),
    ("unregistered", True, 61, "-mean", ["pump"], False),
]
EVENT_SETTINGS = [
    ("pressure", True, 36.0, 39.0, 42.0, 120_000, True),
    ("temperature", True, 38.0, 39.0, 42.0, 0, False),
    ("humidity", True, 27.0, None, 40.0, 60_500, False),
    ("vibration", True, 30.0, 38.0, None, None, False),
    ("flowRate", True, -5.0, -1000.0, 0.0001, 30_000, False),
    ("noise", True, 40.0, 42.0, 39.0, -20_000, False),
    ("torque", False, 1.0, 2.0, 3.0, 1000, False),
    ("silent", True, 1.0, None, None, None, False),
]


def write_rows(path: Path, table: str, rows: list[tuple]) -> None:
    """Write rows to a Parquet file using the given table's schema. Timestamps are in epoch microseconds."""
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(COLUMNS[table], row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, pa.schema(COLUMNS[table])), path)


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> str:
    """Write all tables, splitting the large ones into several part files, and return the directory path."""
    rng = random.Random(seed)
    large_tables = {
        "sensor_readings": _archive(rng),
        "topic_records": _generate_records(rng),
        "reactor_inlet": _generate_gas_samples(rng),
        "reactor_outlet": _generate_gas_samples(rng),
        "inspections": _generate_inspections(rng),
    }
    for table, rows in large_tables.items():
        rng.shuffle(rows)
        for part in range(3):
            write_rows(
                data_dir / f"{table}.parquet" / f"part-{part}.parquet",
                table,
                rows[part::3],
            )
    write_rows(
        data_dir / "schema_versions.parquet",
        "schema_versions",
        list(map(astuple, VERSIONS)),
    )
    write_rows(data_dir / "mean_settings.parquet", "mean_settings", MEAN_SETTINGS)
    write_rows(data_dir / "event_settings.parquet", "event_settings", EVENT_SETTINGS)
    return str(data_dir)


def _maybe_edge_case(rng: random.Random, probability: float, edge_cases: list, default):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _generate_readings(rng: random.Random, cutoff: int) -> list[tuple]:
    """Generate (type, key, label, ts, value, arrival time) rows around a cutoff, with gaps at each boundary value."""
    rows = []
    dense_gaps = [0, 0, 1, 5, 15, 30, 60]
    sparse_gaps = [0, 1, 30, 59, 60, 61, 120, 180, 181, 300, 301, 600]
    for machine, cycles, gap_choices in [
        ("pump", 220, dense_gaps),
        ("fan", 40, sparse_gaps),
        ("clock", 30, dense_gaps),
    ]:
        gaps = rng.choices(gap_choices, k=cycles)
        values = {}
        now = cutoff - sum(gaps) // 2
        for cycle, gap in enumerate(gaps):
            now += gap
            for sensor_type in rng.sample(
                [*SENSOR_TYPES, "unregistered"], rng.choice([6, 8, 8, 8])
            ):
                levels = [
                    37.0,
                    38.0,
                    39.0,
                    40.0,
                    42.0,
                    43.5,
                    round(rng.uniform(30, 45), 2),
                ]
                values[sensor_type] = _maybe_edge_case(
                    rng, 0.25, levels, values.get(sensor_type, 40.0)
                )
                reading = (
                    sensor_type,
                    _maybe_edge_case(rng, 0.03, _EDGE_CASE_KEYS, f"{machine}-{cycle}"),
                    _maybe_edge_case(rng, 0.08, _EDGE_CASE_LABELS, machine),
                    now
                    - (cutoff if machine == "clock" else 0)
                    + _maybe_edge_case(rng, 0.05, [-181, -180, 180, 181], 0),
                    _maybe_edge_case(rng, 0.05, _EDGE_CASE_VALUES, values[sensor_type]),
                )
                for _ in range(_maybe_edge_case(rng, 0.05, [2, 3], 1)):
                    delay = _maybe_edge_case(
                        rng,
                        0.15,
                        [61, 200, 900, 7 * DAY, 7 * DAY + 1],
                        rng.choice([0, 0.0005, 1.5]),
                    )
                    rows.append((*reading, round((now + delay) * 1e6)))
    return rows


def _archive(rng: random.Random) -> list[tuple]:
    readings = _generate_readings(rng, READINGS_CUTOFF)
    ids = rng.sample(range(-len(readings), len(readings)), len(readings))
    rows = [(reading_id, *reading) for reading_id, reading in zip(ids, readings)]
    return [row for row in rows for _ in range(_maybe_edge_case(rng, 0.04, [2, 7], 1))]


def _generate_records(rng: random.Random) -> list[tuple]:
    rows, offsets = [], {}
    for topic, key, label, ts, val, arrival_time in _generate_readings(
        rng, RECORDS_CUTOFF
    ):
        frame = write_frame(
            schema_no(topic), ts, _maybe_edge_case(rng, 0.01, [b"pu\xffmp"], label), val
        )
        corrupt_frames = [
            None,
            frame[: rng.randrange(len(frame))],
            b"\x01" + frame[1:],
            frame + b"left over",
            frame[:5] + b"\x02\x04\x00",
            frame[:5] + b"\x02\x02\x05pump\x00",
            write_frame(-7, ts, label, val),
            write_frame(schema_no("events", 1), ts, label, val),
            write_frame(schema_no(topic, 1), ts, label, val, "<f"),
        ]
        key = _maybe_edge_case(
            rng, 0.01, [b"\xfe", b"\xff"], None if key is None else key.encode()
        )
        partition = topic, rng.randrange(2)
        offsets[partition] = offsets.get(partition, 2**32 - 50) + _maybe_edge_case(
            rng, 0.05, [2, 9, 200_000], 1
        )
        rows.append(
            (
                *partition,
                offsets[partition],
                arrival_time,
                key,
                _maybe_edge_case(rng, 0.08, corrupt_frames, frame),
            )
        )
    return rows


def _generate_gas_samples(rng: random.Random) -> list[tuple]:
    rows = []
    for sample_id in range(400):
        label = _maybe_edge_case(
            rng, 0.1, _EDGE_CASE_LABELS, rng.choice(["pump", "pump", "pump", "clock"])
        )
        ts = rng.randrange(-1800, 1800) + (0 if label == "clock" else READINGS_CUTOFF)
        gas = {
            name: _maybe_edge_case(rng, 0.05, _EDGE_CASE_VALUES, rng.uniform(5, 70))
            for name in GAS_COMPONENTS
        }
        gas = _maybe_edge_case(
            rng, 0.05, [None, dict.fromkeys(GAS_COMPONENTS, 0.0)], gas
        )
        rows += [(sample_id, label, ts, gas, ts * 10**6)] * _maybe_edge_case(
            rng, 0.05, [2, 3], 1
        )
    return rows


def _generate_inspections(rng: random.Random) -> list[tuple]:
    rows = []
    for inspection_id in range(600):
        values = [
            rng.choice([37.0, 37.0, 40.0, 43.5, rng.uniform(30, 45)])
            for _ in MAIN_TYPES
        ]
        status = (
            "blockage"
            if values[0] > 41
            else "overheating" if values[1] > 41 else "normal"
        )
        rows.append(
            (
                inspection_id,
                _maybe_edge_case(rng, 0.2, _EDGE_CASE_LABELS, "pump"),
                (
                    date_to_epoch_seconds(2025, 7, 1)
                    + rng.randrange(115) * DAY
                    - rng.choice([0, 1])
                )
                * 10**6,
                *(
                    _maybe_edge_case(rng, 0.03, _EDGE_CASE_VALUES, value)
                    for value in values
                ),
                _maybe_edge_case(rng, 0.03, [None, "", "Normal"], status),
            )
        )
    return rows
