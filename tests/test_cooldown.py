"""Tests for the cooldown rule against a worked example and a pure-Python reference implementation."""

import math
import random
from dataclasses import replace

import pytest

from gaugeline.functions.values import format_double
from gaugeline.operators.cooldown import (
    COOLDOWN_STATE_SCHEMA,
    get_new_events,
    get_next_cooldown_state,
    resume_cooldown,
)
from gaugeline.operators.events import (
    ARCHIVE_ORDER,
    classify_readings,
    detect_events,
    sweep_cooldowns,
    sweep_thresholds,
)
from gaugeline.sources.settings import EventSetting
from gaugeline.sources.tables import create_local_dataframe
from tests.support import (
    Reading,
    archive,
    make_fleet_readings,
    get_shuffle_partition_counts,
    to_tuples,
)

PRESSURE_SETTING = EventSetting(
    "pressure", 36, warning_threshold=39, critical_threshold=42, cooldown_ms=600_000
)
VALUES_BY_TIMESTAMP = {
    0: 38,
    60: 40,
    120: 41,
    180: 43,
    240: 40,
    660: 40,
    700: 39,
    710: 42,
    711: 43,
    712: math.nan,
    713: 40,
}
COOLDOWN_SETTINGS = [
    replace(PRESSURE_SETTING, sensor_type=f"cooldown {ms}", cooldown_ms=ms)
    for ms in (None, -30_000, 0, 1, 60_000, 200_500)
]


@pytest.mark.parametrize(
    ("setting", "warnings", "alerts"),
    [
        (PRESSURE_SETTING, [60, 660, 710, 713], [180, 711]),
        (PRESSURE_SETTING.with_legacy_cooldown(), [60, 710, 713], [180, 711]),
        (
            replace(PRESSURE_SETTING, cooldown_ms=None),
            [60, 120, 240, 660, 710, 713],
            [180, 711],
        ),
        (replace(PRESSURE_SETTING, cooldown_ms=600_001), [60, 710, 713], [180, 711]),
        (replace(PRESSURE_SETTING, enabled=False), [], []),
        (EventSetting("pressure", 28), [], []),
        (EventSetting("pressure", 28).with_defaults(), [0, 660, 713], [180, 711]),
    ],
)
def test_events_match_worked_example(spark, setting, warnings, alerts):
    events = detect_events(
        archive(spark, VALUES_BY_TIMESTAMP.items()), [setting]
    ).select("is_alert", "ts")
    assert sorted(to_tuples(events)) == [(False, ts) for ts in warnings] + [
        (True, ts) for ts in alerts
    ]


def test_event_title_and_day_columns(spark):
    readings = archive(
        spark, [Reading(1_761_696_000, 16777215.0, None), Reading(-5, 39.25, "100 %s")]
    )
    events = detect_events(readings, [PRESSURE_SETTING]).select(
        "title", "epoch_day", "legacy_day"
    )
    assert sorted(to_tuples(events)) == [
        (
            "CRITICAL: pressure value 1.6777215E7 exceeds critical threshold for sensor null",
            20390,
            20,
        ),
        (
            "WARNING: pressure value 39.25 exceeds warning threshold for sensor 100 %s",
            0,
            0,
        ),
    ]


def test_format_double_uses_shortest_representation(spark):
    expected = [
        "40.0",
        "0.001",
        "9.99E-4",
        "1.0E7",
        "2.0E23",
        "0.30000000000000004",
        "1.2345678901234567E19",
        "Infinity",
    ]
    values = create_local_dataframe(
        spark, [(float(text),) for text in expected], "val double"
    )
    assert to_tuples(values.select(format_double("val"))) == [
        (text,) for text in expected
    ]


def reference_event_ids(batches, settings, idle_seconds):
    """Return the IDs of readings that trigger an event, processing each batch in timestamp order."""
    settings_by_type = {setting.sensor_type: setting for setting in settings}
    state_by_series = {}
    last_seen = {}
    event_ids = []
    first_id = 0
    for batch in batches:
        for reading_id, reading in sorted(
            enumerate(batch, first_id), key=lambda entry: entry[1].ts
        ):
            if reading.val is None:
                continue
            series_key, setting = (
                reading.sensor_type,
                reading.label,
            ), settings_by_type[reading.sensor_type]
            level = (reading.val > setting.warning_threshold) + (
                reading.val > setting.critical_threshold
            )
            gap_seconds = reading.ts - last_seen.get(series_key, reading.ts)
            state, last_seen[series_key] = (
                state_by_series.setdefault(series_key, {}),
                reading.ts,
            )
            if not level or (idle_seconds is not None and gap_seconds > idle_seconds):
                state.clear()
            elapsed_ms = 1000 * (reading.ts - state.get(level, -math.inf))
            if level and (
                setting.cooldown_ms is None or elapsed_ms >= setting.cooldown_ms
            ):
                state[level] = reading.ts
                event_ids.append(reading_id)
        first_id += len(batch)
    return sorted(event_ids)


def generate_random_batch(rng, start_ts):
    """Generate series that are rarely or never in the normal range, with many duplicate timestamps."""
    values_by_label = {
        "pump": [40.0, 43.0] * 8 + [39.0, math.nan, None],
        None: [40.0, 43.0],
        "fan": [37.0, 40.0, math.inf],
    }
    return [
        Reading(
            start_ts + rng.randrange(0, 600, step),
            rng.choice(choices),
            label,
            setting.sensor_type,
        )
        for setting in COOLDOWN_SETTINGS
        for label, choices in values_by_label.items()
        for step in [rng.choice([1, 15, 60])] * rng.choice([0, 3, 40, 40])
    ]


@pytest.mark.parametrize("idle_seconds", [None, 60])
@pytest.mark.parametrize("session", ["spark", "splitting_spark"])
def test_overlapping_batches_match_reference(request, session, idle_seconds):
    spark = request.getfixturevalue(session)
    rng = random.Random(f"{session} {idle_seconds}")
    batches = [
        generate_random_batch(rng, start_ts) for start_ts in (-300, 200, 100, 720)
    ]
    state_rows, event_ids, first_id = [], [], 0
    for batch in batches:
        df = classify_readings(archive(spark, batch, first_id), COOLDOWN_SETTINGS)
        df = df.withColumn("seen_ts", df.ts)
        state_df = create_local_dataframe(spark, state_rows, COOLDOWN_STATE_SCHEMA)
        resumed = resume_cooldown(df, state_df, ARCHIVE_ORDER, idle_seconds)
        event_ids += [
            reading_id
            for (reading_id,) in to_tuples(get_new_events(resumed).select("reading_id"))
        ]
        state_rows = to_tuples(get_next_cooldown_state(resumed))
        first_id = first_id + len(batch)
    assert sorted(event_ids) == reference_event_ids(
        batches, COOLDOWN_SETTINGS, idle_seconds
    )


@pytest.mark.parametrize(("n_machines", "n_tasks"), [(100, 4), (300, 12)])
def test_shuffle_partitions_scale_with_reading_count(
    outgrown_spark, n_machines, n_tasks
):
    readings = make_fleet_readings(outgrown_spark, n_machines)
    threshold_sweep = sweep_thresholds(readings, [PRESSURE_SETTING], [90, 100, 110])
    state_df = create_local_dataframe(outgrown_spark, [], COOLDOWN_STATE_SCHEMA)
    resumed = resume_cooldown(
        classify_readings(readings, [PRESSURE_SETTING]), state_df, ARCHIVE_ORDER
    )
    for result in (
        threshold_sweep,
        resumed,
        detect_events(readings, [PRESSURE_SETTING]),
        sweep_cooldowns(readings, [PRESSURE_SETTING], [60]),
    ):
        assert get_shuffle_partition_counts(result, "slice", "lane") == [
            n_tasks,
            n_tasks,
        ]
    assert sorted(to_tuples(threshold_sweep)) == [
        (90, "pressure", 0, 2 * n_machines, n_machines),
        (100, "pressure", 2 * n_machines, 0, n_machines),
        (110, "pressure", 0, 0, 0),
    ]
