"""Test shuffles in trailing-mean outlier detection and check that results are independent of partitioning."""

import random
from statistics import fmean, pstdev

import pytest

from gaugeline.model import SERIES_KEY_COLUMNS
from gaugeline.operators import series, skew
from gaugeline.operators.slices import SLICE_SETTING
from gaugeline.sources.tables import SCHEMAS, create_local_dataframe
from tests.support import (
    Reading,
    archive,
    make_archive_rows,
    assert_same_rows,
    make_fleet_readings,
    get_shuffle_partition_counts,
    to_tuples,
)


def expected_outliers(rows):
    distinct_readings = {
        (reading_id, (sensor_type, label), ts, val)
        for reading_id, sensor_type, _, label, ts, val, _ in rows
    }
    for reading_id, series_key, ts, val in distinct_readings:
        history = [
            other_val
            for _, other_key, other_ts, other_val in distinct_readings
            if other_key == series_key and ts - 600 <= other_ts < ts
        ]
        if (
            len(history) >= 10
            and abs(z_score := (val - fmean(history)) / pstdev(history)) > 4
        ):
            yield reading_id, *series_key, ts, val, len(history), fmean(
                history
            ), z_score


@pytest.mark.parametrize(("n_machines", "n_tasks"), [(25, 4), (75, 12)])
def test_readings_are_shuffled_once_with_partition_count_scaled_to_input(
    outgrown_spark, monkeypatch, n_machines, n_tasks
):
    partition_counts = []

    def record_shuffles(candidates, name):
        partition_counts.extend(
            get_shuffle_partition_counts(
                candidates, "reading_id", "sensor_type", "slice", "block"
            )
        )
        return candidates.limit(0)

    monkeypatch.setattr(series, "materialize", record_shuffles)
    series.find_trailing_outliers(make_fleet_readings(outgrown_spark, n_machines))
    assert partition_counts == [n_tasks]


@pytest.mark.parametrize(
    ("rows_per_task", "slice_seconds"), [(100_000, 600), (400, 600), (400, 6030)]
)
def test_trailing_windows_span_blocks_and_ignore_duplicate_and_invalid_rows(
    spark, rows_per_task, slice_seconds
):
    session = spark.newSession()
    rng = random.Random(1)
    session.conf.set(skew.ROWS_PER_TASK_SETTING, rows_per_task)
    session.conf.set(SLICE_SETTING, slice_seconds)
    baseline = [
        Reading(ts, rng.gauss(40, 1), label)
        for label in ("pump", "fan")
        for ts in range(-6900, 12900, 30)
    ]
    spikes = [
        Reading(ts, 90.0, label)
        for label in ("pump", "fan")
        for ts in (-6000, -1, 0, 600, 6000, 6030, 12599)
    ]
    burst = [Reading(5990, rng.gauss(40, 1)) for _ in range(300)]
    valid_rows = make_archive_rows(baseline + spikes + burst)
    invalid_readings = [
        Reading(5995, None),
        Reading(5995, float("nan")),
        Reading(5995, float("inf")),
    ]
    null_key_readings = [
        reading._replace(**{name: None})
        for name in SERIES_KEY_COLUMNS
        for reading in baseline + spikes
    ]
    null_ts_rows = [(-1, "pressure", None, "pump", None, 500.0, 0)]
    rows = (
        valid_rows
        + valid_rows[::3]
        + make_archive_rows(invalid_readings + null_key_readings, len(valid_rows))
        + null_ts_rows
    )
    expected = list(expected_outliers(valid_rows))
    assert len(expected) >= len(spikes)
    assert_same_rows(
        series.find_trailing_outliers(
            create_local_dataframe(session, rows, SCHEMAS["sensor_readings"])
        ),
        expected,
    )


def test_empty_archive_has_no_outliers(spark):
    assert series.find_trailing_outliers(archive(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("max_listed", "crowded"), [(10, {"pump"}), (1, {"pump", "fan"})]
)
def test_skew_profile_counts_all_rows_and_detects_hot_keys(
    splitting_spark, monkeypatch, max_listed, crowded
):
    monkeypatch.setattr(skew, "_MAX_LISTED_KEYS", max_listed)
    readings = archive(
        splitting_spark,
        [Reading(0, 1.0)] * 5 + [Reading(ts, 1.0, "fan") for ts in range(9)],
    )
    profile = skew.profile_skew(readings, SERIES_KEY_COLUMNS, "ts")
    assert profile.row_count == 14
    assert {
        label
        for (label,) in to_tuples(readings.filter(profile.is_crowded).select("label"))
    } == crowded
