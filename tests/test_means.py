"""Tests for sliding-window means and the persisted mean table."""

import pyarrow.parquet as pq
import pytest

from gaugeline.functions.clock import DAY
from gaugeline.model import ConfigError
from gaugeline.operators.mean_table import MeanTable
from gaugeline.operators.means import SlidingWindow, compute_sliding_means
from gaugeline.sources.tables import SCHEMAS, create_local_dataframe
from tests.support import (
    archive,
    assert_same_rows,
    make_fleet_readings,
    get_shuffle_partition_counts,
    to_tuples,
)


def test_sliding_means_match_worked_example(spark):
    readings = archive(spark, [(0, 10), (59, 20), (60, 30), (119, None), (120, 50)])
    means = compute_sliding_means(readings).select(
        "window_end", "mean", "reading_count"
    )
    assert sorted(to_tuples(means)) == [
        (60, 15, 2),
        (120, 20, 4),
        (180, 40, 3),
        (240, 50, 1),
    ]


@pytest.mark.parametrize(
    ("length", "step"), [(60, 60), (90, 60), (20, 45), (300, 7), (0, 60)]
)
def test_supports_arbitrary_window_length_and_step(spark, length, step):
    timestamps = range(-200, 200, 5)
    windows = {
        start + length: range(start, start + length)
        for start in range(-100 * step, 100 * step, step)
    }
    values_by_window = {
        end: [ts for ts in timestamps if ts in window]
        for end, window in windows.items()
    }
    expected = [
        (end, sum(values) / len(values), len(values))
        for end, values in values_by_window.items()
        if values
    ]
    means = compute_sliding_means(
        archive(spark, [(ts, ts) for ts in timestamps]), SlidingWindow(length, step)
    )
    assert_same_rows(means.select("window_end", "mean", "reading_count"), expected)


def test_window_step_must_be_positive():
    with pytest.raises(ConfigError):
        SlidingWindow(120, 0)


def test_load_merges_late_readings_and_is_idempotent(spark, tmp_path):
    def make_batch(received_day, *readings):
        rows = [
            (0, "pressure", None, "pump", ts, val, received_day * DAY * 10**6)
            for ts, val in readings
        ]
        return create_local_dataframe(spark, rows, SCHEMAS["sensor_readings"])

    first_batch = make_batch(1, (30, 10.0), (DAY, 1.0))
    second_batch = make_batch(5, (40, 20.0))
    for batch in (first_batch, second_batch, second_batch, first_batch):
        MeanTable(spark, str(tmp_path), SlidingWindow(60, 60)).load(batch)
    stored = MeanTable(spark, str(tmp_path)).read().drop("sensor_type", "label")
    assert sorted(to_tuples(stored)) == [(60, 15.0, 2, 2, 5), (DAY + 60, 1.0, 1, 1, 1)]


def test_partial_then_full_day_load_matches_single_pass(spark, tmp_path):
    full_day = [(30, 10.0), (40, 20.0), (500, 1.0)]
    for batch in (full_day[:1], full_day):
        MeanTable(spark, str(tmp_path)).load(archive(spark, batch))
    stored = (
        MeanTable(spark, str(tmp_path))
        .read()
        .filter("load_count = 1")
        .drop("load_count", "last_load_day")
    )
    assert_same_rows(stored, compute_sliding_means(archive(spark, full_day)))


def test_load_merge_and_read_scale_partitions_with_table_size(
    outgrown_spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "gaugeline.sources.folders.shared_folder", lambda _: str(tmp_path / "shared")
    )
    table = MeanTable(outgrown_spark, str(tmp_path / "means"))
    on_time_df = make_fleet_readings(outgrown_spark, 300)
    late_df = archive(outgrown_spark, [(DAY, 10.0, "pump-0")])
    late_df = late_df.withColumn("ts", late_df.ts - DAY)
    table.load(on_time_df)
    table.load(late_df)
    for folder in ("shared", "means"):
        assert (
            max(
                pq.read_metadata(file).num_rows
                for file in (tmp_path / folder).rglob("*.parquet")
            )
            <= 1000
        )
    assert get_shuffle_partition_counts(table.read(), "sensor_type") == [13]
    assert_same_rows(
        table.read().drop("load_count", "last_load_day"),
        compute_sliding_means(on_time_df.union(late_df)),
    )
