"""Test reading validation, frozen sensor detection and robust baselines."""

import pytest

from gaugeline.operators.baselines import compute_sigma_clipped_baselines
from gaugeline.operators.quality import (
    clean_readings,
    find_frozen_runs,
    find_rejected_readings,
)
from gaugeline.sources.tables import read_table
from tests.support import (
    Reading,
    archive,
    make_fleet_readings,
    get_shuffle_partition_counts,
    to_tuples,
)


def test_cleaning_accounts_for_every_reading_and_is_idempotent(spark, odd_dir):
    readings = read_table(spark, odd_dir, "sensor_readings")
    clean_df = clean_readings(readings)
    output_ids = clean_df.select("reading_id").union(
        find_rejected_readings(readings, clean_df).select("reading_id")
    )
    assert sorted(to_tuples(output_ids)) == sorted(
        set(to_tuples(readings.select("reading_id")))
    )
    second_pass_input = clean_df.select(*readings.columns)
    assert find_rejected_readings(
        second_pass_input, clean_readings(second_pass_input)
    ).isEmpty()


def test_sigma_clipping_stops_at_max_passes_and_preserves_constant_series(spark):
    readings_with_spikes = [Reading(0, 0.1)] * 30 + [
        Reading(0, 1000.0**power) for power in range(1, 6)
    ]
    readings = archive(spark, readings_with_spikes + [Reading(0, 0.1, "fan")] * 7)
    baselines = compute_sigma_clipped_baselines(readings, max_passes=2)
    summary = baselines.selectExpr(
        "label", "reading_count", "kept_count", "round_count", "deviation = 0"
    )
    assert sorted(to_tuples(summary)) == [
        ("fan", 7, 7, 0, True),
        ("pump", 35, 33, 2, False),
    ]


@pytest.mark.parametrize(("n_machines", "n_tasks"), [(100, 4), (300, 12)])
def test_frozen_run_partition_count_scales_with_input(
    outgrown_spark, n_machines, n_tasks
):
    frozen_runs = find_frozen_runs(make_fleet_readings(outgrown_spark, n_machines))
    assert get_shuffle_partition_counts(frozen_runs, "slice", "lane") == [
        n_tasks,
        n_tasks,
    ]
    expected = [
        (20 * machine_no, "pressure", f"pump-{machine_no}", 40.0, 0, 1140, 20)
        for machine_no in range(n_machines)
    ]
    assert sorted(to_tuples(frozen_runs)) == expected
