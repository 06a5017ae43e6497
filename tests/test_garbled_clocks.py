"""A machine whose clock sends both ends of the longs fails no query. Its rows are made up for the test."""

import shutil
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gaugeline.functions.clock import (
    EARLIEST,
    LATEST,
    seconds_between,
    floor_to,
    add_seconds,
)
from gaugeline.model import GAS_COMPONENTS, MAIN_TYPES
from gaugeline.plans import alarms, health, joins, means, models
from gaugeline.sources.tables import SCHEMAS, create_local_dataframe, table_path
from tests.support import assert_matches_sql, to_tuples
from tests.test_query_results import REFERENCE_SQL

BOUNDARY_TIMESTAMPS = (EARLIEST, EARLIEST + 5, -1, 0, LATEST - 5, LATEST)


@pytest.fixture(scope="module")
def garbled_dir(tmp_path_factory, sample_dir):
    """Copy the sample dataset and add a machine that is in alarm only at the minimum and maximum timestamps."""
    data_dir = tmp_path_factory.mktemp("garbled-plant")
    for table_name in SCHEMAS:
        shutil.copyfile(
            table_path(sample_dir, table_name), table_path(data_dir, table_name)
        )

    def append_rows(table_name, rows):
        table = pq.read_table(table_path(sample_dir, table_name))
        common_fields = {
            "label": "garbled",
            "received_at": table["received_at"][0].as_py(),
        }
        rows_with_ids = [
            {table.column_names[0]: -i, **common_fields, **row}
            for i, row in enumerate(rows, 1)
        ]
        new_rows = pa.Table.from_pylist(rows_with_ids, table.schema)
        pq.write_table(
            pa.concat_tables([table, new_rows]), table_path(data_dir, table_name)
        )

    readings = [
        {
            "ts": ts,
            "val": 500.0 if ts in (EARLIEST, LATEST) else 1.0,
            "record_key": "garbled",
        }
        for ts in BOUNDARY_TIMESTAMPS
    ]
    append_rows(
        "sensor_readings",
        [
            {"sensor_type": sensor_type, **reading}
            for sensor_type, reading in product(MAIN_TYPES, readings)
        ],
    )
    gas = dict.fromkeys(GAS_COMPONENTS, 25.0)
    append_rows("reactor_inlet", [{"ts": ts, "gas": gas} for ts in BOUNDARY_TIMESTAMPS])
    append_rows("reactor_outlet", [{"ts": LATEST, "gas": gas}])
    return str(data_dir)


def test_time_arithmetic_is_exact_and_saturates_on_overflow(spark):
    pairs = list(product(BOUNDARY_TIMESTAMPS, BOUNDARY_TIMESTAMPS))
    timestamps = create_local_dataframe(
        spark, [*pairs, (None, 0)], "a bigint, b bigint"
    )
    results = timestamps.select(
        seconds_between("a", "b"),
        add_seconds("a", 3),
        add_seconds("a", -3),
        floor_to("a", 60),
    )
    expected = [
        (
            max(min(b - a, LATEST), -LATEST),
            min(a + 3, LATEST),
            max(a - 3, EARLIEST),
            max(a // 60 * 60, EARLIEST),
        )
        for a, b in pairs
    ]
    assert to_tuples(results) == [*expected, (None,) * 4]


@pytest.mark.parametrize(
    "query",
    [
        alarms.alarm_reliability,
        alarms.concurrent_alarms,
        alarms.event_context_means,
        health.stuck_sensors,
        health.trailing_mean_outliers,
        joins.asof_sensor_snapshot,
        joins.reaction_hourly_efficiency,
        joins.reaction_unmatched_samples,
        means.reading_rollups,
        means.resample_minute_grid,
        means.rolling_mean,
        means.time_weighted_mean,
    ],
)
def test_corrupt_timestamps_do_not_affect_other_machines(
    spark, garbled_dir, sample_dir, query
):
    result = query(spark, garbled_dir).toArrow()
    other_machines_mask = pa.array(
        [label != "garbled" for label in result["label"].to_pylist()], pa.bool_()
    )
    assert_matches_sql(
        result.filter(other_machines_mask), REFERENCE_SQL[query], sample_dir
    )


def test_results_include_machine_with_corrupt_timestamps(spark, garbled_dir):
    def get_timestamps(query, label_column="label"):
        return sorted(
            ts
            for (ts,) in to_tuples(
                query(spark, garbled_dir)
                .filter(f"{label_column} = 'garbled'")
                .select("ts")
            )
        )

    assert (
        get_timestamps(alarms.threshold_events)
        == get_timestamps(alarms.stream_events_idle_expiry)
        == [EARLIEST] * 4 + [LATEST] * 4
    )
    assert get_timestamps(joins.sensor_key_join_bounded, "equipment_type") == sorted(
        BOUNDARY_TIMESTAMPS * 8
    )
    assert get_timestamps(joins.stream_key_join_partial) == list(BOUNDARY_TIMESTAMPS)
    assert get_timestamps(joins.reaction_pairs) == [LATEST] * 2


@pytest.mark.parametrize(
    "query",
    [
        alarms.top_alarming_labels,
        health.lateness_sweep,
        health.stream_silent_sensors,
        joins.join_key_audit,
        means.stream_mean_without_resends,
        models.forecast_minute_mean,
    ],
)
def test_cross_machine_queries_return_results(spark, garbled_dir, query):
    assert to_tuples(query(spark, garbled_dir))
