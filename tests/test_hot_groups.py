"""Tests that a skewed group with a third of all rows is distributed across tasks without changing the results."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, spark_partition_id

from gaugeline.model import MAIN_TYPES, SERIES_KEY_COLUMNS
from gaugeline.operators.cooldown import (
    COOLDOWN_STATE_SCHEMA,
    select_event_candidates,
    get_new_events,
    resume_cooldown,
)
from gaugeline.operators.cycles import audit_join_keys, join_cycles
from gaugeline.operators.episodes import find_alarm_episodes
from gaugeline.operators.events import ARCHIVE_ORDER, classify_readings, detect_events
from gaugeline.operators.reaction import pair_samples
from gaugeline.operators.skew import ROWS_PER_TASK_SETTING, SaltPlan, join_many_to_one
from gaugeline.operators.slices import with_ordered_slices
from gaugeline.sources.settings import EventSetting
from gaugeline.sources.tables import create_local_dataframe
from tests.support import Reading, archive, to_tuples

ROWS = 90_000
HOT_ROWS = 30_000
ROWS_PER_TASK = 2_000
PRESSURE_SETTING = EventSetting(
    "pressure", 36, warning_threshold=39, cooldown_ms=600_000
)

# SQL expressions for the reading ID and timestamp of the hot group (every third row).
SKEW_CASES = {"series": ("id", "id div 9"), "second": ("id", "0"), "copies": ("0", "0")}


@pytest.fixture(scope="module")
def session(spark):
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_SETTING, ROWS_PER_TASK)
    return session


def make_skewed_readings(session, kind):
    """Build normal cycles for many machines, plus one pressure sensor that is always in alarm and reuses one key."""
    hot_id, hot_ts = SKEW_CASES[kind]
    return session.range(ROWS, numPartitions=16).selectExpr(
        f"if(id % 3 = 0, {hot_id}, id) AS reading_id",
        f"if(id % 3 = 0, 'pressure', array{MAIN_TYPES}[int((id - id div 3) % 4)]) AS sensor_type",
        "string(if(id % 3 = 0, 0, id div 6)) AS record_key",
        "if(id % 3 = 0, 'pump', 'fan-' || id div 6 % 50) AS label",
        f"if(id % 3 = 0, {hot_ts}, id div 6) AS ts",
        "if(id % 3 = 0, 40d, 30d) AS val",
    )


def get_max_group_size(df, *keys):
    return df.groupBy(*keys).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("kind", SKEW_CASES)
def test_slice_and_lane_sizes_are_bounded_under_skew(session, kind):
    sliced = with_ordered_slices(
        classify_readings(make_skewed_readings(session, kind), [PRESSURE_SETTING]),
        SERIES_KEY_COLUMNS,
        ARCHIVE_ORDER,
    )
    assert get_max_group_size(sliced, *SERIES_KEY_COLUMNS, "slice") <= 3 * ROWS_PER_TASK
    n_ts_slice_pairs = (
        sliced.filter("label = 'pump'").select("ts", "slice").distinct().count()
    )
    assert (
        get_max_group_size(
            select_event_candidates(sliced, SERIES_KEY_COLUMNS, ARCHIVE_ORDER).filter(
                "label = 'pump'"
            ),
            "lane",
        )
        <= n_ts_slice_pairs
    )


@pytest.mark.parametrize("kind", SKEW_CASES)
def test_hot_group_yields_single_episode_with_evenly_spaced_events(session, kind):
    readings = make_skewed_readings(session, kind)
    [(count, end_ts)] = to_tuples(
        find_alarm_episodes(readings, [PRESSURE_SETTING]).select(
            "reading_count", "end_ts"
        )
    )
    assert count == HOT_ROWS
    event_timestamps = sorted(
        ts
        for (ts,) in to_tuples(detect_events(readings, [PRESSURE_SETTING]).select("ts"))
    )
    assert event_timestamps == list(range(0, end_ts + 1, 600))


def test_hot_join_key_is_salted_without_losing_cycles(session):
    readings = make_skewed_readings(session, "copies")
    plan = SaltPlan(
        readings,
        ["record_key"],
        [count_if(col("sensor_type") == sensor_type) for sensor_type in MAIN_TYPES],
    )
    assert (
        get_max_group_size(
            plan.salted(readings.filter("sensor_type = 'pressure'"), 0), *plan.key
        )
        <= 3 * ROWS_PER_TASK
    )
    assert (
        join_cycles(readings).count() == (ROWS - HOT_ROWS) // len(MAIN_TYPES) + HOT_ROWS
    )


@pytest.fixture(scope="module")
def shuffling(spark):
    """Return a session with library defaults that mimics large joins: shuffled into eight uncoalesced partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


def assert_balanced_partitions(df, expected_count):
    partition_sizes = [
        count for _, count in to_tuples(df.groupBy(spark_partition_id()).count())
    ]
    assert (
        sum(partition_sizes) == expected_count
        and max(partition_sizes) <= 2 * expected_count / 8
    )


@pytest.mark.parametrize(("n_keys", "per_type"), [(1, 70), (300, 18)])
def test_high_fanout_keys_are_salted_even_if_too_rare_to_sample(
    shuffling, n_keys, per_type
):
    n_reused = 4 * n_keys * per_type
    readings = shuffling.range(n_reused + 200_000).selectExpr(
        f"array{MAIN_TYPES}[int(id % 4)] AS sensor_type",
        f"string(if(id < {n_reused}, id div 4 % {n_keys}, id div 4)) AS record_key",
        "'pump' AS label",
        "id AS ts",
        "1d AS val",
    )
    plan = SaltPlan(readings, ["record_key"], [F.count("*") / 4] * 4)
    assert (
        plan.salted(readings, 0)
        .filter("key_salt > 0")
        .select("record_key")
        .distinct()
        .count()
        == n_keys
    )
    assert_balanced_partitions(join_cycles(readings), n_keys * per_type**4 + 50_000)


def test_gas_samples_with_same_timestamp_are_balanced_across_partitions(shuffling):
    gas_expr = "named_struct('h2', 1d, 'n2', 1d, 'nh3', 1d) AS gas"
    samples = shuffling.range(9000).selectExpr(
        "id", "'reactor' AS label", "if(id < 3000, 0, 100 * id) AS ts", gas_expr
    )
    inlet, outlet = (
        samples.withColumnRenamed("id", id_column)
        for id_column in ("inlet_id", "outlet_id")
    )
    assert_balanced_partitions(pair_samples(inlet, outlet), 3000**2 + 6000)


def test_oversized_slices_are_detected_without_input_statistics(session):
    readings = make_skewed_readings(session, "second")
    no_stats_df = session.createDataFrame(readings.rdd, readings.schema)
    assert (
        get_max_group_size(
            with_ordered_slices(no_stats_df, SERIES_KEY_COLUMNS, ARCHIVE_ORDER),
            *SERIES_KEY_COLUMNS,
            "slice",
        )
        <= 3 * ROWS_PER_TASK
    )


@pytest.mark.parametrize(("remembered_ts", "n_events"), [(0, HOT_ROWS), (1, 0)])
def test_zero_cooldown_is_evaluated_once_per_timestamp_under_skew(
    session, remembered_ts, n_events
):
    df = classify_readings(
        make_skewed_readings(session, "second"),
        [replace(PRESSURE_SETTING, cooldown_ms=0)],
    )
    state_df = create_local_dataframe(
        session, [("pressure", "pump", 1, remembered_ts, 0, 0)], COOLDOWN_STATE_SCHEMA
    )
    resumed = resume_cooldown(df.withColumn("seen_ts", df.ts), state_df, ARCHIVE_ORDER)
    assert get_max_group_size(resumed, *SERIES_KEY_COLUMNS, "lane") <= 3 * ROWS_PER_TASK
    assert get_new_events(resumed).count() == n_events


@pytest.mark.parametrize("kind", SKEW_CASES)
def test_join_with_large_lookup_table_distributes_hot_key(spark, kind):
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_SETTING, 200)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    lookup_df = session.range(0, ROWS, 2).selectExpr(
        "string(id) AS record_key", "id AS found"
    )
    joined = join_many_to_one(
        make_skewed_readings(session, kind), lookup_df, ["record_key"], "left"
    )
    assert (
        get_max_group_size(joined.withColumn("task", spark_partition_id()), "task")
        < HOT_ROWS
    )
    assert to_tuples(
        joined.groupBy(expr("isnull(found) = (record_key % 2 = 1)")).count()
    ) == [(True, ROWS)]


def test_key_reused_for_months_does_not_cause_join_explosion(spark):
    readings = spark.range(400_000).selectExpr(
        f"array{MAIN_TYPES}[int(id % 4)] AS sensor_type",
        "'always the same' AS record_key",
        "'pump' AS label",
        "id div 4 * 250 + id % 4 * 20 AS ts",
        "1d AS val",
    )
    assert join_cycles(readings, within=180).count() == 100_000
    assert to_tuples(
        audit_join_keys(readings).select("pressure_count", "joined_rows")
    ) == [(100_000, None)]


def test_salted_join_yields_all_combinations_for_duplicate_keys(splitting_spark):
    keys_by_type = {
        "pressure": "aaaaab-",
        "temperature": "aab-",
        "humidity": "ab-",
        "vibration": "aaaaaac-",
    }
    readings = [
        Reading(i, i, sensor_type=sensor_type, record_key=None if key == "-" else key)
        for sensor_type, keys in keys_by_type.items()
        for i, key in enumerate(keys)
    ]
    cycles = to_tuples(
        join_cycles(archive(splitting_spark, readings)).select(
            "record_key", *MAIN_TYPES
        )
    )
    assert sorted(cycles) == [
        ("a", p, t, 0, v) for p in range(5) for t in range(2) for v in range(6)
    ]
