"""Tests for output timing and retained state of streaming jobs, fed one batch of readings at a time."""

import math
import random
import shutil
import time
from itertools import pairwise

import pytest

from gaugeline.model import MAIN_TYPES
from gaugeline.operators.cooldown import COOLDOWN_STATE_SCHEMA
from gaugeline.sources.settings import EventSetting
from gaugeline.sources.tables import SCHEMAS, stream_files
from gaugeline.streaming import monitors, windows
from gaugeline.streaming.accounting import late_rows_table
from gaugeline.streaming.event_job import Expiry, event_log, start_event_log
from gaugeline.streaming.housekeeping import find_superseded_folders
from gaugeline.streaming.joins import (
    ANY_DISTANCE,
    ONE_CYCLE,
    CycleJoin,
    PartialJoin,
    cycle_log,
    start_bounded_join,
)
from gaugeline.streaming.resends import mean_log, start_means_without_resends
from gaugeline.streaming.runner import Run, run_concurrent_queries
from tests.odd_plant import write_rows
from tests.support import Reading, make_archive_rows, assert_same_rows, to_tuples

SETTINGS = [
    EventSetting(name, 36, 39, 42, cooldown_ms=3_600_000)
    for name in ("pressure", "noise")
]


class FileStreamHarness:
    """Writes batches of readings to a file source and restarts the streaming job for each batch."""

    def __init__(self, spark, base_dir):
        self._inbox = base_dir / "inbox"
        self._delivered = 0
        self.stream = stream_files(spark, str(self._inbox), SCHEMAS["sensor_readings"])
        self.run = Run(str(base_dir / "checkpoint"))
        self.output = str(base_dir / "output")

    def into(self, start_job, *args):
        def run_batch(*readings):
            self._delivered += 1
            rows = make_archive_rows(readings, first_id=1000 * self._delivered)
            write_rows(
                self._inbox / f"{self._delivered}.parquet", "sensor_readings", rows
            )
            query = start_job(self.stream, *args)
            query.awaitTermination()
            return query

        return run_batch


@pytest.fixture
def feed(spark, tmp_path):
    return FileStreamHarness(spark, tmp_path)


def rows(table, *columns):
    return sorted(to_tuples(table.read().select(*columns)), key=repr)


def make_cycle(key, ts, sensor_types=MAIN_TYPES):
    return [
        Reading(ts, float(ts), sensor_type=name, record_key=key)
        for name in sensor_types
    ]


def test_idle_series_state_is_evicted_and_series_alarms_again_on_resume(spark, feed):
    log = event_log(spark, feed.output)
    state_table = feed.run.carried(spark, "cooldowns", COOLDOWN_STATE_SCHEMA)
    run_batch = feed.into(
        start_event_log, feed.run, log, SETTINGS, Expiry(idle_seconds=180)
    )
    run_batch((0, 40, "fan"), (0, 40, "pump"))
    assert rows(state_table, "label") == [("fan",), ("pump",)]
    run_batch((180, 40, "pump"), (300, 40, "pump"))
    assert rows(state_table, "label") == [("pump",)]
    run_batch((310, 40, "fan"), (310, 40, "pump"))
    assert rows(log, "label", "ts") == [("fan", 0), ("fan", 310), ("pump", 0)]


def test_machine_with_lagging_clock_is_not_treated_as_idle(spark, feed):
    log = event_log(spark, feed.output)
    run_batch = feed.into(
        start_event_log, feed.run, log, SETTINGS, Expiry(idle_seconds=180)
    )
    for now in (1000, 1030, 1060):
        run_batch((now, 30, "pump"), (now - 300, 40, "fan"))
    assert rows(log, "label", "ts") == [("fan", 700)]


@pytest.mark.parametrize(
    ("idle_seconds", "event_times", "remembered"),
    [(3600, [0, 0], ["noise", "pressure"]), (0, [0, 0, 5], ["pressure"])],
)
def test_cooldown_state_expires_by_processing_time(
    spark, feed, idle_seconds, event_times, remembered
):
    log = event_log(spark, feed.output)
    state_table = feed.run.carried(spark, "cooldowns", COOLDOWN_STATE_SCHEMA)
    run_batch = feed.into(
        start_event_log,
        feed.run,
        log,
        SETTINGS,
        Expiry(idle_seconds=idle_seconds, by_wall_clock=True),
    )
    run_batch((0, 40), (0, 40, "pump", "noise"))
    time.sleep(1)
    run_batch((5, 40))
    assert [ts for (ts,) in rows(log, "ts")] == event_times
    assert [name for (name,) in rows(state_table, "sensor_type")] == remembered


def test_resent_readings_are_deduplicated_across_batches(spark, feed):
    log = mean_log(spark, feed.output)
    run_batch = feed.into(start_means_without_resends, feed.run, log)
    run_batch((10, 0.0), (70, 30.0), (130, math.nan))
    run_batch((10, -0.0), (70, 30.0), (130, -math.nan), (20, 60.0), (900, 1.0))
    closed_windows = [
        (60, 0.0, 1),
        (120, 30.0, 3),
        (180, math.nan, 2),
        (240, math.nan, 1),
    ]
    assert_same_rows(
        log.read().select("window_end", "mean", "reading_count"), closed_windows
    )
    assert rows(feed.run.carried(spark, "recent_readings", "ts bigint"), "ts") == [
        (900,)
    ]


@pytest.mark.parametrize(
    ("aggregation", "open_windows"),
    [
        (windows.windowed_means, 2),
        (windows.hourly_quantiles, 1),
        (windows.reporting_sessions, 1),
    ],
)
def test_closed_windows_are_evicted_from_state(
    spark, tmp_path, aggregation, open_windows
):
    metrics_spark = spark.newSession()
    metrics_spark.conf.set(
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", True
    )
    feed = FileStreamHarness(metrics_spark, tmp_path)
    run_batch = feed.into(
        lambda stream_df: feed.run.to_folder(aggregation(stream_df), feed.output)
    )
    query = run_batch(*((ts, 1.0) for ts in range(-600, 20_000, 400)))
    assert query.lastProgress.stateOperators[0].numRowsTotal == open_windows


def test_bounded_join_buffers_unmatched_readings_until_they_expire(spark, feed):
    log = cycle_log(spark, feed.output)
    pending_table = CycleJoin(spark, feed.run, "string", ONE_CYCLE).waiting
    run_batch = feed.into(start_bounded_join, feed.run, log)
    run_batch(
        *make_cycle("whole", 300),
        *make_cycle("slow", 0, MAIN_TYPES[:2]),
        *make_cycle("stale", 0, MAIN_TYPES[:2]),
    )
    run_batch(
        *make_cycle("slow", 180, MAIN_TYPES[2:]),
        *make_cycle("stale", 181, MAIN_TYPES[2:]),
        *make_cycle("late", 120),
    )
    run_batch(*make_cycle("newest", 2000))
    assert rows(log, "record_key") == [("newest",), ("slow",), ("whole",)]
    assert rows(pending_table, "record_key") == [("newest",)] * 4
    assert (
        rows(
            late_rows_table(spark, feed.run, "record_key string"),
            "batch_no",
            "record_key",
        )
        == [(1, "late")] * 4
    )


def test_job_resumes_after_superseded_state_is_deleted(spark, feed, tmp_path):
    log = cycle_log(spark, feed.output)
    run = Run(str(tmp_path / "checkpoints" / "join"))
    run_batch = feed.into(start_bounded_join, run, log)
    run_batch(*make_cycle("early", 9000, MAIN_TYPES[:1]))
    for ts in (0, 1000, 2000):
        run_batch(*make_cycle(str(ts), ts))
    superseded = find_superseded_folders(spark, str(tmp_path))
    expected_paths = [
        "backlog/batch=1",
        "backlog_spans/batch=0",
        "backlog_spans/batch=1",
    ]
    assert superseded == [f"{run.checkpoint}/carried/{path}" for path in expected_paths]
    for folder in superseded:
        shutil.rmtree(folder)
    run_batch(*make_cycle("early", 9000, MAIN_TYPES[1:]))
    assert rows(log, "record_key") == [("0",), ("1000",), ("2000",), ("early",)]


def test_missing_sensor_type_and_clock_skew_do_not_drop_cycles_or_rewrite_backlog(
    spark, feed
):
    log = cycle_log(spark, feed.output)
    pending_table = CycleJoin(spark, feed.run, "string", ANY_DISTANCE).waiting
    run_batch = feed.into(start_bounded_join, feed.run, log, ANY_DISTANCE)
    run_batch(
        *make_cycle("old", 0, MAIN_TYPES[:1]),
        *make_cycle("in milliseconds", 10**12, MAIN_TYPES[:1]),
    )
    initial_files = set(pending_table.read().inputFiles())
    run_batch(*make_cycle("new", 1000, MAIN_TYPES[:1]))
    assert initial_files < set(pending_table.read().inputFiles())
    run_batch(
        *make_cycle("old", 0, MAIN_TYPES[1:]), *make_cycle("new", 1000, MAIN_TYPES[1:])
    )
    assert rows(log, "record_key") == [("new",), ("old",)]


def test_partial_join_emits_cycle_after_join_window_closes(spark, feed):
    join = PartialJoin(spark, feed.run, feed.output)
    run_batch = feed.into(join.start)
    run_batch(*make_cycle("a", 0, ["pressure"]), *make_cycle("a", 100, ["humidity"]))
    assert join.log.read().isEmpty()
    run_batch(*make_cycle("a", 20, ["humidity"]), *make_cycle("b", 1000, ["pressure"]))
    assert rows(join.log, "record_key", "humidity", "partner_count") == [("a", 20.0, 1)]
    assert rows(join.waiting, "record_key") == [("b",)]
    join.finish()
    assert rows(join.log, "record_key", "partner_count") == [("a", 1), ("b", 0)]


def test_silence_is_reported_before_sensor_resumes(spark, feed):
    monitor = monitors.SilenceMonitor(spark, feed.run, feed.output)
    run_batch = feed.into(monitor.start)
    run_batch((0, 1.0, "fan"), (100, 1.0), (240, 1.0))
    assert monitor.silences().isEmpty()
    run_batch((241, 1.0))
    run_batch((400, 1.0))
    assert to_tuples(monitor.silences()) == [("pressure", "fan", 0, None, 340)]
    run_batch((410, 1.0, "fan"))
    assert to_tuples(monitor.silences()) == [("pressure", "fan", 0, 410, 410)]
    assert monitor.log.read().count() == 2


def test_on_time_reading_retracts_or_shortens_silence(spark, feed):
    monitor = monitors.SilenceMonitor(spark, feed.run, feed.output)
    run_batch = feed.into(monitor.start)
    run_batch((0, 1.0), (200, 1.0), (0, 1.0, "fan"), (200, 1.0, "fan"))
    run_batch((150, 1.0), (190, 1.0, "fan"), (140, 1.0, "fan"))
    assert to_tuples(monitor.silences()) == [("pressure", "fan", 0, 190, 190)]
    assert rows(late_rows_table(spark, feed.run, "ts bigint"), "ts") == [(140,)]


def _events(spark, feed):
    log = event_log(spark, feed.output)
    return (
        feed.into(start_event_log, feed.run, log, SETTINGS, Expiry(idle_seconds=180)),
        log.read,
    )


def _cycles(spark, feed):
    log = cycle_log(spark, feed.output)
    return feed.into(start_bounded_join, feed.run, log), log.read


def _partial_cycles(spark, feed):
    join = PartialJoin(spark, feed.run, feed.output)
    return feed.into(join.start), join.log.read


def _means(spark, feed):
    log = mean_log(spark, feed.output)
    return feed.into(start_means_without_resends, feed.run, log), log.read


def _silences(spark, feed):
    monitor = monitors.SilenceMonitor(spark, feed.run, feed.output)
    return feed.into(monitor.start), monitor.silences


# Only the event job needs its input in event-time order, because emitted events are never updated.
@pytest.mark.parametrize(
    ("job", "max_delay"),
    [(_events, 0), (_cycles, 59), (_partial_cycles, 59), (_means, 59), (_silences, 59)],
)
def test_on_time_input_is_read_once_and_results_are_independent_of_batching(
    spark, tmp_path, job, max_delay
):
    rng = random.Random(job.__name__)
    readings = [
        Reading(
            ts + rng.randrange(30),
            rng.choice([30.0, 40.0, 40.0]),
            f"fan-{machine}",
            name,
            f"{machine} {ts}",
        )
        for machine in range(12)
        for ts in rng.sample(range(2000), 12)
        for name in MAIN_TYPES
    ]
    readings.sort(key=lambda reading: reading.ts + rng.randint(0, max_delay))
    results = []
    for split_points in ([], sorted(rng.sample(range(1, len(readings)), 2))):
        run_batch, read_output = job(
            spark, FileStreamHarness(spark, tmp_path / f"{len(split_points)}-cuts")
        )
        for start, end in pairwise([0, *split_points, len(readings)]):
            assert (
                run_batch(*readings[start:end]).lastProgress.numInputRows == end - start
            )
        results.append(to_tuples(read_output().drop("reading_id")))
    assert results[0]
    assert_same_rows(*results, tolerance=2e-7)


def test_out_of_range_timestamp_is_quarantined_without_advancing_watermark(
    spark, feed, tmp_path
):
    readings = [
        (n, "pressure", None, "pump", ts, 1.0, 0)
        for n, ts in enumerate([0, 200, 2**63 - 1, -(2**63)])
    ]
    write_rows(tmp_path / "inbox" / "1.parquet", "sensor_readings", readings)
    means_df = windows.windowed_means(feed.stream)
    quarantine_path = str(tmp_path / "aside")
    run_concurrent_queries([lambda: feed.run.to_folder(means_df, feed.output)])
    run_concurrent_queries(
        [lambda: windows.start_quarantine(feed.stream, feed.run, quarantine_path)]
    )
    assert sorted(to_tuples(spark.read.parquet(feed.output).select("window_end"))) == [
        (60,),
        (120,),
    ]
    assert sorted(
        to_tuples(spark.read.parquet(quarantine_path).select("reading_id"))
    ) == [(2,), (3,)]


def test_mean_alarm_spanning_multiple_batches_is_reported_once(spark, feed):
    log = monitors.level_change_log(spark, feed.output)
    run_batch = feed.into(monitors.start_mean_alarms, feed.run, log, SETTINGS)
    run_batch((0, 40.0), (600, 40.0))
    run_batch((1200, 30.0), (1800, 50.0))
    changes = rows(log, "previous_severity", "severity", "window_end")
    assert changes == [("normal", "warning", 60), ("warning", "normal", 1260)]
