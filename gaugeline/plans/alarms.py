"""Threshold event and alarm episode queries, plus reports for tuning alarm settings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gaugeline.model import SERIES_KEY_COLUMNS
from gaugeline.operators import episodes, events, statistics
from gaugeline.plans.rehearsal import READINGS_CUTOFF, StreamingJobHarness
from gaugeline.sources.folders import new_run_folder
from gaugeline.sources.settings import EventSetting, enabled, read_event_settings
from gaugeline.sources.tables import materialize, read_table, write_table
from gaugeline.streaming.event_job import Expiry, event_log, start_event_log
from gaugeline.streaming.monitors import level_change_log, start_mean_alarms

SWEPT_COOLDOWN_SECONDS = (0, 60, 300, 600, 1800, 3600)
SWEPT_SCALE_PERCENTS = (90, 95, 100, 105, 110)

_EVENT_COLUMNS = (
    "reading_id",
    *SERIES_KEY_COLUMNS,
    "ts",
    "val",
    "severity",
    "threshold",
)


def threshold_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill threshold events with their source readings. Readings with a null value go to a rejects table."""
    readings, settings = _read_inputs(spark, data_dir)
    output_dir = output or new_run_folder(spark, "threshold-events")
    write_table(
        events.filter_null_readings(readings, settings), f"{output_dir}/rejects"
    )
    return write_table(
        events.detect_events(readings, settings).select(*_EVENT_COLUMNS, "is_alert"),
        f"{output_dir}/events",
    )


def threshold_events_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce legacy events for reconciliation, including the bug that treated seconds as milliseconds."""
    readings, settings = _read_inputs(spark, data_dir)
    events_df = events.detect_events(
        readings, [setting.with_legacy_cooldown() for setting in settings]
    )
    return events_df.select(
        "reading_id", "title", col("legacy_day").alias("day_field"), "is_alert"
    )


def threshold_events_with_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill threshold events, using defaults for missing thresholds and cooldowns."""
    readings, settings = _read_inputs(spark, data_dir)
    events_df = events.detect_events(
        readings, [setting.with_defaults() for setting in settings]
    )
    return events_df.select(*_EVENT_COLUMNS, "cooldown_ms")


def threshold_exceedances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every reading above its sensor type's base threshold, ignoring severity levels and cooldowns."""
    harness = StreamingJobHarness(spark, data_dir, "exceedances", "sensor_readings")
    return harness.appended(
        events.find_exceedances(harness.stream(), read_event_settings(spark, data_dir))
    )


def level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings per series, day and severity level, before cooldowns are applied."""
    return events.count_daily_levels(*_read_inputs(spark, data_dir))


def stream_events_drop_late(
    spark: SparkSession, data_dir: str, cutoff: int = READINGS_CUTOFF
) -> DataFrame:
    """Stream events, dropping readings behind their sensor type's watermark so they cannot raise or clear alarms."""
    return _run_event_stream(spark, data_dir, Expiry(drop_late=True), cutoff)


def stream_events_idle_expiry(
    spark: SparkSession, data_dir: str, idle_seconds: int = 180
) -> DataFrame:
    """Stream events, expiring an idle sensor's cooldown so it can alarm as soon as it resumes reporting."""
    return _run_event_stream(spark, data_dir, Expiry(idle_seconds=idle_seconds))


def stream_events_clock_timeout(
    spark: SparkSession,
    data_dir: str,
    idle_seconds: int = 1,
    cutoff: int = READINGS_CUTOFF,
) -> DataFrame:
    """Stream events, evicting an idle sensor's cooldown state after a processing-time timeout.

    The two input batches arrive more than ``idle_seconds`` apart, so a sensor still in alarm emits another event.
    """
    expiry = Expiry(idle_seconds=idle_seconds, by_wall_clock=True)
    return _run_event_stream(spark, data_dir, expiry, cutoff, downtime=idle_seconds + 1)


def stream_mean_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every severity change in each series' streaming two-minute mean."""
    harness = StreamingJobHarness(spark, data_dir, "mean-alarms", "sensor_readings")
    log = level_change_log(spark, harness.output)
    settings = read_event_settings(spark, data_dir)
    harness.perform(
        lambda: start_mean_alarms(harness.stream(), harness.run, log, settings),
        harness.start_quarantine,
    )
    return log.read()


def alarm_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alarm episodes with their peak value and their start, end, escalation and recovery times."""
    return episodes.find_alarm_episodes(*_read_inputs(spark, data_dir))


def concurrent_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping alarm episodes on two sensors of the same machine, which suggest a common fault."""
    readings, settings = _read_inputs(spark, data_dir)
    episodes_df = materialize(
        episodes.find_alarm_episodes(readings, settings), "episodes"
    )
    return episodes.find_overlapping_episodes(episodes_df, list(enabled(settings)))


def alarm_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the alarm count, mean time to recovery and mean time between alarms for each series."""
    return episodes.compute_reliability_metrics(*_read_inputs(spark, data_dir))


def cooldown_sweep(
    spark: SparkSession,
    data_dir: str,
    cooldowns: Sequence[int] = SWEPT_COOLDOWN_SECONDS,
) -> DataFrame:
    """Count the events that would be emitted under each candidate cooldown."""
    return events.sweep_cooldowns(*_read_inputs(spark, data_dir), cooldowns)


def threshold_sweep(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = SWEPT_SCALE_PERCENTS
) -> DataFrame:
    """Count events and affected machines with the alarm thresholds scaled by each percentage."""
    return events.sweep_thresholds(*_read_inputs(spark, data_dir), percents)


def top_alarming_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten machines by event count, with their peak count in a ten-minute window."""
    return events.rank_noisiest_labels(
        events.detect_events(*_read_inputs(spark, data_dir))
    )


def event_context_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each event with its machine's four main sensor means from the last complete two-minute window."""
    readings, settings = _read_inputs(spark, data_dir)
    return events.with_context_means(events.detect_events(readings, settings), readings)


def suggest_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive base, warning and critical thresholds for each series from the upper quantiles of its history."""
    return statistics.compute_quantile_thresholds(
        read_table(spark, data_dir, "sensor_readings")
    )


def _read_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[EventSetting]]:
    return read_table(spark, data_dir, "sensor_readings"), read_event_settings(
        spark, data_dir
    )


def _run_event_stream(
    spark: SparkSession,
    data_dir: str,
    expiry: Expiry,
    cutoff: int | None = None,
    downtime: float = 0,
) -> DataFrame:
    harness = StreamingJobHarness(
        spark, data_dir, "event-log", "sensor_readings", cutoff
    )
    log = event_log(spark, harness.output)
    settings = read_event_settings(spark, data_dir)
    harness.perform(
        lambda: start_event_log(harness.stream(), harness.run, log, settings, expiry),
        downtime=downtime,
    )
    return log.read()
