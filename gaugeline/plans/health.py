"""Sensor health and data quality queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gaugeline.operators import baselines, quality, series
from gaugeline.plans.rehearsal import READINGS_CUTOFF, StreamingJobHarness
from gaugeline.sources.folders import new_run_folder
from gaugeline.sources.settings import read_event_settings
from gaugeline.sources.tables import read_table, write_table
from gaugeline.streaming.monitors import (
    SilenceMonitor,
    latest_table,
    start_latest_readings,
)
from gaugeline.streaming.windows import reporting_sessions

SWEPT_DELAY_SECONDS = (0, 60, 180, 600, 3600)


def validate_readings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split archived readings into clean and rejects tables, and return the rejection reasons."""
    readings = read_table(spark, data_dir, "sensor_readings")
    output_dir = output or new_run_folder(spark, "validation")
    clean_df = write_table(quality.clean_readings(readings), f"{output_dir}/clean")
    rejected_df = write_table(
        quality.find_rejected_readings(readings, clean_df), f"{output_dir}/rejects"
    )
    return rejected_df.select("reading_id", "sensor_type", "reason", "original_id")


def stream_latest_readings(
    spark: SparkSession, data_dir: str, cutoff: int = READINGS_CUTOFF
) -> DataFrame:
    """Upsert each series' latest value and severity from the stream, and return the resulting table."""
    harness = StreamingJobHarness(
        spark, data_dir, "latest-readings", "sensor_readings", cutoff
    )
    table = latest_table(spark, harness.output)
    settings = read_event_settings(spark, data_dir)
    harness.perform(
        lambda: start_latest_readings(harness.stream(), harness.run, table, settings)
    )
    return table.read()


def stream_reporting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's closed session windows of continuous reporting, for measuring uptime."""
    harness = StreamingJobHarness(spark, data_dir, "sessions", "sensor_readings")
    return harness.appended(
        reporting_sessions(harness.stream()), harness.start_quarantine
    )


def stream_silent_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gaps in which a sensor reported no values, which threshold checks cannot catch."""
    harness = StreamingJobHarness(spark, data_dir, "silences", "sensor_readings")
    monitor = SilenceMonitor(spark, harness.run, harness.output)
    harness.perform(lambda: monitor.start(harness.stream()))
    return monitor.silences()


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensors stuck at a constant value, which masks real alarms."""
    return quality.find_frozen_runs(read_table(spark, data_dir, "sensor_readings"))


def trailing_mean_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers against each series' trailing ten-minute mean, even those below the alarm thresholds."""
    return series.find_trailing_outliers(read_table(spark, data_dir, "sensor_readings"))


def robust_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' baseline mean and standard deviation using iterative sigma clipping."""
    return baselines.compute_sigma_clipped_baselines(
        read_table(spark, data_dir, "sensor_readings")
    )


def lateness_sweep(
    spark: SparkSession, data_dir: str, delays: Sequence[int] = SWEPT_DELAY_SECONDS
) -> DataFrame:
    """Count the readings that would be late under each candidate watermark delay."""
    return quality.count_late_readings(
        read_table(spark, data_dir, "sensor_readings"), delays
    )


def unconfigured_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labels missing from the mean job's settings, and flag likely misspellings of configured labels."""
    settings = read_table(spark, data_dir, "mean_settings")
    return quality.find_unlisted_labels(
        read_table(spark, data_dir, "sensor_readings"), settings
    )
