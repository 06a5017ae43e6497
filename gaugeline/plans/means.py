"""Means and other time-based aggregations for each series."""

from pyspark.sql import DataFrame, SparkSession

from gaugeline.operators import means, series, statistics
from gaugeline.operators.mean_table import MeanTable
from gaugeline.plans.rehearsal import READINGS_CUTOFF, StreamingJobHarness
from gaugeline.sizing import scoped_parallelism
from gaugeline.sources.folders import new_run_folder
from gaugeline.sources.settings import read_mean_settings
from gaugeline.sources.tables import materialize, read_table, write_table
from gaugeline.sources.topics import topic_folder
from gaugeline.streaming import resends, windows


def rolling_mean(
    spark: SparkSession,
    data_dir: str,
    window: means.SlidingWindow = means.TWO_MINUTE_WINDOW,
) -> DataFrame:
    """Backfill the sliding mean of every series in the archive."""
    readings = read_table(spark, data_dir, "sensor_readings")
    with scoped_parallelism(readings):
        return materialize(
            means.compute_sliding_means(readings, window), "rolling-means"
        )


def configured_window_mean(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute means over each sensor type's configured window and write them partitioned by output topic."""
    readings = read_table(spark, data_dir, "sensor_readings")
    means_df = means.compute_configured_means(
        readings, read_mean_settings(spark, data_dir)
    )
    with_topic_df = means_df.withColumn("topic", topic_folder(spark, "out_topic"))
    with scoped_parallelism(readings):
        return write_table(
            with_topic_df, output or new_run_folder(spark, "configured-means"), "topic"
        ).drop("topic")


def gas_composition_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sliding means of each gas component at each reactor's inlet and outlet."""
    return means.compute_gas_means(
        read_table(spark, data_dir, "reactor_inlet"),
        read_table(spark, data_dir, "reactor_outlet"),
    )


def stream_mean_shared_watermark(
    spark: SparkSession, data_dir: str, cutoff: int = READINGS_CUTOFF
) -> DataFrame:
    """Compute streaming means with one watermark for all machines, dropping late data in the second batch."""
    job = StreamingJobHarness(spark, data_dir, "plant-means", "sensor_readings", cutoff)
    return job.appended(windows.windowed_means(job.stream()), job.start_quarantine)


def stream_mean_without_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute streaming means after deduplicating resent readings."""
    job = StreamingJobHarness(
        spark, data_dir, "means-without-resends", "sensor_readings"
    )
    log = resends.mean_log(spark, job.output)
    job.perform(lambda: resends.start_means_without_resends(job.stream(), job.run, log))
    return log.read()


def mean_upsert_late_readings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each day's incoming readings into a table of means, regardless of how late they arrive."""
    table = MeanTable(spark, output or new_run_folder(spark, "mean-table"))
    table.load(read_table(spark, data_dir, "sensor_readings"))
    return table.read()


def reading_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute minute, hour and day rollups of every series for dashboards and long-term retention."""
    readings = read_table(spark, data_dir, "sensor_readings")
    with scoped_parallelism(readings):
        return materialize(statistics.compute_rollups(readings), "rollups")


def time_weighted_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly means weighted by each value's duration to avoid bias from irregular sampling."""
    return series.compute_time_weighted_means(
        read_table(spark, data_dir, "sensor_readings")
    )


def resample_minute_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample every series to a one-minute grid, interpolating across short gaps only."""
    return series.resample(read_table(spark, data_dir, "sensor_readings"))


def stream_hourly_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute streaming hourly median and tail quantiles per series, which are robust to spikes and sentinels."""
    job = StreamingJobHarness(spark, data_dir, "hourly-quantiles", "sensor_readings")
    return job.appended(windows.hourly_quantiles(job.stream()), job.start_quarantine)


def distinct_count_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct machine and record key counts per hour and day from persisted hourly sketches."""
    sketches = statistics.build_hourly_sketches(
        read_table(spark, data_dir, "sensor_readings")
    )
    return statistics.estimate_distinct_counts(
        write_table(sketches, output or new_run_folder(spark, "hourly-sketches"))
    )
