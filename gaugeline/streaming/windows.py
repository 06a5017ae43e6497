"""Windowed aggregations over a stream of readings, using a single plant-wide watermark.

Each aggregation returns a stream for append mode: a window is emitted once, when the latest reading is
``lateness`` seconds past its end, and Spark then evicts its state. Spark counts late readings in the
query progress. Readings outside the supported timestamp range are handled by :func:`start_quarantine`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, session_window
from pyspark.sql.streaming import StreamingQuery

from gaugeline.functions.clock import (
    EVENT_TIME_SHIFT,
    HOUR,
    MINUTE,
    from_event_time,
    is_in_event_time_range,
    to_event_time,
)
from gaugeline.model import SERIES_KEY_COLUMNS
from gaugeline.operators.means import TWO_MINUTE_WINDOW, SlidingWindow
from gaugeline.operators.readings import filter_labelled, filter_finite
from gaugeline.operators.statistics import approx_quantiles
from gaugeline.streaming.runner import Run

HOURLY_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def windowed_means(
    readings: DataFrame,
    window: SlidingWindow = TWO_MINUTE_WINDOW,
    lateness: int = MINUTE,
) -> DataFrame:
    """Compute sliding-window means for each series."""
    return _aggregate_by_window(
        _with_watermark(filter_labelled(readings), lateness),
        window,
        avg("val").cast("float").alias("mean"),
        count("*").cast("int").alias("reading_count"),
    )


def hourly_quantiles(readings: DataFrame, lateness: int = MINUTE) -> DataFrame:
    """Estimate the hourly p05, p50 and p95 of each series' finite values using bounded-size sketches."""
    return _aggregate_by_window(
        _with_watermark(filter_finite(readings), lateness),
        SlidingWindow(HOUR, HOUR),
        count("*").alias("reading_count"),
        *approx_quantiles("val", HOURLY_QUANTILES, rank_error=0.001),
    )


def reporting_sessions(
    readings: DataFrame, max_pause: int = 5 * MINUTE, lateness: int = MINUTE
) -> DataFrame:
    """Sessionize each machine's readings, splitting on gaps longer than ``max_pause`` seconds."""
    return (
        _with_watermark(filter_labelled(readings), lateness)
        .groupBy("label", session_window("event_time", f"{max_pause} seconds"))
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            count("*").alias("reading_count"),
            count_if(col("val").isNull()).alias("null_count"),
        )
        .drop("session_window")
    )


def start_quarantine(readings: DataFrame, run: Run, path: str) -> StreamingQuery:
    """Start a query alongside ``run`` that appends readings with out-of-range timestamps to ``path``."""
    quarantine_run = Run(f"{run.checkpoint}/quarantine", run.interval_seconds)
    return quarantine_run.to_folder(
        readings.filter(~is_in_event_time_range("ts")), path
    )


def _with_watermark(readings: DataFrame, lateness: int) -> DataFrame:
    event_time_df = readings.filter(is_in_event_time_range("ts")).withColumn(
        "event_time", to_event_time("ts")
    )
    return event_time_df.withWatermark("event_time", f"{lateness} seconds")


def _aggregate_by_window(
    watermarked_df: DataFrame, window: SlidingWindow, *aggregates: Column
) -> DataFrame:
    length, step, start = (
        f"{n} seconds"
        for n in (window.length, window.step, EVENT_TIME_SHIFT % window.step)
    )
    return (
        watermarked_df.groupBy(
            *SERIES_KEY_COLUMNS, F.window("event_time", length, step, start)
        )
        .agg(*aggregates)
        .withColumn("window", from_event_time("window.end"))
        .withColumnRenamed("window", "window_end")
    )
