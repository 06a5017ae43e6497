"""Alarm episodes: maximal runs of consecutive warning or critical readings in a series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count_if,
    explode,
    struct,
    when,
)

from gaugeline.functions.clock import seconds_between
from gaugeline.functions.levels import CRITICAL, NORMAL
from gaugeline.functions.lookup import nested_literal
from gaugeline.model import SERIES_KEY_COLUMNS
from gaugeline.operators.events import ARCHIVE_ORDER, classify_readings
from gaugeline.operators.extremes import (
    RunningExtreme,
    split_skewed_slices,
    with_running_extremes,
)
from gaugeline.operators.readings import filter_labelled, when_sensor_type
from gaugeline.operators.runs import find_runs
from gaugeline.operators.slices import with_slices
from gaugeline.sources.settings import EventSetting


def find_alarm_episodes(
    readings: DataFrame, settings: Sequence[EventSetting]
) -> DataFrame:
    """Return one row per alarm episode with its time range, peak, first critical timestamp and clear timestamp."""
    return _find_alarm_phases(readings, settings, wanted=col("alarm")).select(
        col("reading_id").alias("first_reading_id"),
        *SERIES_KEY_COLUMNS,
        "start_ts",
        "end_ts",
        col("row_count").alias("reading_count"),
        "peak",
        "first_critical_ts",
        col("next_ts").alias("cleared_ts"),
    )


def compute_reliability_metrics(
    readings: DataFrame, settings: Sequence[EventSetting]
) -> DataFrame:
    """Compute the episode count, mean time to clear, mean time between alarms and current alarm state per series."""
    is_alarm = col("alarm")
    duration_seconds = seconds_between("start_ts", "next_ts")
    return (
        _find_alarm_phases(readings, settings)
        .groupBy(*SERIES_KEY_COLUMNS)
        .agg(
            count_if(is_alarm).alias("episode_count"),
            avg(when(is_alarm, duration_seconds)).alias("mean_seconds_to_clear"),
            avg(when(col("previous"), duration_seconds)).alias("mean_seconds_between"),
            bool_or(is_alarm & duration_seconds.isNull()).alias("in_alarm"),
        )
    )


def find_overlapping_episodes(
    episodes: DataFrame, sensor_types: Sequence[str]
) -> DataFrame:
    """Find overlapping pairs of :func:`find_alarm_episodes` rows with the same machine and different ``sensor_types``.

    Two intervals overlap if they start together or one is active when the other starts. Episodes in a
    series are sequential, so only the latest can be active. The cost therefore scales with the number
    of episodes and actual overlaps rather than with all episode pairs per machine.
    """
    episode = struct("end_ts", "start_ts", "sensor_type", "first_reading_id")
    intervals = episodes.select(
        "label", "sensor_type", "start_ts", episode.alias("one")
    )
    latest_by_type = {
        f"latest_{index}": RunningExtreme(("label",), when_sensor_type(name, "one"))
        for index, name in enumerate(sensor_types)
    }
    pairs = (
        intervals.withColumn(
            "sensor_type", explode(nested_literal(list(sensor_types), "array<string>"))
        )
        .filter(col("one.sensor_type") < col("sensor_type"))
        .join(
            intervals.withColumnRenamed("one", "other"),
            ["label", "start_ts", "sensor_type"],
        )
        .select("label", "one", "other")
    )
    if latest_by_type:
        sliced_intervals = split_skewed_slices(
            with_slices(intervals, "start_ts"), ["label"], "start_ts"
        )
        pairs = pairs.unionByName(
            with_running_extremes(sliced_intervals, "start_ts", latest_by_type)
            .select("label", "one", explode(array(*latest_by_type)).alias("other"))
            .filter(
                "other.end_ts >= one.start_ts AND other.sensor_type != one.sensor_type"
            )
        )
    is_ordered = col("one.sensor_type") < col("other.sensor_type")
    ordered_pairs = pairs.select(
        "label",
        when(is_ordered, col("one")).otherwise(col("other")).alias("a"),
        when(is_ordered, col("other")).otherwise(col("one")).alias("b"),
    )
    return ordered_pairs.withColumn(
        "lead_seconds", seconds_between("a.start_ts", "b.start_ts")
    ).selectExpr(
        "a.first_reading_id AS episode_a",
        "b.first_reading_id AS episode_b",
        "label",
        "a.sensor_type AS type_a",
        "b.sensor_type AS type_b",
        "greatest(a.start_ts, b.start_ts) AS overlap_start",
        "least(a.end_ts, b.end_ts) AS overlap_end",
        "lead_seconds",
    )


def _find_alarm_phases(
    readings: DataFrame, settings: Sequence[EventSetting], wanted: Column | None = None
) -> DataFrame:
    """Split each series into alternating alarm and normal runs."""
    level = col("level")
    return find_runs(
        classify_readings(filter_labelled(readings), settings).withColumn(
            "alarm", level != NORMAL
        ),
        SERIES_KEY_COLUMNS,
        "alarm",
        ties=ARCHIVE_ORDER,
        opening=["reading_id"],
        measures={
            "peak": (F.max, "val"),
            "first_critical_ts": (F.min, when(level == CRITICAL, col("ts"))),
        },
        wanted=wanted,
    )
