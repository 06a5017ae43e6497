"""Common filters and aggregations for sensor readings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, when

from gaugeline.functions.clock import MINUTE, floor_to
from gaugeline.functions.values import as_column, is_finite, is_plausible
from gaugeline.model import MAIN_TYPES


def filter_labelled(readings: DataFrame) -> DataFrame:
    """Return readings with a non-null machine label."""
    return readings.filter(col("label").isNotNull())


def filter_finite(readings: DataFrame) -> DataFrame:
    """Return labelled readings with a finite value."""
    return filter_labelled(readings).filter(is_finite("val"))


def filter_plausible(
    readings: DataFrame, sensor_types: Sequence[str] = MAIN_TYPES
) -> DataFrame:
    """Return labelled readings of the given sensor types, excluding sentinel values."""
    return filter_labelled(readings).filter(
        col("sensor_type").isin(list(sensor_types)) & is_plausible("val")
    )


def when_sensor_type(sensor_type: str, column: Column | str = "val") -> Column:
    """Return ``column`` for rows of ``sensor_type`` and null otherwise, for conditional aggregation."""
    return when(col("sensor_type") == sensor_type, as_column(column))


def aggregate_machine_minutes(
    readings: DataFrame, sensor_types: Sequence[str] = MAIN_TYPES, *extra_aggs: Column
) -> DataFrame:
    """Compute the mean of each sensor type's plausible values, plus any ``extra_aggs``, per label and minute."""
    return (
        filter_plausible(readings, sensor_types)
        .groupBy("label", floor_to("ts", MINUTE).alias("minute_start"))
        .agg(
            *(avg(when_sensor_type(name)).alias(name) for name in sensor_types),
            *extra_aggs
        )
    )
