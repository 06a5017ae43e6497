"""Watermarks for jobs that store their state in tables. Watermarks are epoch seconds, or initially None."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from gaugeline.functions.clock import EARLIEST, add_seconds


def compute_watermark(readings: DataFrame, lateness: int) -> int | None:
    """Return the latest event time minus ``lateness`` seconds."""
    return readings.agg(add_seconds(F.max("ts"), -lateness)).first()[0]


def is_after_watermark(
    watermark: int | None, reach: int = 0, time: str = "ts"
) -> Column:
    """Return whether a row's ``time`` plus ``reach`` seconds is after the watermark. Always true with no watermark."""
    return (
        lit(True)
        if watermark is None or watermark - reach < EARLIEST
        else col(time) > watermark - reach
    )
