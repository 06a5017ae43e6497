"""Time slicing to parallelize ordered operations on a single series.

A window over a whole series would send all of a high-volume machine's readings to one task. The operators
partition their windows by series and ``slice`` instead. Slice numbers increase with time, and
results do not depend on where the slice boundaries fall.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, explode, lit, sequence

from gaugeline.functions.clock import floor_to, clamp_to_safe_range
from gaugeline.operators.skew import (
    input_split_salt,
    range_index,
    find_range_boundaries,
)
from gaugeline.sizing import repartition_for_tasks

SLICE_SETTING = "spark.gaugeline.sliceSeconds"
DEFAULT_SLICE_SECONDS = 600


def slice_seconds(df: DataFrame) -> int:
    """Return the session's slice length. It affects partitioning only, never results."""
    return int(df.sparkSession.conf.get(SLICE_SETTING, str(DEFAULT_SLICE_SECONDS)))


def with_slices(df: DataFrame, ts_col: Column | str = "ts") -> DataFrame:
    """Add a ``slice`` column identifying each row's time slice."""
    return df.withColumn(
        "slice", floor_to(clamp_to_safe_range(ts_col), slice_seconds(df))
    )


def with_ordered_slices(
    df: DataFrame, keys: Sequence[str], ties: Sequence[str], n_tasks: int | None = None
) -> DataFrame:
    """Apply :func:`with_slices`, then split skewed slices by ``ts`` and the integer tie-breaker columns ``ties``.

    This can split even a burst within one second or many duplicates of one row. Without ``ties``, a series is assumed
    to have one row per second, so no slice is skewed. If ``n_tasks`` is given, repartition across that many tasks.
    """
    df = with_slices(df)
    salted_df = df.withColumn("copy", input_split_salt())
    sort_cols = ("ts", *ties, "copy")
    if ties and (
        boundaries := find_range_boundaries(salted_df, (*keys, "slice"), sort_cols)
    ):
        df = salted_df.withColumn(
            "slice", col("slice") + range_index(boundaries, sort_cols)
        ).drop("copy")
    return repartition_for_tasks(df, n_tasks, "slice", *keys)


def slice_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window per slice and series. ``slice`` is first, as Spark sorts fastest on a high-cardinality number."""
    return Window.partitionBy("slice", *keys)


def running_frame(window: WindowSpec) -> WindowSpec:
    """Return ``window`` with a frame from the partition's first row to the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def full_partition_frame(window: WindowSpec) -> WindowSpec:
    """Return ``window`` with a frame covering the entire partition."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def with_overlapping_slices(
    df: DataFrame, look_back: int = 0, look_ahead: int = 0
) -> DataFrame:
    """Assign rows (at most one per series and second) to slices that overlap by the lookback and lookahead.

    Rows near a boundary are replicated into the adjacent slice with ``own`` set to false.
    """
    width = max(slice_seconds(df), 10 * (look_back + look_ahead))
    exploded_df = df.withColumn(
        "slice", explode(_buckets_in_range(look_ahead, look_back, width))
    )
    return exploded_df.withColumn(
        "own", col("slice") == floor_to(clamp_to_safe_range("ts"), width)
    )


def explode_time_buckets(
    df: DataFrame, tolerance: Column | int, width: int
) -> DataFrame:
    """Replicate each row for every time ``bucket`` within ``tolerance`` seconds, to run a range join as an equi-join."""
    return df.withColumn(
        "bucket", explode(_buckets_in_range(tolerance, tolerance, width))
    )


def _buckets_in_range(
    seconds_before: Column | int, seconds_after: Column | int, width: int
) -> Column:
    ts = clamp_to_safe_range("ts")
    return sequence(
        floor_to(ts - seconds_before, width),
        floor_to(ts + seconds_after, width),
        lit(width),
    )
