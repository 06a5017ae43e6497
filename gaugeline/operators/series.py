"""Time series operations with a bounded lookback or lookahead."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    explode,
    first,
    greatest,
    lead,
    least,
    lit,
    max_by,
    nanvl,
    pmod,
    sequence,
    sqrt,
    try_add,
    try_divide,
    when,
    zeroifnull,
)

from gaugeline.functions.clock import (
    HOUR,
    MINUTE,
    floor_to,
    add_seconds,
    truncated_quotient,
)
from gaugeline.model import SERIES_KEY_COLUMNS
from gaugeline.operators.readings import filter_finite
from gaugeline.operators.skew import join_many_to_one, profile_skew
from gaugeline.operators.slices import (
    slice_window,
    with_overlapping_slices,
    full_partition_frame,
)
from gaugeline.operators.statistics import population_stddev
from gaugeline.sizing import repartition_for_tasks, tasks_needed
from gaugeline.sources.tables import materialize

# Task sizing multiplier: a task buffers its readings for deduplication, per-second aggregation and two sorts.
_HISTORY_STEPS = 4


def compute_time_weighted_means(
    readings: DataFrame, max_hold: int = 2 * MINUTE
) -> DataFrame:
    """Compute hourly means, weighting each value by the seconds until the next one, capped at ``max_hold``."""
    ts = col("ts")
    hold_end = col("until")
    hour_start = col("hour_start")
    weight = least(hold_end, add_seconds(hour_start, HOUR)) - greatest(ts, hour_start)
    return (
        _points_with_next(readings, max_hold)
        .withColumn("until", least("next_ts", add_seconds(ts, max_hold)))
        .withColumn(
            "hour_start", explode(sequence(floor_to(ts, HOUR), hold_end - 1, lit(HOUR)))
        )
        .groupBy(*SERIES_KEY_COLUMNS, "hour_start")
        .agg(
            F.sum(weight).alias("covered_seconds"),
            try_divide(F.sum(col("val") * weight), F.sum(weight)).alias("mean"),
        )
    )


def resample(
    readings: DataFrame, step: int = MINUTE, max_gap: int = 5 * MINUTE
) -> DataFrame:
    """Resample each series at multiples of ``step``, interpolating linearly across gaps of up to ``max_gap`` seconds."""
    ts = col("ts")
    val = col("val")
    grid_ts = col("grid_ts")
    gap = col("next_ts") - ts
    grid_start = try_add(ts, pmod(-(ts % step), lit(step)))
    grid_end = when(gap <= max_gap, col("next_ts") - 1).otherwise(ts)
    interpolated = val + (col("next_val") - val) * (grid_ts - ts) / gap
    return (
        _points_with_next(readings, max_gap)
        .withColumn(
            "grid_ts",
            explode(
                when(grid_start <= grid_end, sequence(grid_start, grid_end, lit(step)))
            ),
        )
        .select(
            *SERIES_KEY_COLUMNS,
            "grid_ts",
            when(grid_ts == ts, val).otherwise(interpolated).alias("val"),
            when(grid_ts == ts, 0).otherwise(gap).alias("gap_seconds"),
        )
    )


def find_trailing_outliers(
    readings: DataFrame,
    history_seconds: int = 10 * MINUTE,
    min_history: int = 10,
    threshold: float = 4.0,
) -> DataFrame:
    """Return readings more than ``threshold`` standard deviations from their series' trailing mean.

    Readings in the same second share a trailing window, so its statistics are computed once per second. Only
    the few seconds whose min or max value is an outlier are joined back to their readings.
    """
    finite_df = filter_finite(readings).select(
        "reading_id", *SERIES_KEY_COLUMNS, "ts", "val"
    )

    def z_score(value_col: str) -> Column:
        return nanvl(
            try_divide(col(value_col) - col("history_mean"), "history_deviation"),
            lit(0.0),
        )

    outlier_seconds = (
        _compute_trailing_history(finite_df, history_seconds)
        .filter(
            (col("history_count") >= min_history)
            & ((z_score("least") < -threshold) | (z_score("greatest") > threshold))
        )
        .select(
            *SERIES_KEY_COLUMNS,
            "ts",
            "history_count",
            "history_mean",
            "history_deviation",
        )
    )
    # Materialize so the table size is known. If it is small, a broadcast join avoids shuffling the readings.
    return (
        join_many_to_one(
            finite_df,
            materialize(outlier_seconds, "suspect-seconds"),
            [*SERIES_KEY_COLUMNS, "ts"],
        )
        .select(
            *finite_df.columns,
            "history_count",
            "history_mean",
            z_score("val").alias("z_score"),
        )
        .filter(F.abs("z_score") > threshold)
        .distinct()
    )


def _points_with_next(readings: DataFrame, reach: int) -> DataFrame:
    """Deduplicate per series and second, and add the next point (only guaranteed if within ``reach`` seconds)."""
    points = (
        filter_finite(readings)
        .groupBy(*SERIES_KEY_COLUMNS, "ts")
        .agg(max_by("val", "reading_id").alias("val"))
    )
    by_slice = slice_window(SERIES_KEY_COLUMNS).orderBy("ts")
    return (
        with_overlapping_slices(points, look_ahead=reach)
        .withColumns(
            {
                "next_ts": lead("ts").over(by_slice),
                "next_val": lead("val").over(by_slice),
            }
        )
        .filter("own")
    )


def _compute_trailing_history(readings: DataFrame, length: int) -> DataFrame:
    """Return one row per series and second, with statistics over the preceding ``length`` seconds.

    Readings are shuffled once, into overlapping time blocks that include the lookback for their first second.
    All later steps run within a block. Series that would skew a block are pre-aggregated per second.
    """

    def with_blocks(df: DataFrame) -> DataFrame:
        return with_overlapping_slices(df, look_back=length).withColumnRenamed(
            "slice", "block"
        )

    spark = readings.sparkSession
    skew_profile = profile_skew(with_blocks(readings), SERIES_KEY_COLUMNS, "block")
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_tasks = max(
        tasks_needed(spark, _HISTORY_STEPS * skew_profile.row_count), n_partitions
    )

    def repartition_by_block(df: DataFrame) -> DataFrame:
        return repartition_for_tasks(
            with_blocks(df), n_tasks, "block", *SERIES_KEY_COLUMNS
        )

    unskewed_df = _aggregate_per_second(
        repartition_by_block(readings.filter(~skew_profile.is_crowded)), "block", "own"
    )
    skewed_df = repartition_by_block(
        _aggregate_per_second(readings.filter(skew_profile.is_crowded))
    )
    return (
        _with_trailing_stats(unskewed_df, length)
        .unionByName(_with_trailing_stats(skewed_df, length))
        .filter("own")
    )


def _aggregate_per_second(readings: DataFrame, *by: str) -> DataFrame:
    """Deduplicate readings and aggregate them per series and second."""
    return (
        readings.distinct()
        .groupBy(*by, *SERIES_KEY_COLUMNS, "ts")
        .agg(
            F.count("*").alias("count"),
            when(F.min("val") == F.max("val"), F.min("val"))
            .otherwise(avg("val"))
            .alias("mean"),
            (F.count("*") * population_stddev("val") ** 2).alias("squares"),
            F.min("val").alias("least"),
            F.max("val").alias("greatest"),
        )
    )


def _with_trailing_stats(per_second_df: DataFrame, length: int) -> DataFrame:
    """Add the count, mean and standard deviation over the preceding ``length`` seconds within each ``block``.

    Time is split into slices of that length, so a trailing window is a suffix of one slice plus a prefix of
    the next. Both are running sums, which cost the same for dense and sparse series. This also avoids the
    precision loss from subtracting a large sentinel value when it leaves the window.
    """
    df = per_second_df.withColumns(
        {"offset": pmod("ts", lit(length)), "is_old": explode(lit([False, True]))}
    )
    slice_index = truncated_quotient("ts", length) - (col("ts") % length < 0).cast(
        "int"
    )
    df = df.withColumn("slice", try_add(slice_index, col("is_old").cast("int")))
    is_old = col("is_old")
    by_slice = slice_window([*SERIES_KEY_COLUMNS, "block"])
    suffix_frame = by_slice.orderBy(desc("offset")).rangeBetween(
        Window.unboundedPreceding, 0
    )
    prefix_frame = by_slice.orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    df = _with_moments(df, "old", is_old, suffix_frame)
    df = _with_moments(df.filter(~is_old), "new", ~is_old, prefix_frame)
    count = col("old_count") + col("new_count")
    delta = zeroifnull(col("new_mean") - col("old_mean"))
    new_weight = try_divide("new_count", count)
    sum_of_squares = (
        col("old_squares")
        + col("new_squares")
        + delta * delta * col("old_count") * new_weight
    )
    return df.withColumns(
        {
            "history_count": count,
            "history_mean": coalesce("old_mean", "new_mean") + delta * new_weight,
            "history_deviation": sqrt(try_divide(sum_of_squares, count)),
        }
    )


def _with_moments(
    df: DataFrame, name: str, counts: Column, frame: WindowSpec
) -> DataFrame:
    """Add the count, mean and sum of squared deviations for rows matching ``counts`` over an expanding frame.

    Values are centred on the frame's first mean, which keeps the sums numerically stable, and exactly zero
    while all values are equal.
    """
    weight = when(counts, col("count"))
    centred = col("mean") - col("origin")
    terms = {
        "n": weight,
        "sum": weight * centred,
        "sum_of_squares": weight * centred * centred + col("squares"),
    }
    mean_offset = try_divide("sum", "n")
    return (
        df.withColumn(
            "origin",
            first(when(counts, col("mean")), ignorenulls=True).over(
                full_partition_frame(frame)
            ),
        )
        .withColumns(
            {col_name: F.sum(term).over(frame) for col_name, term in terms.items()}
        )
        .withColumns(
            {
                f"{name}_count": zeroifnull("n"),
                f"{name}_mean": col("origin") + mean_offset,
                f"{name}_squares": zeroifnull(
                    col("sum_of_squares") - col("sum") * mean_offset
                ),
            }
        )
    )
