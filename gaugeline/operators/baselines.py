"""Baseline mean and standard deviation per sensor, computed by iterative sigma clipping.

Each pass drops values more than ``n_sigma`` standard deviations from the mean of the remaining
values. The retained values of a series always form an interval, so a pass only narrows its bounds.
Each pass is a single aggregation over a stored histogram, limited to series that have not converged.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    percentile_approx,
    sqrt,
    when,
)

from gaugeline.model import SERIES_KEY_COLUMNS
from gaugeline.operators.readings import filter_finite
from gaugeline.operators.skew import join_many_to_one
from gaugeline.sources.folders import new_run_folder
from gaugeline.sources.tables import write_table


def compute_sigma_clipped_baselines(
    readings: DataFrame, n_sigma: float = 3.000001, max_passes: int = 20
) -> DataFrame:
    """Return each series' total and retained counts, clipped mean and stddev, and count of passes that dropped values."""
    folder = new_run_folder(readings.sparkSession, "baselines")
    finite_df = filter_finite(readings)
    histograms = write_table(
        finite_df.groupBy(*SERIES_KEY_COLUMNS, "val").count(), f"{folder}/histograms"
    )
    series_stats = finite_df.groupBy(*SERIES_KEY_COLUMNS).agg(
        F.count("*").alias("reading_count"),
        percentile_approx("val", 0.5, 100).alias("median"),
        F.min("val").alias("low"),
        F.max("val").alias("high"),
    )
    intervals = write_table(series_stats, f"{folder}/series")
    result_dfs = []

    margin = n_sigma * col("deviation")
    low = greatest("low", col("mean") - margin)
    high = least("high", col("mean") + margin)
    has_outliers = (col("deviation") > 0) & ((low > col("low")) | (high < col("high")))
    for iteration in range(max_passes + 1):
        summary = write_table(
            _compute_interval_moments(histograms, intervals),
            f"{folder}/pass-{iteration}",
        )
        should_continue = has_outliers & lit(iteration < max_passes)
        result_dfs.append(
            summary.filter(~should_continue).withColumn("round_count", lit(iteration))
        )
        intervals = (
            summary.filter(should_continue)
            .withColumns({"low": low, "high": high})
            .select(*series_stats.columns)
        )
        if intervals.isEmpty():
            break
    return reduce(DataFrame.unionByName, result_dfs).drop("median", "low", "high")


def _compute_interval_moments(histograms: DataFrame, intervals: DataFrame) -> DataFrame:
    """Compute the moments of each interval's values, shifted by the median to avoid catastrophic cancellation."""
    count = col("count")
    offset = col("val") - col("median")
    first_moment, second_moment = (
        F.sum(count * term) / F.sum(count) for term in (offset, offset * offset)
    )
    stddev = sqrt(greatest(second_moment - first_moment * first_moment, lit(0.0)))
    return (
        join_many_to_one(histograms, intervals, SERIES_KEY_COLUMNS)
        .filter(col("val").between(col("low"), col("high")))
        .groupBy(*SERIES_KEY_COLUMNS, "reading_count", "median")
        .agg(
            F.sum(count).alias("kept_count"),
            (col("median") + first_moment).alias("mean"),
            when(F.min("val") == F.max("val"), 0.0)
            .otherwise(stddev)
            .alias("deviation"),
            F.min("val").alias("low"),
            F.max("val").alias("high"),
        )
    )
