"""Summary statistics for archived readings: rollups, quantiles, distinct counts and correlations."""

import math
from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    covar_pop,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    sqrt,
    stddev_pop,
    struct,
    var_pop,
    when,
    xxhash64,
)

from gaugeline.functions.clock import DAY, HOUR, MINUTE, floor_to
from gaugeline.model import MAIN_TYPES, SERIES_KEY_COLUMNS
from gaugeline.operators.readings import aggregate_machine_minutes, filter_finite

# A variable with a standard deviation below this is treated as constant.
MIN_DEVIATION = 1e-6
# Predictors with a squared correlation above this are treated as collinear.
MAX_COLLINEARITY = 0.9999

THRESHOLD_QUANTILES = {
    "threshold": 0.9,
    "warning_threshold": 0.95,
    "critical_threshold": 0.99,
}

# Sketches of 2^14 registers have a relative standard error of 0.8 %.
_SKETCH_BITS = 14


def compute_rollups(
    readings: DataFrame, grains: Sequence[int] = (MINUTE, HOUR, DAY)
) -> DataFrame:
    """Compute count, mean, min, max and population standard deviation per series, grain and bucket in one pass.

    Readings are aggregated once, at the finest grain. Coarser grains merge those partial aggregates, adding
    the between-group variance to the within-group variance.
    """
    base_rollup = (
        filter_finite(readings)
        .groupBy(*SERIES_KEY_COLUMNS, floor_to("ts", math.gcd(*grains)).alias("ts"))
        .agg(
            *(
                agg_fn("val").alias(agg_fn.__name__)
                for agg_fn in (F.count, avg, var_pop, F.min, F.max)
            )
        )
        .withColumn("period", floor_to("ts", math.lcm(*grains)))
        .repartition("period", *SERIES_KEY_COLUMNS)
    )
    bucket_key = ("period", *SERIES_KEY_COLUMNS, "grain_seconds", "bucket_start")
    count = col("count")
    by_bucket = Window.partitionBy(*bucket_key)
    variance = F.sum(
        count * (col("var_pop") + (col("avg") - col("mean")) ** 2)
    ) / F.sum(count)
    return (
        _explode_grains(base_rollup, "ts", grains)
        .withColumn(
            "mean",
            F.sum(count * col("avg")).over(by_bucket) / F.sum(count).over(by_bucket),
        )
        .groupBy("grain_seconds", *SERIES_KEY_COLUMNS, "bucket_start", "period")
        .agg(
            F.sum(count).alias("reading_count"),
            F.max("mean").alias("mean"),
            F.min("min").alias("min_val"),
            F.max("max").alias("max_val"),
            when(F.min("min") == F.max("max"), 0.0)
            .otherwise(sqrt(variance))
            .alias("deviation"),
        )
        .drop("period")
    )


def population_stddev(value_col: str) -> Column:
    """Return the population standard deviation, which is exactly zero if all values are equal."""
    return when(F.min(value_col) == F.max(value_col), 0.0).otherwise(
        stddev_pop(value_col)
    )


def regression_coefficients(target: str, a: str, b: str) -> list[Column]:
    """Return the ``intercept``, ``<a>_slope`` and ``<b>_slope`` of a least-squares fit, or nulls if undetermined.

    With two predictors the normal equations have a closed-form solution, so one aggregation fits all groups.
    """
    var_a = var_pop(a)
    var_b = var_pop(b)
    cov_ab = covar_pop(a, b)
    cov_ay = covar_pop(a, target)
    cov_by = covar_pop(b, target)
    is_solvable = (sqrt(least(var_a, var_b)) >= MIN_DEVIATION) & (
        cov_ab * cov_ab <= MAX_COLLINEARITY * var_a * var_b
    )
    determinant = when(is_solvable, var_a * var_b - cov_ab * cov_ab)
    a_slope = (cov_ay * var_b - cov_by * cov_ab) / determinant
    b_slope = (cov_by * var_a - cov_ay * cov_ab) / determinant
    intercept = avg(target) - a_slope * avg(a) - b_slope * avg(b)
    return [
        intercept.alias("intercept"),
        a_slope.alias(f"{a}_slope"),
        b_slope.alias(f"{b}_slope"),
    ]


def approx_quantiles(
    value_col: str, quantiles: Mapping[str, float], rank_error: float
) -> list[Column]:
    """Return named approximate quantiles from one shared, mergeable sketch. Each is an actual value in the group."""
    percentiles = percentile_approx(
        value_col, list(quantiles.values()), round(1 / rank_error)
    )
    return [percentiles[i].alias(name) for i, name in enumerate(quantiles)]


def compute_quantile_thresholds(
    readings: DataFrame, min_readings: int = 30
) -> DataFrame:
    """Compute thresholds from the upper quantiles of each series' historical values."""
    return (
        filter_finite(readings)
        .groupBy(*SERIES_KEY_COLUMNS)
        .agg(
            F.count("*").alias("reading_count"),
            *approx_quantiles("val", THRESHOLD_QUANTILES, rank_error=0.0002),
        )
        .filter(col("reading_count") >= min_readings)
    )


def build_hourly_sketches(readings: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of labels and record keys per sensor type and hour."""

    def build_sketch(name: str) -> Column:
        # Hash the values first, because the sketch ignores empty strings.
        return hll_sketch_agg(when(col(name).isNotNull(), xxhash64(name)), _SKETCH_BITS)

    return readings.groupBy(
        "sensor_type", floor_to("ts", HOUR).alias("hour_start")
    ).agg(
        F.count("*").alias("reading_count"),
        build_sketch("label").alias("labels"),
        build_sketch("record_key").alias("keys"),
    )


def estimate_distinct_counts(
    sketches: DataFrame, grains: Sequence[int] = (HOUR, DAY)
) -> DataFrame:
    """Estimate distinct labels and keys over any whole number of hours from :func:`build_hourly_sketches`."""
    return (
        _explode_grains(sketches, "hour_start", grains)
        .groupBy("grain_seconds", "sensor_type", "bucket_start")
        .agg(
            F.sum("reading_count").alias("reading_count"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(f"distinct_{name}")
                for name in ("labels", "keys")
            ),
        )
    )


def compute_correlations(readings: DataFrame, min_minutes: int = 10) -> DataFrame:
    """Compute the Pearson correlation of per-minute means for each machine and pair of main sensor types."""
    pairs = (
        struct(
            lit(a).alias("type_a"),
            lit(b).alias("type_b"),
            col(a).alias("a"),
            col(b).alias("b"),
        )
        for a, b in combinations(sorted(MAIN_TYPES), 2)
    )
    stddev_a = stddev_pop("a")
    stddev_b = stddev_pop("b")
    correlation = when(
        least(stddev_a, stddev_b) >= MIN_DEVIATION,
        covar_pop("a", "b") / (stddev_a * stddev_b),
    )
    return (
        aggregate_machine_minutes(readings)
        .select("label", inline(array(*pairs)))
        .filter(col("a").isNotNull() & col("b").isNotNull())
        .groupBy("label", "type_a", "type_b")
        .agg(F.count("*").alias("minute_count"), correlation.alias("correlation"))
        .filter(col("minute_count") >= min_minutes)
    )


def _explode_grains(df: DataFrame, ts_col: str, grains: Sequence[int]) -> DataFrame:
    return df.withColumn("grain_seconds", explode(lit(list(grains)))).withColumn(
        "bucket_start", floor_to(ts_col, col("grain_seconds"))
    )
