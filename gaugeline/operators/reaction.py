"""Reactor efficiency metrics computed from inlet and outlet gas samples."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

from gaugeline.functions.clock import (
    MINUTE,
    seconds_between,
    floor_to,
    clamp_to_safe_range,
)
from gaugeline.functions.values import is_finite
from gaugeline.operators.extremes import RunningExtreme, with_running_extremes
from gaugeline.operators.readings import filter_labelled, aggregate_machine_minutes
from gaugeline.operators.skew import SaltPlan, join_many_to_one
from gaugeline.operators.slices import with_slices, explode_time_buckets
from gaugeline.operators.statistics import regression_coefficients

PAIR_SECONDS = 30

# Maps the inlet and outlet gas structs to an efficiency column.
Formula = Callable[[Column, Column], Column]


def reactant_feed(inlet_gas: Column) -> Column:
    """Return total inlet hydrogen and nitrogen, or null during a purge (zero total) or if either is not finite."""
    total = inlet_gas["h2"] + inlet_gas["n2"]
    return when(
        is_finite(inlet_gas["h2"]) & is_finite(inlet_gas["n2"]) & (total != 0), total
    )


def ammonia_output(outlet_gas: Column) -> Column:
    """Return the outlet ammonia, or null if it is not finite."""
    return when(is_finite(outlet_gas["nh3"]), outlet_gas["nh3"])


def ammonia_yield(inlet_gas: Column, outlet_gas: Column) -> Column:
    """Return outlet ammonia divided by inlet hydrogen and nitrogen (the default efficiency formula)."""
    return ammonia_output(outlet_gas) / reactant_feed(inlet_gas)


def join_nearby(
    inlet: DataFrame, outlet: DataFrame, tolerance: int, may_flood: bool = True
) -> DataFrame:
    """Range-join rows with the same label at most ``tolerance`` seconds apart, as ``inlet.*`` and ``outlet.*``.

    The join key includes a time bucket, which spreads a high-volume reactor across tasks and limits each
    row's comparisons to two buckets. Hot buckets are detected by row count and salted. Pass
    ``may_flood=False`` to skip this when the input is known not to be skewed.
    """
    width, join_key = max(2 * tolerance, 1), ["label", "bucket"]
    left = explode_time_buckets(filter_labelled(inlet), tolerance, width)
    right = filter_labelled(outlet).withColumn(
        "bucket", floor_to(clamp_to_safe_range("ts"), width)
    )
    if may_flood:
        all_keys = left.select(*join_key, lit(True).alias("is_inlet")).union(
            right.select(*join_key, lit(False))
        )
        plan = SaltPlan(
            all_keys, join_key, [count_if("is_inlet"), count_if(~col("is_inlet"))]
        )
        left, right, join_key = plan.salted(left, 0), plan.salted(right, 1), plan.key
    key_conditions = [expr(f"inlet.{name} = outlet.{name}") for name in join_key]
    within_tolerance = expr("inlet.ts - outlet.ts").between(-tolerance, tolerance)
    return left.alias("inlet").join(
        right.alias("outlet"), [*key_conditions, within_tolerance]
    )


def pair_samples(
    inlet: DataFrame,
    outlet: DataFrame,
    tolerance: int = PAIR_SECONDS,
    formula: Formula = ammonia_yield,
    condition: Column | str = "true",
) -> DataFrame:
    """Return each inlet/outlet sample pair within ``tolerance`` seconds, with its later timestamp and efficiency."""
    pairs = join_nearby(inlet, outlet, tolerance).filter(condition)
    return pairs.select(
        "inlet.label",
        "inlet_id",
        "outlet_id",
        greatest("inlet.ts", "outlet.ts").alias("ts"),
        formula(col("inlet.gas"), col("outlet.gas")).cast("double").alias("efficiency"),
    )


def compute_efficiency_by_period(
    inlet: DataFrame, outlet: DataFrame, period: int, tolerance: int = PAIR_SECONDS
) -> DataFrame:
    """Compute the count and the mean, min and max ammonia yield of :func:`pair_samples` per reactor and period.

    Individual sample pairs are never materialized. Yield is outlet ammonia divided by inlet feed, so each side
    is pre-aggregated to one row per second, and the sum, min and max over all pairs are derived from those rows.
    """
    feed, ammonia = col("fed"), col("made")
    # Among divisors of the same sign, a quotient's extremes occur at the min or max divisor.
    divisors = [
        agg_fn(when(has_sign, feed))
        for has_sign in (feed > 0, feed < 0)
        for agg_fn in (F.min, F.max)
    ]
    inlet_stats = (
        inlet.withColumn("fed", reactant_feed(col("gas")))
        .groupBy("label", "ts")
        .agg(
            *_count_aggregates(feed),
            F.sum(1 / feed).alias("total"),
            array(*divisors).alias("extremes"),
        )
    )
    outlet_stats = (
        outlet.withColumn("made", ammonia_output(col("gas")))
        .groupBy("label", "ts")
        .agg(
            *_count_aggregates(ammonia),
            F.sum(ammonia).alias("total"),
            array(F.min(ammonia), F.max(ammonia)).alias("extremes"),
        )
    )
    yields = [
        col("outlet.extremes")[i] / col("inlet.extremes")[j]
        for i in range(2)
        for j in range(len(divisors))
    ]

    def sum_over_pairs(name: str) -> Column:
        return F.sum(col(f"inlet.{name}") * col(f"outlet.{name}"))

    return (
        join_nearby(inlet_stats, outlet_stats, tolerance, may_flood=False)
        .groupBy(
            "inlet.label",
            floor_to(greatest("inlet.ts", "outlet.ts"), period).alias("period_start"),
        )
        .agg(
            sum_over_pairs("samples").alias("pair_count"),
            sum_over_pairs("rated").alias("rated_count"),
            try_divide(sum_over_pairs("total"), sum_over_pairs("rated")).alias(
                "mean_efficiency"
            ),
            F.min(least(*yields)).alias("min_efficiency"),
            F.max(greatest(*yields)).alias("max_efficiency"),
        )
    )


def find_unmatched_samples(
    inlet: DataFrame, outlet: DataFrame, tolerance: int = PAIR_SECONDS
) -> DataFrame:
    """Return unmatched samples, with the distance in seconds to the nearest sample on the other side."""
    samples = inlet.select(
        lit("inlet").alias("side"), col("inlet_id").alias("sample_id"), "label", "ts"
    ).union(outlet.select(lit("outlet"), "outlet_id", "label", "ts"))
    ts, sides = col("ts"), ("inlet", "outlet")
    sides_per_second = (
        filter_labelled(samples)
        .groupBy("label", "ts")
        .agg(*(bool_or(col("side") == side).alias(side) for side in sides))
    )
    neighbours = {
        f"{direction}_{side}": RunningExtreme(
            ("label",), when(col(side), ts), ahead=direction == "next"
        )
        for direction in ("last", "next")
        for side in sides
    }
    inlet_gap, outlet_gap = (
        least(seconds_between(f"last_{side}", ts), seconds_between(ts, f"next_{side}"))
        for side in sides
    )
    unmatched_seconds = (
        with_running_extremes(with_slices(sides_per_second), "ts", neighbours)
        .filter(col("inlet") != col("outlet"))
        .select(
            "label",
            "ts",
            when(col("inlet"), outlet_gap)
            .otherwise(inlet_gap)
            .alias("nearest_seconds"),
        )
        .filter(col("nearest_seconds").isNull() | (col("nearest_seconds") > tolerance))
    )
    unlabelled = samples.filter(col("label").isNull())
    unmatched_samples = join_many_to_one(samples, unmatched_seconds, ["label", "ts"])
    return unlabelled.unionByName(
        unmatched_samples, allowMissingColumns=True
    ).distinct()


def fit_efficiency_regression(
    inlet: DataFrame, outlet: DataFrame, readings: DataFrame, min_minutes: int = 10
) -> DataFrame:
    """Fit a least-squares regression of per-minute efficiency on pressure and temperature for each reactor."""
    predictors = ("pressure", "temperature")
    return (
        compute_efficiency_by_period(inlet, outlet, MINUTE)
        .selectExpr("label", "period_start AS minute_start", "mean_efficiency")
        .join(
            aggregate_machine_minutes(readings, predictors), ["label", "minute_start"]
        )
        .dropna()
        .groupBy("label")
        .agg(
            count("*").alias("minute_count"),
            *regression_coefficients("mean_efficiency", *predictors),
        )
        .filter(col("minute_count") >= min_minutes)
    )


def _count_aggregates(value: Column) -> list[Column]:
    return [count("*").alias("samples"), count(value).alias("rated")]
