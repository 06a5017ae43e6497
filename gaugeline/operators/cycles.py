"""Join readings from a machine's four main sensors into one row, by record key or by timestamp."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bitwise_not,
    bool_or,
    col,
    count_if,
    desc,
    greatest,
    last,
    least,
    lit,
    max_by,
    struct,
    try_multiply,
    when,
)

from gaugeline.functions.clock import HOUR, MINUTE, seconds_between
from gaugeline.functions.values import all_of, any_of, is_finite, sum_of
from gaugeline.model import LEAD_TYPE, MAIN_TYPES, PARTNER_TYPES, SERIES_KEY_COLUMNS
from gaugeline.operators.readings import filter_finite, when_sensor_type
from gaugeline.operators.skew import SaltPlan, join_many_to_one
from gaugeline.operators.slices import (
    slice_window,
    with_overlapping_slices,
    running_frame,
    explode_time_buckets,
)

# Maximum time difference between readings in the same cycle.
CYCLE_SECONDS = 3 * MINUTE


def filter_joinable_readings(readings: DataFrame) -> DataFrame:
    """Return readings of the main sensor types that have a non-null record key."""
    return readings.filter(
        col("sensor_type").isin(*MAIN_TYPES) & col("record_key").isNotNull()
    )


def join_cycles(
    readings: DataFrame, within: int | None = None, involving: Column | None = None
) -> DataFrame:
    """Inner join the main sensor types on the record key. Duplicate keys fan out to every combination.

    Each row has the key, the pressure reading's ``label`` and ``ts``, and one value per type. ``within``
    is the maximum time difference from the pressure reading, in seconds. ``involving`` keeps only
    rows where at least one reading satisfies that predicate.

    The three joins share one shuffle, which AQE skew handling cannot split, so keys are counted and
    salted explicitly. With ``within``, heavily reused keys are also split into time buckets.
    """
    predicate = lit(True) if involving is None else involving
    joinable_df, join_keys = filter_joinable_readings(readings).select(
        "record_key", *SERIES_KEY_COLUMNS, "ts", "val", predicate.alias("involved")
    ), ["record_key"]
    if within is not None:
        tolerance = when(col("sensor_type") == LEAD_TYPE, 0).otherwise(within)
        joinable_df, join_keys = explode_time_buckets(
            joinable_df, tolerance, width=max(HOUR, 10 * within)
        ), [*join_keys, "bucket"]
    salt_plan = SaltPlan(
        joinable_df,
        join_keys,
        [count_if(col("sensor_type") == name) for name in MAIN_TYPES],
    )

    def build_join_side(name: str, *extra_cols: str) -> DataFrame:
        sensor_cols = (
            col("val").alias(name),
            col("ts").alias(f"{name}_ts"),
            col("involved").alias(f"{name}_involved"),
        )
        salted_df = salt_plan.salted(
            joinable_df.filter(col("sensor_type") == name), MAIN_TYPES.index(name)
        )
        return salted_df.select(*salt_plan.key, *sensor_cols, *extra_cols)

    joined_df = build_join_side(LEAD_TYPE, "label", "ts")
    for name in PARTNER_TYPES:
        joined_df = joined_df.join(build_join_side(name), salt_plan.key)
        if within is not None:
            joined_df = joined_df.filter(F.abs(col(f"{name}_ts") - col("ts")) <= within)
    matches_predicate = any_of(col(f"{name}_involved") for name in MAIN_TYPES)
    return joined_df.filter(matches_predicate).select(
        "record_key", "label", "ts", *MAIN_TYPES
    )


def cast_values_to_float(cycles: DataFrame) -> DataFrame:
    """Cast the sensor values to float, the type used for published output and model input."""
    return cycles.withColumns({name: col(name).cast("float") for name in MAIN_TYPES})


def is_complete() -> Column:
    """Check whether a row has a finite value for every main sensor."""
    return all_of(map(is_finite, MAIN_TYPES))


def audit_join_keys(readings: DataFrame, max_spread: int = CYCLE_SECONDS) -> DataFrame:
    """Return keys that :func:`join_cycles` drops or fans out, or that span machines or over ``max_spread`` seconds.

    ``joined_rows`` is null if a key's output row count would overflow a long.
    """
    counts = {
        f"{name}_count": count_if(col("sensor_type") == name) for name in MAIN_TYPES
    }
    label_stats = (
        filter_joinable_readings(readings)
        .groupBy("record_key", "label")
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            F.min("ts").alias("first"),
            F.max("ts").alias("last"),
        )
    )
    totals = [F.sum(name) for name in counts]
    return (
        label_stats.groupBy("record_key")
        .agg(
            *(F.sum(name).alias(name) for name in counts),
            when(least(*totals) == 0, 0)
            .otherwise(reduce(try_multiply, totals))
            .alias("joined_rows"),
            F.count("label").alias("label_count"),
            seconds_between(F.min("first"), F.max("last")).alias("spread_seconds"),
        )
        .filter(
            f"joined_rows IS DISTINCT FROM 1 OR label_count > 1 OR spread_seconds > {max_spread}"
        )
    )


def join_latest_readings(
    readings: DataFrame, max_age: int = CYCLE_SECONDS
) -> DataFrame:
    """As-of join each pressure reading to its machine's latest other main readings, up to ``max_age`` seconds old."""
    finite_df = filter_finite(readings)
    lookback_window = running_frame(slice_window(["label"]).orderBy("ts"))
    ages = {name: col("ts") - col(f"{name}.ts") for name in PARTNER_TYPES}
    matches = (
        with_overlapping_slices(
            _pivot_by_second(finite_df, "label", preference=col("reading_id")),
            look_back=max_age,
        )
        .withColumns(
            {
                name: last(name, ignorenulls=True).over(lookback_window)
                for name in PARTNER_TYPES
            }
        )
        .filter("own AND has_lead")
        .select(
            "label",
            "ts",
            *(
                when(age <= max_age, col(f"{name}.val")).alias(name)
                for name, age in ages.items()
            ),
            greatest(*(when(age <= max_age, age) for age in ages.values())).alias(
                "oldest_age_seconds"
            ),
        )
    )
    snapshots = join_many_to_one(
        _select_lead_readings(finite_df), matches, ["ts", "label"]
    ).distinct()
    return cast_values_to_float(
        snapshots.select("reading_id", "label", "ts", *MAIN_TYPES, "oldest_age_seconds")
    )


def join_nearest_readings(
    readings: DataFrame, within: int = CYCLE_SECONDS
) -> DataFrame:
    """Join each pressure reading to the nearest-in-time reading of each other main type with the same key.

    Matches are at most ``within`` seconds away, with ties broken by the smallest id. Matching uses
    sorted windows instead of a pairwise join, so hot keys do not increase the cost per row.
    """
    pivoted_df = _pivot_by_second(
        filter_joinable_readings(readings),
        "record_key",
        preference=bitwise_not("reading_id"),
    )
    window = slice_window(["record_key"])
    neighbour_cols = {
        f"{name}_{side}": last(name, ignorenulls=True).over(
            running_frame(window.orderBy(direction("ts")))
        )
        for side, direction in (("before", asc), ("after", desc))
        for name in PARTNER_TYPES
    }

    def rank_match(col_name: str) -> Column:
        negated_distance = -F.abs(col(f"{col_name}.ts") - col("ts"))
        sort_key = struct(
            negated_distance.alias("nearness"),
            f"{col_name}.preference",
            f"{col_name}.val",
        )
        return when(negated_distance >= -within, sort_key)

    matches = (
        with_overlapping_slices(pivoted_df, within, within)
        .withColumns(neighbour_cols)
        .filter("own AND has_lead")
        .select(
            "record_key",
            "ts",
            *(
                greatest(
                    rank_match(f"{name}_before"), rank_match(f"{name}_after")
                ).alias(name)
                for name in PARTNER_TYPES
            ),
        )
    )
    lead_readings = _select_lead_readings(readings, "record_key")
    joined_df = join_many_to_one(
        lead_readings, matches, ["record_key", "ts"], "left"
    ).select(
        *lead_readings.columns,
        *(col(f"{name}.val").alias(name) for name in PARTNER_TYPES),
        sum_of(col(name).isNotNull().cast("int") for name in PARTNER_TYPES).alias(
            "partner_count"
        ),
    )
    return cast_values_to_float(joined_df).distinct()


def _select_lead_readings(readings: DataFrame, *extra_cols: str) -> DataFrame:
    lead_readings = readings.filter(col("sensor_type") == LEAD_TYPE)
    return lead_readings.select(
        "reading_id", *extra_cols, "label", "ts", col("val").alias(LEAD_TYPE)
    )


def _pivot_by_second(readings: DataFrame, key: str, preference: Column) -> DataFrame:
    """Pivot to one row per key and second, with ``has_lead`` and each other type's highest-``preference`` reading."""
    agg_exprs = []
    for name in PARTNER_TYPES:
        rank = when_sensor_type(name, preference)
        top_reading = struct(
            "ts", F.max(rank).alias("preference"), max_by("val", rank).alias("val")
        )
        agg_exprs.append(when(F.max(rank).isNotNull(), top_reading).alias(name))
    return (
        readings.filter(col("sensor_type").isin(*MAIN_TYPES))
        .groupBy(key, "ts")
        .agg(bool_or(col("sensor_type") == LEAD_TYPE).alias("has_lead"), *agg_exprs)
    )
