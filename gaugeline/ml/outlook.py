"""Short-horizon models: per-sensor forecasts and the risk of reaching a critical level.

Both use one row per machine and minute. Features come from that minute and the preceding hour,
and each training row's target window ends before the cutoff to prevent data leakage.
"""

from collections.abc import Mapping, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    expr,
    greatest,
    inline,
    least,
    lit,
    struct,
    try_divide,
    zeroifnull,
)

from gaugeline.functions.clock import HOUR, MINUTE, is_in_safe_range
from gaugeline.functions.levels import CRITICAL
from gaugeline.functions.values import PLAUSIBLE_RANGE, all_of
from gaugeline.model import MAIN_TYPES, SERIES_KEY_COLUMNS
from gaugeline.operators.events import level_of
from gaugeline.operators.readings import aggregate_machine_minutes, when_sensor_type
from gaugeline.operators.slices import slice_window, with_overlapping_slices
from gaugeline.operators.statistics import regression_coefficients
from gaugeline.sources.settings import EventSetting
from gaugeline.sources.tables import materialize


def forecast_means(
    readings: DataFrame, train_before: int, horizon: int = 10 * MINUTE
) -> DataFrame:
    """Forecast each series' per-minute mean ``horizon`` seconds ahead, starting at ``train_before``.

    Values revert to the mean, so a linear model per sensor type predicts the change from the current mean
    and its deviation from the trailing hourly mean. Falls back to the current mean if no model can be fitted.
    """
    target_cols = {
        f"{name}_later": F.max(name).over(_machine_range_window(horizon, horizon))
        for name in MAIN_TYPES
    }
    minutes = materialize(
        _add_window_features(aggregate_machine_minutes(readings), horizon, target_cols),
        "forecast-minutes",
    )

    def build_sample_struct(name: str) -> Column:
        return struct(
            lit(name).alias("sensor_type"),
            col(name).alias("current_mean"),
            col(f"{name}_later").alias("actual_mean"),
            (col(name) - col(f"{name}_usual")).alias("excursion"),
        )

    samples = minutes.select(
        "label", "minute_start", inline(array(*map(build_sample_struct, MAIN_TYPES)))
    ).dropna()
    train_df, test_df = _train_test_split(samples, train_before, horizon)
    coefficients = (
        train_df.withColumn("change", expr("actual_mean - current_mean"))
        .groupBy("sensor_type")
        .agg(*regression_coefficients("change", "current_mean", "excursion"))
    )
    change = zeroifnull(
        expr(
            "intercept + current_mean_slope * current_mean + excursion_slope * excursion"
        )
    )
    low, high = map(lit, PLAUSIBLE_RANGE)
    forecast = greatest(low, least(high, col("current_mean") + change))
    # Safe to broadcast: there is at most one row of coefficients per main sensor type.
    return test_df.join(broadcast(coefficients), "sensor_type", "left").select(
        *SERIES_KEY_COLUMNS,
        "minute_start",
        "current_mean",
        "actual_mean",
        forecast.alias("forecast"),
    )


def predict_critical_risk(
    readings: DataFrame,
    settings: Sequence[EventSetting],
    train_before: int,
    horizon: int = 3 * MINUTE,
) -> DataFrame:
    """Predict the probability that a machine reaches a critical level within ``horizon`` seconds.

    Scores each complete, non-critical minute from ``train_before`` on. The logistic regression uses each
    sensor's mean, peak and peak excess over the trailing hourly mean, plus a recently-critical flag.
    """
    minutes = aggregate_machine_minutes(
        readings,
        MAIN_TYPES,
        bool_or(level_of("val", settings) == CRITICAL).alias("critical"),
        *(F.max(when_sensor_type(name)).alias(f"{name}_peak") for name in MAIN_TYPES),
    )
    critical_flags = {
        "turned_critical": count_if("critical").over(
            _machine_range_window(MINUTE, horizon)
        )
        > 0,
        "was_critical": count_if("critical").over(
            _machine_range_window(-horizon, -MINUTE)
        )
        > 0,
    }
    features = [col("was_critical").cast("double")]
    for name in MAIN_TYPES:
        peak = col(f"{name}_peak")
        features += [col(name), peak, greatest(peak - col(f"{name}_usual"), lit(0.0))]
    samples = materialize(
        _add_window_features(minutes, horizon, critical_flags)
        .filter(~col("critical") & all_of(col(name).isNotNull() for name in MAIN_TYPES))
        .select(
            "label",
            "minute_start",
            "turned_critical",
            array(*features).alias("features"),
        ),
        "risk-cases",
    ).withColumns(
        {
            "features": array_to_vector(col("features")),
            "outcome": col("turned_critical").cast("double"),
        }
    )

    train_df, test_df = _train_test_split(samples, train_before, horizon)
    base_rate = train_df.agg(avg("outcome")).first()[0] or 0.0
    risk = lit(base_rate)
    if 0 < base_rate < 1:
        test_df = (
            LogisticRegression(labelCol="outcome", regParam=0.001, maxIter=20)
            .fit(train_df)
            .transform(test_df)
        )
        risk = vector_to_array(col("probability"))[1]
    return test_df.select(
        "label", "minute_start", "turned_critical", risk.alias("risk")
    )


def _machine_range_window(start: int, end: int) -> WindowSpec:
    """Return a per-machine range window from ``start`` to ``end`` seconds relative to the current row."""
    return slice_window(["label"]).orderBy("ts").rangeBetween(start, end)


def _add_window_features(
    minutes: DataFrame, horizon: int, extra_cols: Mapping[str, Column]
) -> DataFrame:
    """Add each sensor's trailing hourly mean, plus ``extra_cols`` that look up to ``horizon`` seconds ahead."""
    cumulative_window, lagged_window = (
        _machine_range_window(Window.unboundedPreceding, end) for end in (0, -HOUR - 1)
    )

    def aggregate_last_hour(agg_expr: Column) -> Column:
        # Subtract cumulative totals: Spark recomputes sliding frames per row but updates expanding ones incrementally.
        return agg_expr.over(cumulative_window) - zeroifnull(
            agg_expr.over(lagged_window)
        )

    rolling_means = {
        f"{name}_usual": try_divide(
            aggregate_last_hour(F.sum(name)), aggregate_last_hour(count(name))
        )
        for name in MAIN_TYPES
    }
    return (
        with_overlapping_slices(
            minutes.withColumn("ts", col("minute_start")).filter(
                is_in_safe_range("ts")
            ),
            HOUR,
            horizon,
        )
        .withColumns({**rolling_means, **extra_cols})
        .filter("own")
        .drop("ts", "slice", "own")
    )


def _train_test_split(
    samples: DataFrame, train_before: int, horizon: int
) -> tuple[DataFrame, DataFrame]:
    """Split into training rows with targets known before the cutoff and test rows starting at or after it."""
    start = col("minute_start")
    return samples.filter(start + horizon + MINUTE <= train_before), samples.filter(
        start >= train_before
    )
