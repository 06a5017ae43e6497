"""Classify readings against their thresholds, raise events and build event reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    inline,
    lag,
    lit,
    row_number,
    when,
)

from gaugeline.functions.clock import DAY, epoch_day, truncated_quotient
from gaugeline.functions.levels import (
    CRITICAL,
    NORMAL,
    SEVERITIES,
    WARNING,
    alarm_level,
    event_title,
    severity,
)
from gaugeline.functions.lookup import lookup
from gaugeline.functions.values import exceeds
from gaugeline.model import MAIN_TYPES, SERIES_KEY_COLUMNS
from gaugeline.operators.cooldown import (
    apply_cooldown,
    select_event_candidates,
    select_raised_events,
)
from gaugeline.operators.means import TWO_MINUTE_WINDOW, SlidingWindow, explode_windows
from gaugeline.operators.readings import filter_labelled, when_sensor_type
from gaugeline.operators.skew import join_many_to_one
from gaugeline.operators.slices import slice_window, with_ordered_slices
from gaugeline.sizing import choose_task_count
from gaugeline.sources.settings import EventSetting, enabled
from gaugeline.sources.tables import materialize

ARCHIVE_ORDER = ("reading_id",)


def setting_column(
    settings: Sequence[EventSetting], name: str, data_type: str = "double"
) -> Column:
    """Look up a setting for the row's sensor type, returning null if the type is not enabled."""
    values = {
        sensor_type: getattr(setting, name)
        for sensor_type, setting in enabled(settings).items()
    }
    return lookup("sensor_type", values, data_type)


def is_monitored(settings: Sequence[EventSetting]) -> Column:
    """Return a predicate for enabled sensor types that can be pushed down to the Parquet reader."""
    return col("sensor_type").isin(list(enabled(settings)))


def level_of(
    value_column: str, settings: Sequence[EventSetting], threshold_type: str = "double"
) -> Column:
    """Return a value's alarm level, using its sensor type's thresholds cast to ``threshold_type``."""
    warning, critical = (
        setting_column(settings, f"{name}_threshold").cast(threshold_type)
        for name in ("warning", "critical")
    )
    return alarm_level(value_column, warning, critical)


def classify_readings(
    readings: DataFrame,
    settings: Sequence[EventSetting],
    tiebreakers: Sequence[str] = ARCHIVE_ORDER,
) -> DataFrame:
    """Return non-null readings of enabled sensor types with their alarm ``level`` and ``cooldown`` in seconds."""
    return readings.filter(is_monitored(settings) & col("val").isNotNull()).select(
        *SERIES_KEY_COLUMNS,
        "ts",
        *tiebreakers,
        "val",
        level_of("val", settings).alias("level"),
        setting_column(settings, "cooldown_seconds", "long").alias("cooldown"),
    )


def filter_null_readings(
    readings: DataFrame, settings: Sequence[EventSetting]
) -> DataFrame:
    """Return readings of enabled sensor types that cannot be classified because their value is null."""
    return readings.filter(is_monitored(settings) & col("val").isNull())


def with_event_details(
    events: DataFrame, settings: Sequence[EventSetting]
) -> DataFrame:
    """Add the reporting columns to each event.

    ``legacy_day`` reproduces the day written by legacy deployments, which treated seconds as milliseconds.
    """
    is_alert = col("level") == CRITICAL
    critical = setting_column(settings, "critical_threshold")
    warning = setting_column(settings, "warning_threshold")
    return events.withColumns(
        {
            "severity": severity("level"),
            "threshold": when(is_alert, critical).otherwise(warning),
            "cooldown_ms": setting_column(settings, "cooldown_ms", "long"),
            "is_alert": is_alert,
            "epoch_day": epoch_day("ts"),
            "legacy_day": truncated_quotient("ts", 1000 * DAY),
        }
    ).withColumn("title", event_title())


def detect_events(readings: DataFrame, settings: Sequence[EventSetting]) -> DataFrame:
    """Detect warning and critical events in archived readings. Types without a cooldown need only a filter."""
    cooldown_settings = [
        setting for setting in settings if (setting.cooldown_ms or 0) > 0
    ]
    events = classify_readings(
        readings, [setting for setting in settings if setting not in cooldown_settings]
    ).filter(col("level") != NORMAL)
    if enabled(cooldown_settings):
        events = apply_cooldown(
            classify_readings(readings, cooldown_settings), ARCHIVE_ORDER
        ).unionByName(events)
    return with_event_details(events, settings)


def find_exceedances(
    readings: DataFrame, settings: Sequence[EventSetting]
) -> DataFrame:
    """Return readings above their sensor type's base threshold. This is stateless, so it also supports streaming."""
    return (
        readings.filter(is_monitored(settings))
        .select(
            "reading_id",
            *SERIES_KEY_COLUMNS,
            "ts",
            "val",
            setting_column(settings, "threshold").alias("threshold"),
        )
        .filter(exceeds("val", col("threshold")))
        .withColumn("excess", col("val") - col("threshold"))
    )


def count_daily_levels(
    readings: DataFrame, settings: Sequence[EventSetting]
) -> DataFrame:
    """Count readings at each alarm level per series and day, counting null values separately."""
    level = col("level")
    return (
        filter_labelled(readings)
        .filter(is_monitored(settings))
        .withColumn("level", when(col("val").isNotNull(), level_of("val", settings)))
        .groupBy(*SERIES_KEY_COLUMNS, epoch_day("ts").alias("epoch_day"))
        .agg(
            *(
                count_if(level == level_code).alias(f"{name}_count")
                for level_code, name in SEVERITIES.items()
            ),
            count_if(level.isNull()).alias("null_count"),
        )
    )


def sweep_cooldowns(
    readings: DataFrame, settings: Sequence[EventSetting], cooldowns: Sequence[int]
) -> DataFrame:
    """Count the events each cooldown (in seconds) would raise and suppress, sorting the readings only once."""
    classified = classify_readings(readings, settings)
    n_tasks = choose_task_count(classified)
    positive_cooldowns = lit([seconds for seconds in cooldowns if seconds > 0]).cast(
        "array<long>"
    )
    candidates = select_event_candidates(
        _slice_in_archive_order(classified, n_tasks).withColumn("cooldown", lit(1)),
        SERIES_KEY_COLUMNS,
        ARCHIVE_ORDER,
    )
    scenarios = candidates.drop("val", *ARCHIVE_ORDER).withColumn(
        "cooldown", explode(positive_cooldowns)
    )
    join_keys = ["cooldown", "sensor_type", "level"]
    raised_counts = (
        select_raised_events(scenarios, (*SERIES_KEY_COLUMNS, "cooldown"), n_tasks)
        .groupBy(join_keys)
        .agg(count("*").alias("raised"))
    )
    event_count = coalesce("raised", "alarm_count")
    return (
        classified.filter(col("level") != NORMAL)
        .groupBy("sensor_type", "level")
        .agg(count("*").alias("alarm_count"))
        .withColumn("cooldown", explode(lit(list(cooldowns))))
        .join(raised_counts, join_keys, "left")
        .select(
            col("cooldown").cast("int").alias("cooldown_seconds"),
            "sensor_type",
            severity("level").alias("severity"),
            event_count.alias("event_count"),
            (col("alarm_count") - event_count).alias("suppressed_count"),
        )
    )


def sweep_thresholds(
    readings: DataFrame, settings: Sequence[EventSetting], scale_percents: Sequence[int]
) -> DataFrame:
    """Count events and alarmed machines per sensor type with its thresholds scaled to each percentage."""
    classified = classify_readings(readings, settings)
    n_tasks = choose_task_count(classified)
    keys = ("scale_percent", *SERIES_KEY_COLUMNS)
    scenarios = _explode_threshold_scales(
        _slice_in_archive_order(classified, n_tasks), settings, scale_percents
    )
    events = select_raised_events(
        select_event_candidates(scenarios, keys, ARCHIVE_ORDER), keys, n_tasks
    )
    all_combinations = (
        readings.sparkSession.range(1, numPartitions=1)
        .select(explode(lit(list(scale_percents))).alias("scale_percent"))
        .withColumn(
            "sensor_type", explode(lit(list(enabled(settings))).cast("array<string>"))
        )
    )
    return (
        events.unionByName(all_combinations, allowMissingColumns=True)
        .groupBy("scale_percent", "sensor_type")
        .agg(
            count_if(col("level") == WARNING).alias("warning_events"),
            count_if(col("level") == CRITICAL).alias("critical_events"),
            count_distinct("label").alias("alarmed_labels"),
        )
    )


def _slice_in_archive_order(df: DataFrame, n_tasks: int | None) -> DataFrame:
    return with_ordered_slices(df, SERIES_KEY_COLUMNS, ARCHIVE_ORDER, n_tasks)


def _explode_threshold_scales(
    df: DataFrame, settings: Sequence[EventSetting], scale_percents: Sequence[int]
) -> DataFrame:
    """Explode the sliced ``df`` by ``scale_percent`` and recompute ``level`` against the scaled thresholds.

    Rows are exploded only after the shuffle. Of consecutive rows that are normal at every scale, only
    the first is kept, since it already clears any alarm.
    """
    scales_by_type, min_thresholds = {}, {}
    for sensor_type, setting in enabled(settings).items():
        scaled_settings = {
            percent: setting.scaled(percent) for percent in scale_percents
        }
        scales_by_type[sensor_type] = [
            {"scale_percent": percent, **vars(setting)}
            for percent, setting in scaled_settings.items()
        ]
        min_thresholds[sensor_type] = min(
            (
                threshold
                for setting in scaled_settings.values()
                for threshold in setting.levels.values()
            ),
            default=None,
        )
    scale_schema = (
        "struct<scale_percent int, warning_threshold double, critical_threshold double>"
    )
    window_spec = slice_window(SERIES_KEY_COLUMNS).orderBy("ts", *ARCHIVE_ORDER)
    return (
        df.withColumn(
            "calm",
            ~exceeds("val", lookup("sensor_type", min_thresholds, "double")).eqNullSafe(
                True
            ),
        )
        .withColumn(
            "still_calm", col("calm") & lag("calm", default=False).over(window_spec)
        )
        .filter(~col("still_calm"))
        .select(
            "*", inline(lookup("sensor_type", scales_by_type, f"array<{scale_schema}>"))
        )
        .withColumn(
            "level",
            alarm_level("val", col("warning_threshold"), col("critical_threshold")),
        )
        .select(
            "scale_percent",
            *SERIES_KEY_COLUMNS,
            "slice",
            "ts",
            *ARCHIVE_ORDER,
            "cooldown",
            "level",
        )
    )


def rank_noisiest_labels(
    events: DataFrame, top_n: int = 10, burst_seconds: int = 600
) -> DataFrame:
    """Return each day's ``top_n`` machines by event count, with their peak count in any ``burst_seconds`` window."""
    machine_day_keys = ("epoch_day", "label")
    time_window = Window.partitionBy(*machine_day_keys).orderBy("second")
    running_count = F.sum("events").over(
        time_window.rangeBetween(Window.unboundedPreceding, 0)
    )
    count_before_burst = F.sum("events").over(
        time_window.rangeBetween(Window.unboundedPreceding, -burst_seconds)
    )
    rank_window = Window.partitionBy("epoch_day").orderBy(
        desc("event_count"), desc("critical_count"), "label"
    )
    return (
        filter_labelled(events)
        .groupBy(*machine_day_keys, (col("ts") % DAY).alias("second"))
        .agg(count("*").alias("events"), count_if("is_alert").alias("alerts"))
        .withColumn("burst", running_count - coalesce(count_before_burst, lit(0)))
        .groupBy(*machine_day_keys)
        .agg(
            F.sum("events").alias("event_count"),
            F.sum("alerts").alias("critical_count"),
            F.max("burst").alias("worst_burst"),
        )
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(
            "epoch_day",
            "place",
            "label",
            "event_count",
            "critical_count",
            "worst_burst",
        )
    )


def with_context_means(
    events: DataFrame, readings: DataFrame, window: SlidingWindow = TWO_MINUTE_WINDOW
) -> DataFrame:
    """Enrich each event with the means of its machine's main sensors from the last window completed by event time."""
    mean_columns = [f"{sensor_type}_mean" for sensor_type in MAIN_TYPES]
    means = (
        explode_windows(
            filter_labelled(readings).filter(col("sensor_type").isin(*MAIN_TYPES)),
            window,
        )
        .groupBy("label", "window_end")
        .agg(
            *(
                avg(when_sensor_type(sensor_type)).cast("float").alias(name)
                for sensor_type, name in zip(MAIN_TYPES, mean_columns)
            )
        )
    )
    event_columns = ("reading_id", *SERIES_KEY_COLUMNS, "ts", "severity")
    window_end = window.end_range()[0] - window.step
    windowed_events = materialize(
        events.select(*event_columns, window_end.alias("window_end")).distinct(),
        "placed-events",
    )
    return join_many_to_one(
        windowed_events, means, ["label", "window_end"], "left"
    ).select(*windowed_events.columns, *mean_columns)
