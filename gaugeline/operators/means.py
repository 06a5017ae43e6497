"""Means over sliding windows.

A window's mean is the average of its non-null values cast to float, while its count includes nulls.
Windows start at multiples of their step and are identified by their exclusive end timestamp.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    explode,
    lit,
    sequence,
    try_divide,
    when,
)

from gaugeline.functions.clock import LATEST, MINUTE, floor_to
from gaugeline.functions.lookup import lookup
from gaugeline.functions.values import any_of
from gaugeline.model import (
    GAS_COMPONENTS,
    SERIES_KEY_COLUMNS,
    ConfigError,
    field_column,
)
from gaugeline.operators.readings import filter_labelled
from gaugeline.sources.settings import MeanSetting, enabled

WINDOW_KEY = (*SERIES_KEY_COLUMNS, "window_end")


@dataclass(frozen=True)
class SlidingWindow:
    """A window that slides every ``step`` seconds. Its ``length`` is either fixed or set per sensor type."""

    length: int | Mapping[str, int] = 2 * MINUTE
    step: int = MINUTE

    def __post_init__(self):
        if self.step <= 0:
            raise ConfigError("a window's step must be positive")

    def end_range(self) -> tuple[Column, Column]:
        """Return the ends of the first and last windows containing ``ts``, or nulls if they could overflow a long."""
        length = (
            lit(self.length)
            if isinstance(self.length, int)
            else lookup("sensor_type", self.length, "long")
        )
        max_safe_ts = LATEST - self.step - F.abs(length)
        ts = when(col("ts").between(-max_safe_ts, max_safe_ts), col("ts"))
        return (
            floor_to(ts - length, self.step) + self.step + length,
            floor_to(ts, self.step) + length,
        )

    def ends(self, first_end: Column, last_end: Column) -> Column:
        return when(
            first_end <= last_end, sequence(first_end, last_end, lit(self.step))
        )


TWO_MINUTE_WINDOW = SlidingWindow()


def explode_windows(df: DataFrame, window: SlidingWindow) -> DataFrame:
    """Explode each row into one row per window containing its ``ts``, adding ``window_end``."""
    return df.withColumn("window_end", explode(window.ends(*window.end_range())))


def compute_window_sums(
    readings: DataFrame,
    window: SlidingWindow,
    by: Sequence[str] = (),
    fields: Sequence[str] = (),
) -> DataFrame:
    """Compute each window's sums, counts and ``newest_ts`` as partial aggregates that can be merged with later data.

    Windows overlap, so readings that fall in the same set of windows are pre-aggregated before the explode.
    """
    first_end, last_end = window.end_range()
    return (
        readings.groupBy(
            *by,
            *SERIES_KEY_COLUMNS,
            first_end.alias("first_end"),
            last_end.alias("last_end"),
        )
        .agg(*_sum_aggregates(fields), F.max("ts").alias("newest_ts"))
        .withColumn(
            "window_end", explode(window.ends(col("first_end"), col("last_end")))
        )
        .groupBy(*by, *WINDOW_KEY)
        .agg(*merge_sums_aggregates(fields), F.max("newest_ts").alias("newest_ts"))
    )


def window_sums_schema(fields: Sequence[str] = ()) -> str:
    """Return the output schema of :func:`compute_window_sums` as a DDL string."""
    sums_ddl = ", ".join(
        f"{sum_column} double, {count_column} bigint"
        for sum_column, count_column in _sum_columns(fields)
    )
    return f"sensor_type string, label string, window_end bigint, {sums_ddl}, reading_count bigint, newest_ts bigint"


def merge_sums_aggregates(fields: Sequence[str] = ()) -> list[Column]:
    """Return the aggregate expressions that merge partial sums from :func:`compute_window_sums`."""
    return [
        F.sum(name).alias(name)
        for name in (*chain(*_sum_columns(fields)), "reading_count")
    ]


def mean_and_count_columns(fields: Sequence[str] = ()) -> list[Column]:
    """Return the published ``mean``, per-field mean and ``reading_count`` columns for :func:`compute_window_sums` rows."""
    field_sum_columns = zip((None, *fields), _sum_columns(fields))
    means = [
        try_divide(*sum_and_count).cast("float").alias(field_column("mean", field))
        for field, sum_and_count in field_sum_columns
    ]
    return [*means, col("reading_count").cast("int")]


def compute_sliding_means(
    readings: DataFrame, window: SlidingWindow = TWO_MINUTE_WINDOW
) -> DataFrame:
    """Compute the mean of each series for every non-empty window."""
    return compute_window_sums(filter_labelled(readings), window).select(
        *WINDOW_KEY, *mean_and_count_columns()
    )


def is_configured(settings: Sequence[MeanSetting]) -> Column:
    """Return whether a reading's sensor type is enabled and configured for its label."""
    label = col("label")
    return any_of(
        (col("sensor_type") == sensor_type)
        & (label.isNotNull() if setting.all_labels else label.isin(setting.labels))
        for sensor_type, setting in enabled(settings).items()
        if setting.labels or setting.all_labels
    )


def configured_window(
    settings: Sequence[MeanSetting], step: int = MINUTE
) -> SlidingWindow:
    """Build a sliding window with the length configured for each sensor type."""
    return SlidingWindow(
        {setting.sensor_type: setting.window_seconds for setting in settings}, step
    )


def label_topic(settings: Sequence[MeanSetting]) -> Column:
    """Return the per-label output topic: the label followed by its sensor type's postfix."""
    postfixes = {setting.sensor_type: setting.topic_postfix for setting in settings}
    return concat("label", lookup("sensor_type", postfixes, "string"))


def compute_configured_means(
    readings: DataFrame, settings: Sequence[MeanSetting]
) -> DataFrame:
    """Compute means for the configured series using each type's window length, with an output topic per label."""
    sums = compute_window_sums(
        readings.filter(is_configured(settings)), configured_window(settings)
    )
    return sums.select(
        *WINDOW_KEY, label_topic(settings).alias("out_topic"), *mean_and_count_columns()
    )


def compute_gas_means(
    inlet: DataFrame, outlet: DataFrame, window: SlidingWindow = TWO_MINUTE_WINDOW
) -> DataFrame:
    """Compute sliding means of every gas component at each reactor's inlet and outlet."""
    inlet_samples = inlet.select(lit("inlet").alias("side"), "label", "ts", "gas.*")
    outlet_samples = outlet.select(lit("outlet").alias("side"), "label", "ts", "gas.*")
    return (
        explode_windows(
            filter_labelled(inlet_samples.unionByName(outlet_samples)), window
        )
        .groupBy("side", "label", "window_end")
        .agg(
            *(
                avg(component).cast("float").alias(component)
                for component in GAS_COMPONENTS
            ),
            count("*").cast("int").alias("sample_count"),
        )
    )


def _sum_columns(fields: Sequence[str]) -> list[tuple[str, str]]:
    return [
        (field_column("total", field), field_column("value_count", field))
        for field in (None, *fields)
    ]


def _sum_aggregates(fields: Sequence[str]) -> list[Column]:
    aggregates = [count("*").alias("reading_count")]
    for field, (sum_column, count_column) in zip((None, *fields), _sum_columns(fields)):
        aggregates += [
            F.sum(field_column("val", field)).alias(sum_column),
            count(field_column("val", field)).alias(count_column),
        ]
    return aggregates
