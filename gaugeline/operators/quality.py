"""Data quality checks for invalid or duplicate readings, frozen sensors, late arrivals and unlisted labels."""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    translate,
    trim,
    try_subtract,
    unix_micros,
    unix_seconds,
    when,
)

from gaugeline.functions.clock import DAY, MINUTE, seconds_between
from gaugeline.functions.values import is_finite
from gaugeline.model import SERIES_KEY_COLUMNS
from gaugeline.operators.extremes import (
    RunningExtreme,
    split_skewed_slices,
    with_running_extremes,
)
from gaugeline.operators.readings import filter_labelled, filter_finite
from gaugeline.operators.runs import find_runs
from gaugeline.operators.skew import join_many_to_one
from gaugeline.operators.slices import with_slices
from gaugeline.sources.tables import materialize

# Rows that match on these columns are duplicates of the same reading.
READING_DEDUP_KEY = ("sensor_type", "record_key", "label", "ts", "val")

# Maximum allowed clock skew between a machine's timestamp and the arrival time.
MAX_CLOCK_AHEAD = MINUTE
MAX_CLOCK_BEHIND = 7 * DAY


def defect_reason() -> Column:
    """Return the reason for a reading's first failed row-level check, or null if it is valid."""
    clock_skew = try_subtract("ts", unix_seconds("received_at"))
    return (
        when(col("label").isNull() | (trim("label") == ""), "no_label")
        .when(col("val").isNull(), "no_value")
        .when(~is_finite("val"), "not_finite")
        .when(col("record_key").isNull(), "no_key")
        .when(
            clock_skew.isNull()
            | ~clock_skew.between(-MAX_CLOCK_BEHIND, MAX_CLOCK_AHEAD),
            "bad_clock",
        )
    )


def clean_readings(readings: DataFrame) -> DataFrame:
    """Drop readings with a :func:`defect_reason` and deduplicate, keeping the first arrival with a ``resent`` flag."""
    # Spark uses sort-based aggregation for structs, which is fastest with the highest-cardinality column first.
    dedup_keys = dict.fromkeys(["record_key", *READING_DEDUP_KEY])
    first_arrival = F.min(struct("received_at", "reading_id"))
    return (
        readings.filter(defect_reason().isNull())
        .groupBy(*dedup_keys)
        .agg(
            first_arrival.alias("first"),
            (F.min("reading_id") != F.max("reading_id")).alias("resent"),
        )
        .select("first.reading_id", *READING_DEDUP_KEY, "first.received_at", "resent")
    )


def find_rejected_readings(readings: DataFrame, valid_readings: DataFrame) -> DataFrame:
    """Return readings dropped by :func:`clean_readings`, with the ``reason`` and, for duplicates, the ``original_id``."""
    originals = valid_readings.filter("resent").select(
        *READING_DEDUP_KEY, col("reading_id").alias("original_id")
    )
    # Materialize so the size is known and a small table can be broadcast to avoid shuffling the readings.
    originals = materialize(originals, "resent-readings")
    reason = coalesce(
        defect_reason(), when(col("reading_id") != col("original_id"), "resend")
    )
    return (
        join_many_to_one(readings, originals, READING_DEDUP_KEY, "left")
        .withColumn("reason", reason)
        .filter(col("reason").isNotNull())
        .withColumn("original_id", when(col("reason") == "resend", col("original_id")))
        .select(*readings.columns, "reason", "original_id")
        .distinct()
    )


def find_frozen_runs(readings: DataFrame, min_timestamps: int = 10) -> DataFrame:
    """Find runs in which a series reports the same value for at least ``min_timestamps`` distinct timestamps."""
    return find_runs(
        filter_finite(readings).select("reading_id", *SERIES_KEY_COLUMNS, "ts", "val"),
        SERIES_KEY_COLUMNS,
        "val",
        ties=["reading_id"],
        opening=["reading_id"],
        distinct=["ts", "reading_id"],
        wanted=col("distinct_ts") >= min_timestamps,
    ).select(
        col("reading_id").alias("first_reading_id"),
        *SERIES_KEY_COLUMNS,
        "val",
        "start_ts",
        "end_ts",
        col("distinct_reading_id").alias("reading_count"),
    )


def count_late_readings(
    readings: DataFrame, watermark_delays: Sequence[int]
) -> DataFrame:
    """Count readings that would be late at each watermark delay, for both per-series and per-sensor-type watermarks."""
    arrivals = with_slices(
        filter_labelled(readings), unix_seconds("received_at")
    ).select(
        *SERIES_KEY_COLUMNS, "ts", "slice", unix_micros("received_at").alias("arrival")
    )
    max_event_times = {
        "per_type": RunningExtreme(("sensor_type",), col("ts")),
        "per_label": RunningExtreme(SERIES_KEY_COLUMNS, col("ts")),
    }

    def build_late_counts(delay: int) -> Column:
        late_counts = (
            count_if(seconds_between("ts", name) > delay).alias(f"late_{name}")
            for name in max_event_times
        )
        return struct(lit(delay).alias("delay_seconds"), *late_counts)

    return (
        with_running_extremes(
            split_skewed_slices(arrivals, ["sensor_type"], "arrival"),
            "arrival",
            max_event_times,
        )
        .groupBy("sensor_type")
        .agg(
            count("*").alias("reading_count"),
            array(*map(build_late_counts, watermark_delays)).alias("counts"),
        )
        .select("*", inline("counts"))
        .select(
            "sensor_type",
            "delay_seconds",
            "reading_count",
            "late_per_label",
            "late_per_type",
        )
    )


def find_unlisted_labels(readings: DataFrame, mean_settings: DataFrame) -> DataFrame:
    """Find series of enabled types with unlisted labels, suggesting a listed label that matches once trimmed and lowercased."""
    enabled_settings = mean_settings.filter("enabled")
    listed_labels = enabled_settings.select(
        "sensor_type", explode("label_list").alias("label")
    )
    normalized_label = translate(
        trim("label"), string.ascii_uppercase, string.ascii_lowercase
    )
    suggested_labels = listed_labels.groupBy(
        "sensor_type", normalized_label.alias("folded")
    ).agg(F.min("label").alias("likely_label"))
    return (
        filter_labelled(readings)
        .join(enabled_settings, "sensor_type", "semi")
        .groupBy(*SERIES_KEY_COLUMNS)
        .agg(
            count("*").alias("reading_count"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        .join(listed_labels, list(SERIES_KEY_COLUMNS), "anti")
        .withColumn("folded", normalized_label)
        .join(suggested_labels, ["sensor_type", "folded"], "left")
        .drop("folded")
    )
