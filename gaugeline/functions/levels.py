"""Alarm levels and event title formatting."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, elt, format_string, lit, upper, when

from gaugeline.functions.values import as_column, exceeds, format_double

NORMAL, WARNING, CRITICAL = 0, 1, 2
SEVERITIES = {NORMAL: "normal", WARNING: "warning", CRITICAL: "critical"}

# The title that consumers of the events topic expect: SEVERITY, type, value, severity, label.
TITLE_FORMAT = "%s: %s value %s exceeds %s threshold for sensor %s"


def alarm_level(
    value: Column | str, warning_threshold: Column, critical_threshold: Column
) -> Column:
    """Return the alarm level of a value. A null threshold never fires, and NaN is treated as normal."""
    return (
        when(exceeds(value, critical_threshold), CRITICAL)
        .when(exceeds(value, warning_threshold), WARNING)
        .otherwise(NORMAL)
    )


def severity(level: Column | str) -> Column:
    """Map an alarm level to its severity name."""
    return elt(as_column(level) + 1, *map(lit, SEVERITIES.values()))


def event_title() -> Column:
    """Build an event title from the ``severity``, ``sensor_type``, ``val`` and ``label`` columns."""
    label = coalesce("label", lit("null"))
    return format_string(
        TITLE_FORMAT,
        upper("severity"),
        "sensor_type",
        format_double("val"),
        "severity",
        label,
    )
