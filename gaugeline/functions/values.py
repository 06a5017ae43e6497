"""Predicates and formatting for measured values."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    format_string,
    instr,
    isnan,
    lit,
    make_valid_utf8,
    regexp_replace,
    when,
)

# Valid main sensor readings lie strictly inside this range; faulty sensors send sentinels such as -999.
PLAUSIBLE_RANGE = (0.0, 1000.0)


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return col(column) if isinstance(column, str) else column


def named(name: str) -> Column:
    """Reference a column by its exact name, quoted so that dots are not parsed as field access."""
    return col(f"`{name.replace('`', '``')}`")


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine any number of conditions with AND."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine any number of conditions with OR."""
    return reduce(operator.or_, conditions, lit(False))


def sum_of(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of any number of terms."""
    return reduce(operator.add, terms, lit(0))


def is_finite(value: Column | str) -> Column:
    """Return true unless the value is null, NaN or infinite. Spark sorts NaN above infinity."""
    return F.abs(value) < float("inf")


def is_plausible(value: Column | str) -> Column:
    """Check whether the value is within the plausible range for a main sensor."""
    low, high = PLAUSIBLE_RANGE
    value = as_column(value)
    return (value > low) & (value < high)


def exceeds(value: Column | str, threshold: Column) -> Column:
    """Check whether ``value > threshold``, returning false for a NaN value."""
    value = as_column(value)
    return (value > threshold) & ~isnan(value)


def utf8_text(data: Column | str) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(as_column(data).cast("string"))


def format_double(value: Column | str) -> Column:
    """Format a double as its shortest round-trip representation: ``40.0``, ``1.6777215E7``, ``Infinity``.

    Before Java 19 the JVM prints some very large or small doubles with extra digits, such as 2.0E23
    as 1.9999999999999998E23, so long scientific notation is retried with 15 and 16 significant digits.
    """
    value = as_column(value)
    default_text = value.cast("string")
    text = when(instr(default_text, "E") < 18, default_text)
    for decimals in (14, 15):
        rounded = format_string(f"%.{decimals}e", value)
        normalized = regexp_replace(rounded, r"(\.\d+?)0*e\+?(-?)0*(?=\d)", "$1E$2")
        text = text.when(rounded.cast("double") == value, normalized)
    return text.otherwise(default_text)
