"""Time arithmetic on epoch seconds, independent of the session time zone.

A corrupt timestamp can be any long value, and one such reading must not fail a query over all machines. Derived
times and durations therefore saturate at the bounds of a long instead of overflowing.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    date_format,
    date_from_unix_date,
    greatest,
    least,
    lit,
    pmod,
    timestamp_seconds,
    try_add,
    try_subtract,
    unix_seconds,
    when,
)

from gaugeline.functions.values import as_column

MINUTE = 60
HOUR = 3600
DAY = 86400

EARLIEST, LATEST = -(2**63), 2**63 - 1

# Spark's watermark starts at the epoch, so readings from a clock that was reset to 1970 would be
# dropped as late. Event times are therefore shifted forward by this many seconds (about 2000 years).
EVENT_TIME_SHIFT = 730_000 * DAY
# Maximum distances from the epoch. They keep a corrupt time from overflowing a timestamp (limit of about
# 270,000 years), and the difference of two times from overflowing a long, respectively.
_EVENT_TIME_RANGE = 100_000_000 * DAY
_SAFE_TIME_RANGE = 4 * 10**18


def date_to_epoch_seconds(year: int, month: int, day: int) -> int:
    """Return the epoch seconds at the start of a UTC date."""
    return int(datetime(year, month, day, tzinfo=UTC).timestamp())


def floor_to(seconds: Column | str, grain: Column | int) -> Column:
    """Round toward negative infinity to a multiple of ``grain``, saturating at ``EARLIEST``."""
    remainder = pmod(seconds, lit(grain))
    return greatest(seconds, remainder + EARLIEST) - remainder


def clamp_to_safe_range(seconds: Column | str) -> Column:
    """Clamp a time to satisfy :func:`is_in_safe_range`. Used only to assign slices or buckets, never as output."""
    return least(greatest(seconds, lit(-_SAFE_TIME_RANGE)), lit(_SAFE_TIME_RANGE))


def add_seconds(seconds: Column | str, delta: int) -> Column:
    """Add ``delta`` seconds, which may be negative, saturating on overflow."""
    limit = when(as_column(seconds).isNotNull(), LATEST if delta > 0 else EARLIEST)
    return coalesce(try_add(seconds, lit(delta)), limit)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, clamped to ``[-LATEST, LATEST]``."""
    start, end = as_column(start), as_column(end)
    delta = try_subtract(end, start)
    return when(end >= start, least(delta, lit(LATEST))).when(
        end < start, greatest(delta, lit(-LATEST))
    )


def truncated_quotient(dividend: Column | str, divisor: int) -> Column:
    """Perform integer division, rounding toward zero."""
    return call_function("div", as_column(dividend), lit(divisor))


def epoch_day(seconds: Column | str) -> Column:
    """Return the days since 1970-01-01, truncated toward zero."""
    return truncated_quotient(seconds, DAY)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp as days since 1970-01-01."""
    return epoch_day(floor_to(unix_seconds(timestamp), DAY))


def utc_month(timestamp: Column | str) -> Column:
    """Return the UTC month of a timestamp as ``YYYY-MM``."""
    return date_format(date_from_unix_date(utc_day(timestamp).cast("int")), "yyyy-MM")


def is_before(timestamp: Column | str, seconds: int) -> Column:
    """Check whether a timestamp is before an epoch second, in a form that allows Parquet predicate pushdown."""
    return as_column(timestamp) < timestamp_seconds(lit(seconds))


def is_in_safe_range(seconds: Column | str) -> Column:
    """Check whether a time's window bounds, and its difference from any other safe time, fit in a long."""
    return as_column(seconds).between(-_SAFE_TIME_RANGE, _SAFE_TIME_RANGE)


def is_in_event_time_range(seconds: Column | str) -> Column:
    """Check whether :func:`to_event_time` can represent a time."""
    return as_column(seconds).between(-_EVENT_TIME_RANGE, _EVENT_TIME_RANGE)


def to_event_time(seconds: Column | str) -> Column:
    """Convert epoch seconds to a shifted timestamp for watermarks and windows. Inverse of :func:`from_event_time`."""
    return timestamp_seconds(as_column(seconds) + EVENT_TIME_SHIFT)


def from_event_time(event_time: Column | str) -> Column:
    """Convert a timestamp from :func:`to_event_time` back to epoch seconds."""
    return unix_seconds(event_time) - EVENT_TIME_SHIFT
