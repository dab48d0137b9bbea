"""Time arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / (86400 * MICROS_PER_SECOND)).cast("int"))


def floor_to(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned interval of ``seconds`` holding ``ts``."""
    step = seconds * MICROS_PER_SECOND
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / step) * step)


def seconds_between(earlier: Column, later: Column) -> Column:
    """Seconds from ``earlier`` to ``later`` as a double, fractions kept."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / float(MICROS_PER_SECOND)


def parse_utc(text: Column, pattern: str) -> Column:
    """Parse zoneless text as a UTC instant; text that does not fit gives NULL.

    The zone is appended to the text, so the result is the same whatever the
    session time zone is.
    """
    return F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(pattern + " Z"))
