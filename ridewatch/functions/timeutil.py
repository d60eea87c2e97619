"""Time expressions computed from epoch microseconds.

UTC days and hours are derived arithmetically from the instant, so results do
not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

TWO_HOURS_US = 2 * MICROS_PER_HOUR


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros(ts) -> Column:
    """Microseconds since the epoch of a timestamp column."""
    return F.unix_micros(col_of(ts))


def floor_to(ts, unit_us: int) -> Column:
    """Truncate an instant to a multiple of ``unit_us`` since the epoch (UTC)."""
    us = micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(unit_us)))


def utc_hour(ts) -> Column:
    return floor_to(ts, MICROS_PER_HOUR)


def utc_minute(ts) -> Column:
    return floor_to(ts, MICROS_PER_MINUTE)


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour_of_day(ts) -> Column:
    return (F.pmod(micros(ts), F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def to_limit_us(limit) -> int:
    """A limit given as a timedelta, or as microseconds."""
    if hasattr(limit, "total_seconds"):
        return int(round(limit.total_seconds() * MICROS_PER_SECOND))
    return int(limit)
