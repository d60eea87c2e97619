"""Text forms of values as the established line exports print them.

Instants print as ISO-8601 UTC ending in ``Z``, with no fraction when it is
zero and otherwise the fewest of 3 or 6 digits that are exact
(``2024-03-04T08:15:20.123Z``). Floats print as Java does: shortest
round-trip digits, at least one after the point, E-notation below 1e-3 or
from 1e7, ``NaN``. Nulls print as ``null``. The instant is built from epoch
arithmetic, so the session time zone does not matter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridewatch.functions.timeutil import MICROS_PER_DAY, col_of


def _pad(c: Column, n: int) -> Column:
    return F.lpad(c.cast("string"), n, "0")


def iso_instant(ts) -> Column:
    us = F.unix_micros(col_of(ts))
    days = F.floor(us / F.lit(MICROS_PER_DAY)).cast("long")
    tod = us - days * F.lit(MICROS_PER_DAY)
    date = F.date_format(F.date_from_unix_date(days.cast("int")), "yyyy-MM-dd")
    secs = F.floor(tod / F.lit(1_000_000)).cast("long")
    frac = tod - secs * F.lit(1_000_000)
    hms = F.concat_ws(":", _pad(F.floor(secs / 3600).cast("long"), 2), _pad(F.floor((secs % 3600) / 60).cast("long"), 2),
                      _pad(secs % 60, 2))
    fraction = (F.when(frac == 0, F.lit(""))
                 .when(frac % 1000 == 0, F.concat(F.lit("."), _pad((frac / 1000).cast("long"), 3)))
                 .otherwise(F.concat(F.lit("."), _pad(frac, 6))))
    return F.when(us.isNotNull(), F.concat(date, F.lit("T"), hms, fraction, F.lit("Z")))


def java_text(c) -> Column:
    """Value as text, nulls as ``null``; floats in Java's format via Spark's cast."""
    return F.coalesce(col_of(c).cast("string"), F.lit("null"))


def float_text(c) -> Column:
    """A FLOAT as the shortest decimal that reads back as the same float, in Java's layout.

    Spark's cast already gives that below 1e7. From 1e7 on it can print more
    digits than needed, so there the value is formatted with 1, 2, ... 9
    significant digits and the first form that reads back as the same float
    is kept (the closest decimal of the shortest length), then written as
    ``d.dddE<exp>``. Nulls print as ``null``.
    """
    c = col_of(c)
    x = c.cast("double")
    shortest = F.coalesce(*[
        F.when(F.format_string(f"%.{p - 1}E", x).try_cast("float") == c, F.format_string(f"%.{p - 1}E", x))
        for p in range(1, 10)])
    java = F.regexp_replace(F.regexp_replace(shortest, r"E\+?0*(\d)", "E$1"), r"E-0*(\d)", "E-$1")
    java = F.regexp_replace(java, r"^(-?\d)E", "$1.0E")
    big = (F.abs(x) >= F.lit(1e7)) & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    return F.coalesce(F.when(big, java).otherwise(c.cast("string")), F.lit("null"))


def joined_line(cols: list[Column]) -> Column:
    return F.concat_ws(",", *cols)
