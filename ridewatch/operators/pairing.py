"""Pair each ride's START with its END and decide which rides alert.

A ride is up to two kinds of rows sharing ``ride_id``: START rows and END
rows, in any order, possibly repeated. Everything here reduces the events to
one row per ride with a single hash aggregation on ``ride_id`` (partial
aggregation on the map side, then one shuffle), which is the batch form of the
keyed state a streaming job keeps per ride.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewatch.functions.timeutil import TWO_HOURS_US, micros, to_limit_us

START_TIME = "start_time"
END_TIME = "end_time"


def _earliest(cond: Column, value: Column) -> Column:
    return F.min(F.when(cond, value))


def ride_pairs(events: DataFrame) -> DataFrame:
    """One row per ride id: earliest START time and earliest END time (nulls when absent)."""
    return events.groupBy("ride_id").agg(
        _earliest(F.col("is_start"), F.col("event_time")).alias(START_TIME),
        _earliest(~F.col("is_start"), F.col("event_time")).alias(END_TIME),
    )


def ride_summary(events: DataFrame) -> DataFrame:
    """Per ride: start and end times plus the smallest driver and taxi ids of its START rows."""
    is_start = F.col("is_start")
    return events.groupBy("ride_id").agg(
        _earliest(is_start, F.col("event_time")).alias(START_TIME),
        _earliest(~is_start, F.col("event_time")).alias(END_TIME),
        _earliest(is_start, F.col("driver_id")).alias("driver_id"),
        _earliest(is_start, F.col("taxi_id")).alias("taxi_id"),
    )


def duration_us(start: str = START_TIME, end: str = END_TIME) -> Column:
    return micros(end) - micros(start)


def over_limit(limit_us: int, start: str = START_TIME, end: str = END_TIME) -> Column:
    """Strictly longer than the limit; a negative duration never is."""
    return duration_us(start, end) > F.lit(limit_us)


def alert_condition(limit_us: int) -> Column:
    """A ride alerts when it has a START and either no END or a duration over the limit."""
    return F.col(START_TIME).isNotNull() & (F.col(END_TIME).isNull() | over_limit(limit_us))


def rides_over_limit(events: DataFrame, limit=TWO_HOURS_US) -> DataFrame:
    """Paired rides whose END - START is strictly over ``limit`` (microseconds or timedelta)."""
    limit_us = to_limit_us(limit)
    pairs = ride_pairs(events)
    return (pairs.where(F.col(START_TIME).isNotNull() & F.col(END_TIME).isNotNull() & over_limit(limit_us))
                 .select("ride_id", START_TIME, END_TIME, duration_us().alias("duration_us")))


def long_ride_alerts(events: DataFrame, limit=TWO_HOURS_US) -> DataFrame:
    """Ride ids that have a START and either no END or last over ``limit``."""
    return ride_pairs(events).where(alert_condition(to_limit_us(limit))).select("ride_id")


def long_ride_alerts_as_of(events: DataFrame, as_of: dt.datetime | None = None, limit=TWO_HOURS_US) -> DataFrame:
    """Alerts as they stood at ``as_of``: kind 'long' for ended rides over the limit,
    'overdue' for open rides whose deadline (START + limit) is at or before ``as_of``.
    Without ``as_of`` every event counts and every open ride is overdue."""
    limit_us = to_limit_us(limit)
    if as_of is not None:
        events = events.where(F.col("event_time") <= F.lit(as_of))
    pairs = ride_pairs(events).where(F.col(START_TIME).isNotNull())
    long_ = F.col(END_TIME).isNotNull() & over_limit(limit_us)
    overdue = F.col(END_TIME).isNull()
    if as_of is not None:
        overdue = overdue & (micros(START_TIME) + F.lit(limit_us) <= micros(F.lit(as_of)))
    kind = F.when(long_, F.lit("long")).when(overdue, F.lit("overdue"))
    return pairs.select("ride_id", kind.alias("kind")).where(F.col("kind").isNotNull())


def unmatched_events(events: DataFrame) -> DataFrame:
    """Rides with only START rows or only END rows, with the earliest time of the side present."""
    pairs = ride_pairs(events)
    has_start = F.col(START_TIME).isNotNull()
    has_end = F.col(END_TIME).isNotNull()
    return (pairs.where(has_start != has_end)
                 .select("ride_id", has_start.alias("has_start"), has_end.alias("has_end"),
                         F.coalesce(START_TIME, END_TIME).alias("event_time")))


def ride_deadlines(events: DataFrame, limit=TWO_HOURS_US) -> DataFrame:
    """Each START row with its alert deadline: epoch milliseconds (floored) plus the limit."""
    limit_ms = to_limit_us(limit) // 1000
    return (events.where(F.col("is_start"))
                  .select("ride_id", "event_time",
                          (F.unix_millis("event_time") + F.lit(limit_ms)).alias("deadline_ms")))


def ride_event_millis(events: DataFrame, fares: DataFrame) -> DataFrame:
    """Epoch-millisecond times of ride events and of fares (timed at their start)."""
    rides = events.select(F.lit("ride").alias("source"), "ride_id", "is_start",
                          F.unix_millis("event_time").alias("event_millis"))
    fare_rows = fares.select(F.lit("fare").alias("source"), "ride_id", F.lit(None).cast("boolean").alias("is_start"),
                             F.unix_millis("start_time").alias("event_millis"))
    return rides.unionByName(fare_rows)


def alerts_per_driver(events: DataFrame, limit=TWO_HOURS_US) -> DataFrame:
    """Alerted rides per driver, split into open and long rides, beside the driver's started rides.

    A ride belongs to the smallest driver id among its START rows. The
    per-driver step is a partial-then-final aggregation, so a driver holding a
    large share of all rides is combined on the map side before the shuffle.
    """
    limit_us = to_limit_us(limit)
    rides = ride_summary(events).where(F.col(START_TIME).isNotNull())
    is_open = F.col(END_TIME).isNull()
    is_long = F.col(END_TIME).isNotNull() & over_limit(limit_us)
    per_driver = rides.groupBy("driver_id").agg(
        F.count(F.when(is_open | is_long, 1)).alias("alerts"),
        F.count(F.when(is_open, 1)).alias("open_rides"),
        F.count(F.when(is_long, 1)).alias("long_rides"),
        F.count("*").alias("rides"),
    )
    return per_driver.where(F.col("alerts") > 0)


def dedup_ride_events(events: DataFrame) -> DataFrame:
    """One row per (ride_id, is_start): a row with the key's smallest event_time.

    ``min_by`` keeps the whole earliest row in one aggregation pass per key.
    """
    others = [c for c in events.columns if c not in ("ride_id", "is_start")]
    row = F.struct(*[F.col(c) for c in others])
    agg = events.groupBy("ride_id", "is_start").agg(F.min_by(row, F.col("event_time")).alias("_row"))
    return agg.select("ride_id", "is_start", *[F.col("_row." + c).alias(c) for c in others]) \
              .select(*events.columns)
