"""Per-driver and per-taxi views: event counts, running counts, event order,
idle time between rides and work sessions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewatch.functions.timeutil import MICROS_PER_SECOND, micros, to_limit_us
from ridewatch.operators.ordering import sequence_within, session_numbers
from ridewatch.operators.pairing import END_TIME, START_TIME, ride_summary



def event_order():
    """Event order: time, then START before END, then ride id."""
    return [F.col("event_time").asc(), F.col("is_start").desc(), F.col("ride_id").asc()]


def driver_event_counts(events: DataFrame) -> DataFrame:
    """Events per driver, START and END alike, repeats included (a finished ride adds two)."""
    return events.select("driver_id").groupBy("driver_id").agg(F.count(F.lit(1)).alias("event_count"))


def driver_running_counts(events: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """One row per event with the driver's event total after it: 1, 2, ..., n in event order."""
    slim = events.select("driver_id", "ride_id", "is_start", "event_time")
    seq = sequence_within(slim, ["driver_id"], event_order(), "running_count", num_partitions)
    return seq.select("driver_id", "ride_id", "is_start", "event_time", "running_count")


def ride_event_order(events: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Every event with ``seq``, its position in the global event order, and
    ``driver_seq``, its position among the same driver's events."""
    with_seq = sequence_within(events, [], event_order(), "seq", num_partitions)
    with_driver = sequence_within(with_seq, ["driver_id"], event_order(), "driver_seq", num_partitions)
    return with_driver.select("seq", "driver_seq", *events.columns)


def taxi_idle_times(events: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Idle time between a completed ride's END and the START of the taxi's next completed ride.

    Rides are ordered per taxi by START then ride id; the successor is found
    by joining on (taxi, position + 1), a unique key, so a busy taxi does not
    concentrate in one task.
    """
    rides = (ride_summary(events)
             .where(F.col(START_TIME).isNotNull() & F.col(END_TIME).isNotNull())
             .select("taxi_id", "ride_id", START_TIME, END_TIME))
    seq = sequence_within(rides, ["taxi_id"], [F.col(START_TIME), F.col("ride_id")], "_pos", num_partitions)
    nxt = seq.select("taxi_id", (F.col("_pos") - 1).alias("_pos"),
                     F.col("ride_id").alias("next_ride_id"), F.col(START_TIME).alias("next_start"))
    joined = seq.join(nxt, on=["taxi_id", "_pos"], how="inner")
    idle = (micros("next_start") - micros(END_TIME)) / F.lit(float(MICROS_PER_SECOND))
    return joined.select("taxi_id", "ride_id", "next_ride_id", F.col(END_TIME).alias("end_time"),
                         "next_start", idle.cast("double").alias("idle_s"))


def driver_sessions(events: DataFrame, gap=dt.timedelta(minutes=30), num_partitions: int | None = None) -> DataFrame:
    """Work sessions per driver: maximal runs of event times at most ``gap`` apart.

    Distinct (driver, time) values are range partitioned per driver in time
    order; a time starts a session when the previous one is more than ``gap``
    earlier, and a running count of those starts numbers the sessions, all in
    one pass (see ``session_numbers``). The events are then grouped by
    (driver, session). ``session_end`` is the last time plus the gap, the
    instant a session window closes.
    """
    gap_us = to_limit_us(gap)
    times = events.select("driver_id", "event_time").distinct()
    numbered = session_numbers(times, ["driver_id"], "event_time", gap_us, "_session", num_partitions)
    tagged = events.select("driver_id", "event_time", "ride_id").join(
        numbered.select("driver_id", "event_time", "_session"), on=["driver_id", "event_time"], how="inner")
    sessions = tagged.groupBy("driver_id", "_session").agg(
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("_last"),
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("ride_id").alias("rides"),
    )
    return sessions.select("driver_id", "session_start",
                           F.timestamp_micros(micros("_last") + F.lit(gap_us)).alias("session_end"),
                           "events", "rides")
