"""Ride pairing, alert and per-driver queries over ``ride_events``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ridewatch.operators import drivers, pairing
from ridewatch.sources import tables

_PAIRS = """
    SELECT ride_id,
           min(CASE WHEN is_start THEN event_time END) AS start_time,
           min(CASE WHEN NOT is_start THEN event_time END) AS end_time
    FROM ride_events GROUP BY ride_id"""


def ride_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Each ride's earliest START and earliest END time."""
    return pairing.ride_pairs(tables.ride_events(spark, folder))


RIDE_PAIRS_SQL = _PAIRS


def rides_over_limit(spark: SparkSession, folder: str) -> DataFrame:
    """Paired rides lasting strictly over two hours, with their duration in microseconds."""
    return pairing.rides_over_limit(tables.ride_events(spark, folder))


RIDES_OVER_LIMIT_SQL = f"""
SELECT ride_id, start_time, end_time, epoch_us(end_time) - epoch_us(start_time) AS duration_us
FROM ({_PAIRS}) p
WHERE start_time IS NOT NULL AND end_time IS NOT NULL
  AND epoch_us(end_time) - epoch_us(start_time) > 7200000000"""


def long_ride_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship table query: rides with a START that last over two hours or never end."""
    return pairing.long_ride_alerts(tables.ride_events(spark, folder))


LONG_RIDE_ALERTS_SQL = f"""
SELECT ride_id FROM ({_PAIRS}) p
WHERE start_time IS NOT NULL
  AND (end_time IS NULL OR epoch_us(end_time) - epoch_us(start_time) > 7200000000)"""


def long_ride_alerts_as_of(spark: SparkSession, folder: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Alerts as they stood at ``as_of`` , ignoring later events.

    Without an instant every event counts, and an open ride is overdue."""
    return pairing.long_ride_alerts_as_of(tables.ride_events(spark, folder), as_of=as_of)


LONG_RIDE_ALERTS_AS_OF_SQL = """
WITH p AS (
  SELECT ride_id,
         min(CASE WHEN is_start THEN event_time END) AS s,
         min(CASE WHEN NOT is_start THEN event_time END) AS e
  FROM ride_events
  GROUP BY ride_id)
SELECT ride_id,
       CASE WHEN e IS NOT NULL THEN 'long' ELSE 'overdue' END AS kind
FROM p
WHERE s IS NOT NULL AND (
      (e IS NOT NULL AND epoch_us(e) - epoch_us(s) > 7200000000)
   OR e IS NULL)"""


def unmatched_events(spark: SparkSession, folder: str) -> DataFrame:
    """Rides seen with only a START or only an END."""
    return pairing.unmatched_events(tables.ride_events(spark, folder))


UNMATCHED_EVENTS_SQL = f"""
SELECT ride_id, start_time IS NOT NULL AS has_start, end_time IS NOT NULL AS has_end,
       coalesce(start_time, end_time) AS event_time
FROM ({_PAIRS}) p
WHERE (start_time IS NULL) <> (end_time IS NULL)"""


def alerts_per_driver(spark: SparkSession, folder: str) -> DataFrame:
    """Alerted rides per driver, split into open and long ones, beside all started rides."""
    return pairing.alerts_per_driver(tables.ride_events(spark, folder))


ALERTS_PER_DRIVER_SQL = """
WITH r AS (
  SELECT ride_id,
         min(CASE WHEN is_start THEN event_time END) AS s,
         min(CASE WHEN NOT is_start THEN event_time END) AS e,
         min(CASE WHEN is_start THEN driver_id END) AS driver_id
  FROM ride_events GROUP BY ride_id),
d AS (
  SELECT driver_id,
         count(*) FILTER (WHERE e IS NULL OR epoch_us(e) - epoch_us(s) > 7200000000) AS alerts,
         count(*) FILTER (WHERE e IS NULL) AS open_rides,
         count(*) FILTER (WHERE e IS NOT NULL AND epoch_us(e) - epoch_us(s) > 7200000000) AS long_rides,
         count(*) AS rides
  FROM r WHERE s IS NOT NULL GROUP BY driver_id)
SELECT * FROM d WHERE alerts > 0"""


def ride_deadlines(spark: SparkSession, folder: str) -> DataFrame:
    """Each START with its alert deadline in epoch milliseconds."""
    return pairing.ride_deadlines(tables.ride_events(spark, folder))


RIDE_DEADLINES_SQL = """
SELECT ride_id, event_time, (epoch_us(event_time) // 1000) + 7200000 AS deadline_ms
FROM ride_events WHERE is_start"""


def ride_event_millis(spark: SparkSession, folder: str) -> DataFrame:
    """Epoch-millisecond times of all ride events and fares."""
    return pairing.ride_event_millis(tables.ride_events(spark, folder), tables.ride_fares(spark, folder))


RIDE_EVENT_MILLIS_SQL = """
SELECT 'ride' AS source, ride_id, is_start, epoch_us(event_time) // 1000 AS event_millis FROM ride_events
UNION ALL
SELECT 'fare' AS source, ride_id, CAST(NULL AS BOOLEAN) AS is_start, epoch_us(start_time) // 1000 FROM ride_fares"""


def dedup_ride_events(spark: SparkSession, folder: str) -> DataFrame:
    """One row per ride and side, the earliest."""
    return pairing.dedup_ride_events(tables.ride_events(spark, folder))


def driver_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Events per driver, with no window and no expiry."""
    return drivers.driver_event_counts(tables.ride_events(spark, folder))


DRIVER_EVENT_COUNTS_SQL = "SELECT driver_id, count(*) AS event_count FROM ride_events GROUP BY driver_id"


def driver_running_counts(spark: SparkSession, folder: str) -> DataFrame:
    """A driver's event total after each of its events, in event order."""
    return drivers.driver_running_counts(tables.ride_events(spark, folder))


DRIVER_RUNNING_COUNTS_SQL = """
SELECT driver_id, ride_id, is_start, event_time,
       row_number() OVER (PARTITION BY driver_id ORDER BY event_time, is_start DESC, ride_id) AS running_count
FROM ride_events"""


def ride_event_order(spark: SparkSession, folder: str) -> DataFrame:
    """All events in time order with global and per-driver positions."""
    return drivers.ride_event_order(tables.ride_events(spark, folder))


RIDE_EVENT_ORDER_SQL = """
SELECT row_number() OVER (ORDER BY event_time, is_start DESC, ride_id) AS seq,
       row_number() OVER (PARTITION BY driver_id ORDER BY event_time, is_start DESC, ride_id) AS driver_seq,
       *
FROM ride_events"""


def taxi_idle_times(spark: SparkSession, folder: str) -> DataFrame:
    """Wait between a taxi's ride END and its next ride's START."""
    return drivers.taxi_idle_times(tables.ride_events(spark, folder))


TAXI_IDLE_TIMES_SQL = """
WITH r AS (
  SELECT ride_id,
         min(CASE WHEN is_start THEN event_time END) AS s,
         min(CASE WHEN NOT is_start THEN event_time END) AS e,
         min(CASE WHEN is_start THEN taxi_id END) AS taxi_id
  FROM ride_events GROUP BY ride_id),
o AS (
  SELECT taxi_id, ride_id, e AS end_time,
         lead(ride_id) OVER (PARTITION BY taxi_id ORDER BY s, ride_id) AS next_ride_id,
         lead(s) OVER (PARTITION BY taxi_id ORDER BY s, ride_id) AS next_start
  FROM r WHERE s IS NOT NULL AND e IS NOT NULL)
SELECT taxi_id, ride_id, next_ride_id, end_time, next_start,
       (epoch_us(next_start) - epoch_us(end_time)) / 1e6 AS idle_s
FROM o WHERE next_ride_id IS NOT NULL"""


def driver_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Work sessions per driver, split by gaps of over 30 minutes."""
    return drivers.driver_sessions(tables.ride_events(spark, folder))


DRIVER_SESSIONS_SQL = """
WITH t AS (SELECT DISTINCT driver_id, event_time FROM ride_events),
f AS (
  SELECT driver_id, event_time,
         CASE WHEN lag(event_time) OVER w IS NULL
                OR epoch_us(event_time) - epoch_us(lag(event_time) OVER w) > 1800000000 THEN 1 ELSE 0 END AS new_s
  FROM t WINDOW w AS (PARTITION BY driver_id ORDER BY event_time)),
n AS (
  SELECT driver_id, event_time,
         sum(new_s) OVER (PARTITION BY driver_id ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS sess
  FROM f)
SELECT e.driver_id, min(e.event_time) AS session_start,
       make_timestamp(epoch_us(max(e.event_time)) + 1800000000) AS session_end,
       count(*) AS events, count(DISTINCT e.ride_id) AS rides
FROM ride_events e JOIN n ON e.driver_id = n.driver_id AND e.event_time = n.event_time
GROUP BY e.driver_id, n.sess"""
