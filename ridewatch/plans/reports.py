"""Report queries combining events, fares and geography."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewatch.functions.timeutil import utc_date
from ridewatch.operators import audit, eta, fleet, reports
from ridewatch.plans.geo import _FIRST_END, _FIRST_START, _coarse, _distance, _in_area
from ridewatch.session import scratch_path
from ridewatch.sinks.tables import write_partitioned
from ridewatch.sources import tables

_RIDES = """
    SELECT ride_id,
           min(CASE WHEN is_start THEN event_time END) AS s,
           min(CASE WHEN NOT is_start THEN event_time END) AS e,
           min(CASE WHEN is_start THEN driver_id END) AS driver_id
    FROM ride_events GROUP BY ride_id"""

_UTC_DATE = "CAST(DATE '1970-01-01' + CAST(epoch_us({c}) // 86400000000 AS INTEGER) AS DATE)"


def driver_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per driver and day: rides, completed rides, minutes, long rides, fares and tips."""
    return reports.driver_daily_summary(tables.ride_events(spark, folder), tables.ride_fares(spark, folder))


DRIVER_DAILY_SUMMARY_SQL = f"""
WITH r AS ({_RIDES}),
m AS (SELECT ride_id, sum(CAST(total_fare AS DOUBLE)) AS fare, sum(CAST(tip AS DOUBLE)) AS tip
      FROM (SELECT DISTINCT * FROM ride_fares) f GROUP BY ride_id)
SELECT driver_id, {_UTC_DATE.format(c='s')} AS day, count(*) AS rides, count(e) AS completed,
       coalesce(sum((epoch_us(e) - epoch_us(s)) / 60000000.0), 0.0) AS minutes,
       count(*) FILTER (WHERE e IS NULL OR epoch_us(e) - epoch_us(s) > 7200000000) AS long_rides,
       coalesce(sum(m.fare), 0.0) AS fare_total, coalesce(sum(m.tip), 0.0) AS tips
FROM r LEFT JOIN m USING (ride_id) WHERE s IS NOT NULL GROUP BY 1, 2"""


def driver_distance_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total and mean planar distance of completed rides per driver."""
    return reports.driver_distance_totals(tables.ride_events(spark, folder))



DRIVER_DISTANCE_TOTALS_SQL = f"""
WITH s AS ({_FIRST_START}), e AS ({_FIRST_END}),
d AS (SELECT ride_id, min(CASE WHEN is_start THEN driver_id END) AS driver_id FROM ride_events GROUP BY ride_id),
r AS (SELECT d.driver_id, {_distance('s.lon', 's.lat', 'e.lon', 'e.lat')} AS km
      FROM s JOIN e USING (ride_id) JOIN d USING (ride_id))
SELECT driver_id, count(*) AS rides, count(km) AS measured, sum(km) AS total_km, avg(km) AS mean_km
FROM r GROUP BY driver_id"""


def rides_in_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Rides under way at the start of every minute."""
    return reports.rides_in_progress(tables.ride_events(spark, folder))


RIDES_IN_PROGRESS_SQL = f"""
WITH r AS ({_RIDES}),
g AS (SELECT * FROM r WHERE s IS NOT NULL AND (e IS NULL OR e > s)),
b AS (SELECT min(epoch_us(s)) // 60000000 AS lo, max(epoch_us(s)) // 60000000 AS hi FROM r WHERE s IS NOT NULL),
m AS (SELECT make_timestamp(x * 60000000) AS minute FROM b, range(b.lo, b.hi + 1) t(x))
SELECT m.minute,
       count(g.ride_id) AS in_progress,
       count(g.ride_id) FILTER (WHERE epoch_us(m.minute) - epoch_us(g.s) > 7200000000) AS open_over_limit
FROM m LEFT JOIN g ON g.s <= m.minute AND (g.e IS NULL OR g.e > m.minute)
GROUP BY m.minute"""


def open_rides_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """The alert backlog at every whole hour."""
    return reports.open_rides_by_hour(tables.ride_events(spark, folder))


OPEN_RIDES_BY_HOUR_SQL = f"""
WITH b AS (SELECT min(epoch_us(event_time)) // 3600000000 AS lo, max(epoch_us(event_time)) // 3600000000 + 1 AS hi
           FROM ride_events WHERE is_start),
h AS (SELECT make_timestamp(x * 3600000000) AS as_of FROM b, range(b.lo, b.hi + 1) t(x)),
p AS (SELECT h.as_of, ev.ride_id,
             min(CASE WHEN ev.is_start THEN ev.event_time END) AS s,
             min(CASE WHEN NOT ev.is_start THEN ev.event_time END) AS e
      FROM h JOIN ride_events ev ON ev.event_time <= h.as_of GROUP BY 1, 2)
SELECT h.as_of,
       count(p.ride_id) FILTER (WHERE p.s IS NOT NULL AND p.e IS NULL
                                AND epoch_us(p.s) + 7200000000 <= epoch_us(h.as_of)) AS overdue,
       count(p.ride_id) FILTER (WHERE p.s IS NOT NULL AND p.e IS NOT NULL
                                AND epoch_us(p.e) - epoch_us(p.s) > 7200000000) AS long_rides,
       count(p.ride_id) FILTER (WHERE p.s IS NOT NULL AND ((p.e IS NULL AND epoch_us(p.s) + 7200000000 <= epoch_us(h.as_of))
                                OR (p.e IS NOT NULL AND epoch_us(p.e) - epoch_us(p.s) > 7200000000))) AS alerts_total
FROM h LEFT JOIN p ON p.as_of = h.as_of GROUP BY h.as_of"""


def ride_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate duration percentiles of completed rides per hour of day."""
    return reports.ride_duration_quantiles(tables.ride_events(spark, folder))


def completed_trips_frame(spark: SparkSession, folder: str) -> DataFrame:
    """The completed-trip rows, before writing."""
    return reports.completed_trips(tables.ride_events(spark, folder), tables.ride_fares(spark, folder))


COMPLETED_TRIPS_SQL = f"""
WITH s AS ({_FIRST_START}), e AS ({_FIRST_END}),
f AS (SELECT ride_id, min(total_fare) AS lo, max(total_fare) AS hi FROM ride_fares GROUP BY ride_id)
SELECT s.ride_id, s.driver_id, s.taxi_id, s.t AS start_time, e.t AS end_time,
       (epoch_us(e.t) - epoch_us(s.t)) / 1e6 AS duration_s,
       {_distance('s.lon', 's.lat', 'e.lon', 'e.lat')} AS distance_km,
       CASE WHEN f.lo = f.hi THEN f.lo END AS total_fare
FROM s JOIN e USING (ride_id) LEFT JOIN f USING (ride_id)"""


def completed_trips(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Build the completed-trip table, write it partitioned by start date and read it back.

    Without ``output`` the table goes to a fresh folder under the session's
    checkpoint directory.
    """
    path = output or scratch_path(spark, "completed_trips")
    return write_partitioned(completed_trips_frame(spark, folder), path, "start_date", "start_time")


def taxi_supply_by_cell(spark: SparkSession, folder: str) -> DataFrame:
    """Free taxis in each coarse cell at every hour, beside the pick-ups there in that hour."""
    return fleet.taxi_supply(tables.ride_events(spark, folder))


TAXI_SUPPLY_BY_CELL_SQL = f"""
WITH b AS (SELECT min(epoch_us(event_time)) // 3600000000 AS lo, max(epoch_us(event_time)) // 3600000000 AS hi FROM ride_events),
h AS (SELECT make_timestamp(x * 3600000000) AS hour FROM b, range(b.lo, b.hi + 1) t(x)),
l AS (SELECT h.hour, r.*, row_number() OVER (PARTITION BY h.hour, taxi_id ORDER BY event_time DESC, is_start, ride_id DESC,
                                             end_lon NULLS LAST, end_lat NULLS LAST) AS rn
      FROM h JOIN ride_events r ON r.event_time <= h.hour),
s AS (SELECT hour, {_coarse('end_lon', 'end_lat')} AS cell, 1 AS free, 0 AS picked
      FROM l WHERE rn = 1 AND NOT is_start AND {_in_area('end_lon', 'end_lat')}),
p AS (SELECT make_timestamp(epoch_us(t) // 3600000000 * 3600000000) AS hour, {_coarse('lon', 'lat')} AS cell, 0 AS free, 1 AS picked
      FROM ({_FIRST_START}) WHERE {_in_area('lon', 'lat')})
SELECT hour, cell, CAST(sum(free) AS BIGINT) AS free_taxis, CAST(sum(picked) AS BIGINT) AS pickups
FROM (SELECT * FROM s UNION ALL SELECT * FROM p) GROUP BY 1, 2"""


def ride_eta_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Learn durations from finished rides, keep what was learned as a table, and predict every ride from it.

    The table lies at ``output``, or in a fresh folder under the session's checkpoint
    directory. ``eta.predict_durations`` takes it again for rides that start later.
    """
    path = output or scratch_path(spark, "ride_durations")
    rides = eta.ride_starts(tables.ride_events(spark, folder))
    learned = eta.learn_durations(rides)
    learned.write.mode("append").parquet(path)
    return eta.predict_durations(rides, spark.read.schema(learned.schema).parquet(path))


def ride_event_audit_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Set aside the events that break what the alerts assume, and count all by day and verdict.

    ``<output>/verdict=ok`` is the clean event table. The other folders hold the events set
    aside, equal ones once with their number in ``copies``.
    """
    path = output or scratch_path(spark, "ride_event_audit")
    audited = audit.audited_events(tables.ride_events(spark, folder))
    audited.write.partitionBy("verdict").parquet(path)
    return (spark.read.schema(audited.schema).parquet(path).groupBy(utc_date("event_time").alias("day"), "verdict")
            .agg(F.sum("copies").alias("events")))


RIDE_EVENT_AUDIT_JOB_SQL = f"""
WITH f AS (SELECT ride_id, min(event_time) FILTER (WHERE is_start) AS s,
                  count(DISTINCT taxi_id) > 1 OR count(DISTINCT driver_id) > 1 AS conflict FROM ride_events GROUP BY ride_id),
r AS (SELECT *, row_number() OVER (PARTITION BY ride_id, is_start ORDER BY event_time) AS rn FROM ride_events)
SELECT {_UTC_DATE.format(c='event_time')} AS day,
       CASE WHEN rn > 1 THEN 'repeated' WHEN s IS NULL THEN 'no_start' WHEN conflict THEN 'conflict'
            WHEN NOT is_start AND event_time < s THEN 'reversed' ELSE 'ok' END AS verdict, count(*) AS events
FROM r JOIN f USING (ride_id) GROUP BY 1, 2"""
