"""Taxi supply, event audit, durations and alert details against reference SQL and small cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ridewatch.operators import audit, eta, fleet
from ridewatch.plans import reports, streams, wire
from ridewatch.schemas import RIDE_EVENT_COLUMNS, RIDE_EVENT_DDL, TABLE_DDL
from tests.compare import assert_same

T0 = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
NAN = float("nan")


def event(ride, start, minutes, taxi=7, lon=-74.0, lat=40.7):
    return (ride, start, T0 + dt.timedelta(minutes=minutes), lon, lat, lon, lat, 1, taxi, taxi)


@pytest.mark.parametrize("query, sql", [
    (reports.taxi_supply_by_cell, reports.TAXI_SUPPLY_BY_CELL_SQL), (reports.ride_event_audit_job, reports.RIDE_EVENT_AUDIT_JOB_SQL),
    (wire.alarm_ride_details, wire.ALARM_RIDE_DETAILS_SQL)])
@pytest.mark.parametrize("folder", ["sf_tiny", "odd"])
def test_against_sql(spark, request, query, sql, folder):
    folder = request.getfixturevalue(folder)
    assert_same(query(spark, folder), folder, sql)


def test_supply(spark):
    rows = [event(1, True, 10), event(1, False, 50), event(2, True, 200), event(2, False, 240), event(3, True, 240),
            event(4, False, 60, 8), event(4, False, 60, 8, None), event(4, False, 60, 8, NAN), event(5, True, 301, 9, -70.0)]
    got = {((r.hour.astimezone(dt.timezone.utc) - T0).total_seconds() / 3600, r.free_taxis, r.pickups)
           for r in fleet.taxi_supply(spark.createDataFrame(rows, RIDE_EVENT_DDL)).collect()}
    # At the fourth hour a START ties with an END, which counts as the later one
    assert got == {(0, 0, 1), (1, 2, 0), (2, 2, 0), (3, 2, 1), (4, 2, 1), (5, 2, 0)}


def test_clean_events_stay_clean(spark, odd, scratch):
    reports.ride_event_audit_job(spark, odd, f"{scratch}/audit")
    clean = spark.read.parquet(f"{scratch}/audit/verdict=ok").select(*RIDE_EVENT_COLUMNS)
    assert clean.count() > 0
    assert [r.verdict for r in audit.audited_events(clean).select("verdict").distinct().collect()] == ["ok"]


def test_durations(spark, sf_small, scratch):
    rides = reports.ride_eta_job(spark, sf_small, f"{scratch}/learned").toPandas()
    done = rides[rides.actual_minutes.notna()]
    off = (done.predicted_minutes - done.actual_minutes).abs().mean()
    assert rides.predicted_minutes.notna().all() and rides.ride_id.is_unique and len(done) > 1000
    assert off < 0.75 * (done.actual_minutes - done.actual_minutes.median()).abs().mean()


def test_own_end_does_not_count(spark):
    rows = [event(i, start, 20 * (not start)) for i in range(200) for start in (True, False)]
    changed = [(*r[:2], r[2] + dt.timedelta(minutes=500), *r[3:]) if r[0] == 5 and not r[1] else r for r in rows]
    predicted = []
    for events in (rows, changed, [*rows[:1], event(5, True, 0)]):
        rides = eta.ride_starts(spark.createDataFrame(events, RIDE_EVENT_DDL))
        predicted.append(eta.predict_durations(rides, eta.learn_durations(rides)).where("ride_id = 5").first().predicted_minutes)
    assert predicted == [20.0, 20.0, 15.0]


def test_empty_tables(spark, scratch):
    for table, ddl in TABLE_DDL.items():
        spark.createDataFrame([], ddl).write.parquet(f"{scratch}/{table}.parquet")
    queries = [reports.completed_trips, reports.taxi_supply_by_cell, reports.ride_eta_job, reports.ride_event_audit_job, wire.topic_ingest_job,
               wire.alarm_ride_details, streams.ride_event_table_upsert, streams.dedup_ride_events_stream, streams.driver_running_counts_stream,
               streams.ride_publisher_stream]
    assert [q(spark, scratch).where(F.lit(True)).count() for q in queries] == [0] * len(queries)
