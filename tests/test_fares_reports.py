import datetime as dt

import pytest
from ridewatch.operators import reports as report_ops
from ridewatch.plans import reports
from tests.compare import assert_same, duck

ORACLE_QUERIES = [
    ("driver_daily_summary", reports.driver_daily_summary, reports.DRIVER_DAILY_SUMMARY_SQL),
    ("rides_in_progress", reports.rides_in_progress, reports.RIDES_IN_PROGRESS_SQL),
    ("open_rides_by_hour", reports.open_rides_by_hour, reports.OPEN_RIDES_BY_HOUR_SQL),
    ("driver_distance_totals", reports.driver_distance_totals, reports.DRIVER_DISTANCE_TOTALS_SQL),
    ("completed_trips", reports.completed_trips, reports.COMPLETED_TRIPS_SQL),
]


@pytest.mark.parametrize("name,query,sql", ORACLE_QUERIES, ids=[q[0] for q in ORACLE_QUERIES])
@pytest.mark.parametrize("which", ["sf_tiny", "odd"])
def test_matches_reference_sql(spark, request, which, name, query, sql):
    folder = request.getfixturevalue(which)
    assert_same(query(spark, folder), folder, sql)


def test_quantiles_within_rank_error(spark, sf_small):
    q = reports.ride_duration_quantiles(spark, sf_small).collect()
    d = duck(sf_small, """
      WITH p AS (SELECT ride_id, min(CASE WHEN is_start THEN event_time END) s, min(CASE WHEN NOT is_start THEN event_time END) e
                 FROM ride_events GROUP BY ride_id)
      SELECT CAST((epoch_us(s) % 86400000000) // 3600000000 AS INTEGER) AS h, (epoch_us(e) - epoch_us(s)) / 60000000.0 AS m
      FROM p WHERE s IS NOT NULL AND e IS NOT NULL""")
    for r in q:
        vals = sorted(d[d.h == r.hour_of_day].m)
        n = len(vals)
        assert r.rides == n
        for qq, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * n <= qq * n <= hi + 0.01 * n + 1


def test_distance_totals_and_completed_trips(spark, sf_small, scratch):
    tot = reports.driver_distance_totals(spark, sf_small).toPandas()
    trips = reports.completed_trips(spark, sf_small, output=scratch + "/trips")
    pdf = trips.toPandas()
    assert pdf.ride_id.is_unique
    assert set(tot.columns) == {"driver_id", "rides", "measured", "total_km", "mean_km"}
    assert tot.rides.sum() == len(pdf)
    import os
    assert any(p.startswith("start_date=") for p in os.listdir(scratch + "/trips"))
