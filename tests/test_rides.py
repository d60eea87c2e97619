import pytest

from ridewatch.plans import rides
from tests.compare import assert_same

ORACLE_QUERIES = [
    ("ride_pairs", rides.ride_pairs, rides.RIDE_PAIRS_SQL),
    ("rides_over_limit", rides.rides_over_limit, rides.RIDES_OVER_LIMIT_SQL),
    ("long_ride_alerts", rides.long_ride_alerts, rides.LONG_RIDE_ALERTS_SQL),
    ("long_ride_alerts_as_of", rides.long_ride_alerts_as_of, rides.LONG_RIDE_ALERTS_AS_OF_SQL),
    ("unmatched_events", rides.unmatched_events, rides.UNMATCHED_EVENTS_SQL),
    ("alerts_per_driver", rides.alerts_per_driver, rides.ALERTS_PER_DRIVER_SQL),
    ("ride_deadlines", rides.ride_deadlines, rides.RIDE_DEADLINES_SQL),
    ("ride_event_millis", rides.ride_event_millis, rides.RIDE_EVENT_MILLIS_SQL),
    ("driver_event_counts", rides.driver_event_counts, rides.DRIVER_EVENT_COUNTS_SQL),
    ("driver_running_counts", rides.driver_running_counts, rides.DRIVER_RUNNING_COUNTS_SQL),
    ("taxi_idle_times", rides.taxi_idle_times, rides.TAXI_IDLE_TIMES_SQL),
    ("driver_sessions", rides.driver_sessions, rides.DRIVER_SESSIONS_SQL),
]


@pytest.mark.parametrize("name,query,sql", ORACLE_QUERIES, ids=[q[0] for q in ORACLE_QUERIES])
@pytest.mark.parametrize("which", ["sf_small", "odd"])
def test_matches_reference_sql(spark, request, which, name, query, sql):
    folder = request.getfixturevalue(which)
    assert_same(query(spark, folder), folder, sql)


@pytest.mark.parametrize("parts", [1, 37])
def test_skew_safe_steps_do_not_depend_on_partitioning(spark, sf_small, parts):
    from ridewatch.operators import drivers
    events = spark.read.parquet(sf_small + "/ride_events.parquet")
    assert_same(drivers.driver_sessions(events, num_partitions=parts), sf_small, rides.DRIVER_SESSIONS_SQL)
    assert_same(drivers.driver_running_counts(events, num_partitions=parts), sf_small, rides.DRIVER_RUNNING_COUNTS_SQL)
    assert_same(drivers.taxi_idle_times(events, num_partitions=parts), sf_small, rides.TAXI_IDLE_TIMES_SQL)
