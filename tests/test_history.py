"""Micro-batch jobs with memory: the same result for any split of the input, and after a stop."""

import datetime as dt
import os
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ridewatch.operators.wire import ingest_ride_json
from ridewatch.plans import rides, streams
from ridewatch.plans.wire import ride_publisher_job
from ridewatch.schemas import RIDE_EVENT_DDL, TRIP_DDL

T0 = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)


def arriving(spark, folder, table, rows, schema, files):
    """Write rows as files that arrive one after the other."""
    os.makedirs(f"{folder}/{table}.parquet", exist_ok=True)
    for k in range(files):
        part = rows[k * len(rows) // files:(k + 1) * len(rows) // files]
        path = f"{folder}/{table}.parquet/{k:03d}-{files}.parquet"
        pq.write_table(spark.createDataFrame(part, schema).toArrow(), path)
        os.utime(path, (1_000_000 + k, 1_000_000 + k))


def event(ride, start, minutes, driver=7):
    return (ride, start, T0 + dt.timedelta(minutes=minutes), -74.0, 40.7, -73.9, 40.8, 1, driver, driver)


@pytest.mark.parametrize("files", [1, 6])
def test_first_arrivals(spark, scratch, files):
    rows = [event(1, True, 60), event(1, True, 50), event(2, True, 5000), event(3, True, 5000 - 46 * 60),  # 46 h late
            event(1, False, 70), event(2, True, 4990), event(3, True, 5000 - 46 * 60, 8), event(4, False, 5001)]
    arriving(spark, scratch, "ride_events", rows, RIDE_EVENT_DDL, files)
    got = streams.dedup_ride_events_stream(spark, scratch, max_files=1)
    found = {(r.ride_id, r.is_start, r.event_time.astimezone(dt.timezone.utc), r.driver_id) for r in got.collect()}
    assert found == {(r[0], r[1], r[2], r[9]) for k, r in enumerate(rows) if k in (0, 2, 3, 4, 7)}
    assert got.count() == 5


def test_forgotten_keys_may_come_back(spark, scratch):
    rows = [event(1, True, 0), event(2, True, 3000), event(3, True, 3001), event(1, True, 0)]
    arriving(spark, scratch, "ride_events", rows, RIDE_EVENT_DDL, 4)
    assert streams.dedup_ride_events_stream(spark, scratch, max_files=1).count() == 4


@pytest.mark.parametrize("files", [1, 5])
def test_running_counts(spark, scratch, files):
    rng = random.Random(1)
    rows = [event(i, rng.random() < 0.5, rng.randrange(9000), 1 if rng.random() < 0.6 else rng.randrange(9)) for i in range(400)]
    arriving(spark, scratch, "ride_events", rows, RIDE_EVENT_DDL, files)
    expected, seen = set(), Counter()
    for r in rows:
        seen[r[9]] += 1
        expected.add((r[9], r[0], r[1], seen[r[9]]))
    got = streams.driver_running_counts_stream(spark, scratch, max_files=2)
    assert {(r.driver_id, r.ride_id, r.is_start, r.running_count) for r in got.collect()} == expected
    assert got.count() == len(rows)


def test_counts_go_on_after_a_stop(spark, scratch):
    rows = [event(i, True, i, i % 3) for i in range(60)]
    arriving(spark, scratch, "ride_events", rows[:30], RIDE_EVENT_DDL, 2)
    streams.driver_running_counts_stream(spark, scratch, base=f"{scratch}/job")
    pq.write_table(spark.createDataFrame(rows[30:], RIDE_EVENT_DDL).toArrow(), f"{scratch}/ride_events.parquet/later.parquet")
    got = streams.driver_running_counts_stream(spark, scratch, base=f"{scratch}/job")
    assert sorted((r.driver_id, r.running_count) for r in got.collect()) == [(d, n) for d in range(3) for n in range(1, 21)]


def test_counts_match_the_table(spark, sf_tiny):
    got = streams.driver_running_counts_stream(spark, sf_tiny).groupBy("driver_id").agg(F.max("running_count").alias("event_count"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, rides.driver_event_counts(spark, sf_tiny).collect()))


def trip(ride, start, minutes):
    begin = T0 + dt.timedelta(minutes=start)
    return (ride, begin, None if minutes is None else begin + dt.timedelta(minutes=minutes), -74.0, 40.7, None, 40.8, 1, 7, 7, "CARD", 1.0, 0.0)


def sent(spark, messages):
    rows = messages.select(F.lit(0).alias("kafka_partition"), F.lit(0).alias("kafka_offset"), "msg_value")
    return Counter((r.ride_id, r.is_start) for r in ingest_ride_json(rows).collect())


def test_ends_wait_for_their_time(spark, scratch):
    rows = [trip(1, 0, 30), trip(2, 10, None), trip(1, 0, 30), trip(3, 40, 5000), trip(4, 20, 5), trip(5, 50, 10)]
    arriving(spark, scratch, "trips", rows[:2], TRIP_DDL, 1)
    job = {"base": f"{scratch}/job", "max_files": 1}
    assert set(sent(spark, streams.ride_publisher_stream(spark, scratch, finish=False, **job))) == {(1, True), (2, True)}
    arriving(spark, scratch, "trips", rows[2:], TRIP_DDL, 2)
    got = sent(spark, streams.ride_publisher_stream(spark, scratch, finish=False, **job))
    assert set(got) == {(1, True), (2, True), (3, True), (4, True), (5, True), (1, False), (4, False)}
    got = sent(spark, streams.ride_publisher_stream(spark, scratch, **job))
    assert got == Counter([(i, True) for i in range(1, 6)] + [(i, False) for i in (1, 3, 4, 5)])


def test_published_trips_match_the_table(spark, sf_tiny):
    stream, table = (query(spark, sf_tiny).select(F.decode("msg_value", "UTF-8")) for query in (streams.ride_publisher_stream, ride_publisher_job))
    assert Counter(r[0] for r in stream.collect()) == Counter(r[0] for r in table.collect())

