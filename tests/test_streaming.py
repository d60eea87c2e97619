"""Streaming operators: per-batch alert scenarios, laws against the batch
queries, and the registered stream queries on small tables."""

import datetime as dt

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ridewatch.operators import pairing
from ridewatch.plans import rides, streams
from ridewatch.schemas import FARE_COLUMNS, RIDE_EVENT_COLUMNS
from ridewatch.streaming import alerts, rollups
from ridewatch.streaming.replay import Replay, flush_with_markers, ride_event_markers, run_until_idle

T0 = dt.datetime(2020, 1, 1, 12, 0, tzinfo=dt.timezone.utc)
SCHEMA = ("ride_id long, is_start boolean, event_time timestamp, start_lon float, start_lat float, "
          "end_lon float, end_lat float, passenger_cnt smallint, taxi_id long, driver_id long")
OTHER = 999  # a ride whose events only move the watermark


def S(ride, minutes, ms=0):
    return (ride, True, T0 + dt.timedelta(minutes=minutes, milliseconds=ms))


def E(ride, minutes, ms=0):
    return (ride, False, T0 + dt.timedelta(minutes=minutes, milliseconds=ms))


def W(minutes):
    return (OTHER, True, T0 + dt.timedelta(minutes=minutes))


def _run_batches(spark, batches, operator=alerts.long_ride_alerts_stream):
    """Write each batch as its own file, stream them one per micro-batch, flush, return alerted ids."""
    replay = Replay(spark, "scenario")
    src = f"{replay.base}/input"
    for i, batch in enumerate(batches):
        rows = [(r, s, t, -74.0, 40.75, -73.9, 40.7, 1, 7, 7) for r, s, t in batch]
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{src}/b{i:03d}")
    schema = spark.createDataFrame([], SCHEMA).schema
    import glob
    import os
    import shutil
    from ridewatch.session import local_os_path
    flat = f"{replay.base}/flat"
    os.makedirs(local_os_path(flat))
    for i in range(len(batches)):
        for f in sorted(glob.glob(local_os_path(f"{src}/b{i:03d}") + "/*.parquet")):
            target = local_os_path(f"{flat}/{i:03d}.parquet")
            shutil.copy(f, target)
            os.utime(target, (1_000_000 + i, 1_000_000 + i))
    source = replay.folder_stream(flat, schema)
    out = operator(source)

    def start():
        return (out.writeStream.format("parquet").outputMode("append")
                .option("checkpointLocation", replay.checkpoint("q")).start(replay.output))

    flush_with_markers(replay, start, ride_event_markers(spark, schema, alerts.MARKER_RIDE_ID))
    got = spark.read.parquet(replay.output).where(F.col("ride_id") != alerts.MARKER_RIDE_ID)
    return sorted(r.ride_id for r in got.select("ride_id").collect() if r.ride_id != OTHER)


# Each case: the ride's events (and watermark movers) in arrival order, one per micro-batch,
# and whether the stream must alert on ride 1 after a flush.
CASES = {
    "short": ([S(1, 0)], [E(1, 30)], False),
    "short_end_first": ([E(1, 30)], [S(1, 0)], False),
    "long": ([S(1, 0)], [E(1, 180)], True),
    "long_end_first": ([E(1, 180)], [S(1, 0)], True),
    "exactly_two_hours": ([S(1, 0)], [E(1, 120)], False),
    "just_over": ([S(1, 0)], [E(1, 120, ms=1)], True),
    "end_lost": ([S(1, 0)], [W(119)], [W(120)], True),
    "end_after_timer": ([S(1, 0)], [W(125)], [W(126)], [E(1, 180)], True),
    "short_end_very_late": ([S(1, 0)], [W(125)], [W(126)], [E(1, 30)], True),
    "start_lost": ([E(1, 30)], False),
    "late_end_before_deadline": ([S(1, 0)], [W(61)], [W(62)], [E(1, 30)], False),
    "late_start_no_end": ([W(300)], [W(301)], [S(1, 0)], True),
    "negative_duration": ([S(1, 30)], [E(1, 0)], False),
    "duplicate_start": ([S(1, 0)], [S(1, 0)], [E(1, 30)], False),
    "duplicate_start_no_end": ([S(1, 0)], [S(1, 0)], True),
    "duplicate_end": ([E(1, 30)], [E(1, 30)], [S(1, 0)], False),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_alert_scenarios(spark, name):
    *batches, expect = CASES[name]
    got = _run_batches(spark, batches)
    assert got == ([1] if expect else []), name


def test_alert_once_across_batches(spark):
    got = _run_batches(spark, [[S(1, 0)], [E(1, 180)], [E(1, 181)], [S(1, 0)], [W(400)], [W(401)]])
    assert got == [1]


def test_overdue_join_scenarios(spark):
    got = _run_batches(spark, [[S(1, 0), S(2, 0), S(3, 0)], [E(1, 30)], [E(2, 180)], [W(200)], [W(201)]],
                       operator=lambda df: alerts.overdue_rides_stream(df))
    assert got == [2, 3]


def test_stream_equals_batch(spark, odd):
    got = streams.long_ride_alerts_stream(spark, odd)
    want = rides.long_ride_alerts(spark, odd)
    assert got.subtract(want).count() == 0
    assert want.subtract(got).count() == 0


def test_late_query_and_overdue_on_small_tables(spark, sf_tiny):
    want = rides.long_ride_alerts(spark, sf_tiny)
    late = streams.long_ride_alerts_late(spark, sf_tiny)
    assert want.subtract(late).count() == 0
    overdue = streams.overdue_rides_stream(spark, sf_tiny)
    # With the whole table in one batch nothing is late, so the deadline join finds every alert.
    assert overdue.subtract(want).count() == 0 and want.subtract(overdue).count() == 0


def test_cell_activity_matches_batch_rollup(spark, sf_tiny):
    from ridewatch.functions import geo as G
    got = streams.cell_activity_stream(spark, sf_tiny)
    ev = spark.read.parquet(sf_tiny + "/ride_events.parquet").distinct()
    start_in = F.col("is_start") & G.in_area("start_lon", "start_lat")
    end_in = ~F.col("is_start") & G.in_area("end_lon", "end_lat")
    want = (ev.where(start_in | end_in)
            .select(F.window("event_time", "15 minutes").alias("w"),
                    F.when(F.col("is_start"), G.grid_cell("start_lon", "start_lat"))
                     .otherwise(G.grid_cell("end_lon", "end_lat")).alias("cell"),
                    F.col("is_start").cast("int").alias("d"))
            .groupBy("w", "cell").agg(F.sum("d").cast("long").alias("departures"),
                                      F.sum(1 - F.col("d")).cast("long").alias("arrivals"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "cell",
                    "departures", "arrivals"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_alert_job_and_resume(spark, sf_tiny):
    from ridewatch.operators import wire
    msgs = spark.read.parquet(sf_tiny + "/ride_messages.parquet")
    want = pairing.long_ride_alerts(wire.ingest_ride_json(msgs))
    job = streams.long_ride_alert_job(spark, sf_tiny)
    assert job.subtract(want).count() == 0 and want.subtract(job).count() == 0
    resumed = streams.long_ride_alerts_resume(spark, sf_tiny)
    assert resumed.subtract(want).count() == 0 and want.subtract(resumed).count() == 0


class _Query:
    """Stands in for a stream that fails at a given call."""

    def __init__(self, fails_at):
        self.fails_at, self.error = fails_at, None

    def _called(self, name):
        if name == self.fails_at:
            self.error = RuntimeError(name)

    def processAllAvailable(self):
        self._called("work")

    def stop(self):
        self._called("stop")

    def exception(self):
        return self.error


def _run_job(query):
    from types import SimpleNamespace
    from ridewatch.streaming.jobs import AlertJob
    job = AlertJob(SimpleNamespace(base="", spark=None), None, None)
    job.start = lambda: (_Query(None), query)
    job.run_available()


@pytest.mark.parametrize("run", [_run_job, run_until_idle, lambda q: flush_with_markers(None, lambda: q, [])],
                         ids=["job", "idle", "markers"])
def test_only_errors_before_the_stop_are_failures(run):
    run(_Query("stop"))
    with pytest.raises(RuntimeError, match="work"):
        run(_Query("work"))


def test_upsert_is_order_free_and_idempotent(spark, sf_tiny, scratch):
    from ridewatch.streaming.jobs import EventTableUpsert
    ev = spark.read.parquet(sf_tiny + "/ride_events.parquet")
    a, b, c = ev.randomSplit([0.3, 0.3, 0.4], seed=7)
    table = EventTableUpsert(spark, scratch + "/t")
    for batch in (c, a, b, a):
        table.merge(batch)
    want = rides.dedup_ride_events(spark, sf_tiny).select("ride_id", "is_start", "event_time")
    got = table.current().select("ride_id", "is_start", "event_time")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_driver_sessions_stream_equals_table(spark, sf_tiny):
    from ridewatch.plans.streams import _append_replay
    replay = Replay(spark, "sessions")
    source = replay.table_stream(sf_tiny, "ride_events")
    got = _append_replay(spark, "sessions", rollups.driver_sessions_stream(source), replay,
                         ride_event_markers(spark, source.schema, alerts.MARKER_RIDE_ID))
    got = got.where(F.col("driver_id") != 0)
    want = rides.driver_sessions(spark, sf_tiny)
    keys = ["driver_id", "session_start", "session_end", "events"]
    assert got.select(*keys).exceptAll(want.select(*keys)).count() == 0
    assert want.select(*keys).exceptAll(got.select(*keys)).count() == 0
    j = got.join(want.withColumnRenamed("rides", "exact"), keys).collect()
    assert all(abs(r.rides - r.exact) <= max(1, 0.05 * r.exact) for r in j)


def test_state_is_cleared_after_retention(spark):
    # The ride ends quickly; 25 h later a repeated START alone arrives. Its state has
    # been cleared, so it counts as a new open ride and alerts after the flush.
    got = _run_batches(spark, [[S(1, 0)], [E(1, 30)], [W(25 * 60)], [W(25 * 60 + 1)], [S(1, 0)]])
    assert got == [1]
    kept = _run_batches(spark, [[S(1, 0)], [E(1, 30)], [W(60)], [W(61)], [S(1, 0)]])
    assert kept == []


def test_open_ride_survives_restart(spark):
    import os
    from ridewatch.session import local_os_path
    replay = Replay(spark, "restart")
    src = f"{replay.base}/input"
    schema = spark.createDataFrame([], SCHEMA).schema

    def add(i, batch):
        rows = [(r, s, t, -74.0, 40.75, -73.9, 40.7, 1, 7, 7) for r, s, t in batch]
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{src}/b{i:03d}")
        for f in os.listdir(local_os_path(f"{src}/b{i:03d}")):
            if f.endswith(".parquet"):
                os.replace(os.path.join(local_os_path(f"{src}/b{i:03d}"), f),
                           os.path.join(local_os_path(src), f"{i:03d}.parquet"))

    os.makedirs(local_os_path(src), exist_ok=True)
    out = alerts.long_ride_alerts_stream(replay.folder_stream(src, schema))

    def start():
        return (out.writeStream.format("parquet").outputMode("append")
                .option("checkpointLocation", replay.checkpoint("q")).start(replay.output))

    add(0, [S(1, 0), S(2, 0)])
    q = start()
    q.processAllAvailable()
    q.stop()
    add(1, [E(2, 30)])
    add(2, [W(125)])
    add(3, [W(126)])
    flush_with_markers(replay, start, [])
    got = spark.read.parquet(replay.output).where(F.col("ride_id") != alerts.MARKER_RIDE_ID)
    ids = [r.ride_id for r in got.collect() if r.ride_id != OTHER]
    assert ids == [1]


def test_upsert_rewrites_only_touched_ranges(spark, scratch):
    import glob
    import os
    from ridewatch.streaming.jobs import EventTableUpsert
    table = EventTableUpsert(spark, scratch + "/t", range_size=100)
    def rows(ids, minute):
        return spark.createDataFrame(
            [(i, True, T0 + dt.timedelta(minutes=minute), -74.0, 40.75, -73.9, 40.7, 1, 7, 7) for i in ids], SCHEMA)
    table.merge(rows([1, 2, 150], 10))
    old = {f: os.path.getmtime(f) for f in glob.glob(scratch + "/t/ride_range=0/*.parquet")}
    table.merge(rows([151, 152], 5))
    assert {f: os.path.getmtime(f) for f in glob.glob(scratch + "/t/ride_range=0/*.parquet")} == old
    got = {(r.ride_id, r.event_time.minute) for r in table.current().collect()}
    assert got == {(1, 10), (2, 10), (150, 10), (151, 5), (152, 5)}


def test_topic_replay_stream_continues_after_checkpoint(spark, sf_tiny):
    import os
    from ridewatch.operators import wire as wire_ops
    from ridewatch.session import local_os_path
    msgs = spark.read.parquet(sf_tiny + "/ride_messages.parquet")
    first, second = msgs.where("kafka_offset < 20"), msgs.where("kafka_offset >= 20")
    replay = Replay(spark, "topic_replay")
    src = f"{replay.base}/topic"
    first.coalesce(1).write.parquet(f"{src}/part=0")
    stream = spark.readStream.schema(msgs.schema).parquet(src)
    out = wire_ops.topic_offset_replay(stream, {0: 5})

    def run():
        q = (out.writeStream.format("parquet").option("checkpointLocation", replay.checkpoint("t"))
             .start(replay.output))
        q.processAllAvailable()
        q.stop()

    run()
    n_first = spark.read.parquet(replay.output).count()
    second.coalesce(1).write.parquet(f"{src}/part=1")
    run()
    got = spark.read.parquet(replay.output)
    want = wire_ops.topic_offset_replay(msgs, {0: 5})
    assert n_first == wire_ops.topic_offset_replay(first, {0: 5}).count()
    assert got.select(*want.columns).exceptAll(want).count() == 0
    assert want.exceptAll(got.select(*want.columns)).count() == 0
    assert os.path.isdir(local_os_path(replay.checkpoint("t")))


STREAM_SQL = [
    ("long_ride_alerts_stream", streams.long_ride_alerts_stream, streams.LONG_RIDE_ALERTS_STREAM_SQL),
    ("overdue_rides_stream", streams.overdue_rides_stream, streams.OVERDUE_RIDES_STREAM_SQL),
    ("cell_activity_stream", streams.cell_activity_stream, streams.CELL_ACTIVITY_STREAM_SQL),
    ("hourly_tips_stream", streams.hourly_tips_stream, streams.HOURLY_TIPS_STREAM_SQL),
    ("driver_event_counts_stream", streams.driver_event_counts_stream, streams.DRIVER_EVENT_COUNTS_STREAM_SQL),
]


@pytest.mark.parametrize("name,query,sql", STREAM_SQL, ids=[q[0] for q in STREAM_SQL])
def test_streams_match_reference_sql(spark, odd, name, query, sql):
    from tests.compare import assert_same
    assert_same(query(spark, odd), odd, sql)


def test_broken_off_merge_loses_no_row(spark, scratch, monkeypatch):
    import shutil
    from ridewatch.streaming.jobs import EventTableUpsert

    def rows(ids, minute):
        return spark.createDataFrame(
            [(i, True, T0 + dt.timedelta(minutes=minute), -74.0, 40.75, -73.9, 40.7, 1, 7, 7) for i in ids], SCHEMA)

    def breaks_off(self, stage):
        shutil.rmtree(scratch + "/t/ride_range=0")  # replaced partitions vanish before the new ones are in place
        raise RuntimeError("lost")

    EventTableUpsert(spark, scratch + "/t", range_size=100).merge(rows([1, 2, 150], 10))
    with monkeypatch.context() as m:
        m.setattr(EventTableUpsert, "_publish", breaks_off)
        with pytest.raises(RuntimeError):
            EventTableUpsert(spark, scratch + "/t", range_size=100).merge(rows([2, 3], 5))
    table = EventTableUpsert(spark, scratch + "/t", range_size=100)
    for batch in (rows([2, 3], 5), rows([1], 1), rows([4], 4)):
        table.merge(batch)
    got = sorted((r.ride_id, r.event_time.minute) for r in table.current().collect())
    assert got == [(1, 1), (2, 5), (3, 5), (4, 4), (150, 10)]


def test_a_group_of_rides_costs_few_state_calls():
    class Handle:
        """Stands in for Spark's state and counts how often it is asked."""
        calls, value, timers = 0, None, set()

        def getValueState(self, name, schema):
            return self

        def get(self):
            self.calls += 1
            return self.value

        def update(self, value):
            self.calls, self.value = self.calls + 1, value

        def registerTimer(self, at):
            self.calls += 1
            self.timers.add(at)

    handle, processor = Handle(), alerts.RideAlertProcessor()
    processor.init(handle)
    hour = 3_600_000_000
    rows = pd.DataFrame({"ride_id": [*range(1000)] * 2, "is_start": [True] * 1000 + [False] * 1000,
                         "t": [0] * 1000 + [(1 + i % 3) * hour for i in range(1000)]})
    got = pd.concat(processor.handleInputRows((0,), iter([rows[:700], rows[700:]]), None))
    assert sorted(got.ride_id) == [i for i in range(1000) if i % 3 == 2] and handle.calls <= 3


def test_events_reach_the_alert_state_in_bundles():
    events = pa.record_batch({"ride_group": [i % 4 for i in range(1000)] * 3, "ride_id": [*range(1000)] * 3,
                              "is_start": [True] * 2000 + [False] * 1000, "t": [*range(3000)]})
    repeated = pa.record_batch({"ride_group": [-1] * 5000, "ride_id": [0] * 5000, "is_start": [True] * 5000, "t": [*range(5000)]})
    got = {r["ride_group"]: r for batch in alerts.bundle_events(iter([events, repeated])) for r in batch.to_pylist()}
    assert sorted(got) == [-1, 0, 1, 2, 3] and sorted(got[-1]["t"]) == [0, 4999]
    for group in range(4):
        found = set(zip(got[group]["ride_id"], got[group]["is_start"], got[group]["t"], strict=True))
        assert found == {(t % 1000, t < 2000, t) for t in range(3000) if t % 4 == group}


def test_session_state_starts_small(spark, sf_tiny):
    plan = rollups.driver_sessions_stream(rides.tables.ride_events(spark, sf_tiny))._jdf.queryExecution().toString()
    assert "hll_sketch_agg" in plan and "approx_count_distinct" not in plan


def test_small_state_reserves_no_disk(spark, sf_tiny):
    import pathlib
    streams.rides_with_fares_stream(spark, sf_tiny)
    local = spark._jvm.org.apache.spark.util.Utils.getLocalDir(spark.sparkContext._jsc.sc().conf())
    reserved = [f.stat().st_blocks * 512 for f in pathlib.Path(local).rglob("MANIFEST-*")]
    assert reserved and max(reserved) < 1 << 20


def test_fare_join_holds_each_column_once(spark, sf_tiny):
    rides_in, fares_in = Replay(spark, "fare_join_rides"), Replay(spark, "fare_join_fares")
    out = rollups.rides_with_fares_stream(rides_in.table_stream(sf_tiny, "ride_events"), fares_in.table_stream(sf_tiny, "ride_fares"))
    node = out._jdf.queryExecution().analyzed()
    while node.nodeName() != "Join":
        node = node.children().head()
    assert (node.left().output().size(), node.right().output().size()) == (len(RIDE_EVENT_COLUMNS), len(FARE_COLUMNS))


def test_fare_join_with_empty_and_repeated_values(spark):
    def ride(i, minutes, lon=-74.0):
        return (i, True, T0 + dt.timedelta(minutes=minutes), lon, 40.75, None, None, None, 7, 7)

    def fare(i, minutes, kind="CSH"):
        return (i, 7, 7, T0 + dt.timedelta(minutes=minutes), kind, 1.0, 0.0, 9.0)

    events = spark.createDataFrame([ride(1, 0), ride(1, 0), ride(1, 0, None), ride(2, 0), ride(None, 0), (1, False, *ride(1, 0)[2:])], SCHEMA)
    paid = spark.createDataFrame([fare(1, 1), fare(1, 1), fare(1, 0, None), fare(2, 2), fare(None, 0)],
                                 "ride_id long, taxi_id long, driver_id long, start_time timestamp, payment_type string, tip float, tolls float, total_fare float")
    got = rollups.rides_with_fares_stream(events, paid).collect()
    # A missing id never pairs, and equal rows count once.
    assert sorted((r.ride.ride_id, r.ride.start_lon or 0, r.fare.payment_type or "") for r in got) == [
        (1, -74.0, ""), (1, -74.0, "CSH"), (1, 0, ""), (1, 0, "CSH")]


def _state_operations(spark, folder, operator):
    """Reads and writes of the state store while the whole event table passes ``operator``."""
    replay = Replay(spark, "state_operations")
    out = operator(replay.table_stream(folder, "ride_events"))
    q = out.writeStream.format("noop").option("checkpointLocation", replay.checkpoint("q")).start()
    run_until_idle(q)
    metrics = [op.customMetrics for p in q.recentProgress for op in p.stateOperators]
    return sum(m["rocksdbGetCount"] for m in metrics), sum(m["rocksdbPutCount"] for m in metrics)


def test_cell_windows_close_without_reading_state_again(spark, sf_tiny):
    reads, writes = _state_operations(spark, sf_tiny, rollups.cell_activity_stream)
    assert 0 < reads < writes, (reads, writes)


def test_deadline_join_reads_state_only_to_match(spark, sf_tiny):
    reads, writes = _state_operations(spark, sf_tiny, alerts.overdue_rides_stream)
    assert 0 < reads < 1.5 * writes, (reads, writes)
