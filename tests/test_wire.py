import datetime as dt
import json
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ridewatch.operators import text, wire as wire_ops
from ridewatch.plans import wire
from tests.compare import assert_same, duck

T0 = dt.datetime(2020, 1, 1, 12, 0, 20, tzinfo=dt.timezone.utc)
GOOD = ('{"rideId":1,"isStart":true,"eventTime":1577880020.000000000,"startLon":-74.0,"startLat":40.75,'
        '"endLon":-73.75,"endLat":40.75,"passengerCnt":2,"taxiId":7,"driverId":7}')


def _messages(spark, payloads):
    rows = [(0, i, T0, "taxi-event", None, None if p is None else (p if isinstance(p, bytes) else p.encode()))
            for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, append_time timestamp, topic string, "
                                       "msg_key binary, msg_value binary")


def _variant(**changes):
    body = json.loads(GOOD)
    for k, v in changes.items():
        if v is ...:
            body.pop(k)
        else:
            body[k] = v
    return json.dumps(body)


def test_decode_vectors(spark):
    payloads = [
        GOOD,
        GOOD.replace("1577880020.000000000", "1577880020"),
        GOOD.replace("1577880020.000000000", '"2020-01-01T12:00:20Z"'),
        GOOD.replace("1577880020.000000000", "1577880020.123456789"),
        _variant(note="extra field ü"),
        _variant(passengerCnt=...),
        _variant(startLon="NaN"),
        "{\n  " + GOOD[1:].replace(",", ",\n  "),
    ]
    got = wire_ops.ingest_ride_json(_messages(spark, payloads)).orderBy("kafka_offset").collect()
    assert len(got) == len(payloads)
    for r in got:
        assert r.ride_id == 1 and r.is_start is True and r.driver_id == 7
    times = [r.event_time.replace(tzinfo=dt.timezone.utc) for r in got]
    assert times[0] == T0 and times[1] == T0 and times[2] == T0
    assert times[3] == T0 + dt.timedelta(microseconds=123456)
    assert got[5].passenger_cnt == 0
    assert got[6].start_lon != got[6].start_lon


def test_reject_vectors_and_partition_law(spark):
    # Deliberately broken payloads, made up for this test.
    bad = [None, b"", b"\xff\xfe{}", "ping", "[]", "null", GOOD[:40], _variant(rideId=...), _variant(isStart=...),
           _variant(eventTime=...), _variant(rideId="R-123"), _variant(rideId=None), _variant(isStart="true"),
           _variant(eventTime="yesterday"), _variant(startLat="north"), _variant(taxiId=1.5), _variant(RideId=1, rideId=...)]
    msgs = _messages(spark, [GOOD] + bad)
    good = wire_ops.ingest_ride_json(msgs)
    rejects = wire_ops.ingest_rejects(msgs)
    assert [r.kafka_offset for r in good.collect()] == [0]
    rej = rejects.collect()
    assert sorted(r.kafka_offset for r in rej) == list(range(1, len(bad) + 1))
    assert all(r.reason for r in rej)


def test_topic_decode_is_a_partition(spark, sf_small):
    good = wire.ingest_ride_json(spark, sf_small).select("kafka_partition", "kafka_offset")
    rej = wire.ingest_rejects(spark, sf_small).select("kafka_partition", "kafka_offset")
    total = spark.read.parquet(sf_small + "/ride_messages.parquet").count()
    assert good.count() + rej.count() == total
    assert good.union(rej).distinct().count() == total


def test_export_then_ingest_round_trip(spark, odd):
    events = spark.read.parquet(odd + "/ride_events.parquet")
    enc = wire_ops.export_ride_json(events)
    msgs = enc.select(F.lit(0).alias("kafka_partition"), F.monotonically_increasing_id().alias("kafka_offset"),
                      F.current_timestamp().alias("append_time"), F.lit("taxi-event").alias("topic"),
                      F.lit(None).cast("binary").alias("msg_key"), F.col("value").alias("msg_value"))
    back = wire_ops.ingest_ride_json(msgs).drop("kafka_partition", "kafka_offset")
    filled = events.select("ride_id", "is_start", "event_time",
                           *[F.coalesce(c, F.lit(0).cast(t)).alias(c) for c, t in
                             [("start_lon", "float"), ("start_lat", "float"), ("end_lon", "float"), ("end_lat", "float"),
                              ("passenger_cnt", "smallint"), ("taxi_id", "long"), ("driver_id", "long")]])
    assert back.count() == events.count()
    assert back.exceptAll(filled).count() == 0 and filled.exceptAll(back).count() == 0


def test_late_events_brute_force(spark, sf_small):
    got = wire.late_events(spark, sf_small).toPandas()
    dec = wire.ingest_ride_json(spark, sf_small).join(
        spark.read.parquet(sf_small + "/ride_messages.parquet").select("kafka_partition", "kafka_offset", "append_time"),
        ["kafka_partition", "kafka_offset"]).toPandas()
    dec = dec.sort_values(["append_time", "kafka_partition", "kafka_offset"]).reset_index(drop=True)
    dec["max_before"] = dec["event_time"].cummax().shift(1)
    lat = (dec["max_before"] - dec["event_time"]).dt.total_seconds()
    want = dec[lat > 60]
    assert sorted(zip(got.kafka_partition, got.kafka_offset)) == sorted(zip(want.kafka_partition, want.kafka_offset))
    assert len(want) > 0


def test_message_delay_stats_brute_force(spark, sf_small):
    got = wire.message_delay_stats(spark, sf_small).toPandas().set_index(["kafka_partition", "hour"]).sort_index()
    msgs = spark.read.parquet(sf_small + "/ride_messages.parquet").toPandas()
    dec = wire.ingest_ride_json(spark, sf_small).toPandas()
    m = msgs.merge(dec[["kafka_partition", "kafka_offset", "event_time"]], how="left", on=["kafka_partition", "kafka_offset"])
    m["hour"] = m["append_time"].dt.floor("h")
    m["delay"] = (m["append_time"] - m["event_time"]).dt.total_seconds()
    g = m.groupby(["kafka_partition", "hour"])
    want = pd.DataFrame({"messages": g["event_time"].count(), "max_delay_s": g["delay"].max(),
                         "late_messages": g["delay"].apply(lambda s: int((s > 60).sum())),
                         "rejects": g["event_time"].apply(lambda s: int(s.isna().sum()))})
    assert len(got) == len(want)
    assert list(got["messages"]) == list(want["messages"])
    assert list(got["rejects"]) == list(want["rejects"])
    assert list(got["late_messages"]) == list(want["late_messages"])


def test_line_vectors(spark):
    ride = spark.createDataFrame([(1, True, T0, -74.0, 40.75, -73.75, 40.75, 2, 7, 7),
                                  (2, False, T0 + dt.timedelta(microseconds=123000), 1e-4, None, 1e7, 0.0, None, 7, 7)],
                                 "ride_id long, is_start boolean, event_time timestamp, start_lon float, start_lat float, "
                                 "end_lon float, end_lat float, passenger_cnt smallint, taxi_id long, driver_id long")
    lines = [r.line for r in text.export_ride_lines(ride).collect()]
    assert lines == ["1,START,2020-01-01T12:00:20Z,-74.0,40.75,-73.75,40.75,2,7,7",
                     "2,END,2020-01-01T12:00:20.123Z,1.0E-4,null,1.0E7,0.0,null,7,7"]
    fare = spark.createDataFrame([(1, 7, 7, T0 + dt.timedelta(microseconds=5), "CASH", 5.0, 0.0, 38.0)],
                                 "ride_id long, taxi_id long, driver_id long, start_time timestamp, payment_type string, "
                                 "tip float, tolls float, total_fare float")
    assert [r.line for r in text.export_fare_lines(fare).collect()] == \
        ["1,7,7,2020-01-01T12:00:20.000005Z,CASH,5.0,0.0,38.0"]
    pair = text.export_ride_fare_lines(ride, fare).collect()
    assert [r.line for r in pair] == ["<1,START,2020-01-01T12:00:20Z,-74.0,40.75,-73.75,40.75,2,7,7 / "
                                      "1,7,7,2020-01-01T12:00:20.000005Z,CASH,5.0,0.0,38.0>"]


def test_line_exports_write_folders(spark, sf_tiny, scratch):
    n = spark.read.parquet(sf_tiny + "/ride_events.parquet").count()
    assert wire.export_ride_lines(spark, sf_tiny, output=scratch + "/r").count() == n
    nf = spark.read.parquet(sf_tiny + "/ride_fares.parquet").count()
    assert wire.export_fare_lines(spark, sf_tiny, output=scratch + "/f").count() == nf
    pairs = duck(sf_tiny, "SELECT count(*) AS n FROM ride_events e JOIN ride_fares f USING (ride_id) WHERE e.is_start")
    assert wire.export_ride_fare_lines(spark, sf_tiny, output=scratch + "/p").count() == pairs["n"][0]


@pytest.mark.parametrize("which", ["sf_small", "odd"])
def test_alarm_queries_match_reference_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(wire.alarm_table_reconcile(spark, folder), folder, wire.ALARM_TABLE_RECONCILE_SQL)
    assert_same(wire.alarm_table_merge(spark, folder), folder, wire.ALARM_TABLE_MERGE_SQL)
    assert_same(wire.topic_offset_replay(spark, folder), folder, wire.TOPIC_OFFSET_REPLAY_SQL)


def test_jdbc_sink_appends_every_alert(spark, sf_tiny):
    assert_same(wire.alerts_jdbc_sink(spark, sf_tiny), sf_tiny, wire.ALERTS_JDBC_SINK_SQL)


def test_topic_ingest_job(spark, sf_small, scratch):
    events = wire.topic_ingest_job(spark, sf_small, output=scratch + "/landed")
    rejects = spark.read.parquet(scratch + "/landed/rejects")
    total = spark.read.parquet(sf_small + "/ride_messages.parquet").count()
    assert events.count() + rejects.count() == total
    assert any(p.startswith("event_date=") for p in os.listdir(scratch + "/landed/events"))
    assert "event_date" in events.columns


def test_offset_replay_from_offsets(spark, sf_small):
    msgs = spark.read.parquet(sf_small + "/ride_messages.parquet")
    got = wire_ops.topic_offset_replay(msgs, {0: 10, 1: 5})
    want = msgs.where("(kafka_partition = 0 AND kafka_offset >= 10) OR (kafka_partition = 1 AND kafka_offset >= 5) "
                      "OR kafka_partition NOT IN (0, 1)")
    assert got.count() == want.count()


def _java_shortest(x):
    """Shortest round-trip text of a float32 in Java's layout, from NumPy's shortest digits."""
    import numpy as np
    if x is None:
        return "null"
    x = np.float32(x)
    if np.isnan(x):
        return "NaN"
    if np.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if np.signbit(x) else "0.0"
    if 1e-3 <= abs(float(x)) < 1e7:
        s = np.format_float_positional(x, unique=True, trim="0")
        return s if not s.endswith(".") else s + "0"
    m, e = np.format_float_scientific(x, unique=True, trim="0", exp_digits=1).split("e")
    m = m if not m.endswith(".") else m + "0"
    return f"{m}E{int(e)}"


def _random_floats():
    import numpy as np
    rng = np.random.default_rng(11)
    r = rng.standard_normal(5000).astype(np.float32) * np.float32(10) ** rng.integers(-8, 12, 5000).astype(np.float32)
    return [float(v) for v in r] + [1e7, 12345678.0, 3.4028235e38, 1e-4, 0.0, -0.0, 123.0, float("nan"), None]


def test_float_text_is_shortest(spark):
    from ridewatch.functions.textfmt import float_text
    vals = _random_floats()
    got = [r.s for r in spark.createDataFrame([(v,) for v in vals], "v float").select(float_text("v").alias("s")).collect()]
    assert got == [_java_shortest(v) for v in vals]


def test_json_round_trip_of_random_floats(spark):
    vals = [v for v in _random_floats() if v is not None]
    rows = [(i, i % 2 == 0, T0, v, v, -v, v, 1, 7, 7) for i, v in enumerate(vals)]
    events = spark.createDataFrame(rows, "ride_id long, is_start boolean, event_time timestamp, start_lon float, "
                                         "start_lat float, end_lon float, end_lat float, passenger_cnt smallint, "
                                         "taxi_id long, driver_id long")
    msgs = wire_ops.export_ride_json(events).select(
        F.lit(0).alias("kafka_partition"), F.monotonically_increasing_id().alias("kafka_offset"),
        F.col("value").alias("msg_value"))
    back = wire_ops.ingest_ride_json(msgs).drop("kafka_partition", "kafka_offset")
    assert back.count() == events.count()
    assert back.exceptAll(events).count() == 0 and events.exceptAll(back).count() == 0


def test_partition_watermark_lag_brute_force(spark, sf_small):
    got = wire.partition_watermark_lag(spark, sf_small).toPandas()
    dec = wire.ingest_ride_json(spark, sf_small).join(
        spark.read.parquet(sf_small + "/ride_messages.parquet").select("kafka_partition", "kafka_offset", "append_time"),
        ["kafka_partition", "kafka_offset"]).toPandas()
    dec["minute"] = dec["append_time"].dt.floor("min")
    per = dec.groupby(["kafka_partition", "minute"])["event_time"].max().reset_index()
    per = per.sort_values("minute")
    per["partition_max"] = per.groupby("kafka_partition")["event_time"].cummax()
    topic = per.groupby("minute")["event_time"].max().cummax().rename("topic_max")
    want = per.join(topic, on="minute")
    want["lag_s"] = (want["topic_max"] - want["partition_max"]).dt.total_seconds()
    got = got.sort_values(["kafka_partition", "minute"]).reset_index(drop=True)
    want = want.sort_values(["kafka_partition", "minute"]).reset_index(drop=True)
    assert len(got) == len(want)
    assert (got["lag_s"].round(6) == want["lag_s"].round(6)).all()
    assert (got["lag_s"] >= 0).all()


def test_payload_is_one_object(spark):
    """Payloads made up for the test: text around a good object decides whether it decodes."""
    good = '{"rideId": 1, "isStart": true, "eventTime": 1709510400}'
    payloads = {good: True, f"\n\t {good} \n": True, f"{good} junk": False, f"{good}}}": False, f"{good},{good}": False,
                f"{good} {good}": False, f"[{good}]": False, f'{good},"end of payload"': False, "null": False, "7": False}
    for text, decodes in payloads.items():
        assert (wire_ops.ingest_ride_json(_messages(spark, [text])).count() == 1) == decodes, text
