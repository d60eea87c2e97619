"""Streaming queries over the ride tables, each run as a bounded replay.

Every function reads its table as a file stream, runs the streaming
operator with a checkpoint under the session's checkpoint directory, writes
to a Parquet sink, flushes pending event-time timers when the input ends,
and returns what the sink holds. On a cluster the same operators run
unchanged over a Kafka source and a long-lived sink.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewatch.plans import fares as fare_plans
from ridewatch.plans import rides as ride_plans
from ridewatch.plans.geo import _cell, _in_area
from ridewatch.schemas import RIDE_EVENT_COLUMNS, RIDE_EVENT_DDL, RIDE_TOPIC
from ridewatch.session import scratch_path
from ridewatch.sinks.topic import publish
from ridewatch.streaming import alerts, rollups
from ridewatch.streaming.history import EventDedup, RunningCounts, TripPublisher, arriving_rows
from ridewatch.streaming.replay import Replay, flush_with_markers, ride_event_markers, run_until_idle


def _alert_replay(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    replay = Replay(spark, name)
    source = replay.table_stream(folder, "ride_events", max_files)
    out = alerts.long_ride_alerts_stream(source)

    def start():
        return (out.writeStream.format("parquet").outputMode("append")
                .option("checkpointLocation", replay.checkpoint("alerts")).start(replay.output))

    flush_with_markers(replay, start, ride_event_markers(spark, source.schema, alerts.MARKER_RIDE_ID))
    got = spark.read.parquet(replay.output)
    return got.where(F.col("ride_id") != F.lit(alerts.MARKER_RIDE_ID)).select("ride_id").distinct()


def long_ride_alerts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship on a stream: ride ids alerted by the per-ride processor after a flush."""
    return _alert_replay(spark, folder, "long_ride_alerts_stream")


def long_ride_alerts_late(spark: SparkSession, folder: str) -> DataFrame:
    """The alert stream with late events processed like any others."""
    return _alert_replay(spark, folder, "long_ride_alerts_late")


def overdue_rides_stream(spark: SparkSession, folder: str) -> DataFrame:
    """STARTs without an END within two hours, from the JVM deadline join, after a flush."""
    replay = Replay(spark, "overdue_rides_stream")
    source = replay.table_stream(folder, "ride_events")
    out = alerts.overdue_rides_stream(source)

    def start():
        return (out.writeStream.format("parquet").outputMode("append")
                .option("checkpointLocation", replay.checkpoint("overdue")).start(replay.output))

    markers = ride_event_markers(spark, source.schema, alerts.MARKER_RIDE_ID)
    # The join needs a START and an END marker so that both sides' watermarks move.
    markers = [m.withColumn("is_start", F.lit(True)).unionByName(m.withColumn("is_start", F.lit(False)))
               for m in markers]
    flush_with_markers(replay, start, markers)
    got = spark.read.parquet(replay.output)
    return got.where(F.col("ride_id") != F.lit(alerts.MARKER_RIDE_ID)).select("ride_id").distinct()


def _append_replay(spark: SparkSession, name: str, out: DataFrame, replay: Replay, markers: list[DataFrame]) -> DataFrame:
    def start():
        return (out.writeStream.format("parquet").outputMode("append")
                .option("checkpointLocation", replay.checkpoint(name)).start(replay.output))

    flush_with_markers(replay, start, markers)
    return spark.read.parquet(replay.output)


def _fare_markers(spark: SparkSession, schema) -> list[DataFrame]:
    from ridewatch.streaming.replay import FLUSH_TIMES
    frames = []
    for t in FLUSH_TIMES:
        frames.append(spark.range(1).select(*[
            (F.lit(alerts.MARKER_RIDE_ID).cast(f.dataType) if f.name in ("ride_id", "taxi_id", "driver_id") else
             F.lit(t).cast(f.dataType) if f.name == "start_time" else
             F.lit(0).cast(f.dataType) if f.name in ("tip", "tolls", "total_fare") else
             F.lit(None).cast(f.dataType)).alias(f.name) for f in schema.fields]))
    return frames


def _run_batches(spark: SparkSession, folder: str, table: str, job, base: str, max_files: int | None) -> None:
    """Feed a table to a micro-batch job in order of arrival, as far as its checkpoint under ``base`` hasn't read it."""
    rows = arriving_rows(spark, folder, table, max_files)
    run_until_idle(rows.writeStream.foreachBatch(job.foreach_batch).option("checkpointLocation", f"{base}/checkpoint").start())


def dedup_ride_events_stream(spark: SparkSession, folder: str, base: str | None = None, max_files: int | None = None) -> DataFrame:
    """First arrival of each ride and side on the event stream, keys remembered for 24 h of event time.

    ``base`` holds the job's state and result; a run with the same one goes on where the last one stopped.
    """
    base = base or scratch_path(spark, "dedup_ride_events_stream")
    _run_batches(spark, folder, "ride_events", EventDedup(spark, base), base, max_files)
    return spark.read.schema(RIDE_EVENT_DDL).parquet(f"{base}/output").select(*RIDE_EVENT_COLUMNS)


def driver_running_counts_stream(spark: SparkSession, folder: str, base: str | None = None, max_files: int | None = None) -> DataFrame:
    """Every event of the stream with its driver's event total after it, in order of arrival.

    ``base`` holds the job's state and result; a run with the same one goes on counting where the last one stopped.
    """
    base = base or scratch_path(spark, "driver_running_counts_stream")
    _run_batches(spark, folder, "ride_events", RunningCounts(spark, base), base, max_files)
    return spark.read.parquet(f"{base}/output").select("driver_id", "ride_id", "is_start", "event_time", "running_count")


def ride_publisher_stream(spark: SparkSession, folder: str, base: str | None = None, max_files: int | None = None,
                          bootstrap_servers: str | None = None, finish: bool = True) -> DataFrame:
    """Publish trips to the ride topic as they come in, each END once the stream's time has reached it.

    ``finish`` sends the ENDs still waiting when the input has been read; without it a
    later run with the same ``base`` goes on from there. Without Kafka servers the topic is a folder
    under ``base``, whose messages are returned.
    """
    base = base or scratch_path(spark, "ride_publisher_stream")
    topic = f"{base}/topic"
    publisher = TripPublisher(spark, f"{base}/state", lambda messages: publish(
        messages, RIDE_TOPIC, bootstrap_servers, None if bootstrap_servers else topic))
    _run_batches(spark, folder, "trips", publisher, base, max_files)
    if finish:
        publisher.finish()
    return spark.createDataFrame([], "topic string, msg_key binary, msg_value binary") if bootstrap_servers else spark.read.parquet(topic)


def hourly_tips_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly tip totals per driver on the fare stream, windows emitted once closed."""
    replay = Replay(spark, "hourly_tips_stream")
    source = replay.table_stream(folder, "ride_fares")
    got = _append_replay(spark, "tips", rollups.hourly_tips_stream(source), replay, _fare_markers(spark, source.schema))
    return got.where(F.col("driver_id") != F.lit(alerts.MARKER_RIDE_ID))


def driver_sessions_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Work sessions per driver on the event stream, each emitted once closed."""
    replay = Replay(spark, "driver_sessions_stream")
    source = replay.table_stream(folder, "ride_events")
    return _append_replay(spark, "sessions", rollups.driver_sessions_stream(source), replay,
                          ride_event_markers(spark, source.schema, alerts.MARKER_RIDE_ID))


def cell_activity_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Departures and arrivals per cell in 15-minute windows on the event stream."""
    replay = Replay(spark, "cell_activity_stream")
    source = replay.table_stream(folder, "ride_events")
    return _append_replay(spark, "cells", rollups.cell_activity_stream(source), replay,
                          ride_event_markers(spark, source.schema, alerts.MARKER_RIDE_ID))


def rides_with_fares_stream(spark: SparkSession, folder: str) -> DataFrame:
    """START events paired with fares as both arrive on streams."""
    rides = Replay(spark, "rides_with_fares_stream")
    fares = Replay(spark, "rides_with_fares_stream_fares", base=rides.base + "/fares")
    ev = rides.table_stream(folder, "ride_events")
    fa = fares.table_stream(folder, "ride_fares")
    out = rollups.rides_with_fares_stream(ev, fa)

    def start():
        return (out.writeStream.format("parquet").outputMode("append")
                .option("checkpointLocation", rides.checkpoint("pairs")).start(rides.output))

    ev_markers = [m.withColumn("is_start", F.lit(True)) for m in ride_event_markers(spark, ev.schema, alerts.MARKER_RIDE_ID)]
    fa_markers = _fare_markers(spark, fa.schema)
    q = start()
    try:
        q.processAllAvailable()
        for em, fm in zip(ev_markers, fa_markers):
            rides.add_markers(em)
            fares.add_markers(fm)
            q.processAllAvailable()
    finally:
        q.stop()
    if q.exception() is not None:
        raise q.exception()
    got = spark.read.parquet(rides.output)
    return got.where(F.col("ride.ride_id") != F.lit(alerts.MARKER_RIDE_ID))


def _counts_run(spark: SparkSession, folder: str, name: str, printed: bool = False) -> DataFrame:
    replay = Replay(spark, name)
    source = replay.table_stream(folder, "ride_events")
    counts = rollups.driver_event_counts_stream(source)
    out_path = replay.output

    def emit(batch: DataFrame, batch_id: int) -> None:
        if printed:
            batch.foreach(lambda r: print(f"{r.driver_id}\t{r.event_count}"))
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(out_path)

    q = (counts.writeStream.outputMode("update").foreachBatch(emit)
         .option("checkpointLocation", replay.checkpoint("counts")).start())
    run_until_idle(q)
    updates = spark.read.parquet(out_path)
    return updates.groupBy("driver_id").agg(F.max_by("event_count", "batch_id").alias("event_count"))


def driver_event_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Per-driver event totals kept up to date on the event stream; the last total per driver."""
    return _counts_run(spark, folder, "driver_event_counts_stream")


def driver_ride_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """The running per-driver count job: each task prints its updated totals of a micro-batch
    to its console; the job returns the final total per driver."""
    return _counts_run(spark, folder, "driver_ride_count_job", printed=True)


def _alert_job(spark: SparkSession, folder: str, name: str, url: str | None, table: str | None):
    from ridewatch.sinks.tables import create_alarm_table
    from ridewatch.sources import tables
    from ridewatch.streaming.jobs import AlertJob
    replay = Replay(spark, name)
    messages = replay.table_stream(folder, "ride_messages")
    if url is None and table is None:
        table = f"taxi_alarm_{uuid.uuid4().hex[:12]}"
        create_alarm_table(spark, table)
        tables.taxi_alarm(spark, folder).select("rideid").write.insertInto(table)
    return replay, messages, AlertJob(replay, messages, url, table=table)


def long_ride_alert_job(spark: SparkSession, folder: str, url: str | None = None, table: str | None = None) -> DataFrame:
    """Flagship job: ride topic as a stream, decoded, alerted and appended to the alert table.

    The alert table is reached over JDBC with ``url``, or is the catalog table
    ``table``. Without either it is a new catalog table ``taxi_alarm_<id>`` in the
    warehouse, which all executors share, seeded with the stored ``taxi_alarm``
    rows. Returns the alerted ride ids.
    """
    from ridewatch.streaming.jobs import message_markers
    replay, messages, job = _alert_job(spark, folder, "long_ride_alert_job", url, table)
    job.run_available(message_markers(spark, messages.schema))
    return job.alerts()


def long_ride_alerts_resume(spark: SparkSession, folder: str, url: str | None = None, table: str | None = None) -> DataFrame:
    """The alert job stopped after its first run over the topic and restarted from its
    checkpoint: rides left open at the stop still alert after the restart, none twice.
    The alert table is chosen as in ``long_ride_alert_job``."""
    from ridewatch.streaming.jobs import AlertJob, message_markers
    replay, messages, job = _alert_job(spark, folder, "long_ride_alerts_resume", url, table)
    job.run_available()
    restarted = AlertJob(replay, messages, job.jdbc_url, table=job.table)
    restarted.run_available(message_markers(spark, messages.schema))
    return restarted.alerts()


def ride_event_table_upsert(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Stream ride events into a table keyed by ride and side, keeping the earliest event."""
    from ridewatch.streaming.jobs import EventTableUpsert
    replay = Replay(spark, "ride_event_table_upsert")
    source = replay.table_stream(folder, "ride_events")
    table = EventTableUpsert(spark, output or f"{replay.base}/table")
    q = (source.writeStream.foreachBatch(table.foreach_batch)
         .option("checkpointLocation", replay.checkpoint("upsert")).start())
    run_until_idle(q)
    stored = table.current()
    return spark.createDataFrame([], source.schema) if stored is None else stored


# With the whole table in one micro-batch nothing is late, so the streams
# return what these table queries state.
LONG_RIDE_ALERTS_STREAM_SQL = ride_plans.LONG_RIDE_ALERTS_SQL
HOURLY_TIPS_STREAM_SQL = fare_plans.HOURLY_TIPS_SQL
DRIVER_EVENT_COUNTS_STREAM_SQL = ride_plans.DRIVER_EVENT_COUNTS_SQL

OVERDUE_RIDES_STREAM_SQL = """
WITH s AS (SELECT ride_id, min(event_time) AS st FROM ride_events WHERE is_start GROUP BY ride_id)
SELECT ride_id FROM s
WHERE NOT EXISTS (
  SELECT 1 FROM ride_events e
  WHERE NOT e.is_start AND e.ride_id = s.ride_id
    AND epoch_us(e.event_time) - epoch_us(s.st) BETWEEN -86400000000 AND 7200000000)"""

CELL_ACTIVITY_STREAM_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM ride_events),
a AS (SELECT event_time, {_cell('start_lon', 'start_lat')} AS cell, 1 AS dep, 0 AS arr FROM d
      WHERE is_start AND {_in_area('start_lon', 'start_lat')}
      UNION ALL
      SELECT event_time, {_cell('end_lon', 'end_lat')}, 0, 1 FROM d
      WHERE NOT is_start AND {_in_area('end_lon', 'end_lat')})
SELECT make_timestamp(epoch_us(event_time) // 900000000 * 900000000) AS window_start,
       make_timestamp(epoch_us(event_time) // 900000000 * 900000000 + 900000000) AS window_end,
       cell, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals
FROM a GROUP BY 1, 2, 3"""
