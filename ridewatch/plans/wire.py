"""Topic, export and alert-table queries over ``ride_messages``, ``ride_events``,
``ride_fares``, ``trips`` and ``taxi_alarm``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridewatch.operators import alarm, pairing, text, wire
from ridewatch.schemas import RIDE_TOPIC
from ridewatch.session import scratch_path
from ridewatch.sinks import jdbc
from ridewatch.sinks.tables import write_partitioned
from ridewatch.sinks.text import write_lines
from ridewatch.sinks.topic import publish
from ridewatch.sources import tables


def ingest_ride_json(spark: SparkSession, folder: str) -> DataFrame:
    """Typed ride events decoded from the ride topic's JSON payloads."""
    return wire.ingest_ride_json(tables.ride_messages(spark, folder))


def ingest_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Ride-topic messages that do not decode, with a reason."""
    return wire.ingest_rejects(tables.ride_messages(spark, folder))


def export_ride_json(spark: SparkSession, folder: str) -> DataFrame:
    """Ride events encoded as JSON payloads."""
    return wire.export_ride_json(tables.ride_events(spark, folder))


def ride_publisher_job(spark: SparkSession, folder: str, output: str | None = None,
                       bootstrap_servers: str | None = None) -> DataFrame:
    """Publish every trip's START and END as keyless JSON messages to topic taxi-event.

    Without Kafka servers the topic is a Parquet folder under the checkpoint
    directory; the messages written are returned.
    """
    messages = wire.ride_messages_from_trips(tables.trips(spark, folder))
    if bootstrap_servers:
        publish(messages, RIDE_TOPIC, bootstrap_servers=bootstrap_servers)
        return messages
    path = output or scratch_path(spark, "taxi-event-topic")
    publish(messages, RIDE_TOPIC, folder=path)
    return spark.read.parquet(path)


def topic_offset_replay(spark: SparkSession, folder: str, starting_offsets: dict[int, int] | None = None) -> DataFrame:
    """The ride topic from given offsets per partition, or from the earliest."""
    return wire.topic_offset_replay(tables.ride_messages(spark, folder), starting_offsets)


TOPIC_OFFSET_REPLAY_SQL = "SELECT kafka_partition, kafka_offset, append_time, msg_value FROM ride_messages"


def late_events(spark: SparkSession, folder: str) -> DataFrame:
    """Topic messages arriving over 60 s behind the largest earlier event time."""
    return wire.late_events(tables.ride_messages(spark, folder))


def message_delay_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly event-to-broker delay per topic partition."""
    return wire.message_delay_stats(tables.ride_messages(spark, folder))


def topic_ingest_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Land the topic as an event table partitioned by event date, and quarantine rejects.

    Writes ``<output>/events`` (partitioned by ``event_date``) and
    ``<output>/rejects``; returns the event table as written. Payloads are
    parsed once: a slim projection (keys, reason, the raw bytes of rejects and
    the decoded fields of good rows) is kept on disk for the two writes and
    released afterwards; lost blocks are recomputed from the topic.
    """
    from pyspark import StorageLevel
    from pyspark.sql import functions as F
    from ridewatch.functions import wire as wire_format
    from ridewatch.functions.timeutil import utc_date
    base = output or scratch_path(spark, "topic_ingest")
    classified = wire.classify(tables.ride_messages(spark, folder))
    good = F.col("reason").isNull()
    slim = classified.select(
        "kafka_partition", "kafka_offset", "reason",
        F.when(~good, F.col("msg_value")).alias("raw"),
        *wire_format.decoded_columns()).persist(StorageLevel.DISK_ONLY)
    try:
        slim.where(~good).select("kafka_partition", "kafka_offset", "raw", "reason") \
            .write.mode("overwrite").parquet(f"{base}/rejects")
        events = slim.where(good).select(*wire.DECODED_COLUMNS)
        written = write_partitioned(events, f"{base}/events", "event_date", "event_time")
    finally:
        slim.unpersist()
    return written.withColumn("event_date", utc_date("event_time"))


def export_ride_lines(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Ride events as comma-joined text lines, written to a text folder."""
    lines = text.export_ride_lines(tables.ride_events(spark, folder))
    return write_lines(lines, output or scratch_path(spark, "ride_lines"))


def export_fare_lines(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Fares as comma-joined text lines, written to a text folder."""
    lines = text.export_fare_lines(tables.ride_fares(spark, folder))
    return write_lines(lines, output or scratch_path(spark, "fare_lines"))


def export_ride_fare_lines(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Each START with each of its fares as ``<ride / fare>`` lines, written to a text folder."""
    lines = text.export_ride_fare_lines(tables.ride_events(spark, folder), tables.ride_fares(spark, folder))
    return write_lines(lines, output or scratch_path(spark, "ride_fare_lines"))


_ALERTS = """
    SELECT ride_id FROM (
      SELECT ride_id, min(CASE WHEN is_start THEN event_time END) AS s,
             min(CASE WHEN NOT is_start THEN event_time END) AS e
      FROM ride_events GROUP BY ride_id) p
    WHERE s IS NOT NULL AND (e IS NULL OR epoch_us(e) - epoch_us(s) > 7200000000)"""

_TRIM = "regexp_replace(rideid, '^\\s+|\\s+$', '', 'g')"


def alarm_table_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Stored alert ids compared with alerts recomputed from the events."""
    events = tables.ride_events(spark, folder)
    return alarm.reconcile(tables.taxi_alarm(spark, folder), pairing.long_ride_alerts(events))


ALARM_TABLE_RECONCILE_SQL = f"""
WITH a AS ({_ALERTS}),
t AS (SELECT {_TRIM} AS rideid FROM taxi_alarm),
p AS (SELECT rideid, CASE WHEN regexp_matches(rideid, '^[+-]?[0-9]+$') THEN TRY_CAST(rideid AS BIGINT) END AS ride_id FROM t),
s AS (SELECT ride_id, count(*) AS stored_count, min(rideid) AS rideid FROM p WHERE ride_id IS NOT NULL GROUP BY ride_id),
j AS (SELECT coalesce(a.ride_id, s.ride_id) AS ride_id, s.rideid, a.ride_id IS NOT NULL AS expected,
             coalesce(s.stored_count, 0) AS stored_count
      FROM a FULL OUTER JOIN s ON a.ride_id = s.ride_id)
SELECT ride_id, rideid,
       CASE WHEN expected AND stored_count = 0 THEN 'missing' WHEN NOT expected THEN 'extra' ELSE 'duplicate' END AS status,
       stored_count
FROM j WHERE (expected AND stored_count = 0) OR NOT expected OR stored_count > 1
UNION ALL
SELECT CAST(NULL AS BIGINT), rideid, 'invalid', count(*) FROM p WHERE ride_id IS NULL GROUP BY rideid"""


def alarm_table_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The alert table after an idempotent merge of the recomputed alerts."""
    events = tables.ride_events(spark, folder)
    return alarm.merged(tables.taxi_alarm(spark, folder), pairing.long_ride_alerts(events))


ALARM_TABLE_MERGE_SQL = f"""
WITH a AS ({_ALERTS})
SELECT rideid FROM taxi_alarm
UNION ALL
SELECT CAST(ride_id AS VARCHAR) FROM a
WHERE CAST(ride_id AS VARCHAR) NOT IN (SELECT {_TRIM} FROM taxi_alarm)"""


def alarm_ride_details(spark: SparkSession, folder: str) -> DataFrame:
    """Driver, taxi, pick-up point, times and duration of every ride in the alert table."""
    return alarm.ride_details(tables.taxi_alarm(spark, folder), tables.ride_events(spark, folder))


ALARM_RIDE_DETAILS_SQL = f"""
WITH t AS (SELECT DISTINCT TRY_CAST(x AS BIGINT) AS ride_id FROM (SELECT {_TRIM} AS x FROM taxi_alarm)
           WHERE regexp_matches(x, '^[+-]?[0-9]+$') AND TRY_CAST(x AS BIGINT) IS NOT NULL),
s AS (SELECT *, row_number() OVER (PARTITION BY ride_id ORDER BY event_time, driver_id, taxi_id, start_lon NULLS LAST, start_lat NULLS LAST) AS rn
      FROM ride_events WHERE is_start),
e AS (SELECT ride_id, min(event_time) AS end_time FROM ride_events WHERE NOT is_start GROUP BY ride_id)
SELECT t.ride_id, driver_id, taxi_id, event_time AS start_time, end_time, (epoch_us(end_time) - epoch_us(event_time)) / 6e7 AS minutes,
       start_lon, start_lat
FROM t LEFT JOIN (SELECT * FROM s WHERE rn = 1) s ON s.ride_id = t.ride_id LEFT JOIN e ON e.ride_id = t.ride_id"""


def alerts_jdbc_sink(spark: SparkSession, folder: str, url: str | None = None) -> DataFrame:
    """Append recomputed alerts to the alert table over JDBC and return the table's content.

    Without ``url`` an embedded Derby database under the checkpoint directory
    stands in for the alert database, seeded with the stored ``taxi_alarm`` rows.
    """
    events = tables.ride_events(spark, folder)
    alerts = pairing.long_ride_alerts(events)
    if url is None:
        url = jdbc.derby_url(scratch_path(spark, "alarm-db"))
        stored = tables.taxi_alarm(spark, folder)
        (stored.select("rideid").write.format("jdbc").mode("append").option("url", url)
            .option("dbtable", "taxi_alarm").option("createTableColumnTypes", "rideid VARCHAR(255)").save())
    jdbc.append_alerts(alerts, url)
    return jdbc.read_table(spark, url)


ALERTS_JDBC_SINK_SQL = f"""
WITH a AS ({_ALERTS})
SELECT rideid FROM taxi_alarm UNION ALL SELECT CAST(ride_id AS VARCHAR) FROM a"""


def partition_watermark_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition and minute, how far its event time trails the whole topic."""
    return wire.partition_watermark_lag(tables.ride_messages(spark, folder))
