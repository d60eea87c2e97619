"""Command line for the long-running jobs.

    python -m ridewatch alerts --bootstrap-servers HOST:9092 --jdbc-url URL --output PATH
    python -m ridewatch publish --trips PATH --bootstrap-servers HOST:9092
    python -m ridewatch ride-count --bootstrap-servers HOST:9092
    python -m ridewatch replay-alerts --folder PATH

``alerts`` reads the ride topic from the earliest offset (or its checkpoint),
decodes it, keeps rejects under ``<output>/rejects``, alerts on long rides and
appends alert ids to the JDBC table ``taxi_alarm``, checkpointing under
``<output>/checkpoints``. ``publish`` sends every trip of a trips table as
START and END messages. ``ride-count`` prints running event counts per driver.
``replay-alerts`` runs the alert stream over the ``ride_events`` table of a
folder and prints the alerted ride ids.
"""

from __future__ import annotations

import argparse
import sys

from ridewatch.schemas import RIDE_TOPIC
from ridewatch.sources.topic import DEFAULT_BOOTSTRAP


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="ridewatch")
    sub = p.add_subparsers(dest="command", required=True)
    a = sub.add_parser("alerts", help="ride topic to alert table, running until stopped")
    a.add_argument("--bootstrap-servers", default=DEFAULT_BOOTSTRAP)
    a.add_argument("--topic", default=RIDE_TOPIC)
    a.add_argument("--jdbc-url", required=True)
    a.add_argument("--jdbc-user")
    a.add_argument("--jdbc-password")
    a.add_argument("--output", required=True, help="shared folder for checkpoints, rejects and alert batches")
    a.add_argument("--idempotent", action="store_true", help="insert only ids not stored yet")
    pub = sub.add_parser("publish", help="trips table to the ride topic")
    pub.add_argument("--trips", required=True, help="folder holding trips.parquet")
    pub.add_argument("--bootstrap-servers", default=DEFAULT_BOOTSTRAP)
    pub.add_argument("--topic", default=RIDE_TOPIC)
    pub.add_argument("--key-by-ride", action="store_true")
    rc = sub.add_parser("ride-count", help="running event count per driver, printed")
    rc.add_argument("--bootstrap-servers", default=DEFAULT_BOOTSTRAP)
    rc.add_argument("--topic", default=RIDE_TOPIC)
    rc.add_argument("--checkpoint", help="checkpoint folder; a temporary one when omitted")
    ra = sub.add_parser("replay-alerts", help="alert stream over a ride_events table, printed")
    ra.add_argument("--folder", required=True)
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    from ridewatch.session import build_session
    spark = build_session(f"ridewatch-{args.command}")
    if args.command == "alerts":
        from ridewatch.sources.topic import kafka_ride_topic
        from ridewatch.streaming.jobs import AlertJob
        from ridewatch.streaming.replay import Replay
        props = {k: v for k, v in (("user", args.jdbc_user), ("password", args.jdbc_password)) if v}
        messages = kafka_ride_topic(spark, args.bootstrap_servers, args.topic)
        job = AlertJob(Replay(spark, "alerts", base=args.output), messages, args.jdbc_url,
                       idempotent=args.idempotent, jdbc_properties=props)
        job.start()
        spark.streams.awaitAnyTermination()
    elif args.command == "publish":
        from ridewatch.operators.wire import ride_messages_from_trips
        from ridewatch.sinks.topic import publish
        from ridewatch.sources import tables
        msgs = ride_messages_from_trips(tables.trips(spark, args.trips), key_by_ride=args.key_by_ride)
        publish(msgs, args.topic, bootstrap_servers=args.bootstrap_servers)
    elif args.command == "ride-count":
        from ridewatch.operators.wire import ingest_ride_json
        from ridewatch.sources.topic import kafka_ride_topic
        from ridewatch.streaming.rollups import driver_event_counts_stream
        events = ingest_ride_json(kafka_ride_topic(spark, args.bootstrap_servers, args.topic))
        writer = driver_event_counts_stream(events).writeStream.outputMode("update").foreach(
            lambda r: print(f"{r.driver_id}\t{r.event_count}"))
        if args.checkpoint:
            writer = writer.option("checkpointLocation", args.checkpoint)
        writer.start().awaitTermination()
    elif args.command == "replay-alerts":
        from ridewatch.plans.streams import long_ride_alerts_stream
        for row in long_ride_alerts_stream(spark, args.folder).orderBy("ride_id").toLocalIterator():
            print(row.ride_id)
    return 0


if __name__ == "__main__":
    sys.exit(main())
