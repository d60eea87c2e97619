"""Micro-batch jobs that build on what earlier batches left behind.

Spark's stateful operators keep their state by key in one task and, once they
use event time, drop what comes late. The jobs here work on whole micro-batches
with table operators instead: no row is too late, order of arrival counts, and a
key that holds a large share of the rows is spread like any other. What a batch
leaves for later ones is a small table of its own, written once: a batch that
runs again after a stop finds it and changes nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewatch.functions.timeutil import micros
from ridewatch.operators.fares import trip_events
from ridewatch.operators.ordering import sequence_within
from ridewatch.operators.wire import ride_messages
from ridewatch.schemas import RIDE_EVENT_DDL
from ridewatch.session import hadoop_path
from ridewatch.sources.tables import stream_table

ARRIVAL = "_arrival"


def arriving_rows(spark: SparkSession, folder: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table as a stream with its order of arrival: files by age, then rows by place."""
    rows = stream_table(spark, folder, table, max_files_per_trigger)
    order = F.struct("_metadata.file_modification_time", "_metadata.file_path", "_metadata.row_index")
    return rows.select("*", order.alias(ARRIVAL))


class BatchHistory:
    """Tables under ``base``, one folder for each name and micro-batch."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark, self.base = spark, base

    def path(self, name: str, batch_id: int) -> str:
        return f"{self.base}/{name}/batch={batch_id}"

    def keep(self, name: str, batch_id: int, rows: DataFrame) -> DataFrame:
        """Write a batch's table unless an earlier run of the batch did, and read it back.

        The table appears under its name when it is complete, by a rename.
        """
        fs, final = hadoop_path(self.spark, self.path(name, batch_id))
        if not fs.exists(final):
            staged = f"{self.base}/{name}/_staged-{uuid.uuid4().hex}"
            rows.write.parquet(staged)
            if not fs.rename(hadoop_path(self.spark, staged)[1], final):
                raise RuntimeError(f"cannot rename {staged} to {final}")
        return self.spark.read.schema(rows.schema).parquet(final.toString())

    def last_batch(self, name: str) -> int:
        """The last batch that left a table, or -1."""
        fs, folder = hadoop_path(self.spark, f"{self.base}/{name}")
        names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
        return max((int(n.removeprefix("batch=")) for n in names if n.startswith("batch=")), default=-1)

    def kept(self, name: str, first: int, end: int, schema: str) -> DataFrame:
        """The tables of batches ``first`` up to ``end``."""
        paths = [self.path(name, k) for k in range(max(first, 0), end)]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)


class FirstArrivals:
    """The first row of each key to arrive, kept as ``output``.

    A key is remembered until the stream's time is ``retention`` past the end of the batch that
    brought it. So no row is too late, and a batch looks only at the recent ones before it.
    """

    PROGRESS = "high long, first_batch long"

    def __init__(self, history: BatchHistory, keys: str, time: str, retention: dt.timedelta, delay: dt.timedelta = dt.timedelta(0)):
        self.history, self.keys, self.time = history, keys, time
        self.memory_us = round((retention + delay).total_seconds() * 1e6)

    def progress(self, batch_id: int):
        return self.history.kept("progress", batch_id, batch_id + 1, self.PROGRESS).first()

    def new_rows(self, batch: DataFrame, batch_id: int) -> tuple[DataFrame, int | None]:
        """A batch's first arrivals that aren't remembered, and the largest time read so far."""
        last = self.progress(batch_id - 1)
        before, first = last or (None, 0)
        high = max((x for x in (before, batch.agg(F.max(micros(self.time))).first()[0]) if x is not None), default=None)
        while before is not None and first < batch_id - 1 and (self.progress(first).high or before) + self.memory_us < before:
            first += 1
        known = self.history.kept("output", first, batch_id, self.keys)
        columns = [c for c in batch.columns if c != ARRIVAL]
        fresh = (batch.groupBy(*known.columns).agg(F.min_by(F.struct(*(c for c in columns if c not in known.columns)), ARRIVAL).alias("_row"))
                 .select(*known.columns, "_row.*").join(known, known.columns, "left_anti").select(*columns))
        fresh = self.history.keep("output", batch_id, fresh)
        self.history.keep("progress", batch_id, self.history.spark.createDataFrame([(high, first)], self.PROGRESS).coalesce(1))
        return fresh, high


class EventDedup:
    """The first arrival of each ride and side, however late it comes."""

    def __init__(self, spark: SparkSession, base: str, retention: dt.timedelta = dt.timedelta(hours=24),
                 delay: dt.timedelta = dt.timedelta(seconds=60)):
        self.history = BatchHistory(spark, base)
        self.arrivals = FirstArrivals(self.history, "ride_id long, is_start boolean", "event_time", retention, delay)

    def foreach_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.arrivals.new_rows(batch, batch_id)


class RunningCounts:
    """A driver's event total after every event, in order of arrival.

    Each batch is numbered by ranges of (driver, arrival), so that a driver with a large share
    of all events fills many tasks; the totals of earlier batches, one row per driver, are added.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.history = BatchHistory(spark, base)

    def foreach_batch(self, batch: DataFrame, batch_id: int) -> None:
        totals = self.history.kept("totals", batch_id - 1, batch_id, "driver_id long, total long")
        numbered = sequence_within(batch.select("driver_id", "ride_id", "is_start", "event_time", ARRIVAL), ["driver_id"], [ARRIVAL], "_place")
        counted = numbered.join(totals, "driver_id", "left").select(
            "driver_id", "ride_id", "is_start", "event_time", (F.col("_place") + F.coalesce("total", F.lit(0))).alias("running_count"))
        counted = self.history.keep("output", batch_id, counted)
        both = counted.groupBy("driver_id").agg(F.max("running_count").alias("total")).unionByName(totals)
        self.history.keep("totals", batch_id, both.groupBy("driver_id").agg(F.max("total").alias("total")))


class TripPublisher:
    """Publishes trips as they come in: the START at once, the END when the stream's time has reached it.

    The stream's time is the largest start time read so far. ENDs still to come wait in a
    table that each batch hands to the next; it holds the rides under way. Copies of a
    trip are published once while the trip is remembered, 24 hours by default. Only the messages of a
    batch that broke off can go out twice.
    """

    def __init__(self, spark: SparkSession, base: str, send: Callable[[DataFrame], None],
                 retention: dt.timedelta = dt.timedelta(hours=24)):
        self.history, self.send = BatchHistory(spark, base), send
        self.arrivals = FirstArrivals(self.history, "ride_id long", "start_time", retention)

    def foreach_batch(self, batch: DataFrame, batch_id: int) -> None:
        trips, high = self.arrivals.new_rows(batch, batch_id)
        events = trip_events(trips)
        ends = self.history.kept("waiting", batch_id - 1, batch_id, RIDE_EVENT_DDL).unionByName(events.where("not is_start"))
        due = F.coalesce(micros("event_time") <= F.lit(high), F.lit(False))
        self.send(ride_messages(events.where("is_start").unionByName(ends.where(due))))
        self.history.keep("waiting", batch_id, ends.where(~due))

    def finish(self) -> None:
        """Send the ENDs that still wait, once a finite input has been read to its end."""
        last = self.history.last_batch("waiting")
        self.send(ride_messages(self.history.kept("waiting", last, last + 1, RIDE_EVENT_DDL)))
