"""Bounded replays: run a streaming query over a finite input and flush it.

A file stream has no end-of-input signal, so event-time timers that are
still pending when the data runs out would never fire. A replay therefore
appends a marker row with a far-future event time under a reserved key to a
marker folder that is unioned with the input, after the input has been
processed: it moves the watermark past every deadline, and Spark then runs a
batch without data in which the pending timers fire and closed windows are
emitted. A checkpoint that has been flushed this way must not be reused for
live data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewatch.session import prepare_session, scratch_path
from ridewatch.sources.tables import stream_folder, stream_table

# Event time of the flush marker: far beyond any real event.
FLUSH_TIMES = (dt.datetime(9000, 1, 1, tzinfo=dt.timezone.utc),)


class Replay:
    """Folders of one replay run, all under the session's checkpoint directory."""

    def __init__(self, spark: SparkSession, name: str, base: str | None = None):
        prepare_session(spark)
        self.spark = spark
        self.base = base or scratch_path(spark, name)
        self.markers = f"{self.base}/markers"
        self.checkpoints = f"{self.base}/checkpoints"
        self.output = f"{self.base}/output"

    def table_stream(self, folder: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """The table as a stream, unioned with this replay's (initially empty) marker folder."""
        data = stream_table(self.spark, folder, table, max_files_per_trigger)
        self._ensure_marker_folder(data.schema)
        return data.unionByName(stream_folder(self.spark, self.markers, data.schema))

    def folder_stream(self, path: str, schema, max_files_per_trigger: int | None = 1) -> DataFrame:
        """Files of ``path`` as a stream, one file per micro-batch by default, plus the markers."""
        self._ensure_marker_folder(schema)
        data = stream_folder(self.spark, path, schema, max_files_per_trigger)
        return data.unionByName(stream_folder(self.spark, self.markers, schema))

    def _ensure_marker_folder(self, schema) -> None:
        self.spark.createDataFrame([], schema).write.mode("append").parquet(self.markers)

    def add_markers(self, rows: DataFrame) -> None:
        rows.coalesce(1).write.mode("append").parquet(self.markers)

    def checkpoint(self, name: str) -> str:
        return f"{self.checkpoints}/{name}"


def raise_failure(query) -> None:
    """Raise the error that ended ``query``, if one did.

    Ask before ``stop``: stopping interrupts an idle query that looks for new files,
    and some file systems report that as an error although all input was processed.
    """
    if query.exception() is not None:
        raise query.exception()


def run_until_idle(query) -> None:
    """Process everything available, then stop the query; raise its error if it failed."""
    try:
        query.processAllAvailable()
        raise_failure(query)
    finally:
        query.stop()


def flush_with_markers(replay: Replay, start_query, marker_frames: list[DataFrame]) -> None:
    """Start the query, drain the input, then feed each marker and drain again."""
    q = start_query()
    try:
        q.processAllAvailable()
        for m in marker_frames:
            replay.add_markers(m)
            q.processAllAvailable()
        raise_failure(q)
    finally:
        q.stop()


def ride_event_markers(spark: SparkSession, schema, ride_id: int) -> list[DataFrame]:
    """A far-future END row per flush time, with the reserved ride id, in the table's schema."""
    frames = []
    for t in FLUSH_TIMES:
        row = spark.range(1).select(*[
            (F.lit(ride_id).cast(f.dataType) if f.name == "ride_id" else
             F.lit(False) if f.name == "is_start" else
             F.lit(t).cast(f.dataType) if f.name == "event_time" else
             F.lit(0).cast(f.dataType) if f.name in ("taxi_id", "driver_id") else
             F.lit(None).cast(f.dataType)).alias(f.name) for f in schema.fields])
        frames.append(row)
    return frames
