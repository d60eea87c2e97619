"""End-to-end streaming jobs: topic to alert table, and event-table upserts."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewatch.operators import wire
from ridewatch.operators.pairing import dedup_ride_events
from ridewatch.session import hadoop_path, path_is_dir
from ridewatch.sinks import jdbc
from ridewatch.sinks.tables import append_alarms, create_alarm_table
from ridewatch.streaming.alerts import MARKER_RIDE_ID, long_ride_alerts_stream
from ridewatch.streaming.replay import FLUSH_TIMES, Replay, raise_failure


def message_markers(spark: SparkSession, schema) -> list[DataFrame]:
    """Flush messages: far-future END payloads of the reserved ride id."""
    frames = []
    for i, t in enumerate(FLUSH_TIMES):
        payload = json.dumps({"rideId": MARKER_RIDE_ID, "isStart": False, "eventTime": int(t.timestamp())})
        frames.append(spark.range(1).select(*[
            (F.lit(-1).cast(f.dataType) if f.name == "kafka_partition" else
             F.lit(i).cast(f.dataType) if f.name == "kafka_offset" else
             F.lit(t).cast(f.dataType) if f.name == "append_time" else
             F.lit("taxi-event").cast(f.dataType) if f.name == "topic" else
             F.lit(payload).cast("binary") if f.name == "msg_value" else
             F.lit(None).cast(f.dataType)).alias(f.name) for f in schema.fields]))
    return frames


class AlertJob:
    """Ride topic in, alert ids out to the alert table, rejects kept aside.

    Two streaming queries share the topic: one decodes and quarantines bad
    payloads, the other decodes the good ones and runs the per-ride alert
    processor. Each micro-batch of alerts is written once to
    ``<base>/output/batch=<id>`` (so a replayed batch overwrites itself) and
    appended to the alert table, created at the start when absent: over JDBC when
    ``jdbc_url`` is given, else to the catalog table ``table``. Both queries
    checkpoint under ``<base>/checkpoints`` and resume from there.
    """

    def __init__(self, replay: Replay, messages: DataFrame, jdbc_url: str | None,
                 idempotent: bool = False, jdbc_properties: dict | None = None, table: str | None = None):
        self.replay = replay
        self.messages = messages
        self.jdbc_url = jdbc_url
        self.idempotent = idempotent
        self.jdbc_properties = jdbc_properties or {}
        self.table = table
        self.rejects_path = f"{replay.base}/rejects"

    def _alerts(self) -> DataFrame:
        good = wire.ingest_ride_json(self.messages)
        return long_ride_alerts_stream(good.select("ride_id", "is_start", "event_time"))

    def _stored(self, spark: SparkSession) -> DataFrame | None:
        """The alert table's content, or None when the table is absent."""
        if not self.jdbc_url:
            return spark.table(self.table) if spark.catalog.tableExists(self.table) else None
        if jdbc.table_exists(spark, self.jdbc_url, properties=self.jdbc_properties):
            return jdbc.read_table(spark, self.jdbc_url, properties=self.jdbc_properties)
        return None

    def _write_alerts(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("ride_id") != F.lit(MARKER_RIDE_ID)).select("ride_id").persist()
        try:
            rows.write.mode("overwrite").parquet(f"{self.replay.output}/batch={batch_id}")
            if (self.jdbc_url or self.table) and not rows.isEmpty():
                new = rows
                stored = self._stored(batch.sparkSession) if self.idempotent else None
                if stored is not None:
                    from ridewatch.operators.alarm import trimmed
                    stored = stored.select(trimmed("rideid").alias("rideid"))
                    new = rows.join(stored, rows.ride_id.cast("string") == stored.rideid, "left_anti")
                if self.jdbc_url:
                    jdbc.append_alerts(new, self.jdbc_url, properties=self.jdbc_properties)
                else:
                    append_alarms(new, self.table)
        finally:
            rows.unpersist()

    def start(self):
        if self.jdbc_url:
            jdbc.create_table(self.replay.spark, self.jdbc_url, properties=self.jdbc_properties)
        elif self.table:
            create_alarm_table(self.replay.spark, self.table)
        rejects = wire.ingest_rejects(self.messages)
        rq = (rejects.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", self.replay.checkpoint("rejects")).start(self.rejects_path))
        aq = (self._alerts().writeStream.outputMode("append").foreachBatch(self._write_alerts)
              .option("checkpointLocation", self.replay.checkpoint("alerts")).start())
        return rq, aq

    def run_available(self, markers: list[DataFrame] | None = None) -> None:
        """Start both queries, drain the input (then each marker batch), and stop them."""
        rq, aq = self.start()
        try:
            for q in (rq, aq):
                q.processAllAvailable()
            for m in markers or []:
                self.replay.add_markers(m)
                aq.processAllAvailable()
                rq.processAllAvailable()
            for q in (rq, aq):
                raise_failure(q)
        finally:
            rq.stop()
            aq.stop()
            if self.table and not self.jdbc_url:  # streams write in a session of their own
                self.replay.spark.catalog.refreshTable(self.table)

    def alerts(self) -> DataFrame:
        return self.replay.spark.read.parquet(self.replay.output).select("ride_id").distinct()


def upsert_earliest(target: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge ``batch`` into ``target`` keyed by (ride_id, is_start), keeping the earlier event.

    On equal times the stored row stays: stored rows rank before new ones.
    Merging the same batch twice changes nothing.
    """
    cols = batch.columns
    new = batch.withColumn("_rank", F.lit(1))
    both = new if target is None else target.select(*cols).withColumn("_rank", F.lit(0)).unionByName(new)
    others = [c for c in cols if c not in ("ride_id", "is_start", "event_time")]
    best = both.groupBy("ride_id", "is_start").agg(
        F.min(F.struct("event_time", "_rank", *others)).alias("_r"))
    return best.select("ride_id", "is_start", *[F.col(f"_r.{c}").alias(c) for c in ["event_time"] + others]) \
               .select(*cols)


class EventTableUpsert:
    """Keep a Parquet table of one event per (ride_id, is_start) up to date from micro-batches.

    The table is partitioned by ``ride_range = ride_id div range_size``. Ride
    ids grow with time, so a batch touches few ranges: each merge reads only
    the stored rows of those ranges, merges them with the batch's earliest row
    per key, stages the result, and replaces just those partitions with Spark's
    dynamic partition overwrite.

    A run that breaks off while partitions are replaced leaves its complete
    staged copy behind; the next merge brings that copy into the table before
    it reads it. Merging a batch again gives the same table.
    """

    PUBLISHED = "_PUBLISHED"

    def __init__(self, spark: SparkSession, path: str, range_size: int = 1_000_000):
        self.spark = spark
        self.path = path
        self.range_size = range_size

    def current(self) -> DataFrame | None:
        if not path_is_dir(self.spark, self.path):
            return None
        return self.spark.read.parquet(self.path).drop("ride_range")

    def _unpublished(self) -> list[str]:
        """Complete staged copies that never fully reached the table."""
        fs, folder = hadoop_path(self.spark, f"{self.path}_staging")
        stages = [s.getPath().toString() for s in fs.listStatus(folder)] if fs.exists(folder) else []

        def holds(stage: str, name: str) -> bool:
            return fs.exists(hadoop_path(self.spark, f"{stage}/{name}")[1])

        return [s for s in stages if holds(s, "_SUCCESS") and not holds(s, self.PUBLISHED)]

    def _publish(self, stage: str) -> None:
        """Replace the table's partitions by those of a staged copy, and mark the copy as done."""
        (self.spark.read.parquet(stage).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("ride_range").parquet(self.path))
        fs, mark = hadoop_path(self.spark, f"{stage}/{self.PUBLISHED}")
        fs.create(mark).close()

    def merge(self, batch: DataFrame) -> None:
        for stage in self._unpublished():
            self._publish(stage)
        cols = batch.columns
        bucket = (F.col("ride_id") / F.lit(self.range_size)).cast("long")
        merged = dedup_ride_events(batch).select(*cols)
        if path_is_dir(self.spark, self.path):
            # A literal list of the few touched ranges lets the scan skip all other partitions.
            ranges = [r[0] for r in batch.select(bucket).distinct().collect()]
            stored = self.spark.read.parquet(self.path)
            touched = stored.where(F.col("ride_range").isin([r for r in ranges if r is not None])
                                   | (F.col("ride_range").isNull() & F.lit(None in ranges)))
            merged = upsert_earliest(touched.select(*cols), merged)
        stage = f"{self.path}_staging/merge-{uuid.uuid4().hex[:12]}"
        merged.withColumn("ride_range", bucket).write.partitionBy("ride_range").parquet(stage)
        self._publish(stage)
        # The copy was written above; without its success mark a half-deleted one is never published again.
        for own in (f"{stage}/_SUCCESS", stage):
            fs, path = hadoop_path(self.spark, own)
            fs.delete(path, True)

    def foreach_batch(self, batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            self.merge(batch)
