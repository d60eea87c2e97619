"""Streaming long-ride alerts.

``RideAlertProcessor`` keeps, per ride, the earliest START and END seen, an
``alerted`` flag and a cleanup deadline. A ride alerts at most once: as soon
as both ends are known and the ride is longer than the limit, or when the
watermark reaches START + limit with no END. State and timers are removed
``retention`` of event time after the ride's last event, so rides whose END
is lost or arrives after the deadline do not stay in state forever, and
repeated events within the retention period cannot raise a second alert.

Rides are dealt into groups by a hash of their id. A group's rides lie in one state
value and are handled together in NumPy, so a micro-batch costs a few state
calls for each group instead of several for each ride. Before the shuffle, events are
bundled by group, since Spark hands rows to a stateful processor one at a time.

Late events are processed like any others: the stateful step receives event
times as plain numbers, not the watermarked column, so Spark does not drop
rows behind the watermark before they reach the processor.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from ridewatch.functions.timeutil import MICROS_PER_DAY, TWO_HOURS_US, to_limit_us
from ridewatch.session import ship_library

STATE_SCHEMA = "rides binary, timer_ms long"
RIDE = np.dtype([("ride_id", "<i8"), ("start_us", "<i8"), ("end_us", "<i8"), ("cleanup_ms", "<i8"), ("alerted", "?")])
UNKNOWN = np.iinfo(np.int64).max
NO_ID = -1
ALERT_SCHEMA = "ride_id long, alert_us long"
BUNDLE_SCHEMA = "ride_group long, ride_id array<long>, is_start array<boolean>, t array<long>"
BUNDLE_EVENTS = 1 << 18

# Reserved ride id of the rows that flush a finite replay; never a real ride.
MARKER_RIDE_ID = -(2 ** 63)


class RideAlertProcessor(StatefulProcessor):
    """Alert state machine for groups of rides; see the module docstring."""

    def __init__(self, limit_us: int = TWO_HOURS_US, retention_us: int = MICROS_PER_DAY):
        self.limit_us = int(limit_us)
        self.retention_us = int(retention_us)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.group = handle.getValueState("group", STATE_SCHEMA)

    def _stored(self) -> tuple[np.ndarray, int | None]:
        stored = self.group.get()
        return (np.zeros(0, RIDE), None) if stored is None else (np.frombuffer(stored[0], RIDE), stored[1])

    def _deadlines_ms(self, rides: np.ndarray) -> np.ndarray:
        """When each ride alerts without an END; far in the future for all others."""
        waiting = ~rides["alerted"] & (rides["start_us"] != UNKNOWN) & (rides["end_us"] == UNKNOWN)
        return np.where(waiting, (np.where(waiting, rides["start_us"], 0) + self.limit_us) // 1000, UNKNOWN)

    def _store(self, rides: np.ndarray, timer_ms: int | None) -> None:
        """Keep the rides, with one timer for the next of their deadlines and cleanups."""
        due = int(min(self._deadlines_ms(rides).min(), rides["cleanup_ms"].min())) if len(rides) else None
        if due != timer_ms:
            if timer_ms is not None:
                self.handle.deleteTimer(timer_ms)
            if due is not None:
                self.handle.registerTimer(due)
        if due is None:
            self.group.clear()
        else:
            self.group.update((rides.tobytes(), due))

    @staticmethod
    def _alerts(key, rides: np.ndarray, alert_us: np.ndarray) -> Iterator[pd.DataFrame]:
        if not len(rides):
            return iter([])
        ids = pd.array([None] * len(rides) if key[0] == NO_ID else rides["ride_id"], dtype="Int64")
        return iter([pd.DataFrame({"ride_id": ids, "alert_us": alert_us})])

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        stored, timer_ms = self._stored()
        parts = [stored]
        for frame in rows:
            ride_id, is_start, t = (np.hstack(frame[c].to_numpy()) for c in ("ride_id", "is_start", "t"))
            new = np.zeros(len(t), RIDE)
            new["ride_id"] = ride_id
            new["start_us"], new["end_us"] = np.where(is_start, t, UNKNOWN), np.where(is_start, UNKNOWN, t)
            new["cleanup_ms"] = (t + self.retention_us) // 1000
            parts.append(new)
        both = np.concatenate(parts)
        both = both[np.argsort(both["ride_id"], kind="stable")]
        first = np.unique(both["ride_id"], return_index=True)[1]
        rides = both[first]
        for name, merge in (("start_us", np.minimum), ("end_us", np.minimum), ("cleanup_ms", np.maximum), ("alerted", np.logical_or)):
            rides[name] = merge.reduceat(both[name], first)
        known = ~rides["alerted"] & (rides["start_us"] != UNKNOWN) & (rides["end_us"] != UNKNOWN)
        long = known & (np.where(known, rides["end_us"], 0) - np.where(known, rides["start_us"], 0) > self.limit_us)
        rides["alerted"] |= long
        self._store(rides, timer_ms)
        return self._alerts(key, rides[long], rides["end_us"][long])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        stored, _ = self._stored()
        rides = stored.copy()
        passed = max(expiredTimerInfo.getExpiryTimeInMs(), timerValues.getCurrentWatermarkInMs() - 1)
        overdue = self._deadlines_ms(rides) <= passed
        rides["alerted"] |= overdue
        self._store(rides[rides["cleanup_ms"] > passed], None)
        return self._alerts(key, rides[overdue], rides["start_us"][overdue] + self.limit_us)

    def close(self) -> None:
        pass


def bundle_events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each group of rides, with lists of its events.

    Of a ride's STARTs, and of its ENDs, only the earliest and the latest are kept: the others change no alert and no cleanup.
    """
    def bundled(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        keys = ["ride_group", "ride_id", "is_start"]
        sides = pa.Table.from_batches(held).group_by(keys).aggregate([("t", "min"), ("t", "max")])
        again = sides.filter(pc.less(sides["t_min"], sides["t_max"]))
        events = pa.concat_tables([sides.select([*keys, "t_min"]).rename_columns([*keys, "t"]),
                                   again.select([*keys, "t_max"]).rename_columns([*keys, "t"])]).sort_by("ride_group").combine_chunks()
        group = events["ride_group"].to_numpy()
        first = np.flatnonzero(np.diff(group, prepend=group[0] - 1))
        ends = pa.array(np.append(first, len(group)), pa.int32())
        return pa.record_batch([pa.array(group[first]), *(pa.ListArray.from_arrays(ends, events[c].combine_chunks()) for c in ("ride_id", "is_start", "t"))],
                               ["ride_group", "ride_id", "is_start", "t"])

    held, size = [], 0
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            size += batch.num_rows
        if size >= BUNDLE_EVENTS:
            yield bundled(held)
            held, size = [], 0
    if held:
        yield bundled(held)


def long_ride_alerts_stream(events: DataFrame, limit=TWO_HOURS_US, retention=MICROS_PER_DAY,
                            delay: str = "60 seconds", groups: int = 1024) -> DataFrame:
    """Alerts on a stream of ride events (columns ride_id, is_start, event_time).

    Output rows: ride_id and alert_us, the event time at which the ride was
    known to be long (its END, or its deadline). Append mode; one row per ride
    within the retention period. ``groups`` is the number of state values that
    rides are dealt into; it must stay the same for a checkpoint.
    """
    ship_library(events.sparkSession)
    watermarked = events.withWatermark("event_time", delay)
    slim = watermarked.where(F.col("event_time").isNotNull()).select(
        F.when(F.col("ride_id").isNull(), NO_ID).otherwise(F.pmod(F.xxhash64("ride_id"), F.lit(groups))).alias("ride_group"),
        F.coalesce(F.col("ride_id").cast("long"), F.lit(0).cast("long")).alias("ride_id"),
        F.coalesce("is_start", F.lit(False)).alias("is_start"), F.unix_micros("event_time").alias("t"))
    return slim.mapInArrow(bundle_events, BUNDLE_SCHEMA).groupBy("ride_group").transformWithStateInPandas(
        RideAlertProcessor(to_limit_us(limit), to_limit_us(retention)), ALERT_SCHEMA, "append", "EventTime")


def overdue_rides_stream(events: DataFrame, limit=TWO_HOURS_US, retention=MICROS_PER_DAY,
                         delay: str = "60 seconds") -> DataFrame:
    """STARTs with no END within ``limit``, found by a stream-stream left outer join in the JVM.

    Each START joins END rows of its ride whose time lies in
    [START - retention, START + limit]; a START left unmatched is emitted once
    the watermark passes START + limit, so no END can still match. Both sides'
    state expires with the watermark. Rows behind the watermark are dropped.
    """
    limit_s = to_limit_us(limit) // 1_000_000
    retention_s = to_limit_us(retention) // 1_000_000
    starts = (events.where(F.col("is_start")).select(F.col("ride_id").alias("s_ride"), F.col("event_time").alias("s_time"))
              .withWatermark("s_time", delay))
    ends = (events.where(~F.col("is_start")).select(F.col("ride_id").alias("e_ride"), F.col("event_time").alias("e_time"))
            .withWatermark("e_time", delay))
    cond = F.expr(f"s_ride = e_ride AND e_time >= s_time - INTERVAL {retention_s} SECONDS "
                  f"AND e_time <= s_time + INTERVAL {limit_s} SECONDS")
    joined = starts.join(ends, cond, "leftOuter")
    return joined.where(F.col("e_ride").isNull()).select(F.col("s_ride").alias("ride_id"), F.col("s_time").alias("start_time"))
