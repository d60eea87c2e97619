"""Stateful streaming rollups that stay in the JVM: running counts,
windowed tips and cell activity, and the ride-fare join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewatch.functions import geo as G
from ridewatch.schemas import FARE_COLUMNS, RIDE_EVENT_COLUMNS


def driver_event_counts_stream(events: DataFrame) -> DataFrame:
    """Running event count per driver; use output mode ``update`` to emit changed totals.

    No watermark and no expiry: every event counts, late or not. Partial
    counts are combined per micro-batch before the state store is updated.
    """
    return events.select("driver_id").groupBy("driver_id").agg(F.count(F.lit(1)).alias("event_count"))


def _distinct_in_window(rows: DataFrame, time: str, length: str, columns: list[str], delay: str) -> DataFrame:
    """Rows with their window, equal ones once.

    Keyed on the window and on the time as a number, a row is remembered until its
    window closes; keyed on the time itself, every row behind the watermark would be dropped.
    """
    return (rows.withWatermark(time, delay).withColumns({"window": F.window(time, length), "_us": F.unix_micros(time)})
            .dropDuplicates(["window", "_us", *(c for c in columns if c != time)]))


def hourly_tips_stream(fares: DataFrame, delay: str = "60 seconds") -> DataFrame:
    """Hourly tip totals per driver, each window emitted once when the watermark closes it.

    Fully equal fare rows count once, and late rows count while their window is open.
    """
    wm = _distinct_in_window(fares, "start_time", "1 hour", FARE_COLUMNS, delay)
    agg = wm.groupBy("window", "driver_id").agg(
        F.sum(F.col("tip").cast("double")).alias("total_tips"), F.count(F.lit(1)).alias("fares"))
    return agg.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                      "driver_id", "total_tips", "fares")


def cell_activity_stream(events: DataFrame, delay: str = "60 seconds", grid: G.Grid = G.CITY) -> DataFrame:
    """Departures and arrivals per grid cell in 15-minute windows, each window emitted once.

    A START in the area departs from its start cell; an END in the area
    arrives in its end cell. Fully equal rows count once.
    """
    wm = _distinct_in_window(events, "event_time", "15 minutes", RIDE_EVENT_COLUMNS, delay)
    start_in = F.col("is_start") & G.in_area("start_lon", "start_lat", grid)
    end_in = ~F.col("is_start") & G.in_area("end_lon", "end_lat", grid)
    keyed = wm.where(start_in | end_in).select(
        "window",
        F.when(F.col("is_start"), G.grid_cell("start_lon", "start_lat", grid))
         .otherwise(G.grid_cell("end_lon", "end_lat", grid)).alias("cell"),
        F.when(F.col("is_start"), 1).otherwise(0).alias("_dep"),
        F.when(F.col("is_start"), 0).otherwise(1).alias("_arr"))
    agg = keyed.groupBy("window", "cell").agg(
        F.sum("_dep").cast("long").alias("departures"), F.sum("_arr").cast("long").alias("arrivals"))
    return agg.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                      "cell", "departures", "arrivals")


def rides_with_fares_stream(events: DataFrame, fares: DataFrame, delay: str = "60 seconds",
                            tolerance_s: int = 60) -> DataFrame:
    """START events joined with fares of the same ride whose start time is within ``tolerance_s``.

    An inner stream-stream join with a time-range condition: each side's
    state is evicted once the other side's watermark makes a match
    impossible. Fully equal rows are deduplicated on each side first.
    """
    starts = (events.where(F.col("is_start")).withWatermark("event_time", delay)
              .dropDuplicates(RIDE_EVENT_COLUMNS).select(*RIDE_EVENT_COLUMNS).alias("r"))
    fare_rows = fares.withWatermark("start_time", delay).dropDuplicates(FARE_COLUMNS).select(*FARE_COLUMNS).alias("f")
    cond = F.expr(f"r.ride_id = f.ride_id AND f.start_time >= r.event_time - INTERVAL {tolerance_s} SECONDS "
                  f"AND f.start_time <= r.event_time + INTERVAL {tolerance_s} SECONDS")
    # Records are built after the join, so that its state holds each column once.
    return starts.join(fare_rows, cond, "inner").select(
        F.struct(*[F.col(f"r.{c}") for c in RIDE_EVENT_COLUMNS]).alias("ride"),
        F.struct(*[F.col(f"f.{c}") for c in FARE_COLUMNS]).alias("fare"))


def driver_sessions_stream(events: DataFrame, gap: str = "30 minutes", delay: str = "60 seconds",
                           lg_registers: int = 14) -> DataFrame:
    """Work sessions per driver on a stream: session windows with a gap, emitted once closed.

    A session closes ``gap`` after its last event; ``session_end`` is that
    closing instant. Rows arriving after their session was emitted are not
    counted. A fleet id can stay in one session for days, so distinct rides
    are estimated with an HLL sketch instead of keeping every ride id in state; the
    table version counts them exactly. Every event starts as a session of its
    own, so the sketch must be small while it holds few rides: this one takes
    some 40 bytes for an event and at most 2 ** ``lg_registers`` (standard error 0.8%).
    """
    wm = events.withWatermark("event_time", delay)
    agg = wm.groupBy("driver_id", F.session_window("event_time", gap)).agg(
        F.count(F.lit(1)).alias("events"), F.hll_sketch_estimate(F.hll_sketch_agg("ride_id", lg_registers)).alias("rides"))
    return agg.select("driver_id", F.col("session_window.start").alias("session_start"),
                      F.col("session_window.end").alias("session_end"), "events", "rides")
