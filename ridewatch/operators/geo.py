"""Geographic operators: area filters, grid cells, distances, headings,
pick-up rollups, proximity to places, origin-destination flows and the
cells a straight route passes through."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewatch.functions import geo as G
from ridewatch.functions.timeutil import MICROS_PER_MINUTE, micros, utc_date, utc_hour
from ridewatch.session import ship_library

# Largest number of rows of a side table that may be broadcast to every task.
BROADCAST_ROW_LIMIT = 100_000


def rides_in_area(events: DataFrame, which: str = "both", grid: G.Grid = G.CITY) -> DataFrame:
    """Events whose start point, end point or both lie in the service area (edges included)."""
    start_in = G.in_area("start_lon", "start_lat", grid)
    end_in = G.in_area("end_lon", "end_lat", grid)
    cond = {"start": start_in, "end": end_in, "both": start_in & end_in}[which]
    return events.where(cond)


def ride_grid_cells(events: DataFrame, grid: G.Grid = G.CITY) -> DataFrame:
    """Grid cells of each event's start and end point (no bounds check)."""
    return events.select("ride_id", "is_start", "event_time",
                         G.grid_cell("start_lon", "start_lat", grid).alias("start_cell"),
                         G.grid_cell("end_lon", "end_lat", grid).alias("end_cell"))


def with_cell_centers(cells: DataFrame, cell_col: str = "cell", grid: G.Grid = G.CITY) -> DataFrame:
    return cells.select(F.col(cell_col).alias("cell"),
                        G.cell_center_lon(F.col(cell_col), grid).alias("center_lon"),
                        G.cell_center_lat(F.col(cell_col), grid).alias("center_lat"))


def cell_centers(events: DataFrame, grid: G.Grid = G.CITY) -> DataFrame:
    """Centre coordinates of every cell where a START in the area begins."""
    starts = events.where(F.col("is_start") & G.in_area("start_lon", "start_lat", grid))
    cells = starts.select(G.grid_cell("start_lon", "start_lat", grid).alias("cell")).distinct()
    return with_cell_centers(cells, "cell", grid)


def ride_distances(events: DataFrame) -> DataFrame:
    """Planar start-to-end distance of each event, as established and corrected."""
    return events.select("ride_id", "is_start", "event_time",
                         G.planar_distance_km("start_lon", "start_lat", "end_lon", "end_lat").alias("distance_km"),
                         G.planar_distance_km("start_lon", "start_lat", "end_lon", "end_lat",
                                              corrected=True).alias("corrected_km"))


def distance_to_point(events: DataFrame, lon: float = -74.0, lat: float = 40.75) -> DataFrame:
    """Distance of each event from a fixed point: a START at its start, an END at its end."""
    lon2 = F.when(F.col("is_start"), F.col("start_lon")).otherwise(F.col("end_lon"))
    lat2 = F.when(F.col("is_start"), F.col("start_lat")).otherwise(F.col("end_lat"))
    dist = G.planar_distance_km(F.lit(lon).cast("float"), F.lit(lat).cast("float"), lon2, lat2)
    return events.select("ride_id", "is_start", "event_time", dist.alias("distance_km"))


def ride_headings(events: DataFrame) -> DataFrame:
    """Direction of travel of each event, in whole degrees."""
    return events.select("ride_id", "is_start", "event_time",
                         G.heading_degrees("start_lon", "start_lat", "end_lon", "end_lat").alias("heading"))


def nulls_last(*columns: str) -> list:
    """Fields by which a struct minimum or order puts null last: each column after its null flag."""
    return [field for c in columns for field in (F.col(c).isNull().alias(f"no_{c}"), F.col(c).alias(c))]


def coarse_cell(lon: str, lat: str, factor: int, grid: G.Grid = G.CITY):
    """Cell of a grid whose cells are ``factor`` by ``factor`` grid cells."""
    return (F.floor(G.grid_x(lon, grid) / F.lit(factor)) + F.lit(1000) * F.floor(G.grid_y(lat, grid) / F.lit(factor))).cast("int")


def earliest_points(events: DataFrame, start: bool) -> DataFrame:
    """Per ride, the earliest START (or END) row: its time, driver, taxi and point.

    Ties on time go to the smallest longitude, then latitude, null last. One aggregation
    on ``ride_id``; the struct minimum orders by time, lon, lat.
    """
    lon, lat = ("start_lon", "start_lat") if start else ("end_lon", "end_lat")
    side = events.where(F.col("is_start") if start else ~F.col("is_start"))
    first = F.min(F.struct(F.col("event_time").alias("t"), *nulls_last(lon, lat), "driver_id", "taxi_id"))
    agg = side.groupBy("ride_id").agg(first.alias("_r"))
    return agg.select("ride_id", F.col("_r.t").alias("event_time"), F.col(f"_r.{lon}").alias("lon"),
                      F.col(f"_r.{lat}").alias("lat"), F.col("_r.driver_id").alias("driver_id"),
                      F.col("_r.taxi_id").alias("taxi_id"))


def ride_endpoints(events: DataFrame) -> DataFrame:
    """Per ride, in one aggregation: the earliest START row (time, start point, driver, taxi),
    the earliest END row (time, end point), and the smallest driver and taxi ids of its STARTs.

    Ties on time go to the smallest longitude, then latitude, null last.
    """
    is_start = F.col("is_start")
    s = F.struct(F.col("event_time").alias("t"), *nulls_last("start_lon", "start_lat"), "driver_id", "taxi_id")
    e = F.struct(F.col("event_time").alias("t"), *nulls_last("end_lon", "end_lat"))
    agg = events.groupBy("ride_id").agg(
        F.min(F.when(is_start, s)).alias("_s"), F.min(F.when(~is_start, e)).alias("_e"),
        F.min(F.when(is_start, F.col("driver_id"))).alias("driver_id"),
        F.min(F.when(is_start, F.col("taxi_id"))).alias("taxi_id"))
    return agg.select("ride_id", F.col("_s.t").alias("start_time"), F.col("_s.start_lon").alias("slon"),
                      F.col("_s.start_lat").alias("slat"), F.col("_s.driver_id").alias("row_driver_id"),
                      F.col("_s.taxi_id").alias("row_taxi_id"), F.col("_e.t").alias("end_time"),
                      F.col("_e.end_lon").alias("elon"), F.col("_e.end_lat").alias("elat"), "driver_id", "taxi_id")


def pickup_cell_counts(events: DataFrame, grid: G.Grid = G.CITY) -> DataFrame:
    """Pick-ups and drop-offs per grid cell and UTC hour, for points in the area.

    One aggregation per ride gives both endpoints; each ride then expands to
    at most a pick-up and a drop-off row before the per-(cell, hour) count.
    """
    ends = ride_endpoints(events)

    def side(t, lon, lat, pick: int):
        return F.when(F.col(t).isNotNull() & G.in_area(lon, lat, grid),
                      F.struct(G.grid_cell(lon, lat, grid).alias("cell"), utc_hour(t).alias("hour"),
                               F.lit(pick).alias("_p"), F.lit(1 - pick).alias("_d")))

    both = ends.select(F.explode(F.array_compact(F.array(side("start_time", "slon", "slat", 1),
                                                         side("end_time", "elon", "elat", 0)))).alias("x"))
    return both.groupBy("x.cell", "x.hour").agg(F.sum("x._p").cast("long").alias("pickups"),
                                                F.sum("x._d").cast("long").alias("dropoffs"))


def daily_pickups(events: DataFrame, grid: G.Grid = G.CITY) -> DataFrame:
    pts = earliest_points(events, True).where(G.in_area("lon", "lat", grid))
    return (pts.select(utc_date("event_time").alias("day"), G.grid_cell("lon", "lat", grid).alias("cell"))
               .groupBy("day", "cell").agg(F.count(F.lit(1)).alias("pickups")))


def top_pickup_cells(events: DataFrame, k: int = 20, grid: G.Grid = G.CITY) -> DataFrame:
    """The ``k`` busiest pick-up cells per UTC day.

    Ranking runs on the per-(day, cell) counts, at most one row per grid cell
    and day, so each day's window partition is bounded by the grid size.
    """
    from pyspark.sql import Window
    counts = daily_pickups(events, grid)
    w = Window.partitionBy("day").orderBy(F.col("pickups").desc(), F.col("cell").asc())
    ranked = counts.withColumn("position", F.row_number().over(w))
    return ranked.where(F.col("position") <= k).select("day", F.col("position").cast("int"), "cell", "pickups")


def distinct_drivers_per_cell(events: DataFrame, rsd: float = 0.02, grid: G.Grid = G.CITY) -> DataFrame:
    """Pick-ups (exact distinct rides) and an estimate of distinct drivers per cell and day.

    The two counts are separate aggregations on (cell, day), joined on that
    key. Computing them in one aggregation would make Spark group by (cell,
    day, ride) to count rides exactly and keep a full HyperLogLog++ buffer for
    every such group; here the sketch is kept per (cell, day) only and merged
    across partitions, so its state stays fixed-size however many drivers a
    cell sees.
    """
    starts = events.where(F.col("is_start") & G.in_area("start_lon", "start_lat", grid))
    keyed = starts.select(G.grid_cell("start_lon", "start_lat", grid).alias("cell"),
                          utc_date("event_time").alias("day"), "ride_id", "driver_id")
    pickups = keyed.select("cell", "day", "ride_id").distinct().groupBy("cell", "day") \
                   .agg(F.count(F.lit(1)).alias("pickups"))
    drivers = keyed.groupBy("cell", "day").agg(F.approx_count_distinct("driver_id", rsd).alias("drivers"))
    return pickups.join(drivers, on=["cell", "day"], how="inner").select("cell", "day", "pickups", "drivers")


def _broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast a side table only after counting it; larger tables are shuffled."""
    return F.broadcast(df) if df.count() <= limit else df


def place_pickups(events: DataFrame, places: DataFrame, radius_km: float = 0.25, grid: G.Grid = G.CITY) -> DataFrame:
    """Pick-ups within ``radius_km`` of each place, per place and UTC day.

    Pairs are found with an equi-join on latitude bands: the distance is at
    least ``km_per_degree * |dlat|``, so a pick-up near a place lies in the
    place's band or a neighbouring one. Each place is repeated into its three
    bands (the small side, broadcast after a size check), and the exact
    distance is applied after the join.
    """
    band_deg = max(radius_km / grid.km_per_degree * 1.01, 1e-6)
    picks = earliest_points(events, True).where(G.valid("lon", "lat"))
    picks = picks.withColumn("_band", F.floor(F.col("lat").cast("double") / F.lit(band_deg)).cast("long"))
    pl = places.select("place_id", "name", F.col("lon").alias("p_lon"), F.col("lat").alias("p_lat"))
    pl = pl.withColumn("_band0", F.floor(F.col("p_lat").cast("double") / F.lit(band_deg)).cast("long"))
    pl = pl.select("*", F.explode(F.array(F.col("_band0") - 1, F.col("_band0"), F.col("_band0") + 1)).alias("_band"))
    pairs = picks.join(_broadcast_if_small(pl), on="_band", how="inner")
    near = pairs.where(G.planar_distance_km("p_lon", "p_lat", "lon", "lat", grid=grid) <= F.lit(radius_km))
    return (near.groupBy("place_id", "name", utc_date("event_time").alias("day"))
                .agg(F.countDistinct("ride_id").alias("pickups"), F.countDistinct("driver_id").alias("drivers")))


def od_cell_flows(events: DataFrame, fares: DataFrame, factor: int = 10, grid: G.Grid = G.CITY) -> DataFrame:
    """Completed rides between coarse cells per day, with mean minutes and mean fare.

    The rides come from one aggregation of the events per ride; fares are
    reduced per ride (sum and count of distinct rows) before the join, so the
    final per-(day, origin, destination) aggregation sees one row per ride.
    """
    ends = ride_endpoints(events).where(F.col("start_time").isNotNull() & F.col("end_time").isNotNull())
    rides = ends.where(G.in_area("slon", "slat", grid) & G.in_area("elon", "elat", grid))
    rides = rides.select("ride_id", utc_date("start_time").alias("day"), coarse_cell("slon", "slat", factor, grid).alias("origin"),
                         coarse_cell("elon", "elat", factor, grid).alias("destination"),
                         ((micros("end_time") - micros("start_time")) / F.lit(float(MICROS_PER_MINUTE))).alias("minutes"))
    from ridewatch.operators.fares import distinct_by_ride
    per_ride = (distinct_by_ride(fares.select("ride_id", "taxi_id", "driver_id", "start_time", "payment_type", "tip",
                                              "tolls", "total_fare")).groupBy("ride_id")
                .agg(F.sum(F.col("total_fare").cast("double")).alias("_fsum"), F.count(F.lit(1)).alias("_fn")))
    joined = rides.join(per_ride, on="ride_id", how="left")
    return joined.groupBy("day", "origin", "destination").agg(
        F.count(F.lit(1)).alias("rides"), F.avg("minutes").alias("mean_minutes"),
        (F.sum("_fsum") / F.sum("_fn")).alias("mean_fare"))


ROUTE_SCHEMA = "ride_id long, seq int, cell int"


def _walk_batch(ride_id: np.ndarray, x0: np.ndarray, y0: np.ndarray, x1: np.ndarray, y1: np.ndarray,
                columns: int, corrected: bool) -> pd.DataFrame:
    """Walk all routes of one batch together, one step per iteration."""
    swap = x1 < x0
    xs = np.where(swap, x1, x0).astype(np.int64)
    ys = np.where(swap, y1, y0).astype(np.int64)
    xe = np.where(swap, x0, x1).astype(np.int64)
    ye = np.where(swap, y0, y1).astype(np.int64)
    slope = (ye - ys).astype(np.float64) / ((xe - xs).astype(np.float64) + 1e-8)
    cap = np.abs(xe - xs) + np.abs(ye - ys)
    x, y = xs.copy(), ys.copy()
    ids, seqs, cells = [ride_id], [np.zeros(len(ride_id), np.int32)], [(x + columns * y).astype(np.int32)]
    steps = np.zeros(len(ride_id), np.int64)
    active = ((x < xe) | (y != ye)) & (steps < cap)
    rising = slope > 0
    skip = 1 if corrected else 2
    while active.any():
        idx = np.nonzero(active)[0]
        xa, ya, sl = x[idx], y[idx], slope[idx]
        b = (xa - xs[idx] + 0.5) * sl + ys[idx]
        up = rising[idx]
        dx = np.zeros(len(idx), np.int64)
        dy = np.zeros(len(idx), np.int64)
        # Rising lines: diagonal when the line crosses near the corner, else right or up.
        diag_up = up & (np.abs(b - 0.5 - ya) < 0.05)
        right_up = up & ~diag_up & (b - 0.5 < ya)
        only_up = up & ~diag_up & ~right_up
        # Flat or falling lines: diagonal (two columns, as established), else right or down.
        diag_dn = ~up & (np.abs(b + 0.5 - ya) < 0.05)
        right_dn = ~up & ~diag_dn & (b + 0.5 > ya)
        only_dn = ~up & ~diag_dn & ~right_dn
        dx[diag_up | right_up | right_dn] = 1
        dx[diag_dn] = skip
        dy[diag_up | only_up] = 1
        dy[diag_dn | only_dn] = -1
        x[idx] = xa + dx
        y[idx] = ya + dy
        steps[idx] += 1
        ids.append(ride_id[idx])
        seqs.append(steps[idx].astype(np.int32))
        cells.append((x[idx] + columns * y[idx]).astype(np.int32))
        active = ((x < xe) | (y != ye)) & (steps < cap)
    return pd.DataFrame({"ride_id": np.concatenate(ids).astype(np.int64),
                         "seq": np.concatenate(seqs), "cell": np.concatenate(cells)})


def _rides_per_cell(steps: pd.DataFrame) -> pd.DataFrame:
    """Number of distinct rides in each cell."""
    once = steps[["ride_id", "cell"]].drop_duplicates()
    return once.groupby("cell").size().rename("rides").reset_index()


def ride_route_cells(events: DataFrame, corrected: bool = False, grid: G.Grid = G.CITY, summed: bool = False) -> DataFrame:
    """Cells along each ride's straight route, from its earliest START row, both ends in the area.

    Each step depends on the previous one, so the walk runs in
    ``mapInPandas``: Spark partitions the rides and each Arrow batch advances
    all of its routes together in NumPy. ``corrected`` replaces the
    established two-column diagonal step on falling lines by a one-column step.
    ``summed`` gives (cell, rides) instead of steps: how many rides of each Arrow
    batch reach the cell. A ride is in one batch only, so these numbers add up.
    """
    s = events.where(F.col("is_start")).groupBy("ride_id").agg(
        F.min(F.struct(F.col("event_time").alias("t"), "start_lon", "start_lat", "end_lon", "end_lat")).alias("_r"))
    pts = s.select("ride_id", F.col("_r.start_lon").alias("slon"), F.col("_r.start_lat").alias("slat"),
                   F.col("_r.end_lon").alias("elon"), F.col("_r.end_lat").alias("elat"))
    pts = pts.where(G.in_area("slon", "slat", grid) & G.in_area("elon", "elat", grid))
    xy = pts.select("ride_id", G.grid_x("slon", grid).cast("long").alias("x0"), G.grid_y("slat", grid).cast("long").alias("y0"),
                    G.grid_x("elon", grid).cast("long").alias("x1"), G.grid_y("elat", grid).cast("long").alias("y1"))
    columns = grid.columns
    ship_library(events.sparkSession)

    def walk(batches):
        for pdf in batches:
            if len(pdf):
                steps = _walk_batch(pdf["ride_id"].to_numpy(), pdf["x0"].to_numpy(), pdf["y0"].to_numpy(),
                                    pdf["x1"].to_numpy(), pdf["y1"].to_numpy(), columns, corrected)
                yield _rides_per_cell(steps) if summed else steps

    return xy.mapInPandas(walk, "cell int, rides long" if summed else ROUTE_SCHEMA)


def route_cell_traffic(events: DataFrame, grid: G.Grid = G.CITY) -> DataFrame:
    """Number of distinct rides whose route passes through each cell."""
    return ride_route_cells(events, grid=grid, summed=True).groupBy("cell").agg(F.sum("rides").alias("rides"))
