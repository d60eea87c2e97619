"""Learn how long rides take, and predict it from what a START tells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewatch.functions import geo as G
from ridewatch.functions.timeutil import MICROS_PER_MINUTE, micros, utc_hour_of_day

#: Distances are told apart by half kilometres up to this many; further ones count as this far.
FARTHEST = 200
UNKNOWN = -1


def ride_starts(events: DataFrame) -> DataFrame:
    """Each ride with a START: its time, what the prediction looks at, and its duration once it has ended.

    ``half`` deals the rides into two halves by their id. A drop-off of (0, 0), or without a number, is unknown.
    """
    start = F.struct("event_time", "start_lon", "start_lat", "end_lon", "end_lat")
    rides = events.groupBy("ride_id").agg(F.min(F.when(F.col("is_start"), start)).alias("_s"),
                                          F.min(F.when(~F.col("is_start"), F.col("event_time"))).alias("_end")).where("_s is not null")
    rides = rides.select("ride_id", F.col("_s.event_time").alias("start_time"), "_end", "_s.*").drop("event_time")
    known = (F.col("end_lon") != 0) | (F.col("end_lat") != 0)
    km = F.when(known, G.planar_distance_km("start_lon", "start_lat", "end_lon", "end_lat", corrected=True))
    far = F.when(~F.isnan(km), F.least(F.floor(km * 2), F.lit(FARTHEST)))
    return rides.select("ride_id", "start_time", F.coalesce(far, F.lit(UNKNOWN)).cast("int").alias("distance"),
                        utc_hour_of_day("start_time").alias("hour"), F.pmod(F.xxhash64("ride_id"), F.lit(2)).cast("int").alias("half"),
                        ((micros("_end") - micros("start_time")) / F.lit(float(MICROS_PER_MINUTE))).alias("actual_minutes"))


def learn_durations(rides: DataFrame) -> DataFrame:
    """The median duration by distance and hour of day, by distance, and of all: (half, distance, hour, rides, minutes).

    Each half of the rides is learned from by itself. One ROLLUP gives all levels; places that don't matter are null.
    """
    done = rides.where("actual_minutes is not null")
    levels = done.rollup("half", "distance", "hour").agg(F.count("*").alias("rides"), F.percentile_approx("actual_minutes", 0.5, 1000).alias("minutes"))
    return levels.where("half is not null")


def predict_durations(rides: DataFrame, learned: DataFrame, min_rides: int = 30, otherwise: float = 15.0) -> DataFrame:
    """``predicted_minutes`` of each ride, from the closest level that knows at least ``min_rides``.

    A ride is predicted from the half it isn't in, so its own END never counts. Without any
    finished ride there, the prediction is ``otherwise``. The table learned has at most a few
    thousand rows, whatever the number of rides, and is broadcast.
    """
    def level(name: str, condition: Column, keys: list[str]) -> DataFrame:
        rows = learned.where(condition).select((1 - F.col("half")).alias("half"), *keys, F.col("minutes").alias(name))
        return F.broadcast(rows)

    enough, distance, hour = F.col("rides") >= min_rides, F.col("distance").isNotNull(), F.col("hour").isNotNull()
    found = (rides.join(level("_hour", enough & hour, ["distance", "hour"]), ["half", "distance", "hour"], "left")
             .join(level("_distance", enough & distance & ~hour, ["distance"]), ["half", "distance"], "left")
             .join(level("_all", ~distance, []), ["half"], "left"))
    return found.select("ride_id", "start_time", F.coalesce("_hour", "_distance", "_all", F.lit(otherwise)).alias("predicted_minutes"), "actual_minutes")
