"""Where free taxis stand, beside where they are wanted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridewatch.functions import geo as G
from ridewatch.functions.timeutil import MICROS_PER_HOUR, micros, utc_hour
from ridewatch.operators.geo import coarse_cell, earliest_points


def _first_number(column: str) -> list[Column]:
    """Fields by which a struct maximum takes the smallest number, then NaN, then null."""
    c = F.col(column)
    return [F.when(c.isNull(), 0).when(F.isnan(c), 1).otherwise(2), F.when(~F.isnan(c), -c)]


def taxi_supply(events: DataFrame, factor: int = 10, grid: G.Grid = G.CITY) -> DataFrame:
    """Free taxis in each coarse cell at every whole hour, and the pick-ups there in the hour that follows.

    A taxi is free at an hour if its last event until then is an END, and stands where
    that ride ended. Events are ordered by time, START before END, then ride id; where rows
    tie, the smallest point counts, NaN and null last. Points outside the area don't count.

    Only a taxi's last event before each hour matters, so one aggregation leaves at most a row per
    taxi and hour. The time a taxi then stands free is one more in its cell at the
    first hour and one less at the hour that ends it; running sums of these changes give the counts.
    """
    until = F.ceil(micros("event_time") / F.lit(MICROS_PER_HOUR)).cast("long")
    point = [*_first_number("end_lon"), *_first_number("end_lat")]
    order = F.struct("event_time", ~F.col("is_start"), "ride_id", *point)
    last = events.groupBy("taxi_id", until.alias("hour")).agg(F.max_by(F.struct("is_start", "end_lon", "end_lat"), order).alias("_last"))
    taxi = Window.partitionBy("taxi_id").orderBy("hour")
    free = (last.select("hour", F.lead("hour").over(taxi).alias("_taken"), "_last.*")
            .where(~F.col("is_start") & G.in_area("end_lon", "end_lat", grid)))
    changes = free.select(coarse_cell("end_lon", "end_lat", factor, grid).alias("cell"), F.explode(F.array_compact(F.array(
        F.struct("hour", F.lit(1).alias("change")),
        F.when(F.col("_taken").isNotNull(), F.struct(F.col("_taken").alias("hour"), F.lit(-1).alias("change")))))).alias("_c"))
    changes = changes.groupBy("cell", "_c.hour").agg(F.sum("_c.change").alias("change"))
    end = F.lit(events.agg(F.floor(F.max(micros("event_time")) / F.lit(MICROS_PER_HOUR))).first()[0]).cast("long")
    cell = Window.partitionBy("cell").orderBy("hour")
    standing = (changes.withColumn("free_taxis", F.sum("change").over(cell)).withColumn(
        "_until", F.least(F.lead("hour").over(cell) - 1, end)).where((F.col("free_taxis") > 0) & (F.col("hour") <= F.col("_until"))))
    supply = standing.select(F.explode(F.sequence("hour", "_until")).alias("_h"), "cell", "free_taxis").select(
        F.timestamp_micros(F.col("_h") * F.lit(MICROS_PER_HOUR)).alias("hour"), "cell", "free_taxis", F.lit(0).cast("long").alias("pickups"))
    demand = earliest_points(events, True).where(G.in_area("lon", "lat", grid)).select(
        utc_hour("event_time").alias("hour"), coarse_cell("lon", "lat", factor, grid).alias("cell"),
        F.lit(0).cast("long").alias("free_taxis"), F.lit(1).cast("long").alias("pickups"))
    return supply.unionByName(demand).groupBy("hour", "cell").agg(F.sum("free_taxis").alias("free_taxis"), F.sum("pickups").alias("pickups"))
