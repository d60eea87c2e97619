"""Comma-joined text lines of rides, fares and ride-and-fare pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewatch.functions.textfmt import float_text, iso_instant, java_text, joined_line


def ride_line(p: str = "") -> Column:
    return joined_line([
        java_text(F.col(f"{p}ride_id")),
        F.when(F.col(f"{p}is_start").isNull(), F.lit("null"))
         .when(F.col(f"{p}is_start"), F.lit("START")).otherwise(F.lit("END")),
        F.coalesce(iso_instant(F.col(f"{p}event_time")), F.lit("null")),
        *[float_text(F.col(f"{p}{c}")) for c in ("start_lon", "start_lat", "end_lon", "end_lat")],
        *[java_text(F.col(f"{p}{c}")) for c in ("passenger_cnt", "taxi_id", "driver_id")],
    ])


def fare_line(p: str = "") -> Column:
    return joined_line([
        java_text(F.col(f"{p}ride_id")), java_text(F.col(f"{p}taxi_id")), java_text(F.col(f"{p}driver_id")),
        F.coalesce(iso_instant(F.col(f"{p}start_time")), F.lit("null")),
        java_text(F.col(f"{p}payment_type")),
        *[float_text(F.col(f"{p}{c}")) for c in ("tip", "tolls", "total_fare")],
    ])


def export_ride_lines(events: DataFrame) -> DataFrame:
    return events.select(ride_line().alias("line"))


def export_fare_lines(fares: DataFrame) -> DataFrame:
    return fares.select(fare_line().alias("line"))


def export_ride_fare_lines(events: DataFrame, fares: DataFrame) -> DataFrame:
    """Every START row with every fare row of its ride as ``<ride / fare>``; repeats multiply."""
    starts = events.where(F.col("is_start")).select(F.col("ride_id").alias("_rid"), ride_line().alias("_r"))
    fare_rows = fares.select(F.col("ride_id").alias("_rid"), fare_line().alias("_f"))
    pairs = starts.join(fare_rows, on="_rid", how="inner")
    return pairs.select(F.concat(F.lit("<"), F.col("_r"), F.lit(" / "), F.col("_f"), F.lit(">")).alias("line"))
