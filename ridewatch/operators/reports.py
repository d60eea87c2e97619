"""Reports that combine pairing, fares and geography: daily driver summaries,
distance totals, rides under way over time, the alert backlog, duration
quantiles and the completed-trip table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridewatch.functions import geo as G
from ridewatch.functions.timeutil import (MICROS_PER_HOUR, MICROS_PER_MINUTE, MICROS_PER_SECOND, TWO_HOURS_US,
                                          micros, to_limit_us, utc_date, utc_hour_of_day)
from ridewatch.operators.geo import ride_endpoints
from ridewatch.operators.pairing import END_TIME, START_TIME, over_limit, ride_pairs, ride_summary


def driver_daily_summary(events: DataFrame, fares: DataFrame, limit=TWO_HOURS_US) -> DataFrame:
    """Per driver and UTC day of START: rides, completed rides, minutes, long rides, fares and tips."""
    limit_us = to_limit_us(limit)
    rides = ride_summary(events).where(F.col(START_TIME).isNotNull())
    rides = rides.select("ride_id", "driver_id", utc_date(START_TIME).alias("day"),
                         F.col(END_TIME).isNotNull().alias("_done"),
                         F.when(F.col(END_TIME).isNotNull(),
                                (micros(END_TIME) - micros(START_TIME)) / F.lit(float(MICROS_PER_MINUTE))).alias("_min"),
                         (F.col(END_TIME).isNull() | over_limit(limit_us)).alias("_alert"))
    from ridewatch.operators.fares import distinct_by_ride
    money = (distinct_by_ride(fares).groupBy("ride_id")
             .agg(F.sum(F.col("total_fare").cast("double")).alias("_fare"), F.sum(F.col("tip").cast("double")).alias("_tip")))
    joined = rides.join(money, on="ride_id", how="left")
    return joined.groupBy("driver_id", "day").agg(
        F.count(F.lit(1)).alias("rides"),
        F.count(F.when(F.col("_done"), 1)).alias("completed"),
        F.coalesce(F.sum("_min"), F.lit(0.0)).alias("minutes"),
        F.count(F.when(F.col("_alert"), 1)).alias("long_rides"),
        F.coalesce(F.sum("_fare"), F.lit(0.0)).alias("fare_total"),
        F.coalesce(F.sum("_tip"), F.lit(0.0)).alias("tips"))


def completed_rides_with_points(events: DataFrame) -> DataFrame:
    """Rides with both sides, from one aggregation per ride: times, earliest START's start point
    and earliest END's end point, the START row's driver and taxi and the smallest of each."""
    ends = ride_endpoints(events)
    return ends.where(F.col("start_time").isNotNull() & F.col("end_time").isNotNull())


def driver_distance_totals(events: DataFrame) -> DataFrame:
    """Total and mean planar distance of completed rides per driver."""
    rides = completed_rides_with_points(events)
    d = G.planar_distance_km("slon", "slat", "elon", "elat")
    per = rides.select("driver_id", d.alias("_km"))
    return per.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("rides"),
        F.count("_km").alias("measured"),
        F.sum("_km").alias("total_km"),
        F.avg("_km").alias("mean_km"))


def _ceil_to(us_col, unit: int):
    """Smallest multiple of ``unit`` at or after the instant (microseconds)."""
    return -F.floor(-us_col / F.lit(unit)).cast("long") * F.lit(unit)


def _time_axis(spark, lo: int, hi: int, unit: int, name: str) -> DataFrame:
    n = (hi - lo) // unit + 1
    return spark.range(0, n).select(F.timestamp_micros(F.lit(lo) + F.col("id") * F.lit(unit)).alias(name))


def _running(deltas: DataFrame, axis: DataFrame, name: str, cols: list[str]) -> DataFrame:
    """Join per-instant deltas onto the time axis and take running sums in time order.

    The running sum is a single ordered window over the axis: its size is the
    number of instants (minutes or hours of the span), not the data size.
    """
    per = deltas.groupBy(name).agg(*[F.sum(c).alias(c) for c in cols])
    joined = axis.join(per, on=name, how="left")
    w = Window.orderBy(name).rowsBetween(Window.unboundedPreceding, 0)
    return joined.select(name, *[F.coalesce(F.sum(F.coalesce(F.col(c), F.lit(0))).over(w), F.lit(0)).cast("long").alias(c)
                                 for c in cols])


def rides_in_progress(events: DataFrame, limit=TWO_HOURS_US) -> DataFrame:
    """Rides under way at the start of every UTC minute between the first and last START.

    Each ride adds +1 at the first minute at or after its START and -1 at the
    first minute at or after its END; the count at a minute is the running sum
    of these deltas. ``open_over_limit`` does the same from the first minute
    strictly past START + limit.
    """
    limit_us = to_limit_us(limit)
    started = ride_pairs(events).where(F.col(START_TIME).isNotNull())
    rides = started.where(F.col(END_TIME).isNull() | (micros(END_TIME) > micros(START_TIME)))
    s_us, e_us = micros(START_TIME), micros(END_TIME)
    enter = _ceil_to(s_us, MICROS_PER_MINUTE)
    leave = _ceil_to(e_us, MICROS_PER_MINUTE)
    overdue_from = (F.floor((s_us + F.lit(limit_us)) / F.lit(MICROS_PER_MINUTE)).cast("long") + 1) * F.lit(MICROS_PER_MINUTE)
    deltas = rides.select(F.explode(F.array(
        F.struct(enter.alias("t"), F.lit(1).alias("a"), F.lit(0).alias("b")),
        F.struct(leave.alias("t"), F.lit(-1).alias("a"), F.lit(0).alias("b")),
        F.struct(F.when(leave.isNull() | (leave > overdue_from), overdue_from).alias("t"),
                 F.lit(0).alias("a"), F.lit(1).alias("b")),
        F.struct(F.when(leave > overdue_from, leave).alias("t"), F.lit(0).alias("a"), F.lit(-1).alias("b")),
    )).alias("d")).where(F.col("d.t").isNotNull())
    deltas = deltas.select(F.timestamp_micros(F.col("d.t")).alias("minute"),
                           F.col("d.a").alias("in_progress"), F.col("d.b").alias("open_over_limit"))
    span = started.agg(F.min(micros(START_TIME)).alias("lo"), F.max(micros(START_TIME)).alias("hi")).first()
    spark = events.sparkSession
    if span is None or span.lo is None:
        return spark.createDataFrame([], "minute timestamp, in_progress bigint, open_over_limit bigint")
    lo = _floor_us(span.lo, MICROS_PER_MINUTE)
    hi = _floor_us(span.hi, MICROS_PER_MINUTE)
    axis = _time_axis(spark, lo, hi, MICROS_PER_MINUTE, "minute")
    return _running(deltas, axis, "minute", ["in_progress", "open_over_limit"])


def _floor_us(us: int, unit: int) -> int:
    return us - us % unit


def open_rides_by_hour(events: DataFrame, limit=TWO_HOURS_US) -> DataFrame:
    """The alert backlog at every whole UTC hour: overdue and long rides as of that hour.

    For a ride with earliest START s and earliest END e, it is overdue at
    hours in [s + limit, e) and long from e on when e - s exceeds the limit.
    These intervals become +1/-1 deltas whose running sums give the counts.
    """
    limit_us = to_limit_us(limit)
    rides = ride_pairs(events).where(F.col(START_TIME).isNotNull())
    s_us, e_us = micros(START_TIME), micros(END_TIME)
    overdue_on = _ceil_to(s_us + F.lit(limit_us), MICROS_PER_HOUR)
    end_seen = _ceil_to(e_us, MICROS_PER_HOUR)
    is_long = F.col(END_TIME).isNotNull() & over_limit(limit_us)
    deltas = rides.select(F.explode(F.array(
        F.struct(F.when(end_seen.isNull() | (end_seen > overdue_on), overdue_on).alias("t"),
                 F.lit(1).alias("o"), F.lit(0).alias("l")),
        F.struct(F.when(end_seen > overdue_on, end_seen).alias("t"), F.lit(-1).alias("o"), F.lit(0).alias("l")),
        F.struct(F.when(is_long, end_seen).alias("t"), F.lit(0).alias("o"), F.lit(1).alias("l")),
    )).alias("d")).where(F.col("d.t").isNotNull())
    deltas = deltas.select(F.timestamp_micros(F.col("d.t")).alias("as_of"),
                           F.col("d.o").alias("overdue"), F.col("d.l").alias("long_rides"))
    span = rides.agg(F.min(micros(START_TIME)).alias("lo"), F.max(micros(START_TIME)).alias("hi")).first()
    spark = events.sparkSession
    if span is None or span.lo is None:
        return spark.createDataFrame([], "as_of timestamp, overdue bigint, long_rides bigint, alerts_total bigint")
    lo = _floor_us(span.lo, MICROS_PER_HOUR)
    hi = _floor_us(span.hi, MICROS_PER_HOUR) + MICROS_PER_HOUR
    axis = _time_axis(spark, lo, hi, MICROS_PER_HOUR, "as_of")
    out = _running(deltas, axis, "as_of", ["overdue", "long_rides"])
    return out.withColumn("alerts_total", F.col("overdue") + F.col("long_rides"))


def ride_duration_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile duration (minutes) of completed rides per
    UTC hour of day of START, from mergeable quantile sketches (rank error about 1/accuracy)."""
    pairs = ride_pairs(events).where(F.col(START_TIME).isNotNull() & F.col(END_TIME).isNotNull())
    d = pairs.select(utc_hour_of_day(START_TIME).alias("hour_of_day"),
                     ((micros(END_TIME) - micros(START_TIME)) / F.lit(float(MICROS_PER_MINUTE))).alias("_m"))
    q = d.groupBy("hour_of_day").agg(F.count(F.lit(1)).alias("rides"),
                                     F.percentile_approx("_m", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return q.select("hour_of_day", "rides", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99"))


def completed_trips(events: DataFrame, fares: DataFrame) -> DataFrame:
    """One row per completed ride: times, duration, planar distance and its agreed fare."""
    rides = completed_rides_with_points(events)
    fare = fares.groupBy("ride_id").agg(F.min("total_fare").alias("_lo"), F.max("total_fare").alias("_hi"))
    j = rides.join(fare, on="ride_id", how="left")
    return j.select(
        "ride_id", F.col("row_driver_id").alias("driver_id"), F.col("row_taxi_id").alias("taxi_id"), "start_time", "end_time",
        ((micros("end_time") - micros("start_time")) / F.lit(float(MICROS_PER_SECOND))).alias("duration_s"),
        G.planar_distance_km("slon", "slat", "elon", "elat").alias("distance_km"),
        F.when(F.col("_lo") == F.col("_hi"), F.col("_lo")).alias("total_fare"))
