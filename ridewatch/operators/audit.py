"""Check ride events against what the alerts assume of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OK = "ok"


def audited_events(events: DataFrame) -> DataFrame:
    """Every distinct event with a ``verdict`` and ``copies``, the number of rows it stands for.

    The first that applies: ``repeated`` (not the earliest row of its ride and side), ``no_start`` (an END
    whose ride has no START), ``conflict`` (the ride names several taxis or drivers),
    ``reversed`` (an END before the ride's earliest START) and ``ok``.

    Equal rows are counted before anything is shuffled by ride, so a row repeated any number of
    times costs no more than one. Of equally early rows the smallest stays; its own copies are repeated.
    """
    columns = events.columns
    others = [c for c in columns if c not in ("ride_id", "is_start", "event_time")]
    whole = F.struct("event_time", *others)
    distinct = events.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    is_start = F.col("is_start")
    facts = distinct.groupBy("ride_id").agg(
        F.min(F.when(is_start, whole)).alias("_start"), F.min(F.when(~is_start, whole)).alias("_end"),
        ((F.min("taxi_id") != F.max("taxi_id")) | (F.min("driver_id") != F.max("driver_id"))).alias("_conflict"))
    judged = distinct.join(facts, "ride_id")
    first = whole.eqNullSafe(F.when(is_start, F.col("_start")).otherwise(F.col("_end")))
    verdict = (F.when(F.col("_start").isNull(), "no_start").when(F.col("_conflict"), "conflict")
               .when(~is_start & (F.col("event_time") < F.col("_start.event_time")), "reversed").otherwise(OK))
    parts = F.array(F.struct(F.when(first, verdict).alias("verdict"), F.lit(1).cast("long").alias("copies")),
                    F.struct(F.lit("repeated").alias("verdict"), (F.col("_n") - first.cast("long")).alias("copies")))
    return judged.select(*columns, F.inline(F.filter(parts, lambda p: p.verdict.isNotNull() & (p.copies > 0))))
