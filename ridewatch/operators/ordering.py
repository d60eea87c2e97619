"""Positions and running totals within groups that may be heavily skewed.

``Window.partitionBy(key)`` sends every row of a key to one task, which fails
when one driver holds a large share of all rows. These operators instead range
partition on (key, order) — Spark samples the data, so a hot key is spread
over many partitions — and number rows inside each partition in sort order.
A small table of per-(partition, key) counts then gives each partition its
offset within the key. All steps are DataFrame operators: no rows go to the
driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridewatch.functions.timeutil import col_of
from ridewatch.session import checkpoint_root

_PID, _IDX = "_part_id", "_part_idx"


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _ranged(df: DataFrame, by: list[str], order: list[Column], num_partitions: int | None) -> DataFrame:
    # A random last key splits rows that tie on every real key (repeated copies of one
    # event, say) over several partitions; their relative order is arbitrary anyway.
    keys = [F.col(b).asc_nulls_first() for b in by] + list(order) + [F.col("_tie")]
    df = df.withColumn("_tie", F.rand(17))
    ranged = df.repartitionByRange(_partitions(df, num_partitions), *keys).sortWithinPartitions(*keys).drop("_tie")
    numbered = ranged.withColumn(_PID, F.spark_partition_id()).withColumn(_IDX, F.monotonically_increasing_id())
    # Range bounds come from a sample whose rows depend on the input's order, and
    # the input may itself be a shuffle output; the numbered rows are therefore
    # written once to the checkpoint folder so that the offsets and the rows they
    # are joined back to come from the same partitioning. This also cuts the
    # lineage, so a lost executor re-reads the files instead of re-sorting.
    checkpoint_root(df.sparkSession)
    return numbered.checkpoint(eager=True)


def _offsets(ranged: DataFrame, by: list[str], value: Column | None) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("_n"), F.min(_IDX).alias("_first")]
    if value is not None:
        aggs.append(F.sum(value).alias("_tot"))
    per_part = ranged.groupBy(_PID, *by).agg(*aggs)
    earlier = (Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))) \
        .orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    total_col = "_tot" if value is not None else "_n"
    return per_part.withColumn("_before", F.coalesce(F.sum(total_col).over(earlier), F.lit(0)))


def sequence_within(df: DataFrame, by: list[str], order: list, name: str = "seq",
                    num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1..n, the row's position within its ``by`` group in ``order``.

    Rows tied on every order key get distinct, arbitrary positions. With an
    empty ``by`` the position is global.
    """
    order = [col_of(o) for o in order]
    ranged = _ranged(df, by, order, num_partitions)
    offsets = _offsets(ranged, by, None).select(_PID, *by, "_before", "_first")
    joined = ranged.join(offsets, on=[_PID, *by], how="inner")
    pos = F.col("_before") + F.col(_IDX) - F.col("_first") + F.lit(1)
    return joined.withColumn(name, pos.cast("long")).drop(_PID, _IDX, "_before", "_first")


def running_max_before(df: DataFrame, order: list, value, name: str, num_partitions: int | None = None,
                       smallest: bool = False) -> DataFrame:
    """Add ``name``, the largest (or with ``smallest``, the smallest) ``value`` over all rows
    strictly before each row in ``order``; null for the first row.

    Rows are range partitioned in order; each partition's running extreme is
    completed by the extreme of all earlier partitions (a table of one row per
    partition). ``value`` may be any orderable type, structs included.
    """
    order = [col_of(o) for o in order]
    value = col_of(value)
    pick = F.min if smallest else F.max
    ranged = _ranged(df, [], order, num_partitions).withColumn("_val", value)
    per_part = ranged.groupBy(_PID).agg(pick("_val").alias("_pext"))
    earlier = Window.partitionBy(F.lit(0)).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(_PID, pick("_pext").over(earlier).alias("_before"))
    local_w = Window.partitionBy(_PID).orderBy(_IDX).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", pick("_val").over(local_w))
    joined = local.join(offsets, on=_PID, how="inner")
    both = (F.least if smallest else F.greatest)(F.col("_before"), F.col("_local"))
    return joined.withColumn(name, both).drop(_PID, _IDX, "_before", "_local", "_val")


def session_numbers(df: DataFrame, by: list[str], time_col: str, gap_us: int, name: str,
                    num_partitions: int | None = None) -> DataFrame:
    """Number the sessions of each ``by`` group in one range-partitioned pass.

    A row starts a new session when the row before it (in time order, within
    its group) is more than ``gap_us`` earlier, or when it is the group's
    first row. The row before is found with a window inside each range
    partition and, for the first row of a group in a partition, from the last
    time of that group in the nearest earlier partition (a small table of one
    row per partition and group). ``name`` is the running count of session
    starts, completed across partitions the same way.
    """
    ranged = _ranged(df, by, [F.col(time_col)], num_partitions)
    in_part = Window.partitionBy(_PID, *by).orderBy(_IDX)
    local = ranged.withColumn("_prev", F.lag(time_col).over(in_part))
    key_w = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
    lasts = (ranged.groupBy(_PID, *by).agg(F.max(time_col).alias("_last"))
             .withColumn("_carry", F.lag("_last").over(key_w.orderBy(_PID))))
    prev = F.coalesce(F.col("_prev"), F.col("_carry"))
    starts = F.when(prev.isNull() | (F.unix_micros(time_col) - F.unix_micros(prev) > F.lit(gap_us)), 1).otherwise(0)
    flagged = local.join(lasts.select(_PID, *by, "_carry"), on=[_PID, *by], how="inner").withColumn("_new", starts)
    counted = flagged.withColumn("_local", F.sum("_new").over(in_part.rowsBetween(Window.unboundedPreceding, 0)))
    totals = flagged.groupBy(_PID, *by).agg(F.sum("_new").alias("_tot"))
    earlier = key_w.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_before", F.coalesce(F.sum("_tot").over(earlier), F.lit(0))).select(_PID, *by, "_before")
    numbered = counted.join(offsets, on=[_PID, *by], how="inner")
    return numbered.withColumn(name, F.col("_before") + F.col("_local")).drop(
        _PID, _IDX, "_prev", "_carry", "_new", "_local", "_before")
