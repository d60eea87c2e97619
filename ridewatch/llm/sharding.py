"""Even shards by histogram sort: find exact splitters first, then move the rows once."""

from __future__ import annotations

from bisect import bisect_right

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import scratch_path

KEY_BITS, FIRST_BITS, NEXT_BITS = 63, 15, 8


def find_splitters(keyed: DataFrame, cells: int, total: int, tolerance: int) -> list[tuple[int, int]]:
    """(key, rows below it) of the ``cells`` - 1 boundaries that cut the bytes evenly.

    Each round counts bytes and rows between candidate keys over all partitions
    and looks closer only where a boundary lies, until a candidate has the
    wanted bytes below it, give or take ``tolerance``.
    """
    spark = keyed.sparkSession
    found: dict[int, tuple[int, int]] = {}
    wanted = {k: (0, 0, 0) for k in range(1, cells)}  # prefix, bytes and rows below the prefix
    bits, step = 0, FIRST_BITS
    while wanted:
        shift = KEY_BITS - bits - step
        rows = keyed
        if bits:
            open_cells = spark.createDataFrame([(p,) for p in sorted({p for p, _, _ in wanted.values()})], "_prefix long")
            rows = rows.join(F.broadcast(open_cells), F.shiftright("_key", KEY_BITS - bits) == F.col("_prefix"))
        counted = (rows.groupBy(F.shiftright("_key", shift).alias("cell"))
                   .agg(F.sum("_size").alias("bytes"), F.count("*").alias("rows")).collect())
        inside: dict[int, list] = {}
        for r in sorted(counted, key=lambda r: r.cell):
            inside.setdefault(r.cell >> step, []).append(r)
        closer = {}
        for k, (prefix, bytes_below, rows_below) in wanted.items():
            target = total * k // cells
            for r in inside[prefix]:
                if bytes_below + r.bytes > target:
                    break
                bytes_below, rows_below = bytes_below + r.bytes, rows_below + r.rows
            if target - bytes_below <= tolerance or r.rows == 1 or not shift:
                if bytes_below + r.bytes - target < target - bytes_below:
                    found[k] = ((r.cell + 1) << shift, rows_below + r.rows)
                else:
                    found[k] = (r.cell << shift, rows_below)
            else:
                closer[k] = (r.cell, bytes_below, rows_below)
        wanted, bits, step = closer, bits + step, NEXT_BITS
    return [found[k] for k in range(1, cells)]


def balance_shards(rows: DataFrame, shards: int, size: str = "size", group: str = "text_crc32",
                   tolerance: float = 0.0005, cell_bytes: int = 1 << 30) -> DataFrame:
    """Deal rows into ``shards`` of nearly equal total ``size``, adding ``shard`` and ``slot``.

    Rows are ordered by a hash key that keeps rows of one ``group`` value (a
    number under 2^32) next to each other, so they mostly share a shard, yet a
    group larger than a shard is cut. Splitters are found by counting, to
    within ``tolerance`` of a shard; then all rows move in one exchange. A shard
    over ``cell_bytes`` is cut into several tasks. ``slot`` counts a shard's rows
    from 0 without gaps.

    Null sizes count as 0 and null groups as 0; columns named shard or slot are
    replaced; repeated rows each get a place; an empty table stays empty.
    """
    spark, path = rows.sparkSession, scratch_path(rows.sparkSession, "shards")
    # The written copy pins each row's key, which tells even identical rows apart.
    own = F.xxhash64(F.monotonically_increasing_id()).bitwiseAND((1 << 31) - 1)
    (rows.drop("shard", "slot").withColumn("_size", F.coalesce(F.col(size).cast("long"), F.lit(0)))
     .withColumn("_key", F.shiftleft(F.coalesce(F.col(group).cast("long"), F.lit(0)), 31).bitwiseOR(own))
     .write.parquet(path))
    keyed = spark.read.parquet(path)
    total = keyed.agg(F.coalesce(F.sum("_size"), F.lit(0))).first()[0]
    parts = 1 + total // shards // cell_bytes
    splitters = find_splitters(keyed.select("_key", "_size"), shards * parts, total,
                               int(tolerance * total / shards / parts)) if total else []

    keys = [key for key, _ in splitters]
    first_rows = [0, *(below for _, below in splitters)]
    shift = KEY_BITS - FIRST_BITS
    by_prefix: dict[int, list[int]] = {}
    for key in keys:
        by_prefix.setdefault(key >> shift, []).append(key)
    # For each leading part of a key: splitters below it, and those inside it.
    table = [(p, bisect_right(keys, (p << shift) - 1), by_prefix.get(p, [])) for p in range(1 << FIRST_BITS)]
    lookup = spark.createDataFrame(table, "_prefix long, _below int, _inside array<long>")
    offsets = spark.createDataFrame([(i, n - first_rows[i // parts * parts]) for i, n in enumerate(first_rows)],
                                    "_cell int, _offset long")
    celled = (keyed.withColumn("_prefix", F.shiftright("_key", shift)).join(F.broadcast(lookup), "_prefix")
              .withColumn("_cell", F.col("_below") + F.size(F.filter("_inside", lambda k: k <= F.col("_key"))))
              .drop("_prefix", "_below", "_inside", "_size"))
    place = F.row_number().over(Window.partitionBy("_cell").orderBy("_key")) - 1
    return (celled.withColumn("_place", place).join(F.broadcast(offsets), "_cell")
            .withColumn("shard", F.floor(F.col("_cell") / parts).cast("int"))
            .withColumn("slot", (F.col("_place") + F.col("_offset")).cast("long"))
            .drop("_cell", "_key", "_place", "_offset"))
