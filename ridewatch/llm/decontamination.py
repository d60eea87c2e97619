"""Benchmark decontamination that also catches questions with other numbers and names filled in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUMBER, NAME, UNIT = 0, 1, 2
#: A capitalised word inside a sentence is a name; a mark before it keeps that through lower-casing.
NAMED, MARK = r" (?<=[\p{Ll},;] )(?=\p{Lu}\p{Ll})", " \x01"
#: Words and numbers are kept whole, a point or comma inside a number included.
BREAKS = r"(?:[^\p{L}\p{Nd}\x01.,:]|[.,:](?![0-9]))+"
UNITS = ["mm", "cm", "m", "km", "inches", "feet", "miles", "mg", "g", "kg", "tons", "pounds", "ounces", "ml", "l",
         "liters", "litres", "gallons", "seconds", "minutes", "hours", "days", "weeks", "months", "years",
         "dollars", "euros", "cents", "percent", "degrees", "watts", "volts", "hz", "kb", "mb", "gb"]


def tokens_of(text: Column) -> Column:
    """Lower-case words and numbers of a text, names marked."""
    marked = F.regexp_replace(F.coalesce(text, F.lit("")), NAMED, MARK)
    return F.array_remove(F.split(F.lower(marked), BREAKS), "")


def template_windows(texts: DataFrame, keys: list[str], width: int) -> DataFrame:
    """Every window of ``width`` template tokens as (keys, hash, at, slots).

    Numbers, names (capitalised inside a sentence) and units after numbers
    become typed placeholders; ``slots`` holds the numbers and names. Windows that
    are mostly placeholders say nothing as templates: theirs is the hash of the exact
    words and numbers, which are all slots then.
    """
    raw = texts.select(*keys, tokens_of(F.col("text")).alias("_raw"))

    def template(token: Column, i: Column) -> Column:
        return (F.when(token < ":", F.when(token < "0", F.lit(NAME)).otherwise(F.lit(NUMBER)))
                .when(token.isin(UNITS) & F.get("_raw", i - 1).between("0", ":"), UNIT)
                .otherwise(F.xxhash64(token)))

    tokens = raw.select(*keys, "_raw", F.transform("_raw", template).alias("_tokens"))
    filled = tokens.select(*keys, "_raw", "_tokens", F.size("_tokens").alias("_n"), F.when(
        F.exists("_tokens", lambda t: t.isin(NUMBER, NAME)),
        F.transform("_raw", lambda t: F.when(t < ":", t))).alias("_values"))
    # A filter on the length would be pushed below and split every text twice.
    starts = F.when(F.col("_n") >= width, F.sequence(F.lit(1), F.col("_n") - width + 1))
    plain = F.transform(starts, lambda i: F.struct(
        F.xxhash64(F.slice("_tokens", i, width)).alias("hash"), F.array().cast("array<string>").alias("slots")))
    windows = F.transform(starts, lambda i: F.struct(
        F.xxhash64(F.slice("_tokens", i, width)).alias("hash"), F.array_compact(F.slice("_values", i, width)).alias("slots")))
    exact = F.transform(windows, lambda w, i: F.when(F.size(w.slots) * 2 > width, F.struct(
        F.lit(None).cast("long").alias("hash"),
        F.transform(F.slice("_raw", i + 1, width), lambda t: F.when(t < ":", t).otherwise(F.concat(F.lit(MARK[1:]), t))).alias("slots")))
        .otherwise(w))
    return (filled.select(*keys, F.posexplode(F.when(F.col("_values").isNotNull(), exact).otherwise(plain)).alias("at", "window"))
            .select(*keys, "at", F.coalesce("window.hash", F.xxhash64("window.slots")).alias("hash"), "window.slots"))


def find_leaks(documents: DataFrame, benchmark: DataFrame, width: int = 8, min_share: float = 0.5,
               broadcast_windows: int = 1_000_000) -> DataFrame:
    """Documents that hold a benchmark item, as (doc_id, item_id, n_windows, share, changed).

    Template windows of both sides meet in a hash join. A pair counts when at
    least ``min_share`` of the item's windows occur in one place of the document, or
    all over it, and the slots are consistent there: each number or name of the item
    stands for one value throughout. The place with most windows is reported, and
    ``changed`` tells a re-parameterised item from a plain copy.

    Items under ``width`` tokens are matched with windows of their own length,
    down to four tokens; shorter ones are too common to count. The windows of the
    benchmark are broadcast up to ``broadcast_windows``, beyond that both sides
    are shuffled. Null texts hold nothing, rows without an id are left out, and
    repeated rows of either table count once.
    """
    tokens = F.size(tokens_of(F.col("text")))
    items = benchmark.where("item_id is not null").select("item_id", "text").distinct().withColumn("n", tokens)
    texts = documents.where("doc_id is not null").select("doc_id", "text")
    short = [r.n for r in items.where(F.col("n").between(4, width - 1)).select("n").distinct().collect()]
    # Copies of an item start at least its length apart. Hits that start within half of it share one of two overlapping ranges.
    start, half = F.col("at") - F.col("item_at"), F.expr("n div 2")
    places = F.array(*(F.struct(F.lit(kind).alias("kind"), at.cast("long").alias("at")) for kind, at in enumerate(
        [start, F.floor(start / (2 * half)), F.floor((start + half) / (2 * half)), F.lit(0)])))
    hits = None
    for size in sorted([*short, width]):
        own = items.where(F.col("n") >= width if size == width else F.col("n") == size)
        wanted = template_windows(own, ["item_id", "n"], size).withColumnsRenamed({"at": "item_at", "slots": "item_slots"})
        if wanted.count() <= broadcast_windows:
            wanted = F.broadcast(wanted)
        found = template_windows(texts, ["doc_id"], size).join(wanted, "hash")
        found = found.withColumn("place", F.explode(places)).groupBy("doc_id", "item_id", "n", "place", "item_at").agg(
            F.min(F.struct(F.col("slots") != F.col("item_slots"), "slots", "item_slots")).alias("filled")).withColumn("size", F.lit(size))
        hits = found if hits is None else hits.unionByName(found)
    pairs = F.array_distinct(F.flatten(F.collect_set(F.arrays_zip(
        F.col("filled.item_slots").alias("ours"), F.col("filled.slots").alias("theirs")))))
    leaks = hits.groupBy("doc_id", "item_id", "n", "size", "place").agg(F.count("*").alias("n_windows"), pairs.alias("pairs"))
    best = (leaks.withColumn("share", F.col("n_windows") / (F.col("n") - F.col("size") + 1))
            .where((F.col("share") >= min_share) & (F.size(F.array_distinct("pairs.ours")) == F.size("pairs")))
            .groupBy("doc_id", "item_id").agg(F.max(F.struct(
                "share", (~F.exists("pairs", lambda p: p.ours != p.theirs)).alias("plain"), "n_windows")).alias("best")))
    return best.select("doc_id", "item_id", "best.n_windows", "best.share", (~F.col("best.plain")).alias("changed"))
