"""Hard negatives: rows of another label that lie close to an anchor, but clearly behind its positives."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import scratch_path

LEAST = np.iinfo(np.int64).min
TILE = 1024


class Vectors:
    """Rows with finite vectors as arrays by rising id; components become floor(scale * x)."""

    def __init__(self, rows: pa.Table | pa.RecordBatch, scale: int):
        rows = pa.table(rows) if isinstance(rows, pa.Table) else pa.Table.from_batches([rows])
        ids, labels, lists = (pa.concat_arrays(rows.column(c).chunks) if rows.num_rows else None for c in ("_id", "_label", "_vector"))
        if ids is None:
            self.ids, self.labels, self.dense = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, 0))
            return
        lengths = np.diff(lists.offsets.to_numpy())
        dense = np.zeros((len(ids), lengths.max()))
        dense[np.arange(dense.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
        order = np.flatnonzero(np.isfinite(dense).all(1))
        order = order[np.argsort(ids.to_numpy()[order], kind="stable")]
        self.ids, self.labels, self.dense = ids.to_numpy()[order], labels.to_numpy()[order], np.floor(scale * dense[order])

    def tiles(self, others: Vectors) -> Iterator[tuple[slice, slice, np.ndarray]]:
        """Inner products of tiles of these rows with tiles of the others."""
        size = min(self.dense.shape[1], others.dense.shape[1])
        for b in range(0, len(others.ids), TILE):
            for a in range(0, len(self.ids), TILE):
                ours, theirs = slice(a, a + TILE), slice(b, b + TILE)
                yield ours, theirs, (self.dense[ours, :size] @ others.dense[theirs, :size].T).astype(np.int64)


class Leaders:
    """The best ``count`` rows seen so far for each anchor, by falling score, then rising id."""

    def __init__(self, anchors: int, count: int):
        self.scores, self.ids = np.full((anchors, count), LEAST), np.zeros((anchors, count), np.int64)

    def add(self, ours: slice, scores: np.ndarray, ids: np.ndarray, fit: np.ndarray) -> None:
        """Let the columns that ``fit`` compete; they come by rising id, so their place settles ties."""
        n, count = len(ids), self.scores.shape[1]
        fit = fit & (scores >= self.scores[ours, -1:])
        some = np.flatnonzero(fit.any(1))
        if not len(some):
            return
        keys = np.where(fit[some], scores[some] * TILE - np.arange(n), LEAST)
        chosen = np.argpartition(keys, n - count, axis=1)[:, n - count:] if n > count else np.arange(n)[None, :].repeat(len(some), 0)
        fit = np.take_along_axis(fit[some], chosen, 1)
        own = np.concatenate((self.scores[ours][some], np.where(fit, np.take_along_axis(scores[some], chosen, 1), LEAST)), 1)
        names = np.concatenate((self.ids[ours][some], ids[chosen]), 1)
        first = np.lexsort((names, -np.maximum(own, LEAST + 1)))[:, :count]
        self.scores[ours.start + some], self.ids[ours.start + some] = (np.take_along_axis(x, first, 1) for x in (own, names))

    def rows(self, slot: int) -> pa.RecordBatch:
        anchor, place = np.nonzero(self.scores > LEAST)
        return pa.record_batch([pa.array(x) for x in (anchor, np.full(len(anchor), slot), self.scores[anchor, place], self.ids[anchor, place])],
                               ["anchor", "slot", "score", "id"])


def first_rows(found: DataFrame, keys: list[str], count: int) -> DataFrame:
    """The best ``count`` rows of each key with their rank; Spark cuts each part to so many before the shuffle."""
    ordered = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(ordered)).where(F.col("rank") <= count)


def mine_negatives(embeddings: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
                   scale: int = 256, block_anchors: int = 16384) -> DataFrame:
    """For each anchor and each of its positives, the closest rows of another label within a band of scores.

    ``embeddings`` holds vec_id, label and embedding; ``anchors`` is a condition on
    them. A score is the inner product of vectors whose components are floor(scale * x),
    exact up to 2^52; ties go to the smaller vec_id. The positives of an anchor are its
    best rows of the same label. A negative of a positive with score p scores from
    ``low`` to ``high`` per cent of p.

    1. Every task scores its rows against a block of at most about ``block_anchors``
       anchors and hands on the best positives of each.
    2. The upper limits of an anchor's positives cut the scores into disjoint slots.
       Every task keeps the best rows of each slot only.
    3. The window of a positive is its own slot and all below it, so merging the
       slots from the last one up answers all the overlapping windows at once.

    All anchors meet all rows, one block after the other. Rows with a null id, label, vector or component,
    or one that isn't finite, take no part. A repeated row counts each time, but never as a partner of
    its own id. Of two vectors of unequal length, the shorter one ends in zeros. No anchors give no rows.

    Result: anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.
    """
    spark, path = embeddings.sparkSession, scratch_path(embeddings.sparkSession, "negatives")
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("embedding", lambda x: x.isNotNull())
    picked = [F.col("vec_id").cast("long").alias("_id"), F.xxhash64("label").alias("_label"), F.col("embedding").cast("array<double>").alias("_vector")]
    rows, queries = embeddings.where(usable).select(*picked), embeddings.where(usable & anchors).select(*picked)
    blocks = 1 + queries.count() // block_anchors

    def searched(fitting: Callable, own: Vectors, slots: int, count: int) -> DataFrame:
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            leaders = [Leaders(len(own.ids), count) for _ in range(slots)]
            for batch in batches:
                others = Vectors(batch, scale)
                for ours, theirs, scores in own.tiles(others):
                    alike = own.labels[ours, None] == others.labels[theirs]
                    for slot, leader in enumerate(leaders):
                        leader.add(ours, scores, others.ids[theirs], fitting(slot, ours, scores, alike, own.ids[ours, None] == others.ids[theirs]))
            for slot, leader in enumerate(leaders):
                yield leader.rows(slot)

        return rows.mapInArrow(search, "anchor long, slot long, score long, id long")

    for block in range(blocks):
        own = Vectors(queries.where(F.pmod(F.xxhash64("_id"), F.lit(blocks)) == block).toArrow(), scale)
        near = first_rows(searched(lambda slot, ours, scores, alike, same: alike & ~same, own, 1, positives), ["anchor"], positives).toPandas()
        best = np.full((len(own.ids), positives + 1), LEAST)
        best[near.anchor, near["rank"] - 1] = near.score
        limits = np.where(best > LEAST, best * high // 100, LEAST)
        least = np.where(best > LEAST, -(-best * low // 100), -LEAST - 1).min(1)

        def in_slot(slot, ours, scores, alike, same, limits=limits, least=least):
            return (~alike & ~same & (scores <= limits[ours, slot, None]) & (scores > limits[ours, slot + 1, None])
                    & (scores >= least[ours, None]))

        slots = first_rows(searched(in_slot, own, positives, negatives), ["anchor", "slot"], negatives).drop("rank")
        merged = first_rows(slots.withColumn("positive", F.explode(F.sequence(F.lit(0), "slot"))), ["anchor", "positive"], negatives)
        known = spark.createDataFrame(
            [(int(a), int(own.ids[a]), int(r) - 1, int(i), int(s)) for a, r, i, s in zip(near.anchor, near["rank"], near.id, near.score, strict=True)],
            "anchor long, anchor_id long, positive long, positive_id long, positive_score long")
        (merged.join(known, ["anchor", "positive"]).where(100 * F.col("score") >= low * F.col("positive_score"))
         .select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"), "positive_score",
                 F.col("score").alias("negative_score")).write.mode("append").parquet(path))
    return spark.read.parquet(path)
