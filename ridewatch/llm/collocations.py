"""Phrases whose words stand together more often than their parts would by chance."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .scratch import steps, written
from .text import LOWER, Block, blocks, text_column

#: Marks that end a piece of text; phrases do not cross them.
BREAK = np.zeros(256, bool)
BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09]] = True
#: Bytes of text whose windows a task sorts at a time; sorting takes some thirty times this memory.
PART_BYTES = 1 << 22


def parts_of(texts: pa.Array, limit: int) -> Iterator[pa.Array]:
    """Cut texts into runs of about ``limit`` bytes; a longer text is a run of its own."""
    ends, first = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)), 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + limit, "right")))
        yield texts.slice(first, last - first)
        first = last


def piece_words(block: Block) -> tuple[pa.Array, np.ndarray]:
    """Lower-case words of a block in order, and the number of the piece each stands in."""
    gap = BREAK[block.data] | SPACE[block.data]
    turns = np.flatnonzero(np.diff(gap, prepend=True, append=True))
    starts, ends = turns[::2], turns[1::2]
    offsets = np.concatenate(([0], np.cumsum(ends - starts))).astype(np.int64)
    letters = LOWER[block.data[~gap]]
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    return words, np.cumsum(BREAK[block.data])[starts]


def count_windows(texts: pa.Array, longest: int) -> tuple[list[pa.Array], np.ndarray]:
    """The distinct windows of ``longest`` words in order, one column for each place, and how often each occurs.

    A window begins at every word; places past the end of its piece hold the empty word.
    """
    words, pieces, before = [], [], 0
    for block in blocks(texts):
        own, piece = piece_words(block)
        words.append(own)
        pieces.append(piece + before)
        before += len(block.data) + 1
    coded = pa.chunked_array(words, pa.large_binary()).combine_chunks().dictionary_encode()
    ranked = pc.sort_indices(coded.dictionary).to_numpy()
    known = pa.concat_arrays([pa.array([b""], pa.large_binary()), coded.dictionary.take(pa.array(ranked))])
    rank = np.empty(len(ranked), np.int32)
    rank[ranked] = np.arange(1, len(ranked) + 1)
    ids, piece = rank[coded.indices.to_numpy()], np.concatenate([*pieces, np.zeros(0, int)])
    lead = [ids]
    for k in range(1, longest):
        column = np.zeros(len(ids), np.int32)
        column[:-k] = np.where(piece[k:] == piece[:-k], ids[k:], 0)
        lead.append(column)
    order = np.lexsort(lead[::-1])
    lead = [column[order] for column in lead]
    first = np.flatnonzero(np.any([np.diff(column, prepend=-1) != 0 for column in lead], axis=0))
    return [known.take(pa.array(column[first])) for column in lead], np.diff(first, append=len(ids))


def mine_collocations(documents: DataFrame, longest: int = 3, min_count: int = 10, absorb_percent: int = 50,
                      top: int = 2000, group: str = "lang", salts: int = 256) -> DataFrame:
    """The ``top`` phrases of two to ``longest`` words in each language that hold together best.

    f(phrase) is how often a phrase occurs, overlaps included, n the number of words
    of the language. A phrase with a = f(phrase) of ``min_count`` or more is cut after
    its first word, its second, and so on; with l and r the counts of both parts, the cut
    scores floor(1000000 * a * a / (l * r)), and the lowest cut counts. Phrases inside a
    longer one that occurs at least ``absorb_percent`` as often are left to that one.

    1. Each task counts only windows of ``longest`` words that begin at every word,
       padded at the end of a piece. Their counts are summed over the table.
    2. A ROLLUP over the leading places sums the windows to shorter and shorter
       prefixes: the count of every phrase, without an n-gram pass for each length.
    3. Only phrases frequent enough go on to the joins that look up the parts.

    Result: the group, rank (from 1), phrase, a, l, r, n and score, by score, a and
    phrase. Null texts are empty, a null language is 'und', repeated rows count each
    time, and an empty table gives no rows. Texts of any length are counted whole.
    """
    places = [f"_w{k}" for k in range(longest - 1)]

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, texts = batch.column("_group"), text_column(batch, "_text")
            for lang in langs.unique():
                for part in parts_of(texts.filter(pc.equal(langs, lang)), PART_BYTES):
                    columns, times = count_windows(part, longest)
                    phrase = pc.binary_join_element_wise(*columns, pa.scalar(b" ", pa.large_binary()))
                    yield pa.record_batch([pa.repeat(lang, len(times)), phrase.cast(pa.binary()).cast(pa.string()), pa.array(times, pa.int64())],
                                          ["lang", "phrase", "times"])

    def words_of(phrase: str, first: int | Column, size: int | Column) -> Column:
        return F.array_join(F.slice(phrase, first, size), " ")

    with steps(documents.sparkSession):
        counted = (documents.select(F.coalesce(F.col(group).cast("string"), F.lit("und")).alias("_group"), F.col("text").alias("_text"))
                   .mapInArrow(windows, "lang string, phrase string, times long").groupBy("lang", "phrase").agg(F.sum("times").alias("times")))
        # In order, windows share their beginnings with the next: they take less room here and in the next shuffle.
        counted = written(counted.sortWithinPartitions("lang", "phrase"), "windows")
        word = F.split("phrase", " ")
        summed = (counted.select("lang", *(word[k].alias(p) for k, p in enumerate(places)), "times")
                  .rollup("lang", *places).agg(F.sum("times").alias("f")))
        # Places that were summed over are null; those past the end of a piece are empty.
        size = sum(F.when(F.col(p).isNotNull(), 1).otherwise(0) for p in places)
        whole = F.element_at(F.array(*places), F.greatest(size, F.lit(1))) != ""
        found = summed.where(F.col("lang").isNotNull() & ((size == 0) | (whole & (F.col("f") >= min_count))))
        full = counted.where((F.col("times") >= min_count) & ~F.col("phrase").endswith(" "))
        phrases = written(found.select("lang", F.concat_ws(" ", *places).alias("phrase"), size.alias("size"), "f").unionByName(
            full.select("lang", "phrase", F.lit(longest).alias("size"), F.col("times").alias("f"))), "phrases")

    known = phrases.where("size > 0").select("lang", "phrase", "f")
    words = phrases.where("size > 1").select("lang", "phrase", F.col("f").alias("a"), F.split("phrase", " ").alias("_words"), "size")
    cuts = words.select("lang", "phrase", "a", F.explode(F.transform(F.sequence(F.lit(1), F.col("size") - 1), lambda k: F.struct(
        k.alias("k"), words_of("_words", 1, k).alias("first"), words_of("_words", k + 1, F.col("size") - k).alias("rest")))).alias("cut"))
    exact = "decimal(15,0)"
    scored = (cuts.select("lang", "phrase", "a", "cut.*")
              .join(known.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l")), ["lang", "first"])
              .join(known.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r")), ["lang", "rest"])
              .withColumn("score", F.expr(f"(cast(a as {exact}) * cast(a as {exact}) * 1000000) div (cast(l as {exact}) * cast(r as {exact}))"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("best")))
    if longest > 2:
        inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda n: F.transform(
            F.sequence(F.lit(1), F.col("size") - n + 1), lambda at: words_of("_words", at, n))))
        holders = (words.where("size > 2").select("lang", "a", F.explode(F.array_distinct(inner)).alias("phrase"))
                   .groupBy("lang", "phrase").agg(F.max("a").alias("_longer")))
        scored = scored.join(holders, ["lang", "phrase"], "left").where(
            F.coalesce(100 * F.col("_longer") < absorb_percent * F.col("a"), F.lit(True)))

    ranked = scored.select("lang", "phrase", "a", "best.l", "best.r", "best.score")
    # Each salted part hands on its first phrases, so no task sorts a whole language.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    for keys in (["lang", F.pmod(F.xxhash64("phrase"), F.lit(salts))], ["lang"]):
        ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= top)
    totals = phrases.where("size = 0").select("lang", F.col("f").alias("n"))
    return ranked.join(totals, "lang").select(F.col("lang").alias(group), F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
