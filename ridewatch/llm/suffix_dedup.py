"""Remove passages that an earlier document holds as well, with a distributed sparse suffix array."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .scratch import steps, written
from .text import Block, blocks, text_column

LEAD = 16  # leading bytes by which suffixes are told apart first


def sparse_suffixes(block: Block, span: int) -> tuple[np.ndarray, ...]:
    """Chosen suffixes of a block: (text, first window, last window, suffix start, code).

    Every window of ``span`` bytes picks the suffix start inside it whose ``LEAD``
    bytes have the smallest code, the leftmost on a tie. Equal windows pick the
    same place, so comparing what is around chosen suffixes finds every repeat.
    """
    data = np.concatenate((block.data, np.zeros(span + 16, np.uint8)))
    words = np.ndarray(len(data) - 7, "<u8", data, 0, (1,))
    codes = words[:-8] * np.uint64(0x9E3779B97F4A7C15)
    codes ^= codes >> np.uint64(29)
    codes += words[8:]
    codes *= np.uint64(0xD6E8FEB86659FD93)
    codes ^= codes >> np.uint64(32)
    codes *= np.uint64(0xD6E8FEB86659FD93)
    least = codes >> np.uint64(32) << np.uint64(32) | np.arange(len(codes), dtype=np.uint64)
    width, reach = 1, span - LEAD + 1
    while width < reach:
        step = min(width, reach - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    sizes = np.diff(block.offsets) - 1
    windows = np.maximum(sizes - span + 1, 0)
    text = np.repeat(np.arange(len(block)), windows)
    starts = np.arange(len(text)) + np.repeat(block.offsets[:-1] - np.concatenate(([0], np.cumsum(windows)[:-1])), windows)
    chosen = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(chosen, prepend=-1))
    last = np.append(first[1:], len(chosen)) - 1 if len(first) else first
    return text[first], starts[first], starts[last], chosen[first], codes[chosen[first]] >> np.uint64(20)


def equal_strings(data: np.ndarray, starts: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the strings ``data[s:s + span]`` that occur more than once, equal ones together, and where each group begins.

    Multikey quicksort with eight bytes as a character: only strings that tie so far are sorted by the next eight.
    """
    words = np.ndarray(len(data) - 7, "<u8", data, 0, (1,))
    rows, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for at in [*range(0, span - 8, 8), span - 8]:
        key = words[starts[rows] + at]
        order = np.lexsort((key, group))
        rows, key, group = rows[order], key[order], group[order]
        new = np.ones(len(rows), bool)
        new[1:] = (key[1:] != key[:-1]) | (group[1:] != group[:-1])
        group = np.cumsum(new)
        tied = ~new
        tied[:-1] |= ~new[1:]
        rows, group = rows[tied], group[tied]
    return rows, np.flatnonzero(np.diff(group, prepend=0))


def remove_repeats(documents: DataFrame, span: int = 50, partition_bytes: int = 8 << 20) -> DataFrame:
    """Cut every byte that lies in a ``span``-byte string which a document with a smaller id also holds.

    Returns doc_id, n_bytes, n_removed, n_spans (runs that were cut) and kept, the
    remaining bytes in order. Strings are judged on the input.

    1. Each text picks suffixes by content, about one in 18 bytes, and only those
       whose leading bytes occur in several documents go on.
    2. They are range partitioned by leading bytes at sampled splitters, so equal
       ones never lie across a boundary. Each partition sorts its strings by
       multikey quicksort; equal neighbours show the repeats.
    3. The repeats of each document are cut from its text.

    Null texts count as empty. Rows without doc_id are left whole. Rows that share a
    doc_id are not compared with each other.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for block in blocks(text_column(batch)):
                text, *_, code = sparse_suffixes(block, span)
                order = np.lexsort((text, code))
                text, code = text[order], code[order]
                new = (np.diff(code, prepend=np.uint64(2 ** 63)) != 0) | (np.diff(text, prepend=-1) != 0)
                yield pa.record_batch([pa.array(code[new].astype(np.int64)), pa.array(ids[block.first:block.last][text[new]])],
                                      ["code", "doc_id"])

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column("codes")
            ids, keys = (batch.column(c).to_numpy() for c in ("doc_id", "text_key"))
            for block in blocks(text_column(batch)):
                text, first, last, start, code = sparse_suffixes(block, span)
                bounds, keep = np.searchsorted(text, np.arange(len(block) + 1)), np.zeros(len(text), bool)
                for i in range(len(block)):
                    own = slice(bounds[i], bounds[i + 1])
                    keep[own] = np.isin(code[own].astype(np.int64), wanted[block.first + i].values.to_numpy())
                text, first, last, start = text[keep], first[keep], last[keep], start[keep]
                raw = block.data.tobytes()
                yield pa.record_batch([
                    pa.array([raw[s:s + LEAD] for s in start.tolist()], pa.binary()), pa.array(ids[block.first + text]),
                    pa.array(keys[block.first + text]), pa.array((first - block.offsets[text]).astype(np.int32)),
                    pa.array([raw[a:b + span] for a, b in zip(first.tolist(), last.tolist(), strict=True)], pa.binary())],
                    ["lead", "doc_id", "text_key", "first", "around"])

    def repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def compared() -> pa.RecordBatch:
            table = pa.Table.from_batches(held).combine_chunks()
            ids, keys, first = (table.column(c).to_numpy() for c in ("doc_id", "text_key", "first"))
            around = [x for chunk in table.column("around").chunks for x in chunk.to_pylist()]
            # Most repeats are whole: the smallest id comes first, and later ones need no closer look.
            seen, several = {}, Counter()
            rest = [i for i, (x, own) in enumerate(zip(around, ids.tolist(), strict=True)) if seen.setdefault(x, own) >= own]
            whole = np.ones(len(ids), bool)
            whole[rest] = False
            leads = [x for chunk in table.column("lead").chunks for x in chunk.to_pylist()]
            several.update(leads[i] for i in rest)
            rest = [i for i in rest if several[leads[i]] > 1]
            whole_ends = first + np.array([len(x) for x in around], np.int64)
            done = [ids[whole], keys[whole], first[whole], whole_ends[whole]]
            ids, keys, first, around = ids[rest], keys[rest], first[rest], [around[i] for i in rest]
            lengths = np.array([len(x) for x in around], np.int64)
            data = np.frombuffer(b"".join([*around, bytes(8)]), np.uint8)
            n = lengths - span + 1
            row = np.repeat(np.arange(len(n)), n)
            within = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            places, groups = equal_strings(data, (np.cumsum(lengths) - lengths)[row] + within, span)
            found = np.zeros(len(row), bool)
            if len(places):
                smallest = np.minimum.reduceat(ids[row[places]], groups)
                found[places] = ids[row[places]] > np.repeat(smallest, np.diff(groups, append=len(places)))
            # Runs of found windows of one suffix
            begin = found & ~(np.append(False, found[:-1]) & (within > 0))
            end = found & ~(np.append(found[1:], False) & (np.append(within[1:], 0) > 0))
            own = row[begin]
            found = [ids[own], keys[own], first[own] + within[begin], first[own] + within[end] + span]
            return pa.record_batch([pa.array(np.concatenate(x).astype(np.int64)) for x in zip(done, found, strict=True)],
                                   ["doc_id", "text_key", "begin", "end"])

        # Rows come sorted by leading bytes; a cut between two leads separates no equal strings.
        last = None
        for batch in batches:
            leads = batch.column("lead")
            if size > partition_bytes and leads[0] != last:
                yield compared()
                held, size = [], 0
            elif size > partition_bytes:
                cut = next((i for i in range(len(leads)) if leads[i] != last), len(leads))
                held.append(batch.slice(0, cut))
                if cut == len(leads):
                    continue
                yield compared()
                batch, held, size = batch.slice(cut), [], 0
            held.append(batch)
            size += batch.column("around").nbytes
            last = leads[len(leads) - 1]
        if held:
            yield compared()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(text_column(batch), batch.column("spans").to_pylist(), strict=True):
                raw, kept, at, runs = text.as_buffer().to_pybytes() if text.as_py() else b"", [], 0, 0
                for span_ in sorted(spans or [], key=lambda s: s["begin"]):
                    if span_["begin"] > at or not runs:
                        kept.append(raw[at:span_["begin"]])
                        runs += 1
                    at = max(at, span_["end"])
                kept = b"".join([*kept, raw[at:]])
                out.append((len(raw), len(raw) - len(kept), runs, kept))
            yield pa.record_batch([batch.column("doc_id"), *(pa.array([x[k] for x in out], t) for k, t in enumerate(
                [pa.int64(), pa.int64(), pa.int64(), pa.binary()]))], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    with steps(documents.sparkSession):
        known = texts.where("doc_id is not null")
        shared = known.mapInArrow(codes, "code long, doc_id long").selectExpr(
            "code", "doc_id", "min(doc_id) over (partition by code order by doc_id) as low",
            "lead(doc_id) over (partition by code order by doc_id) as next").where("low < doc_id or next > doc_id")
        shared = written(shared.select("code", "doc_id"), "codes")
        lists = shared.groupBy("doc_id").agg(F.collect_set("code").alias("codes"))
        chosen = written(known.withColumn("text_key", F.xxhash64("text")).join(lists, "doc_id").mapInArrow(
            suffixes, "lead binary, doc_id long, text_key long, first int, around binary"), "suffixes")
        found = written(chosen.repartitionByRange("lead").sortWithinPartitions("lead", "doc_id").mapInArrow(
            repeats, "doc_id long, text_key long, begin long, end long"), "repeats")
    spans = found.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
    return (texts.withColumn("text_key", F.xxhash64("text")).join(spans, ["doc_id", "text_key"], "left")
            .select("doc_id", "text", "spans").mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))
