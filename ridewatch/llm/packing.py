"""Pack tokenised texts into training sequences next to their lexical neighbours."""

from __future__ import annotations

import os
from bisect import bisect_right
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..session import scratch_path
from .text import EMPTY, LINE_FEED, Block, blocks, text_column

END_ID = 1
#: Texts of other characters are encoded whole: on the classes of these all Unicode versions agree.
UNCOMMON = r"[^\t\n\r\x20-\x7e¡-¬®-ɏ]"
#: So much text is encoded at a time: longer blocks repeat more of their pieces, but take more memory.
ENCODED_BYTES = 4 << 20
LETTER, NUMBER, SPACE, OTHER, CLOSE = range(5)
CLASSES = np.array([LETTER if regex.match(r"\p{L}", chr(c)) else NUMBER if regex.match(r"\p{N}", chr(c)) else SPACE if chr(c).isspace() else OTHER
                    for c in range(0x250)], np.uint8)
#: The tokenizer keeps these endings apart from what follows.
ENDINGS = [b"s", b"t", b"re", b"ve", b"m", b"ll", b"d"]
PIECE_COLUMNS = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def piece_starts(block: Block) -> np.ndarray:
    """Where the pieces begin that the tokenizer encodes one by one; the close of a text is a piece as well.

    A piece is a run of letters, numbers, other marks or white space. One blank before a run
    belongs to it, and any other last white space before a run stands alone.
    """
    data = np.append(block.data, np.zeros(3, np.uint8))
    kinds = CLASSES[np.minimum(data, 127)]
    lead = np.flatnonzero(data >= 0xC0)
    kinds[lead] = kinds[lead + 1] = CLASSES[(data[lead] & 0x1F).astype(np.int64) << 6 | data[lead + 1] & 0x3F]
    kinds[block.offsets[1:] - 1] = CLOSE
    begins = np.diff(kinds, prepend=CLOSE) != 0
    begins[block.offsets[:-1]] = True
    last = np.flatnonzero((kinds[:-1] == SPACE) & (kinds[1:] != SPACE) & (kinds[1:] != CLOSE))
    begins[last] = True
    begins[last[data[last] == 0x20] + 1] = False
    marks = np.flatnonzero((data[:-3] == 0x27) & begins[:-3])
    for ending in ENDINGS:
        found = marks[np.all([data[marks + 1 + k] == c for k, c in enumerate(ending)], axis=0)]
        begins[found + 1], begins[found + 1 + len(ending)] = False, True
    return np.flatnonzero(begins[:len(block.data)])


def byte_merges(tokenizer: Tokenizer) -> tiktoken.Encoding:
    """The vocabulary of a byte-level tokenizer, whose ids follow its order of merging, for encoding pieces fast.

    Its file spells printable bytes as they are and moves all others up by 256, in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    meaning = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
    words = {bytes(map(meaning.__getitem__, word)): i for word, i in tokenizer.get_vocab(with_added_tokens=False).items() if not set(word) - set(meaning)}
    special = {t.content.encode() for t in tokenizer.get_added_tokens_decoder().values()}
    return tiktoken.Encoding("pieces", pat_str=r" ?[^\s]+|\s", mergeable_ranks={w: i for w, i in words.items() if w not in special}, special_tokens={})


class Encoder:
    """Token ids of texts, each closed by END_ID. A piece that a block of texts repeats is encoded once."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.merges = byte_merges(self.tokenizer)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.line_feed = self.tokenizer.encode("\n", add_special_tokens=False).ids[0]

    def whole(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_pieces(self, pieces: pa.Array, size: int = 1 << 14) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all pieces and of a text's end, with the first place and the number of each one's ids.

        Pieces are encoded as the lines of one text instead of one by one; the token of a line feed stands between them.
        """
        is_blank = pc.ascii_is_space(pieces)
        blank = self.whole(pieces.filter(is_blank).to_pylist())
        lines = pc.binary_join_element_wise(pieces.filter(pc.invert(is_blank)), EMPTY, LINE_FEED)
        found = []
        for k in range(0, len(lines), size):
            at, end = (np.frombuffer(lines.buffers()[1], np.int64)[i] for i in (k, min(k + size, len(lines))))
            found.append(self.merges.encode_to_numpy(lines.buffers()[2][at:end].to_pybytes().decode()))
        found = np.concatenate([*found, *blank, np.array([END_ID])]).astype(np.uint32)
        breaks = np.flatnonzero(found[:len(found) - 1 - sum(map(len, blank))] == self.line_feed)
        is_blank = is_blank.to_numpy(zero_copy_only=False)
        first, n = np.zeros(len(pieces) + 1, np.int32), np.ones(len(pieces) + 1, np.int32)
        n[:-1][~is_blank] = np.diff(breaks, prepend=-1) - 1
        first[:-1][~is_blank] = breaks - n[:-1][~is_blank]
        n[:-1][is_blank] = [len(ids) for ids in blank]
        first[:-1][is_blank] = (breaks[-1] + 1 if len(breaks) else 0) + np.cumsum(n[:-1][is_blank]) - n[:-1][is_blank]
        first[-1] = len(found) - 1
        return found, first, n

    def encode_block(self, block: Block) -> list[np.ndarray]:
        starts = piece_starts(block)
        offsets = np.append(starts, len(block.data)).astype(np.int64)
        pieces = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(block.data))])
        coded = pieces.dictionary_encode()
        ids, first, n = self.encode_pieces(coded.dictionary)
        place = coded.indices.to_numpy().copy()
        closes = np.searchsorted(starts, block.offsets[1:] - 1)
        place[closes] = len(coded.dictionary)
        lengths = n[place]
        ends = np.cumsum(lengths, dtype=np.int32)
        own = np.repeat(first[place] - (ends - lengths), lengths)
        own += np.arange(ends[-1], dtype=np.int32)
        return np.split(ids[own], ends[closes][:-1])

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        odd = pc.match_substring_regex(texts, UNCOMMON)
        for special in self.special:
            odd = pc.or_(odd, pc.match_substring(texts, special))
        out: list = [None] * len(texts)
        odd = odd.to_numpy(zero_copy_only=False)
        at = iter(np.flatnonzero(~odd))
        for block in blocks(texts.filter(pa.array(~odd)), ENCODED_BYTES):
            for ids in self.encode_block(block):
                out[next(at)] = ids
        for i in np.flatnonzero(odd):
            out[i] = np.append(self.whole([texts[i].as_py()])[0], np.uint32(END_ID))
        return out


@cache
def worker_encoder(path: str) -> Encoder:
    """One encoder for all tasks that a Python worker runs."""
    return Encoder(path)


class LexicalIndex:
    """BM25 over the token ids of one shard of texts."""

    def __init__(self, texts: list[np.ndarray], rarity: np.ndarray, k: float = 1.2, b: float = 0.75):
        counted = [np.unique(t, return_counts=True) for t in texts]
        self.terms, self.rarity = [t for t, _ in counted], rarity
        sizes = np.array([len(t) for t in texts], float)
        text = np.repeat(np.arange(len(texts)), [len(t) for t in self.terms])
        term, times = np.concatenate(self.terms).astype(np.int64), np.concatenate([n for _, n in counted]).astype(float)
        weight = rarity[term] * times * (k + 1) / (times + k * (1 - b + b * sizes[text] / sizes.mean()))
        order = np.argsort(term, kind="stable")
        self.text, self.weight = text[order], weight[order]
        self.begins = np.searchsorted(term[order], np.arange(len(rarity) + 1))

    def scores(self, query: int, telling: int = 64) -> np.ndarray:
        """BM25 of all texts for the most telling tokens of one of them; the common ones hardly tell texts apart."""
        terms = self.terms[query]
        if len(terms) > telling:
            terms = terms[np.argpartition(self.rarity[terms], -telling)[-telling:]]
        first, n = self.begins[terms], self.begins[terms + np.uint32(1)] - self.begins[terms]
        at = np.arange(n.sum()) + np.repeat(first - np.concatenate(([0], np.cumsum(n)[:-1])), n)
        return np.bincount(self.text[at], self.weight[at], len(self.terms))


def topic(text: np.ndarray, shared: np.ndarray, common: np.ndarray) -> int:
    """A number by which texts sort next to those they share telling tokens with.

    First comes the most telling token by its weight in ``common``, that of tokens which many texts
    hold, so that groups are large enough to fill windows; the two most telling ``shared`` tokens order them.
    """
    tokens, n = np.unique(text, return_counts=True)
    share = n / (n + 1.2)
    first, weight = tokens[np.argmax(common[tokens] * share)], shared[tokens] * share
    second = np.argmax(weight)
    weight[second] = -1
    return int(first) << 42 | int(tokens[second]) << 21 | int(tokens[np.argmax(weight)])


def fill_windows(texts: list[np.ndarray], rarity: np.ndarray, window: int) -> Iterator[tuple[int, int, int, int, int]]:
    """(text, start, length, sequence, offset) of pieces that fill windows without gaps.

    The longest unused text seeds a window; its best unused neighbours follow until
    the window is full. The last one is cut, and its rest seeds the next window.
    What is left at the end goes into sequences whose lengths are powers of two.
    """
    index, used = LexicalIndex(texts, rarity), np.zeros(len(texts), bool)
    seeds = iter(np.argsort([-len(t) for t in texts], kind="stable"))
    total, sequence, offset, room = sum(map(len, texts)), 0, 0, 0
    queue: list[int] = []
    start = 0
    while total:
        if not queue:
            queue = [next(i for i in seeds if not used[i])]
        if not room:
            room, offset = (window if total >= window else 1 << total.bit_length() - 1), 0
            seed = queue[0]
            order = np.argsort(-index.scores(seed), kind="stable")
            used[seed] = True
            space, queue = room - (len(texts[seed]) - start), [seed]
            for i in order:
                if space <= 0:
                    break
                if not used[i]:
                    used[i] = True
                    queue.append(i)
                    space -= len(texts[i])
        text = queue[0]
        length = min(room, len(texts[text]) - start)
        yield int(text), start, length, sequence, offset
        offset, room, total, start = offset + length, room - length, total - length, start + length
        if start == len(texts[text]):
            queue.pop(0)
            start = 0
        if not room:
            sequence += 1


def pack_documents(documents: DataFrame, tokenizer: str | None = None, window: int = 2048,
                   shard_rows: int = 2000) -> DataFrame:
    """Pieces of all texts in sequences of at most ``window`` tokens.

    Each text is encoded by the tokenizer file (default: byte_bpe_50k.json in
    TOKENIZER_DIR) and closed by id 1. Full windows of a long text are sequences of
    their own. The rests are sorted by the telling tokens they share and cut into
    shards of about ``shard_rows``, so that lexical neighbours lie in one shard
    however many texts there are. Each shard has a BM25 index, with token frequencies
    counted over all texts, that finds the neighbours to fill a seed's window with.

    Returns doc_id, start, length, doc_tokens, sequence_id, offset and ids
    (unsigned 32-bit, little-endian). Null texts count as empty and still give
    their end token; repeated rows are packed as often as they occur.
    """
    spark, path = documents.sparkSession, scratch_path(documents.sparkSession, "tokens")
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, place, seen = worker_encoder(tokenizer), TaskContext.get().partitionId() << 32, np.zeros(0, np.int64)
        names = [c.split()[0] for c in PIECE_COLUMNS.split(", ")] + ["token", "times"]
        types = [pa.int64()] * 6 + [pa.binary(), pa.int64(), pa.int64()]

        def batch_of(rows: list) -> pa.RecordBatch:
            return pa.record_batch([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)], names)

        for batch in (batch.slice(k, 2048) for batch in batches for k in range(0, batch.num_rows, 2048)):
            rows, held = [], 0
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(text_column(batch)), strict=True):
                found = np.unique(ids)
                if found[-1] >= len(seen):
                    seen = np.append(seen, np.zeros(int(found[-1]) + 1 - len(seen), np.int64))
                seen[found] += 1
                for start in range(0, len(ids), window):
                    piece = ids[start:start + window]
                    place += 1
                    rows.append((doc_id, start, len(piece), len(ids), place, 0, piece.tobytes(), None, None))
                    held += len(piece)
                if held > 1 << 20:
                    yield batch_of(rows)
                    rows, held = [], 0
            yield batch_of(rows)
        tokens = np.flatnonzero(seen)
        yield batch_of([(None,) * 7 + (int(t), int(seen[t])) for t in tokens])

    (documents.select("doc_id", "text").mapInArrow(encode, f"{PIECE_COLUMNS}, token long, times long")
     .write.option("compression", "zstd").parquet(path))
    encoded = spark.read.parquet(path)
    pieces = encoded.where("length is not null").drop("token", "times")
    counts = encoded.where("token is not null").groupBy("token").agg(F.sum("times").alias("times")).toPandas()
    rarity = np.zeros(int(counts.token.max()) + 1 if len(counts) else 1)
    times = np.zeros(len(rarity), np.int64)
    times[counts.token] = counts.times
    texts = pieces.where("start = 0").count()
    rarity[counts.token] = np.log1p((texts - counts.times + 0.5) / (counts.times + 0.5))
    shared, common = np.where(times > 1, rarity, 0), np.where(times >= 32, rarity, 0)
    rests = pieces.where(F.col("length") < window)
    shards = 1 + rests.count() // shard_rows

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(shard: int, rows: list) -> pa.RecordBatch:
            texts = [np.frombuffer(r["ids"], np.uint32) for r in rows]
            out = [(rows[i]["doc_id"], rows[i]["start"] + start, n, rows[i]["doc_tokens"], 1 << 62 | shard << 32 | sequence, offset,
                    texts[i][start:start + n].tobytes()) for i, start, n, sequence, offset in fill_windows(texts, rarity, window)]
            return pa.record_batch([pa.array(c) for c in zip(*out, strict=True)], [c.split()[0] for c in PIECE_COLUMNS.split(", ")]
                                   ).cast(pa.schema([(c.split()[0], pa.binary() if "binary" in c else pa.int64())
                                                     for c in PIECE_COLUMNS.split(", ")]))
        rows = [row for batch in batches for row in batch.to_pylist()]
        if rows:
            yield packed(TaskContext.get().partitionId(), rows)

    def with_topic(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            topics = [topic(np.frombuffer(ids.as_buffer(), np.uint32), shared, common) for ids in batch.column("ids")]
            own = [bisect_right(bounds, place) for place in zip(topics, batch.column("sequence_id").to_pylist(), strict=True)]
            yield batch.append_column("topic", pa.array(topics, pa.int64())).append_column("shard", pa.array(own, pa.int32()))

    # Shards begin at the quantiles of a sample, so that topics are worked out once for all other rows.
    columns, bounds = f"{PIECE_COLUMNS}, topic long, shard int", []
    if shards > 1:
        sampled = rests.sample(min(1.0, 60 / shard_rows), seed=1).mapInArrow(with_topic, columns).select("topic", "sequence_id").toPandas()
        places = sorted(zip(sampled.topic.tolist(), sampled.sequence_id.tolist(), strict=True))
        bounds = [places[len(places) * k // shards] for k in range(1, shards)] if places else []
    sharded = rests.mapInArrow(with_topic, columns).repartitionById(shards, "shard").sortWithinPartitions("topic", "sequence_id")
    return pieces.where(F.col("length") == window).unionByName(sharded.mapInArrow(pack, PIECE_COLUMNS))

