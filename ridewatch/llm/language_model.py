"""An n-gram language model that grows with its corpus, held in as many tries as it needs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .ngram_trie import NONE, TOLD, Trie, build_trie, groups, memory_mapped, packed
from .scratch import steps, written
from .text import Block, Words, blocks, mix, text_column

END = np.uint64(0x5851F42D4C957F2D)
CHUNK_BYTES = 8 << 20
WINDOW = [("contexts", np.uint64), ("before", np.uint32), ("after", np.uint32), ("text", np.uint32)]
ZSTD = pa.Codec("zstd", 3)


def token_codes(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the lower-case words of each text, each text closed by END, and where the texts begin."""
    words = Words(block, lower=True)
    begin = np.concatenate(([0], np.cumsum(words.counts() + 1)))
    tokens = np.full(begin[-1], END)
    tokens[np.arange(len(words.codes)) + np.repeat(np.arange(len(block)), words.counts())] = words.codes
    return tokens, begin


def windows(block: Block, frequent: np.ndarray) -> dict[str, np.ndarray]:
    """The columns of WINDOW for every token, by rising context.

    The context of a token is the token itself. A frequent one is joined with the
    token before it, so that no context holds a large share of all tokens; its lowest
    bits then tell which one it is. ``before`` is TOLD where the context says it all.
    """
    tokens, begin = token_codes(block)
    place = np.minimum(np.searchsorted(frequent, tokens), max(len(frequent) - 1, 0))
    often = frequent[place] == tokens if len(frequent) else np.zeros(len(tokens), bool)
    earlier = np.concatenate((tokens[:1], tokens[:-1]))
    earlier[begin[:-1]] = 0
    joined = mix(earlier * np.uint64(3) + tokens) & ~np.uint64(0xFFFF) | place.astype(np.uint64) << np.uint64(1)
    contexts = np.where(often, joined, tokens | np.uint64(1))
    high = np.uint32(1 << 31)
    before = np.concatenate((contexts[:1], contexts[:-1])) >> np.uint64(20)
    before = np.where(often & ~np.concatenate((often[:1], often[:-1])), TOLD, before.astype(np.uint32) | high)
    after = np.where(often, (place + 1).astype(np.uint32), tokens.astype(np.uint32) | high)
    after = np.append(after[1:], NONE)
    before[begin[:-1]], after[begin[1:] - 1] = NONE, NONE
    order = np.argsort(contexts, kind="stable")
    text = np.repeat(np.arange(len(block)), np.diff(begin))
    return {name: column[order].astype(kind) for (name, kind), column in zip(WINDOW, (contexts, before, after, text), strict=True)}


def squeezed(columns: dict[str, np.ndarray]) -> bytes:
    """The columns of WINDOW, all first bytes first, so that what neighbours share takes no room."""
    columns = columns | {"contexts": np.diff(columns["contexts"], prepend=np.uint64(0))}
    rows = np.concatenate([np.ascontiguousarray(columns[name]).view(np.uint8).reshape(-1, kind().itemsize) for name, kind in WINDOW], 1)
    return ZSTD.compress(np.ascontiguousarray(rows.T), asbytes=True)


def restored(data: pa.Buffer, n: int) -> dict[str, np.ndarray]:
    size = sum(kind().itemsize for _, kind in WINDOW)
    rows, at, out = np.frombuffer(ZSTD.decompress(data, n * size), np.uint8).reshape(size, n).T, 0, {}
    for name, kind in WINDOW:
        out[name] = np.ascontiguousarray(rows[:, at:at + kind().itemsize]).view(kind).ravel()
        at += kind().itemsize
    return out | {"contexts": np.cumsum(out["contexts"], dtype=np.uint64)}


def runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[list[dict]]:
    """Rows that share a key and stand together."""
    held: list[dict] = []
    for batch in batches:
        for row in zip(*batch.columns, strict=True):
            row = dict(zip(batch.schema.names, row, strict=True))
            if held and row[key] != held[0][key]:
                yield held
                held = []
            held.append(row)
    if held:
        yield held


def score_texts(documents: DataFrame, learn: Column | None = None, frequent_share: float = 0.001, shard_tokens: int = 2_000_000) -> DataFrame:
    """Log10 probability of each text under a model learned from all texts that meet ``learn``.

    Tokens are lower-case words and one end for each text. The result has doc_id,
    n_tokens, n_known (tokens that occur in training), train_tokens, base_score and score.
    ``base_score`` takes each token by itself, with one added to every count. ``score``
    predicts each token from the two before it and falls back to shorter contexts; what a
    context leaves to words it has not seen is shared out by their base probability. A word
    seen after a context takes no part of that share, so all probabilities after a context
    add up to one at most.

    1. Tokens are counted. At most 1 / ``frequent_share`` of them can be frequent, and
       these alone come to the driver.
    2. Each token goes once, with its neighbours, to the shard of its context. There are
       as many shards as shuffle partitions, or more if they would exceed ``shard_tokens``.
    3. A shard builds a trie from the windows of its training texts and looks all its
       windows up there. The sums go back to the chunk of texts they came from.

    Null texts have an end only. Rows that are equal or lack a doc_id give a row each.
    Without training texts all words are unknown.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                             F.coalesce(F.lit(True) if learn is None else learn, F.lit(False)).alias("learn"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(text_column(batch), CHUNK_BYTES):
                tokens, times = np.unique(token_codes(block)[0], return_counts=True)
                yield pa.record_batch([pa.array(tokens.view(np.int64)), pa.array(times)], ["token", "times"])

    with steps(spark):
        known = written(texts.where("learn").select("text").mapInArrow(counted, "token long, times long")
                        .groupBy("token").agg(F.sum("times").alias("times")), "tokens")
    words, total = known.agg(F.count("*"), F.coalesce(F.sum("times"), F.lit(0))).first()
    often = sorted((r.token % (1 << 64), r.times) for r in known.where(F.col("times") > max(frequent_share, 1 / 32768) * total).collect())
    frequent, counts = np.array([t for t, _ in often], np.uint64), np.array([n for _, n in often] or [0], np.int64)
    parts, room = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1 + total // shard_tokens), total + words + 1
    lists = [pa.list_(t) for t in (pa.int64(), pa.int64(), pa.bool_())]
    sent = dict(zip(["shard", "chunk", "size", "windows", "texts", "ids", "tokens", "learn"],
                    [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int32()), *lists], strict=True))

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 33
        for batch in batches:
            for block in blocks(text_column(batch), CHUNK_BYTES):
                columns, out, own_rows = windows(block, frequent), [], slice(block.first, block.last)
                # What belongs to the chunk as a whole travels with its first part only.
                about = [batch.column("doc_id")[own_rows].to_pylist(), np.bincount(columns["text"], minlength=len(block))]
                learned = batch.column("learn").to_numpy(zero_copy_only=False)[own_rows]
                shard = ((columns["contexts"] >> np.uint64(40)) * np.uint64(parts) >> np.uint64(24)).astype(np.int64)
                first = groups(shard)
                for a, b in zip(first, np.append(first[1:], len(shard)), strict=True):
                    own = {name: column[a:b] for name, column in columns.items()}
                    texts, place = np.unique(own["text"], return_inverse=True)
                    data = squeezed(own | {"text": place.astype(np.uint32)})
                    out.append((shard[a], chunk, b - a, data, texts.astype(np.int32), *about, learned[texts]))
                    about = [None, None]
                chunk += 1
                yield pa.record_batch([pa.array([x[k] for x in out], t) for k, t in enumerate(sent.values())], list(sent))

    def answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def answers(held: list[dict]) -> Iterator[pa.RecordBatch]:
            taught = []
            for part in held:
                own = restored(part["windows"].as_buffer(), part["size"].as_py())
                chosen = part["learn"].values.to_numpy(zero_copy_only=False)[own["text"]]
                taught.append([own[name][chosen] for name in ("contexts", "before", "after")])
            trie = Trie(memory_mapped(packed(build_trie(*(np.concatenate(x) for x in zip(*taught, strict=True))))))
            taught.clear()
            for part in held:
                own = restored(part["windows"].as_buffer(), part["size"].as_py())
                seen, followed, score = trie.look_up(own["contexts"], own["before"], own["after"])
                place = (own["contexts"] & np.uint64(0xFFFF)).astype(np.int64)
                seen = np.where(place & 1, seen, counts[np.minimum(place >> 1, len(counts) - 1)])
                base = np.log10((seen + 1) / room)
                score += np.where(followed, 0, base)
                sums = [pa.array([np.bincount(own["text"], x, len(part["texts"]))]) for x in (seen > 0, base, score)]
                yield pa.record_batch([*(pa.array([part[c].as_py()], sent[c]) for c in ("chunk", "texts", "ids", "tokens")), *sums],
                                      ["chunk", "texts", "ids", "tokens", "known", "base", "score"])

        for held in runs(batches, "shard"):
            yield from answers(held)

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The texts of each chunk with the sums of all shards."""
        def rows(held: list[dict]) -> pa.RecordBatch:
            ids, tokens = next((p["ids"].values, p["tokens"].values) for p in held if p["ids"].is_valid)
            sums = np.zeros((3, len(ids)))
            for part in held:
                for total_, name in zip(sums, ("known", "base", "score"), strict=True):
                    total_[part["texts"].values.to_numpy()] += part[name].values.to_numpy()
            return pa.record_batch([ids, tokens, pa.array(sums[0].astype(np.int64)), pa.array(sums[1]), pa.array(sums[2])],
                                   ["doc_id", "n_tokens", "n_known", "base_score", "score"])

        for held in runs(batches, "chunk"):
            yield rows(held)

    questions = texts.mapInArrow(asked, "shard long, chunk long, size long, windows binary, texts array<int>, ids array<long>, "
                                        "tokens array<long>, learn array<boolean>")
    sums = questions.repartition("shard").sortWithinPartitions("shard").mapInArrow(
        answered, "chunk long, texts array<int>, ids array<long>, tokens array<long>, known array<double>, base array<double>, score array<double>")
    scored = sums.repartition("chunk").sortWithinPartitions("chunk").mapInArrow(
        gathered, "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
