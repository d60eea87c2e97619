"""Quality classifier: histogram gradient-boosted trees over statistics of each text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from .learning import labelled_sample, sigmoid
from .text import Block, Words, blocks, text_column

BINS = 32


def _kind(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[np.frombuffer(characters, np.uint8)] = True
    return table


#: Shares of these kinds of characters are statistics.
KINDS = [_kind(bytes(range(65, 91))), _kind(b"0123456789"), _kind(b".,;:?'\""), _kind(b"!"), _kind(b"#*$%&|<>"),
         _kind(b"@/=_+\\{}[]()-~^`"), _kind(b"\n"), _kind(bytes(range(128, 192))), _kind(b" \t\r\x0b\x0c")]
STATISTICS = 6 + len(KINDS)


def text_statistics(block: Block) -> np.ndarray:
    """One row of statistics per text: length, word lengths, repetition, and shares of kinds of characters."""
    words = Words(block, lower=True)
    n, size = words.counts(), np.diff(block.offsets).astype(float)
    some = np.maximum(n, 1)
    text = np.repeat(np.arange(len(block)), n)
    lengths = words.ends - words.starts
    order = np.sort(words.codes >> np.uint64(24) | text.astype(np.uint64) << np.uint64(40))
    first = np.diff(order, prepend=np.uint64(0)) != 0
    distinct = np.bincount((order >> np.uint64(40)).astype(np.int64)[first], minlength=len(block))
    same = (words.codes[1:] == words.codes[:-1]) & (text[1:] == text[:-1])
    columns = [np.log1p(n), np.bincount(text, lengths, len(block)) / some,
               np.bincount(text, lengths == 1, len(block)) / some, np.bincount(text, lengths > 12, len(block)) / some,
               distinct / some, np.bincount(text[1:], same, len(block)) / some if len(text) else 0 * size]
    columns += [block.per_text(kind[block.data]) / size for kind in KINDS]
    return np.column_stack(columns)


class BoostedTrees:
    """Full binary trees of one depth, as arrays [tree, node] of features, limits and leaf values."""

    def __init__(self, start: float, depth: int, features: np.ndarray, limits: np.ndarray, leaves: np.ndarray):
        self.start, self.depth, self.features, self.limits, self.leaves = start, depth, features, limits, leaves

    def score(self, x: np.ndarray) -> np.ndarray:
        total, row = np.full(len(x), self.start), np.arange(len(x))
        for feature, limit, leaf in zip(self.features, self.limits, self.leaves, strict=True):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[row, feature[node]] > limit[node])
            total += leaf[node - (1 << self.depth) + 1]
        return sigmoid(total)


def train_trees(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2,
                smooth: float = 2.0) -> BoostedTrees:
    """Fit trees to the log loss, level by level, on histograms of gradients over quantile bins."""
    share = (y.sum() + 1) / (len(y) + 2)
    start, inner = float(np.log(share / (1 - share))), (1 << depth) - 1
    features, limits = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    leaves = np.zeros((trees, inner + 1))
    if len(y):
        cuts = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
        binned = np.column_stack([np.searchsorted(cuts[:, f], x[:, f], "left") for f in range(x.shape[1])])
        places = binned + BINS * np.arange(x.shape[1])
        width, raw = BINS * x.shape[1], np.full(len(y), start)
        for t in range(trees):
            p = sigmoid(raw)
            gradient, weight, node = y - p, p * (1 - p), np.zeros(len(y), np.int64)
            for level in range(depth):
                base, n = (1 << level) - 1, 1 << level
                at = (places + (node - base)[:, None] * width).ravel()
                shape = (n, x.shape[1], BINS)
                g = np.bincount(at, np.repeat(gradient, x.shape[1]), n * width).reshape(shape).cumsum(2)
                h = np.bincount(at, np.repeat(weight, x.shape[1]), n * width).reshape(shape).cumsum(2)
                all_g, all_h = g[:, :, -1:], h[:, :, -1:]
                gain = (g ** 2 / (h + smooth) + (all_g - g) ** 2 / (all_h - h + smooth) - all_g ** 2 / (all_h + smooth))
                best = gain[:, :, :-1].reshape(n, -1).argmax(1)
                features[t, base:base + n] = best // (BINS - 1)
                limits[t, base:base + n] = cuts[best % (BINS - 1), best // (BINS - 1)]
                node = 2 * node + 1 + (x[np.arange(len(y)), features[t, node]] > limits[t, node])
            leaf = node - inner
            leaves[t] = rate * np.bincount(leaf, gradient, inner + 1) / (np.bincount(leaf, weight, inner + 1) + smooth)
            raw += leaves[t, leaf]
    return BoostedTrees(start, depth, features, limits, leaves)


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [text_statistics(block) for block in blocks(text_column(batch))]
        x = np.concatenate(rows) if rows else np.zeros((0, STATISTICS))
        yield pa.record_batch([batch.column("doc_id"), batch.column("label"),
                               pa.array(list(x), pa.list_(pa.float64()))], ["doc_id", "label", "x"])


def score_quality(documents: DataFrame, labels: DataFrame, learn: Column | None = None,
                  sample_rows: int = 20000) -> DataFrame:
    """Probability that each text is of good quality, as (doc_id, score).

    Spark computes the statistics of at most ``sample_rows`` labelled texts;
    boosted trees are fitted to them and sent to the tasks as plain arrays.
    ``learn`` restricts the labels by doc_id.

    Null and empty texts get the score of a text without words. Rows are
    scored one by one: repeated rows stay, and an empty table gives no rows.
    """
    sample = labelled_sample(documents, labels, "quality", sample_rows, learn).mapInArrow(
        _statistics, "doc_id long, label int, x array<double>").orderBy("doc_id").toArrow()
    x = np.array(sample.column("x").to_pylist()).reshape(-1, STATISTICS)
    trees = train_trees(x, sample.column("label").to_numpy().astype(float))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [trees.score(text_statistics(block)) for block in blocks(text_column(batch))]
            yield pa.record_batch([batch.column("doc_id"), pa.array(np.concatenate(scores) if scores else [], pa.float64())],
                                  ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
