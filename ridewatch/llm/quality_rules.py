"""Quality filter: fixed rules, and a calibrated classifier over word and character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .learning import SparseRows, fit_logistic, labelled_sample, sigmoid
from .text import BLOCK_BYTES, Block, Words, blocks, mix, shingles, text_column

FEATURES = 1 << 18
SCALE = 30.0
SYMBOLS = np.zeros(256, bool)
SYMBOLS[np.frombuffer(b"#*$%&|<>", np.uint8)] = True
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SAME_WORD_TWICE = 0


def ngram_features(block: Block, words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """Hashed features and where each text's begin: words, word pairs and runs of four bytes.

    All pairs of one word with itself share a feature, since a stutter reads the same in any language.
    """
    top = np.uint64(64 - 18)
    single = (words.codes >> top).astype(np.int32)
    following = np.append(words.codes[1:], np.uint64(0))[:len(words.codes)]
    pairs = (mix(words.codes * np.uint64(3) + following) >> top).astype(np.int32)
    pairs[words.codes == following] = SAME_WORD_TWICE
    data = np.concatenate((block.data, np.zeros(3, np.uint8))).astype(np.uint32)
    runs = data[:-3] | data[1:-2] << np.uint32(8) | data[2:-1] << np.uint32(16) | data[3:] << np.uint32(24)
    runs *= np.uint32(0x9E3779B1)
    return [(single, words.bounds), (pairs, words.bounds), ((runs >> np.uint32(14)).astype(np.int32), block.offsets)]


def _sparse(texts: list[str]) -> SparseRows:
    rows, columns, values = [], [], []
    for block in blocks(pa.array(texts, pa.large_string())):
        for features, at in ngram_features(block, Words(block)):
            n = np.diff(at)
            text = np.repeat(np.arange(len(block), dtype=np.int64), n)
            found, times = np.unique(text * FEATURES + features, return_counts=True)
            rows.append(found // FEATURES + block.first)
            columns.append(found % FEATURES)
            values.append(SCALE * times / n[found // FEATURES])
    return SparseRows(*(np.concatenate(x) if x else np.zeros(0, int) for x in (rows, columns, values)), len(texts))


def train_quality(sample: list[tuple[str, int]]) -> tuple[np.ndarray, float, float]:
    """Weights, and the slope and offset that turn raw sums into probabilities.

    The weights come from four fifths of the sample, the calibration from the rest.
    """
    y = np.array([label for _, label in sample], float)
    rest = np.arange(len(y)) % 5 == 0
    fitted = _sparse([t for (t, _), r in zip(sample, rest, strict=True) if not r])
    weights, bias = fit_logistic(fitted, y[~rest], FEATURES, l2=1e-5, steps=80)
    raw = _sparse([t for (t, _), r in zip(sample, rest, strict=True) if r]).dot(weights) + bias
    one = SparseRows(np.arange(len(raw)), np.zeros(len(raw), int), raw, len(raw))
    slope, offset = fit_logistic(one, y[rest], 1, l2=1e-3, steps=300)
    if slope[0] <= 0:  # too few rows to calibrate on
        return weights, 1.0, bias
    return weights, float(slope[0]), float(slope[0] * bias + offset)


def rule_counts(block: Block, words: Words, texts: list[str]) -> np.ndarray:
    """The counts the fixed rules look at, one row per text in the order of COUNTS."""
    out = np.zeros((len(block), len(COUNTS)), np.int64)
    out[:, 0] = words.counts()
    out[:, 1] = block.per_text(words.inside & ((block.data & 0xC0) != 0x80))
    out[:, 2] = block.per_text(SYMBOLS[block.data])
    windows, at = shingles(words, 3)
    for i, text in enumerate(texts):
        lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
        out[i, 3] = len(lines) - len(set(lines))
        if out[i, 0] < 4:  # one window at most
            continue
        own = windows[at[i]:at[i + 1]]
        ordered = np.sort(own)
        again = ordered[1:][ordered[1:] == ordered[:-1]]
        if len(again):
            found = np.isin(own, again)
            inside = np.zeros(len(own) + 2, bool)
            inside[:-2] |= found
            inside[1:-1] |= found
            inside[2:] |= found
            out[i, 4] = inside.sum()
    return out


def filter_quality(documents: DataFrame, labels: DataFrame, sample_rows: int = 4000, min_words: int = 50,
                   max_repeat_percent: int = 50, min_score: float = 0.5) -> DataFrame:
    """Rule counts, calibrated score and verdict of each text.

    A text fails the rules with under ``min_words`` words, or when over
    ``max_repeat_percent`` of its words lie in three-word runs that it repeats.
    Others are kept if the classifier, trained on at most ``sample_rows``
    labelled texts, gives them ``min_score`` or more.

    Null texts count as empty and fail. Rows are judged one by one: repeated
    rows stay, and an empty table gives no rows.
    """
    sample = labelled_sample(documents, labels, "quality", sample_rows)
    weights, slope, offset = train_quality([(r.text, r.label) for r in sample.orderBy("doc_id").collect()])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_column(batch)
            counts, raw = np.zeros((len(texts), len(COUNTS)), np.int64), np.zeros(len(texts))
            for block in blocks(texts, BLOCK_BYTES // 2):
                words, own = Words(block), slice(block.first, block.last)
                counts[own] = rule_counts(block, words, texts[own].to_pylist())
                for features, at in ngram_features(block, words):
                    sums = np.concatenate(([0], np.cumsum(weights[features], dtype=np.float64)))[at]
                    raw[own] += SCALE * np.diff(sums) / np.maximum(np.diff(at), 1)
            score = sigmoid(slope * raw + offset)
            n, repeated = counts[:, 0], counts[:, 4]
            failed = (n < min_words) | (100 * repeated > max_repeat_percent * n)
            yield pa.record_batch([batch.column("doc_id"), *(pa.array(c) for c in counts.T), pa.array(failed),
                                   pa.array(~failed & (score >= min_score)), pa.array(score)],
                                  ["doc_id", *COUNTS, "base_failed", "kept", "score"])

    longs = ", ".join(f"{c} long" for c in COUNTS)
    return documents.select("doc_id", "text").mapInArrow(
        judge, f"doc_id long, {longs}, base_failed boolean, kept boolean, score double")
