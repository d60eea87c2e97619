"""Training on bounded labelled samples: sampling, and logistic regression on sparse features."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, limit: int,
                    learn: Column | None = None) -> DataFrame:
    """At most ``limit`` labelled texts as (doc_id, text, label), chosen by a hash of the id.

    ``learn`` is a condition on doc_id that rows must meet to be learned from.
    Ids with contradicting labels, null labels or null ids are left out.
    """
    rows = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    if learn is not None:
        rows = rows.where(learn)
    chosen = (rows.groupBy("doc_id").agg(F.min(label).alias("low"), F.max(label).alias("label"))
              .where("low = label").orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit).select("doc_id", "label"))
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", F.col("label").cast("int").alias("label"))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class SparseRows:
    """Rows of a sparse matrix as (row, column, value) triples."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, n: int):
        self.rows, self.columns, self.values, self.n = rows, columns, values, n

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.n)

    def spread(self, per_row: np.ndarray, size: int) -> np.ndarray:
        return np.bincount(self.columns, self.values * per_row[self.rows], size)


def fit_logistic(x: SparseRows, y: np.ndarray, size: int, l2: float = 1e-4, steps: int = 150, rate: float = 0.1,
                 swaps: list[tuple[SparseRows, SparseRows]] = (), swap_penalty: float = 1.0) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression, by Adam over the whole sample.

    ``swaps`` pairs versions of the same rows whose probabilities should agree;
    their mean squared difference, times ``swap_penalty``, joins the loss.
    """
    if not len(y) or y.min() == y.max():  # nothing to tell apart: the smoothed share of label 1
        share = (y.sum() + 1) / (len(y) + 2)
        return np.zeros(size, np.float32), float(np.log(share / (1 - share)))
    sides = [x, *(side for pair in swaps for side in pair)]
    used = np.unique(np.concatenate([side.columns for side in sides]))  # columns that are all zero keep weight 0
    x, *sides = (SparseRows(r.rows, np.searchsorted(used, r.columns), r.values, r.n) for r in sides)
    swaps, full, size = list(zip(sides[::2], sides[1::2], strict=True)), np.zeros(size, np.float32), len(used)
    weights, first, second = np.zeros(size + 1), np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        w, bias = weights[:-1], weights[-1]
        off = (sigmoid(x.dot(w) + bias) - y) / len(y)
        slope = np.append(x.spread(off, size) + l2 * w, off.sum())
        for a, b in swaps:
            p, q = sigmoid(a.dot(w) + bias), sigmoid(b.dot(w) + bias)
            off = 2 * swap_penalty * (p - q) / len(y)
            slope[:-1] += a.spread(off * p * (1 - p), size) - b.spread(off * q * (1 - q), size)
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope ** 2
        weights -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    full[used] = weights[:-1]
    return full, float(weights[-1])
