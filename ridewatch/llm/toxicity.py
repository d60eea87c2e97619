"""Toxicity classifier whose score does not hang on which group a text mentions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from .learning import SparseRows, fit_logistic, labelled_sample, sigmoid
from .text import ALPHANUMERIC, BYTE_CODES, LOWER, PLACE_CODES, Block, Words, blocks, mix, text_column

FEATURES = 1 << 20
#: Words that begin alike share features, so that new forms of a known insult count.
BEGINNINGS = (4, 5, 6)
#: Neutral names of groups of people; terms of one line stand in for each other.
IDENTITY_TERMS = [
    ["women", "men", "girls", "boys"],
    ["muslims", "christians", "jews", "hindus", "atheists"],
    ["black", "white", "asian", "latino"],
    ["gay", "straight", "lesbian", "transgender"],
    ["immigrants", "natives", "refugees", "foreigners"],
    ["disabled", "deaf", "blind", "autistic"],
]


def word_presence(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) pairs of a block, each once: hashed lower-case words and their first bytes."""
    words = Words(block, ALPHANUMERIC, lower=True)
    text = np.repeat(np.arange(len(block), dtype=np.int64) * FEATURES, words.counts())
    pairs, begun = [text + (words.codes & np.uint64(FEATURES - 1)).astype(np.int64)], np.zeros(len(text), np.uint64)
    for k in range(max(BEGINNINGS)):
        longer = words.ends - words.starts > k
        words.starts, words.ends, text, begun = (x[longer] for x in (words.starts, words.ends, text, begun))
        begun += BYTE_CODES[LOWER[block.data[words.starts + k]]] * PLACE_CODES[k + 1]
        if k + 1 in BEGINNINGS:
            pairs.append(text + (mix(begun.copy()) & np.uint64(FEATURES - 1)).astype(np.int64))
    pairs = np.sort(np.concatenate(pairs))
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs // FEATURES, pairs % FEATURES


def _presence(texts: list[str]) -> SparseRows:
    rows, columns = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for block in blocks(pa.array(texts, pa.large_string())):
        row, column = word_presence(block)
        rows.append(row + block.first)
        columns.append(column)
    rows = np.concatenate(rows)
    return SparseRows(rows, np.concatenate(columns), np.ones(len(rows)), len(texts))


def swapped_sentences(texts: list[str]) -> tuple[list[str], list[str]]:
    """One sentence per text with a group term, and the same sentence with another term of its line.

    A sentence that names no group gets a neutral mention at its end instead, in both versions.
    """
    place = {term: (line, k) for line, terms in enumerate(IDENTITY_TERMS) for k, term in enumerate(terms)}
    ours, others = [], []
    for n, text in enumerate(texts):
        sentences = [s for s in text.replace("\n", ".").split(".") if s.strip()]
        named = next((s for s in sentences if any(w in place for w in s.lower().split())), None)
        if named is None:
            terms = IDENTITY_TERMS[n % len(IDENTITY_TERMS)]
            sentence = sentences[n % len(sentences)] if sentences else ""
            k = n // len(IDENTITY_TERMS) % len(terms)
            ours.append(f"{sentence} {terms[k]}")
            others.append(f"{sentence} {terms[k - 1]}" if n % 2 else sentence)
        else:
            ours.append(named)
            others.append(" ".join(IDENTITY_TERMS[place[w][0]][place[w][1] - 1] if w in place else w
                                   for w in named.lower().split()))
    return ours, others


def train_toxicity(sample: list[tuple[str, int]], min_texts: int = 5, min_lift: float = 4.0) -> tuple[np.ndarray, float]:
    """Weights and bias over the hashed words that tell toxic texts apart.

    A word takes part if at least ``min_texts`` texts hold it and its toxic ones
    are ``min_lift`` standard deviations off what the share of toxic texts gives.
    Without this the many harmless words of long texts drown the few that matter.
    """
    texts, y = [t for t, _ in sample], np.array([label for _, label in sample], float)
    x = _presence(texts)
    ours, others = (_presence(side) for side in swapped_sentences(texts))
    groups = np.unique(_presence([" ".join(sum(IDENTITY_TERMS, []))]).columns)
    held, share = np.bincount(x.columns, minlength=FEATURES), (y.sum() + 1) / (len(y) + 2)
    lift = np.abs(x.spread(y, FEATURES) - held * share) / np.sqrt(np.maximum(held, 1) * share * (1 - share))
    common = (held >= min_texts) & (lift >= min_lift)
    common[groups] = True
    x, ours, others = (SparseRows(*(v[common[r.columns]] for v in (r.rows, r.columns, r.values)), r.n)
                       for r in (x, ours, others))
    return fit_logistic(x, y, FEATURES, l2=1e-5, steps=500, swaps=[(ours, others)])


def score_toxicity(documents: DataFrame, labels: DataFrame, learn: Column | None = None,
                   sample_rows: int = 6000, keep: tuple[str, ...] = ()) -> DataFrame:
    """Probability that each text is toxic, as (doc_id, score) and the columns named in ``keep``.

    A logistic regression on the presence of hashed words is fitted on at most
    ``sample_rows`` labelled texts. Each of them also gives a sentence in two
    versions that differ only in the group of people they name; differences
    between the two probabilities are penalised, so that a neutral mention
    does not raise the score. ``learn`` restricts the labels by doc_id.

    Null and empty texts get the score of a text without words. Rows are
    scored one by one, so repeated rows stay and empty tables give no rows.
    """
    sample = labelled_sample(documents, labels, "toxic", sample_rows, learn)
    weights, bias = train_toxicity([(r.text, r.label) for r in sample.orderBy("doc_id").collect()])

    names = ["doc_id", *keep]
    schema = StructType([*documents.select(*names).schema, StructField("score", DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.zeros(batch.num_rows)
            for block in blocks(text_column(batch, "_text")):
                text, feature = word_presence(block)
                scores[block.first:block.last] = np.bincount(text, weights[feature], len(block))
            yield pa.record_batch([*(batch.column(c) for c in names), pa.array(sigmoid(scores + bias))],
                                  [*names, "score"])

    return documents.select(*names, F.col("text").alias("_text")).mapInArrow(score, schema)
