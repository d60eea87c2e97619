"""The language model against counts in plain Python. All texts are made up."""

import random
import re
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridewatch.llm.language_model import score_texts
from ridewatch.llm.ngram_trie import DISCOUNT, STEP, EliasFano


def tokens(text):
    return [*re.findall("[^ \t-\r]+", (text or "").translate({c: c + 32 for c in range(65, 91)})), "</s>"]


def expected(train, texts, share):
    """(tokens, known, base score, score) of each text."""
    counts = Counter(t for text in train for t in tokens(text))
    total = sum(counts.values())
    often = {t for t, n in counts.items() if n > share * total}

    def places(text):
        own = tokens(text)
        contexts = [(own[i - 1] if i else None, t) if t in often else t for i, t in enumerate(own)]
        # The context of a frequent word holds the rare word before it
        before = [None if i < 2 or own[i - 1] in often and own[i - 2] not in often else contexts[i - 2] for i in range(len(own))]
        return [(contexts[i - 1] if i else None, t, before[i]) for i, t in enumerate(own)]

    seen = [p for text in train for p in places(text)]
    two, three = Counter((c, t) for c, t, _ in seen if c), Counter((b, c, t) for c, t, b in seen if b)
    after, types = Counter(), Counter()
    for gram, n in [*two.items(), *three.items()]:
        after[gram[:-1]] += n
        types[gram[:-1]] += 1

    def step(gram):
        if gram[:-1] not in after:
            return None
        n = two[gram] if len(gram) == 2 else three[gram]
        return (n - DISCOUNT) / after[gram[:-1]] if n else None

    left = lambda context: types[context] * DISCOUNT / after[context] if context in after else 1
    out = []
    for text in texts:
        base = score = 0
        for context, t, before in places(text):
            own = log10((counts[t] + 1) / (total + len(counts) + 1))
            base += own
            p = before and step((before, context, t))
            if not p:
                score += log10(left((before, context))) if before else 0
                p = context and step((context, t))
            if not p:
                score += log10(left((context,))) if context else 0
            score += log10(p) if p else own
        out.append((len(tokens(text)), sum(counts[t] > 0 for t in tokens(text)), base, score))
    return out


@pytest.mark.parametrize("share", [0.001, 0.03, 1])
def test_scores(spark, share):
    rng = random.Random(2)
    vocabulary = [f"w{k}é" for k in range(40)]
    make = lambda n: " ".join(vocabulary[min(int(rng.expovariate(0.15)), 39)] for _ in range(n))
    train = [make(rng.randint(0, 60)) for _ in range(80)] + [None, "", "W1é w2é", "no " * 4000, "x" * 9000]
    texts = train + [make(30) for _ in range(20)] + ["unknown words only", "w1é unknown w2é", "\n"]
    table = spark.createDataFrame([(i if i % 9 else None, t, i < len(train), 1) for i, t in enumerate(texts)],
                                  "doc_id long, text string, known boolean, score int").repartition(3)
    scored = score_texts(table, F.col("known"), frequent_share=share, shard_tokens=500).collect()
    assert {r.train_tokens for r in scored} == {sum(len(tokens(t)) for t in train)}
    got = sorted(((r.doc_id, r.n_tokens, r.n_known, r.base_score, r.score) for r in scored), key=lambda r: (r[0] or -1, r[1:]))
    wanted = sorted(((i if i % 9 else None, *r) for i, r in enumerate(expected(train, texts, share))), key=lambda r: (r[0] or -1, r[1:]))
    for ours, theirs in zip(got, wanted, strict=True):
        assert ours[:3] == theirs[:3] and ours[3] == pytest.approx(theirs[3])
        assert abs(ours[4] - theirs[4]) <= 2 * STEP * ours[1]


def test_probabilities_add_up_to_one_at_most(spark):
    rng = random.Random(4)
    words = list("abcdef")
    train = [(None, " ".join(rng.choices(words[:5], [9, 4, 2, 1, 1], k=rng.randint(0, 5)))) for _ in range(60)]
    texts = ["", *words, *(f"{a} {b}" for a in words for b in words), *(f"{a} {b} {c}" for a in words for b in words for c in words)]
    table = spark.createDataFrame([*train, *enumerate(texts)], "doc_id long, text string")
    scored = score_texts(table, F.col("doc_id").isNull()).where("doc_id is not null")
    assert 0.3 < sum(10 ** r.score for r in scored.collect()) <= 1


def test_no_texts(spark):
    assert score_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    scored = score_texts(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), F.lit(False))
    assert [tuple(r) for r in scored.collect()] == [(1, 3, 0, 0, 0.0, 0.0)]


@pytest.mark.parametrize("most, n", [(1 << 63, 5000), (1 << 64, 3), (6000, 5000), (10, 10), (1, 1), (5, 0)])
def test_sequences(most, n):
    rng = random.Random(n)
    values = np.array(sorted(rng.sample(range(most), n) if most < 1e5 else {rng.randrange(most) for _ in range(n)}), np.uint64)
    sequence = EliasFano(EliasFano.encode(values, "x"), "x")
    assert (sequence[np.arange(len(values))] == values).all()
    assert (sequence.find(values) == np.arange(len(values))).all()
    others = np.setdiff1d(np.array([rng.randrange(most) for _ in range(100)] + [0, most - 1], np.uint64), values)
    assert (sequence.find(others) == -1).all()
