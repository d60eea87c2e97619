"""Phrase mining against a count in plain Python. All texts are made up."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from ridewatch.llm.collocations import mine_collocations, parts_of


def expected(rows, longest, least, absorb, top):
    out = {}
    for lang in {"und" if own is None else own for own, _ in rows}:
        f, n = Counter(), 0
        for own, text in rows:
            if ("und" if own is None else own) != lang:
                continue
            lowered = (text or "").translate({c: c + 32 for c in range(65, 91)})
            for piece in re.split("[.,;:!?\n-\r]", lowered):
                words = re.findall("[^ \t]+", piece)
                n += len(words)
                f.update(tuple(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
        good, found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}, []
        for p, a in good.items():
            inside = [b for q, b in good.items() if len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q)))]
            if any(100 * b >= absorb * a for b in inside):
                continue
            score, k = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out[lang, rank] = (phrase.decode(), -a, left, right, n, -score)
    return out


@pytest.mark.parametrize("longest, top", [(3, 2000), (3, 7), (2, 2000), (4, 2000)])
def test_phrases(spark, longest, top):
    rng = random.Random(5)
    vocabulary = ["an", "Él", "\x01", "go", "up", "to", "x" * 300, "-", "ｚ", "\U0001F600"]
    rows = [(rng.choice(["de", "en", None, "und", ""]), "".join(
        rng.choice(vocabulary) + rng.choice([" ", " ", " ", " \t ", "", ". ", ",", "\n", " ! ", "\r\n"]) for _ in range(rng.randint(0, 60)))) for _ in range(150)]
    rows += [("en", None), ("en", ""), ("en", " .\n"), *[("de", "to go up")] * 30, ("de", "an an " * 3000)]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, text string, phrase string, n int").repartition(5)
    got = {(r.lang, r["rank"]): (r.phrase, r.a, r.l, r.r, r.n, r.score) for r in mine_collocations(table, longest, 5, 50, top).collect()}
    assert got == expected(rows, longest, 5, 50, top)


def test_no_texts(spark):
    assert mine_collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_texts_are_sorted_in_parts_of_bounded_size():
    texts = pa.array(["a" * 5, "b" * 5, "", "c" * 20, "d", "e" * 9], pa.large_string())
    assert [part.to_pylist() for part in parts_of(texts, 10)] == [["a" * 5, "b" * 5, ""], ["c" * 20], ["d", "e" * 9]]
