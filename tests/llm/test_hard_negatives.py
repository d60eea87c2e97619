"""Hard negatives against a search in plain Python."""

import math
import random

import pytest
from pyspark.sql import functions as F

from ridewatch.llm.hard_negatives import mine_negatives


def expected(rows, every, positives, negatives):
    rows = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows
            if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, label, v in rows:
        if i % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w, strict=False)), j, other == label) for j, other, w in rows if j != i)
        for p, positive, _ in [x for x in scored if x[2]][:positives]:
            band = [(n, j) for n, j, alike in scored if not alike and 50 * -p <= 100 * -n <= 95 * -p]
            out += [(i, positive, rank, j, -p, -n) for rank, (n, j) in enumerate(band[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("block, partitions", [(16384, 3), (7, 1)])
def test_negatives(spark, block, partitions):
    rng = random.Random(11)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = []
    for i in range(1500):
        c = rng.choice(centres)
        rows.append((i, rng.choice([0, 1, 1, 2, None]), [float(x + rng.gauss(0, 0.7)) for x in c]))
    rows[7:60] = [(i, i % 3, [0.5] * 6) for i in range(7, 60)]  # ties
    rows[60] = (60, 1, [math.nan] * 6)
    rows[61:66] = [(61, 1, None), (62, 1, [1.0, None]), (63, 1, [math.inf, 0.0]), (64, 1, []), (65, 9, [9.0] * 6)]
    rows[75] = (75, 1, [0.5] * 4)  # shorter than the others
    rows += [rows[8], (rows[8][0], 2, [0.4] * 6), rows[50]]  # repeated ids
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, label int, embedding array<double>, score int").repartition(partitions)
    got = mine_negatives(table, F.col("vec_id") % 25 == 0, block_anchors=block)
    assert sorted(map(tuple, got.collect())) == expected(rows, 25, 5, 3)


def test_no_vectors(spark):
    table = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert mine_negatives(table, F.lit(True)).count() == 0
