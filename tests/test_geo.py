import pytest
from pyspark.sql import functions as F

from ridewatch.functions import geo as G
from ridewatch.operators import geo as ops
from tests.compare import assert_same


def _points(spark, rows):
    return spark.createDataFrame(rows, "lon float, lat float")


def test_area_edges(spark):
    rows = [(-74.0, 40.75), (-74.0, 41.0), (-74.0, 40.5), (-74.05, 40.75), (-73.7, 40.75),
            (float("nan"), 40.75), (None, 40.75)]
    got = [r[0] for r in _points(spark, rows).select(G.in_area("lon", "lat")).collect()]
    assert got == [True, True, True, False, False, False, False]


def test_grid_cells(spark):
    rows = [(-74.0, 40.75), (74.0, 40.75), (-74.0, 40.5), (float("nan"), 40.0)]
    got = [r[0] for r in _points(spark, rows).select(G.grid_cell("lon", "lat")).collect()]
    assert got == [50035, 50035, 100035, None]


def test_cell_centers_and_round_trip(spark):
    df = spark.createDataFrame([(0,), (50035,), (99999,)], "cell int")
    import numpy as np
    got = [(r.cell, np.float32(r.center_lon), np.float32(r.center_lat)) for r in ops.with_cell_centers(df).collect()]
    want = [(0, -74.0493, 40.999375), (50035, -74.0003, 40.749375), (99999, -73.7007, 40.500625)]
    assert got == [(c, np.float32(a), np.float32(b)) for c, a, b in want]
    back = ops.with_cell_centers(spark.range(0, 100000).select(F.col("id").cast("int").alias("cell")))
    mism = back.where(G.grid_cell("center_lon", "center_lat") != F.col("cell")).count()
    assert mism == 0


def test_distances_and_headings(spark):
    df = spark.createDataFrame([(-74.0, 41.0, -74.0, 40.5), (-74.0, 40.75, -73.75, 40.75)],
                               "a float, b float, c float, d float")
    got = df.select(G.planar_distance_km("a", "b", "c", "d").alias("x"),
                    G.planar_distance_km("a", "b", "c", "d", corrected=True).alias("y")).collect()
    assert round(got[0].x, 3) == 55.125
    assert round(got[1].x, 3) == 27.449 and round(got[1].y, 3) == 20.880
    moves = [(-74.0, 40.75, -73.9, 40.75), (-74.0, 40.75, -74.0, 40.65), (-74.0, 40.75, -74.1, 40.75),
             (-74.0, 40.75, -74.0, 40.85), (-74.0, 40.75, -74.0, 40.75)]
    h = spark.createDataFrame(moves, "a float, b float, c float, d float")
    assert [r[0] for r in h.select(G.heading_degrees("a", "b", "c", "d")).collect()] == [359, 89, 179, 269, 359]


def _walk(x0, y0, x1, y1):
    """Plain step-by-step route walk, the reference for the vectorised one."""
    if x1 < x0:
        x0, y0, x1, y1 = x1, y1, x0, y0
    slope = (y1 - y0) / (x1 - x0 + 1e-8)
    x, y, out = x0, y0, [x0 + 250 * y0]
    for _ in range(abs(x1 - x0) + abs(y1 - y0)):
        if not (x < x1 or y != y1):
            break
        b = (x - x0 + 0.5) * slope + y0
        if slope > 0:
            if abs(b - 0.5 - y) < 0.05:
                x, y = x + 1, y + 1
            elif b - 0.5 < y:
                x += 1
            else:
                y += 1
        else:
            if abs(b + 0.5 - y) < 0.05:
                x, y = x + 2, y - 1
            elif b + 0.5 > y:
                x += 1
            else:
                y -= 1
        out.append(x + 250 * y)
    return out


def test_route_walk_examples():
    import numpy as np
    cases = {(0, 0, 0, 0): [0], (0, 0, 3, 0): [0, 1, 2, 3], (3, 0, 0, 0): [0, 1, 2, 3], (0, 0, 0, 2): [0, 250, 500],
             (0, 2, 0, 0): [500, 250, 0], (0, 0, 2, 2): [0, 251, 502], (0, 1, 1, 0): [250, 2]}
    for (a, b, c, d), want in cases.items():
        pdf = ops._walk_batch(np.array([1]), np.array([a]), np.array([b]), np.array([c]), np.array([d]), 250, False)
        assert list(pdf.sort_values("seq")["cell"]) == want, (a, b, c, d)
        assert _walk(a, b, c, d) == want


def test_route_walk_property():
    import numpy as np
    from hypothesis import given, settings
    from hypothesis import strategies as st

    coords = st.tuples(st.integers(0, 250), st.integers(0, 400), st.integers(0, 250), st.integers(0, 400))

    @settings(max_examples=300, deadline=None)
    @given(st.lists(coords, min_size=1, max_size=20))
    def check(routes):
        ids = np.arange(len(routes))
        a, b, c, d = (np.array([r[i] for r in routes]) for i in range(4))
        pdf = ops._walk_batch(ids, a, b, c, d, 250, False)
        for i, r in enumerate(routes):
            assert list(pdf[pdf.ride_id == i].sort_values("seq")["cell"]) == _walk(*r)

    check()
