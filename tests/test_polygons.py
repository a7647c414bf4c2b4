"""Overlaps of shapes, and joins of shapes and points."""

import numpy as np
import pyarrow as pa
import pytest

from netreach.operators.polygons import ARROW_SHAPE, edges_of, joined, measures, nearby_pairs, overlap, rectangle, trapezoids
from netreach.operators.spatial import points_in_polygons
from netreach.plans.spatial import measure_shapes, tracts_in_region_of

SHAPE = "array<array<array<struct<x:double,y:double>>>>"


def ring(*points):
    return [{"x": float(x), "y": float(y)} for x, y in points]


def square(x0, y0, x1, y1):
    return ring((x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0))


def edges(shape):
    return edges_of(pa.array([None, shape], ARROW_SHAPE))[1]


def test_overlap_of_concave_shapes():
    whole = [[square(0, 0, 4, 4)]]
    bent = [[ring((2, 2), (6, 2), (6, 3), (3, 3), (3, 6), (2, 6))]]
    assert measures(trapezoids(edges(whole), edges(bent))) == pytest.approx((3, 2, 2, 4, 4))
    backwards = [[ring((1, 3), (3, 3), (3, 1), (1, 1))]]
    assert measures(trapezoids(edges(whole), edges(backwards)))[0] == pytest.approx(4)
    holed = [[square(0, 0, 4, 4), square(1, 1, 2, 2)]]
    assert measures(trapezoids(edges(holed), edges(backwards))) == pytest.approx((3, 1, 1, 3, 3))


def test_bounds_are_those_of_the_pieces(spark):
    # The bar that joins both arms lies left of the box, so only the arms are inside.
    arms = [[ring((0, 0), (10, 0), (10, 2), (1, 2), (1, 8), (7, 8), (7, 10), (0, 10))]]
    df = spark.createDataFrame([(1, arms)], f"id int, geom {SHAPE}")
    got = df.select(overlap("geom", rectangle((5, 1, 20, 20))).alias("o")).first().o
    assert tuple(got) == pytest.approx((5 * 1 + 2 * 2, 5, 1, 10, 10))
    got = df.select(overlap("geom", rectangle((2, 3, 6, 7))).alias("o")).first().o
    assert tuple(got) == (0.0, None, None, None, None)


def test_overlap_agrees_with_counting_points():
    rng = np.random.default_rng(5)

    def star(cx, cy, n):
        angle = np.sort(rng.uniform(0, 2 * np.pi, n))
        size = rng.uniform(0.3, 1, n)
        return ring(*zip(cx + size * np.cos(angle), cy + size * np.sin(angle)))

    def inside(shape, x, y):
        e = edges(shape)
        t = (x[:, None] - e[:, 0]) / (e[:, 2] - e[:, 0])
        below = (t >= 0) & (t < 1) & (e[:, 1] + t * (e[:, 3] - e[:, 1]) < y[:, None])
        return below.sum(axis=1) % 2 == 1

    x, y = (v.ravel() for v in np.meshgrid(np.linspace(-1, 2, 400), np.linspace(-1, 2, 400)))
    for _ in range(10):
        a, b = [[star(0, 0, 12)], [star(2.5, 2.5, 5)]], [[star(0.4, 0.3, 9)]]
        pieces = trapezoids(edges(a), edges(b))
        share = (inside(a, x, y) & inside(b, x, y)).mean() * 9
        assert measures(pieces)[0] == pytest.approx(share, abs=0.01)
        again = trapezoids(edges(joined(pieces)), edges([[square(-9, -9, 9, 9)]]))
        assert measures(again) == pytest.approx(measures(pieces))


def test_nearby_pairs_of_very_different_sizes(spark):
    small = spark.createDataFrame([(i, [[square(i, i, i + 0.5, i + 0.5)]]) for i in range(40)] + [(99, None)],
                                  f"a int, geom {SHAPE}")
    large = spark.createDataFrame([(1, [[square(-1000, -1000, 1000, 1000)]]), (2, [[square(3.2, 3.2, 4.4, 4.4)]]),
                                   (3, [[square(5.5, 5.5, 5.9, 5.9)]])], f"b int, geom {SHAPE}")
    got = sorted(map(tuple, nearby_pairs(small, large, ["a"], ["b"]).collect()))
    assert got == sorted([(i, 1) for i in range(40)] + [(3, 2), (4, 2)])


def test_points_in_a_huge_polygon_among_small_ones(spark):
    shapes = [(i, [[square(i, 0, i + 1, 1)]]) for i in range(20)] + [(50, [[square(-5000, 1, 5000, 5000)]])]
    polygons = spark.createDataFrame(shapes, f"geoid long, geom {SHAPE}")
    points = spark.createDataFrame([(1, 3.5, 0.5), (2, -4000.5, 3000.5), (3, 4.5, 4.5), (4, 4.5, -4.5)],
                                   "id long, x double, y double")
    got = {r.id: r.geoid for r in points_in_polygons(points, polygons, "id", "x", "y", "geoid").collect()}
    assert got == {1: 3, 2: 50, 3: 50}


def test_exactly_half_of_a_small_far_tract_is_not_more_than_half(spark):
    tract = spark.createDataFrame([(1, [[square(-120.925, 29.0025, -120.915, 29.0125)]])], f"geoid long, geom {SHAPE}")
    assert tracts_in_region_of(tract, [(-121, 28), (-120.92, 28), (-120.92, 30), (-121, 30)]).count() == 0
    assert tracts_in_region_of(tract, [(-121, 28), (-120.9199, 28), (-120.9199, 30), (-121, 30)]).first().share == pytest.approx(0.51)
    got = measure_shapes(tract).first()
    assert (got.area, got.cx, got.cy) == pytest.approx((1e-4, -120.92, 29.0075), rel=1e-11)
