"""Overlaps of shapes, computed pair by pair in Arrow batches.

Shapes follow the nested layout parts -> rings (outer first, then holes) ->
vertices. Two shapes are cut into upright strips at every vertex and crossing. In
a strip all edges run side by side, so the overlap there is a stack of trapezoids:
the spaces between neighbouring edges that lie inside both shapes. This holds for
concave shapes, holes and several parts, whichever way the rings are drawn.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netreach.functions.columns import col
from netreach.functions.geo import shape_measures

SHAPE = "array<array<array<struct<x:double,y:double>>>>"
ARROW_SHAPE = pa.list_(pa.list_(pa.list_(pa.struct({"x": pa.float64(), "y": pa.float64()}))))
# Numbers held at a time when two shapes have many vertices.
BLOCK = 1_000_000
# Trapezoids thinner than this (in degrees) come from rounding along shared borders.
THINNEST = 1e-11
# By how much a share may come out too high by rounding.
SHARE_SLACK = 1e-9


def ring_array(ring) -> np.ndarray:
    pts = np.array([[v["x"], v["y"]] for v in ring], dtype=float) if len(ring) else np.zeros((0, 2))
    if len(pts) > 1 and np.array_equal(pts[0], pts[-1]):
        pts = pts[:-1]
    return pts


def signed_area(p: np.ndarray) -> float:
    if len(p) < 3:
        return 0.0
    x, y = p[:, 0], p[:, 1]
    return float((np.dot(x, np.roll(y, -1)) - np.dot(y, np.roll(x, -1))) / 2.0)


def edges_of(shapes: pa.Array) -> list[np.ndarray]:
    """For each shape (x, y, x, y) of its edges, drawn from left to right; upright ones are left out."""
    def bounds(lists: pa.Array) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))])

    parts = shapes.flatten()
    rings = parts.flatten()
    vertices, of_ring = rings.flatten(), bounds(rings)
    xy = np.column_stack([vertices.field(axis).to_numpy(zero_copy_only=False) for axis in ("x", "y")])
    after = np.arange(1, len(xy) + 1)
    filled = of_ring[1:] > of_ring[:-1]
    after[of_ring[1:][filled] - 1] = of_ring[:-1][filled]
    found = np.hstack([xy, xy[after]])
    found = np.where(found[:, :1] <= found[:, 2:3], found, found[:, [2, 3, 0, 1]])
    of_shape = of_ring[bounds(parts)[bounds(shapes)]]
    return [e[e[:, 0] < e[:, 2]] for e in (found[i:j] for i, j in zip(of_shape, of_shape[1:]))]


def _height(of: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Where edges stand at ``x``; exact at both ends of an edge."""
    x0, y0, x1, y1 = of.T
    t = (x - x0) / (x1 - x0)
    return y0 * (1 - t) + y1 * t


def _crossings(a: np.ndarray, b: np.ndarray) -> Iterator[np.ndarray]:
    """x of all points where an edge of ``a`` crosses one of ``b``."""
    step = max(BLOCK // max(len(b), 1), 1)
    for i in range(0, len(a), step):
        one, other = np.repeat(a[i:i + step], len(b), axis=0), np.tile(b, (len(a[i:i + step]), 1))
        left, right = np.maximum(one[:, 0], other[:, 0]), np.minimum(one[:, 2], other[:, 2])
        meet = left < right
        one, other, left, right = one[meet], other[meet], left[meet], right[meet]
        before, after = _height(one, left) - _height(other, left), _height(one, right) - _height(other, right)
        cross = before * after < 0
        yield (left + (right - left) * np.divide(before, before - after, where=cross, out=np.zeros_like(left)))[cross]


def trapezoids(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The overlap of two shapes given by their edges, from left to right.

    Each row has left and right x, then the lower and upper y at the left and at the right.
    """
    none = np.zeros((0, 6))
    if not len(a) or not len(b):
        return none
    left, right = max(a[:, 0].min(), b[:, 0].min()), min(a[:, 2].max(), b[:, 2].max())
    a, b = (e[(e[:, 0] < right) & (e[:, 2] > left)] for e in (a, b))
    if left >= right or not len(a) or not len(b):
        return none
    both, of_a = np.concatenate([a, b]), np.arange(len(a) + len(b)) < len(a)
    cuts = np.unique(np.clip(np.concatenate([both[:, 0], both[:, 2], *_crossings(a, b)]), left, right))
    found = [none]
    step = max(BLOCK // len(both), 1)
    for i in range(0, len(cuts) - 1, step):
        x0, x1 = cuts[i:i + step + 1][:-1, None], cuts[i + 1:i + step + 1][:, None]
        runs = (both[:, 0] <= x0) & (both[:, 2] >= x1)
        y0, y1 = (np.where(runs, _height(both, x), np.inf) for x in (x0, x1))
        order = np.argsort(y0 + y1, axis=1, kind="stable")
        y0, y1, runs = (np.take_along_axis(v, order, axis=1) for v in (y0, y1, runs))
        inside = (np.cumsum(runs & of_a[order], axis=1) % 2 == 1) & (np.cumsum(runs & ~of_a[order], axis=1) % 2 == 1)
        strip, k = np.nonzero(inside[:, :-1] & runs[:, 1:])
        piece = np.column_stack([x0[strip, 0], x1[strip, 0], y0[strip, k], y0[strip, k + 1], y1[strip, k],
                                 y1[strip, k + 1]])
        found.append(piece[piece[:, 3] - piece[:, 2] + piece[:, 5] - piece[:, 4] > THINNEST])
    return np.concatenate(found)


def measures(pieces: np.ndarray) -> tuple[float | None, ...]:
    """(area, xmin, ymin, xmax, ymax) of trapezoids; area 0 and no bounds if there are none."""
    if not len(pieces):
        return 0.0, None, None, None, None
    x0, x1, low0, high0, low1, high1 = pieces.T
    return (float(((x1 - x0) * (high0 - low0 + high1 - low1)).sum() / 2), float(x0.min()),
            float(min(low0.min(), low1.min())), float(x1.max()), float(max(high0.max(), high1.max())))


def joined(pieces: np.ndarray) -> list[list[list[dict[str, float]]]]:
    """Trapezoids as a shape; those that continue each other become one part."""
    parts: list[tuple[list, list]] = []
    ends: dict[tuple[float, ...], tuple[list, list]] = {}
    for x0, x1, low0, high0, low1, high1 in pieces.tolist():
        part = ends.pop((x0, round(low0, 10), round(high0, 10)), None)
        if part is None:
            part = [(x0, low0)], [(x0, high0)]
            parts.append(part)
        part[0].append((x1, low1))
        part[1].append((x1, high1))
        if high1 - low1 > THINNEST:
            ends[x1, round(low1, 10), round(high1, 10)] = part
    return [[[{"x": x, "y": y} for x, y in [*low, *reversed(high), low[0]]]] for low, high in parts]


def overlap(a: str | Column, b: str | Column) -> Column:
    """struct<area, xmin, ymin, xmax, ymax> of what two shapes share; area 0 and no bounds if nothing."""
    names = ["area", "xmin", "ymin", "xmax", "ymax"]

    @F.arrow_udf(", ".join(f"{n} double" for n in names))
    def of(a: pa.Array, b: pa.Array) -> pa.Array:
        rows = [measures(trapezoids(*pair)) for pair in zip(edges_of(a), edges_of(b))]
        return pa.StructArray.from_arrays([pa.array(c, pa.float64()) for c in zip(*rows)] or [pa.array([], pa.float64())] * 5,
                                          names)
    return of(col(a), col(b))


def shared_shape(a: str | Column, b: str | Column) -> Column:
    """The shape that two shapes share, without parts if they share nothing."""
    @F.arrow_udf(SHAPE)
    def of(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([joined(trapezoids(*pair)) for pair in zip(edges_of(a), edges_of(b))], ARROW_SHAPE)
    return of(col(a), col(b))


def region(points: Sequence[tuple[float, float]]) -> Column:
    """A shape of one ring as a constant column."""
    ring = F.array(*[F.struct(F.lit(float(x)).alias("x"), F.lit(float(y)).alias("y")) for x, y in points])
    return F.array(F.array(ring))


def rectangle(box: Sequence[float]) -> Column:
    x0, y0, x1, y1 = box
    return region([(x0, y0), (x1, y0), (x1, y1), (x0, y1)])


def nearby_pairs(left: DataFrame, right: DataFrame, left_keys: Sequence[str], right_keys: Sequence[str],
                 geom: str = "geom") -> DataFrame:
    """(left_keys, right_keys) of the shapes whose bounding boxes overlap, each pair once.

    Shapes meet on grid cells. There is a grid for each size of shape, by powers of
    two, and a pair meets on that of its larger shape. So a shape stands in at most
    four cells of each grid, however large it is beside the others. Only keys and
    boxes are copied, not the shapes.
    """
    def boxes(shapes: DataFrame, keys: Sequence[str], prefix: str) -> DataFrame:
        b = shapes.select(*keys, shape_measures(geom).alias("_b"))
        b = b.select(*keys, *[F.col(f"_b.{c}").alias(f"{prefix}{c}") for c in ("xmin", "ymin", "xmax", "ymax")])
        side = F.greatest(F.col(f"{prefix}xmax") - F.col(f"{prefix}xmin"),
                          F.col(f"{prefix}ymax") - F.col(f"{prefix}ymin"), F.lit(1e-9))
        return b.where(F.col(f"{prefix}xmin").isNotNull()).withColumn(f"{prefix}size", F.ceil(F.log2(side)).cast("int"))

    def cells(b: DataFrame, prefix: str, sizes: list[int]) -> DataFrame:
        b = b.withColumn("_size", F.explode(F.array(*[F.lit(s) for s in sizes]).cast("array<int>")))
        b = b.where(F.col("_size") >= F.col(f"{prefix}size"))
        for axis in "xy":
            first, last = (F.floor(F.col(f"{prefix}{axis}{end}") / F.pow(F.lit(2.0), F.col("_size"))) for end in ("min", "max"))
            b = b.withColumn(f"_{axis}", F.explode(F.sequence(first, last)))
        return b

    l, r = boxes(left, left_keys, "_l"), boxes(right, right_keys, "_r")
    # A few dozen numbers at most: powers of two between the smallest and the largest shape.
    sizes = [row[0] for row in l.select("_lsize").union(r.select("_rsize")).distinct().collect()]
    pairs = cells(l, "_l", sizes).join(cells(r, "_r", sizes), ["_size", "_x", "_y"]).where(
        (F.col("_size") == F.greatest("_lsize", "_rsize"))
        & (F.col("_lxmin") < F.col("_rxmax")) & (F.col("_rxmin") < F.col("_lxmax"))
        & (F.col("_lymin") < F.col("_rymax")) & (F.col("_rymin") < F.col("_lymax")))
    return pairs.select(*left_keys, *right_keys).distinct()
