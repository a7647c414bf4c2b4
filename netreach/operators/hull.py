"""Convex-hull areas of point groups, in two stages so no group is gathered whole.

Stage one runs per input partition (``mapInPandas``): for every group present
in the partition it keeps only that group's hull vertices. Stage two gathers
the surviving vertices by key and takes the hull of the union, which equals the
hull of all the group's points. A hot group therefore reaches stage two as at
most (partitions x hull size) vertices. Python gets the groups of stage two in
batches, since most are small and a call for each would cost more than its hull.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def hull_points(xs: np.ndarray, ys: np.ndarray) -> np.ndarray:
    """Vertices of the convex hull (Andrew's monotone chain), counter-clockwise.

    Collinear and repeated points are dropped; fewer than 3 vertices mean the
    hull is degenerate.
    """
    pts = np.unique(np.column_stack([xs, ys]).astype(float), axis=0)
    if len(pts) <= 2:
        return pts

    def half(points):
        out: list = []
        for p in points:
            while len(out) >= 2:
                o, a = out[-2], out[-1]
                if (a[0] - o[0]) * (p[1] - o[1]) - (a[1] - o[1]) * (p[0] - o[0]) <= 0:
                    out.pop()
                else:
                    break
            out.append(p)
        return out

    points = pts.tolist()  # plain floats, several times faster than items of an array
    lower = half(points)
    upper = half(points[::-1])
    return np.array(lower[:-1] + upper[:-1])


def polygon_area(v: np.ndarray) -> float:
    if len(v) < 3:
        return 0.0
    x, y = v[:, 0], v[:, 1]
    return float(abs(np.dot(x, np.roll(y, -1)) - np.dot(y, np.roll(x, -1))) / 2.0)


def hull_areas(df: DataFrame, keys: Sequence[str], x: str, y: str, area_col: str = "area") -> DataFrame:
    """Area of the convex hull of (x, y) per key; degenerate hulls have area 0."""
    keys = list(keys)
    pts = df.select(*keys, F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y")).where(
        F.col("_x").isNotNull() & F.col("_y").isNotNull())
    key_fields = [f for f in pts.schema.fields if f.name in keys]
    part_schema = T.StructType(key_fields + [T.StructField("_x", T.DoubleType()), T.StructField("_y", T.DoubleType())])

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # hull vertices so far per key, updated batch by batch
        state: dict = {}
        for pdf in batches:
            if pdf.empty:
                continue
            for k, g in pdf.groupby(keys, sort=False, dropna=False):
                kk = k if isinstance(k, tuple) else (k,)
                pts = np.column_stack([g["_x"].to_numpy(), g["_y"].to_numpy()])
                if kk in state:
                    pts = np.vstack([state[kk], pts])
                state[kk] = hull_points(pts[:, 0], pts[:, 1])
        if not state:
            return
        out = []
        for kk, v in state.items():
            block = pd.DataFrame({"_x": v[:, 0], "_y": v[:, 1]})
            for name, val in zip(keys, kk):
                block[name] = val
            out.append(block)
        yield pd.concat(out, ignore_index=True)[list(part_schema.names)]

    vertices = pts.mapInPandas(partial, part_schema)

    @F.pandas_udf("double")
    def hull_area(xs: pd.Series, ys: pd.Series) -> pd.Series:
        return pd.Series([polygon_area(hull_points(x, y)) for x, y in zip(xs, ys)], dtype="float64")

    groups = vertices.groupBy(*keys).agg(F.collect_list(F.struct("_x", "_y")).alias("_v"))
    return groups.select(*keys, hull_area("_v._x", "_v._y").alias(area_col))
