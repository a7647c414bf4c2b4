"""Tract shapes: measures, overlaps, clipping, device scattering and income histograms."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netreach.functions.geo import shape_measures
from netreach.operators.polygons import SHARE_SLACK, overlap, rectangle, region as region_shape, ring_array, signed_area
from netreach.operators.spatial import default_cell, points_in_polygons, with_bounds
from netreach.plans.adoption import build_tract_profile
from netreach.plans.panel import income_classes
from netreach.sources.tables import read_table


def measure_shapes(shapes: DataFrame, key: str = "geoid", geom: str = "geom") -> DataFrame:
    m = with_bounds(shapes.select(key, geom), geom)
    return m.select(key, "_b.xmin", "_b.ymin", "_b.xmax", "_b.ymax",
                    (F.col("_b.xmax") - F.col("_b.xmin")).alias("width"),
                    (F.col("_b.ymax") - F.col("_b.ymin")).alias("height"),
                    "_b.area", "_b.cx", "_b.cy")


def measure_tracts(spark: SparkSession, root: str) -> DataFrame:
    return measure_shapes(read_table(spark, root, "tracts", ["geoid", "geom"]))


def extent(shapes: DataFrame, geom: str = "geom") -> tuple[float, float, float, float]:
    """Overall bounds of a shape table (four numbers reach the driver)."""
    m = shapes.select(shape_measures(geom).alias("_b"))
    r = m.agg(F.min("_b.xmin"), F.min("_b.ymin"), F.max("_b.xmax"), F.max("_b.ymax")).first()
    return tuple(float(v) for v in r)


def inner_diamond(box: tuple[float, float, float, float]) -> list[tuple[float, float]]:
    """A diamond touching the middles of the box sides: a non-axis-aligned test region."""
    x0, y0, x1, y1 = box
    cx, cy = (x0 + x1) / 2, (y0 + y1) / 2
    return [(cx, y0), (x1, cy), (cx, y1), (x0, cy), (cx, y0)]


def tracts_in_region_of(tracts: DataFrame, region: Sequence[tuple[float, float]], min_share: float = 0.5) -> DataFrame:
    """Tracts whose overlap with ``region`` is strictly more than ``min_share`` of their area.

    Only tracts whose bounding box meets the region's box reach the overlay kernel.
    """
    xs = [p[0] for p in region]
    ys = [p[1] for p in region]
    b = with_bounds(tracts.select("geoid", "geom"), "geom")
    near = b.where((F.col("_b.xmax") >= min(xs)) & (F.col("_b.xmin") <= max(xs))
                   & (F.col("_b.ymax") >= min(ys)) & (F.col("_b.ymin") <= max(ys)))
    shared = near.where(F.col("_b.area") > 0).select(
        "geoid", (overlap("geom", region_shape(region)).area / F.col("_b.area")).alias("share"))
    return shared.where(F.col("share") > min_share + SHARE_SLACK)


def tracts_in_region(spark: SparkSession, root: str, region: Sequence[tuple[float, float]] | None = None) -> DataFrame:
    tracts = read_table(spark, root, "tracts", ["geoid", "geom"])
    if region is None:
        region = inner_diamond(extent(tracts))
    return tracts_in_region_of(tracts, region)


def clip_shapes(shapes: DataFrame, box: Sequence[float], key: str = "geoid") -> DataFrame:
    """Area and bounds of each shape cut to a rectangle; shapes outside drop."""
    x0, y0, x1, y1 = box
    b = with_bounds(shapes.select(key, "geom"), "geom")
    near = b.where((F.col("_b.xmax") > x0) & (F.col("_b.xmin") < x1) & (F.col("_b.ymax") > y0)
                   & (F.col("_b.ymin") < y1))
    cut = near.select(key, overlap("geom", rectangle(box)).alias("_c"))
    return cut.where(F.col("_c.area") > 0).select(key, "_c.area", "_c.xmin", "_c.ymin", "_c.xmax", "_c.ymax")


def middle_box(box: tuple[float, float, float, float]) -> tuple[float, float, float, float]:
    x0, y0, x1, y1 = box
    w, h = x1 - x0, y1 - y0
    return (x0 + w / 4, y0 + h / 4, x1 - w / 4, y1 - h / 4)


def clip_tracts(spark: SparkSession, root: str, box: Sequence[float] | None = None) -> DataFrame:
    tracts = read_table(spark, root, "tracts", ["geoid", "geom"])
    if box is None:
        box = middle_box(extent(tracts))
    return clip_shapes(tracts, box)


# --- shapes that touch ---------------------------------------------------------------

def _segments_touch(p: np.ndarray, q: np.ndarray) -> bool:
    """True if any edge of ring p meets any edge of ring q (touching counts)."""
    a0, a1 = p, np.roll(p, -1, axis=0)
    b0, b1 = q, np.roll(q, -1, axis=0)
    for i in range(len(a0)):
        d = a1[i] - a0[i]
        e = b1 - b0
        c1 = d[0] * (b0[:, 1] - a0[i][1]) - d[1] * (b0[:, 0] - a0[i][0])
        c2 = d[0] * (b1[:, 1] - a0[i][1]) - d[1] * (b1[:, 0] - a0[i][0])
        c3 = e[:, 0] * (a0[i][1] - b0[:, 1]) - e[:, 1] * (a0[i][0] - b0[:, 0])
        c4 = e[:, 0] * (a1[i][1] - b0[:, 1]) - e[:, 1] * (a1[i][0] - b0[:, 0])
        proper = (np.sign(c1) * np.sign(c2) <= 0) & (np.sign(c3) * np.sign(c4) <= 0)
        colinear = (c1 == 0) & (c2 == 0)
        if colinear.any():
            # collinear pairs touch only when their extents overlap
            lo = np.minimum(b0, b1)
            hi = np.maximum(b0, b1)
            alo, ahi = np.minimum(a0[i], a1[i]), np.maximum(a0[i], a1[i])
            overlap = (lo[:, 0] <= ahi[0]) & (hi[:, 0] >= alo[0]) & (lo[:, 1] <= ahi[1]) & (hi[:, 1] >= alo[1])
            proper = np.where(colinear, overlap, proper)
        if proper.any():
            return True
    return False


def _inside(pt: np.ndarray, ring: np.ndarray) -> bool:
    x, y = pt
    inside = False
    n = len(ring)
    for i in range(n):
        (xi, yi), (xj, yj) = ring[i], ring[(i + 1) % n]
        if (yi > y) != (yj > y) and x < (xj - xi) * (y - yi) / (yj - yi) + xi:
            inside = not inside
    return inside


def shapes_meet(a, b) -> bool:
    """True when two shapes share at least one point (overlap or touch)."""
    ra = [ring_array(r) for part in a for r in part[:1]]
    rb = [ring_array(r) for part in b for r in part[:1]]
    for p in ra:
        for q in rb:
            if len(p) < 2 or len(q) < 2:
                continue
            if _segments_touch(p, q):
                return True
            if (len(q) >= 3 and abs(signed_area(q)) > 0 and _inside(p[0], q)) or \
                    (len(p) >= 3 and abs(signed_area(p)) > 0 and _inside(q[0], p)):
                return True
    return False


def _meet(a, b):
    """Column: do the two shape columns share a point."""

    @F.arrow_udf("boolean")
    def meet(x: pa.Array, y: pa.Array) -> pa.Array:
        return pa.array([shapes_meet(p, q) for p, q in zip(x.to_pylist(), y.to_pylist())], pa.bool_())

    return meet(F.col(a), F.col(b))


def vintage_mismatch_of(old: DataFrame, new: DataFrame, city_shapes: DataFrame) -> DataFrame:
    """Older tracts with no newer tract of the same geoid that touch or overlap a city shape.

    Candidate (tract, city shape) pairs come from an equi-join on the grid
    cells their bounding boxes cover, so only nearby pairs reach the exact test.
    """
    orphans = old.select("geoid", "name", "geom").join(new.select("geoid"), "geoid", "left_anti")
    cell = default_cell(city_shapes.select("geom"))

    def cells(df: DataFrame, key: str) -> DataFrame:
        b = with_bounds(df, "geom")
        b = b.select("*", F.explode(F.sequence(F.floor(F.col("_b.xmin") / cell).cast("long"),
                                               F.floor(F.col("_b.xmax") / cell).cast("long"))).alias("_cx"))
        return b.select("*", F.explode(F.sequence(F.floor(F.col("_b.ymin") / cell).cast("long"),
                                                  F.floor(F.col("_b.ymax") / cell).cast("long"))).alias("_cy"))

    o = cells(orphans, "geoid").select("geoid", "name", F.col("geom").alias("_og"), F.col("_b").alias("_ob"),
                                       "_cx", "_cy")
    c = cells(city_shapes.select(F.col("geoid").alias("_city_tract"), "place", "geom"), "_city_tract").select(
        "_city_tract", "place", F.col("geom").alias("_cg"), F.col("_b").alias("_cb"), "_cx", "_cy")
    pairs = o.join(c, ["_cx", "_cy"], "inner").where(
        (F.col("_ob.xmax") >= F.col("_cb.xmin")) & (F.col("_ob.xmin") <= F.col("_cb.xmax"))
        & (F.col("_ob.ymax") >= F.col("_cb.ymin")) & (F.col("_ob.ymin") <= F.col("_cb.ymax")))
    pairs = pairs.dropDuplicates(["geoid", "_city_tract"])
    hit = pairs.where(_meet("_og", "_cg"))
    return hit.groupBy("geoid", "name").agg(F.array_sort(F.collect_set("place")).alias("places"))


def large_city_shapes(tracts: DataFrame, min_population: int = 100000) -> DataFrame:
    """Tract shapes of places whose tracts hold at least ``min_population`` people."""
    big = tracts.where(F.col("place").isNotNull()).groupBy("place").agg(F.sum("population").alias("_p")).where(
        F.col("_p") >= min_population).select("place")
    return tracts.join(big, "place", "left_semi").select("geoid", "place", "geom")


def vintage_mismatch(spark: SparkSession, root: str, new: DataFrame | None = None,
                     min_population: int = 100000) -> DataFrame:
    old = read_table(spark, root, "tracts", ["geoid", "name", "place", "population", "geom"])
    if new is None:
        new = old
    return vintage_mismatch_of(old, new, large_city_shapes(old, min_population))


# --- scattering tiles -------------------------------------------------------------------

def _unit(seed, *parts) -> F.Column:
    """A uniform number in [0, 1) from the first 8 hex digits of an md5 of the parts."""
    text = F.concat_ws(":", F.lit(str(seed)), *[p.cast("string") for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / float(2 ** 32)


def scatter_tiles_of(tiles: DataFrame, count: str = "devices", seed: int = 0) -> DataFrame:
    """One seeded uniform point per device inside each tile's bounds (a missing count is 0)."""
    pos = tiles.where(F.coalesce(F.col(count), F.lit(0)) > 0)
    pts = pos.select("tile_id", "xmin", "ymin", "xmax", "ymax",
                     F.explode(F.sequence(F.lit(1), F.col(count).cast("int"))).alias("i"))
    x = F.col("xmin") + (F.col("xmax") - F.col("xmin")) * _unit(seed, F.col("tile_id"), F.col("i"), F.lit("x"))
    y = F.col("ymin") + (F.col("ymax") - F.col("ymin")) * _unit(seed, F.col("tile_id"), F.col("i"), F.lit("y"))
    return pts.select("tile_id", "i", x.alias("x"), y.alias("y"))


def tile_counts_by_tract_of(tiles: DataFrame, tracts: DataFrame, profile: DataFrame, seed: int = 0) -> DataFrame:
    """Scatter tile devices, place them in tracts, count per tract and attach demographics.

    Tracts with no device or a missing income or subscription rate drop out.
    """
    pts = scatter_tiles_of(tiles, seed=seed).withColumn("_pid", F.concat_ws(":", F.col("tile_id").cast("string"),
                                                                            F.col("i").cast("string")))
    placed = points_in_polygons(pts, tracts.select("geoid", "geom"), "_pid", "x", "y", "geoid")
    counts = placed.groupBy("geoid").agg(F.count(F.lit(1)).alias("devices"))
    out = counts.join(profile.select("geoid", "population", "households", "mhi", "log_mhi", "f_broadband"),
                      "geoid", "inner")
    return out.where(F.col("mhi").isNotNull() & F.col("f_broadband").isNotNull())


# --- income histograms ------------------------------------------------------------------

INCOME_EDGES = tuple(float(e) for e in range(0, 250001, 25000))


def weighted_histogram(df: DataFrame, value: str, weights: dict[str, F.Column],
                       edges: Sequence[float] = INCOME_EDGES) -> DataFrame:
    """Shares of normalised weight per bin: bins [e_i, e_i+1), the last closed on both sides.

    Weights are normalised over all rows with a value before binning, so mass
    outside the edges is lost. Returns one row per (weight, bin) with lo, hi.
    """
    edges = list(edges)
    nb = len(edges) - 1
    v = F.col(value)
    idx = F.when((v >= edges[0]) & (v <= edges[-1]),
                 F.least(F.lit(nb - 1), F.size(F.filter(F.array(*[F.lit(e) for e in edges[1:]]), lambda e: e <= v))))
    rows = df.where(v.isNotNull()).select(idx.alias("bin"), F.explode(F.array(*[
        F.struct(F.lit(name).alias("weight"), w.cast("double").alias("w")) for name, w in weights.items()])).alias("_w"))
    rows = rows.select("bin", "_w.weight", "_w.w")
    totals = rows.groupBy("weight").agg(F.sum("w").alias("_t"))
    sums = rows.where(F.col("bin").isNotNull()).groupBy("weight", "bin").agg(F.sum("w").alias("_s"))
    grid = totals.select("weight", "_t", F.posexplode(F.array(*[
        F.struct(F.lit(edges[i]).alias("lo"), F.lit(edges[i + 1]).alias("hi")) for i in range(nb)])).alias("bin", "_e"))
    out = grid.join(sums, ["weight", "bin"], "left")
    return out.select("weight", F.col("bin").cast("int").alias("bin"), "_e.lo", "_e.hi",
                      F.try_divide(F.coalesce(F.col("_s"), F.lit(0.0)), F.col("_t")).alias("share"))


def tract_income_histogram(spark: SparkSession, root: str, edges: Sequence[float] = INCOME_EDGES) -> DataFrame:
    profile = build_tract_profile(spark, root)
    return weighted_histogram(profile, "mhi", {"population": F.col("population"), "unweighted": F.lit(1.0)}, edges)


def device_home_tracts(pings: DataFrame) -> DataFrame:
    """Each device's home tract: the geoid of most of its rows (ties by smallest geoid)."""
    per = pings.where(F.col("geoid").isNotNull()).groupBy("identifier", "geoid").agg(F.count(F.lit(1)).alias("_c"))
    return per.groupBy("identifier").agg(F.min_by("geoid", F.struct(-F.col("_c"), F.col("geoid"))).alias("geoid"))


def representativeness_of(pings: DataFrame, profile: DataFrame, tracts: DataFrame,
                          edges: Sequence[float] = INCOME_EDGES) -> DataFrame:
    """Tract income distributions weighted by devices, residents and subscribers,
    plus bin -1 rows with the devices' mean log income minus that of each weighting."""
    devices = device_home_tracts(pings).groupBy("geoid").agg(F.count(F.lit(1)).alias("devices"))
    rows = (profile.select("geoid", "mhi", "log_mhi", "population")
            .join(tracts.select("geoid", "n_broadband"), "geoid", "left")
            .join(devices, "geoid", "left"))
    weights = {"devices": F.coalesce(F.col("devices"), F.lit(0)), "population": F.col("population"),
               "subscribers": F.col("n_broadband")}
    hist = weighted_histogram(rows, "mhi", weights, edges)
    lm = rows.where(F.col("log_mhi").isNotNull())
    means = lm.agg(*[F.try_divide(F.sum(w.cast("double") * F.col("log_mhi")),
                                  F.sum(F.when(w.isNotNull(), w.cast("double")))).alias(n)
                     for n, w in weights.items()])
    offsets = means.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("weight"), (F.col("devices") - F.col(n)).alias("share")) for n in weights]))
        .alias("_o")).select("_o.weight", F.lit(-1).alias("bin"), F.lit(None).cast("double").alias("lo"),
                             F.lit(None).cast("double").alias("hi"), "_o.share")
    return hist.unionByName(offsets)


def representativeness(spark: SparkSession, root: str) -> DataFrame:
    pings = read_table(spark, root, "device_pings", ["identifier", "geoid"])
    return representativeness_of(pings, build_tract_profile(spark, root),
                                 read_table(spark, root, "tracts", ["geoid", "n_broadband"]))


def allocate_devices_of(classes: DataFrame, tracts: DataFrame, total: int = 25, minimum: int = 0) -> DataFrame:
    """Devices per income stratum in proportion to population, fractional and rounded half-even."""
    pop = tracts.where(F.col("population") > 0).select("geoid", "population")
    per = classes.select("geoid", F.col("mhi_class").alias("stratum")).join(pop, "geoid", "inner") \
        .groupBy("stratum").agg(F.sum("population").alias("population"))
    share = F.col("population") / F.sum("population").over(Window.partitionBy())  # a few strata
    out = per.withColumn("share", share).withColumn("devices", F.col("share") * total)
    return out.select("stratum", "population", "share", "devices",
                      F.greatest(F.rint("devices"), F.lit(float(minimum))).cast("long").alias("rounded"))


def allocate_devices(spark: SparkSession, root: str, total: int = 25, minimum: int = 0) -> DataFrame:
    return allocate_devices_of(income_classes(spark, root), read_table(spark, root, "tracts", ["geoid", "population"]),
                               total, minimum)
