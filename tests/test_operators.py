"""Operators checked against brute-force versions on small made-up rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from netreach.operators.hull import hull_areas
from netreach.operators.neighbors import knn_regress
from netreach.operators.ranking import average_rank, percentiles, positions_in_groups
from netreach.operators.spatial import points_in_polygons


def test_positions_split_hot_group(spark):
    # one group holds most rows, as a carrier-NAT subnet would
    rows = [("hot", float(i % 97)) for i in range(3000)] + [("cold", float(i)) for i in range(5)] + [(None, 1.0)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    out = positions_in_groups(df, ["g"], ["v"], pos_col="p", count_col="n").collect()
    by = {}
    for r in out:
        by.setdefault(r.g, []).append((r.v, r.p, r.n))
    for g, items in by.items():
        items.sort(key=lambda t: t[1])
        assert [p for _, p, _ in items] == list(range(1, len(items) + 1))
        assert [v for v, _, _ in items] == sorted(v for v, _, _ in items)
        assert all(n == len(items) for _, _, n in items)


def test_percentiles_match_numpy(spark):
    rnd = random.Random(7)
    rows = [(g, rnd.random() * 100) for g in ["a", "b", "c"] for _ in range(rnd.randint(1, 40))]
    rows += [("a", None), ("d", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r for r in percentiles(df, ["g"], "v", [0.25, 0.5, 0.9], ["q1", "med", "p90"]).collect()}
    assert "d" not in got
    for g in ["a", "b", "c"]:
        vals = np.array([v for k, v in rows if k == g and v is not None])
        assert got[g].q1 == pytest.approx(np.quantile(vals, 0.25))
        assert got[g].med == pytest.approx(np.quantile(vals, 0.5))
        assert got[g].p90 == pytest.approx(np.quantile(vals, 0.9))
        assert got[g].n == len(vals)


def test_percentile_example(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "v double").withColumn("g", F.lit(1))
    r = percentiles(df, ["g"], "v", [0.25]).first()
    assert r.p25 == pytest.approx(1.75)


def test_average_rank_ties(spark):
    df = spark.createDataFrame([(1, 5.0), (2, 3.0), (3, 5.0), (4, None), (5, 1.0)], "k int, v double")
    got = {r.k: r.avg_rank for r in average_rank(df, "v").collect()}
    assert got == {1: 3.5, 2: 2.0, 3: 3.5, 4: None, 5: 1.0}


def brute_knn(train, query, k):
    out = {}
    for qk, g, qc, qx in query:
        cands = sorted(((np.hypot(c - qc, x - qx), key, y) for key, gg, c, x, y in train if gg == g),
                       key=lambda t: (t[0], t[1]))[:k]
        if not cands:
            continue
        zero = [y for d, _, y in cands if d == 0]
        out[qk] = float(np.mean(zero)) if zero else sum(y / d for d, _, y in cands) / sum(1 / d for d, _, _ in cands)
    return out


def test_knn_matches_brute_force(spark):
    rnd = random.Random(3)
    train = [(i, rnd.choice(["m1", "m2"]), 1000.0 * rnd.randint(0, 3), round(rnd.uniform(8, 12), 1), rnd.randint(0, 1))
             for i in range(300)]
    query = [(1000 + i, rnd.choice(["m1", "m2", "m3"]), 1000.0 * rnd.randint(0, 4), round(rnd.uniform(8, 12), 1))
             for i in range(60)]
    tdf = spark.createDataFrame(train, "key long, g string, c double, x double, y int")
    qdf = spark.createDataFrame(query, "key long, g string, c double, x double")
    got = {r.key: r.prediction for r in knn_regress(tdf, qdf, ["key"], ["g"], "x", "y", coarse="c", k=10).collect()}
    want = brute_knn(train, query, 10)
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v), k


def test_knn_example(spark):
    tdf = spark.createDataFrame([(1, "g", 1.0, 1), (2, "g", 3.0, 0)], "key long, g string, x double, y int")
    qdf = spark.createDataFrame([(9, "g", 0.0)], "key long, g string, x double")
    r = knn_regress(tdf, qdf, ["key"], ["g"], "x", "y", k=2).first()
    assert r.prediction == pytest.approx(0.75)


def test_hull_areas(spark):
    pts = [("a", float(x), float(y)) for x in range(5) for y in range(3)] + [("b", 0.0, 0.0), ("b", 1.0, 1.0),
                                                                              ("b", 2.0, 2.0), ("c", 1.0, 1.0)]
    df = spark.createDataFrame(pts, "g string, x double, y double").repartition(3)
    got = {r.g: r.area for r in hull_areas(df, ["g"], "x", "y").collect()}
    assert got == {"a": 8.0, "b": 0.0, "c": 0.0}


def test_hull_areas_take_groups_in_batches(spark):
    """Groups split over partitions, with copies, points without a place and a group without a name."""
    pts = [(f"g{i}", f, i + x * f, i + y * f) for i in range(40) for f in (0.5, 1.0) for x in (0.0, 1.0, 4.0) for y in (0.0, 3.0)]
    pts += pts[:7] + [("g1", 1.0, None, 900.0), ("g2", 1.0, 900.0, None), ("no place", 1.0, None, None)]
    pts += [(None, 1.0, x, y) for x in (0.0, 2.0) for y in (0.0, 2.0)]
    df = spark.createDataFrame(pts, "g string, f double, x double, y double").repartition(5)
    areas = hull_areas(df, ["g", "f"], "x", "y")
    rows = areas.collect()
    assert {(r.g, r.f): r.area for r in rows} == {(f"g{i}", f): 12.0 * f * f for i in range(40) for f in (0.5, 1.0)} | {(None, 1.0): 4.0}
    assert len(rows) == 81 and areas.dtypes == [("g", "string"), ("f", "double"), ("area", "double")]
    assert hull_areas(df.where("false"), ["g"], "x", "y").count() == 0
    assert "FlatMapGroupsInPandas" not in areas._jdf.queryExecution().executedPlan().toString()


def sq(x0, y0, x1, y1):
    return [{"x": float(x0), "y": float(y0)}, {"x": float(x1), "y": float(y0)}, {"x": float(x1), "y": float(y1)},
            {"x": float(x0), "y": float(y1)}, {"x": float(x0), "y": float(y0)}]


def test_points_in_polygons_edges_holes_and_overlap(spark):
    shapes = [(1, [[sq(0, 0, 10, 10), sq(4, 4, 6, 6)]]), (2, [[sq(8, 8, 12, 12)]])]
    polys = spark.createDataFrame(shapes, "geoid long, geom array<array<array<struct<x:double,y:double>>>>")
    pts = [(1, 1.0, 1.0), (2, 5.0, 5.0), (3, 0.0, 5.0), (4, 4.0, 5.0), (5, 9.0, 9.0), (6, 11.0, 11.0),
           (7, 20.0, 20.0), (8, 10.0, 10.0)]
    pdf = spark.createDataFrame(pts, "id long, x double, y double")
    got = {r.id: r.geoid for r in points_in_polygons(pdf, polys, "id", "x", "y", "geoid", cell=3.0).collect()}
    # (0, 5) and (4, 5) lie on edges and (5, 5) in the hole, so they match nothing; (9, 9) is in both
    # shapes and takes the smaller key; (10, 10) is a corner of shape 1 but strictly inside shape 2.
    assert got == {1: 1, 5: 1, 6: 2, 8: 2}
