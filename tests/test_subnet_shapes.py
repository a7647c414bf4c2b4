"""Subnet cores and hull scales against a brute-force version over every subnet's points.

Input rows come from the address jobs (checked separately); the trimming,
ordering and convex hulls are recomputed here in plain Python.
"""

import math
import os
from collections import defaultdict

import pytest

from netreach.plans import ipgeo


def folders():
    root = os.environ["TEST_DATA_DIR"]
    out = [os.path.join(root, "sf0.01")]
    if os.path.isdir(os.path.join(root, "odd")):
        out.append(os.path.join(root, "odd"))
    return out


def hull_area(points):
    pts = sorted(set(points))
    if len(pts) < 3:
        return 0.0

    def cross(o, a, b):
        return (a[0] - o[0]) * (b[1] - o[1]) - (a[1] - o[1]) * (b[0] - o[0])

    lower, upper = [], []
    for p in pts:
        while len(lower) >= 2 and cross(lower[-2], lower[-1], p) <= 0:
            lower.pop()
        lower.append(p)
    for p in reversed(pts):
        while len(upper) >= 2 and cross(upper[-2], upper[-1], p) <= 0:
            upper.pop()
        upper.append(p)
    ring = lower[:-1] + upper[:-1]
    if len(ring) < 3:
        return 0.0
    return abs(sum(ring[i][0] * ring[(i + 1) % len(ring)][1] - ring[(i + 1) % len(ring)][0] * ring[i][1]
                   for i in range(len(ring)))) / 2.0


def by_subnet(rows):
    groups = defaultdict(list)
    for r in rows:
        if r.x is not None and r.y is not None:
            groups[r.subnet].append(r)
    return groups


def ordered(group):
    cx = sum(r.x for r in group) / len(group)
    cy = sum(r.y for r in group) / len(group)
    return sorted(((math.hypot(r.x - cx, r.y - cy), r) for r in group),
                  key=lambda t: (t[0], t[1].x, t[1].y, t[1].identifier, t[1].local_date_time))


@pytest.mark.parametrize("folder", folders(), ids=os.path.basename)
def test_trim_to_core_matches_brute_force(spark, folder):
    pings = ipgeo.load_pings(spark, folder).select("subnet", "identifier", "local_date_time", "x", "y").collect()
    want = []
    for subnet, group in by_subnet(pings).items():
        keep = ordered(group)[: math.floor(len(group) * 0.75)]
        want += [(subnet, r.identifier, r.local_date_time, r.x, r.y, round(d, 6)) for d, r in keep]
    got = [(r.subnet, r.identifier, r.local_date_time, r.x, r.y, round(r.dist_m, 6))
           for r in ipgeo.trim_to_core(spark, folder).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


@pytest.mark.parametrize("folder", folders(), ids=os.path.basename)
def test_subnet_scale_matches_brute_force(spark, folder):
    pings = ipgeo.load_pings(spark, folder).select("subnet", "identifier", "local_date_time", "x", "y").collect()
    busy = {r.subnet for r in ipgeo.subnet_activity(spark, folder).collect()}
    want = {}
    for subnet, group in by_subnet([p for p in pings if p.subnet in busy]).items():
        near = [r for _, r in ordered(group)]
        for f in ipgeo.SCALE_FRACTIONS:
            core = near[: math.floor(len(near) * f)]
            want[(subnet, f)] = math.sqrt(hull_area([(float(r.x), float(r.y)) for r in core])) / 1000.0
    got_rows = ipgeo.subnet_scale(spark, folder).collect()
    got = {(r.subnet, r.fraction): r.scale_km for r in got_rows}
    assert set(got) == set(want)
    for key, v in want.items():
        assert got[key] == pytest.approx(v, rel=1e-9, abs=1e-9), key
    order = sorted({s for s, _ in want}, key=lambda s: (-want[(s, 0.75)], s))
    assert {r.subnet: r.rank for r in got_rows} == {s: i + 1 for i, s in enumerate(order)}


def test_hulls_are_measured_once_for_scale_and_rank(spark):
    """Subnet "b" has two equal rows and one without a place, "c" none with a place, and one subnet has no name."""
    square = [(0, 0), (0, 4000), (4000, 0), (4000, 4000)]
    points = [("a", x, y) for x, y in square] + [("b", 1, 1), ("b", 1, 1), ("b", None, 5), ("c", None, None), (None, 1, 1)]
    found = ipgeo.subnet_scale_of(spark.createDataFrame(points, "subnet string, x long, y long"))
    assert "MapInPandas" not in found._jdf.queryExecution().executedPlan().toString()
    rows = {(r.subnet, r.fraction): (r.scale_km, r["rank"]) for r in found.collect()}
    assert rows == {("a", 0.25): (0.0, 1), ("a", 0.5): (0.0, 1), ("a", 0.75): (pytest.approx(8 ** 0.5), 1),
                    ("a", 0.9): (pytest.approx(8 ** 0.5), 1), ("a", 1.0): (4.0, 1)} | {("b", f): (0.0, 2) for f in ipgeo.SCALE_FRACTIONS}
