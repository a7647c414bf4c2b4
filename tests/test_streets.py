import math
import random

import pytest
from pyspark.sql import functions as F

from netreach.operators import lines
from netreach.plans import streets

LINES = "line string, geom array<struct<x:double,y:double>>"


def metres(px, py, line):
    wide, best = 111195 * math.cos(math.radians(py)), math.inf
    for (x1, y1), (x2, y2) in zip(line, line[1:] or line):
        ax, ay, dx, dy = (x1 - px) * wide, (y1 - py) * 111195, (x2 - x1) * wide, (y2 - y1) * 111195
        t = min(max(-(ax * dx + ay * dy) / (dx * dx + dy * dy), 0), 1) if dx or dy else 0
        best = min(best, math.hypot(ax + t * dx, ay + t * dy))
    return best


@pytest.mark.parametrize("lat", [41.8, -70.0, 0.0])
def test_points_meet_the_lines_within_reach(spark, lat):
    draw = random.Random(1)
    where = lambda spread: (-87 + draw.uniform(-spread, spread), lat + draw.uniform(-spread, spread))
    roads = {f"r{i}": [where(0.01) for _ in range(draw.choice((1, 2, 5)))] for i in range(60)}
    roads["long"] = [(-88.0, lat - 1), (-86.0, lat + 1)]
    points = [(i, *where(0.01)) for i in range(400)] + [(1000, *roads["r1"][0]), (1001, None, lat), (1002, 170.0, 5.0)]
    found = lines.points_near_lines(
        spark.createDataFrame(points, "p int, x double, y double"),
        spark.createDataFrame([*roads.items(), ("none", None), ("empty", [])], LINES), 120.0, "x", "y", ["p"], ["line"])
    found = {(r.p, r.line): r.m for r in found.groupBy("p", "line").agg(F.min("metres").alias("m")).collect()}
    expected = {(p, name): m for p, x, y in points if x for name, road in roads.items() if (m := metres(x, y, road)) <= 120}
    assert len(expected) > 200
    assert found == pytest.approx(expected)


def test_a_long_street_is_copied_to_the_cells_along_it_only(spark):
    near, cell = lines._cells(50.0)
    road = spark.createDataFrame([("long", [(0.0, 40.0), (1.0, 41.0)])], LINES)
    cells = lines.line_segments(road, ["line"]).select(F.size(near)).first()[0]
    assert 1 / cell < cells < 6 / cell  # its bounding box has 1 / cell ** 2


def test_levels_lengths_and_strays(spark):
    row = lambda i, kind, *points: (i, kind, [{"x": x, "y": y} for x, y in points])
    roads = spark.createDataFrame([
        row(1, "primary_link", (-87.0, 41.0), (-87.0, 41.1)), row(2, "primary", (-87.0, 41.0), (-87.0, 41.1), (-87.0, 41.0)),
        row(3, None, (-87.0, 41.0), (-86.9, 41.0)), row(4, "primary", (2.0, 41.0), (2.0, 42.0)), row(5, "service", (-87.0, 42.0))],
        "street_id long, highway string, geom array<struct<x:double,y:double>>")
    aps = spark.createDataFrame([("a", 41.05, -87.0002), ("b", 41.0, -86.95), ("c", 41.5, -87.0), ("d", 41.0, -87.0001)],
                                "bssid string, lat double, lon double")
    found = {r.highway_level: r for r in streets.street_wifi_density_of(roads, aps).collect()}
    assert {level: (r.streets, r.aps, r.weight) for level, r in found.items()} == {1.0: (2, 2, 4.0), 4.5: (1, 0, 0.5), 5.0: (1, 1, 0.0)}
    assert found[1.0].km == pytest.approx(3 * 11.1195)
    assert found[1.0].weighted == pytest.approx(4 * 2 / (3 * 11.1195))
    assert found[4.5].km == 0 and found[4.5].aps_per_km is None
