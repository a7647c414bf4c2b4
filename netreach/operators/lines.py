"""Distance joins from points to lines, as an equi-join on grid cells.

A line is cut into its segments, and long segments into pieces no longer than a cell.
Each piece names the cells that its box, widened by the distance, covers. So a long
street is copied to the cells along it, not to all cells of its bounding box. A point
falls in one cell, and the exact distance decides.

Distances are in metres on a flat map around the point: a degree of latitude always has
the same length, and a degree of longitude that times the cosine of the latitude.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEGREE_M = 111_195.0
CELLS_PER_DISTANCE = 5
_SLACK = 1 + 1e-9


def line_segments(lines: DataFrame, keep: Sequence[str], geom: str = "geom") -> DataFrame:
    """One row (x1, y1, x2, y2) for each pair of neighbouring vertices; a lone vertex is a segment of length 0."""
    points = F.filter(geom, lambda p: p["x"].isNotNull() & p["y"].isNotNull())
    ends = F.transform(F.sequence(F.lit(1), F.greatest(F.size("_v") - 1, F.lit(1))),
                       lambda i: F.struct(F.element_at("_v", i).alias("a"),
                                          F.element_at("_v", F.least(i + 1, F.size("_v"))).alias("b")))
    rows = lines.select(*keep, points.alias("_v")).where(F.size("_v") > 0).select(*keep, F.explode(ends).alias("_s"))
    return rows.select(*keep, *[F.col(f"_s.{end}.{axis}").alias(f"{axis}{n}") for n, end in ((1, "a"), (2, "b")) for axis in "xy"])


def segment_metres() -> Column:
    """Length of a segment, with the width of a degree at its first vertex."""
    return F.hypot((F.col("x2") - F.col("x1")) * DEGREE_M * F.cos(F.radians("y1")), (F.col("y2") - F.col("y1")) * DEGREE_M)


def _metres_to_segment(x: Column, y: Column) -> Column:
    wide = DEGREE_M * F.cos(F.radians(y))
    ax, ay = (F.col("x1") - x) * wide, (F.col("y1") - y) * DEGREE_M
    dx, dy = (F.col("x2") - F.col("x1")) * wide, (F.col("y2") - F.col("y1")) * DEGREE_M
    along = F.coalesce(F.try_divide(-(ax * dx + ay * dy), dx * dx + dy * dy), F.lit(0.0))
    along = F.least(F.greatest(along, F.lit(0.0)), F.lit(1.0))
    return F.hypot(ax + along * dx, ay + along * dy)


def _cells(metres: float) -> tuple[Column, float]:
    """The cells within ``metres`` of a segment, each once, and their size in degrees."""
    cell, high = CELLS_PER_DISTANCE * metres / DEGREE_M, metres / DEGREE_M * _SLACK
    x1, y1, x2, y2 = (F.col(c) for c in ("x1", "y1", "x2", "y2"))
    pieces = F.greatest(F.ceil(F.greatest(F.abs(x2 - x1), F.abs(y2 - y1)) / cell), F.lit(1)).cast("int")
    # At the end farther from the equator a degree is narrowest.
    narrow = F.cos(F.radians(F.least(F.greatest(F.abs(y1), F.abs(y2)) + high, F.lit(89.9))))

    def covered(a: Column, step: Column, wider: Column | float, i: Column) -> Column:
        start, end = a + step * i / pieces, a + step * (i + 1) / pieces
        return F.sequence(F.floor((F.least(start, end) - wider) / cell), F.floor((F.greatest(start, end) + wider) / cell))

    def of_piece(i: Column) -> Column:
        return F.flatten(F.transform(covered(x1, x2 - x1, high / narrow, i), lambda cx: F.transform(
            covered(y1, y2 - y1, high, i), lambda cy: F.struct(cx.alias("cx"), cy.alias("cy")))))

    return F.array_distinct(F.flatten(F.transform(F.sequence(F.lit(0), pieces - 1), of_piece))), cell


def points_near_lines(points: DataFrame, lines: DataFrame, metres: float, x: str, y: str, of_point: Sequence[str],
                      of_line: Sequence[str], geom: str = "geom") -> DataFrame:
    """(of_point, of_line, metres) for each point and each segment of a line at most ``metres`` away.

    A point meets a line once for each of its segments in reach; group the result to get
    each line once. Points and lines with null positions meet nothing. Positions are
    degrees, and lines don't cross the 180th meridian.
    """
    near, cell = _cells(metres)
    parts = line_segments(lines, of_line, geom).withColumn("_cell", F.explode(near)).select(
        "*", F.col("_cell.cx").alias("_cx"), F.col("_cell.cy").alias("_cy")).drop("_cell")
    placed = points.select(*of_point, F.col(x).alias("_x"), F.col(y).alias("_y"), F.floor(F.col(x) / cell).alias("_cx"),
                           F.floor(F.col(y) / cell).alias("_cy"))
    away = _metres_to_segment(F.col("_x"), F.col("_y"))
    return placed.join(parts, ["_cx", "_cy"]).select(*of_point, *of_line, away.alias("metres")).where(
        F.col("metres") <= metres)
