"""Spatial joins by grid-cell equi-join instead of a nested loop.

Each polygon is exploded to the grid cells its bounding box covers, large ones on
a coarser grid; each point falls in exactly one cell of a grid, so a (point,
polygon) candidate pair appears once.
Candidates are then filtered by bounding box and decided by the exact
point-in-shape predicate. The polygon side is usually a dimension table
(tracts), so adaptive execution broadcasts it when it proves small; otherwise
both sides are shuffled on the cell key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netreach.functions.geo import point_in_shape_sql, shape_measures


def with_bounds(polygons: DataFrame, geom: str = "geom") -> DataFrame:
    m = shape_measures(geom)
    return polygons.withColumn("_b", m)


def default_cell(polygons: DataFrame, geom: str = "geom") -> float:
    """Grid cell size: the median of the polygons' larger bounding-box sides.

    One scalar reaches the driver; a degenerate input falls back to 1.0.
    """
    b = with_bounds(polygons.select(geom), geom)
    side = F.greatest(F.col("_b.xmax") - F.col("_b.xmin"), F.col("_b.ymax") - F.col("_b.ymin"))
    row = b.agg(F.percentile_approx(side, 0.5).alias("s")).first()
    s = row["s"] if row is not None else None
    return float(s) if s and s > 0 else 1.0


def points_in_polygons(points: DataFrame, polygons: DataFrame, id_col: str, x: str, y: str,
                       key: str, geom: str = "geom", cell: float | None = None,
                       carry: Sequence[str] = ()) -> DataFrame:
    """(id_col, *carry, key) for points with a unique id column: the containing polygon, smallest key on overlap.

    ``carry`` names point columns determined by the id that should come along,
    so callers need not join the result back to the points (which would run the
    points' lineage a second time).
    """
    if cell is None:
        cell = default_cell(polygons, geom)
    polys = with_bounds(polygons.select(key, geom), geom)
    side = F.greatest(F.col("_b.xmax") - F.col("_b.xmin"), F.col("_b.ymax") - F.col("_b.ymin"))
    # A shape wider than two cells goes to a grid of larger cells, so none is copied to more than nine.
    polys = polys.where(side.isNotNull()).withColumn(
        "_grid", F.greatest(F.lit(0), F.ceil(F.log(4.0, F.greatest(side, F.lit(cell)) / (2 * cell)))).cast("int"))
    grids = [row[0] for row in polys.select("_grid").distinct().collect()]

    def number(c: Column) -> Column:
        return F.floor(c / (cell * F.pow(F.lit(4.0), F.col("_grid")))).cast("long")

    for axis in "xy":
        polys = polys.withColumn(f"_c{axis}", F.explode(F.sequence(number(F.col(f"_b.{axis}min")),
                                                                   number(F.col(f"_b.{axis}max")))))
    pts = points.select(id_col, *carry, x, y).where(F.col(x).isNotNull() & F.col(y).isNotNull())
    pts = pts.withColumn("_grid", F.explode(F.array(*map(F.lit, grids)).cast("array<int>")) if len(grids) != 1
                         else F.lit(grids[0]))
    cand = pts.withColumn("_cx", number(F.col(x))).withColumn("_cy", number(F.col(y))).join(
        polys, ["_grid", "_cx", "_cy"], "inner")
    inside = cand.where(
        (F.col(x) > F.col("_b.xmin")) & (F.col(x) < F.col("_b.xmax"))
        & (F.col(y) > F.col("_b.ymin")) & (F.col(y) < F.col("_b.ymax"))
        & F.expr(point_in_shape_sql(x, y, geom)))
    return inside.groupBy(id_col, *carry).agg(F.min(key).alias(key))


