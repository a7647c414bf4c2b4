"""Coordinate projections and polygon measures as column expressions.

Shapes use the nested layout ``array<array<array<struct<x,y>>>>``: parts, then
rings (outer ring first, holes after), then vertices. Everything here is built
from Spark's higher-order functions, so it runs in the JVM with no Python.

Projections follow the public EPSG definitions:

* EPSG:3528, Illinois East: transverse Mercator on the GRS80 ellipsoid, origin
  36 deg 40 min N, 88 deg 20 min W, scale 0.999975, false easting 300000 m.
  The forward and inverse maps use Krueger's series (order n^4), which is
  accurate to well under a millimetre within the zone.
* EPSG:2163, US National Atlas equal area: Lambert azimuthal equal-area on a
  sphere of radius 6370997 m centred on 45 N, 100 W.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from netreach.functions.columns import col


@dataclass(frozen=True)
class TransverseMercator:
    a: float
    inv_f: float
    lat0: float
    lon0: float
    k0: float
    false_easting: float
    false_northing: float

    @property
    def n(self) -> float:
        f = 1.0 / self.inv_f
        return f / (2.0 - f)

    @property
    def e(self) -> float:
        f = 1.0 / self.inv_f
        return math.sqrt(f * (2.0 - f))

    @property
    def big_a(self) -> float:
        n = self.n
        return self.a / (1.0 + n) * (1.0 + n ** 2 / 4.0 + n ** 4 / 64.0)

    @property
    def alpha(self) -> tuple[float, ...]:
        n = self.n
        return (n / 2 - 2 * n ** 2 / 3 + 5 * n ** 3 / 16 + 41 * n ** 4 / 180,
                13 * n ** 2 / 48 - 3 * n ** 3 / 5 + 557 * n ** 4 / 1440,
                61 * n ** 3 / 240 - 103 * n ** 4 / 140,
                49561 * n ** 4 / 161280)

    @property
    def beta(self) -> tuple[float, ...]:
        n = self.n
        return (n / 2 - 2 * n ** 2 / 3 + 37 * n ** 3 / 96 - n ** 4 / 360,
                n ** 2 / 48 + n ** 3 / 15 - 437 * n ** 4 / 1440,
                17 * n ** 3 / 480 - 37 * n ** 4 / 840,
                4397 * n ** 4 / 161280)

    def _xi0(self) -> float:
        phi = math.radians(self.lat0)
        e = self.e
        t = math.sinh(math.atanh(math.sin(phi)) - e * math.atanh(e * math.sin(phi)))
        xi = math.atan(t)
        return xi + sum(a * math.sin(2 * (j + 1) * xi) for j, a in enumerate(self.alpha))


# EPSG:3528 parameters (GRS80 ellipsoid, Illinois East zone).
ILLINOIS_EAST = TransverseMercator(a=6378137.0, inv_f=298.257222101, lat0=36.0 + 40.0 / 60.0,
                                   lon0=-(88.0 + 20.0 / 60.0), k0=0.999975,
                                   false_easting=300000.0, false_northing=0.0)


def tm_forward(lon: str | Column, lat: str | Column,
               tm: TransverseMercator = ILLINOIS_EAST) -> tuple[Column, Column]:
    """(x, y) metres of longitude/latitude degrees."""
    phi = F.radians(col(lat))
    lam = F.radians(col(lon) - tm.lon0)
    e = tm.e
    sphi = F.sin(phi)
    t = F.sinh(F.atanh(sphi) - F.lit(e) * F.atanh(F.lit(e) * sphi))
    xi_p = F.atan2(t, F.cos(lam))
    eta_p = F.atanh(F.sin(lam) / F.sqrt(1 + t * t))
    xi, eta = xi_p, eta_p
    for j, a in enumerate(tm.alpha, start=1):
        xi = xi + a * F.sin(2 * j * xi_p) * F.cosh(2 * j * eta_p)
        eta = eta + a * F.cos(2 * j * xi_p) * F.sinh(2 * j * eta_p)
    k = tm.k0 * tm.big_a
    x = tm.false_easting + k * eta
    y = tm.false_northing + k * (xi - tm._xi0())
    return x, y


def tm_inverse(x: str | Column, y: str | Column,
               tm: TransverseMercator = ILLINOIS_EAST) -> tuple[Column, Column]:
    """(lon, lat) degrees of projected metres."""
    k = tm.k0 * tm.big_a
    xi = (col(y) - tm.false_northing) / k + tm._xi0()
    eta = (col(x) - tm.false_easting) / k
    xi_p, eta_p = xi, eta
    for j, b in enumerate(tm.beta, start=1):
        xi_p = xi_p - b * F.sin(2 * j * xi) * F.cosh(2 * j * eta)
        eta_p = eta_p - b * F.cos(2 * j * xi) * F.sinh(2 * j * eta)
    chi = F.asin(F.sin(xi_p) / F.cosh(eta_p))
    lam = F.atan2(F.sinh(eta_p), F.cos(xi_p))
    e2 = tm.e ** 2
    c2 = e2 / 2 + 5 * e2 ** 2 / 24 + e2 ** 3 / 12 + 13 * e2 ** 4 / 360
    c4 = 7 * e2 ** 2 / 48 + 29 * e2 ** 3 / 240 + 811 * e2 ** 4 / 11520
    c6 = 7 * e2 ** 3 / 120 + 81 * e2 ** 4 / 1120
    c8 = 4279 * e2 ** 4 / 161280
    phi = chi + c2 * F.sin(2 * chi) + c4 * F.sin(4 * chi) + c6 * F.sin(6 * chi) + c8 * F.sin(8 * chi)
    return F.degrees(lam) + tm.lon0, F.degrees(phi)


# EPSG:2163 sphere and centre.
LAEA_RADIUS = 6370997.0
LAEA_LAT0 = 45.0
LAEA_LON0 = -100.0


def laea_forward(lon: str | Column, lat: str | Column) -> tuple[Column, Column]:
    """(x, y) metres of the spherical Lambert azimuthal equal-area map."""
    phi = F.radians(col(lat))
    lam = F.radians(col(lon) - LAEA_LON0)
    p0 = math.radians(LAEA_LAT0)
    kp = F.sqrt(2.0 / (1.0 + math.sin(p0) * F.sin(phi) + math.cos(p0) * F.cos(phi) * F.cos(lam)))
    x = LAEA_RADIUS * kp * F.cos(phi) * F.sin(lam)
    y = LAEA_RADIUS * kp * (math.cos(p0) * F.sin(phi) - math.sin(p0) * F.cos(phi) * F.cos(lam))
    return x, y


def laea_inverse(x: str | Column, y: str | Column) -> tuple[Column, Column]:
    x, y = col(x), col(y)
    p0 = math.radians(LAEA_LAT0)
    rho = F.sqrt(x * x + y * y)
    c = 2 * F.asin(rho / (2 * LAEA_RADIUS))
    phi = F.when(rho == 0, F.lit(p0)).otherwise(
        F.asin(F.cos(c) * math.sin(p0) + y * F.sin(c) * math.cos(p0) / rho))
    lam = F.atan2(x * F.sin(c), rho * math.cos(p0) * F.cos(c) - y * math.sin(p0) * F.sin(c))
    return F.degrees(lam) + LAEA_LON0, F.degrees(phi)


# --- polygon measures ---------------------------------------------------------

def _ring_sum(ring: Column, term) -> Column:
    """Sum of term(xi, yi, xj, yj) over the edges of a ring, wrapping around."""
    n = F.size(ring)
    idx = F.sequence(F.lit(0), n - 1)
    return F.aggregate(
        F.transform(idx, lambda i: term(ring[i].x, ring[i].y, ring[(i + 1) % n].x, ring[(i + 1) % n].y)),
        F.lit(0.0), lambda acc, v: acc + v)


def ring_signed_area(ring: Column) -> Column:
    return F.when(F.size(ring) > 0, _ring_sum(ring, lambda xi, yi, xj, yj: xi * yj - xj * yi) / 2.0) \
        .otherwise(F.lit(0.0))


def _ring_moment(ring: Column, axis: str) -> Column:
    if axis == "x":
        return _ring_sum(ring, lambda xi, yi, xj, yj: (xi + xj) * (xi * yj - xj * yi)) / 6.0
    return _ring_sum(ring, lambda xi, yi, xj, yj: (yi + yj) * (xi * yj - xj * yi)) / 6.0


def _near_first(ring: Column) -> Column:
    """A ring's first vertex, and its vertices as seen from there.

    Measured so, small shapes far from (0, 0) keep their digits.
    """
    first = F.get(ring, F.lit(0))
    return F.struct(first.alias("first"), F.transform(
        ring, lambda v: F.struct((v.x - first.x).alias("x"), (v.y - first.y).alias("y"))).alias("near"))


def _ring_stats(ring: Column) -> Column:
    """Area and moments of what ``_near_first`` gave."""
    a = ring_signed_area(ring.near)
    s = F.signum(a)

    def moment(axis: str) -> Column:
        return F.coalesce(s * (_ring_moment(ring.near, axis) + ring.first[axis] * a), F.lit(0.0))

    return F.struct((s * a).alias("a"), moment("x").alias("mx"), moment("y").alias("my"))


def shape_measures(geom: str | Column) -> Column:
    """struct of bounds, area (outer rings minus holes) and area-weighted centroid."""
    g = col(geom)
    verts = F.flatten(F.flatten(g))
    xs = F.transform(verts, lambda v: v.x)
    ys = F.transform(verts, lambda v: v.y)
    rings = F.flatten(F.transform(g, lambda part: F.transform(
        F.transform(part, _near_first), lambda ring, k: F.struct(F.when(k == 0, 1.0).otherwise(-1.0).alias("sign"),
                                       _ring_stats(ring).alias("st")))))
    zero = F.struct(F.lit(0.0).alias("a"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my"))
    tot = F.aggregate(rings, zero, lambda acc, r: F.struct(
        (acc.a + r.sign * r.st.a).alias("a"), (acc.mx + r.sign * r.st.mx).alias("mx"),
        (acc.my + r.sign * r.st.my).alias("my")))
    area = tot.a
    return F.struct(
        F.array_min(xs).alias("xmin"), F.array_min(ys).alias("ymin"),
        F.array_max(xs).alias("xmax"), F.array_max(ys).alias("ymax"),
        area.alias("area"),
        F.when(area > 0, tot.mx / area).alias("cx"),
        F.when(area > 0, tot.my / area).alias("cy"))


def point_in_shape_sql(px: str, py: str, geom: str) -> str:
    """SQL predicate: point strictly inside the shape.

    The point must lie strictly inside some part's outer ring (even-odd ray test,
    with any point on an edge or vertex excluded) and not inside or on any hole
    of that part.
    """
    def on_edge(ring: str, i: str) -> str:
        a, b = f"{ring}[{i}]", f"{ring}[({i} + 1) % size({ring})]"
        return (f"(({b}.x - {a}.x) * ({py} - {a}.y) - ({b}.y - {a}.y) * ({px} - {a}.x) = 0"
                f" AND {px} BETWEEN least({a}.x, {b}.x) AND greatest({a}.x, {b}.x)"
                f" AND {py} BETWEEN least({a}.y, {b}.y) AND greatest({a}.y, {b}.y))")

    def crosses(ring: str, i: str) -> str:
        a, b = f"{ring}[{i}]", f"{ring}[({i} + 1) % size({ring})]"
        return (f"(({a}.y > {py}) <> ({b}.y > {py}) AND "
                f"{px} < ({b}.x - {a}.x) * ({py} - {a}.y) / ({b}.y - {a}.y) + {a}.x)")

    def touches(ring: str, i: str) -> str:
        return f"exists(sequence(0, size({ring}) - 1), {i} -> {on_edge(ring, i)})"

    def odd(ring: str, i: str) -> str:
        return (f"(size(filter(sequence(0, size({ring}) - 1), {i} -> {crosses(ring, i)})) % 2 = 1)")

    outer = "prt[0]"
    inside_outer = f"(size(prt) > 0 AND NOT {touches(outer, 'i1')} AND {odd(outer, 'i2')})"
    in_hole = (f"exists(slice(prt, 2, greatest(size(prt) - 1, 0)), hl -> "
               f"{touches('hl', 'i3')} OR {odd('hl', 'i4')})")
    return f"exists({geom}, prt -> {inside_outer} AND NOT {in_hole})"
