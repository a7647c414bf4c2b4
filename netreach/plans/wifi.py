"""Wi-Fi survey: cleaned sightings, access-point positions and density grids.

Grids are sparse ``(ix, iy, value)`` tables on projected metres (EPSG:3528).
The Gaussian blur is separable: each pass scatters every non-empty cell to
the 2R+1 cells within the kernel radius (and to its mirror images at the
border) and sums by target cell, so the work grows with the occupied cells,
not with the box area.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netreach.functions.columns import local_wall_clock, utc_date
from netreach.functions.geo import tm_forward, tm_inverse
from netreach.operators.spatial import points_in_polygons
from netreach.sources.readers import wardrive_rows
from netreach.sources.sinks import write_table
from netreach.sources.tables import read_table
from netreach.session import cut_lineage

ZERO_MAC = "00:00:00:00:00:00"
LOCAL_ZONE = "America/Chicago"


def _after_epoch(ts: str = "first_seen"):
    return F.unix_micros(F.col(ts)) > 0


def real_sightings(sightings: DataFrame) -> DataFrame:
    """Sightings of any type with a real time, fix and address."""
    keep = (_after_epoch() & F.col("lat").isNotNull() & F.col("lon").isNotNull()
            & ~((F.col("lat") == 0) & (F.col("lon") == 0)) & (F.lower(F.trim("mac")) != ZERO_MAC))
    return sightings.where(F.coalesce(keep, F.lit(False)))


def clean_wardrive_of(sightings: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Wi-Fi sightings with a real time and fix; lower-case BSSID and local wall-clock time.

    Takes the survey table, or what ``read_wardrive_export`` reads from raw exports.
    """
    named = sightings.withColumnsRenamed({"ch": "channel", "acc": "accuracy_m"})
    return real_sightings(named.where(F.col("type") == "WIFI")).select(
        F.lower("mac").alias("bssid"), "ssid", "first_seen", local_wall_clock("first_seen", zone).alias("local_time"),
        "channel", "rssi", "lat", "lon", "accuracy_m")


def read_wardrive_export(spark: SparkSession, root: str) -> DataFrame:
    return wardrive_rows(read_table(spark, root, "wardrive_files"))


def clean_wardrive(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    rows = clean_wardrive_of(read_table(spark, root, "ap_sightings"))
    if out is None:
        return rows
    return write_table(rows, out)


def ap_positions_of(clean: DataFrame) -> DataFrame:
    """Each access point at the mean of its distinct sighting positions."""
    pts = clean.groupBy("bssid", "lat", "lon").agg(F.count(F.lit(1)).alias("_c"))
    return pts.groupBy("bssid").agg(F.avg("lat").alias("lat"), F.avg("lon").alias("lon"),
                                    F.count(F.lit(1)).alias("n_positions"),
                                    F.sum("_c").cast("long").alias("n_sightings"))


def ap_positions(spark: SparkSession, root: str) -> DataFrame:
    return ap_positions_of(clean_wardrive(spark, root))


def strongest_sighting_of(clean: DataFrame) -> DataFrame:
    """Per BSSID the sighting with the largest signal (NULL last); ties by time, lat, lon."""
    row = F.struct("rssi", "lat", "lon", "ssid", "first_seen")
    key = F.struct(F.col("rssi").isNull().alias("a"), (-F.col("rssi")).alias("b"), F.col("first_seen").alias("c"),
                   F.col("lat").alias("d"), F.col("lon").alias("e"))
    best = clean.groupBy("bssid").agg(F.min_by(row, key).alias("_b"))
    return best.select("bssid", "_b.rssi", "_b.lat", "_b.lon", "_b.ssid", "_b.first_seen")


def strongest_sighting(spark: SparkSession, root: str) -> DataFrame:
    return strongest_sighting_of(clean_wardrive(spark, root))


def scan_counts_of(clean: DataFrame) -> DataFrame:
    """Sightings and distinct access points per scan time, with the most accurate fix."""
    key = F.struct(F.col("accuracy_m").isNull().alias("a"), F.col("accuracy_m").alias("b"),
                   F.col("lat").alias("c"), F.col("lon").alias("d"))
    agg = clean.groupBy("first_seen").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("bssid").alias("n_aps"),
        F.min_by(F.struct("lat", "lon"), key).alias("_p"))
    return agg.select("first_seen", "n", "n_aps", "_p.lat", "_p.lon")


def scan_counts(spark: SparkSession, root: str) -> DataFrame:
    return scan_counts_of(clean_wardrive(spark, root))


def route_counts_of(sightings: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Devices of each type seen at each point of the route, with the most accurate fix.

    Sightings are first reduced to one row per time and address, so that devices are
    counted by plain sums.
    """
    def seen(*types: str) -> Column:
        return F.max(F.col("type").isin(*types).cast("int"))

    fix = F.struct(F.col("accuracy_m").isNull().alias("unknown"), "accuracy_m", "lat", "lon")
    devices = real_sightings(sightings).groupBy("first_seen", F.lower("mac").alias("_mac")).agg(
        seen("WIFI").alias("wifi"), seen("LTE", "GSM").alias("cell"), seen("BT", "BLE").alias("bt"), F.min(fix).alias("fix"))
    points = devices.groupBy("first_seen").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(f"n_{c}") for c in ("wifi", "cell", "bt")], F.min("fix").alias("fix"))
    return points.select("first_seen", local_wall_clock("first_seen", zone).alias("time"), "n_wifi", "n_cell", "n_bt",
                         "fix.lat", "fix.lon", F.col("fix.accuracy_m").alias("acc"))


def route_counts(spark: SparkSession, root: str) -> DataFrame:
    return route_counts_of(read_table(spark, root, "ap_sightings"))


def align_sighting_series_of(sightings: DataFrame, start: str = "2023-01-01", end: str = "2023-12-31") -> DataFrame:
    """Daily distinct Wi-Fi and Bluetooth MACs, fully outer-aligned on date, strictly inside (start, end)."""
    rows = sightings.where(_after_epoch()).select(utc_date("first_seen").alias("date"),
                                                  F.lower("mac").alias("mac"), "type")
    wifi = rows.where(F.col("type") == "WIFI").groupBy("date").agg(F.count_distinct("mac").alias("wifi"))
    bt = rows.where(F.col("type").isin("BT", "BLE")).groupBy("date").agg(F.count_distinct("mac").alias("bt"))
    both = wifi.join(bt, "date", "full")
    both = both.where((F.col("date") > F.lit(start).cast("date")) & (F.col("date") < F.lit(end).cast("date")))
    return both.select("date", F.coalesce("wifi", F.lit(0)).alias("wifi"), F.coalesce("bt", F.lit(0)).alias("bt"))


def align_sighting_series(spark: SparkSession, root: str) -> DataFrame:
    return align_sighting_series_of(read_table(spark, root, "ap_sightings", ["first_seen", "mac", "type"]))


# --- density grids --------------------------------------------------------------------

@dataclass(frozen=True)
class Grid:
    """A regular grid of square cells over a projected box."""
    x0: float
    y0: float
    x1: float
    y1: float
    cell: float = 10.0

    @property
    def nx(self) -> int:
        return max(1, math.ceil((self.x1 - self.x0) / self.cell))

    @property
    def ny(self) -> int:
        return max(1, math.ceil((self.y1 - self.y0) / self.cell))


def projected_aps(clean: DataFrame) -> DataFrame:
    pos = ap_positions_of(clean)
    x, y = tm_forward("lon", "lat")
    return pos.select("bssid", x.alias("x"), y.alias("y"))


def bounding_grid(points: DataFrame, cell: float = 10.0) -> Grid:
    """The points' bounding box as a grid (four numbers reach the driver)."""
    b = points.agg(F.min("x"), F.min("y"), F.max("x"), F.max("y")).first()
    if b is None or b[0] is None:
        return Grid(0.0, 0.0, cell, cell, cell)
    return Grid(float(b[0]), float(b[1]), float(b[2]), float(b[3]), cell)


def grid_counts(points: DataFrame, grid: Grid) -> DataFrame:
    """Points per cell; points on the top or right edge go to the last cell, outside points drop."""
    inside = points.where((F.col("x") >= grid.x0) & (F.col("x") <= grid.x1)
                          & (F.col("y") >= grid.y0) & (F.col("y") <= grid.y1))
    ix = F.least(F.floor((F.col("x") - grid.x0) / grid.cell), F.lit(grid.nx - 1)).cast("int")
    iy = F.least(F.floor((F.col("y") - grid.y0) / grid.cell), F.lit(grid.ny - 1)).cast("int")
    return inside.groupBy(ix.alias("ix"), iy.alias("iy")).agg(F.count(F.lit(1)).alias("count"))


def density_grid(spark: SparkSession, root: str, cell: float = 10.0,
                 box: tuple[float, float, float, float] | None = None) -> tuple[DataFrame, Grid]:
    pts = projected_aps(clean_wardrive(spark, root))
    grid = Grid(*box, cell) if box else bounding_grid(pts, cell)
    return grid_counts(pts, grid), grid


def ap_density_grid(spark: SparkSession, root: str) -> DataFrame:
    counts, _ = density_grid(spark, root)
    return counts


def gaussian_weights(sigma: float = 3.0, truncate: float = 4.0) -> list[float]:
    radius = int(truncate * sigma + 0.5)
    w = [math.exp(-0.5 * (o / sigma) ** 2) for o in range(-radius, radius + 1)]
    s = sum(w)
    return [v / s for v in w]


def _blur_axis(cells: DataFrame, axis: str, n: int, weights: Sequence[float]) -> DataFrame:
    """One 1-D pass along ``axis`` with half-sample symmetric reflection at the edges."""
    radius = (len(weights) - 1) // 2
    other = "iy" if axis == "ix" else "ix"
    period = 2 * n
    reps = radius // period + 2
    # mirror images of each source index that can reach a target in [0, n)
    images = F.filter(
        F.array_distinct(F.flatten(F.transform(
            F.sequence(F.lit(-reps), F.lit(reps)),
            lambda k: F.array(F.col(axis) + k * period, k * period + (period - 1) - F.col(axis))))),
        lambda p: (p >= -radius) & (p <= n - 1 + radius))
    w = F.array(*[F.lit(v) for v in weights])
    spread = cells.select(other, "value", F.explode(images).alias("_p"))
    spread = spread.select(other, "value", "_p", F.posexplode(w).alias("_o", "_w"))
    spread = spread.select(other, (F.col("_p") - (F.col("_o") - radius)).alias(axis),
                           (F.col("value") * F.col("_w")).alias("_v"))
    spread = spread.where((F.col(axis) >= 0) & (F.col(axis) < n))
    return spread.groupBy(axis, other).agg(F.sum("_v").alias("value"))


def smooth_grid(counts: DataFrame, grid: Grid, sigma: float = 3.0, truncate: float = 4.0,
                floor: float | None = 0.01) -> DataFrame:
    """Separable Gaussian blur of a sparse count grid; cells below ``floor`` are masked."""
    w = gaussian_weights(sigma, truncate)
    cells = counts.select("ix", "iy", F.col("count").cast("double").alias("value"))
    out = _blur_axis(_blur_axis(cells, "ix", grid.nx, w), "iy", grid.ny, w)
    out = out.select(F.col("ix").cast("int").alias("ix"), F.col("iy").cast("int").alias("iy"), "value")
    return out if floor is None else out.where(F.col("value") >= floor)


def smoothed_density(spark: SparkSession, root: str) -> DataFrame:
    counts, grid = density_grid(spark, root)
    return smooth_grid(counts, grid)


def density_by_tract_of(smoothed: DataFrame, grid: Grid, tracts: DataFrame) -> DataFrame:
    """Sum smoothed cells into the tract strictly containing each cell centre.

    The smoothed grid is saved first: the centre coordinates depend only on the
    cell keys, so without the cut the optimizer would push the containment
    test's null checks, and with them the inverse projection, below the blur's
    aggregation onto every spread row.
    """
    smoothed = cut_lineage(smoothed)
    cx = grid.x0 + (F.col("ix") + 0.5) * grid.cell
    cy = grid.y0 + (F.col("iy") + 0.5) * grid.cell
    lon, lat = tm_inverse(cx, cy)
    centres = smoothed.select((F.col("ix").cast("long") * grid.ny + F.col("iy")).alias("_cell"), "value",
                              lon.alias("lon"), lat.alias("lat"))
    placed = points_in_polygons(centres, tracts, "_cell", "lon", "lat", "geoid", carry=["value"])
    return placed.groupBy("geoid").agg(
        F.sum("value").alias("networks"), F.count(F.lit(1)).alias("cells"))


def density_by_tract(spark: SparkSession, root: str) -> DataFrame:
    counts, grid = density_grid(spark, root)
    return density_by_tract_of(smooth_grid(counts, grid), grid, read_table(spark, root, "tracts", ["geoid", "geom"]))


def ratio_residuals(df: DataFrame, observed: str, expected: str, min_observed: float | None = 1600.0) -> DataFrame:
    """slope = sum observed / sum expected over rows above ``min_observed``; residual = observed - slope * expected."""
    rows = df.where(F.col(expected).isNotNull())
    if min_observed is not None:
        rows = rows.where(F.col(observed) > min_observed)
    slope = rows.agg(F.try_divide(F.sum(observed), F.sum(F.col(expected).cast("double"))).alias("slope"))
    # attach the single-row slope to every kept row
    return rows.crossJoin(F.broadcast(slope)).withColumn(
        "residual", F.col(observed) - F.col("slope") * F.col(expected))


def density_vs_subscriptions(spark: SparkSession, root: str, min_observed: float = 1600.0) -> DataFrame:
    dens = density_by_tract(spark, root)
    subs = read_table(spark, root, "tracts", ["geoid", "n_broadband"])
    out = ratio_residuals(dens.join(subs, "geoid", "inner"), "networks", "n_broadband", min_observed)
    return out.select("geoid", "networks", "n_broadband", "slope", "residual")


# --- locating scans -------------------------------------------------------------------

def locate_scans_of(scans: DataFrame, track: DataFrame, fallback: DataFrame | None = None,
                    max_dt: float = 2.0) -> DataFrame:
    """Give unlocated, non-empty scans the track fix nearest in time (strictly under
    ``max_dt`` seconds, the earlier fix on a tie), else the fallback position.

    scans: (scan, time, lat, lon, n) with NULL lat/lon when unlocated;
    track: (time, lat, lon); fallback: (scan, lat, lon). The time band join runs
    as an equi-join on ``max_dt``-wide buckets of the track time.
    """
    secs = F.unix_micros("time") / 1e6
    scans = scans.where(F.col("n") > 0)
    todo = scans.where(F.col("lat").isNull() | F.col("lon").isNull()).select(
        "scan", secs.alias("_t"))
    fixes = track.select(secs.alias("_ft"), F.col("lat").alias("_flat"), F.col("lon").alias("_flon")).withColumn(
        "_b", F.floor(F.col("_ft") / max_dt))
    probes = todo.select("scan", "_t", F.explode(F.array(
        F.floor(F.col("_t") / max_dt) - 1, F.floor(F.col("_t") / max_dt), F.floor(F.col("_t") / max_dt) + 1)).alias("_b"))
    near = probes.join(fixes, "_b", "inner").where(F.abs(F.col("_ft") - F.col("_t")) < max_dt)
    best = near.groupBy("scan").agg(F.min_by(F.struct("_flat", "_flon"),
                                             F.struct(F.abs(F.col("_ft") - F.col("_t")), F.col("_ft"))).alias("_f"))
    out = scans.join(best, "scan", "left")
    lat = F.coalesce(F.col("lat"), F.col("_f._flat"))
    lon = F.coalesce(F.col("lon"), F.col("_f._flon"))
    source = (F.when(F.col("lat").isNotNull() & F.col("lon").isNotNull(), "scan")
              .when(F.col("_f").isNotNull(), "track"))
    if fallback is not None:
        fb = fallback.select("scan", F.col("lat").alias("_blat"), F.col("lon").alias("_blon"))
        out = out.join(fb, "scan", "left")
        source = source.when(F.col("_blat").isNotNull(), "fallback")
        lat = F.coalesce(lat, F.col("_blat"))
        lon = F.coalesce(lon, F.col("_blon"))
    return out.select("scan", "time", "n", lat.alias("lat"), lon.alias("lon"), source.alias("source"))


def scans_and_track(sightings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Scans (one per distinct sighting time, located by its most accurate fix,
    unlocated when that fix is missing or (0, 0)) and the GPS track of real fixes."""
    rows = sightings.where(_after_epoch())
    valid = F.col("lat").isNotNull() & F.col("lon").isNotNull() & ~((F.col("lat") == 0) & (F.col("lon") == 0))
    key = F.struct(F.col("accuracy_m").isNull(), F.col("accuracy_m"), F.col("lat"), F.col("lon"))
    scans = rows.groupBy(F.col("first_seen").alias("time")).agg(
        F.count(F.lit(1)).alias("n"),
        F.min_by(F.when(valid, F.struct("lat", "lon")), F.when(valid, key)).alias("_p"))
    scans = scans.select(F.unix_seconds("time").cast("string").alias("scan"), "time", "n",
                         F.col("_p.lat").alias("lat"), F.col("_p.lon").alias("lon"))
    track = rows.where(valid).select(F.col("first_seen").alias("time"), "lat", "lon").distinct()
    return scans, track


def locate_scans(spark: SparkSession, root: str, fallback: DataFrame | None = None) -> DataFrame:
    scans, track = scans_and_track(read_table(spark, root, "ap_sightings"))
    return locate_scans_of(scans, track, fallback)
