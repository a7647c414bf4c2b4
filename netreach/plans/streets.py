"""Street network: road classes, and how dense Wi-Fi is along each of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netreach.operators.lines import line_segments, points_near_lines, segment_metres
from netreach.plans.wifi import ap_positions
from netreach.sources.tables import read_table

# Road classes by level, from through roads to paths; any other class has the last level.
LEVELS = {
    1.0: ("motorway", "motorway_link", "trunk", "trunk_link", "primary", "primary_link", "secondary", "secondary_link"),
    2.0: ("tertiary", "tertiary_link"),
    3.0: ("residential",),
    4.0: ("footway", "path", "steps", "cycleway", "pedestrian"),
    4.5: ("service",),
}
LAST_LEVEL = 5.0
# Streets of the study area lie west of this longitude; others are strays of the map extract.
WEST_OF = -80.0


def street_level(highway: Column) -> Column:
    level = F.lit(LAST_LEVEL)
    for number, classes in LEVELS.items():
        level = F.when(highway.isin(*classes), F.lit(number)).otherwise(level)
    return level


def classify_streets_of(streets: DataFrame, west_of: float | None = WEST_OF) -> DataFrame:
    """Each street with its level and length in km; strays drop.

    A street lies where the middle of its line does: the mean of its segments' middles,
    weighted by their lengths. One without a length lies at its first vertex.
    """
    segments = line_segments(streets, ["street_id", "highway"])
    flat = F.hypot(F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1"))
    found = segments.groupBy("street_id", "highway").agg(
        (F.sum(segment_metres()) / 1000).alias("km"),
        F.coalesce(F.try_divide(F.sum(flat * (F.col("x1") + F.col("x2")) / 2), F.sum(flat)), F.min("x1")).alias("x"))
    if west_of is not None:
        found = found.where(F.col("x") < west_of)
    return found.select("street_id", "highway", street_level(F.col("highway")).alias("highway_level"), "km")


def classify_streets(spark: SparkSession, root: str) -> DataFrame:
    return classify_streets_of(read_table(spark, root, "streets"))


def street_wifi_density_of(streets: DataFrame, positions: DataFrame, max_dist: float = 50.0) -> DataFrame:
    """Access points per kilometre of street for each street level.

    An access point counts for the lowest level among the streets at most ``max_dist``
    metres away. ``weighted`` gives more weight to the streets with more traffic.
    """
    levels = classify_streets_of(streets)
    lines = streets.join(levels.select("street_id", "highway_level"), "street_id")
    near = points_near_lines(positions, lines, max_dist, "lon", "lat", ["bssid"], ["highway_level"])
    aps = near.groupBy("bssid").agg(F.min("highway_level").alias("highway_level")).groupBy("highway_level").agg(
        F.count(F.lit(1)).alias("aps"))
    totals = levels.groupBy("highway_level").agg(F.count(F.lit(1)).alias("streets"), F.sum("km").alias("km"))
    out = totals.join(aps, "highway_level", "left").withColumn("aps", F.coalesce("aps", F.lit(0)))
    out = out.withColumn("aps_per_km", F.try_divide("aps", "km")).withColumn("weight", LAST_LEVEL - F.col("highway_level"))
    return out.withColumn("weighted", F.col("weight") * F.col("aps_per_km"))


def street_wifi_density(spark: SparkSession, root: str) -> DataFrame:
    return street_wifi_density_of(read_table(spark, root, "streets"), ap_positions(spark, root))
