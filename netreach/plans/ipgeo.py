"""IP attribution and geolocation error of device location pings.

Addresses are parsed by an Arrow-batched pandas function that returns one
struct per row (each distinct text parsed once per batch); everything after
it is column expressions and joins. Registry lookups
run on the distinct subnets only: every subnet is expanded to the handful of
prefix lengths the registry uses and equi-joined on (version, length, prefix
bits), so a range lookup never becomes a nested loop. Statistics per brand,
subnet or class are map-side combined aggregates; exact medians, top-k lists
and trimmed cores use the range-partitioned positions of
``operators.ranking``, which split a carrier-NAT subnet over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netreach.functions import ip as ipf
from netreach.functions.columns import round_half_even
from netreach.functions.geo import tm_forward
from netreach.operators.hull import hull_areas
from netreach.operators.ranking import percentiles, positions_in_groups
from netreach.plans.adoption import build_tract_profile, pearson
from netreach.sources.sinks import write_table
from netreach.sources.tables import read_table
from netreach.session import join_groups, save_table

PING_COLUMNS = ["identifier", "local_date_time", "classification", "ip", "version", "subnet", "lat", "lon",
                "x", "y", "geoid", "night", "bump_count", "gps_mm_dist", "gps_ip_dist", "mm_ip_dist"]


def normalize_pings(pings: DataFrame, v4_bits: int = 24, v6_bits: int = 48,
                    extra: Sequence[str] = ()) -> DataFrame:
    """Rows whose address parses, with canonical ``ip``, ``version`` and ``subnet``."""
    rows = ipf.normalize_addresses(pings, "ip_address", v4_bits=v4_bits, v6_bits=v6_bits)
    return rows.select(*PING_COLUMNS, *extra)


def load_pings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Pings with a parseable address, normalised; optionally written as a table."""
    rows = normalize_pings(read_table(spark, root, "device_pings"))
    if out is None:
        return rows
    return write_table(rows, out)


def saved_pings(spark: SparkSession, root: str, extra: Sequence[str] = ()) -> DataFrame:
    """Normalised pings, parsed once and saved for jobs that use them in several branches."""
    return save_table(normalize_pings(read_table(spark, root, "device_pings"), extra=extra), "pings")


def assign_subnets_of(pings: DataFrame, v4_bits: int = 24, v6_bits: int = 48) -> DataFrame:
    """Each distinct address text with its canonical address, version and network."""
    texts = pings.select("ip_address").where(F.col("ip_address").isNotNull()).distinct()
    out = ipf.normalize_addresses(texts, "ip_address", v4_bits=v4_bits, v6_bits=v6_bits, keep_invalid=True)
    return out.select("ip_address", "ip", "version", "subnet")


def assign_subnets(spark: SparkSession, root: str) -> DataFrame:
    return assign_subnets_of(read_table(spark, root, "device_pings", ["ip_address"]))


# --- registry blocks ---------------------------------------------------------------

def parsed_blocks(blocks: DataFrame) -> DataFrame:
    """Registry rows whose cidr parses: version, prefix length and prefix bits (``_key``)."""
    rows = blocks.withColumn("_n", ipf.network_info("cidr")).where(F.col("_n.version").isNotNull())
    return rows.select("block_id", "cidr", F.col("_n.length").alias("bits"), "organization",
                       F.col("_n.version").alias("_ver"), F.col("_n.prefix").alias("_key"))


def cidr_match_of(subnets: DataFrame, blocks: DataFrame, match: str = "longest") -> DataFrame:
    """For each distinct subnet, the registry block containing it, or NULLs.

    ``match="longest"``: the containing block with the longest prefix, ties by
    smallest block_id; ``match="first"``: the smallest block_id.
    """
    blk = parsed_blocks(blocks)
    lengths = blk.select("_ver", "bits").distinct().collect()  # at most 33 + 129 rows
    v4 = sorted({r["bits"] for r in lengths if r["_ver"] == 4})
    v6 = sorted({r["bits"] for r in lengths if r["_ver"] == 6})
    subs = subnets.select("subnet").where(F.col("subnet").isNotNull()).distinct()
    subs_p = subs.withColumn("_a", ipf.address_info("subnet")).select(
        "subnet", F.col("_a.version").alias("_ver"), F.col("_a.bits").alias("_sbits"))
    cands_len = (F.when(F.col("_ver") == 4, F.array(*[F.lit(b) for b in v4] or [F.lit(None).cast("int")]))
                 .otherwise(F.array(*[F.lit(b) for b in v6] or [F.lit(None).cast("int")])))
    probes = subs_p.select("subnet", "_ver", "_sbits", F.explode(cands_len).alias("bits")).where(
        F.col("bits").isNotNull())
    probes = probes.select("subnet", "_ver", "bits", F.expr("substring(_sbits, 1, bits)").alias("_key"))
    hits = probes.join(blk, ["_ver", "bits", "_key"], "inner")
    block = F.struct("block_id", "cidr", "bits", "organization")
    if match == "longest":
        best = F.max_by(block, F.struct(F.col("bits"), -F.col("block_id")))
    elif match == "first":
        best = F.min_by(block, F.col("block_id"))
    else:
        raise ValueError("match must be 'longest' or 'first'")
    chosen = hits.groupBy("subnet").agg(best.alias("_b"))
    return subs.join(chosen, "subnet", "left").select(
        "subnet", "_b.block_id", "_b.cidr", "_b.bits", "_b.organization")


def cidr_match(spark: SparkSession, root: str, match: str = "longest") -> DataFrame:
    return cidr_match_of(saved_pings(spark, root), read_table(spark, root, "netblocks"), match)


# Ordered (substring, brand) rules for registry organisation names; the last
# matching rule wins.
BRAND_RULES = (
    ("Lakeshore", "Lakeshore"),
    ("Lakeshore Cable Mobile", "Lakeshore Mobile"),
    ("Metrowave", "Metrowave"),
    ("Ridgeway Wireless", "Ridgeway"),
    ("Summit Mobile", "Summit"),
    ("Northstar", "Northstar"),
    ("Orbitline", "Orbitline"),
)


def brand_of(org, fallback, rules: Sequence[tuple[str, str]] = BRAND_RULES):
    """Brand of the last rule whose substring occurs in ``org`` (case-sensitive), else ``fallback``."""
    expr = fallback
    for sub, brand in rules:
        expr = F.when(org.contains(sub), F.lit(brand)).otherwise(expr)
    return expr


def normalize_orgs_of(blocks: DataFrame, rules: Sequence[tuple[str, str]] = BRAND_RULES) -> DataFrame:
    return blocks.select("block_id", "organization",
                         brand_of(F.col("organization"), F.col("dba"), rules).alias("brand"))


def normalize_orgs(spark: SparkSession, root: str) -> DataFrame:
    return normalize_orgs_of(read_table(spark, root, "netblocks", ["block_id", "organization", "dba"]))


RESERVED_ORGANIZATION = "Private Use Space"

ATTRIBUTED_COLUMNS = ["identifier", "local_date_time", "classification", "ip", "subnet", "lat", "lon", "geoid",
                      "night", "bump_count", "gps_mm_dist", "gps_ip_dist", "block_id", "cidr", "brand"]


def attribute_of(pings: DataFrame, blocks: DataFrame, extra: Sequence[str] = (),
                 subnets: DataFrame | None = None) -> DataFrame:
    """Pings joined to their subnet's block and brand; unmatched and reserved rows drop.

    The subnet-to-block table has one row per distinct subnet; adaptive
    execution broadcasts it when small and splits skewed subnet partitions
    otherwise. ``subnets`` (a ``subnet`` column) may be given when it is
    cheaper to find than a second pass over ``pings``, such as from the
    distinct address texts.
    """
    match = cidr_match_of(pings if subnets is None else subnets, blocks).where(F.col("block_id").isNotNull())
    brands = normalize_orgs_of(blocks).select("block_id", "brand")
    lookup = (match.join(brands, "block_id", "inner")
              .where(F.col("brand").isNotNull() & ~F.col("organization").eqNullSafe(RESERVED_ORGANIZATION))
              .select("subnet", "block_id", "cidr", "brand"))
    return pings.join(lookup, "subnet", "inner").select(*ATTRIBUTED_COLUMNS, *extra)


def attributed(spark: SparkSession, root: str, extra: Sequence[str] = ()) -> DataFrame:
    """Attributed pings, saved for the statistics jobs that read them in several branches.

    Every row's address is parsed once; the subnets to match come from the
    distinct address texts, so the rows are not parsed a second time for them.
    """
    raw = read_table(spark, root, "device_pings")
    subnets = assign_subnets_of(raw).select("subnet")
    rows = attribute_of(normalize_pings(raw, extra=extra), read_table(spark, root, "netblocks"), extra, subnets)
    return save_table(rows, "attributed")


def attribute_pings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    rows = attributed(spark, root)
    if out is None:
        return rows
    return write_table(rows, out)


def attribution_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows kept, dropped as unmatched (no block or no brand) and dropped as reserved."""
    pings = saved_pings(spark, root)
    blocks = read_table(spark, root, "netblocks")
    match = cidr_match_of(pings, blocks)
    brands = normalize_orgs_of(blocks).select("block_id", "brand")
    status = match.join(brands, "block_id", "left").select(
        "subnet",
        F.when(F.col("block_id").isNull() | F.col("brand").isNull(), "unmatched")
        .when(F.col("organization").eqNullSafe(RESERVED_ORGANIZATION), "reserved")
        .otherwise("kept").alias("status"))
    return pings.join(status, "subnet", "left").groupBy("status").agg(F.count(F.lit(1)).alias("rows"))


# --- subnet statistics ----------------------------------------------------------------

def subnet_activity_of(pings: DataFrame, min_users: int = 5, min_rows: int = 50) -> DataFrame:
    act = pings.groupBy("subnet").agg(F.count_distinct("identifier").alias("users"),
                                      F.count(F.lit(1)).alias("rows"))
    return act.where((F.col("users") > min_users) & (F.col("rows") > min_rows))


def subnet_activity(spark: SparkSession, root: str) -> DataFrame:
    return subnet_activity_of(load_pings(spark, root))


def active_subnet_rows_of(rows: DataFrame, brand: str = "Summit", min_devices: int = 50) -> DataFrame:
    """Non-travel rows of a brand's subnets seen by at least ``min_devices`` devices,
    with each device's mean position in the subnet."""
    kept = rows.where((F.col("brand") == brand) & ~F.col("classification").eqNullSafe("TRAVEL"))
    busy = kept.groupBy("subnet").agg(F.count_distinct("identifier").alias("_d")).where(
        F.col("_d") >= min_devices).select("subnet")
    kept = join_groups(kept, busy, ["subnet"], "left_semi")
    means = kept.groupBy("subnet", "identifier").agg(F.avg("lat").alias("mean_lat"), F.avg("lon").alias("mean_lon"))
    return join_groups(kept, means, ["subnet", "identifier"]).select(
        "identifier", "subnet", "lat", "lon", "mean_lat", "mean_lon")


def active_subnet_rows(spark: SparkSession, root: str, brand: str = "Summit") -> DataFrame:
    return active_subnet_rows_of(attributed(spark, root), brand)


def subnet_occupancy_of(rows: DataFrame, threshold: int = 10) -> DataFrame:
    per = rows.groupBy("brand", "subnet").agg(F.count_distinct("ip").alias("_a"))
    big = F.col("_a") >= threshold
    agg = per.groupBy("brand").agg(
        F.count(F.lit(1)).alias("subnets"), F.count_if(big).alias("big_subnets"),
        F.sum("_a").alias("addresses"), F.sum(F.when(big, F.col("_a")).otherwise(0)).alias("_big_addr"))
    return agg.select("brand", "subnets", "big_subnets",
                      (F.col("big_subnets") / F.col("subnets")).alias("share_subnets"),
                      F.col("addresses").cast("long").alias("addresses"),
                      F.try_divide(F.col("_big_addr").cast("double"), F.col("addresses")).alias("share_addresses"))


def subnet_occupancy(spark: SparkSession, root: str) -> DataFrame:
    return subnet_occupancy_of(attributed(spark, root))


VENDORS = (("mm", "gps_mm_dist"), ("ip2loc", "gps_ip_dist"))


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    renamed = right.select(*[F.col(k).alias(f"_rk_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(renamed[f"_rk_{k}"]) for k in keys]
    out = left.join(renamed, cond, how)
    return out.drop(*[f"_rk_{k}" for k in keys])


def geolocation_error_of(rows: DataFrame, by: Sequence[str] = ("brand", "classification", "night"),
                         vendors=VENDORS) -> DataFrame:
    """Mean and interpolated median GPS-to-vendor distance per group and vendor."""
    by = list(by)
    long = rows.select(*by, F.explode(F.array(*[
        F.struct(F.lit(v).alias("vendor"), F.col(c).cast("double").alias("km")) for v, c in vendors])).alias("_e"))
    long = long.select(*by, "_e.vendor", "_e.km").where(F.col("km").isNotNull())
    keys = by + ["vendor"]
    stats = long.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.avg("km").alias("mean_km"))
    med = percentiles(long, keys, "km", [0.5], ["median_km"], count_col=None)
    return _null_safe_join(stats, med, keys).select(*keys, "n", "mean_km", "median_km")


def geolocation_error(spark: SparkSession, root: str) -> DataFrame:
    return geolocation_error_of(attributed(spark, root))


def subnet_error_by_tract_of(rows: DataFrame, profile: DataFrame, brand: str | None = None, vendors=VENDORS) -> DataFrame:
    """Each vendor's GPS-to-vendor distance per tract of the GPS point, with the tract's log income.

    ``r`` is the correlation of the tracts' median distance with their income, the same in
    every row of a vendor. Only tracts in ``profile`` count.
    """
    rows = rows.where(F.col("brand") == brand) if brand is not None else rows
    errors = rows.select("geoid", "subnet", F.explode(F.array(*[
        F.struct(F.lit(v).alias("vendor"), F.col(c).cast("double").alias("km")) for v, c in vendors])).alias("e"))
    errors = errors.select("geoid", "subnet", "e.*").where(F.col("km").isNotNull()).join(profile.select("geoid"), "geoid", "left_semi")
    keys = ["geoid", "vendor"]
    stats = errors.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.count_distinct("subnet").alias("subnets"),
                                      F.avg("km").alias("mean_km"))
    median = percentiles(errors, keys, "km", [0.5], ["median_km"], count_col=None)
    tracts = save_table(stats.join(median, keys).join(profile.select("geoid", "log_mhi"), "geoid"), "tract-errors")
    return tracts.join(tracts.groupBy("vendor").agg(pearson(F.col("median_km"), F.col("log_mhi")).alias("r")), "vendor").select(
        *keys, "n", "subnets", "mean_km", "median_km", "log_mhi", "r")


def subnet_error_by_tract(spark: SparkSession, root: str, brand: str | None = None) -> DataFrame:
    return subnet_error_by_tract_of(attributed(spark, root), build_tract_profile(spark, root), brand)


# Upper bin edges in km: up to each of these ends, so many edges per 10 km.
CDF_STEPS = ((10, 1000), (100, 100), (1000, 10), (19990, 1))
_CDF_SLACK = 1e-9


def _by_step(value: Column, index: bool) -> Column:
    """The number (from 0) of the first edge at or above a distance, or with ``index`` the edge of a number."""
    start, before, out = 0, 0, None
    for end, per_ten in CDF_STEPS:
        skipped = start * per_ten // 10
        count = end * per_ten // 10 - skipped
        if index:
            below, result = value < before + count, (value + 1 - before + skipped) * 10 / per_ten
        else:
            steps = F.ceil(value * per_ten / 10 * (1 - _CDF_SLACK))
            below = value <= end * (1 + _CDF_SLACK)
            result = F.greatest(steps, F.lit(skipped + 1)) - 1 - skipped + before
        out = F.when(below, result) if out is None else out.when(below, result)
        start, before = end, before + count
    return out


def error_cdf_of(rows: DataFrame, vendors=VENDORS) -> DataFrame:
    """Cumulative share of in-range errors at each bin edge, per brand and vendor."""
    long = rows.select("brand", F.explode(F.array(*[
        F.struct(F.lit(v).alias("vendor"), F.col(c).cast("double").alias("km")) for v, c in vendors])).alias("_e"))
    long = long.select("brand", "_e.vendor", "_e.km").where((F.col("km") >= 0) & (F.col("km") <= CDF_STEPS[-1][0]))
    counts = long.groupBy("brand", "vendor", _by_step(F.col("km"), index=False).cast("int").alias("_i")).agg(
        F.count(F.lit(1)).alias("_c"))
    groups = counts.select("brand", "vendor").distinct()
    edges = sum((end - start) * per_ten // 10 for (start, _), (end, per_ten) in zip(((0, 0), *CDF_STEPS), CDF_STEPS))
    grid = groups.select("brand", "vendor", F.explode(F.sequence(F.lit(0), F.lit(edges - 1))).alias("_i"))
    full = _null_safe_join(grid, counts, ["brand", "vendor", "_i"], "left")
    w = Window.partitionBy("brand", "vendor")
    running = F.sum(F.coalesce("_c", F.lit(0))).over(w.orderBy("_i").rowsBetween(Window.unboundedPreceding, 0))
    total = F.sum(F.coalesce("_c", F.lit(0))).over(w)
    return full.select("brand", "vendor", _by_step(F.col("_i"), index=True).cast("double").alias("edge_km"),
                       (running / total).alias("cdf"))


def error_cdf(spark: SparkSession, root: str) -> DataFrame:
    return error_cdf_of(attributed(spark, root))


def error_hotspots_of(rows: DataFrame, band: tuple[float, float] = (50.0, float("inf")), k: int = 5,
                      places: int = 2) -> DataFrame:
    """Most frequent rounded vendor coordinates among pings with error in ``band``, per brand."""
    lo, hi = band
    cond = F.col("gps_mm_dist") > lo
    if hi != float("inf"):
        cond = cond & (F.col("gps_mm_dist") < hi)
    inband = rows.where(cond).select("brand", round_half_even("mm_lat", places).alias("mm_lat"),
                                     round_half_even("mm_lon", places).alias("mm_lon"))
    counts = inband.groupBy("brand", "mm_lat", "mm_lon").agg(F.count(F.lit(1)).alias("count"))
    totals = inband.groupBy("brand").agg(F.count(F.lit(1)).alias("_t"))
    ranked = positions_in_groups(counts, ["brand"], [F.col("count").desc(), F.col("mm_lat").asc_nulls_last(),
                                                     F.col("mm_lon").asc_nulls_last()], pos_col="rank")
    top = ranked.where(F.col("rank") <= k)
    return _null_safe_join(top, totals, ["brand"]).select(
        "brand", F.col("rank").cast("int").alias("rank"), "mm_lat", "mm_lon", "count",
        (F.col("count") / F.col("_t")).alias("share"))


def error_hotspots(spark: SparkSession, root: str) -> DataFrame:
    return error_hotspots_of(attributed(spark, root, extra=["mm_lat", "mm_lon"]))


def address_shares_of(pings: DataFrame, rows: DataFrame) -> DataFrame:
    """Shares of pings by IP version, private space and geography; of attributed rows by brand and class."""
    parsed = pings.withColumn("_a", ipf.address_info("ip"))
    private = ipf.is_private_bits(F.col("_a.bits"), F.col("_a.version"))
    base = parsed.agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("version") == 6).alias("ipv6"),
        F.count_if(private).alias("private"),
        F.count_if(F.col("geoid").isNotNull()).alias("has_geoid"))
    first = base.select("_n", F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.lit("").alias("value"), F.col(m).alias("rows"))
        for m in ("ipv6", "private", "has_geoid")])).alias("_s")).select(
        "_s.measure", "_s.value", "_s.rows", (F.col("_s.rows") / F.col("_n")).alias("share"))

    def shares(col: str) -> DataFrame:
        per = rows.groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
        return per.select(F.lit(col).alias("measure"), "value", "rows",
                          (F.col("rows") / F.sum("rows").over(Window.partitionBy())).alias("share"))

    return first.unionByName(shares("brand")).unionByName(shares("classification"))


def address_shares(spark: SparkSession, root: str) -> DataFrame:
    pings = saved_pings(spark, root)
    return address_shares_of(pings, attribute_of(pings, read_table(spark, root, "netblocks")))


BRAND_ORDER = ("Summit", "Lakeshore", "Metrowave", "Ridgeway")


def wall_clock(local_text: Column) -> Column:
    """A 'YYYY-MM-DD HH:MM:SS' text as a time without a zone; NULL if it is no such time."""
    is_time = local_text.rlike(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$")
    return F.when(is_time, local_text).try_cast("timestamp_ntz")


def nearest_day(local_text: Column) -> Column:
    """Date nearest to a 'YYYY-MM-DD HH:MM:SS' wall-clock time; exact noon rounds
    half-even on the day number since 1970-01-01. NULL if the text is no such time."""
    ts = wall_clock(local_text)
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date"))
    frac = (F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)) / 86400.0
    return F.date_from_unix_date(F.rint(days + frac).cast("int"))


def daily_brand_share_of(rows: DataFrame, keep: Sequence[str] = BRAND_ORDER) -> DataFrame:
    keep = list(keep)
    brand = F.when(F.col("brand").isin(*keep), F.col("brand")).otherwise(F.lit("Other"))
    per = rows.select(nearest_day(F.col("local_date_time")).alias("day"), brand.alias("brand"), "bump_count") \
        .where(F.col("day").isNotNull()) \
        .groupBy("day", "brand").agg(F.sum("bump_count").alias("bumps"))
    order = F.array_position(F.array(*[F.lit(b) for b in keep + ["Other"]]), F.col("brand"))
    day = Window.partitionBy("day")
    share = F.col("bumps") / F.sum("bumps").over(day)
    with_share = per.withColumn("share", share)
    cum = F.sum("share").over(day.orderBy(order).rowsBetween(Window.unboundedPreceding, 0))
    return with_share.select("day", "brand", F.col("bumps").cast("long").alias("bumps"), "share",
                             cum.alias("cum_share"))


def daily_brand_share(spark: SparkSession, root: str) -> DataFrame:
    return daily_brand_share_of(attributed(spark, root))


# --- subnet geometry ------------------------------------------------------------------

def _with_centre(points: DataFrame, group: str, x: str, y: str) -> DataFrame:
    centre = points.groupBy(group).agg(F.avg(x).alias("_cx"), F.avg(y).alias("_cy"),
                                       F.count(F.lit(1)).alias("_n"))
    return join_groups(points, centre, [group]).withColumn(
        "dist_m", F.hypot(F.col(x) - F.col("_cx"), F.col(y) - F.col("_cy")))


def trim_to_core_of(points: DataFrame, group: str = "subnet", x: str = "x", y: str = "y",
                    fraction: float = 0.75, tie_cols: Sequence[str] = ("identifier", "local_date_time")) -> DataFrame:
    """Keep the floor(n * fraction) rows of each group nearest the group's mean position."""
    pts = points.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    cen = _with_centre(pts, group, x, y)
    ranked = positions_in_groups(cen, [group], ["dist_m", x, y, *tie_cols], pos_col="_pos")
    return ranked.where(F.col("_pos") <= F.floor(F.col("_n") * fraction))


def trim_to_core(spark: SparkSession, root: str, fraction: float = 0.75) -> DataFrame:
    pts = saved_pings(spark, root).select("subnet", "identifier", "local_date_time", "x", "y")
    return trim_to_core_of(pts, fraction=fraction).select("subnet", "identifier", "local_date_time", "x", "y",
                                                          "dist_m")


SCALE_FRACTIONS = (0.25, 0.5, 0.75, 0.9, 1.0)


def subnet_scale_of(points: DataFrame, fractions: Sequence[float] = SCALE_FRACTIONS,
                    rank_fraction: float = 0.75) -> DataFrame:
    """sqrt(hull area)/1000 of each subnet's nearest fraction of rows, for several fractions."""
    pts = points.where(F.col("x").isNotNull() & F.col("y").isNotNull()).select("subnet", "x", "y")
    cen = _with_centre(pts, "subnet", "x", "y")
    ranked = positions_in_groups(cen, ["subnet"], ["dist_m", "x", "y"], pos_col="_pos")
    fr = F.filter(F.array(*[F.lit(float(f)) for f in fractions]),
                  lambda f: F.col("_pos") <= F.floor(F.col("_n") * f))
    member = ranked.select("subnet", "x", "y", F.explode(fr).alias("fraction"))
    areas = hull_areas(member, ["subnet", "fraction"], "x", "y")
    grid = cen.select("subnet").distinct().select(
        "subnet", F.explode(F.array(*[F.lit(float(f)) for f in fractions])).alias("fraction"))
    # saved, since the ranks and the result both need it
    scale = save_table(grid.join(areas, ["subnet", "fraction"], "left").select(
        "subnet", "fraction", (F.sqrt(F.coalesce("area", F.lit(0.0))) / 1000.0).alias("scale_km")), "scale")
    key = scale.where(F.col("fraction") == rank_fraction).select("subnet", F.col("scale_km").alias("_k"))
    order = positions_in_groups(key, [], [F.col("_k").desc(), F.col("subnet").asc()], pos_col="rank")
    return scale.join(order.select("subnet", "rank"), "subnet", "left").select(
        "subnet", "fraction", "scale_km", F.col("rank").cast("int").alias("rank"))


def busy_subnet_points(spark: SparkSession, root: str) -> DataFrame:
    """Pings of busy subnets, saved: the scale is measured over them once per fraction."""
    pings = saved_pings(spark, root)
    busy = subnet_activity_of(pings).select("subnet")
    return save_table(join_groups(pings, busy, ["subnet"], "left_semi"), "busy-points")


def subnet_scale(spark: SparkSession, root: str) -> DataFrame:
    return subnet_scale_of(busy_subnet_points(spark, root))


def localized_subnets_of(pings: DataFrame, busy: DataFrame, core: float = 0.75,
                         share_of_region: float = 0.25) -> DataFrame:
    """Subnets whose core hull (distinct points nearest their mean) covers less
    than ``share_of_region`` of the hull of all points."""
    rows = join_groups(pings, busy.select("subnet"), ["subnet"], "left_semi")
    distinct_pts = rows.where(F.col("x").isNotNull() & F.col("y").isNotNull()).select("subnet", "x", "y").distinct()
    cen = _with_centre(distinct_pts, "subnet", "x", "y")
    ranked = positions_in_groups(cen, ["subnet"], ["dist_m", "x", "y"], pos_col="_pos")
    kept = ranked.where(F.col("_pos") <= F.floor(F.col("_n") * core))
    hull75 = hull_areas(kept, ["subnet"], "x", "y", "_a")
    region = hull_areas(pings.withColumn("_all", F.lit(1)), ["_all"], "x", "y", "_r").select("_r")
    counts = rows.groupBy("subnet").agg(F.count_distinct("ip").alias("addresses"),
                                        F.count_distinct("identifier").alias("users"))
    out = counts.join(hull75, "subnet", "left").crossJoin(F.broadcast(region))  # one-row region area
    area = F.coalesce(F.col("_a"), F.lit(0.0)) / 1e6
    return out.select("subnet", area.alias("hull75_km2"), (area < F.col("_r") / 1e6 * share_of_region).alias("localized"),
                      "addresses", "users")


def localized_subnets(spark: SparkSession, root: str) -> DataFrame:
    pings = saved_pings(spark, root)
    return localized_subnets_of(pings, subnet_activity_of(pings))


def reproject_points(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Ping positions in EPSG:3528 metres, truncated toward zero."""
    pings = read_table(spark, root, "device_pings", ["identifier", "local_date_time", "lat", "lon"])
    pings = pings.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    x, y = tm_forward("lon", "lat")
    rows = pings.select("identifier", "local_date_time", x.cast("long").alias("x_m"), y.cast("long").alias("y_m"))
    if out is None:
        return rows
    return write_table(rows, out)


# --- refreshing the registry from saved responses ----------------------------------------

RESPONSE_SCHEMA = ("network struct<cidr:string, organization:struct<name:string>, "
                   "customer:struct<name:string>>, fetched_at string")


def response_blocks(responses: DataFrame, body: str = "body") -> DataFrame:
    """Blocks named in saved registry responses: organisation (else customer) per CIDR.

    A response lists one CIDR as text or several as a JSON array of text. Of several
    responses for a CIDR the latest counts, undated ones last, then the one with the
    smallest name.
    """
    doc = responses.select(F.from_json(F.col(body), RESPONSE_SCHEMA).alias("r"))
    cidr_text = F.trim(F.col("r.network.cidr"))
    cidrs = F.when(cidr_text.startswith("["), F.from_json(cidr_text, "array<string>")).otherwise(F.array(cidr_text))
    org = F.coalesce(F.col("r.network.organization.name"), F.col("r.network.customer.name"))
    rows = doc.select(F.explode(cidrs).alias("cidr"), org.alias("organization"),
                      F.try_to_timestamp(F.col("r.fetched_at")).alias("fetched_at"))
    latest = F.struct(F.coalesce(-F.unix_micros("fetched_at"), F.lit(2 ** 63 - 1)), "organization")
    return rows.where(F.col("cidr").isNotNull() & F.col("organization").isNotNull()).groupBy("cidr").agg(
        F.min_by(F.struct("organization", "fetched_at"), latest).alias("_r")).select("cidr", "_r.*")


def refresh_registry_of(blocks: DataFrame, responses: DataFrame, subnets: DataFrame) -> DataFrame:
    """Add response blocks missing from the registry, then resolve every subnet.

    New blocks get ids from a hash of their CIDR and organisation, so a rerun
    assigns the same ids. Returns one row per subnet with its block and brand,
    ``source`` ('registry' or 'response') and NULLs when still unresolved.
    """
    new = response_blocks(responses).join(blocks.select("cidr"), "cidr", "left_anti")
    parsed = new.withColumn("_n", ipf.network_info("cidr")).where(F.col("_n.version").isNotNull())
    added = parsed.select(F.abs(F.xxhash64("cidr", "organization")).alias("block_id"), "cidr",
                          F.col("_n.length").alias("bits"), "organization", F.lit(None).cast("string").alias("dba"),
                          "fetched_at")
    registry = (blocks.select("block_id", "cidr", "bits", "organization", "dba", "fetched_at")
                .withColumn("source", F.lit("registry"))
                .unionByName(added.withColumn("source", F.lit("response"))))
    match = cidr_match_of(subnets, registry)
    brands = normalize_orgs_of(registry).select("block_id", "brand")
    src = registry.select("block_id", "source")
    return (match.join(brands, "block_id", "left").join(src, "block_id", "left")
            .select("subnet", "block_id", "cidr", "bits", "organization", "brand", "source",
                    F.col("block_id").isNotNull().alias("resolved")))


# --- the statistics stated as SQL over the attributed pings ------------------------------
# Each statement reads a view ``attributed_pings`` holding the rows of
# ``attribute_pings`` and returns what the job of the same name returns. The
# tests run them in DuckDB beside the jobs.

GEOLOCATION_ERROR_SQL = """
WITH v AS (
  SELECT brand, classification, night, 'mm' AS vendor, gps_mm_dist AS d FROM attributed_pings
  UNION ALL SELECT brand, classification, night, 'ip2loc', gps_ip_dist FROM attributed_pings
)
SELECT brand, classification, night, vendor, count(d) AS n, avg(d) AS mean_km, quantile_cont(d, 0.5) AS median_km
FROM v WHERE d IS NOT NULL GROUP BY brand, classification, night, vendor
"""

# Also reads the table ``tracts``.
SUBNET_ERROR_BY_TRACT_SQL = """
WITH v AS (
  SELECT geoid, subnet, 'mm' AS vendor, gps_mm_dist AS d FROM attributed_pings
  UNION ALL SELECT geoid, subnet, 'ip2loc', gps_ip_dist FROM attributed_pings
), g AS (
  SELECT geoid, vendor, count(*) AS n, count(DISTINCT subnet) AS subnets, avg(d) AS mean_km, quantile_cont(d, 0.5) AS median_km
  FROM v WHERE d IS NOT NULL GROUP BY geoid, vendor
), t AS (
  SELECT g.*, CASE WHEN median_income > 0 THEN round_even(ln(median_income), 2) END AS log_mhi FROM g JOIN tracts USING (geoid)
), r AS (SELECT vendor, corr(median_km, log_mhi) AS r FROM t WHERE log_mhi IS NOT NULL GROUP BY vendor)
SELECT CAST(geoid AS BIGINT) AS geoid, vendor, n, subnets, mean_km, median_km, log_mhi, r FROM t LEFT JOIN r USING (vendor)
"""

ERROR_CDF_SQL = """
WITH v AS (
  SELECT brand, 'mm' AS vendor, gps_mm_dist AS d FROM attributed_pings
  UNION ALL SELECT brand, 'ip2loc', gps_ip_dist FROM attributed_pings
), k AS (SELECT brand, vendor, d FROM v WHERE d >= 0 AND d <= 19990),
edges AS (
  SELECT i / 100 AS e FROM range(1, 1001) t(i)
  UNION ALL SELECT i / 10 FROM range(101, 1001) t(i)
  UNION ALL SELECT i / 1 FROM range(101, 1001) t(i)
  UNION ALL SELECT i * 10 / 1 FROM range(101, 2000) t(i)
), g AS (SELECT brand, vendor, count(*) AS total FROM k GROUP BY brand, vendor)
SELECT g.brand, g.vendor, edges.e AS edge_km,
       (SELECT count(*) FROM k WHERE k.brand = g.brand AND k.vendor = g.vendor AND k.d <= edges.e * (1 + 1e-9))
       / g.total AS cdf
FROM g CROSS JOIN edges
"""

SUBNET_OCCUPANCY_SQL = """
WITH s AS (SELECT brand, subnet, count(DISTINCT ip) AS addresses FROM attributed_pings GROUP BY brand, subnet)
SELECT brand, count(*) AS subnets, count(*) FILTER (WHERE addresses >= 10) AS big_subnets,
       count(*) FILTER (WHERE addresses >= 10) / count(*) AS share_subnets, sum(addresses) AS addresses,
       coalesce(sum(addresses) FILTER (WHERE addresses >= 10), 0) / sum(addresses) AS share_addresses
FROM s GROUP BY brand
"""

ACTIVE_SUBNET_ROWS_SQL = """
WITH r AS (SELECT * FROM attributed_pings WHERE brand = 'Summit' AND classification IS DISTINCT FROM 'TRAVEL'),
d AS (SELECT subnet FROM r GROUP BY subnet HAVING count(DISTINCT identifier) >= 50),
m AS (SELECT subnet, identifier, avg(lat) AS mean_lat, avg(lon) AS mean_lon FROM r GROUP BY subnet, identifier)
SELECT r.identifier, r.subnet, r.lat, r.lon, m.mean_lat, m.mean_lon
FROM r JOIN d ON d.subnet = r.subnet JOIN m ON m.subnet = r.subnet AND m.identifier = r.identifier
"""

DAILY_BRAND_SHARE_SQL = """
WITH r AS (
  SELECT CASE WHEN brand IN ('Summit', 'Lakeshore', 'Metrowave', 'Ridgeway') THEN brand ELSE 'Other' END AS brand,
         DATE '1970-01-01' + CAST(round_even(epoch(try_strptime(local_date_time, '%Y-%m-%d %H:%M:%S')) / 86400, 0)
                                  AS INTEGER) AS day,
         bump_count
  FROM attributed_pings
), g AS (
  SELECT day, brand, sum(bump_count) AS bumps,
         CASE brand WHEN 'Summit' THEN 1 WHEN 'Lakeshore' THEN 2 WHEN 'Metrowave' THEN 3 WHEN 'Ridgeway' THEN 4
                    ELSE 5 END AS ord
  FROM r GROUP BY day, brand
)
SELECT day, brand, CAST(bumps AS BIGINT) AS bumps, bumps / sum(bumps) OVER (PARTITION BY day) AS share,
       sum(bumps) OVER (PARTITION BY day ORDER BY ord ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
       / sum(bumps) OVER (PARTITION BY day) AS cum_share
FROM g
"""

ERROR_HOTSPOTS_SQL = """
WITH b AS (
  SELECT brand, round_even(mm_lat, 2) AS mm_lat, round_even(mm_lon, 2) AS mm_lon
  FROM attributed_pings WHERE gps_mm_dist > 50
), c AS (SELECT brand, mm_lat, mm_lon, count(*) AS count FROM b GROUP BY brand, mm_lat, mm_lon),
t AS (SELECT brand, count(*) AS n FROM b GROUP BY brand),
r AS (
  SELECT c.brand, c.mm_lat, c.mm_lon, c.count, c.count / t.n AS share,
         row_number() OVER (PARTITION BY c.brand ORDER BY c.count DESC, c.mm_lat NULLS FIRST, c.mm_lon NULLS FIRST) AS rk
  FROM c JOIN t ON t.brand = c.brand
)
SELECT brand, CAST(rk AS INTEGER) AS rank, mm_lat, mm_lon, count, share FROM r WHERE rk <= 5
"""

# Also reads a view ``pings`` holding the rows of ``load_pings``.
ADDRESS_SHARES_SQL = """
WITH p AS (
  SELECT version, geoid,
         CASE WHEN version = 4 THEN CAST(split_part(ip, '.', 1) AS INTEGER) = 10
                   OR (CAST(split_part(ip, '.', 1) AS INTEGER) = 172
                       AND CAST(split_part(ip, '.', 2) AS INTEGER) BETWEEN 16 AND 31)
              WHEN version = 6 THEN length(split_part(ip, ':', 1)) = 4
                   AND (split_part(ip, ':', 1) LIKE 'fc%' OR split_part(ip, ':', 1) LIKE 'fd%')
              ELSE false END AS private
  FROM pings
), n AS (SELECT count(*) AS rows FROM p), m AS (SELECT count(*) AS rows FROM attributed_pings)
SELECT 'ipv6' AS measure, '' AS value, count(*) FILTER (WHERE version = 6) AS rows,
       count(*) FILTER (WHERE version = 6) / (SELECT rows FROM n) AS share FROM p
UNION ALL SELECT 'private', '', count(*) FILTER (WHERE private), count(*) FILTER (WHERE private) / (SELECT rows FROM n) FROM p
UNION ALL SELECT 'has_geoid', '', count(geoid), count(geoid) / (SELECT rows FROM n) FROM p
UNION ALL SELECT 'brand', brand, count(*), count(*) / (SELECT rows FROM m) FROM attributed_pings GROUP BY brand
UNION ALL SELECT 'classification', classification, count(*), count(*) / (SELECT rows FROM m)
FROM attributed_pings GROUP BY classification
"""

# Reads the view ``pings`` holding the rows of ``load_pings``.
SUBNET_ACTIVITY_SQL = """
SELECT subnet, count(DISTINCT identifier) AS users, count(*) AS rows
FROM pings GROUP BY subnet HAVING count(DISTINCT identifier) > 5 AND count(*) > 50
"""
