"""Measurement panel: daily speed and consumption per unit, by tract income class.

The plan is one lazy pipeline: scan and filter the tests, aggregate per unit
and UTC day (first shuffle, map-side combined), join the small unit-to-class
table (broadcast by adaptive execution when it proves small), then exact
percentiles per (date, class) from a range-partitioned sort that splits any
hot group over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netreach.functions.columns import utc_date, utc_month
from netreach.operators.ranking import average_rank, percentiles
from netreach.operators.spatial import points_in_polygons
from netreach.plans.adoption import build_tract_profile
from netreach.plans.availability import checks_table, tract_provider_counts
from netreach.sources.sinks import write_table
from netreach.sources.tables import read_table
from netreach.session import scratch_path

EXCLUDED_DATES = ("2023-02-07",)
BITS_PER_MEGABIT_BYTES = 125000  # bytes/s in one Mbit/s
GB = 1e9
QUANTILES = (0.25, 0.5, 0.75, 0.9)
QUANTILE_NAMES = ("p25", "p50", "p75", "p90")


def _not_excluded(date_col, exclude_dates: Sequence[str]):
    if not exclude_dates:
        return F.lit(True)
    return ~date_col.isin([F.lit(d).cast("date") for d in exclude_dates])


def daily_speed_of(tests: DataFrame, exclude_dates: Sequence[str] = EXCLUDED_DATES,
                   truncate: bool = True) -> DataFrame:
    """Mean Mbit/s per unit and UTC day over valid tests to measurement servers.

    Valid: at least one success, sequence below 5, a target naming an 'mlab' or
    'level3' server and a known address. Each test is truncated to whole Mbit/s
    before averaging unless ``truncate`` is False.
    """
    date = utc_date("dtime")
    keep = ((F.col("successes") != 0) & (F.col("sequence") < 5)
            & (F.col("target").contains("mlab") | F.col("target").contains("level3"))
            & (F.col("address") != "0") & _not_excluded(date, exclude_dates))
    speed = (F.expr(f"bytes_sec div {BITS_PER_MEGABIT_BYTES}") if truncate
             else F.col("bytes_sec") / BITS_PER_MEGABIT_BYTES)
    return (tests.where(F.coalesce(keep, F.lit(False)))
            .select("unit_id", date.alias("date"), speed.alias("_s"))
            .groupBy("unit_id", "date")
            .agg(F.avg("_s").alias("speed"), F.count(F.lit(1)).alias("n_tests")))


def daily_speed(spark: SparkSession, root: str) -> DataFrame:
    cols = ["unit_id", "dtime", "target", "address", "bytes_sec", "sequence", "successes"]
    return daily_speed_of(read_table(spark, root, "httpget", cols))


def daily_usage_of(usage: DataFrame, exclude_dates: Sequence[str] = EXCLUDED_DATES,
                   max_tx_gb: float = 1000.0) -> DataFrame:
    """GB per unit and UTC day, wired, Wi-Fi and total; drops days sending max_tx_gb or more."""
    date = utc_date("dtime")
    wtx, wrx = F.col("cust_wired_tx_bytes"), F.col("cust_wired_rx_bytes")
    ftx, frx = F.col("cust_wifi_tx_bytes"), F.col("cust_wifi_rx_bytes")
    per = (usage.where(_not_excluded(date, exclude_dates)).withColumn("date", date)
           .groupBy("unit_id", "date").agg(
               (F.sum(wtx) / GB).alias("wired_tx_gb"), (F.sum(wrx) / GB).alias("wired_rx_gb"),
               (F.sum(ftx) / GB).alias("wifi_tx_gb"), (F.sum(frx) / GB).alias("wifi_rx_gb"),
               (F.sum(wtx + ftx) / GB).alias("tx_gb"), (F.sum(wrx + frx) / GB).alias("rx_gb")))
    return per.where(F.col("tx_gb").isNull() | (F.col("tx_gb") < max_tx_gb))


def daily_usage(spark: SparkSession, root: str) -> DataFrame:
    return daily_usage_of(read_table(spark, root, "datausage"))


def income_classes_of(profile: DataFrame, low: float = 0.25, high: float = 0.75) -> DataFrame:
    """Class each tract by its average rank of log income over all tracts.

    The denominator counts every tract, including those without income, and a
    tract without income is 'mid'.
    """
    ranked = average_rank(profile.select("geoid", "log_mhi"), "log_mhi", "_r")
    total = profile.agg(F.count(F.lit(1)).alias("_n"))
    # attach the single-row tract count to every tract
    rows = ranked.crossJoin(F.broadcast(total))
    rank = F.col("_r") / F.col("_n")
    cls = F.when(rank < low, "low").when(rank > high, "high").otherwise("mid")
    return rows.select("geoid", "log_mhi", rank.alias("mhi_rank"), cls.alias("mhi_class"))


def income_classes(spark: SparkSession, root: str) -> DataFrame:
    return income_classes_of(build_tract_profile(spark, root))


PLACED_GEOGRAPHIES = ("tract", "blockgroup")


def units_in_tracts_of(units: DataFrame, tracts: DataFrame, cell: float | None = None) -> DataFrame:
    """Each unit in the tract polygon that strictly contains its position."""
    pts = units.where(F.col("geog_type").isin(*PLACED_GEOGRAPHIES)
                      & F.col("longitude").isNotNull() & F.col("latitude").isNotNull())
    return points_in_polygons(pts, tracts.select("geoid", "geom"), "unit_id", "longitude", "latitude",
                              "geoid", cell=cell)


def units_in_tracts(spark: SparkSession, root: str) -> DataFrame:
    return units_in_tracts_of(read_table(spark, root, "units"), read_table(spark, root, "tracts", ["geoid", "geom"]))


def unit_classes(spark: SparkSession, root: str) -> DataFrame:
    """unit_id -> mhi_class through the unit's tract."""
    return units_in_tracts(spark, root).join(income_classes(spark, root).select("geoid", "mhi_class"), "geoid")


def speed_by_income_class(spark: SparkSession, root: str) -> DataFrame:
    """Daily quartiles and 90th percentile of unit speeds per tract income class."""
    joined = daily_speed(spark, root).join(unit_classes(spark, root), "unit_id")
    q = percentiles(joined, ["date", "mhi_class"], "speed", QUANTILES, QUANTILE_NAMES, count_col="n_units")
    return q.select("date", "mhi_class", *QUANTILE_NAMES, "n_units")


def advertised_vs_measured(spark: SparkSession, root: str) -> DataFrame:
    """Median speed that the units of each tract measure, beside the top speed that providers advertise there.

    A unit's speed is the mean of its days, so each unit counts once.
    """
    units = daily_speed(spark, root).groupBy("unit_id").agg(F.avg("speed").alias("speed")).where(F.col("speed").isNotNull())
    placed = units.join(units_in_tracts(spark, root), "unit_id")
    measured = percentiles(placed, ["geoid"], "speed", [0.5], ["measured"], count_col="units")
    offers = tract_provider_counts(spark, root).select(F.col("tract").alias("geoid"), F.col("maxdowna").cast("double").alias("advertised"))
    return (measured.join(offers, "geoid", "left").join(income_classes(spark, root), "geoid", "left")
            .select("geoid", "mhi_class", "units", "measured", "advertised",
                    F.try_divide("measured", "advertised").alias("ratio")))


def usage_by_income_class(spark: SparkSession, root: str) -> DataFrame:
    """Daily percentiles of sent and received GB per income class, in long form."""
    joined = daily_usage(spark, root).join(unit_classes(spark, root), "unit_id")
    long = joined.select("date", "mhi_class", F.explode(F.array(
        F.struct(F.lit("tx_gb").alias("measure"), F.col("tx_gb").alias("v")),
        F.struct(F.lit("rx_gb").alias("measure"), F.col("rx_gb").alias("v")))).alias("m"))
    long = long.select("date", "mhi_class", "m.measure", "m.v")
    q = percentiles(long, ["date", "mhi_class", "measure"], "v", QUANTILES, QUANTILE_NAMES, count_col=None)
    groups = joined.groupBy("date", "mhi_class").agg(F.count(F.lit(1)).alias("n_units"))
    grid = groups.select("date", "mhi_class", "n_units",
                         F.explode(F.array(F.lit("tx_gb"), F.lit("rx_gb"))).alias("measure"))
    return grid.join(q, ["date", "mhi_class", "measure"], "left").select(
        "date", "mhi_class", "measure", *QUANTILE_NAMES, "n_units")


# Size of a day's sketch. The rank of a percentile read from any number of merged
# sketches is off by about 0.3 percent at this size, with 99 percent confidence.
SKETCH_SIZE = 1000


def write_speed_summaries(speeds: DataFrame, out: str) -> None:
    """Write a small summary of each day's and income class's speeds: their number and a quantile sketch.

    ``speeds`` (date, mhi_class, speed) may hold any set of whole days. Their summaries
    replace those of the same days in ``out`` and leave all others as they are, so a
    new day is added without reading earlier ones.
    """
    days = speeds.where(F.col("speed").isNotNull()).groupBy("date", "mhi_class").agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double(F.col("speed").cast("double"), SKETCH_SIZE).alias("sketch"))
    (days.repartition("date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date")
     .parquet(out))


def read_speed_summaries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("mhi_class string, n long, sketch binary, date date").parquet(path)


def period_percentiles(summaries: DataFrame, probs: Sequence[float] = QUANTILES,
                       names: Sequence[str] = QUANTILE_NAMES) -> DataFrame:
    """Approximate percentiles per month ('2023-04'), year ('2023') and income class, from daily summaries alone."""
    periods = F.array(F.date_format("date", "yyyy-MM"), F.date_format("date", "yyyy"))
    merged = summaries.select(F.explode(periods).alias("period"), "mhi_class", "n", "sketch").groupBy(
        "period", "mhi_class").agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    return merged.select("period", "mhi_class", "n", *[
        F.kll_sketch_get_quantile_double("sketch", F.lit(float(p))).alias(name) for p, name in zip(probs, names)])


def period_speed_percentiles(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Speed percentiles of all units and days of each month and year, per tract income class.

    The daily summaries are written to ``out``, or to the shared folder, and answer every
    period. They can be kept and extended with ``write_speed_summaries``.
    """
    out = out or scratch_path(spark, "speed-summaries")
    write_speed_summaries(daily_speed(spark, root).join(unit_classes(spark, root), "unit_id"), out)
    return period_percentiles(read_speed_summaries(spark, out))


CLASS_ORDER = ("low", "mid", "high")


def speed_quantiles_wide(spark: SparkSession, root: str) -> DataFrame:
    """One row per date with a column per (class, percentile), such as low_p50."""
    long = speed_by_income_class(spark, root)
    wide = long.groupBy("date").pivot("mhi_class", list(CLASS_ORDER)).agg(
        *[F.first(p).alias(p) for p in QUANTILE_NAMES])
    return wide.select("date", *[F.col(f"{c}_{p}").alias(f"{c}_{p}") for c in CLASS_ORDER for p in QUANTILE_NAMES])


def repeated_key_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose key occurs more than once."""
    dup = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_c")).where(F.col("_c") > 1)
    return dup.agg(F.coalesce(F.sum("_c"), F.lit(0)).alias("value"))


def panel_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Data checks on the panel, one row each: check, value, rows, ok."""
    http = read_table(spark, root, "httpget", ["unit_id", "dtime"])
    usage = read_table(spark, root, "datausage", ["unit_id", "dtime"])
    units = read_table(spark, root, "units")
    tracts = read_table(spark, root, "tracts", ["geoid", "median_income"])
    placed = units.where(F.col("geog_type").isin(*PLACED_GEOGRAPHIES))
    profile = build_tract_profile(spark, root)

    def check(name: str, value: DataFrame, rows: DataFrame) -> DataFrame:
        v = value.select(F.col(value.columns[0]).cast("long").alias("value"))
        r = rows.agg(F.count(F.lit(1)).alias("rows"))
        return v.crossJoin(r).select(F.lit(name).alias("check"), "value", "rows",
                                     (F.col("value") == 0).alias("ok"))

    unknown = http.join(units.select("unit_id"), "unit_id", "left_anti").agg(F.count(F.lit(1)))
    unplaced = placed.select("unit_id").join(units_in_tracts(spark, root), "unit_id", "left_anti").agg(
        F.count(F.lit(1)))
    parts = [
        check("httpget_repeated_keys", repeated_key_rows(http, ["unit_id", "dtime"]), http),
        check("datausage_repeated_keys", repeated_key_rows(usage, ["unit_id", "dtime"]), usage),
        check("httpget_unknown_units", unknown, http),
        check("units_without_tract", unplaced, units),
        check("tracts_without_income", profile.agg(F.count_if(F.col("mhi").isNull())), tracts),
        check("negative_income_sentinels", tracts.agg(F.count_if(F.col("median_income") < 0)), tracts),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- loading the panel ------------------------------------------------------------

def with_month(tests: DataFrame) -> DataFrame:
    """Rows with a time, plus month = first day of their UTC month."""
    return tests.where(F.col("dtime").isNotNull()).withColumn("month", utc_month("dtime"))


def load_measurements_of(tests: DataFrame) -> DataFrame:
    return with_month(tests)


def load_measurements(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed test rows with their month; with ``out``, written partitioned by month.

    Reloading a month replaces that month's partition only (dynamic partition
    overwrite), so loading identical input twice gives identical output.
    """
    rows = load_measurements_of(read_table(spark, root, "httpget"))
    if out is None:
        return rows
    return write_table(rows, out, partition_by=["month"], dynamic=True)


def load_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows the load leaves out (NULL time) and rows whose (unit_id, dtime) repeats."""
    tests = read_table(spark, root, "httpget", ["unit_id", "dtime"])
    nulls = tests.agg(F.count_if(F.col("unit_id").isNull() | F.col("dtime").isNull()).alias("null_key_rows"),
                      F.count(F.lit(1)).alias("rows"))
    reps = repeated_key_rows(tests.where(F.col("dtime").isNotNull()), ["unit_id", "dtime"]).withColumnRenamed(
        "value", "repeated_key_rows")
    return checks_table(nulls.crossJoin(reps), ["null_key_rows", "repeated_key_rows"])
