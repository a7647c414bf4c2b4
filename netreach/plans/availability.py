"""Provider availability: filings cleaned and rolled up to blocks and tracts.

Filing rows are keyed by a 15-digit block code (state 2, county 3, tract 6,
block 4 digits); ``block div 10^4`` is the tract and ``block div 10^13`` the
state. Every roll-up here is a group-by that Spark runs as a map-side partial
aggregate followed by a shuffle of the partial results, so a provider or tract
with a great many rows never reaches a single task as raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netreach.functions.columns import right_closed_class
from netreach.operators.labels import last_matching
from netreach.operators.ranking import percentiles
from netreach.sources.tables import read_table
from netreach.sources.sinks import write_table
from netreach.session import join_groups

SATELLITE = 60
FIRST_TERRITORY_STATE = 57  # state codes at or above this are territories
BLOCK_TO_TRACT = 10 ** 4
BLOCK_TO_STATE = 10 ** 13
TRACT_TO_STATE = 10 ** 9

FILING_COLUMNS = ["block_code", "provider_id", "dba_name", "tech_code", "consumer",
                  "max_ad_down", "max_ad_up"]


def clean_filings(raw: DataFrame, states_only: bool = True) -> DataFrame:
    """Consumer, non-satellite filings with the technology reduced to its tens digit.

    Columns: geoid (the block), provider, dba (commas removed), tech, ad_dn, ad_up.
    Rows with a NULL consumer flag, technology or block code drop.
    """
    keep = (F.col("consumer") == 1) & (F.col("tech_code") != SATELLITE)
    if states_only:
        keep = keep & (F.expr(f"block_code div {BLOCK_TO_STATE}") < FIRST_TERRITORY_STATE)
    else:
        keep = keep & F.col("block_code").isNotNull()
    return raw.where(F.coalesce(keep, F.lit(False))).select(
        F.col("block_code").alias("geoid"),
        F.col("provider_id").alias("provider"),
        F.regexp_replace("dba_name", ",", "").alias("dba"),
        F.expr("tech_code div 10").cast("int").alias("tech"),
        F.col("max_ad_down").alias("ad_dn"),
        F.col("max_ad_up").alias("ad_up"))


def load_filings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Read filings with declared types and a column subset, clean them, and
    optionally write the result (zstd Parquet, replaced atomically per run)."""
    cleaned = clean_filings(read_table(spark, root, "filings", FILING_COLUMNS))
    if out is None:
        return cleaned
    return write_table(cleaned, out, fmt="parquet")


def tract_availability_of(clean: DataFrame) -> DataFrame:
    """Per tract, the plain mean over its filed blocks of per-block scores.

    Per block: top download and upload among rows advertising more than 1 Mbit/s
    down, and counts of rows at 10, 100 and 250 down, 100 up, and fibre
    (technology 5) at 100 up. A block with no qualifying row scores 0.
    """
    dn, up = F.col("ad_dn"), F.col("ad_up")
    blocks = clean.groupBy("geoid").agg(
        F.coalesce(F.max(F.when(dn > 1, dn)), F.lit(0.0)).alias("max_dn"),
        F.coalesce(F.max(F.when(dn > 1, up)), F.lit(0.0)).alias("max_up"),
        F.count_if(dn >= 10).alias("dn10"),
        F.count_if(dn >= 100).alias("dn100"),
        F.count_if(dn >= 250).alias("dn250"),
        F.count_if(up >= 100).alias("up100"),
        F.count_if((up >= 100) & (F.col("tech") == 5)).alias("fiber_100u"))
    metrics = ["max_dn", "max_up", "dn10", "dn100", "dn250", "up100", "fiber_100u"]
    return (blocks.withColumn("tract", F.expr(f"geoid div {BLOCK_TO_TRACT}"))
            .groupBy("tract").agg(*[F.avg(m).alias(m) for m in metrics]))


def tract_availability(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    result = tract_availability_of(load_filings(spark, root))
    if out is None:
        return result
    return write_table(result, out, fmt="parquet")


# Broadband tiers as (name, down column, up column, minimum down, minimum up).
PROVIDER_TIERS = (
    ("n25a", "max_ad_down", "max_ad_up", 25.0, 3.0),
    ("n100a", "max_ad_down", "max_ad_up", 100.0, 10.0),
    ("n25c", "max_cir_down", "max_cir_up", 25.0, 3.0),
    ("n100c", "max_cir_down", "max_cir_up", 100.0, 10.0),
)


def tract_provider_counts_of(filings: DataFrame, tiers=PROVIDER_TIERS) -> DataFrame:
    """Distinct consumer providers per tract, overall and per tier, with top speeds.

    Satellite and territories are kept until the final state filter. Providers
    are first reduced to one row per (tract, provider) with tier flags, so the
    distinct counts become plain sums and no row is replicated per measure.
    """
    rows = filings.where(F.col("consumer") == 1).withColumn(
        "tract", F.expr(f"block_code div {BLOCK_TO_TRACT}"))
    rows = rows.where(F.expr(f"tract div {TRACT_TO_STATE}") < FIRST_TERRITORY_STATE)
    per_provider = rows.groupBy("tract", "provider_id").agg(
        *[F.max(F.when((F.col(d) >= lo_d) & (F.col(u) >= lo_u), 1).otherwise(0)).alias(name)
          for name, d, u, lo_d, lo_u in tiers],
        F.max("max_ad_down").alias("maxdowna"),
        F.max("max_cir_down").alias("maxdownc"))
    out = per_provider.groupBy("tract").agg(
        F.count(F.col("provider_id")).alias("nisp"),
        *[F.sum(name).cast("long").alias(name) for name, *_ in tiers],
        F.max("maxdowna").alias("maxdowna"),
        F.max("maxdownc").alias("maxdownc"))
    return out.select(
        "tract", "nisp", *[name for name, *_ in tiers],
        "maxdowna", right_closed_class("maxdowna").alias("amax_cat"),
        "maxdownc", right_closed_class("maxdownc").alias("cmax_cat"))


def tract_provider_counts(spark: SparkSession, root: str) -> DataFrame:
    cols = ["block_code", "provider_id", "consumer", "max_ad_down", "max_ad_up",
            "max_cir_down", "max_cir_up"]
    return tract_provider_counts_of(read_table(spark, root, "filings", cols))


def provider_share_by_tract_of(clean: DataFrame) -> DataFrame:
    """Per tract and provider, the share of the tract's filed blocks in which the provider files."""
    filed = clean.select(F.expr(f"geoid div {BLOCK_TO_TRACT}").alias("tract"), "geoid", "provider").distinct()
    served = filed.groupBy("tract", "provider").agg(F.count(F.lit(1)).alias("blocks"))
    providers = served.groupBy("tract").agg(F.count("provider").alias("providers"))
    blocks = filed.select("tract", "geoid").distinct().groupBy("tract").agg(F.count(F.lit(1)).alias("tract_blocks"))
    return served.join(blocks, "tract").join(providers, "tract").select(
        "tract", "provider", "blocks", "tract_blocks", (F.col("blocks") / F.col("tract_blocks")).alias("share"),
        "providers", (F.col("providers") == 1).alias("sole"))


def provider_share_by_tract(spark: SparkSession, root: str) -> DataFrame:
    return provider_share_by_tract_of(load_filings(spark, root))


def provider_summary_of(filings: DataFrame) -> DataFrame:
    """Per provider over consumer filings: rows, distinct blocks, tracts and
    technologies, top, median and mean speeds, and the most frequent name."""
    rows = filings.where(F.col("consumer") == 1)
    base = rows.groupBy("provider_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("block_code").alias("blocks"),
        F.count_distinct(F.expr(f"block_code div {BLOCK_TO_TRACT}")).alias("tracts"),
        F.count_distinct("tech_code").alias("techs"),
        F.max("max_ad_down").alias("max_down"),
        F.avg("max_ad_up").alias("mean_up"))
    names = (rows.where(F.col("dba_name").isNotNull()).groupBy("provider_id", "dba_name")
             .agg(F.count(F.lit(1)).alias("_c"))
             .groupBy("provider_id")
             .agg(F.min_by("dba_name", F.struct(-F.col("_c"), F.col("dba_name"))).alias("name")))
    med = percentiles(rows, ["provider_id"], "max_ad_down", [0.5], ["median_down"], count_col=None)
    return (base.join(names, "provider_id", "left").join(med, "provider_id", "left")
            .select("provider_id", "name", "rows", "blocks", "tracts", "techs",
                    "max_down", "median_down", "mean_up"))


def provider_summary(spark: SparkSession, root: str) -> DataFrame:
    cols = ["block_code", "provider_id", "dba_name", "tech_code", "consumer", "max_ad_down", "max_ad_up"]
    return provider_summary_of(read_table(spark, root, "filings", cols))


def filings_integrity_of(filings: DataFrame) -> DataFrame:
    """One row per data check on raw filings: check, value, rows, ok."""
    cols = filings.columns
    copies = filings.groupBy(*cols).agg(F.count(F.lit(1)).alias("_c")).agg(
        F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).alias("repeated_rows"))
    state = F.expr(f"block_code div {BLOCK_TO_STATE}")
    counts = filings.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(state >= FIRST_TERRITORY_STATE).alias("territory_rows"),
        F.count_if(F.col("tech_code") == SATELLITE).alias("satellite_rows"),
        F.count_if(F.col("consumer") == 0).alias("business_only_rows"),
        F.count_if(F.col("max_cir_down").isNull()).alias("null_contract_speed"),
        F.count_if((F.col("block_code") < 10 ** 13) | (F.col("block_code") > 10 ** 15 - 1)).alias("bad_block_code"),
        F.count_if(F.col("max_ad_up") > F.col("max_ad_down")).alias("up_above_down"))
    checks = ["repeated_rows", "territory_rows", "satellite_rows", "business_only_rows",
              "null_contract_speed", "bad_block_code", "up_above_down"]
    both = counts.crossJoin(copies)  # two single-row aggregates side by side
    return checks_table(both, checks)


def checks_table(one_row: DataFrame, checks: list[str], rows_col: str = "rows") -> DataFrame:
    """Turn a single row of named counts into (check, value, rows, ok) rows."""
    stacked = one_row.select(
        F.col(rows_col).cast("long").alias("rows"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).cast("long").alias("value"))
                            for c in checks])).alias("_c"))
    return stacked.select(F.col("_c.check").alias("check"), F.col("_c.value").alias("value"),
                          "rows", (F.col("_c.value") == 0).alias("ok"))


def filings_integrity(spark: SparkSession, root: str) -> DataFrame:
    return filings_integrity_of(read_table(spark, root, "filings"))


def speed_tier_shares_of(clean: DataFrame) -> DataFrame:
    """Share of cleaned filing rows in each advertised download class, per state."""
    per = (clean.withColumn("state", F.expr(f"geoid div {BLOCK_TO_STATE}"))
           .withColumn("speed_class", right_closed_class("ad_dn"))
           .groupBy("state", "speed_class").agg(F.count(F.lit(1)).alias("rows")))
    total = F.sum("rows").over(Window.partitionBy("state"))
    return per.select("state", "speed_class", "rows", (F.col("rows") / total).alias("share"))


def speed_tier_shares(spark: SparkSession, root: str) -> DataFrame:
    return speed_tier_shares_of(load_filings(spark, root))


def brand_footprints_of(clean: DataFrame, rules: DataFrame, order: Sequence[str]) -> DataFrame:
    """Names, providers, blocks and tracts of each brand that the trade names of cleaned filings belong to.

    ``rules`` (substring, label and the columns of ``order``) may be long; the last rule
    whose substring occurs in a name gives its brand. Filings without a name, or with one
    that no rule fits, drop. Spaces around a name don't matter.
    """
    rows = clean.withColumn("name", F.trim("dba")).where(F.col("name") != "")
    brands = last_matching(rows, "name", rules, order).where(F.col("label").isNotNull())
    return join_groups(rows, brands, ["name"]).groupBy(F.col("label").alias("brand")).agg(
        F.count_distinct("name").alias("names"), F.count_distinct("provider").alias("providers"),
        F.count_distinct("geoid").alias("blocks"),
        F.count_distinct(F.expr(f"geoid div {BLOCK_TO_TRACT}")).alias("tracts"))
