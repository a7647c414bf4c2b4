"""Adoption: tract demographics joined with availability, models and correlations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netreach.functions.columns import ratio, round_half_even, safe_log
from netreach.plans import availability as av
from netreach.sources.features import write_features
from netreach.sources.sinks import write_table
from netreach.sources.tables import read_table
from netreach.session import save_table


def _nonneg(c):
    return F.when(c >= 0, c)


def tract_profile_of(tracts: DataFrame) -> DataFrame:
    """Typed adoption profile: fractions to 3 places, log income to 2, access gaps.

    Negative income sentinels become NULL, and so does any negative rate.
    """
    mhi = F.when(F.col("median_income") >= 0, F.col("median_income"))

    def rate(n, d):
        return _nonneg(round_half_even(ratio(n, d), 3))

    return tracts.select(
        "geoid", "name", "place", "population", "households",
        mhi.alias("mhi"),
        round_half_even(safe_log(mhi), 2).alias("log_mhi"),
        rate("n_broadband", "households").alias("f_broadband"),
        rate("n_computer", "households").alias("f_computer"),
        rate("n_ba", "adults_25").alias("f_ba"),
        rate("n_black", "population").alias("f_black"),
        rate("n_hispanic", "population").alias("f_hispanic"),
        (F.col("households") - F.col("n_broadband")).alias("hh_no_broadband"),
        _nonneg(1 - ratio("children_no_internet", "children")).alias("children_access"))


PROFILE_COLUMNS = ["geoid", "name", "place", "population", "households", "n_broadband", "n_computer",
                   "adults_25", "n_ba", "n_black", "n_hispanic", "children", "children_no_internet",
                   "median_income"]


def build_tract_profile(spark: SparkSession, root: str) -> DataFrame:
    return tract_profile_of(read_table(spark, root, "tracts", PROFILE_COLUMNS))


def analysis_table_of(profile: DataFrame, providers: DataFrame, availability: DataFrame) -> DataFrame:
    """Every tract once, with provider counts and availability metrics (NULL when unfiled)."""
    p = providers.select(F.col("tract").alias("geoid"), "nisp", "n25a", "n100a", "maxdowna")
    a = availability.select(F.col("tract").alias("geoid"), "max_dn", "dn100", "fiber_100u")
    return (profile.join(p, "geoid", "left").join(a, "geoid", "left")
            .select("geoid", "place", "households", "f_broadband", "log_mhi", "f_ba", "nisp", "n25a",
                    "n100a", "maxdowna", "max_dn", "dn100", "fiber_100u"))


def adoption_availability_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    result = analysis_table_of(build_tract_profile(spark, root), av.tract_provider_counts(spark, root),
                               av.tract_availability(spark, root))
    if out is None:
        return result
    return write_table(result, out)


def tracts_lost_by_join(spark: SparkSession, root: str) -> DataFrame:
    """Filed tracts that the analysis table drops because they are not in ``tracts``."""
    tracts = read_table(spark, root, "tracts", ["geoid"])
    filed = av.tract_provider_counts(spark, root).select(F.col("tract").alias("geoid"))
    return filed.join(tracts, "geoid", "left_anti")


def place_rollup_of(table: DataFrame, tracts: DataFrame) -> DataFrame:
    """Per place: summed counts, ratios of sums and plain means of providers and log income."""
    counts = tracts.select("geoid", "population", "n_broadband", "n_computer", "n_ba", "adults_25")
    rows = table.where(F.col("place").isNotNull()).join(counts, "geoid", "left")
    agg = rows.groupBy("place").agg(
        F.count(F.lit(1)).alias("n_tracts"),
        *[F.sum(c).alias(c) for c in ["population", "households", "n_broadband", "n_computer", "n_ba",
                                      "adults_25"]],
        F.avg("nisp").alias("mean_nisp"),
        F.avg("log_mhi").alias("mean_log_mhi"))
    return agg.select(
        "place", "n_tracts", "population", "households", "n_broadband", "n_computer",
        ratio("n_broadband", "households").alias("f_broadband"),
        ratio("n_computer", "households").alias("f_computer"),
        ratio("n_ba", "adults_25").alias("f_ba"),
        "mean_nisp", "mean_log_mhi")


def place_rollup(spark: SparkSession, root: str) -> DataFrame:
    return place_rollup_of(adoption_availability_table(spark, root), read_table(spark, root, "tracts"))


# --- correlations --------------------------------------------------------------

CORRELATION_COLUMNS = ("f_broadband", "log_mhi", "f_ba", "f_black", "f_hispanic", "nisp", "max_dn", "dn100")


def pearson(a: Column, b: Column) -> Column:
    """Correlation of two columns over the rows where both are present; NULL for under two rows or a constant column."""
    den = F.sqrt(F.regr_sxx(b, a) * F.regr_syy(b, a))
    return _bounded(F.when((F.regr_count(b, a) >= 2) & (den > 0), F.regr_sxy(b, a) / den))


def _bounded(r: Column) -> Column:
    """``r`` without the rounding errors beyond 1 and -1; NULL stays, which ``least`` and ``greatest`` would pass over."""
    return F.when(r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r and pair count for every ordered column pair, in one aggregation.

    Each pair uses only rows where both values are present; r is NULL when
    fewer than two such rows exist or either column is constant on them.
    """
    cols = list(cols)
    aggs = []
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    for i, j in pairs:
        a, b = F.col(cols[i]).cast("double"), F.col(cols[j]).cast("double")
        aggs += [F.regr_count(b, a).alias(f"n_{i}_{j}"), F.regr_sxx(b, a).alias(f"sxx_{i}_{j}"),
                 F.regr_syy(b, a).alias(f"syy_{i}_{j}"), F.regr_sxy(b, a).alias(f"sxy_{i}_{j}")]
    one = df.agg(*aggs)
    entries = []
    for i, j in pairs:
        n = F.col(f"n_{i}_{j}")
        den = F.sqrt(F.col(f"sxx_{i}_{j}") * F.col(f"syy_{i}_{j}"))
        r = F.when((n >= 2) & (den > 0), F.col(f"sxy_{i}_{j}") / den)
        if i == j:
            r = F.when(r.isNotNull(), F.lit(1.0))
        else:
            r = _bounded(r)
        entries.append(F.struct(F.lit(cols[i]).alias("a"), F.lit(cols[j]).alias("b"), n.alias("n"), r.alias("r")))
        if i != j:
            entries.append(F.struct(F.lit(cols[j]).alias("a"), F.lit(cols[i]).alias("b"), n.alias("n"),
                                    r.alias("r")))
    return one.select(F.explode(F.array(*entries)).alias("e")).select(
        "e.a", "e.b", F.col("e.n").cast("long").alias("n"), "e.r")


def correlation_input(spark: SparkSession, root: str) -> DataFrame:
    table = adoption_availability_table(spark, root)
    extra = build_tract_profile(spark, root).select("geoid", "f_black", "f_hispanic")
    return table.join(extra, "geoid", "left")


def tract_correlations(spark: SparkSession, root: str, cols: Sequence[str] = CORRELATION_COLUMNS) -> DataFrame:
    return correlation_matrix(correlation_input(spark, root), cols)


def rank_correlates_of(corr: DataFrame, target: str = "f_broadband", absolute: bool = True) -> DataFrame:
    """Columns ordered by their correlation with ``target``; NULL r ranks last."""
    rows = corr.where((F.col("b") == target) & (F.col("a") != target))
    key = F.abs("r") if absolute else F.col("r")
    w = Window.orderBy(key.desc_nulls_last())  # one row per column: a handful of rows
    return rows.select(F.col("a").alias("column"), "r", F.rank().over(w).cast("int").alias("rank"))


def rank_correlates(spark: SparkSession, root: str, absolute: bool = True) -> DataFrame:
    return rank_correlates_of(tract_correlations(spark, root), absolute=absolute)


# --- fractional logit -------------------------------------------------------------

LOGIT_FEATURES = ("log_mhi", "f_ba", "nisp", "max_dn")


def model_input(spark: SparkSession, root: str) -> DataFrame:
    return correlation_input(spark, root)


def fractional_logit(df: DataFrame, y: str, features: Sequence[str]):
    """Fit an unweighted logit of a rate in [0, 1] by iteratively reweighted least squares.

    Spark ML's binomial GLM accepts fractional labels; each iteration is one
    distributed pass that sums a small Gram matrix. Returns (model, rows used).
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GeneralizedLinearRegression

    features = list(features)
    rows = df.where(F.col(y).isNotNull())
    for f in features:
        rows = rows.where(F.col(f).isNotNull())
    rows = rows.select(F.col(y).cast("double").alias("_y"), *[F.col(f).cast("double").alias(f) for f in features])
    data = VectorAssembler(inputCols=features, outputCol="_x").transform(rows)
    glm = GeneralizedLinearRegression(family="binomial", link="logit", labelCol="_y", featuresCol="_x",
                                      fitIntercept=True, maxIter=100, tol=1e-12, regParam=0.0)
    model = glm.fit(data)
    return model, data


def adoption_logit(spark: SparkSession, root: str, features: Sequence[str] = LOGIT_FEATURES) -> DataFrame:
    """Coefficients and model-based standard errors of the fractional logit."""
    model, data = fractional_logit(model_input(spark, root), "f_broadband", features)
    summary = model.summary
    coefs = list(model.coefficients) + [model.intercept]
    ses = list(summary.coefficientStandardErrors)
    names = list(features) + ["intercept"]
    n = summary.numInstances
    rows = [(t, float(c), float(s), float(c / s) if s else None, int(n)) for t, c, s in zip(names, coefs, ses)]
    return data.sparkSession.createDataFrame(rows, "term string, coef double, std_err double, z double, n bigint")


MODEL_SETS: Mapping[str, tuple[str, ...]] = {
    "income": ("log_mhi",),
    "education": ("f_ba",),
    "availability": ("nisp", "max_dn"),
    "demo": ("log_mhi", "f_ba", "f_black"),
    "all": ("log_mhi", "f_ba", "f_black", "nisp", "max_dn"),
}


def compare_adoption_models(spark: SparkSession, root: str,
                            sets: Mapping[str, Sequence[str]] = MODEL_SETS) -> DataFrame:
    """Fit each feature set and rank the sets by corr(fitted rate, observed rate)."""
    return compare_models(model_input(spark, root), "f_broadband", sets)


def compare_models(df: DataFrame, y: str, sets: Mapping[str, Sequence[str]]) -> DataFrame:
    """Each feature set's rows used, correlation of its fitted with the observed rate, and rank by it.

    The rows are saved once, as every fit reads them several times.
    """
    base = save_table(df.select(y, *{f: None for feats in sets.values() for f in feats}), "model-input")
    parts = []
    for name, feats in sets.items():
        model, data = fractional_logit(base, y, feats)
        fitted = model.transform(data)
        parts.append(fitted.agg(F.lit(name).alias("model"), F.count(F.lit(1)).alias("n"),
                                pearson(F.col("prediction"), F.col("_y")).alias("r")))
    allp = parts[0]
    for p in parts[1:]:
        allp = allp.unionByName(p)
    w = Window.orderBy(F.col("r").desc_nulls_last())  # one row per model
    return allp.select("model", F.col("n").cast("long").alias("n"), "r", F.rank().over(w).cast("int").alias("rank"))


# --- feature export -------------------------------------------------------------------

def export_tract_features(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Tract features per place slug; with ``out``, one GeoJSON collection file per slug."""
    table = adoption_availability_table(spark, root).where(F.col("place").isNotNull())
    shapes = read_table(spark, root, "tracts", ["geoid", "geom"])
    rows = table.join(shapes, "geoid", "inner").withColumn(
        "slug", F.regexp_replace(F.lower("place"), " ", "_"))
    if out is not None:
        write_features(rows, out, ["geoid", "f_broadband", "log_mhi", "nisp", "max_dn"], ["geoid"], by=["slug"])
    return rows.select("slug", "geoid", "f_broadband", "log_mhi", "nisp", "max_dn")
