"""Linear position estimates from distances to fixed landmarks.

The fit needs only the means, the covariance of the distance vectors and
their cross-covariance with each target. Those are sums of products, so one
aggregation pass gathers them (a small k x k matrix, whatever the number of
rows), and a k x k solve on the driver gives the weights. Applying the model
is a dot product per row with the weights as literals.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netreach.operators.ranking import percentiles
from netreach.plans.ipgeo import attributed, wall_clock
from netreach.session import save_table
from netreach.sources.tables import read_table

# Landmark positions in projected metres, in order.
LANDMARKS = ((300000.0, 500000.0), (305000.0, 500000.0), (300000.0, 505000.0), (305000.0, 505000.0),
             (302500.0, 502500.0))
TARGETS = ("x", "y")


def with_distances(df: DataFrame, landmarks: Sequence[tuple[float, float]] = LANDMARKS,
                   x: str = "x", y: str = "y") -> DataFrame:
    """Add ``d`` = array of Euclidean distances from (x, y) to each landmark."""
    d = F.array(*[F.hypot(F.col(x) - lx, F.col(y) - ly) for lx, ly in landmarks])
    return df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).withColumn("d", d)


def fit_linear_map(df: DataFrame, k: int, targets: Sequence[str] = TARGETS) -> tuple[dict, int, np.ndarray]:
    """Solve C w = c per target from one pass of sums (covariances with divisor n).

    Returns ({target: (weights, offset)}, n, C).
    """
    d = [F.col("d")[i] for i in range(k)]
    # first pass: means; second pass: sums of centred products (numerically stable)
    m = df.agg(F.count(F.lit(1)).alias("n"), *[F.avg(d[i]).alias(f"s{i}") for i in range(k)],
               *[F.avg(F.col(t).cast("double")).alias(f"t_{t}") for t in targets]).first()
    n = int(m["n"])
    if n == 0:
        return {t: (np.full(k, np.nan), float("nan")) for t in targets}, 0, np.full((k, k), np.nan)
    mean_d = np.array([m[f"s{i}"] for i in range(k)])
    cd = [d[i] - float(mean_d[i]) for i in range(k)]
    ct = {t: F.col(t).cast("double") - float(m[f"t_{t}"]) for t in targets}
    aggs = [F.sum(cd[i] * cd[j]).alias(f"p{i}_{j}") for i in range(k) for j in range(i, k)]
    aggs += [F.sum(cd[i] * ct[t]).alias(f"q{i}_{t}") for i in range(k) for t in targets]
    r = df.agg(*aggs).first()
    cov = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            cov[i, j] = cov[j, i] = r[f"p{i}_{j}"] / n
    model = {}
    for t in targets:
        mean_t = float(m[f"t_{t}"])
        cross = np.array([r[f"q{i}_{t}"] / n for i in range(k)])
        w = np.linalg.solve(cov, cross)
        model[t] = (w, float(mean_t - mean_d @ w))
    return model, n, cov


# A covariance whose least eigenvalue is below this share of the greatest can't be told from a singular one.
LEAST_EIGENVALUE = 1e-13


def _solve(k: int, n_targets: int):
    """Weights for each target from a group's covariances, one matrix for each row; null if it is singular."""
    @F.pandas_udf("array<array<double>>")
    def of(covariances: pd.Series) -> pd.Series:
        def weights(flat: np.ndarray) -> list[np.ndarray] | None:
            cov, cross = np.split(np.array(flat, float), [k * k])
            cov, cross = cov.reshape(k, k), cross.reshape(n_targets, k)
            if not np.isfinite(cov).all() or not np.isfinite(cross).all():
                return None
            values = np.linalg.eigvalsh(cov)
            return list(np.linalg.solve(cov, cross.T).T) if values[0] > LEAST_EIGENVALUE * values[-1] else None
        return pd.Series([weights(flat) for flat in covariances], dtype=object)
    return of


def fit_by_group(df: DataFrame, by: Sequence[str], k: int, targets: Sequence[str] = TARGETS) -> DataFrame:
    """(*by, target, weights, offset, n): a linear map of its own for each group, from one pass over the rows.

    Each group's means and covariances are sums that partial aggregates merge, so a
    group may hold any share of the rows, and only a small matrix is left of it to
    solve. A group whose distances don't determine the weights has null ones.
    """
    d = [F.col("d")[i] for i in range(k)]
    t = [F.col(name).cast("double") for name in targets]
    pair = lambda i, j: f"c{min(i, j)}_{max(i, j)}"
    sums = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.array(*map(F.avg, d)).alias("mean_d"), F.array(*map(F.avg, t)).alias("mean_t"),
        *[F.covar_pop(d[i], d[j]).alias(pair(i, j)) for i in range(k) for j in range(i, k)],
        *[F.covar_pop(d[i], t[j]).alias(f"t{j}_{i}") for j in range(len(t)) for i in range(k)])
    flat = F.array(*[pair(i, j) for i in range(k) for j in range(k)], *[f"t{j}_{i}" for j in range(len(t)) for i in range(k)])
    fits = sums.select(*by, "n", "mean_d", "mean_t", _solve(k, len(t))(flat).alias("w"))
    rows = fits.select("*", F.explode(F.array(*[F.struct(F.lit(name).alias("target"), F.col("w")[i].alias("weights"),
                                                         F.col("mean_t")[i].alias("mean")) for i, name in enumerate(targets)]))
                       .alias("m"))
    return rows.select(*by, "m.target", "m.weights", (F.col("m.mean") - _dot("mean_d", "m.weights")).alias("offset"), "n")


def _dot(a: str, b: str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def localizer_by_brand(spark: SparkSession, root: str) -> DataFrame:
    """A map from landmark distances to position for each brand, fitted on odd days and tested on even ones.

    p99_abs is the interpolated 99th percentile of the absolute error in metres on the
    days that the fit hasn't seen.
    """
    rows = with_distances(attributed(spark, root, extra=["x", "y"])).withColumn(
        "day", F.dayofmonth(wall_clock(F.col("local_date_time")))).where(F.col("day").isNotNull())
    odd = F.col("day") % 2 == 1
    counts = rows.groupBy("brand").agg(F.count_if(odd).alias("n"), F.count_if(~odd).alias("n_test"))
    fits = save_table(fit_by_group(rows.where(odd), ["brand"], len(LANDMARKS)), "brand-fits").drop("n")
    truth = F.element_at(F.create_map(*[c for t in TARGETS for c in (F.lit(t), F.col(t).cast("double"))]), F.col("target"))
    tested = rows.where(~odd).join(fits.where(F.col("weights").isNotNull()), "brand").select(
        "brand", "target", F.abs(F.col("offset") + _dot("d", "weights") - truth).alias("error"))
    p99 = percentiles(tested, ["brand", "target"], "error", [0.99], ["p99_abs"], count_col=None)
    each = counts.select("*", F.explode(F.array(*map(F.lit, TARGETS))).alias("target"))
    return each.join(fits, ["brand", "target"], "left").join(p99, ["brand", "target"], "left").select(
        "brand", "target", "weights", "offset", "n", "n_test", "p99_abs")


def localizer_input(spark: SparkSession, root: str) -> DataFrame:
    return with_distances(read_table(spark, root, "device_pings", ["identifier", "local_date_time", "x", "y"]))


def fit_localizer(spark: SparkSession, root: str) -> DataFrame:
    """One row per target with the landmark weights (in landmark order), offset and rows used."""
    model, n, _ = fit_linear_map(localizer_input(spark, root), len(LANDMARKS))
    rows = [(t, [float(v) for v in w], float(off), n) for t, (w, off) in model.items()]
    return spark.createDataFrame(rows, "target string, weights array<double>, offset double, n bigint")


def apply_model(df: DataFrame, model: dict) -> DataFrame:
    """Add est_<t> and err_<t> = estimate - target for each target."""
    out = df
    for t, (w, off) in model.items():
        est = F.lit(float(off))
        for i, wi in enumerate(w):
            est = est + F.lit(float(wi)) * F.col("d")[i]
        out = out.withColumn(f"est_{t}", est).withColumn(f"err_{t}", F.col(f"est_{t}") - F.col(t))
    return out


def apply_localizer(spark: SparkSession, root: str) -> DataFrame:
    """Per axis: mean error, interpolated 99th percentile and maximum of the absolute error."""
    rows = localizer_input(spark, root)
    model, _, _ = fit_linear_map(rows, len(LANDMARKS))
    scored = apply_model(rows, model)
    long = scored.select(F.explode(F.array(*[
        F.struct(F.lit(t).alias("axis"), F.col(f"err_{t}").alias("e")) for t in model])).alias("_a")).select(
        "_a.axis", "_a.e", F.abs("_a.e").alias("ae"))
    stats = long.groupBy("axis").agg(F.avg("e").alias("mean_error"), F.max("ae").alias("max_abs"))
    p99 = percentiles(long, ["axis"], "ae", [0.99], ["p99_abs"], count_col=None)
    return stats.join(p99, "axis", "left").select("axis", "mean_error", "p99_abs", "max_abs")


def localizer_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Mahalanobis chi-square of each distance vector under the fitted mean and covariance."""
    rows = localizer_input(spark, root)
    k = len(LANDMARKS)
    model, n, cov = fit_linear_map(rows, k)
    means = rows.agg(*[F.avg(F.col("d")[i]).alias(f"m{i}") for i in range(k)]).first()
    inv = np.linalg.pinv(cov)
    centred = [F.col("d")[i] - float(means[f"m{i}"]) for i in range(k)]
    chi2 = F.lit(0.0)
    for i in range(k):
        for j in range(k):
            chi2 = chi2 + F.lit(float(inv[i, j])) * centred[i] * centred[j]
    return rows.select("identifier", "local_date_time", "x", "y", chi2.alias("chi2"),
                       F.lit(k).alias("dof"))
