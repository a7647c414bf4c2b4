"""Adjusted survey gaps and the landmark localizer against brute-force versions."""

import math
import os
import re
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from netreach.plans import adoption, localizer, survey


def folders():
    root = os.environ["TEST_DATA_DIR"]
    out = [os.path.join(root, "sf0.01")]
    if os.path.isdir(os.path.join(root, "odd")):
        out.append(os.path.join(root, "odd"))
    return out


def predict(train, q, k=10):
    near = sorted((math.hypot(t.log_hhinc - q.log_hhinc, (t.age_decade - q.age_decade) * 1000.0),
                   t.serial, t.pernum, t.broadband) for t in train)[:k]
    if not near:
        return None
    zero = [y for d, _, _, y in near if d == 0]
    if zero:
        return sum(zero) / len(zero)
    return sum(y / d for d, _, _, y in near) / sum(1 / d for d, _, _, _ in near)


def rate(rows):
    w = sum(r.perwt for r in rows)
    return sum(r.broadband * r.perwt for r in rows) / w if w else None


@pytest.mark.parametrize("folder", folders(), ids=os.path.basename)
def test_knn_adjusted_gap_matches_brute_force(spark, folder):
    rows = [r for r in survey.microdata_indicators(spark, folder).collect() if r.log_hhinc is not None]
    by_metro = defaultdict(list)
    for r in rows:
        by_metro[r.met2013].append(r)
    want = {}
    for met, group in by_metro.items():
        for label, col, low, high in survey.CONTRASTS:
            lows = [r for r in group if getattr(r, col) == low]
            highs = [r for r in group if getattr(r, col) == high]
            lo, hi = rate(lows), rate(highs)
            raw = hi - lo if lo is not None and hi is not None else None
            adjusted = None
            if highs:
                scored = [(q.perwt, predict(highs, q) - q.broadband) for q in lows]
                w = sum(p for p, _ in scored)
                adjusted = sum(p * d for p, d in scored) / w if w else None
            want[(met, label)] = (raw, adjusted, len(highs), len(lows))
    got = {(r.met2013, r.contrast): (r.raw_gap, r.adjusted_gap, r.n_train, r.n_query)
           for r in survey.knn_adjusted_gap(spark, folder).collect()}
    assert set(got) == set(want)
    for key, (raw, adj, n_train, n_query) in want.items():
        g = got[key]
        assert (g[2], g[3]) == (n_train, n_query), key
        for a, b in ((g[0], raw), (g[1], adj)):
            assert (a is None) == (b is None), key
            if a is not None:
                assert a == pytest.approx(b, rel=1e-9, abs=1e-12), key


@pytest.mark.parametrize("folder", folders(), ids=os.path.basename)
def test_localizer_matches_numpy(spark, folder):
    t = pq.read_table(f"{folder}/device_pings.parquet", columns=["x", "y"]).to_pandas().dropna()
    xy = t[["x", "y"]].to_numpy(dtype=float)
    marks = np.array(localizer.LANDMARKS)
    d = np.sqrt(((xy[:, None, :] - marks[None, :, :]) ** 2).sum(axis=2))
    cov = np.cov(d.T, bias=True)
    fit = {r.target: r for r in localizer.fit_localizer(spark, folder).collect()}
    errors = {}
    for i, target in enumerate(localizer.TARGETS):
        y = xy[:, i]
        cross = ((d - d.mean(axis=0)) * (y - y.mean())[:, None]).mean(axis=0)
        w = np.linalg.solve(cov, cross)
        offset = y.mean() - d.mean(axis=0) @ w
        assert fit[target].n == len(xy)
        est = offset + d @ w
        got_est = fit[target].offset + d @ np.array(fit[target].weights)
        assert np.allclose(got_est, est, rtol=1e-7, atol=1e-3)
        errors[target] = est - y
    got = {r.axis: r for r in localizer.apply_localizer(spark, folder).collect()}
    for axis, e in errors.items():
        assert got[axis].mean_error == pytest.approx(e.mean(), abs=1e-3)
        assert got[axis].p99_abs == pytest.approx(np.quantile(np.abs(e), 0.99), rel=1e-6, abs=1e-3)
        assert got[axis].max_abs == pytest.approx(np.abs(e).max(), rel=1e-6, abs=1e-3)


@pytest.mark.parametrize("folder", folders(), ids=os.path.basename)
def test_adoption_logit_matches_newton_fit(spark, folder):
    features = list(adoption.LOGIT_FEATURES)
    rows = [r for r in adoption.adoption_availability_table(spark, folder).collect()
            if r.f_broadband is not None and all(getattr(r, f) is not None for f in features)]
    x = np.array([[1.0] + [float(getattr(r, f)) for f in features] for r in rows])
    y = np.array([r.f_broadband for r in rows], dtype=float)
    beta = np.zeros(x.shape[1])
    for _ in range(100):
        p = 1.0 / (1.0 + np.exp(-x @ beta))
        info = x.T @ (x * (p * (1 - p))[:, None])
        step = np.linalg.solve(info, x.T @ (y - p))
        beta += step
        if np.max(np.abs(step)) < 1e-12:
            break
    p = 1.0 / (1.0 + np.exp(-x @ beta))
    se = np.sqrt(np.diag(np.linalg.inv(x.T @ (x * (p * (1 - p))[:, None]))))
    got = {r.term: r for r in adoption.adoption_logit(spark, folder).collect()}
    for i, term in enumerate(["intercept"] + features):
        assert got[term].n == len(rows)
        assert got[term].coef == pytest.approx(beta[i], rel=1e-4, abs=1e-6), term
        assert got[term].std_err == pytest.approx(se[i], rel=1e-4, abs=1e-6), term


def newton_fitted(x, y):
    beta = np.zeros(x.shape[1])
    for _ in range(100):
        p = 1.0 / (1.0 + np.exp(-x @ beta))
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]), x.T @ (y - p))
        beta += step
        if np.max(np.abs(step)) < 1e-12:
            break
    return 1.0 / (1.0 + np.exp(-x @ beta))


@pytest.mark.parametrize("folder", folders(), ids=os.path.basename)
def test_compare_adoption_models_matches_newton_fits(spark, folder):
    base = adoption.model_input(spark, folder).collect()
    want = {}
    for name, feats in adoption.MODEL_SETS.items():
        rows = [r for r in base if r.f_broadband is not None and all(getattr(r, f) is not None for f in feats)]
        x = np.array([[1.0] + [float(getattr(r, f)) for f in feats] for r in rows])
        y = np.array([r.f_broadband for r in rows], dtype=float)
        want[name] = (len(rows), float(np.corrcoef(newton_fitted(x, y), y)[0, 1]))
    order = sorted(want, key=lambda m: -want[m][1])
    got = {r.model: r for r in adoption.compare_adoption_models(spark, folder).collect()}
    assert set(got) == set(want)
    for name, (n, r) in want.items():
        assert got[name].n == n, name
        assert got[name].r == pytest.approx(r, rel=1e-5, abs=1e-7), name
        assert got[name].rank == 1 + sum(1 for m in want if want[m][1] > r + 1e-9), name
    assert [m for m in order] == sorted(got, key=lambda m: (got[m].rank, -got[m].r))


def test_a_fit_for_each_group_matches_numpy(spark):
    draw, rows = np.random.default_rng(2), []
    for brand, n in (("a", 300), ("b", 40), (None, 30), ("same place", 50), ("five places", 500)):
        places = draw.uniform((300_000, 500_000), (305_000, 505_000), (n, 2)).round()
        places = {"same place": places[:1].repeat(n, 0), "five places": np.tile(places[:5], (n // 5, 1))}.get(brand, places)
        rows += [(brand, int(x), int(y)) for x, y in places]
    table = localizer.with_distances(spark.createDataFrame(rows, "brand string, x long, y long").repartition(5))
    found = {(r.brand, r.target): r for r in localizer.fit_by_group(table, ["brand"], len(localizer.LANDMARKS)).collect()}
    assert len(found) == 10
    for (brand, target), r in found.items():
        own = np.array([(x, y) for b, x, y in rows if b == brand], float)
        assert r.n == len(own)
        if brand in ("same place", "five places"):
            assert r.weights is None and r.offset is None
            continue
        d = np.array([[np.hypot(x - lx, y - ly) for lx, ly in localizer.LANDMARKS] for x, y in own])
        t = own[:, "xy".index(target)]
        w = np.linalg.solve(np.cov(d.T, bias=True), np.cov(d.T, t, bias=True)[-1, :-1])
        assert r.weights == pytest.approx(list(w), rel=1e-5)
        assert r.offset == pytest.approx(t.mean() - d.mean(0) @ w, rel=1e-5)


@pytest.mark.parametrize("folder", folders(), ids=os.path.basename)
def test_brands_are_fitted_on_odd_days_and_tested_on_even_ones(spark, folder):
    from netreach.plans import ipgeo

    rows = [(r.brand, r.x, r.y, int(r.local_date_time[8:10])) for r in ipgeo.attributed(spark, folder, extra=["x", "y"]).collect()
            if r.x is not None and r.y is not None and re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", r.local_date_time)]
    found = {(r.brand, r.target): r for r in localizer.localizer_by_brand(spark, folder).collect()}
    assert {brand for brand, _ in found} == {r[0] for r in rows}
    away = lambda x, y: [math.hypot(x - lx, y - ly) for lx, ly in localizer.LANDMARKS]
    for (brand, target), r in found.items():
        test = [row for row in rows if row[0] == brand and row[3] % 2 == 0]
        assert (r.n, r.n_test) == (sum(1 for row in rows if row[0] == brand) - len(test), len(test))
        if r.weights is not None and test:
            errors = [abs(r.offset + np.dot(away(x, y), r.weights) - (x if target == "x" else y)) for _, x, y, _ in test]
            assert r.p99_abs == pytest.approx(np.percentile(errors, 99), rel=1e-4)


def test_models_of_a_constant_rate_have_no_correlation(spark):
    rows = spark.createDataFrame([(0.5, float(i), float(i * i % 7)) for i in range(20)], "rate double, a double, b double")
    found = adoption.compare_models(rows, "rate", {"one": ("a",), "two": ("a", "b")}).collect()
    assert sorted((r.model, r.n, r.r) for r in found) == [("one", 20, None), ("two", 20, None)]


def test_correlation_with_a_constant_column_is_null(spark):
    rows = spark.createDataFrame([(float(i), 1.0, -2.0 * i) for i in range(9)], "a double, b double, c double")
    found = {(r.a, r.b): r.r for r in adoption.correlation_matrix(rows, ["a", "b", "c"]).collect()}
    assert found["a", "c"] == -1 and found["a", "a"] == 1
    assert found["a", "b"] is None and found["b", "b"] is None and found["c", "b"] is None
