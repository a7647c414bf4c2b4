"""Exact nearest-neighbour regression against a brute-force search over every training row."""

import math
import os

import pytest

from netreach.plans import survey


def folders():
    root = os.environ["TEST_DATA_DIR"]
    out = [os.path.join(root, "sf0.01")]
    if os.path.isdir(os.path.join(root, "odd")):
        out.append(os.path.join(root, "odd"))
    return out


def brute(rows, k=10):
    train = [r for r in rows if r.blk == "Non-Black" and r.log_hhinc is not None and r.broadband is not None]
    out = {}
    for q in rows:
        if q.blk != "Black" or q.log_hhinc is None:
            continue
        cands = []
        for t in train:
            if t.met2013 != q.met2013:
                continue
            d = math.hypot(t.log_hhinc - q.log_hhinc, (t.age_decade - q.age_decade) * 1000.0)
            cands.append((d, t.serial, t.pernum, t.broadband))
        if not cands:
            continue
        near = sorted(cands)[:k]
        zero = [y for d, _, _, y in near if d == 0]
        if zero:
            out[(q.serial, q.pernum)] = sum(zero) / len(zero)
        else:
            out[(q.serial, q.pernum)] = sum(y / d for d, _, _, y in near) / sum(1 / d for d, _, _, _ in near)
    return out


@pytest.mark.parametrize("folder", folders(), ids=os.path.basename)
def test_knn_regress_matches_brute_force(spark, folder):
    rows = survey.microdata_indicators(spark, folder).select(
        "serial", "pernum", "met2013", "blk", "log_hhinc", "age_decade", "broadband").collect()
    want = brute(rows)
    got = {(r.serial, r.pernum): r.prediction for r in survey.knn_regress_query(spark, folder).collect()}
    assert set(got) == set(want)
    bad = {key: (got[key], want[key]) for key in want if not math.isclose(got[key], want[key], rel_tol=1e-9,
                                                                         abs_tol=1e-12)}
    assert not bad, list(bad.items())[:5]
