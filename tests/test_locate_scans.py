"""Scan location against a brute-force nearest-fix search over every track point."""

import datetime as dt
import random

from netreach.plans.wifi import locate_scans_of

T0 = dt.datetime(2023, 5, 1, 12, 0, 0)


def brute(scans, track, fallback, max_dt=2.0):
    fb = {s: (la, lo) for s, la, lo in fallback}
    out = {}
    for scan, t, la, lo, n in scans:
        if n <= 0:
            continue
        if la is not None and lo is not None:
            out[scan] = (la, lo, "scan")
            continue
        near = [(abs((ft - t).total_seconds()), ft, fla, flo) for ft, fla, flo in track
                if abs((ft - t).total_seconds()) < max_dt]
        if near:
            _, _, fla, flo = min(near)
            out[scan] = (fla, flo, "track")
        elif scan in fb:
            out[scan] = (*fb[scan], "fallback")
        else:
            out[scan] = (None, None, None)
    return out


def test_locate_scans_matches_brute_force(spark):
    rnd = random.Random(7)
    track = [(T0 + dt.timedelta(seconds=s), 41.0 + s / 1000, -87.0 - s / 1000) for s in range(0, 400, 3)]
    # odd rows: two fixes equally near one scan (the earlier wins), a fix exactly 2 s away (too far)
    track += [(T0 + dt.timedelta(seconds=1000), 1.0, 1.0), (T0 + dt.timedelta(seconds=1002), 2.0, 2.0),
              (T0 + dt.timedelta(seconds=2000), 3.0, 3.0)]
    scans = []
    for i in range(120):
        t = T0 + dt.timedelta(seconds=rnd.uniform(-10, 420))
        located = rnd.random() < 0.3
        scans.append((f"s{i}", t, 40.0 if located else None, -88.0 if located else None, rnd.choice([0, 1, 3])))
    scans += [("tie", T0 + dt.timedelta(seconds=1001), None, None, 2),
              ("edge", T0 + dt.timedelta(seconds=2002), None, None, 1),
              ("far", T0 + dt.timedelta(seconds=5000), None, None, 1)]
    fallback = [("edge", 9.0, 9.0)] + [(f"s{i}", 8.0, 8.0) for i in range(0, 120, 4)]
    sdf = spark.createDataFrame(scans, "scan string, time timestamp, lat double, lon double, n int")
    tdf = spark.createDataFrame(track, "time timestamp, lat double, lon double")
    fdf = spark.createDataFrame(fallback, "scan string, lat double, lon double")
    got = {r.scan: (r.lat, r.lon, r.source) for r in locate_scans_of(sdf, tdf, fdf).collect()}
    want = brute(scans, track, fallback)
    assert got == want
    assert got["tie"] == (1.0, 1.0, "track")
    assert got["edge"] == (9.0, 9.0, "fallback")
    assert got["far"] == (None, None, None)
