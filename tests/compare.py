"""Order-free, tolerance-aware comparison of a Spark result with DuckDB rows."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np

TABLES = ["tracts", "filings", "units", "httpget", "datausage", "device_pings", "netblocks",
          "ap_sightings", "cps_people", "ipums_people", "shaping_log", "meeting_qos", "streets"]


def duck_connection(folder: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (float, np.floating)):
        return None if math.isnan(float(v)) else float(v)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def close(a, b, rel: float = 1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel) for x, y in zip(a, b))
    return a == b


def _key(x):
    if x is None:
        return (0, "")
    if isinstance(x, float):
        return (1, "%.6e" % x)
    return (1, str(x))


def sort_key(row):
    return tuple(_key(x) for x in row)


def spark_rows(df):
    cols = df.columns
    return cols, [tuple(norm(r[c]) for c in cols) for r in df.collect()]


def duck_rows(con, sql: str):
    rel = con.execute(sql)
    return [d[0] for d in rel.description], [tuple(norm(x) for x in r) for r in rel.fetchall()]


def assert_same_rows(got_cols, got, want_cols, want, rel: float = 1e-6):
    assert got_cols == want_cols
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    got, want = sorted(got, key=sort_key), sorted(want, key=sort_key)
    bad = [(a, b) for a, b in zip(got, want) if not close(a, b, rel)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
