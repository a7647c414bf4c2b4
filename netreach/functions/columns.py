"""Small column expressions shared by the jobs.

Every helper returns a ``Column`` built from Spark built-ins, so it stays in
whole-stage code generation and does not depend on the session time zone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session zone."""
    secs = F.unix_seconds(col(ts))
    return F.date_from_unix_date(F.floor(secs / SECONDS_PER_DAY).cast("int"))


def utc_month(ts: str | Column) -> Column:
    """First day of the UTC month of an instant."""
    return F.trunc(utc_date(ts), "month")


def utc_wall_clock(ts: str | Column) -> Column:
    """The instant as a zone-less UTC wall-clock time (``timestamp_ntz``)."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(col(ts)),
                          F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def local_wall_clock(ts: str | Column, zone: str) -> Column:
    """The instant as wall-clock time in ``zone`` (daylight saving applied)."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall_clock(ts))


def round_half_even(c: str | Column, places: int) -> Column:
    """Scale, round half to even in binary, and scale back (NumPy's rule)."""
    scale = float(10 ** places)
    return F.rint(col(c) * scale) / scale


def safe_log(c: str | Column) -> Column:
    """Natural log, NULL at or below zero and for NULL input."""
    c = col(c)
    return F.when(c > 0, F.log(c.cast("double")))


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def weighted_mean(x: str | Column, w: str | Column, universe: Column | None = None,
                  nulls: str = "zero") -> Column:
    """sum(x*w)/sum(w) over rows of ``universe`` as an aggregate expression.

    ``nulls="zero"`` keeps the weight of a NULL ``x`` in the denominator, so a
    missing answer counts as 0; ``nulls="skip"`` drops such rows from both sums.
    """
    x, w = col(x).cast("double"), col(w).cast("double")
    keep = F.lit(True) if universe is None else universe
    num = F.sum(F.when(keep, x * w))
    if nulls == "zero":
        den = F.sum(F.when(keep, w))
    elif nulls == "skip":
        den = F.sum(F.when(keep & x.isNotNull(), w))
    else:
        raise ValueError("nulls must be 'zero' or 'skip'")
    # a universe with weights but only NULL answers has rate 0, not NULL
    num = F.when(den.isNotNull(), F.coalesce(num, F.lit(0.0)))
    return F.try_divide(num, den)


# Right-closed speed classes in Mbit/s: class 1 is [0, 0.5], class k is
# (edge k-1, edge k]; values above the last edge, below 0 or NULL get NULL.
SPEED_CLASS_EDGES = (0.0, 0.5, 1.0, 2.0, 5.0, 25.0, 100.0, 500.0, 1000.0)


def right_closed_class(c: str | Column, edges: Sequence[float] = SPEED_CLASS_EDGES) -> Column:
    """Bin index of a value on right-closed edges, the first bin closed on both sides."""
    c = col(c)
    expr = None
    for k in range(len(edges) - 1, 0, -1):
        cond = c <= edges[k]
        expr = F.when(cond, F.lit(k)) if expr is None else F.when(cond, F.lit(k)).otherwise(expr)
    return F.when((c >= edges[0]) & (c <= edges[-1]), expr).cast("int")


def any_equal(cols: Sequence[str | Column], value) -> Column:
    """True when any column equals ``value``; NULLs count as not equal."""
    out = F.lit(False)
    for c in cols:
        out = out | F.coalesce(col(c) == value, F.lit(False))
    return out


def flag(cond: Column) -> Column:
    """1 if ``cond`` holds, 0 otherwise (NULL counts as not holding)."""
    return F.when(F.coalesce(cond, F.lit(False)), 1).otherwise(0)
