"""Exact positions, ranks and percentiles within groups, safe under key skew.

A window ``row_number() OVER (PARTITION BY g ORDER BY v)`` sorts each group in a
single task, so one hot group (a carrier-NAT subnet, a big provider) becomes one
huge task. ``positions_in_groups`` instead range-partitions on (group, order
keys): Spark samples the keys, so a hot group is split over many partitions.
Each partition is sorted locally; the position of a row is the number of its
group's rows in earlier partitions plus its offset inside its own partition.
The per-(partition, group) counts are a small table, so only that table is
windowed. No group is ever gathered in one task or on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netreach.session import save_table


def _as_sort(c: str | Column) -> Column:
    return F.col(c).asc_nulls_last() if isinstance(c, str) else c


def _name(c: str | Column) -> str:
    return c if isinstance(c, str) else None


def positions_in_groups(df: DataFrame, group_cols: Sequence[str], order: Sequence[str | Column],
                        pos_col: str = "pos", count_col: str | None = None) -> DataFrame:
    """Add ``pos_col`` = 1-based position of each row in its group's order.

    ``order`` should make the order total for the columns the caller keeps, so
    that equal-keyed rows are interchangeable. Optionally adds the group size.

    The partitioned rows are saved once. Range bounds are sampled, so partitioning
    them again for the counts could cut elsewhere and give wrong positions.
    """
    group_cols = list(group_cols)
    sort_keys = [F.col(g).asc_nulls_last() for g in group_cols] + [_as_sort(o) for o in order]
    tagged = save_table(df.repartitionByRange(*sort_keys)
                        .sortWithinPartitions(*sort_keys)
                        .withColumn("_pid", F.spark_partition_id())
                        .withColumn("_mid", F.monotonically_increasing_id()), "positions")
    spans = tagged.groupBy("_pid", *group_cols).agg(F.min("_mid").alias("_first"),
                                                     F.count(F.lit(1)).alias("_cnt"))
    by_group = Window.partitionBy(*group_cols).orderBy("_pid")
    spans = spans.withColumn(
        "_before", F.coalesce(F.sum("_cnt").over(by_group.rowsBetween(Window.unboundedPreceding, -1)),
                              F.lit(0)))
    if count_col:
        spans = spans.withColumn(count_col, F.sum("_cnt").over(Window.partitionBy(*group_cols)))
    # rename the span keys so the self-join is unambiguous
    renamed = [f"_g{i}" for i in range(len(group_cols))]
    spans = spans.select(F.col("_pid").alias("_spid"), *[F.col(g).alias(r) for g, r in zip(group_cols, renamed)],
                         "_first", "_before", *([count_col] if count_col else []))
    cond = [F.col("_pid") == F.col("_spid")] + [F.col(g).eqNullSafe(F.col(r)) for g, r in zip(group_cols, renamed)]
    keep = [c for c in tagged.columns if c not in ("_pid", "_mid")]
    extra = [count_col] if count_col else []
    out = tagged.join(spans, cond, "inner").select(
        *keep, *extra, (F.col("_before") + F.col("_mid") - F.col("_first") + 1).alias(pos_col))
    return out


def _running_counts(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add ``_last``, the sum of ``_c`` up to each ``_v`` in its group, and ``_n``, the group's sum.

    The sum runs within each range partition; what lies in the partitions before is
    added from one row per (partition, group).
    """
    keys = [F.col(g).asc_nulls_last() for g in group_cols] + [F.col("_v").asc()]
    parts = save_table(counts.repartitionByRange(*keys).withColumn("_pid", F.spark_partition_id()), "counts")
    spans = parts.groupBy("_pid", *group_cols).agg(F.sum("_c").alias("_sum"))
    earlier = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select(F.col("_pid").alias("_spid"), *[F.col(g).alias(f"_g{i}") for i, g in enumerate(group_cols)],
                         F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"),
                         F.sum("_sum").over(Window.partitionBy(*group_cols)).alias("_n"))
    within = Window.partitionBy("_pid", *group_cols).orderBy("_v")
    on = F.col("_pid") == F.col("_spid")
    for i, g in enumerate(group_cols):
        on = on & F.col(g).eqNullSafe(F.col(f"_g{i}"))
    return parts.withColumn("_within", F.sum("_c").over(within)).join(spans, on).select(
        *group_cols, "_v", "_c", (F.col("_before") + F.col("_within")).alias("_last"), "_n")


def percentiles(df: DataFrame, group_cols: Sequence[str], value: str,
                probs: Sequence[float], names: Sequence[str] | None = None,
                count_col: str | None = "n") -> DataFrame:
    """Interpolated percentiles per group (position (n-1)*p between closest ranks).

    NULL values are ignored; groups with no value are absent. Equal values are
    counted before anything is sorted, so one that most rows share costs no more
    than others. Each distinct value then gets the positions it takes up, only the
    values at the wanted positions pass the filter, and one small aggregate
    interpolates between them.
    """
    group_cols = list(group_cols)
    names = list(names) if names else [f"p{int(round(p * 100))}" for p in probs]
    counts = (df.select(*group_cols, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
              .groupBy(*group_cols, "_v").agg(F.count(F.lit(1)).alias("_c")))
    ranked = _running_counts(counts, group_cols)
    n, last = F.col("_n"), F.col("_last")
    first = last - F.col("_c") + 1

    def lo(p: float):
        return F.floor((n - 1) * p) + 1

    def hi(p: float):
        return F.least(lo(p) + 1, n)

    def holds(pos: Column) -> Column:
        return (first <= pos) & (pos <= last)

    wanted = F.lit(False)
    for p in probs:
        wanted = wanted | holds(lo(p)) | holds(hi(p))
    picked = ranked.where(wanted)
    aggs = []
    for i, p in enumerate(probs):
        aggs.append(F.max(F.when(holds(lo(p)), F.col("_v"))).alias(f"_a{i}"))
        aggs.append(F.max(F.when(holds(hi(p)), F.col("_v"))).alias(f"_b{i}"))
    aggs.append(F.first("_n").alias("_n"))
    per = picked.groupBy(*group_cols).agg(*aggs)
    outs = []
    for i, p in enumerate(probs):
        h = (F.col("_n") - 1) * p
        frac = h - F.floor(h)
        outs.append((F.col(f"_a{i}") + frac * (F.col(f"_b{i}") - F.col(f"_a{i}"))).alias(names[i]))
    extra = [F.col("_n").alias(count_col)] if count_col else []
    return per.select(*group_cols, *outs, *extra)


def average_rank(df: DataFrame, value: str, rank_col: str = "avg_rank") -> DataFrame:
    """Average rank of each non-NULL value among all non-NULL values (ties share
    the mean of their positions, smallest = 1); NULL for NULL values.

    Rows get global positions from a range-partitioned sort; tied rows share
    the mean of their first and last positions, joined back on the value.
    """
    vals = df.select(F.col(value).alias("_v")).where(F.col("_v").isNotNull())
    ranked = positions_in_groups(vals, [], ["_v"], pos_col="_p")
    ties = ranked.groupBy("_v").agg(((F.min("_p") + F.max("_p")) / 2.0).alias(rank_col))
    return df.join(ties, df[value] == ties["_v"], "left").drop("_v")
