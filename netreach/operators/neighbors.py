"""Exact k-nearest-neighbour regression without emitting all pairs in a group.

Features are one continuous column (``fine``) and an optional coarse column
that takes few distinct values per group (such as age decade x 1000). Within
one coarse value every training row is at the same coarse offset from a query,
so its distance grows with |fine difference| alone: the k nearest there are
among the k training rows just below and the k just above the query's
insertion point in sorted order. Each query is therefore probed against every
coarse value of its group with 2k rank positions, turned into an equi-join on
(group, coarse value, rank). The true k nearest are always among these
candidates, so the result is exact, and the work per query is bounded by
2k x (coarse values per group) instead of the group size.

Ranks and insertion points come from range-partitioned positions, so a large
group is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netreach.operators.ranking import positions_in_groups


def knn_regress(train: DataFrame, query: DataFrame, keys: Sequence[str], group: Sequence[str],
                fine: str, y: str, coarse: str | None = None, k: int = 10,
                pred_col: str = "prediction") -> DataFrame:
    """Inverse-distance mean of ``y`` over the k nearest training rows of the same group.

    Distance is Euclidean on (coarse, fine). Ties are broken by the training
    row's key ascending. If any chosen neighbour is at distance 0, the
    prediction is the plain mean of ``y`` over those at distance 0. Rows with a
    NULL feature or outcome are left out; a group with fewer than k training
    rows uses all of them. Returns ``keys`` and ``pred_col`` per query row that
    has at least one training row in its group.
    """
    keys, group = list(keys), list(group)
    cz = F.col(coarse).cast("double") if coarse else F.lit(0.0)
    t = (train.select(*group, *[F.col(c).alias(f"_tk{i}") for i, c in enumerate(keys)],
                      cz.alias("_c"), F.col(fine).cast("double").alias("_x"), F.col(y).cast("double").alias("_y"))
         .where(F.col("_c").isNotNull() & F.col("_x").isNotNull() & F.col("_y").isNotNull()))
    q = (query.select(*group, *keys, cz.alias("_qc"), F.col(fine).cast("double").alias("_qx"))
         .where(F.col("_qc").isNotNull() & F.col("_qx").isNotNull()))
    tkeys = [f"_tk{i}" for i in range(len(keys))]
    cell = group + ["_c"]
    # ranks of training rows within (group, coarse): ascending x; for equal x the
    # left-side order puts smaller keys last and the right-side order first
    left = positions_in_groups(t, cell, ["_x", *[F.col(c).desc() for c in tkeys]], pos_col="_rl")
    right = positions_in_groups(t, cell, ["_x", *tkeys], pos_col="_rr")
    # probe every coarse value of the query's group
    cells = t.select(*cell).distinct()
    probes = q.join(cells, group, "inner")
    # insertion point: the number of training rows with x <= query x in that cell
    qk = [f"_qk{i}" for i in range(len(keys))]
    union = (t.select(*cell, "_x", F.lit(0).alias("_kind"), *[F.lit(None).cast(tt).alias(n) for n, tt in
                                                             zip(qk, [f.dataType for f in q.select(*keys).schema])])
             .unionByName(probes.select(*cell, F.col("_qx").alias("_x"), F.lit(1).alias("_kind"),
                                        *[F.col(c).alias(n) for c, n in zip(keys, qk)])))
    order = ["_x", "_kind", *qk]
    pos_all = positions_in_groups(union, cell, order, pos_col="_pa")
    pos_q = positions_in_groups(pos_all.where(F.col("_kind") == 1), cell, order, pos_col="_pq")
    before = pos_q.select(*cell, *[F.col(n).alias(c) for n, c in zip(qk, keys)],
                          (F.col("_pa") - F.col("_pq")).alias("_tb"))
    probes_id = probes.join(before, cell + keys, "inner")
    offsets = F.sequence(F.lit(-k + 1), F.lit(k))
    cand_pos = probes_id.select("*", F.explode(offsets).alias("_off")).withColumn("_rank", F.col("_tb") + F.col("_off"))
    lpos = cand_pos.where(F.col("_off") <= 0)
    rpos = cand_pos.where(F.col("_off") > 0)
    lc = lpos.join(left.withColumnRenamed("_rl", "_rank"), cell + ["_rank"], "inner")
    rc = rpos.join(right.withColumnRenamed("_rr", "_rank"), cell + ["_rank"], "inner")
    cols = [*group, *keys, "_qc", "_qx", "_c", "_x", "_y", *tkeys]
    cands = lc.select(*cols).unionByName(rc.select(*cols))
    cands = cands.withColumn("_d", F.sqrt((F.col("_c") - F.col("_qc")) ** 2 + (F.col("_x") - F.col("_qx")) ** 2))
    # a query's candidates: at most 2k per coarse value of its group
    qkey = group + keys
    w = Window.partitionBy(*qkey).orderBy("_d", *tkeys)
    nearest = cands.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= k)
    agg = nearest.groupBy(*qkey).agg(
        F.min("_d").alias("_dmin"),
        F.avg(F.when(F.col("_d") == 0, F.col("_y"))).alias("_exact"),
        F.sum(F.try_divide(F.col("_y"), F.col("_d"))).alias("_num"),
        F.sum(F.try_divide(F.lit(1.0), F.col("_d"))).alias("_den"))
    pred = F.when(F.col("_dmin") == 0, F.col("_exact")).otherwise(F.try_divide(F.col("_num"), F.col("_den")))
    return agg.select(*qkey, pred.alias(pred_col))
