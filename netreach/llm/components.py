"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netreach.session import cut_lineage, join_groups


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); root is the component's least node.

    Nodes are values of any type with an order. Loops, repeated links and links in
    either direction do no harm; rows with a null are ignored. No links give no
    rows.

    Each round first ties the larger neighbours of every node to its least
    neighbour, then the smaller ones, until every component is a star around its
    least node. The number of rounds grows with the logarithm of the number of
    nodes, and no round makes more links than there were. Each one is written to
    the checkpoint folder, so a lost executor costs one round at most.
    """
    low, high = F.least("a", "b").alias("b"), F.greatest("a", "b").alias("a")
    links = cut_lineage(links.where(F.col("a") != F.col("b")).select(high, low).distinct())
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = join_groups(both.where(F.col("b") > F.col("a")), least, ["a"]).select(F.col("b").alias("a"),
                                                                             F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = join_groups(larger, least, ["a"]).select(
            F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("least").alias("b")),
                              F.struct("a", F.col("least").alias("b")))).alias("link")).select("link.*")
        links = cut_lineage(smaller.where(F.col("a") != F.col("b")).distinct())
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("b").alias("node")).distinct().withColumn("root", F.col("node"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
