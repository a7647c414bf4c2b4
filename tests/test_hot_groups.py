"""Half of all rows share one subnet: joins to a summary of the groups split them over several tasks."""

import pytest
from pyspark.sql import functions as F

from netreach.plans import ipgeo


@pytest.fixture
def small_partitions(spark):
    """Settings that make adaptive execution treat a small table as it would a large one."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.shuffle.partitions": "16",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.fixture
def points(spark):
    rows = spark.range(0, 40_000, 1, 8)
    return rows.select(F.when(F.col("id") % 2 == 0, "hot").otherwise(F.concat(F.lit("s"), F.col("id") % 401)).alias("subnet"),
                       F.concat(F.lit("d"), F.col("id") % 997).alias("identifier"), (F.col("id") % 1009).alias("x"),
                       (F.col("id") % 733).alias("y"), F.lit("Summit").alias("brand"), F.lit("DWELL").alias("classification"),
                       (F.col("id") % 101 / 10).alias("lat"), (F.col("id") % 103 / 10).alias("lon"))


def final_plan(df):
    df.foreach(lambda row: None)
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_distance_to_the_centre_of_a_hot_subnet(spark, small_partitions, points):
    found = ipgeo._with_centre(points, "subnet", "x", "y")
    assert "skew=true" in final_plan(found)
    mean = points.groupBy("subnet").agg(F.avg("x").alias("cx"), F.avg("y").alias("cy"), F.count("*").alias("n")).collect()
    mean = {r.subnet: r for r in mean}
    rows = found.collect()
    assert len(rows) == 40_000
    for r in rows[::97]:
        m = mean[r.subnet]
        assert r._n == m.n and r.dist_m == pytest.approx(((r.x - m.cx) ** 2 + (r.y - m.cy) ** 2) ** 0.5)


def test_rows_of_a_hot_active_subnet(spark, small_partitions, points):
    found = ipgeo.active_subnet_rows_of(points, min_devices=60)
    assert "skew=true" in final_plan(found)
    devices = {(r.subnet, r.identifier) for r in points.select("subnet", "identifier").distinct().collect()}
    per = {}
    for subnet, _ in devices:
        per[subnet] = per.get(subnet, 0) + 1
    expected = points.where(F.col("subnet").isin([s for s, n in per.items() if n >= 60])).count()
    assert found.count() == expected >= 20_000
