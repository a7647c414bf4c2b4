"""Inputs that grew large, arrive in parts or are malformed. All content is made up for the tests."""

import json
import time

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from netreach.functions.ip import parse_address
from netreach.operators.ranking import percentiles, positions_in_groups
from netreach.plans.ipgeo import trim_to_core
from netreach.session import shared_dir
from netreach.streaming.ingest import ingest_measurements_stream


def test_positions_of_many_rows_with_other_columns(spark):
    rows = spark.range(400_000).select((F.col("id") % 3).alias("g"), F.hash("id").alias("v"),
                                       F.concat(F.lit("x"), "id").alias("other"))
    found = positions_in_groups(rows, ["g"], ["v", "other"])
    plain = rows.withColumn("row", F.row_number().over(Window.partitionBy("g").orderBy("v", "other")))
    both = found.join(plain, ["g", "v", "other"])
    assert both.count() == 400_000 and both.where("pos <> row").count() == 0


def test_core_of_every_subnet(spark, data_dir):
    assert trim_to_core(spark, f"{data_dir}/sf0.1").count() == 40_601


def test_percentiles_with_one_value_in_most_rows(spark):
    rows = spark.range(9000).select((F.col("id") % 2).alias("g"), F.when(F.col("id") % 5 < 4, 7.0).otherwise(
        F.col("id") / 10).alias("v"))
    probs = [0.0, 0.1, 0.5, 0.83, 0.99, 1.0]
    found = {r.g: r[1:-1] for r in percentiles(rows, ["g"], "v", probs).collect()}
    for r in rows.groupBy("g").agg(F.percentile("v", F.array(*map(F.lit, probs))).alias("p")).collect():
        assert found[r.g] == pytest.approx(tuple(r.p))


def test_stream_reads_part_files_and_appends_new_ones_once(spark, data_dir, tmp_path):
    tests = spark.read.parquet(f"{data_dir}/sf0.001/httpget.parquet")
    n = tests.where("dtime IS NOT NULL").count()
    tests.repartition(2).write.parquet(f"{tmp_path}/httpget.parquet")
    assert ingest_measurements_stream(spark, str(tmp_path)).count() == n
    assert ingest_measurements_stream(spark, str(tmp_path)).count() == n
    tests.coalesce(1).write.mode("append").parquet(f"{tmp_path}/httpget.parquet")
    assert ingest_measurements_stream(spark, str(tmp_path)).count() == 2 * n


def test_address_with_a_zone_is_no_address():
    assert parse_address("fe80::1%eth0") == (None, None, None, None)
    assert parse_address("fe80::1")[1] == "fe80::1"


def test_a_cluster_needs_a_shared_folder():
    class Session:
        class conf:
            get = staticmethod(lambda key, default: None)

        class sparkContext:
            master = "spark://host:7077"
            getCheckpointDir = staticmethod(lambda: None)

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(Session)
