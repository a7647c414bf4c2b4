"""Session helpers: a configured local session and a shared scratch location."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for. Adaptive execution coalesces small shuffle
# partitions, splits skewed join partitions and switches joins to broadcast
# when a side proves small at run time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "netreach") -> SparkSession:
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", os.environ.get("NETREACH_DRIVER_MEMORY", "8g"))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    If a local session has none, a fresh private folder is made and registered, so
    later calls and ``DataFrame.checkpoint`` use it. On a cluster such a folder
    would lie on each machine's own disk, so the setting is required there.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    sc_dir = spark.sparkContext.getCheckpointDir()
    if sc_dir:
        return sc_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    path = tempfile.mkdtemp(prefix="netreach-")
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder for an intermediate table."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the saved copy.

    Used after an expensive multi-shuffle stage whose result is small and
    reused: later steps neither recompute it nor have their filters pushed back
    into it, and a lost executor does not force the whole stage to rerun.
    """
    spark = df.sparkSession
    path = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return df.checkpoint(eager=True)


def save_table(df: DataFrame, name: str, rows_per_file: int = 0) -> DataFrame:
    """Write ``df`` as Parquet to a new path in the shared folder and read it back.

    For a large intermediate used by several branches of one job: each branch
    then reads only the columns it needs from the saved table instead of
    recomputing the lineage (a Python parse, a scan of the raw table), and a lost
    executor rereads the files instead of recomputing them.

    Spark decodes up to 4096 rows of a file at once. If each row holds megabytes, give
    ``rows_per_file``, the most rows of a file; 0 sets no limit.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return spark.read.parquet(path)


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join rows to a table with one row for each of their groups, such as an aggregate over them.

    The table is saved first. Adaptive execution doesn't split a hot key of a join if one
    side comes straight from an aggregation, which needs all of a key in one task; so
    half of all rows could end in one task. Joined to a plain table, they are split.
    """
    return rows.join(save_table(groups, "groups"), keys, how)
