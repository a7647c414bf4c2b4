"""Writers for result tables.

Spark's file commit protocol stages task output and publishes it only when the
job commits, so a stopped write leaves no partial table behind, and
``mode="overwrite"`` makes a rerun replace rather than double the output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite",
                partition_by: Sequence[str] | None = None, compression: str | None = None,
                dynamic: bool = False) -> DataFrame:
    """Write ``df`` and return the written table read back lazily.

    ``fmt`` is parquet, csv or json; CSV and JSON are gzip-compressed and
    Parquet zstd-compressed unless ``compression`` says otherwise.
    ``dynamic=True`` with ``partition_by`` replaces only the partitions present
    in ``df`` (per-partition overwrite).
    """
    spark = df.sparkSession
    codec = compression or ("zstd" if fmt == "parquet" else "gzip")
    writer = df.write.mode(mode).option("compression", codec)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if fmt == "csv":
        writer.option("header", True).csv(path)
        return spark.read.schema(df.schema).option("header", True).csv(path)
    if fmt == "json":
        writer.json(path)
        return spark.read.schema(df.schema).json(path)
    writer.parquet(path)
    return spark.read.parquet(path)
