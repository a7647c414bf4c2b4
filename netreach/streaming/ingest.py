"""Incremental ingestion of arriving files with Structured Streaming.

A file-source stream lists the input folder, processes only files it has not
committed before (the checkpoint records them), applies a stateless row step
and appends the result to a Parquet sink partitioned by month. With
``availableNow`` the query drains all input present at start and stops, so it
can run as a scheduled batch; after a stop, a restart resumes from the last
committed batch, and the sink's own commit log keeps every file appended
exactly once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netreach.functions.columns import utc_month
from netreach.session import shared_dir
from netreach.sources.tables import SCHEMAS


def ingest_incremental(spark: SparkSession, src: str, schema: str, transform: Callable[[DataFrame], DataFrame],
                       dst: str, checkpoint: str, partition_by: Sequence[str] = (), glob: str | None = None,
                       fmt: str = "parquet") -> DataFrame:
    """Append ``transform`` of every new file under ``src`` to ``dst``; return the sink table."""
    reader = spark.readStream.schema(schema).format(fmt)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    stream = transform(reader.load(src))
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    query = writer.start(dst)
    query.awaitTermination()
    return spark.read.parquet(dst)


STREAM_COLUMNS = ["unit_id", "dtime", "target", "address", "bytes_sec", "sequence", "successes"]


def measurement_rows(tests: DataFrame) -> DataFrame:
    """The stateless load step: rows with a time, their UTC month, the kept columns."""
    return tests.where(F.col("dtime").isNotNull()).select(*STREAM_COLUMNS, utc_month("dtime").alias("month"))


def ingest_measurements_stream(spark: SparkSession, root: str, name: str = "httpget") -> DataFrame:
    """Append new measurement files of ``root`` to a month-partitioned table.

    Sink and checkpoint live under the cluster's shared checkpoint folder, in a
    location fixed by the source path, so a rerun resumes instead of starting over.
    """
    key = hashlib.md5(f"{root.rstrip('/')}/{name}".encode()).hexdigest()[:16]
    base = f"{shared_dir(spark)}/ingest-{name}-{key}"
    # The pattern matches a single file as well as a folder of part files.
    out = ingest_incremental(spark, f"{root}/{name}.parquet*", SCHEMAS[name], measurement_rows, f"{base}/table",
                             f"{base}/checkpoint", partition_by=["month"])
    return out.select(*STREAM_COLUMNS, "month")
