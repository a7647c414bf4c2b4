"""Binary files in the cluster's shared store, written and read inside tasks.

Spark has no writer for binary formats of other tools. Tasks open such files
through Arrow's file systems, which reach local disks, HDFS and object stores by
their addresses.
"""

from __future__ import annotations

import uuid

from pyarrow import NativeFile, fs
from pyspark.sql import SparkSession

from netreach.session import scratch_path


def new_folder(spark: SparkSession, name: str) -> str:
    """Make a new folder in the shared store for the files of one job."""
    uri = scratch_path(spark, name)
    system, path = fs.FileSystem.from_uri(uri)
    system.create_dir(path, recursive=True)
    return uri


def new_file(folder: str, suffix: str) -> str:
    """An unused name in ``folder``.

    Each attempt of a task writes under a name of its own. Only the names that
    the finished attempts report are read later, so a task that is run again or
    twice does no harm.
    """
    return f"{folder}/{uuid.uuid4().hex}{suffix}"


def create(uri: str) -> NativeFile:
    system, path = fs.FileSystem.from_uri(uri)
    return system.open_output_stream(path, compression=None)


def open_file(uri: str) -> NativeFile:
    system, path = fs.FileSystem.from_uri(uri)
    return system.open_input_file(path)
