"""Ship the package's Python kernels to executors by value.

UDF kernels (address parsing, convex hulls, polygon clipping) are plain
functions of this package. Registering the package with PySpark's pickler
sends their code with each task, so executors need not have the package
installed; a deployment that installs it everywhere loses nothing.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value() -> None:
    pkg = sys.modules["netreach"]
    try:
        cloudpickle.register_pickle_by_value(pkg)
    except ValueError:
        pass
