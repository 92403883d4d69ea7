"""Make this package importable by the Python workers of a session.

Pandas UDFs run in Python worker processes on the executors, which import
the module that defines the UDF. When the package is not installed on the
executors (the usual case for a job submitted from a checkout), it is
zipped once per application and added with `addPyFile`, the same as
passing it with `--py-files`.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_shipped: set[str] = set()


def _zip_package(target_dir: str) -> str:
    package_dir = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    parent = os.path.dirname(package_dir)
    path = os.path.join(target_dir, "touchline.zip")
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, parent))
    return path


def ship_to_workers(spark: SparkSession | None = None) -> None:
    """Add the package to the session's Python path on every executor, once."""
    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _shipped:
        return
    sc.addPyFile(_zip_package(tempfile.mkdtemp(prefix="touchline-pyfiles-")))
    _shipped.add(app)
