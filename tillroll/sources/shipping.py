"""Making a Python package importable inside Spark tasks.

Functions run by ``mapInPandas`` are sent to Python workers by reference to
their module, so the package must be importable there.  ``ship_package``
zips the package once per Spark application and adds it with
``SparkContext.addPyFile``, which copies it to every executor; on a cluster
where the package is installed already this does no harm.
"""

from __future__ import annotations

import os
import tempfile
import types
import zipfile

from pyspark.sql import SparkSession

_shipped: set[tuple[str, str]] = set()


def ship_package(spark: SparkSession, package: types.ModuleType) -> None:
    """Add ``package`` (a top-level package module) to every executor's Python path."""
    sc = spark.sparkContext
    key = (sc.applicationId, package.__name__)
    if key in _shipped:
        return
    root = os.path.dirname(os.path.abspath(package.__file__))
    parent = os.path.dirname(root)
    archive = os.path.join(tempfile.mkdtemp(prefix="pyfiles-"), f"{package.__name__}.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, dirnames, filenames in os.walk(root):
            dirnames[:] = [d for d in dirnames if d != "__pycache__"]
            for name in filenames:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(dirpath, name)
                    zf.write(full, os.path.relpath(full, parent))
    sc.addPyFile(archive)
    _shipped.add(key)
