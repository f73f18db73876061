"""Making the package importable where Python runs on the executors.

Functions on batches of texts run inside Python workers.  Where the package is not installed on the executors, it is
shipped with the job: a zip of its modules added with
``SparkContext.addPyFile`` (and put on the Python path of the functions'
environment), once per Spark context.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    sc = spark.sparkContext
    if sc.applicationId in _shipped:
        return
    pkg_dir = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    root = os.path.dirname(pkg_dir)
    folder = tempfile.mkdtemp(prefix="cardsentry-code-")
    archive = os.path.join(folder, "cardsentry.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for here, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(here, name)
                    zf.write(path, os.path.relpath(path, root))
    sc.addPyFile(archive)
    # Runners on the driver's side take their path from the functions'
    # environment rather than from added files.
    current = sc.environment.get("PYTHONPATH", "")
    sc.environment["PYTHONPATH"] = archive + (os.pathsep + current if current else "")
    _shipped.add(sc.applicationId)
