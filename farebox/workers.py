"""Making this package importable in Python workers.

Pandas UDFs and ``applyInPandas`` functions are shipped to executors by
reference to their module, so the executors need the package.  When it is not
installed there, it is zipped once per application into the shared storage
folder and added with ``addPyFile``, as ``--py-files`` would.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

from farebox.sources.tables import new_output_dir

_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _shipped:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target_dir = new_output_dir(spark, "python-package")
    local_dir = target_dir[len("file:"):] if target_dir.startswith("file:") else target_dir
    if local_dir.startswith("/"):
        os.makedirs(local_dir, exist_ok=True)
        archive = os.path.join(local_dir, "farebox.zip")
    else:
        # Remote shared storage: build the archive on the driver; addPyFile serves it to executors.
        archive = os.path.join(tempfile.mkdtemp(prefix="farebox-package-"), "farebox.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _shipped.add(app)
