"""Session helpers: shipping this package to Python workers."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_SHIPPED_FLAG = "repasse.package.shipped"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers of a local session.

    Jobs with pandas UDFs or ``mapInPandas`` run package code in the workers.
    In local mode the package is zipped once per session and added with
    ``addPyFile``.  On a cluster the package is deployed with the
    application (``--py-files``), so nothing is done there.
    """
    if spark.conf.get(_SHIPPED_FLAG, "false") == "true":
        return
    if not spark.sparkContext.master.startswith("local"):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="repasse-pkg-")
    archive = os.path.join(out_dir, "repasse.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(_SHIPPED_FLAG, "true")
