"""What the corpus operators need on a cluster: this package on all workers, and a shared checkpoint folder."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import SparkSession

import tripyard
from tripyard.session import ensure_checkpoint_dir

#: The package's archive for each application, kept until this process ends because local tasks read it in place.
_shipped: dict[str, tempfile.TemporaryDirectory] = {}


def prepare(spark: SparkSession) -> None:
    """Set the checkpoint folder and send this package to the Python workers, once per application."""
    ensure_checkpoint_dir(spark)
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        package, folder = Path(tripyard.__file__).parent, tempfile.TemporaryDirectory(prefix="tripyard-package-")
        context.addPyFile(shutil.make_archive(f"{folder.name}/{package.name}", "zip", package.parent, package.name))
        _shipped[context.applicationId] = folder
