"""Session helpers: the shared scratch folder and a configured session for command-line use."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster this setting must name shared storage; it is read from the
    session, never invented. Only a local-mode session without the setting
    gets a folder of its own, as in tests on one machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if root:
        return root.rstrip("/")
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for warehouse scratch space")
    root = tempfile.mkdtemp(prefix="tripyard-checkpoints-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` writes to the shared checkpoint folder."""
    root = checkpoint_root(spark)
    try:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
    except Exception:
        pass
    return root


def scratch_location(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint folder for one job's tables."""
    return f"{checkpoint_root(spark)}/tripyard/{purpose}-{uuid.uuid4().hex[:12]}"


def build_session(app_name: str = "tripyard", master: str | None = None) -> SparkSession:
    """A session configured for the warehouse jobs (AQE on, UTC wall clock, no UI)."""
    builder = SparkSession.builder.appName(app_name)
    if master or not os.environ.get("SPARK_MASTER"):
        builder = builder.master(master or "local[*]")
    return (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
