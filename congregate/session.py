"""Session settings and the shared work folder.

Every job in this package is a plain DataFrame transformation; the only session
state it relies on is:

* the session time zone, pinned to UTC so that instants, UTC dates and Monday
  weeks mean the same thing on every executor;
* adaptive query execution, so that join strategies, partition counts and skewed
  partitions are re-planned from runtime sizes;
* a shared checkpoint folder (``spark.checkpoint.dir``) where lineage is cut and
  built tables are written.  On a cluster that folder must be on shared storage
  and is named by the cluster; it is read from the session and never invented,
  except on a ``local[...]`` master with no folder configured (tests, laptops).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs rely on to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "congregate") -> SparkSession:
    """A local session for tests and single-machine runs (UI off, UTC, AQE on)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", os.environ.get("CONGREGATE_DRIVER_MEMORY", "8g"))
    )
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and built tables.

    Uses ``spark.checkpoint.dir`` (or a directory already set on the context).
    Only a local master with nothing configured gets a fresh private folder.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder (HDFS, object store) "
            "so that checkpoints and built tables survive the loss of an executor"
        )
    folder = tempfile.mkdtemp(prefix="congregate-")
    sc.setCheckpointDir(folder)
    return folder


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}/{uuid.uuid4().hex}"
