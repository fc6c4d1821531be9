"""Spark session settings and the shared work folder.

Jobs that cut lineage (``DataFrame.checkpoint``) or keep state between runs
write under the folder the cluster names in ``spark.checkpoint.dir``. That
folder must be on shared storage, so every executor and a restarted driver see
the same files. The library never invents a machine-local folder on a cluster;
only a local-mode session without the setting gets a temporary one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job here relies on: adaptive execution re-plans joins and
# shuffle partition counts from runtime sizes, splits skewed join partitions,
# and only broadcasts a side that is measured to be small.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "shoplake", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def partitions_for(rows: DataFrame, rows_each: int) -> int:
    """How many partitions hold ``rows`` with about ``rows_each`` in one, at least one per core.

    For steps whose tasks need far more memory than they read. Adaptive execution sizes
    partitions by the bytes read alone, so such a task would grow with the table.
    """
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // rows_each))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state, from the session settings.

    On a cluster ``spark.checkpoint.dir`` must name shared storage; without it
    the job stops. Only a local-mode session, where driver and executors share
    one machine, falls back to a fresh temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder before running jobs that keep state"
            )
        root = tempfile.mkdtemp(prefix="shoplake-checkpoints-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder name under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
