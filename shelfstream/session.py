"""Spark session defaults and shared scratch locations.

Jobs that must cut lineage or keep streaming state write under the cluster's
shared checkpoint folder, named by ``spark.checkpoint.dir``.  The folder is read
from the session; :func:`ensure_checkpoint_dir` only fills it in when it is unset
(for example in tests on one machine).
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Remove checkpointed intermediate tables once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "shelfstream",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or get) a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session.

    Raises when none is configured: on a cluster the folder must be shared
    storage chosen by whoever runs the cluster.
    """
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at shared storage "
        "(or call ensure_checkpoint_dir in a single-machine session)")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder, or ``fallback`` when none is set."""
    if not spark.sparkContext.getCheckpointDir() and not spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(fallback)
    return checkpoint_dir(spark)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the checkpoint folder, unique to this call."""
    return f"{checkpoint_dir(spark)}/shelfstream/{name}-{uuid.uuid4().hex}"


def reliable_checkpoint(df):
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    Used where one intermediate result feeds several scans: it is computed
    once, and a lost executor re-reads it instead of recomputing its lineage.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
