"""Spark session settings and the shared storage folder for intermediate tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for. Adaptive execution re-plans joins at run time
# (broadcasting a side only when its measured size is under the threshold, and
# splitting skewed partitions of hot campaign ids); the time zone is pinned so
# that date arithmetic never depends on the machine.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "creatorlens", conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the settings above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def storage_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and materialised intermediate tables.

    This is the cluster's ``spark.checkpoint.dir``. Only a local session with
    no such setting gets a fresh temporary folder of its own; on a cluster a
    machine-local folder would not survive the loss of an executor, so there
    the setting is required.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    if sc is None:
        if not configured:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        return configured.rstrip("/")
    root = sc.getCheckpointDir()
    if root is None:
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="creatorlens-"))
        else:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def application_id(spark: SparkSession) -> str:
    """The running application's id, used to scope per-application caches."""
    return spark.conf.get("spark.app.id")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the storage root for one materialised table."""
    return f"{storage_root(spark)}/creatorlens/{label}-{uuid.uuid4().hex}"
