"""Session settings and the shared work folder used by jobs that write."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every billwise job expects.  Adaptive execution re-plans joins at
# runtime (broadcast conversion, skew splitting, partition coalescing); the
# session time zone is pinned so that timestamp_ntz text round trips exactly.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a hot key even where the next join or sum on it then needs another shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "billwise",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    This is the folder named by ``spark.checkpoint.dir``, which on a cluster
    must be shared storage every executor can reach.  Only a local session
    without one (a test run) gets a fresh local folder; a cluster session
    without one is an error, since a machine-local folder would lose
    checkpoints with the machine.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir")
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running billwise jobs")
        root = tempfile.mkdtemp(prefix="billwise-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the shared root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/billwise-runs/{job}/{uuid.uuid4().hex}"


def mart_folder(spark: SparkSession, mart: str) -> str:
    """The fixed default folder of a mart under the shared root; each run replaces what is there."""
    return f"{checkpoint_root(spark)}/billwise-marts/{mart}"
