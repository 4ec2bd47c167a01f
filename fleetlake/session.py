"""Session helpers: building a session and finding a shared scratch location.

Jobs that write intermediate tables, stream checkpoints or warehouse files
need a folder every executor can reach.  On a cluster that folder is the
one named by ``spark.checkpoint.dir``; it is read from the session and never
invented.  Only a local session without that setting gets a private
temporary folder, which is what tests and single-machine runs use.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_FALLBACK: dict[str, str] = {}


def build_session(master: str | None = None, app_name: str = "fleetlake",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session configured the way the jobs expect.

    Adaptive execution re-plans joins and shuffle sizes at run time, the
    session time zone is UTC so that timestamps print as UTC text, and the
    web UI stays off for batch runs.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate data.

    Reads ``spark.checkpoint.dir`` (or a directory set on the context).  A
    local session with neither gets a temporary folder, which is also set
    as the context's checkpoint directory so ``DataFrame.checkpoint`` works.
    A cluster session without the setting is an error: a machine-local
    folder would not be visible to the executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors")
    key = sc.applicationId
    if key not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="fleetlake-")
        sc.setCheckpointDir(_LOCAL_FALLBACK[key])
    return _LOCAL_FALLBACK[key]


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable, pointing it at the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(checkpoint_root(spark), "rdd"))


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder name under the shared scratch root for one run."""
    return f"{checkpoint_root(spark)}/fleetlake/{label}-{uuid.uuid4().hex[:12]}"


def new_database_name(prefix: str = "fleet") -> str:
    """A database name no earlier run has used."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"
