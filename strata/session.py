"""Session helpers.

Jobs never build their own session; callers pass one in. ``build_session`` is a
convenience for scripts and tests that want the settings the jobs are tuned for.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "strata") -> SparkSession:
    """A session with adaptive execution and skew-join splitting on and the web UI off."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", os.environ.get("STRATA_DRIVER_MEMORY", "8g"))
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, or None when unset."""
    return spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Return the session's checkpoint folder, setting ``fallback`` only when none is set.

    On a cluster ``spark.checkpoint.dir`` names a shared folder and is used as is. A
    run without one gets ``fallback``; a local-mode session (tests, a laptop) without
    either gets a fresh folder under the system temporary directory. A cluster session
    with neither is an error, since a machine-local folder cannot hold shared state.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or fallback
    if not target:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        target = tempfile.mkdtemp(prefix="strata-ckpt-")
    spark.sparkContext.setCheckpointDir(target)
    return spark.sparkContext.getCheckpointDir() or target


def work_dir(spark: SparkSession, name: str) -> str:
    """A folder for a job's state that later sessions find again.

    It lies below ``spark.strata.state.dir``, or else below ``spark.checkpoint.dir`` as
    configured. Only a session with neither, such as a local trial, uses its own
    checkpoint folder, which no other session reads.
    """
    root = (spark.conf.get("spark.strata.state.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
            or ensure_checkpoint_dir(spark))
    return root.rstrip("/") + "/strata/" + name
