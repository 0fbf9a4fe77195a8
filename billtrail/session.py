"""Spark session settings and the shared working folder.

Jobs never pick a machine-local folder on a cluster: anything that must
outlive a task (checkpoints, exported files, stream state) goes under the
folder that the cluster names in ``spark.checkpoint.dir``.  Only a local-mode
session that has no such setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that matter for these jobs at any scale: adaptive execution for
# partition coalescing and skew-join splitting, UTC so text timestamps parse
# identically everywhere, no web UI, and removal of checkpoint files once
# nothing refers to them.
DEFAULT_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "billtrail", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Uses the session's checkpoint folder (``spark.checkpoint.dir``).  When it
    is unset and the session runs in local mode, a new temporary folder is
    created and registered as the checkpoint folder; a cluster session without
    the setting is an error, since a local folder would not survive the loss
    of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = sc.getConf().get("spark.checkpoint.dir", None)
        if current:
            sc.setCheckpointDir(current)
            current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for this job")
    folder = tempfile.mkdtemp(prefix="billtrail-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def new_output_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared folder for one job's output."""
    base = shared_dir(spark)
    return f"{base.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so local files can be opened directly."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.normpath(path)


def checkpointed(df):
    """Write ``df`` once to the shared folder and continue from the written copy.

    For an intermediate result that several branches of one plan read: the
    branches scan the written rows instead of each recomputing the lineage,
    and the lineage is cut at storage that survives the loss of an executor.
    The partitioning of ``df`` is kept, so joins on its keys need no new
    shuffle.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
