"""Session settings the jobs are designed around.

``build_session`` is a convenience for scripts and tests; the jobs themselves
take any session and never change its settings, except that a lineage cut
needs a checkpoint directory (see ``checkpoint_dir``).
"""

from __future__ import annotations

import posixpath
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job benefits from.  Adaptive execution re-plans joins at
# runtime (sort-merge to broadcast when a side turns out small, splitting
# skewed partitions such as the hot user's or the hot brand code's), and
# coalesces small shuffle partitions.  Checkpoint files go away with the
# DataFrames that needed them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "rewardlens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's reliable checkpoint directory.

    The cluster names a folder that the driver and all executors share in
    ``spark.checkpoint.dir`` (or the application set one on the
    SparkContext).  Only a single-process local session may go without: it
    gets a new temporary folder.  Anywhere else the setting is required,
    because executors can't read each other's local disks.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="rewardlens-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder name under the shared checkpoint directory, for one run's tables."""
    return posixpath.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job made itself in this run."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def scratch_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """A new folder under the shared checkpoint directory that goes away with the ``with`` block."""
    path = scratch_path(spark, name)
    try:
        yield path
    finally:
        remove_folder(spark, path)
