"""Session helpers: building a local session and finding shared scratch space.

Jobs that cut lineage or keep intermediate tables use the folder the cluster
names in ``spark.checkpoint.dir``.  The setting is read from the session; it is
only set here when it is unset (local runs and tests).
"""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "flagstone",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


@contextmanager
def adaptive_queries(spark: SparkSession):
    """Adaptive execution for what a micro-batch does with its stored rows.

    Spark turns it off in a stream's session, because it doesn't suit the
    stream's own state.  Without it, the queries of a small micro-batch run as
    hundreds of tiny tasks, and writes aren't gathered into few files.
    """
    key = "spark.sql.adaptive.enabled"
    previous = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Return the session's checkpoint folder, setting it only when it is unset.

    The cluster's shared folder comes from ``spark.checkpoint.dir``.  When
    neither the context nor the setting names one, ``fallback`` is used.  A
    single-machine session (master ``local``) may do without both and gets a
    fresh local folder; on a cluster a missing folder is an error, because
    executors do not see each other's disks.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or fallback
    if not configured:
        if not sc.master.startswith("local[") and sc.master != "local":
            raise RuntimeError("no checkpoint folder: set spark.checkpoint.dir to a shared folder")
        configured = tempfile.mkdtemp(prefix="flagstone-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, see `ensure_checkpoint_dir`."""
    return ensure_checkpoint_dir(spark)


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused path below the checkpoint folder for intermediate tables and files."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so local paths can be handed to Python APIs."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def data_table(spark: SparkSession, data_dir: str, name: str):
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))
