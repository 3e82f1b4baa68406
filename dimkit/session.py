"""Session-level settings the jobs rely on, and the shared folder they store results in."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

from dimkit.errors import StoreError

NANOS_AS_LONG = "spark.sql.legacy.parquet.nanosAsLong"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When the setting is absent and the session runs in local mode (tests, a laptop), a
    fresh folder is made and registered as the checkpoint folder. On a cluster an absent
    setting is an error: a machine-local folder would not be visible to the executors.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise StoreError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="dimkit-checkpoints-")
    sc.setCheckpointDir(folder)
    return folder


def work_root(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run of a job, below the checkpoint folder."""
    return f"{checkpoint_dir(spark)}/dimkit/{name}-{uuid.uuid4().hex[:12]}"


def enable_nanos_as_long(spark: SparkSession) -> None:
    """Read Parquet ``TIMESTAMP(NANOS)`` columns as epoch-nanosecond longs.

    Without it such a read fails. The flag is session-wide and may be set on a live session.
    """
    spark.conf.set(NANOS_AS_LONG, "true")
