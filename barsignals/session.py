"""Session settings the jobs rely on, and where jobs may write intermediate data."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Bars, epochs and calendar days are all UTC; pin the session zone accordingly."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job-owned tables.

    On a cluster this is ``spark.checkpoint.dir``, which must name storage every
    executor can reach.  Only when it is unset (a local session, a test) does the
    library pick a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; on a cluster it must name storage that every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="barsignals-ckpt-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def job_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/barsignals/{name}-{uuid.uuid4().hex[:12]}"


# Session setting naming where jobs keep their stores and tables; unset means a
# fresh folder per run under the checkpoint root.
STORE_ROOT_CONF = "spark.barsignals.store.root"


def store_root(spark: SparkSession, name: str) -> str:
    """Where a job keeps its named store: ``<store root>/<name>`` or a fresh folder."""
    configured = spark.conf.get(STORE_ROOT_CONF, None)
    if configured:
        return f"{configured.rstrip('/')}/{name}"
    return job_folder(spark, name)
