"""Session settings and the shared folder that jobs write to.

Jobs write their sinks and lineage cuts under the folder the cluster names
in ``spark.checkpoint.dir``.  That folder must be shared storage visible to
every executor.  Only a local-mode session without the setting gets a fresh
folder of its own, so tests and laptops work without configuration.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def tuned_builder(master: str = "local[*]", shuffle_partitions: int = 8) -> SparkSession.Builder:
    """A session builder with the settings the jobs are designed for.

    AQE re-plans joins and coalesces small shuffle partitions at run time,
    and splits skewed join partitions; the session time zone is pinned to
    UTC, although no job depends on it.
    """
    return (
        SparkSession.builder.master(master)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for job output, from ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a new folder of its own,
    registered as its checkpoint folder.  A cluster session must name one.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder on shared storage")
    folder = tempfile.mkdtemp(prefix="threadlens-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def job_dir(spark: SparkSession, name: str) -> str:
    """A new, empty output folder for one run of a job, under the shared folder."""
    return os.path.join(shared_dir(spark), "jobs", name, uuid.uuid4().hex[:12])


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to."""
    folder = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
