"""Shared-storage locations taken from the Spark session.

Jobs that write results, quarantine tables, ledgers or checkpoints put them under
the folder the cluster names in ``spark.checkpoint.dir``. That folder is shared by
every executor, so nothing here depends on a machine-local path.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get(CHECKPOINT_CONF, None)
        if found:
            spark.sparkContext.setCheckpointDir(found)
            found = spark.sparkContext.getCheckpointDir()
    if not found and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared storage to name; its own scratch
        # folder is reachable by all of its executor threads.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="airlint-"))
        found = spark.sparkContext.getCheckpointDir()
    if not found:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
        )
    return found.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/airlint/{label}/{uuid.uuid4().hex}"


def lasting_dir(spark: SparkSession, label: str, source: str) -> str:
    """The folder in which a job keeps what later sessions build on, one for each data folder.

    It lies in the folder that ``spark.checkpoint.dir`` names. Without that setting it lasts as long as the session's own.
    """
    base = spark.conf.get(CHECKPOINT_CONF, None) or shared_dir(spark)
    return f"{base.rstrip('/')}/airlint/{label}/{hashlib.sha256(source.encode()).hexdigest()[:16]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system that holds it (any Hadoop scheme)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


# Session settings for large clusters. Adaptive execution re-plans joins from
# measured sizes (broadcasting short unmatched-key lists, splitting hot keys) and
# coalesces the many initial shuffle partitions down to ~256 MB each; scans are
# split at the same size so each task's input fits comfortably in memory.
CLUSTER_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.optimizer.dynamicPartitionPruning.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.session.timeZone": "UTC",
}


def configure(builder: SparkSession.Builder, **overrides: str) -> SparkSession.Builder:
    """Apply ``CLUSTER_CONF`` (and any overrides) to a session builder."""
    for key, value in {**CLUSTER_CONF, **overrides}.items():
        builder = builder.config(key, value)
    return builder

