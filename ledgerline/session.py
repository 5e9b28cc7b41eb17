"""Session construction and the shared working folder for job outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Remove checkpoint files of a job's intermediate results once they are unreferenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def cluster_conf(total_cores: int) -> dict[str, str]:
    """Shuffle and scan sizing for a cluster with ``total_cores`` task slots.

    Shuffles start with several partitions per core and adaptive execution
    merges them towards 128 MiB, so a large load spills little and a small
    one runs few tasks; a skewed partition of a join is split at runtime.
    Scans split into 256 MiB pieces: bodies are decoded in the task that
    reads them, so splits bound the memory a task needs.
    """
    return {
        "spark.sql.shuffle.partitions": str(max(8, 4 * total_cores)),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(512 * 1024 * 1024),
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    }


def build_session(app_name: str = "ledgerline", master: str | None = None,
                  conf: dict[str, str] | None = None, total_cores: int | None = None) -> SparkSession:
    """Create or reuse a session with adaptive execution and UTC timestamps.

    With ``total_cores`` the shuffle and scan sizes follow :func:`cluster_conf`.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    sizing = cluster_conf(total_cores) if total_cores else {}
    for key, value in {**DEFAULT_CONF, **sizing, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in spark.checkpoint.dir.

    Falls back to a fresh local folder only in local mode; on a cluster an
    unset checkpoint folder is an error, since a machine-local folder is not
    visible to other executors.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs")
    local = tempfile.mkdtemp(prefix="ledgerline-")
    sc.setCheckpointDir(local)
    return (sc.getCheckpointDir() or local).rstrip("/")


def job_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/ledgerline/{job}-{uuid.uuid4().hex[:12]}"
