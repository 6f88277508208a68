"""Where the library writes, and the session settings it relies on."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Zones, staging tables and stream checkpoints that a job creates for itself
    live below this folder, so every executor sees them.  The value comes from
    ``SparkContext.setCheckpointDir`` or the ``spark.checkpoint.dir`` setting.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "No shared folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a path every executor can reach."
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name under the shared root for one run of a job."""
    return f"{shared_root(spark)}/nestload/{purpose}-{uuid.uuid4().hex[:12]}"


RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
    # Duplicate object keys are valid JSON; keep the last value instead of
    # treating the whole document as unparseable.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Payloads reach Python a few megabytes at a time; taken apart they need many times their size.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # A zone has a folder for every request; one task lists many of them.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime settings the jobs are tuned for, where they are unset."""
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)
