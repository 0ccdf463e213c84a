"""Session settings the engine relies on, and the shared scratch location."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job needs: UTC times, adaptive execution with skew-join
# splitting so a hot customer's partition is divided at run time.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}

# Most of a file that one task may scan.  Duplicates are ranked within each scan task before rows are exchanged, so a task
# sorts all it reads, and staged feeds take over ten times the memory that they take on disk.
SCAN_PART = "spark.sql.files.maxPartitionBytes"
MAX_SCAN_PART_BYTES = 16 * 1024 * 1024


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`REQUIRED_CONF` to the session and bound the size of scan tasks (idempotent); smaller parts stay as set."""
    for k, v in REQUIRED_CONF.items():
        if spark.conf.get(k, None) != v:
            spark.conf.set(k, v)
    size = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get(SCAN_PART))
    if size > MAX_SCAN_PART_BYTES:
        spark.conf.set(SCAN_PART, str(MAX_SCAN_PART_BYTES))
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (required for stored outputs)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that store outputs need a shared folder")
    return root.rstrip("/")


def fresh_output_root(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the checkpoint root for one run's outputs."""
    return f"{checkpoint_root(spark)}/dqspark-{label}-{uuid.uuid4().hex[:12]}"
