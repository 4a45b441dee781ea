"""Session settings and shared storage locations.

Jobs never pick a machine-local folder for the tables they write. They take
a root path from the caller, or, when none is given, a fresh folder under the
shared ``spark.checkpoint.dir`` the cluster names. Only a local session with
no such setting (as in tests) gets a temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: UTC day boundaries, microsecond Parquet
# timestamps (INT96 carries no statistics), and adaptive execution so joins
# are converted to broadcasts only after the small side's size is measured.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs depend on."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


@contextmanager
def reading_at_most(spark: SparkSession, file_bytes: int) -> Iterator[None]:
    """Let each task read at most about ``file_bytes`` of files, for jobs that sort what they read."""
    key = "spark.sql.files.maxPartitionBytes"
    usual = spark.conf.get(key)
    spark.conf.set(key, str(file_bytes))
    try:
        yield
    finally:
        spark.conf.set(key, usual)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, created locally if unset."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="tidewater-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def fresh_root(spark: SparkSession, label: str) -> str:
    """A new, unused folder for one run's tables under the shared root."""
    return f"{checkpoint_root(spark)}/tidewater/{label}-{uuid.uuid4().hex[:12]}"
