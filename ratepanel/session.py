"""Session settings and the shared work folder.

Jobs that persist intermediate or published tables (snapshots, quarantine
tables, streaming checkpoints) write below the folder the cluster names in
``spark.checkpoint.dir``. That folder must be on storage every executor can
reach; the library never falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution with
# partition coalescing and skew-join splitting.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streams that remember every record id keep them on disk, not in the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


# Target size of one shuffle partition after adaptive coalescing.
ADVISORY_PARTITION_BYTES = 128 * 1024 * 1024

# The session tracks a block for each pair of map task and shuffle partition.
MAX_SHUFFLE_PARTITIONS = 50_000


def scale_conf(shuffled_bytes: int, executor_cores: int) -> dict[str, str]:
    """Shuffle settings for jobs whose widest shuffle moves ``shuffled_bytes``.

    That is the size of the columns and rows a job moves after pruning and partial
    aggregation, usually a small part of its input. Start with partitions of about
    128 MB, at least two waves of the cluster's cores and at most
    ``MAX_SHUFFLE_PARTITIONS``; adaptive execution joins small ones and splits
    skewed ones.
    """
    partitions = min(max(2 * executor_cores, shuffled_bytes // ADVISORY_PARTITION_BYTES), MAX_SHUFFLE_PARTITIONS)
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(ADVISORY_PARTITION_BYTES),
        "spark.sql.files.maxPartitionBytes": str(ADVISORY_PARTITION_BYTES),
    }


def build_session(master: str | None = None, app_name: str = "ratepanel",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None  # no SparkContext in this client (e.g. a remote session)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder on shared "
            "storage (HDFS, object store) that every executor can reach")
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, e.g. ``work_path(spark, 'snapshots')``."""
    return "/".join([checkpoint_root(spark), "ratepanel", *parts])


def application_id(spark: SparkSession) -> str:
    """The running application's id, used to scope per-application caches."""
    return spark.conf.get("spark.app.id", None) or str(id(spark))


def data_key(path: str) -> str:
    """A short stable name for a data location, to keep per-source state apart."""
    return hashlib.sha1(path.encode()).hexdigest()[:12]


def fresh_work_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path below the shared folder for one run of a job."""
    return work_path(spark, *parts, uuid.uuid4().hex)
