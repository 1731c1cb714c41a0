"""Session defaults and the shared checkpoint location."""

from __future__ import annotations

import tempfile
import uuid
from functools import lru_cache

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
# Streaming state (the cross-batch deduplication keys) lives in RocksDB on local disk, off the JVM heap.
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(master: str | None = None, app_name: str = "backlog-analytics",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session with adaptive execution on, the web UI off and RocksDB streaming state.

    On a cluster, leave ``master`` unset so spark-submit decides; size
    ``shuffle_partitions`` to the data (AQE coalesces small partitions).
    """
    builder = (SparkSession.builder.appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config(STATE_STORE_CONF, ROCKSDB_PROVIDER))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


@lru_cache(maxsize=1)
def _local_checkpoints() -> str:
    """This process's own checkpoint folder, for local sessions only."""
    return tempfile.mkdtemp(prefix="backlog-checkpoints-")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent and the session runs in local mode (tests, a
    laptop), a fresh local folder serves the whole process. On a cluster the
    setting must name shared storage, so its absence is an error.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
        root = _local_checkpoints()
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared checkpoint location for one run's files."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
