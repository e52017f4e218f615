"""Session settings and the shared scratch location.

Jobs that must write intermediate results (checkpoints, staged collections, stream
state) put them under the folder the cluster names in ``spark.checkpoint.dir``. That
folder is read from the session; only a local session without it gets a private
temporary folder, so tests and single-machine runs work unchanged.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings the jobs are written for: adaptive execution (runtime coalescing, skew-join
# splitting, runtime broadcast conversion) and zone-independent timestamps.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


# Stream state kept in RocksDB on local disk rather than on the JVM heap, with one bound on
# the memory of all its stores in an executor.
ROCKSDB_STATE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def build_session(master: str = "local[*]", app_name: str = "docnest",
                  shuffle_partitions: int | None = None, extra: dict | None = None,
                  rocksdb_state: bool = False) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    ``rocksdb_state`` keeps streaming state in RocksDB, for streams whose distinct
    (course, student) state outgrows executor memory; it must be chosen before a
    stream's first start.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    if rocksdb_state:
        conf.update(ROCKSDB_STATE)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


# Private folders of local sessions that have no ``spark.checkpoint.dir``, per context.
_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged output.

    Taken from ``spark.checkpoint.dir``. When the setting is absent and the master is
    local, a private temporary folder is created once per Spark context and registered
    as its checkpoint folder; on a cluster the setting is required, because a
    machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_CONF, None) or spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        if not (sc.master or "").startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} must name a shared folder when running on a cluster")
        root = _LOCAL_ROOTS.get(sc.applicationId)
        if root is None:
            root = tempfile.mkdtemp(prefix="docnest-checkpoints-")
            _LOCAL_ROOTS[sc.applicationId] = root
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one job's output."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"
