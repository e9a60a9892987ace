"""Session construction and the shared work folder.

Jobs that write (exports, model folders, stream checkpoints, loop
checkpoints) need a folder every executor can reach. On a cluster that is the
folder named by ``spark.checkpoint.dir``; the library reads it from the
session and never invents a machine-local folder there. Only a local-mode
session without that setting gets a fresh temporary folder, which is how tests
and single-machine runs work.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
# State store for stream aggregates: keeps state on local disk in RocksDB
# instead of executor memory, so many keys do not exhaust the heap. A stream's
# checkpoint records the provider it started with.
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(master: str | None = None, app_name: str = "tessera",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    AQE re-plans joins and partition counts from runtime sizes (this is what
    turns a small dimension into a broadcast only once its size is known), the
    session time zone is pinned to UTC, checkpoint files of loop rounds are
    removed once nothing refers to them, stream state lives in RocksDB, and
    the web UI is off. Without
    ``master`` the one given by ``spark-submit`` (or Spark's local default)
    is used. ``shuffle_partitions`` is left to the cluster unless given:
    small local runs want a handful, a large cluster thousands, and AQE
    coalesces small ones either way.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = (
        builder
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Reads ``spark.checkpoint.dir`` (or a directory already set on the
    context). A local session without one gets a new temporary folder, set as
    the context's checkpoint directory. A cluster session without one is an
    error: a local folder would not be visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return _strip_context_suffix(current)
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if not _is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder shared by all executors; "
            "loops, stream checkpoints and exports are written there")
    folder = tempfile.mkdtemp(prefix="tessera-")
    sc.setCheckpointDir(folder)
    return folder


def _strip_context_suffix(path: str) -> str:
    # SparkContext.setCheckpointDir appends a per-application sub-folder; the
    # shared root is its parent.
    parent, _, _ = path.rstrip("/").rpartition("/")
    return parent or path


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never used folder path under the shared root for one run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"
