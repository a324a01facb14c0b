"""Session settings and the shared working folder that jobs write their tables into."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# Settings every job assumes: UTC clock, adaptive execution with skew handling, Arrow
# batches small enough that a batch of PDF bytes fits comfortably in a Python worker, and
# streaming state kept in RocksDB (on local disk, checkpointed) rather than on the JVM heap.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "hangar", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings plus any overrides."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs keep their tables, stream checkpoints and lineage cuts there, so that a lost
    executor never takes state with it. When the session names no such folder, one is
    made below the session's warehouse location (the place managed tables go, shared by
    the cluster) and registered as the checkpoint folder.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
            root = f"{warehouse}/_hangar_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def new_workspace(spark: SparkSession, job: str) -> str:
    """A fresh folder below the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/hangar/{job}-{uuid.uuid4().hex[:12]}"


def shared_path(spark: SparkSession, name: str) -> str:
    """A stable folder below the checkpoint root, shared by jobs of one session."""
    return f"{checkpoint_root(spark)}/hangar/shared/{name}"


def files_version(spark: SparkSession, *paths: str) -> str:
    """A digest of names, sizes and modification times of the files at ``paths``; it changes
    when a file is added, removed or replaced. No file is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    count, code = files.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return f"{count}-{(code or 0) % 2 ** 64:016x}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through Hadoop so that any file system works."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
