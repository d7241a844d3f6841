"""Session helpers: a configured local session and the shared work folder."""

from __future__ import annotations

import hashlib
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # streaming state (seen change and call ids, per-vehicle risk) lives in RocksDB on local
    # disk with checkpointed changelogs, not on the JVM heap
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume (UTC, AQE on)."""
    builder = SparkSession.builder.master(master).appName("opsight")
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Stored tables, models and streaming checkpoints live below it so that they survive the
    loss of any executor. Raises when the setting is absent: a job must not fall back to a
    machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job outputs")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a frame once into the shared checkpoint folder and read it from there.

    The frame is persisted first so that writing the checkpoint does not compute it a
    second time; the cached copy is released once the files are written.
    """
    shared_root(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out


def work_path(spark: SparkSession, *parts: str) -> str:
    """A stable location below the shared root, e.g. ``work_path(spark, 'models', 'iforest')``."""
    return "/".join([shared_root(spark), "opsight", *parts])


def data_path(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """A stable location for outputs derived from one input folder.

    Stored models, scores and tables are keyed by a digest of the input folder, so a model
    fitted on one set of tables is never reused for another.
    """
    digest = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return work_path(spark, "by_source", digest, *parts)


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused location below the shared root (one per run)."""
    return work_path(spark, *parts, uuid.uuid4().hex[:12])


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when the path exists on the file system that Spark sees."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))

