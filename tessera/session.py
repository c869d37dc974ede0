"""Spark session construction and shared-storage run folders."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution with skew-join splitting
# and partition coalescing, no web UI, and streaming state on disk.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "tessera",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the library's default settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


_local_folders: list[tempfile.TemporaryDirectory] = []  # removed when the process ends


def checkpoint_base(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, such as one in HDFS or an object store.

    Executors on other machines cannot read a local folder, so a cluster session without that
    setting raises an error. A session that runs in this process alone gets a temporary folder.
    """
    context = spark.sparkContext
    base = (spark.conf.get("spark.checkpoint.dir", None)
            or context.getConf().get("spark.checkpoint.dir", None) or context.getCheckpointDir())
    if not base:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        _local_folders.append(tempfile.TemporaryDirectory(prefix="tessera-checkpoints-",
                                                          ignore_cleanup_errors=True))
        base = _local_folders[-1].name
    if not context.getCheckpointDir():
        context.setCheckpointDir(base)
    return base.rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any storage that Spark can read."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for one run of a job, under the checkpoint folder.

    Nothing is created here; Spark creates the folder when it first writes to it.
    """
    return f"{checkpoint_base(spark)}/tessera-runs/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there afterwards.

    Used for intermediate tables that several later stages read (the cleaned friend graph,
    per-pair counts): they are computed once, and a lost executor recomputes nothing before
    the checkpoint.
    """
    checkpoint_base(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, for tables that each round of a loop computes from the last ones.

    The table is kept as Parquet, so that Spark plans the next round with its true size. Of a checkpoint it
    keeps the estimate, for a join the product of both sides' sizes: after some dozen rounds that number
    alone has millions of digits and fills the driver's memory.
    """
    path = run_folder(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def partition_count(spark: SparkSession) -> int:
    """The session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def kept_by(df: DataFrame, key: str) -> DataFrame:
    """``df`` held by the executors, divided and sorted by ``key``, for many joins on it.

    Such a join moves the other table only. What does not fit in memory lies on the executors' disks. Call
    ``unpersist`` on the result when the joins are done.
    """
    kept = (df.repartition(partition_count(df.sparkSession), key).sortWithinPartitions(key)
            .persist(StorageLevel.MEMORY_AND_DISK))
    kept.count()
    return kept
