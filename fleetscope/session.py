"""Session settings and the shared working folder jobs write into.

Jobs that materialise intermediate results (checkpoints, the history store,
snapshot tables of a run) use the cluster's checkpoint folder, which must be on
shared storage. It is read from the session (`spark.checkpoint.dir`); only when it
is unset is a folder under the SQL warehouse chosen.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

WORKSPACE_CONF = "fleetscope.workspace"


def build_session(master: str | None = None, app_name: str = "fleetscope", shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs are designed for.

    AQE re-plans joins and shuffle sizes at runtime (and splits skewed join
    partitions); the session time zone is UTC so landing times bucket the same on
    every machine; the web UI stays off for batch runs.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting one under the warehouse only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        configured = f"{warehouse}/_fleetscope_checkpoints"
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def workspace_root(spark: SparkSession) -> str:
    """Where jobs keep the tables they write: `fleetscope.workspace`, else the checkpoint folder."""
    configured = spark.conf.get(WORKSPACE_CONF, None)
    root = configured.rstrip("/") if configured else f"{checkpoint_root(spark)}/fleetscope"
    checkpoint_root(spark)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, so concurrent or repeated runs never collide."""
    return f"{workspace_root(spark)}/{job}/{uuid.uuid4().hex[:12]}"


@contextmanager
def session_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Set one SQL setting for the statements run inside the block, then restore it."""
    old = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


LOG_WRITER_CONF = "spark.sql.streaming.checkpointFileManagerClass"
LOCAL_LOG_WRITER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


@contextmanager
def stream_logs(spark: SparkSession, *folders: str) -> Iterator[None]:
    """Let streams that start and run inside the block write their logs in `folders` quickly.

    A micro-batch writes three or four small log files. On a local disk Spark's usual
    writer starts several child processes for each, which takes longer than a few uploads
    do; the one set here renames a finished file into place just the same, without them.
    Any other file system, and a session that names a writer itself, keeps its own.
    """
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    roots = [spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f) for f in folders]
    local = all(p.getFileSystem(conf).getUri().getScheme() == "file" for p in roots)
    if local and not spark.conf.get(LOG_WRITER_CONF, None) and not conf.get(LOG_WRITER_CONF):
        with session_conf(spark, LOG_WRITER_CONF, LOCAL_LOG_WRITER):
            yield
    else:
        yield
