"""Session helpers: the shared work folder and sizing of broadcasts.

Jobs that cut lineage or stage result tables write below the folder the
cluster names in ``spark.checkpoint.dir``.  That folder must be on storage
every executor can reach; it is read from the session and never invented on
a cluster.  Only a local-mode session without the setting gets a private
scratch folder, which keeps tests and single-machine runs working.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def workspace_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir``.  When it is unset and the master is
    local, a fresh scratch folder is created and registered; on a cluster an
    unset folder is an error, because a machine-local folder would not be
    visible to other executors.
    """
    conf_dir = spark.conf.get(_CHECKPOINT_KEY, None)
    sc = spark.sparkContext
    if conf_dir:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder on shared storage "
            "that all executors can reach"
        )
    local_dir = tempfile.mkdtemp(prefix="postlens-")
    spark.conf.set(_CHECKPOINT_KEY, local_dir)
    sc.setCheckpointDir(local_dir)
    return local_dir


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path below the work folder for one run of one step."""
    path = f"{workspace_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    _SCRATCH.add(path)
    return path


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Delete what a step wrote to its scratch path, once nothing reads it.

    Only paths that :func:`scratch_path` named in this process are accepted.
    """
    if path not in _SCRATCH:
        raise ValueError(f"not a scratch path of this process: {path}")
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    _SCRATCH.remove(path)


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared checkpoint folder and cut its lineage.

    The rows are cached while the checkpoint is written, so they are
    computed once, not once for the count and again for the write.  A
    reliable checkpoint survives the loss of executors, so values computed
    once (sampled range bounds, fitted labels) stay fixed if tasks are
    retried.
    """
    workspace_dir(df.sparkSession)
    cached = df.persist()
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


def default_parallelism(spark: SparkSession) -> int:
    """The shuffle partition count the session is sized for."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


@contextmanager
def arrow_transfers(spark: SparkSession):
    """Send driver-side data to Spark as Arrow batches within the block.

    A DataFrame made from local data without Arrow is backed by Python
    workers that every later action restarts; with Arrow it becomes a local
    relation inside the JVM.  The session's setting is restored afterwards.
    """
    key = "spark.sql.execution.arrow.pyspark.enabled"
    with _ARROW_LOCK:
        before = spark.conf.get(key, None)
        spark.conf.set(key, "true")
        try:
            yield
        finally:
            if before is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, before)


# Scratch paths named in this process and not removed yet.
_SCRATCH: set[str] = set()
# Serialises the setting's toggle when several threads submit jobs.
_ARROW_LOCK = threading.Lock()
