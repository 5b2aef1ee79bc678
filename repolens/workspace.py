"""Where jobs write intermediate tables, outputs and streaming progress.

On a cluster the shared folder is the one named by ``spark.checkpoint.dir``;
jobs read it from the session and never fall back to a machine-local folder.
Only a local-mode session without that setting (a laptop or a test) gets a
fresh temporary folder, which is then registered as its checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def _configured_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get(_CONF_KEY, None)
    if value:
        return value
    try:
        current = spark.sparkContext.getCheckpointDir()
    except Exception:
        current = None
    return current or None


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, created for local sessions if unset."""
    configured = _configured_dir(spark)
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {_CONF_KEY} to a folder every executor can reach before running this job"
        )
    folder = tempfile.mkdtemp(prefix="repolens-")
    spark.conf.set(_CONF_KEY, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable and return the shared folder."""
    folder = shared_dir(spark)
    try:
        current = spark.sparkContext.getCheckpointDir()
    except Exception:
        current = None
    if not current:
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    base = shared_dir(spark)
    path = f"{base}/{job}/{uuid.uuid4().hex}"
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
    return path


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return a scan of it.

    Later stages start from the written table: its plan is computed once,
    and a lost executor costs a re-read instead of a recomputation.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def path_version(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """Modification time, size in bytes and number of files of a file or folder."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    summary = fs.getContentSummary(p)
    return fs.getFileStatus(p).getModificationTime(), summary.getLength(), summary.getFileCount()
