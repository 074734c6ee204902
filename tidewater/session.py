"""Session helpers: the shared scratch folder and a fresh folder per use."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_scratch_root(spark: SparkSession) -> str:
    """Return the cluster-shared folder named by ``spark.checkpoint.dir``.

    Derived tables and sink outputs of the named queries are written below this
    folder, never to a machine-local temporary folder, so that every executor
    (and a restarted driver) sees them.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; point it at a folder shared by the cluster"
        )
    return root.rstrip("/")


def new_scratch_folder(spark: SparkSession, label: str) -> str:
    """A path below the shared scratch root that no earlier run has used."""
    return f"{shared_scratch_root(spark)}/{label}-{uuid.uuid4().hex}"


def qualified_path(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme and authority of its file system, as Spark reports file paths."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hpath).toString()


def hadoop_path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (any Hadoop-compatible URI)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
