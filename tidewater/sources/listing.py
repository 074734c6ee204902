"""Recursive listings of storage folders as DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.storage import ancestor_paths
from tidewater.session import qualified_path


def read_storage_listing(spark: SparkSession, root: str) -> DataFrame:
    """Files below ``root`` as ``(path, is_dir, length, modification_time)``.

    Spark's file listing yields data files only (no directories, and it skips
    hidden and empty files); directories are derived from the file paths.
    Only path, length and time are read, never file contents.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", "length", F.col("modificationTime").alias("modification_time"))
    )
    base = qualified_path(spark, root)
    dirs = (
        files.select(F.explode(ancestor_paths(F.col("path"))).alias("path"))
        .filter((F.col("path") == base) | F.col("path").startswith(base.rstrip("/") + "/"))
        .distinct()
        .select("path", F.lit(True).alias("is_dir"), F.lit(0).cast("bigint").alias("length"),
                F.lit(None).cast("timestamp").alias("modification_time"))
    )
    return files.select("path", F.lit(False).alias("is_dir"), "length", "modification_time").unionByName(dirs)
