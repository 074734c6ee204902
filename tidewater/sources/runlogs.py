"""Benchmark run-log folders as DataFrames.

A run folder is ``<runs_dir>/<mode>/<run_timestamp>/`` holding multi-line JSON
documents ``meta.json`` (run metadata), ``results.json`` (``{"results":
[...]}``, one entry per timed iteration) and ``summary.json`` (the run's
iteration counts and successful durations).  Mode and run timestamp come from
the folder names.  Documents are schemaless at the source, so they are read
with a declared schema and a missing key reads as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)


SIZE_PROFILE = StructType(
    [
        StructField("path", StringType()),
        StructField("available", BooleanType()),
        StructField("dir_count", LongType()),
        StructField("file_count", LongType()),
        StructField("content_size_bytes", LongType()),
        StructField("content_size_human", StringType()),
        StructField("error", StringType()),
        StructField("dry_run", BooleanType()),
    ]
)

META_SCHEMA = StructType(
    [
        StructField("master", StringType()),
        StructField("benchmark_name", StringType()),
        StructField("benchmark_program", StringType()),
        StructField("benchmark_command", ArrayType(StringType())),
        StructField("benchmark_command_shell", StringType()),
        StructField("created_at_utc", StringType()),
        StructField(
            "query",
            StructType(
                [
                    StructField("input", StringType()),
                    StructField("year", LongType()),
                    StructField("group_by", StringType()),
                    StructField("metrics", StringType()),
                    StructField("order_by", StringType()),
                    StructField("limit", LongType()),
                    StructField("query_override", StringType()),
                ]
            ),
        ),
        StructField(
            "data_sizes",
            StructType([StructField("raw", SIZE_PROFILE), StructField("processed", SIZE_PROFILE)]),
        ),
        StructField("repeats", LongType()),
        StructField("timeout_sec", LongType()),
        StructField("dry_run", BooleanType()),
    ]
)

ITERATION_SCHEMA = StructType(
    [
        StructField("iteration", LongType()),
        StructField("command", ArrayType(StringType())),
        StructField("started_at_utc", StringType()),
        StructField("finished_at_utc", StringType()),
        StructField("duration_seconds", DoubleType()),
        StructField("return_code", LongType()),
        StructField("timed_out", BooleanType()),
        StructField("stdout_file", StringType()),
        StructField("stderr_file", StringType()),
        StructField("dry_run", BooleanType()),
    ]
)

RESULTS_SCHEMA = StructType([StructField("results", ArrayType(ITERATION_SCHEMA))])

SUMMARY_SCHEMA = StructType(
    [
        StructField("iterations_total", LongType()),
        StructField("iterations_ok", LongType()),
        StructField("iterations_failed", LongType()),
        StructField("durations_seconds_ok", ArrayType(DoubleType())),
        StructField("duration_min_seconds_ok", DoubleType()),
        StructField("duration_max_seconds_ok", DoubleType()),
        StructField("duration_avg_seconds_ok", DoubleType()),
    ]
)

# <runs_dir>/<mode>/<run_timestamp>/<document>.json
_RUN_FOLDER = r"([^/]+)/([^/]+)/[^/]+$"


def _run_documents(spark: SparkSession, runs_dir: str, name: str, schema: StructType) -> DataFrame:
    df = (
        spark.read.schema(schema)
        .options(multiLine="true", recursiveFileLookup="true", pathGlobFilter=name)
        .json(runs_dir)
    )
    path = F.col("_metadata.file_path")
    return df.select(
        F.regexp_extract(path, _RUN_FOLDER, 1).alias("mode"),
        F.regexp_extract(path, _RUN_FOLDER, 2).alias("run_timestamp"),
        "*",
    )


def read_run_metadata(spark: SparkSession, runs_dir: str) -> DataFrame:
    """One row per ``meta.json``, shaped like the run metadata table."""
    return _run_documents(spark, runs_dir, "meta.json", META_SCHEMA)


def read_run_summaries(spark: SparkSession, runs_dir: str) -> DataFrame:
    """One row per ``summary.json``, shaped like ``operators.runs.run_summary``.

    A missing durations list reads as an empty list.
    """
    summaries = _run_documents(spark, runs_dir, "summary.json", SUMMARY_SCHEMA)
    return summaries.select(
        "mode",
        "run_timestamp",
        F.concat_ws("/", "mode", "run_timestamp").alias("run_dir"),
        "iterations_total",
        "iterations_ok",
        "iterations_failed",
        F.coalesce("durations_seconds_ok", F.array().cast("array<double>")).alias("durations_seconds_ok"),
        "duration_min_seconds_ok",
        "duration_max_seconds_ok",
        "duration_avg_seconds_ok",
    )


def read_run_iterations(spark: SparkSession, runs_dir: str) -> DataFrame:
    """One row per iteration listed in a ``results.json``."""
    results = _run_documents(spark, runs_dir, "results.json", RESULTS_SCHEMA)
    return results.select("mode", "run_timestamp", F.explode("results").alias("r")).select(
        "mode", "run_timestamp", "r.*"
    )
