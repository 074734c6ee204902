"""Benchmark run logs: per-run summaries, the run table, groups and comparisons.

Inputs are an *iterations* table (one row per timed iteration, keyed by
``mode``, ``run_timestamp`` and ``iteration``) and a *metadata* table (one row
per run folder).  Everything is grouped aggregation: per-run lists are bounded
by the run's own iterations, and per-group statistics are pooled from per-run
sums, so no step gathers a whole mode or benchmark into one task.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUN_KEY = ["mode", "run_timestamp"]
DEFAULT_MODES = ("standalone", "cluster")
MISSING_LABEL = "n/a"

RUN_TABLE_COLUMNS = [
    "mode",
    "run_timestamp",
    "run_dir",
    "benchmark_name",
    "benchmark_program",
    "benchmark_command_shell",
    "master",
    "raw_input_path",
    "raw_content_size_bytes",
    "raw_content_size_human",
    "processed_input_path",
    "processed_content_size_bytes",
    "processed_content_size_human",
    "repeats",
    "iterations_total",
    "iterations_ok",
    "iterations_failed",
    "durations_seconds_ok",
    "duration_avg_seconds_ok",
    "duration_min_seconds_ok",
    "duration_max_seconds_ok",
]

GROUP_COLUMNS = [
    "benchmark_name",
    "mode",
    "runs_included",
    "iterations_ok_total",
    "iterations_total",
    "duration_avg_seconds_ok",
    "duration_min_seconds_ok",
    "duration_max_seconds_ok",
    "raw_size",
    "processed_size",
]


def or_missing(column: Column) -> Column:
    """NULL or empty text becomes ``n/a``."""
    return F.when(column.isNull() | (column == ""), F.lit(MISSING_LABEL)).otherwise(column)


def run_summary(iterations: DataFrame) -> DataFrame:
    """One row per run: iteration counts and the successful durations.

    An iteration succeeds when its return code is 0 (dry runs included); the
    durations list is in iteration order and empty when nothing succeeded, in
    which case the statistics are NULL.
    """
    ok = F.col("return_code") == 0
    duration = F.when(ok, F.col("duration_seconds"))
    summary = iterations.groupBy(*RUN_KEY).agg(
        F.count(F.lit(1)).alias("iterations_total"),
        F.count_if(ok).alias("iterations_ok"),
        F.sort_array(F.collect_list(F.when(ok, F.struct("iteration", "duration_seconds")))).alias("_ok"),
        F.min(duration).alias("duration_min_seconds_ok"),
        F.max(duration).alias("duration_max_seconds_ok"),
        F.avg(duration).alias("duration_avg_seconds_ok"),
    )
    return summary.select(
        *RUN_KEY,
        F.concat_ws("/", "mode", "run_timestamp").alias("run_dir"),
        "iterations_total",
        "iterations_ok",
        (F.col("iterations_total") - F.col("iterations_ok")).alias("iterations_failed"),
        F.transform("_ok", lambda x: x["duration_seconds"]).alias("durations_seconds_ok"),
        "duration_min_seconds_ok",
        "duration_max_seconds_ok",
        "duration_avg_seconds_ok",
    )


def _size(which: str, field: str) -> Column:
    return F.col("data_sizes").getField(which).getField(field)


def run_table(
    summaries: DataFrame, metadata: DataFrame, modes: Iterable[str] | None = DEFAULT_MODES
) -> DataFrame:
    """Each run summary with its optional metadata and flattened data sizes.

    Runs of other mode folders are ignored; metadata with no summary is
    skipped; a run without metadata has NULL metadata columns.
    """
    if modes is not None:
        modes = list(modes)
        summaries = summaries.filter(F.col("mode").isin(modes))
        metadata = metadata.filter(F.col("mode").isin(modes))
    meta = metadata.select(
        *RUN_KEY,
        "benchmark_name",
        "benchmark_program",
        "benchmark_command_shell",
        "master",
        _size("raw", "path").alias("raw_input_path"),
        _size("raw", "content_size_bytes").alias("raw_content_size_bytes"),
        _size("raw", "content_size_human").alias("raw_content_size_human"),
        _size("processed", "path").alias("processed_input_path"),
        _size("processed", "content_size_bytes").alias("processed_content_size_bytes"),
        _size("processed", "content_size_human").alias("processed_content_size_human"),
        "repeats",
    )
    return summaries.join(meta, RUN_KEY, "left").select(*RUN_TABLE_COLUMNS).orderBy(*RUN_KEY)


def latest_run_per_mode(runs: DataFrame) -> DataFrame:
    """The run with the greatest ``run_timestamp`` (code-point order) in each mode."""
    others = [c for c in runs.columns if c != "mode"]
    latest = runs.groupBy("mode").agg(F.max_by(F.struct(*others), "run_timestamp").alias("_run"))
    return latest.select("mode", *[F.col(f"_run.{c}").alias(c) for c in others]).select(*runs.columns)


def _duration_sum(durations: Column) -> Column:
    return F.aggregate(durations, F.lit(0.0), lambda acc, x: acc + x)


def _labels(column: str) -> Column:
    return F.array_join(F.array_sort(F.collect_set(or_missing(F.col(column)))), ", ")


def run_group_summary(runs: DataFrame) -> DataFrame:
    """Per benchmark (NULL or empty as ``n/a``) and mode: pooled statistics.

    The mean pools all successful durations of the group's runs (it is not a
    mean of run means); size labels are distinct, sorted by code point and
    joined by ``", "``.
    """
    durations = F.col("durations_seconds_ok")
    grouped = runs.groupBy(or_missing(F.col("benchmark_name")).alias("benchmark_name"), "mode").agg(
        F.count(F.lit(1)).alias("runs_included"),
        F.sum(F.coalesce(F.col("iterations_ok"), F.lit(0))).cast("bigint").alias("iterations_ok_total"),
        F.sum(F.coalesce(F.col("iterations_total"), F.lit(0))).cast("bigint").alias("iterations_total"),
        F.try_divide(F.sum(_duration_sum(durations)), F.sum(F.size(durations))).alias("duration_avg_seconds_ok"),
        F.min(F.array_min(durations)).alias("duration_min_seconds_ok"),
        F.max(F.array_max(durations)).alias("duration_max_seconds_ok"),
        _labels("raw_content_size_human").alias("raw_size"),
        _labels("processed_content_size_human").alias("processed_size"),
    )
    return grouped.select(*GROUP_COLUMNS).orderBy("benchmark_name", "mode")


def compare_modes(groups: DataFrame, baseline: str = "standalone", other: str = "cluster") -> DataFrame:
    """Per benchmark: both pooled means, their ratio (other / baseline) and difference."""
    base_avg, other_avg = f"{baseline}_avg_seconds", f"{other}_avg_seconds"
    mean = F.col("duration_avg_seconds_ok")
    side_by_side = groups.groupBy("benchmark_name").agg(
        F.max(F.when(F.col("mode") == baseline, mean)).alias(base_avg),
        F.max(F.when(F.col("mode") == other, mean)).alias(other_avg),
    )
    return side_by_side.select(
        "benchmark_name",
        base_avg,
        other_avg,
        F.try_divide(F.col(other_avg), F.col(base_avg)).alias("ratio"),
        (F.col(other_avg) - F.col(base_avg)).alias("delta"),
    ).orderBy("benchmark_name")


def scale_labels(runs: DataFrame) -> tuple[str | None, str | None]:
    """The raw size labels of the smallest and largest known byte counts."""
    known = runs.filter(
        F.col("raw_content_size_bytes").isNotNull() & F.col("raw_content_size_human").isNotNull()
    )
    row = known.agg(
        F.min_by("raw_content_size_human", "raw_content_size_bytes").alias("base"),
        F.max_by("raw_content_size_human", "raw_content_size_bytes").alias("other"),
    ).first()
    return row["base"], row["other"]


def compare_scales(runs: DataFrame, base_label: str, other_label: str) -> DataFrame:
    """Per benchmark and mode: pooled means of the runs at two input sizes."""
    label = F.col("raw_content_size_human")
    durations = F.col("durations_seconds_ok")

    def pooled(which: str) -> Column:
        mine = label == which
        return F.try_divide(
            F.sum(F.when(mine, _duration_sum(durations))), F.sum(F.when(mine, F.size(durations)))
        )

    grouped = (
        runs.filter(label.isin(base_label, other_label))
        .groupBy(or_missing(F.col("benchmark_name")).alias("benchmark_name"), "mode")
        .agg(pooled(base_label).alias("base_avg_seconds"), pooled(other_label).alias("other_avg_seconds"))
    )
    return grouped.select(
        "benchmark_name",
        "mode",
        "base_avg_seconds",
        "other_avg_seconds",
        F.try_divide(F.col("other_avg_seconds"), F.col("base_avg_seconds")).alias("ratio"),
        (F.col("other_avg_seconds") - F.col("base_avg_seconds")).alias("delta"),
    ).orderBy("benchmark_name", "mode")
