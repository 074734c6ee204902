"""Named queries over a folder of Parquet tables.

Each function takes ``(spark, tables_dir)``, where ``tables_dir`` holds one
``<table>.parquet`` per table, and returns a DataFrame.  The raw tables are:

* ``position_reports``: raw reports with a ``source_file`` column;
* ``position_csv_lines``: the text lines of raw CSV drop files;
* ``benchmark_runs`` and ``benchmark_iterations``: benchmark run logs;
* ``storage_listing``: a recursive listing of storage folders.

Analytics queries read the clean dataset as the cleaning job writes it: the
job runs once per session and input into the cluster-shared scratch folder,
and later queries read the written, partitioned Parquet (so ``year``/``month``
filters prune folders and other filters reach the scan).
"""

from __future__ import annotations

import threading
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import quality as q
from tidewater.operators import runs as r
from tidewater.operators.filters import PositionFilters
from tidewater.operators.storage import directory_profile
from tidewater.plans.analytics import count_job, show_job, stats_job
from tidewater.plans.preprocess import PreprocessResult, preprocess, result_frame
from tidewater.plans.run_report import export_run_report, read_runs_csv, run_report
from tidewater.session import new_scratch_folder
from tidewater.sources.positions import (
    csv_lines_to_reports,
    exclude_files,
    read_position_table,
)
from tidewater.sources.sinks import (
    read_clean,
    read_quarantine,
    read_reason_counts,
    read_summary,
    write_clean,
    write_quarantine,
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


# ---------------------------------------------------------------- raw reports


def raw_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_position_table(spark, table_path(tables_dir, "position_reports"))


def kept_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw reports of files not excluded by the default regex."""
    return exclude_files(raw_reports(spark, tables_dir))


def annotated_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.annotate_quality(kept_reports(spark, tables_dir))


def position_quality_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return annotated_reports(spark, tables_dir)


def clean_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.clean_split(annotated_reports(spark, tables_dir))


def quarantine_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.quarantine_split(annotated_reports(spark, tables_dir))


def quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one-row quality report, as the cleaning job writes it (quality_report/summary)."""
    return read_summary(spark, prepared_outputs(spark, tables_dir).paths.summary)


def quarantine_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined rows per reason, as written to quality_report/reason_counts."""
    counts = read_reason_counts(spark, prepared_outputs(spark, tables_dir).paths.reason_counts)
    return counts.orderBy(F.desc("records"), F.asc("reason"))


def record_signatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.record_signatures(kept_reports(spark, tables_dir))


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.duplicate_groups(kept_reports(spark, tables_dir))


def duplicate_group_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each kept report with the number of kept reports holding the same seven fields."""
    return q.with_copy_count(kept_reports(spark, tables_dir)).drop("_row_id")


def quality_by_source_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counters per kept source file."""
    return q.quality_by_source_file(annotated_reports(spark, tables_dir))


def csv_typed_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = read_table(spark, tables_dir, "position_csv_lines")
    return csv_lines_to_reports(lines).drop("_row_id")


# ---------------------------------------------------------------- sinks and jobs


def clean_sink_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the clean dataset partitioned by year and month, read it back."""
    path = new_scratch_folder(spark, "clean-roundtrip")
    write_clean(clean_positions(spark, tables_dir), path)
    return read_clean(spark, path)


def quarantine_sink_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the quarantine dataset partitioned by primary reason, read it back."""
    path = new_scratch_folder(spark, "quarantine-roundtrip")
    write_quarantine(quarantine_positions(spark, tables_dir), path)
    return read_quarantine(spark, path)


def preprocess_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    result = preprocess(spark, raw_reports(spark, tables_dir), new_scratch_folder(spark, "preprocess"))
    return result_frame(spark, result)


def preprocess_without_exclusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    result = preprocess(
        spark,
        raw_reports(spark, tables_dir),
        new_scratch_folder(spark, "preprocess-all-files"),
        exclude_file_regex="",
    )
    return result_frame(spark, result)


def preprocess_csv_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaning job over CSV text held as a table of lines, one file per source_file."""
    lines = read_table(spark, tables_dir, "position_csv_lines")
    result = preprocess(spark, csv_lines_to_reports(lines), new_scratch_folder(spark, "preprocess-csv"))
    return result_frame(spark, result)


# ---------------------------------------------------------------- the clean dataset, prepared once

@dataclass(frozen=True)
class PreparedTables:
    """The cleaning job's result and its written datasets, read once."""

    result: PreprocessResult
    clean: DataFrame
    quarantine: DataFrame


_prepared: dict[tuple[str, str], PreparedTables] = {}
_prepared_lock = threading.Lock()


def prepared_tables(spark: SparkSession, tables_dir: str) -> PreparedTables:
    """The cleaning job on ``position_reports``, run once per session.

    Its outputs are written below the session's shared scratch folder and are
    not changed afterwards, so the DataFrames reading them (with their file
    listings) are kept and reused by later queries.
    """
    key = (spark.sparkContext.applicationId, table_path(tables_dir, "position_reports"))
    with _prepared_lock:
        if key not in _prepared:
            base = new_scratch_folder(spark, "prepared")
            result = preprocess(spark, raw_reports(spark, tables_dir), base)
            _prepared[key] = PreparedTables(
                result, read_clean(spark, result.paths.clean), read_quarantine(spark, result.paths.quarantine)
            )
        return _prepared[key]


def prepared_outputs(spark: SparkSession, tables_dir: str) -> PreprocessResult:
    """Result of the cleaning job on ``position_reports`` (run once per session)."""
    return prepared_tables(spark, tables_dir).result


def clean_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepared_tables(spark, tables_dir).clean


def quarantine_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepared_tables(spark, tables_dir).quarantine


def busiest_vessel(spark: SparkSession, tables_dir: str) -> str | None:
    """The vessel id held by the most raw reports (ties broken by id)."""
    row = (
        read_table(spark, tables_dir, "position_reports")
        .filter(F.col("vessel_id").isNotNull())
        .groupBy("vessel_id")
        .agg(F.count(F.lit(1)).alias("reports"))
        .orderBy(F.desc("reports"), F.asc("vessel_id"))
        .first()
    )
    return None if row is None else row["vessel_id"]


def of_vessel(clean: DataFrame, vessel_id: str | None) -> DataFrame:
    """Rows of one vessel, compared exactly; no rows when there is no vessel."""
    if vessel_id is None:
        return clean.filter(F.lit(False))
    return clean.filter(F.col("vessel_id") == F.lit(vessel_id))


# ---------------------------------------------------------------- counts

JULY_2018 = dict(year=2018, month=7)
DECEMBER_2018 = dict(year=2018, month=12)


def count_all_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return count_job(clean_dataset(spark, tables_dir))


def count_december_2018(spark: SparkSession, tables_dir: str) -> DataFrame:
    return count_job(clean_dataset(spark, tables_dir), PositionFilters(**DECEMBER_2018))


def count_july_2018(spark: SparkSession, tables_dir: str) -> DataFrame:
    return count_job(clean_dataset(spark, tables_dir), PositionFilters(**JULY_2018))


def count_july_fast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return count_job(clean_dataset(spark, tables_dir), PositionFilters(**JULY_2018, min_speed=20))


def count_december_slow(spark: SparkSession, tables_dir: str) -> DataFrame:
    return count_job(clean_dataset(spark, tables_dir), PositionFilters(**DECEMBER_2018, max_speed=1))


def count_july_speed_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return count_job(
        clean_dataset(spark, tables_dir), PositionFilters(**JULY_2018, min_speed=5, max_speed=15)
    )


GEO_WINDOW = ("lon BETWEEN 23.6 AND 23.9", "lat BETWEEN 37.7 AND 37.95")


def count_geo_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return count_job(clean_dataset(spark, tables_dir), PositionFilters(where=GEO_WINDOW))


def count_job_example(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The count job with calendar and speed filters: fast July 2018 traffic."""
    return count_job(clean_dataset(spark, tables_dir), PositionFilters(**JULY_2018, min_speed=20))


# ---------------------------------------------------------------- listings

MAP_COLUMNS = ["timestamp", "vessel_id", "lon", "lat", "speed"]


def show_july_fast_newest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return show_job(
        clean_dataset(spark, tables_dir),
        PositionFilters(**JULY_2018, min_speed=15),
        sort_by="timestamp",
        sort_desc=True,
        limit=20,
    )


def show_july_faster_newest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return show_job(
        clean_dataset(spark, tables_dir),
        PositionFilters(**JULY_2018, min_speed=20),
        sort_by="timestamp",
        sort_desc=True,
        limit=20,
    )


def show_july_fast_any(spark: SparkSession, tables_dir: str) -> DataFrame:
    return show_job(clean_dataset(spark, tables_dir), PositionFilters(**JULY_2018, min_speed=15), limit=10)


def show_northeast_newest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return show_job(
        clean_dataset(spark, tables_dir),
        PositionFilters(where=("lon > 23.6", "lat > 37.7")),
        select=["vessel_id", "speed", "lon", "lat"],
        sort_by="timestamp",
        sort_desc=True,
        limit=10,
    )


def show_vessel_december_oldest(spark: SparkSession, tables_dir: str) -> DataFrame:
    vessel = busiest_vessel(spark, tables_dir)
    return show_job(
        of_vessel(clean_dataset(spark, tables_dir), vessel),
        PositionFilters(**DECEMBER_2018),
        sort_by="timestamp",
        limit=30,
    )


def show_july_columns_any(spark: SparkSession, tables_dir: str) -> DataFrame:
    return show_job(clean_dataset(spark, tables_dir), PositionFilters(**JULY_2018), select=MAP_COLUMNS, limit=15)


def show_time_window_oldest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return show_job(
        clean_dataset(spark, tables_dir),
        PositionFilters(from_ts=1530403200000, to_ts=1530489599000, calendar_partitions=True),
        sort_by="timestamp",
        limit=25,
    )


def show_course_sector_any(spark: SparkSession, tables_dir: str) -> DataFrame:
    return show_job(
        clean_dataset(spark, tables_dir),
        PositionFilters(min_speed=12, where=("course BETWEEN 45 AND 135",)),
        select=["timestamp", "vessel_id", "speed", "course", "lon", "lat"],
        limit=20,
    )


def show_newest_overall(spark: SparkSession, tables_dir: str) -> DataFrame:
    return show_job(
        clean_dataset(spark, tables_dir),
        select=["timestamp", "vessel_id", "speed"],
        sort_by="timestamp",
        sort_desc=True,
        limit=25,
    )


def show_july_newest_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return show_job(
        clean_dataset(spark, tables_dir),
        PositionFilters(**JULY_2018),
        select=["timestamp", "vessel_id", "speed", "lon", "lat"],
        sort_by="timestamp",
        sort_desc=True,
        limit=20,
    )


def show_job_example(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The show job with its default projection: newest fast July 2018 reports."""
    return show_job(
        clean_dataset(spark, tables_dir),
        PositionFilters(**JULY_2018, min_speed=15),
        sort_by="timestamp",
        sort_desc=True,
        limit=20,
    )


def vessel_track_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean report of the busiest vessel, in time order (no limit)."""
    vessel = busiest_vessel(spark, tables_dir)
    return (
        of_vessel(clean_dataset(spark, tables_dir), vessel)
        .orderBy(F.asc_nulls_first("timestamp"))
        .select("timestamp", "lon", "lat", "speed", "course", "heading", "year", "month")
    )


# ---------------------------------------------------------------- statistics

YEAR_2018 = PositionFilters(year=2018)


def stats_speed_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats_job(clean_dataset(spark, tables_dir), YEAR_2018, "month", "speed", "month", limit=12)


def stats_speed_by_month_busiest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats_job(
        clean_dataset(spark, tables_dir),
        YEAR_2018,
        "month",
        "speed",
        "records",
        order_desc=True,
        limit=12,
        then_by="month",
    )


def stats_speed_course_by_year_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats_job(
        clean_dataset(spark, tables_dir), None, ["year", "month"], ["speed", "course"], "year", limit=24
    )


def stats_heading_course_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats_job(
        clean_dataset(spark, tables_dir), YEAR_2018, "month", ["heading", "course"], "month", limit=12
    )


def stats_speed_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats_job(clean_dataset(spark, tables_dir), YEAR_2018, "hour", "speed", "hour", limit=24)


def stats_speed_by_vessel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 vessels with the most clean reports; ties at the cut go to the smaller id."""
    return stats_job(
        clean_dataset(spark, tables_dir), None, "vessel_id", "speed", "records", True, limit=50, then_by="vessel_id"
    )


def stats_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats_job(clean_dataset(spark, tables_dir), None, ["year", "month", "day"], [], limit=None)


def stats_global_movement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats_job(clean_dataset(spark, tables_dir), None, None, ["speed", "heading", "course"], limit=None)


def stats_vessel_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    vessel = busiest_vessel(spark, tables_dir)
    return stats_job(
        of_vessel(clean_dataset(spark, tables_dir), vessel),
        None,
        ["year", "month"],
        "speed",
        ["year", "month"],
        limit=None,
    )


def stats_quarantine_by_reason_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine volume per primary reason and month, unrepaired speeds."""
    return stats_job(
        quarantine_dataset(spark, tables_dir),
        None,
        ["quarantine_reason_primary", "year", "month"],
        "speed",
        limit=None,
    )


def stats_job_example(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stats job: 2018 speed statistics by month, in month order."""
    return stats_speed_by_month(spark, tables_dir)


# ---------------------------------------------------------------- benchmark run logs


def run_iterations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "benchmark_iterations")


def run_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "benchmark_runs")


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run of any mode folder: iteration counts and successful durations."""
    return r.run_summary(run_iterations(spark, tables_dir))


def run_log_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standalone and cluster runs with their optional metadata."""
    return r.run_table(run_summary(spark, tables_dir), run_metadata(spark, tables_dir))


def latest_run_per_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.latest_run_per_mode(run_log_scan(spark, tables_dir))


def run_group_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.run_group_summary(run_log_scan(spark, tables_dir))


def run_comparison_modes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.compare_modes(run_group_summary(spark, tables_dir))


def run_comparison_scales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Larger against smaller raw input, with the two labels found in the runs."""
    runs = run_log_scan(spark, tables_dir)
    base, other = r.scale_labels(runs)
    return r.compare_scales(runs, base, other)


def run_report_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export runs and groups to a new folder; return the run CSV read back."""
    runs = run_log_scan(spark, tables_dir)
    paths = export_run_report(runs, r.run_group_summary(runs), new_scratch_folder(spark, "run-report"))
    return read_runs_csv(spark, paths.runs_csv)


def run_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    report = run_report(
        run_summary(spark, tables_dir), run_metadata(spark, tables_dir), new_scratch_folder(spark, "run-report")
    )
    return report.groups


def run_report_latest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    report = run_report(
        run_summary(spark, tables_dir),
        run_metadata(spark, tables_dir),
        new_scratch_folder(spark, "run-report"),
        latest_only=True,
    )
    return report.groups


# ---------------------------------------------------------------- storage


def dataset_size_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return directory_profile(read_table(spark, tables_dir, "storage_listing"))
