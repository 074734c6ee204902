"""The run-log report: scan runs, attach metadata, summarise per group, export.

Exports go to a new folder under the output root each time (never replacing
an earlier export): the run table as CSV with a header (without the list of
durations), the run table as JSON, the group summary as JSON, and the numbers
of runs found and included.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tidewater.operators.runs import (
    DEFAULT_MODES,
    RUN_TABLE_COLUMNS,
    latest_run_per_mode,
    run_group_summary,
    run_table,
)
from tidewater.sources.sinks import literal_rows

_LONG_COLUMNS = {
    "raw_content_size_bytes",
    "processed_content_size_bytes",
    "repeats",
    "iterations_total",
    "iterations_ok",
    "iterations_failed",
}
_DOUBLE_COLUMNS = {"duration_avg_seconds_ok", "duration_min_seconds_ok", "duration_max_seconds_ok"}

RUN_CSV_COLUMNS = [c for c in RUN_TABLE_COLUMNS if c != "durations_seconds_ok"]
RUN_CSV_SCHEMA = StructType(
    [
        StructField(
            c,
            LongType() if c in _LONG_COLUMNS else DoubleType() if c in _DOUBLE_COLUMNS else StringType(),
        )
        for c in RUN_CSV_COLUMNS
    ]
)

# Text kept exactly as is, with quotes doubled and line breaks inside quotes; NULL and
# empty text are both written as an empty field.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "nullValue": "",
    "escape": '"',
}


@dataclass(frozen=True)
class ExportPaths:
    folder: str

    @property
    def runs_csv(self) -> str:
        return f"{self.folder}/runs_csv"

    @property
    def runs_json(self) -> str:
        return f"{self.folder}/runs_json"

    @property
    def groups_json(self) -> str:
        return f"{self.folder}/groups_json"

    @property
    def counts_json(self) -> str:
        return f"{self.folder}/counts_json"


def new_export_folder(output_root: str) -> ExportPaths:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S.%fZ")
    return ExportPaths(f"{output_root.rstrip('/')}/{stamp}-{uuid.uuid4().hex[:8]}")


COUNTS_SCHEMA = StructType([StructField("runs_found", LongType()), StructField("runs_included", LongType())])


def export_run_report(
    runs: DataFrame, groups: DataFrame, output_root: str, counts: tuple[int, int] | None = None
) -> ExportPaths:
    """Write the run table (CSV and JSON) and the groups (JSON) to a new folder.

    ``counts``, runs found and included, are written too when given.
    """
    paths = new_export_folder(output_root)
    runs.select(*RUN_CSV_COLUMNS).write.mode("error").options(**CSV_WRITE_OPTIONS).csv(
        paths.runs_csv
    )
    runs.write.mode("error").json(paths.runs_json)
    groups.coalesce(1).write.mode("error").json(paths.groups_json)
    if counts is not None:
        spark = runs.sparkSession
        literal_rows(spark, [counts], COUNTS_SCHEMA).coalesce(1).write.mode("error").json(paths.counts_json)
    return paths


def read_runs_csv(spark: SparkSession, path: str) -> DataFrame:
    """The exported run table as read back: empty fields are NULL."""
    return spark.read.schema(RUN_CSV_SCHEMA).options(header="true", nullValue="", multiLine="true", escape='"').csv(path)


@dataclass(frozen=True)
class RunReport:
    runs_found: int
    runs_included: int
    runs: DataFrame
    groups: DataFrame
    export: ExportPaths


def run_report(
    summaries: DataFrame,
    metadata: DataFrame,
    output_root: str,
    latest_only: bool = False,
    modes: tuple[str, ...] = DEFAULT_MODES,
) -> RunReport:
    """Scan runs, attach metadata, optionally keep the latest run per mode, group, export.

    ``summaries`` holds one row per run, as ``operators.runs.run_summary``
    computes from iterations or ``sources.runlogs.read_run_summaries`` reads.
    The exported run table holds the included runs; ``runs_found`` counts all
    scanned runs and ``runs_included`` those kept by the latest-only cut.
    """
    runs = run_table(summaries, metadata, modes)
    found = runs.count()
    included_runs = latest_run_per_mode(runs).orderBy("mode", "run_timestamp") if latest_only else runs
    included = included_runs.count() if latest_only else found
    groups = run_group_summary(included_runs)
    export = export_run_report(included_runs, groups, output_root, (found, included))
    return RunReport(found, included, included_runs, groups, export)
