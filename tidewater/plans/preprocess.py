"""The cleaning job: raw reports to clean, quarantine and quality-report outputs.

Duplicate detection runs once: the bitmap of repeated records and the rows that
had to be compared are persisted (memory, spilling to disk; recomputed from the
deterministic lineage if an executor is lost).  All other rows are read and
flagged again for the counters and for each output, so that no copy of the whole
input takes memory from the sorts of the writers.  The counters come from a
single aggregation.
One save mode applies to all four outputs:

* ``overwrite`` replaces each output, so a rerun after a stopped run leaves
  exactly the outputs of one uninterrupted run;
* ``append`` adds rows (and a summary row) without de-duplicating against
  earlier loads; it fails before any work on outputs of the incremental
  ingest, whose readers see only what the ingest has logged;
* ``ignore`` leaves each existing output untouched;
* ``error`` fails before any work if any output exists, changing nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidewater.functions.quality import DEFAULT_RULES, QualityRule
from tidewater.operators.quality import (
    apply_rules,
    clean_split,
    compare_copies,
    quality_summary,
    quarantine_split,
    reason_counts,
    repeated_records,
)
from tidewater.schemas import ROW_ID, SUMMARY_SCHEMA
from tidewater.sources.positions import DEFAULT_EXCLUDE_REGEX, exclude_files
from tidewater.sources.sinks import (
    OutputPaths,
    existing_outputs,
    is_stream_output,
    literal_rows,
    normalize_mode,
    summary_schema_for,
    write_clean,
    write_quarantine,
    write_small,
)

RESULT_SCHEMA = StructType(
    [StructField(c, LongType(), False) for c in ("total_records", "clean_records", "quarantine_records")]
)


@dataclass(frozen=True)
class PreprocessResult:
    counters: dict[str, int]
    paths: OutputPaths

    @property
    def total(self) -> int:
        return self.counters["total_records"]

    @property
    def clean(self) -> int:
        return self.counters["clean_records"]

    @property
    def quarantine(self) -> int:
        return self.counters["quarantine_records"]


def preprocess(
    spark: SparkSession,
    raw: DataFrame,
    output_base: str,
    mode: str = "overwrite",
    exclude_file_regex: str | None = DEFAULT_EXCLUDE_REGEX,
    rules: tuple[QualityRule, ...] = DEFAULT_RULES,
) -> PreprocessResult:
    """Run the cleaning job on ``raw`` (as returned by a ``tidewater.sources`` reader).

    Repeated records are looked up first.  Only rows that may be copies are kept
    until all outputs are written.
    """
    mode = normalize_mode(mode)
    paths = OutputPaths(output_base.rstrip("/"))
    if mode == "error":
        present = existing_outputs(spark, paths)
        if present:
            raise FileExistsError(f"Outputs already exist: {', '.join(present)}")

    if mode == "append":
        streamed = [p for p in (paths.clean, paths.quarantine) if is_stream_output(spark, p)]
        if streamed:
            raise FileExistsError(f"Readers would not see rows appended to outputs of the ingest: {', '.join(streamed)}")

    kept = compact_row_ids(exclude_files(raw, exclude_file_regex))
    repeated = repeated_records(kept)
    single, few, many = compare_copies(kept, repeated)
    held = [part.persist(StorageLevel.MEMORY_AND_DISK) for part in (repeated, few, many)]
    annotated = apply_rules(single.union(few).union(many), rules)
    try:
        counters = quality_summary(annotated, rules).first().asDict()
        write_quarantine(quarantine_split(annotated, rules), paths.quarantine, mode)
        write_clean(clean_split(annotated, rules), paths.clean, mode)
        names = list(counters)
        schema = SUMMARY_SCHEMA if names == SUMMARY_SCHEMA.names else summary_schema_for(names)
        summary = literal_rows(spark, [tuple(counters[n] for n in names)], schema)
        write_small(reason_counts(summary, rules), paths.reason_counts, mode)
        write_small(summary, paths.summary, mode)
    finally:
        for part in held:
            part.unpersist()
    return PreprocessResult(counters, paths)


def compact_row_ids(kept: DataFrame) -> DataFrame:
    """Replace the row identity by a unique 64-bit number before rows are shuffled.

    The number is the task partition and position
    (``monotonically_increasing_id``).  Spark's file splits are deterministic, so
    a repeated task gives the same numbers.  Sorting, grouping
    and joining on one long is much cheaper than on a (path, position) struct.
    """
    return kept.withColumn(ROW_ID, F.monotonically_increasing_id())


def result_frame(spark: SparkSession, result: PreprocessResult) -> DataFrame:
    """One row: total, clean and quarantined counts."""
    return literal_rows(spark, [(result.total, result.clean, result.quarantine)], RESULT_SCHEMA)
