"""Audit of an output base of the cleaning job: do the folders agree with the quality report?"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from tidewater.operators.quality import REASON_CODES, hard_reason_names, split_repeated
from tidewater.schemas import RAW_FIELDS
from tidewater.session import hadoop_path_exists
from tidewater.sources.sinks import (
    OutputPaths,
    literal_rows,
    read_clean,
    read_quarantine,
    read_reason_counts,
    read_summary,
)

CHECK_SCHEMA = StructType(
    [
        StructField("check_name", StringType(), False),
        StructField("expected", LongType(), False),
        StructField("actual", LongType(), False),
        StructField("passed", BooleanType(), False),
    ]
)


def _numbers(spark: SparkSession, path: str, read: Callable[[SparkSession, str], DataFrame], **sums) -> dict[str, int]:
    """Aggregates over an output folder; all are 0 if it is missing or empty."""
    if not hadoop_path_exists(spark, path):
        return dict.fromkeys(sums, 0)
    found = read(spark, path).agg(*[value.alias(name) for name, value in sums.items()]).first()
    return {name: found[name] or 0 for name in sums}


def _read_records(spark: SparkSession, path: str) -> DataFrame:
    """Records of the clean folder and how often each is stored; records stored once may share a row."""
    single, repeated = split_repeated(read_clean(spark, path).select(*RAW_FIELDS))
    copies = F.count(F.lit(1)).alias("copies")
    once = single.agg(copies).select("copies", F.lit(0).cast("bigint").alias("repeats"))
    return once.union(repeated.groupBy(*RAW_FIELDS).agg(copies).select("copies", F.col("copies") - 1))


def verify_outputs(spark: SparkSession, output_base: str) -> DataFrame:
    """Compare the clean and quarantine folders with the quality report; changes nothing.

    One row per check, with what the report says, what the folders hold, and
    whether both agree: the number of clean, quarantined and all records, the
    quarantined records per reason, and clean records that are stored more than
    once, as happens when loads that share records are appended.  A missing
    folder counts as empty.
    """
    paths = OutputPaths(output_base.rstrip("/"))
    totals = ["clean_records", "quarantine_records", "total_records"]
    reasons = hard_reason_names()
    reported = _numbers(spark, paths.summary, read_summary, **{c: F.sum(c) for c in totals})
    per_reason = {r: F.sum(F.when(F.col("reason") == r, F.col("records"))) for r in reasons}
    reported |= _numbers(spark, paths.reason_counts, read_reason_counts, **per_reason)
    reported["repeated_clean_rows"] = 0

    rows = F.count(F.lit(1))
    listed = {r: F.count_if(F.array_contains(REASON_CODES, r)) for r in reasons}
    stored = _numbers(spark, paths.quarantine, read_quarantine, quarantine_records=rows, **listed)
    stored |= _numbers(
        spark, paths.clean, _read_records, clean_records=F.sum("copies"), repeated_clean_rows=F.sum("repeats")
    )
    stored["total_records"] = stored["clean_records"] + stored["quarantine_records"]
    checks = [(name, reported[name], stored[name], reported[name] == stored[name]) for name in reported]
    return literal_rows(spark, checks, CHECK_SCHEMA)
