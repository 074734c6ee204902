"""Outputs of the cleaning job and how to read them back.

Layout under an output base::

    clean/year=YYYY/month=M/part-*.parquet
    quarantine/quarantine_reason_primary=REASON/part-*.parquet
    quality_report/summary/part-*.parquet
    quality_report/reason_counts/part-*.parquet

Partitioned writes use a ``rebalance`` hint on the partition columns: with
adaptive execution Spark splits a large month into several similarly sized
tasks instead of sending it to one, and each task writes few files.  Rows are
sorted by time inside each file so that row-group statistics let time-range
filters skip data.  Outputs are read back with an explicit schema, because an
empty partitioned output has no files to infer one from.  The clean dataset
also carries a bloom filter on ``vessel_id`` for single-vessel lookups.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidewater.schemas import (
    CLEAN_PARTITIONS,
    CLEAN_READ_SCHEMA,
    QUARANTINE_PARTITIONS,
    QUARANTINE_READ_SCHEMA,
    REASON_COUNTS_SCHEMA,
    SUMMARY_SCHEMA,
)
from tidewater.session import hadoop_path_exists

SAVE_MODES = ("overwrite", "append", "ignore", "error", "errorifexists")


@dataclass(frozen=True)
class OutputPaths:
    base: str

    @property
    def clean(self) -> str:
        return f"{self.base}/clean"

    @property
    def quarantine(self) -> str:
        return f"{self.base}/quarantine"

    @property
    def summary(self) -> str:
        return f"{self.base}/quality_report/summary"

    @property
    def reason_counts(self) -> str:
        return f"{self.base}/quality_report/reason_counts"

    def all(self) -> list[str]:
        return [self.clean, self.quarantine, self.summary, self.reason_counts]


def normalize_mode(mode: str) -> str:
    mode = (mode or "overwrite").lower()
    if mode not in SAVE_MODES:
        raise ValueError(f"Unknown save mode {mode!r}; expected one of {', '.join(SAVE_MODES)}")
    return "error" if mode == "errorifexists" else mode


def is_stream_output(spark: SparkSession, path: str) -> bool:
    """Whether a streaming query writes this folder; readers then see only the files in its log."""
    return hadoop_path_exists(spark, f"{path}/_spark_metadata")


def existing_outputs(spark: SparkSession, paths: OutputPaths) -> list[str]:
    return [p for p in paths.all() if hadoop_path_exists(spark, p)]


# Parquet bloom filter on the vessel id of the clean dataset, sized for the
# distinct vessels of one row group: lets readers skip row groups on vessel_id = x.
VESSEL_BLOOM_OPTIONS = {
    "parquet.bloom.filter.enabled#vessel_id": "true",
    "parquet.bloom.filter.expected.ndv#vessel_id": "20000",
}


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_columns: list[str],
    mode: str,
    sort_columns: list[str],
    options: dict[str, str] | None = None,
) -> None:
    (
        df.hint("rebalance", *partition_columns)
        .sortWithinPartitions(*partition_columns, *sort_columns)
        .write.mode(mode)
        .options(**(options or {}))
        .partitionBy(*partition_columns)
        .parquet(path)
    )


def write_clean(clean: DataFrame, path: str, mode: str = "overwrite") -> None:
    write_partitioned(clean, path, CLEAN_PARTITIONS, mode, ["timestamp"], VESSEL_BLOOM_OPTIONS)


def write_quarantine(quarantine: DataFrame, path: str, mode: str = "overwrite") -> None:
    write_partitioned(quarantine, path, QUARANTINE_PARTITIONS, mode, ["timestamp"])


def literal_rows(spark: SparkSession, rows: list[tuple], schema: StructType) -> DataFrame:
    """A small DataFrame of known rows built from literals (no Python workers involved)."""
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    structs = [
        F.struct(*[F.lit(value).cast(f.dataType).alias(f.name) for value, f in zip(row, schema.fields)])
        for row in rows
    ]
    return spark.range(1).select(F.inline(F.array(*structs)))


def summary_schema_for(names: list[str]) -> StructType:
    return StructType([StructField(n, LongType(), False) for n in names])


def write_small(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """A report of a few rows, as a single file."""
    df.coalesce(1).write.mode(mode).parquet(path)


def read_clean(spark: SparkSession, path: str, schema: StructType = CLEAN_READ_SCHEMA) -> DataFrame:
    """The clean dataset with ``year`` and ``month`` recovered (they come last).

    Pass ``schema`` when the job ran with other quality rules (other flag columns).
    """
    return spark.read.schema(schema).parquet(path)


def read_quarantine(spark: SparkSession, path: str, schema: StructType = QUARANTINE_READ_SCHEMA) -> DataFrame:
    """The quarantine dataset with ``quarantine_reason_primary`` recovered (it comes last)."""
    return spark.read.schema(schema).parquet(path)


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SUMMARY_SCHEMA).parquet(path)


def read_reason_counts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(REASON_COUNTS_SCHEMA).parquet(path)
