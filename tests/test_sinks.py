"""Round trips of the outputs and the save modes of the cleaning job."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidewater.plans import catalog
from tidewater.plans.preprocess import preprocess
from tidewater.schemas import CLEAN_READ_SCHEMA, QUARANTINE_READ_SCHEMA
from tidewater.sources.sinks import (
    OutputPaths,
    read_clean,
    read_quarantine,
    read_summary,
    write_clean,
    write_quarantine,
)


def _shape(schema):
    return [(f.name, f.dataType) for f in schema.fields]


def _rows(df):
    return sorted((tuple(r) for r in df.drop("_source_file").collect()), key=repr)


def test_clean_round_trip(spark, sf0001, scratch):
    clean = catalog.clean_positions(spark, sf0001)
    write_clean(clean, f"{scratch}/clean")
    back = read_clean(spark, f"{scratch}/clean")
    assert _shape(back.schema) == _shape(CLEAN_READ_SCHEMA)
    assert _rows(back) == _rows(clean.select(*CLEAN_READ_SCHEMA.names))
    assert back.filter(F.col("year").isNull()).count() == clean.filter(F.col("year").isNull()).count()


def test_empty_quarantine_keeps_schema(spark, sf0001, scratch):
    empty = catalog.quarantine_positions(spark, sf0001).limit(0)
    write_quarantine(empty, f"{scratch}/quarantine")
    back = read_quarantine(spark, f"{scratch}/quarantine")
    assert _shape(back.schema) == _shape(QUARANTINE_READ_SCHEMA) and back.count() == 0


@pytest.fixture()
def loads(spark, sf0001):
    raw = catalog.raw_reports(spark, sf0001)
    first = F.col("_source_file").contains("_2018_0")
    return raw, raw.filter(first), raw.filter(~first)


def test_error_mode_fails_and_changes_nothing(spark, loads, scratch):
    raw, first, _ = loads
    preprocess(spark, first, scratch)
    before = read_clean(spark, OutputPaths(scratch).clean).count()
    with pytest.raises(FileExistsError):
        preprocess(spark, raw, scratch, mode="error")
    assert read_clean(spark, OutputPaths(scratch).clean).count() == before
    assert read_summary(spark, OutputPaths(scratch).summary).count() == 1


def test_ignore_mode_leaves_outputs(spark, loads, scratch):
    raw, first, _ = loads
    result = preprocess(spark, first, scratch)
    preprocess(spark, raw, scratch, mode="ignore")
    summary = read_summary(spark, OutputPaths(scratch).summary).collect()
    assert len(summary) == 1 and summary[0]["total_records"] == result.total
    assert read_clean(spark, OutputPaths(scratch).clean).count() == result.clean


def test_append_mode_adds_a_summary_row_per_load(spark, loads, scratch):
    _, first, second = loads
    a = preprocess(spark, first, scratch, mode="append")
    b = preprocess(spark, second, scratch, mode="append")
    paths = OutputPaths(scratch)
    assert read_summary(spark, paths.summary).count() == 2
    assert read_clean(spark, paths.clean).count() == a.clean + b.clean
    assert read_quarantine(spark, paths.quarantine).count() == a.quarantine + b.quarantine


def test_overwrite_replaces(spark, loads, scratch):
    raw, first, _ = loads
    preprocess(spark, first, scratch)
    full = preprocess(spark, raw, scratch, mode="overwrite")
    assert read_clean(spark, OutputPaths(scratch).clean).count() == full.clean
    assert read_summary(spark, OutputPaths(scratch).summary).count() == 1


def read_summary_any(spark, path):
    return spark.read.parquet(path).first().asDict()


def test_empty_input_gives_empty_outputs_and_zero_counters(spark, sf0001, tmp_path):
    from tidewater.sources.sinks import read_reason_counts

    result = preprocess(spark, catalog.raw_reports(spark, sf0001).limit(0), str(tmp_path / "empty"))
    assert set(result.counters.values()) == {0}
    paths = result.paths
    assert read_clean(spark, paths.clean).count() == 0
    assert read_quarantine(spark, paths.quarantine).count() == 0
    assert read_reason_counts(spark, paths.reason_counts).count() == 0
    assert set(read_summary(spark, paths.summary).first().asDict().values()) == {0}
