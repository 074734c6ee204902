"""The cleaning job on small hand-made CSV files covering every defect."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tidewater.plans.analytics import stats_job
from tidewater.operators.filters import PositionFilters
from tidewater.plans.preprocess import preprocess
from tidewater.sources.positions import read_position_csv
from tidewater.sources.sinks import OutputPaths, read_clean, read_quarantine, read_reason_counts, read_summary

HEADER = "timestamp,vessel_id,lon,lat,heading,speed,course"
# Made-up reports; row numbers in comments count data lines from 1 across a.csv then b.csv.
A_ROWS = [
    "1530403200000,v1,23.6,37.9,90,10,90",  # 1 clean
    "1530403200000,v1,23.6,37.9,90,10,90",  # 2 exact copy
    "1530403200000,v1,23.60,37.90,90.0,10.0,90",  # 3 copy once typed
    "1530403201000,v1,180,-90,360,0,0",  # 4 inclusive bounds
    "1530403202000,v1,23.6,37.9,,,",  # 5 optional fields empty
    "1530403203000,v2,23.6,37.9,511,-1,360.1",  # 6 three soft failures
    ",v2,23.6,37.9,90,10,90",  # 7 no time
    "oops,v3,23.6,37.9,90,10,90",  # 8 unparsable time
    "1530403204000,  ,23.6,37.9,90,10,90",  # 9 blank id
    "1530403205000,v2,181,37.9,90,-1,90",  # 10 bad longitude, speed kept
    "1530403206000,v2,,91,90,10,90",  # 11 missing and bad latitude
    "1530403206000,v2,,91,90,10,90",  # 12 same, and a copy
    "1530403207000,v3,NaN,37.9,90,10,90",  # 13 NaN longitude
    "1530403208000,v3,23.6,37.9,90,fast,90",  # 14 garbled speed
    "1530403209000,v3,23.6",  # 15 short row
    "1530403199999,v3,23.6,37.9,90,20,90,extra",  # 16 June, extra field
]
B_ROWS = [
    "1530403200000,v1,23.6,37.9,90,10,90",  # 17 copy in another file
    "1543622400000,v1,23.7,37.8,180,30,180",  # 18 clean, December
]
SAMPLE_ROWS = ["1530403210000,v9,23.6,37.9,90,99,90"]


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("edge")
    for name, rows in [("a.csv", A_ROWS), ("b.csv", B_ROWS), ("c_sample.csv", SAMPLE_ROWS)]:
        (folder / name).write_text("\n".join([HEADER, *rows]) + "\n")
    raw = read_position_csv(spark, str(folder / "*.csv"))
    base = str(Path(tmp_path_factory.mktemp("out")) / "processed")
    result = preprocess(spark, raw, base)
    return result, OutputPaths(base)


def test_counters(spark, outputs):
    result, paths = outputs
    summary = read_summary(spark, paths.summary).first().asDict()
    assert summary == {
        "total_records": 18,
        "clean_records": 7,
        "quarantine_records": 11,
        "invalid_speed_records": 2,
        "invalid_heading_records": 1,
        "invalid_course_records": 1,
        "missing_required_records": 6,
        "invalid_geo_records": 4,
        "duplicate_records": 4,
    }
    assert (result.total, result.clean, result.quarantine) == (18, 7, 11)


def test_clean_rows_and_repairs(spark, outputs):
    _, paths = outputs
    clean = read_clean(spark, paths.clean)
    by_time = {r["timestamp"]: r for r in clean.collect()}
    assert sorted(by_time) == sorted(
        [1530403200000, 1530403201000, 1530403202000, 1530403203000, 1530403208000, 1530403199999, 1543622400000]
    )
    soft = by_time[1530403203000]
    assert (soft["heading"], soft["speed"], soft["course"]) == (None, None, None)
    assert soft["invalid_speed"] and soft["invalid_heading"] and soft["invalid_course"]
    assert by_time[1530403208000]["speed"] is None and not by_time[1530403208000]["invalid_speed"]
    assert (by_time[1530403199999]["year"], by_time[1530403199999]["month"]) == (2018, 6)
    assert by_time[1530403200000]["_source_file"].endswith("a.csv")


def test_quarantine_keeps_values(spark, outputs):
    _, paths = outputs
    quarantine = read_quarantine(spark, paths.quarantine)
    bad_lon = quarantine.filter(F.col("timestamp") == 1530403205000).first()
    assert bad_lon["speed"] == -1.0 and bad_lon["quarantine_reason_primary"] == "invalid_geo"
    both = quarantine.filter(F.col("timestamp") == 1530403206000).orderBy(F.col("duplicate_row")).collect()
    assert [r["quarantine_reason_codes"] for r in both] == [
        ["missing_required", "invalid_geo"],
        ["missing_required", "invalid_geo", "duplicate_row"],
    ]
    assert quarantine.filter(F.col("vessel_id") == "v9").count() == 0
    reasons = {r["reason"]: r["records"] for r in read_reason_counts(spark, paths.reason_counts).collect()}
    assert reasons == {"missing_required": 6, "invalid_geo": 4, "duplicate_row": 4}


def test_july_speed_statistics(spark, outputs):
    _, paths = outputs
    row = stats_job(read_clean(spark, paths.clean), PositionFilters(year=2018, month=7)).first()
    assert row["records"] == 5
    assert (row["speed_min"], row["speed_max"], row["speed_avg"], row["speed_stddev"]) == (0.0, 10.0, 5.0, 5.0)


def test_same_counters_without_ansi_and_in_another_zone(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("edge_settings")
    for name, rows in [("a.csv", A_ROWS), ("b.csv", B_ROWS)]:
        (folder / name).write_text("\n".join([HEADER, *rows]) + "\n")
    previous = {k: spark.conf.get(k) for k in ["spark.sql.ansi.enabled", "spark.sql.session.timeZone"]}
    spark.conf.set("spark.sql.ansi.enabled", "false")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        base = str(tmp_path_factory.mktemp("out_settings"))
        result = preprocess(spark, read_position_csv(spark, str(folder / "*.csv")), base)
        months = read_clean(spark, OutputPaths(base).clean).filter(F.col("timestamp") == 1530403199999).first()
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)
    assert (result.total, result.clean, result.quarantine) == (18, 7, 11)
    assert (months["year"], months["month"], months["day"], months["hour"]) == (2018, 6, 30, 23)
