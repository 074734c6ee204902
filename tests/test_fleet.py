"""Fleet queries against their reference SQL, the audit, and the latest-positions stream."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from tidewater.operators.storage import dataset_profiles
from tidewater.plans import fleet_sql
from tidewater.plans.audit import verify_outputs
from tidewater.plans.preprocess import preprocess
from tidewater.schemas import RAW_SCHEMA
from tidewater.sources.positions import read_position_table
from tidewater.streaming.positions import read_latest_positions, track_latest_positions

NAMES = sorted(n[: -len("_SQL")].lower() for n in dir(fleet_sql) if n.endswith("_SQL") and n in vars(fleet_sql))


def test_named_datasets_in_both_spellings(spark):
    entries = [
        ("hdfs://host/data", True, 0),
        ("hdfs://host/data/raw", True, 0),
        ("hdfs://host/data/raw/a.csv", False, 1500),
        ("hdfs://host/data/raw/.hidden", False, 36),
        ("hdfs://host/data/raw2", True, 0),
        ("hdfs://host/data/raw2/b.csv", False, 7),
    ]
    listing = spark.createDataFrame(entries, "path string, is_dir boolean, length long")
    roots = ["/data/raw", "hdfs://host/data/raw", "/data/raw/a.csv", "/data/ra", "hdfs://other/data/raw", "/data/raw"]
    found = {r.path: tuple(r)[1:] for r in dataset_profiles(listing, roots).collect()}
    raw = (True, 1, 2, 1536, "1.50 KiB")
    absent = (False, None, None, None, None)
    assert found == {
        "/data/raw": raw,
        "hdfs://host/data/raw": raw,
        "/data/raw/a.csv": (True, 0, 1, 1500, "1.46 KiB"),
        "/data/ra": absent,
        "hdfs://other/data/raw": absent,
    }


def test_audit_finds_records_that_two_loads_share(spark, sf0001, scratch):
    raw = read_position_table(spark, f"{sf0001}/position_reports.parquet")
    july = raw.filter(F.col("_source_file").contains("2018_07"))
    for _ in range(2):
        result = preprocess(spark, july, scratch, mode="append")
    checks = {r.check_name: r for r in verify_outputs(spark, scratch).collect()}
    assert len(checks) == 7
    assert checks["clean_records"].actual == 2 * result.clean
    assert [name for name, check in checks.items() if not check.passed] == ["repeated_clean_rows"]
    assert checks["repeated_clean_rows"].actual == result.clean


def test_audit_of_a_missing_base(spark, scratch):
    checks = verify_outputs(spark, f"{scratch}/none").collect()
    assert [(c.expected, c.actual, c.passed) for c in checks] == [(0, 0, True)] * 7


NAN = float("nan")
#: Files in two orders: late ones, repeated rows, ties, values to repair, rows to reject.
FILES = {
    "f1": [(5, "a", 1.0, 1.0, 10.0, 3.0, 7.0), (9, "b", 1.0, 1.0, 511.0, -1.0, 7.0)],
    "f2": [(5, "a", 1.0, 1.0, 10.0, 3.0, None), (5, "A", 2.0, 2.0, None, None, None), (4, "a", 9.0, 9.0, 1.0, 1.0, 1.0)],
    "f3_sample": [(50, "a", 1.0, 1.0, 1.0, 1.0, 1.0)],
    "f4": [(9, "b", 1.0, 1.0, None, NAN, 7.0), (99, "b", 1.0, 1.0, None, 1.0, 7.0), (8, "b", 181.0, 91.0, 0.0, 0.0, 0.0)],
}


@pytest.mark.parametrize("order", [["f1", "f2", "f3_sample", "f4"], ["f4", "f3_sample", "f2", "f1", "f1"]])
def test_latest_positions_do_not_depend_on_the_order_of_files(spark, scratch, order):
    assert read_latest_positions(spark, f"{scratch}/fleet").count() == 0
    for number, name in enumerate(order):
        rows = spark.createDataFrame(FILES[name], RAW_SCHEMA).withColumn("source_file", F.lit(name))
        rows.coalesce(1).write.parquet(f"{scratch}/landing/{number}")
        fleet_now = track_latest_positions(
            spark, f"{scratch}/landing/*", f"{scratch}/fleet", f"{scratch}/checkpoint", as_of=20
        )
    found = {r.vessel_id: str(tuple(r)[1:]) for r in fleet_now.collect()}
    assert found == {
        "a": "(5, 1.0, 1.0, 10.0, 3.0, 7.0)",
        "A": "(5, 2.0, 2.0, None, None, None)",
        "b": "(9, 1.0, 1.0, None, nan, 7.0)",
    }


def test_latest_positions_need_no_state_beside_the_stored_fleet(spark, tmp_path):
    # Made-up reports of two vessels; the second file has an older one and a new vessel.
    fields = ["v1", 23.6, 37.9, 90.0, 10.0, 90.0]
    landing = str(tmp_path / "landing")
    for rows in ([(1000, *fields, "a.csv")], [(500, *fields, "b.csv"), (700, "v2", *fields[1:], "b.csv")]):
        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RAW_SCHEMA.fields) + ", source_file string"
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
        fleet_now = track_latest_positions(spark, landing, str(tmp_path / "fleet"), str(tmp_path / "checkpoint"))
    assert {(r["vessel_id"], r["timestamp"]) for r in fleet_now.collect()} == {("v1", 1000), ("v2", 700)}
    assert not (tmp_path / "checkpoint" / "state").exists()
