"""The command-line entry points, run in-process on small inputs."""

from __future__ import annotations


from tidewater.cli import run
from tidewater.sources.sinks import OutputPaths, read_summary

HEADER = "timestamp,vessel_id,lon,lat,heading,speed,course"
# Made-up reports for the command-line round trip.
ROWS = [
    "1530403200000,v1,23.6,37.9,90,10,90",
    "1530403200000,v1,23.6,37.9,90,10,90",
    "1530403260000,v1,23.7,37.9,90,20,90",
    "1543622400000,v2,23.7,37.8,180,30,180",
    "1543622460000,v2,190,37.8,180,30,180",
]


def test_preprocess_then_queries(spark, tmp_path, capsys):
    raw = tmp_path / "raw"
    raw.mkdir()
    (raw / "positions_2018.csv").write_text("\n".join([HEADER, *ROWS]) + "\n")
    base = str(tmp_path / "processed")
    assert run(["preprocess", "--input", str(raw / "*.csv"), "--output-base", base], spark) == 0
    assert "Clean records: 3" in capsys.readouterr().out
    summary = read_summary(spark, OutputPaths(base).summary).first()
    assert (summary["duplicate_records"], summary["invalid_geo_records"]) == (1, 1)

    clean = OutputPaths(base).clean
    run(["count", "--input", clean, "--year", "2018", "--month", "7"], spark)
    assert capsys.readouterr().out.strip() == "2"
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        run(["--input", clean, "--shuffle-partitions", "4", "count", "--month", "12"], spark)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert capsys.readouterr().out.strip() == "1"
    run(["show", "--input", clean, "--sort-by", "timestamp", "--sort-desc", "--limit", "1",
         "--select", "timestamp,vessel_id"], spark)
    assert "1543622400000" in capsys.readouterr().out
    run(["stats", "--input", clean, "--group-by", "month", "--order-by", "month"], spark)
    out = capsys.readouterr().out
    assert "speed_stddev" in out and "|7    |2      |" in out


def test_size_profile_of_a_folder(spark, tmp_path, capsys):
    root = tmp_path / "store"
    (root / "a" / "b").mkdir(parents=True)
    (root / "a" / "b" / "f1.bin").write_bytes(b"x" * 1500)
    (root / "a" / "f2.bin").write_bytes(b"y" * 100)
    run(["size-profile", "--root", str(root)], spark)
    out = capsys.readouterr().out
    assert "1.56 KiB" in out and "1.46 KiB" in out


def test_ingest_command_is_restartable(spark, tmp_path, capsys):
    landing = tmp_path / "landing"
    landing.mkdir()
    (landing / "day_1.csv").write_text("\n".join([HEADER, *ROWS[:3]]) + "\n")
    args = ["ingest", "--landing", str(landing), "--output-base", str(tmp_path / "out"),
            "--checkpoint", str(tmp_path / "state")]
    run(args, spark)
    (landing / "day_2.csv").write_text("\n".join([HEADER, *ROWS[3:]]) + "\n")
    run(args, spark)
    summary = read_summary(spark, OutputPaths(str(tmp_path / "out")).summary).first()
    assert (summary["total_records"], summary["duplicate_records"], summary["invalid_geo_records"]) == (5, 1, 1)


def test_run_report_command(spark, tmp_path, capsys):
    import json

    # Made-up run folder with one successful iteration.
    run_dir = tmp_path / "runs" / "standalone" / "20260101T000000.000000Z"
    run_dir.mkdir(parents=True)
    (run_dir / "meta.json").write_text(json.dumps({"benchmark_name": "q", "repeats": 1}))
    (run_dir / "results.json").write_text(
        json.dumps({"results": [{"iteration": 1, "duration_seconds": 2.5, "return_code": 0}]})
    )
    (run_dir / "summary.json").write_text(
        json.dumps({"iterations_total": 1, "iterations_ok": 1, "iterations_failed": 0,
                    "durations_seconds_ok": [2.5], "duration_min_seconds_ok": 2.5,
                    "duration_max_seconds_ok": 2.5, "duration_avg_seconds_ok": 2.5})
    )
    run(["run-report", "--runs-dir", str(tmp_path / "runs"), "--output-root", str(tmp_path / "reports")], spark)
    out = capsys.readouterr().out
    assert "Runs found: 1" in out and "Runs included: 1" in out and "2.5" in out


def test_movements_audit_and_named_datasets(spark, sf0001, tmp_path, capsys):
    base, trips = str(tmp_path / "base"), str(tmp_path / "trips")
    run(["preprocess", "--input", f"{sf0001}/position_reports.parquet", "--input-format", "parquet",
         "--output-base", base], spark)
    assert run(["verify", "--output-base", base], spark) == 0
    for command in ("trips", "encounters", "density", "moves"):
        assert run([command, "--input", f"{base}/clean", "--output", f"{trips}/{command}"], spark) == 0
    assert spark.read.parquet(f"{trips}/trips").count() > 0
    capsys.readouterr()
    listing = f"{sf0001}/storage_listing.parquet"
    run(["size-profile", "--listing", listing, "--dataset", "/ais/raw", "--dataset", "/none"], spark)
    printed = capsys.readouterr().out
    assert "/none" in printed and "false" in printed
