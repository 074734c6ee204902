"""Run-log folders: scan, join, pooled statistics, latest-only, comparisons, export."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tidewater.operators.runs import compare_modes, run_summary, run_table
from tidewater.plans.run_report import RUN_CSV_SCHEMA, export_run_report, read_runs_csv, run_report
from tidewater.sources.runlogs import read_run_iterations, read_run_metadata, read_run_summaries

STANDALONE, CLUSTER = "standalone", "cluster"


def _meta(name, sizes=True):
    meta = {"mode": None, "benchmark_name": name, "master": "local[*]", "repeats": 3}
    if sizes:
        meta["data_sizes"] = {"raw": {"path": "raw", "available": True, "content_size_bytes": 2048,
                                      "content_size_human": "2.00 KiB"}}
    return meta


def _results(outcomes):
    return {"results": [{"iteration": i + 1, "duration_seconds": d, "return_code": rc}
                        for i, (d, rc) in enumerate(outcomes)]}


def _summary(mode, outcomes):
    ok = [d for d, rc in outcomes if rc == 0]
    return {
        "mode": mode,
        "run_dir": "ignored",
        "iterations_total": len(outcomes),
        "iterations_ok": len(ok),
        "iterations_failed": len(outcomes) - len(ok),
        "durations_seconds_ok": ok,
        "duration_min_seconds_ok": min(ok) if ok else None,
        "duration_max_seconds_ok": max(ok) if ok else None,
        "duration_avg_seconds_ok": sum(ok) / len(ok) if ok else None,
    }


# Made-up run folders: (mode, run timestamp, metadata or None, iterations or None).
RUNS = [
    (STANDALONE, "20260101T000000.000000Z", _meta("q"), [(1.0, 0), (2.0, 0), (3.0, 0)]),
    (STANDALONE, "20260102T000000.000000Z", _meta("q"), [(5.0, 1), (10.0, 0)]),
    (CLUSTER, "20260101T000000.000000Z", _meta("q", sizes=False), [(6.0, 0)]),
    (CLUSTER, "20260103T000000.000000Z", None, [(9.0, 124)]),
    (CLUSTER, "20260104T000000.000000Z", _meta("q"), None),
]


@pytest.fixture(scope="module")
def runs_dir(tmp_path_factory):
    root = tmp_path_factory.mktemp("runs")
    for mode, stamp, meta, iterations in RUNS:
        folder = Path(root) / mode / stamp
        folder.mkdir(parents=True)
        if meta is not None:
            (folder / "meta.json").write_text(json.dumps(dict(meta, mode=mode), indent=2))
        if iterations is not None:
            (folder / "results.json").write_text(json.dumps(_results(iterations), indent=2))
            (folder / "summary.json").write_text(json.dumps(_summary(mode, iterations), indent=2))
    return str(root)


def _report(spark, runs_dir, out, latest_only=False):
    summaries = run_summary(read_run_iterations(spark, runs_dir))
    return run_report(summaries, read_run_metadata(spark, runs_dir), out, latest_only)


def test_summary_files_give_the_same_run_table(spark, runs_dir):
    metadata = read_run_metadata(spark, runs_dir)
    from_results = run_table(run_summary(read_run_iterations(spark, runs_dir)), metadata).collect()
    from_summaries = run_table(read_run_summaries(spark, runs_dir), metadata).collect()
    assert [tuple(r) for r in from_results] == [tuple(r) for r in from_summaries]
    assert len(from_results) == 4


def test_groups_pool_durations(spark, runs_dir, scratch):
    report = _report(spark, runs_dir, scratch)
    assert (report.runs_found, report.runs_included) == (4, 4)
    groups = {(r["benchmark_name"], r["mode"]): r for r in report.groups.collect()}
    assert groups[("q", STANDALONE)]["duration_avg_seconds_ok"] == 4.0
    assert groups[("q", STANDALONE)]["iterations_total"] == 5
    assert groups[("n/a", CLUSTER)]["duration_avg_seconds_ok"] is None
    assert groups[("n/a", CLUSTER)]["raw_size"] == "n/a"
    assert groups[("q", CLUSTER)]["raw_size"] == "n/a" and groups[("q", STANDALONE)]["raw_size"] == "2.00 KiB"
    no_sizes = report.runs.filter(f"mode = '{CLUSTER}' AND run_timestamp LIKE '20260101%'").first()
    assert no_sizes["raw_input_path"] is None and no_sizes["benchmark_name"] == "q"
    comparison = compare_modes(report.groups).filter("benchmark_name = 'q'").first()
    assert (comparison["ratio"], comparison["delta"]) == (1.5, 2.0)


def test_latest_only_cuts_before_grouping(spark, runs_dir, scratch):
    report = _report(spark, runs_dir, scratch, latest_only=True)
    assert (report.runs_found, report.runs_included) == (4, 2)
    kept = sorted((r["mode"], r["run_timestamp"]) for r in report.runs.collect())
    assert kept == [(CLUSTER, "20260103T000000.000000Z"), (STANDALONE, "20260102T000000.000000Z")]


def test_each_export_gets_a_new_folder(spark, runs_dir, scratch):
    first = _report(spark, runs_dir, scratch).export
    second = _report(spark, runs_dir, scratch).export
    assert first.folder != second.folder
    back = read_runs_csv(spark, first.runs_csv)
    assert back.count() == 4 and "durations_seconds_ok" not in back.columns
    counts = spark.read.json(first.counts_json).first()
    assert (counts["runs_found"], counts["runs_included"]) == (4, 4)


def test_scale_comparison_pools_per_label(spark):
    from tidewater.operators.runs import compare_scales, scale_labels

    # Made-up run table rows: (benchmark, mode, raw label, raw bytes, successful durations).
    rows = [
        ("q", STANDALONE, "1.00 GiB", 1 << 30, [10.0, 20.0]),
        ("q", STANDALONE, "1.00 GiB", 1 << 30, [30.0]),
        ("q", STANDALONE, "5.00 GiB", 5 << 30, [40.0, 50.0]),
        ("", CLUSTER, "5.00 GiB", 5 << 30, [7.0]),
        ("z", CLUSTER, "1.00 GiB", 1 << 30, [0.0]),
        ("z", CLUSTER, "5.00 GiB", 5 << 30, [3.0]),
        ("q", CLUSTER, None, None, [99.0]),
    ]
    runs = spark.createDataFrame(
        rows,
        "benchmark_name string, mode string, raw_content_size_human string, raw_content_size_bytes long, "
        "durations_seconds_ok array<double>",
    )
    assert scale_labels(runs) == ("1.00 GiB", "5.00 GiB")
    got = {(r["benchmark_name"], r["mode"]): tuple(r)[2:] for r in compare_scales(runs, "1.00 GiB", "5.00 GiB").collect()}
    assert got == {
        ("q", STANDALONE): (20.0, 45.0, 2.25, 25.0),
        ("n/a", CLUSTER): (None, 7.0, None, None),
        ("z", CLUSTER): (0.0, 3.0, None, 3.0),
    }


def test_run_csv_keeps_line_breaks_quotes_and_backslashes(spark, scratch):
    made_up = ['run "a" \\\n --where \'x = "1"\'', "plain", "ends in a backslash\\", 'a "quoted\\" part, and more']
    runs = spark.createDataFrame([(c,) for c in made_up], "benchmark_name string")
    runs = runs.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in RUN_CSV_SCHEMA if f.name != "benchmark_name"])
    paths = export_run_report(runs, runs.select("benchmark_name"), scratch)
    assert sorted(r["benchmark_name"] for r in read_runs_csv(spark, paths.runs_csv).collect()) == sorted(made_up)
