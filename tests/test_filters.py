"""Filter, listing and statistics options on small made-up reports."""

from __future__ import annotations

import math

import pytest

from tidewater.operators.filters import PositionFilters, apply_filters, require_columns, split_list
from tidewater.operators.listing import show_rows
from tidewater.operators.stats import grouped_stats, top_groups
from tidewater.operators.storage import dataset_profiles

# Made-up clean reports: (timestamp, vessel_id, speed, year, month).
ROWS = [
    (1, "a", 5.0, 2018, 7),
    (2, "a", None, 2018, 7),
    (3, "b", float("nan"), 2018, 7),
    (4, "b", 20.0, 2019, 7),
    (5, "", 1.0, 2018, 12),
    (None, "c", 0.0, None, None),
]


@pytest.fixture(scope="module")
def reports(spark):
    return spark.createDataFrame(ROWS, "timestamp long, vessel_id string, speed double, year int, month int")


def _times(df):
    return sorted((r["timestamp"] for r in df.collect()), key=lambda t: (t is not None, t))


def test_missing_columns_fail_first_with_sorted_names(reports):
    with pytest.raises(ValueError, match="Missing columns in input dataset: lat, lon"):
        require_columns(reports, ["lon", "speed", "lat"])


def test_empty_vessel_disables_and_month_spans_years(reports):
    assert _times(apply_filters(reports, PositionFilters(vessel_id=""))) == [None, 1, 2, 3, 4, 5]
    assert _times(apply_filters(reports, PositionFilters(month=7))) == [1, 2, 3, 4]
    assert _times(apply_filters(reports, PositionFilters(vessel_id="a", year=2018))) == [1, 2]


def test_speed_bounds_with_null_and_nan(reports):
    assert _times(apply_filters(reports, PositionFilters(min_speed=5))) == [1, 3, 4]
    assert _times(apply_filters(reports, PositionFilters(max_speed=5))) == [None, 1, 5]
    assert _times(apply_filters(reports, PositionFilters(from_ts=2, to_ts=4, where=("vessel_id = 'b'",)))) == [3, 4]


def test_list_options():
    assert split_list(" a, ,b ,") == ["a", "b"]
    assert split_list(["a", " ", "c"]) == ["a", "c"]
    assert split_list(None) == []


def test_sort_orders_nulls_and_keeps_unselected_key(reports):
    asc = show_rows(reports, select="vessel_id", sort_by="timestamp", limit=2).collect()
    assert [r["vessel_id"] for r in asc] == ["c", "a"]
    desc = show_rows(reports, select=["timestamp"], sort_by="timestamp", sort_desc=True, limit=10).collect()
    assert [r["timestamp"] for r in desc] == [5, 4, 3, 2, 1, None]
    assert len(show_rows(reports, select="*", limit=3).columns) == 5


def test_stats_groups_nulls_and_nan(reports):
    stats = {r["month"]: r for r in grouped_stats(reports, "month", "speed").collect()}
    july = stats[7]
    assert july["records"] == 4 and july["speed_min"] == 5.0
    assert math.isnan(july["speed_max"]) and math.isnan(july["speed_avg"])
    assert stats[None]["records"] == 1 and stats[None]["speed_stddev"] == 0.0
    ordered = top_groups(grouped_stats(reports, "month", "speed"), "month", limit=2).collect()
    assert [r["month"] for r in ordered] == [None, 7]
    overall = grouped_stats(reports, None, []).collect()
    assert [tuple(r) for r in overall] == [(6,)]
    with pytest.raises(ValueError, match="Non-numeric metric columns: vessel_id"):
        grouped_stats(reports, None, "vessel_id")


def test_dataset_profiles_mark_absent_folders(spark):
    listing = spark.createDataFrame(
        [("/d", True, 0), ("/d/x", False, 2048), ("/d/s", True, 0), ("/d/s/y", False, 0)],
        "path string, is_dir boolean, length long",
    )
    rows = {r["path"]: r for r in dataset_profiles(listing, ["/d", "/missing"]).collect()}
    assert tuple(rows["/d"])[1:] == (True, 2, 2, 2048, "2.00 KiB")
    assert rows["/missing"]["available"] is False and rows["/missing"]["file_count"] is None


def test_time_bounds_skip_other_months(spark, scratch):
    may, july = 1525132800000, 1530403200000
    rows = [(may, 2018, 5), (july, 2018, 7), (july + 5, 2018, 7), (10**17, None, None)]
    spark.createDataFrame(rows, "timestamp long, year int, month int").write.partitionBy("year", "month").parquet(
        f"{scratch}/clean"
    )
    clean = spark.read.parquet(f"{scratch}/clean")
    assert _times(apply_filters(clean, PositionFilters(from_ts=july, calendar_partitions=True))) == [
        july, july + 5, 10**17
    ]
    window = apply_filters(clean, PositionFilters(from_ts=july, to_ts=july, calendar_partitions=True))
    assert _times(window) == [july]
    assert not any("month=5" in r[0] for r in window.select("_metadata.file_path").collect())
    plan = window._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: []" not in plan
