"""Core queries on the copy of the tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from oracle import compare
from tidewater.plans import catalog, catalog_sql

CORE = [
    "position_quality_flags",
    "quality_summary",
    "quarantine_reason_counts",
    "duplicate_groups",
    "count_all_clean",
    "show_newest_overall",
    "stats_speed_by_vessel",
    "stats_quarantine_by_reason_month",
    "run_log_scan",
    "run_group_summary",
    "dataset_size_profile",
]


@pytest.fixture(scope="module")
def odd(data_root):
    folder = data_root / "odd"
    if not folder.exists():
        pytest.skip("no odd tables beside the scale folders")
    return str(folder)


@pytest.mark.parametrize("name", CORE)
def test_core_query_on_odd_tables(spark, odd, name):
    compare(getattr(catalog, name)(spark, odd), odd, getattr(catalog_sql, f"{name.upper()}_SQL"))
