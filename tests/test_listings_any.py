"""Listings of any n rows: right size, only passing clean rows, no row used twice."""

from __future__ import annotations

from collections import Counter

import pytest

from oracle import _exact, duckdb_rows
from tidewater.plans import catalog
from tidewater.plans.catalog_sql import _POSITIONS

CASES = {
    "show_july_fast_any": (10, "timestamp, vessel_id, lon, lat, speed, year, month",
                           "year = 2018 AND month = 7 AND speed >= 15"),
    "show_july_columns_any": (15, "timestamp, vessel_id, lon, lat, speed", "year = 2018 AND month = 7"),
    "show_course_sector_any": (20, "timestamp, vessel_id, speed, course, lon, lat",
                               "speed >= 12 AND course BETWEEN 45 AND 135"),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_any_rows_are_passing_clean_rows(spark, sf001, name):
    limit, columns, condition = CASES[name]
    got = [tuple(_exact(v) for v in r) for r in getattr(catalog, name)(spark, sf001).collect()]
    _, passing = duckdb_rows(sf001, _POSITIONS + f"SELECT {columns} FROM clean WHERE {condition}")
    available = Counter(tuple(_exact(v) for v in r) for r in passing)
    assert len(got) == min(limit, len(passing))
    used = Counter(got)
    assert all(available[row] >= n for row, n in used.items())
