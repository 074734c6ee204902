"""Every catalog query with reference SQL returns what the SQL states."""

from __future__ import annotations

import pytest

from oracle import compare
from tidewater.plans import catalog, catalog_sql

EXAMPLES = {"count_job": "count_job_example", "show_job": "show_job_example", "stats_job": "stats_job_example"}
ORDERED = {
    "show_july_fast_newest",
    "show_july_faster_newest",
    "show_newest_overall",
    "show_time_window_oldest",
    "show_july_newest_sample",
    "vessel_track_export",
    "stats_speed_by_month",
    "stats_heading_course_by_month",
    "run_log_scan",
    "run_group_summary",
}

NAMES = sorted(n[: -len("_SQL")].lower() for n in dir(catalog_sql) if n.endswith("_SQL") and not n.startswith("_"))


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, sf001, name):
    query = getattr(catalog, EXAMPLES.get(name, name))
    compare(query(spark, sf001), sf001, getattr(catalog_sql, f"{name.upper()}_SQL"), ordered=name in ORDERED)
