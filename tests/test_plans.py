"""Physical plans: pruning, pushdown, top-k, partial aggregation, no Python UDFs."""

from __future__ import annotations

import contextlib
import io

from tidewater.plans import catalog


def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


def test_monthly_stats_prune_partitions_and_columns(spark, sf001):
    plan = plan_text(catalog.stats_speed_by_month(spark, sf001))
    assert "PartitionFilters: [isnotnull(year" in plan and "(year#" in plan
    assert "ReadSchema: struct<speed:double>" in plan
    assert "partial_stddev_pop" in plan


def test_listing_is_top_k_with_pushed_filter(spark, sf001):
    plan = plan_text(catalog.show_july_fast_newest(spark, sf001))
    assert "TakeOrderedAndProject" in plan
    assert "GreaterThanOrEqual(speed,15.0)" in plan
    assert "month#" in plan and "PartitionFilters" in plan


def test_count_reads_no_data_columns(spark, sf001):
    plan = plan_text(catalog.count_december_2018(spark, sf001))
    assert "ReadSchema: struct<>" in plan


def test_cleaning_plan_has_no_python(spark, sf001):
    plan = plan_text(catalog.clean_positions(spark, sf001))
    for banned in ["BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"]:
        assert banned not in plan


def test_duplicates_are_ranked_in_two_windows_of_one_scan(spark, sf001):
    from tidewater.operators.quality import flag_duplicates

    plan = plan_text(flag_duplicates(catalog.kept_reports(spark, sf001)))
    formatted = plan.split("== Initial Plan ==")[0]
    assert "Join" not in formatted and "Union" not in formatted
    assert "row_number()" in formatted and "_group" in formatted


def test_vessel_lookup_pushes_the_id_to_the_scan(spark, sf001):
    plan = plan_text(catalog.show_vessel_december_oldest(spark, sf001))
    assert "EqualTo(vessel_id," in plan and "TakeOrderedAndProject" in plan
    assert "(year#" in plan and "PartitionFilters" in plan
