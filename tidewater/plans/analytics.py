"""The analytics jobs over the clean dataset: count, show and stats.

Each job is filters -> shape, built lazily; nothing runs until the caller acts
on the returned DataFrame.  Column checks run first, so a bad option fails
before any Spark job starts.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import DataFrame

from tidewater.operators.filters import PositionFilters, apply_filters
from tidewater.operators.listing import count_rows, show_rows
from tidewater.operators.stats import grouped_stats, top_groups


def count_job(clean: DataFrame, filters: PositionFilters | None = None) -> DataFrame:
    """One row, ``records``: the number of rows passing the filters."""
    return count_rows(apply_filters(clean, filters))


def show_job(
    clean: DataFrame,
    filters: PositionFilters | None = None,
    select: str | Iterable[str] | None = None,
    sort_by: str | Iterable[str] | None = None,
    sort_desc: bool = False,
    limit: int = 20,
) -> DataFrame:
    """The first ``limit`` passing rows in sort order, projected."""
    return show_rows(apply_filters(clean, filters), select, sort_by, sort_desc, limit)


def stats_job(
    clean: DataFrame,
    filters: PositionFilters | None = None,
    group_by: str | Iterable[str] | None = None,
    metrics: str | Iterable[str] | None = "speed",
    order_by: str | Iterable[str] | None = None,
    order_desc: bool = False,
    limit: int | None = 50,
    then_by: str | Iterable[str] | None = None,
) -> DataFrame:
    """Grouped statistics of the passing rows, ordered and cut to ``limit`` groups."""
    stats = grouped_stats(apply_filters(clean, filters), group_by, metrics)
    return top_groups(stats, order_by, order_desc, limit, then_by)
