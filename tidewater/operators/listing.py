"""Counting and listing rows: sort, project, limit.

The sort is applied before the projection so that the sort key need not be
selected; Catalyst still plans sort + limit as a per-partition top-k
(``TakeOrderedAndProject``), never a full sort of the input.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.filters import require_columns, split_list

DEFAULT_SELECT = ["timestamp", "vessel_id", "lon", "lat", "speed", "year", "month"]


def count_rows(df: DataFrame) -> DataFrame:
    """One row, ``records``: the number of rows (0 on empty input)."""
    return df.agg(F.count(F.lit(1)).alias("records"))


def sort_key(column: str, descending: bool) -> Column:
    """NULLs first ascending and last descending."""
    return F.col(column).desc_nulls_last() if descending else F.col(column).asc_nulls_first()


def show_rows(
    df: DataFrame,
    select: str | Iterable[str] | None = None,
    sort_by: str | Iterable[str] | None = None,
    sort_desc: bool = False,
    limit: int = 20,
) -> DataFrame:
    """The first ``limit`` rows in sort order, projected.

    ``select`` defaults to the map-style columns; ``*`` or an empty list keeps
    all columns.  Without ``sort_by`` any ``limit`` rows are returned.  Extra
    sort keys after the first break ties.
    """
    chosen = DEFAULT_SELECT if select is None else split_list(select)
    keys = split_list(sort_by)
    wanted = [] if chosen in ([], ["*"]) else chosen
    require_columns(df, [*wanted, *keys])
    if keys:
        df = df.orderBy(*[sort_key(k, sort_desc) for k in keys])
    if wanted:
        df = df.select(*wanted)
    return df.limit(int(limit))
