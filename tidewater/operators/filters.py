"""The shared filter set of the count, show and stats jobs.

All active filters are ANDed; none active keeps every row.  Filters are plain
column predicates, so Catalyst pushes them into the Parquet scan, and equality
on ``year``/``month`` prunes the partition folders of the clean dataset.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, timedelta
from typing import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.calendar import MAX_EPOCH_MS, MIN_EPOCH_MS, MS_PER_DAY


def split_list(value: str | Iterable[str] | None) -> list[str]:
    """A list option given as a comma-separated string or a list; blanks dropped."""
    if value is None:
        return []
    items = value.split(",") if isinstance(value, str) else list(value)
    return [item.strip() for item in items if item and item.strip()]


@dataclass(frozen=True)
class PositionFilters:
    """Optional filters.

    ``vessel_id`` is an exact, case-sensitive match; an empty string means no
    filter.  Time and speed bounds are inclusive; a NULL speed fails any speed
    bound, while NaN passes a lower bound and fails an upper one.  ``month``
    alone matches that month of every year.  ``where`` holds Spark SQL
    predicates, each of which must be true.

    ``calendar_partitions`` says that ``year`` and ``month`` are those of the
    report time in UTC, as in the clean dataset; time bounds then also skip the
    folders of other months.
    """

    vessel_id: str | None = None
    from_ts: int | None = None
    to_ts: int | None = None
    year: int | None = None
    month: int | None = None
    min_speed: float | None = None
    max_speed: float | None = None
    where: tuple[str, ...] = field(default_factory=tuple)
    calendar_partitions: bool = False

    def referenced_columns(self) -> list[str]:
        names = []
        if self.vessel_id:
            names.append("vessel_id")
        if self.from_ts is not None or self.to_ts is not None:
            names.append("timestamp")
        if self.year is not None:
            names.append("year")
        if self.month is not None:
            names.append("month")
        if self.min_speed is not None or self.max_speed is not None:
            names.append("speed")
        return names


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Fail before any work if a named column is absent (case-sensitive)."""
    present = set(df.columns)
    missing = sorted({c for c in columns if c not in present})
    if missing:
        raise ValueError(f"Missing columns in input dataset: {', '.join(missing)}")


def month_number(ms: int) -> int:
    """Months since year 0 of an epoch-millisecond time."""
    day = date(1970, 1, 1) + timedelta(days=ms // MS_PER_DAY)
    return 12 * day.year + day.month


def months_between(from_ts: int | None, to_ts: int | None) -> Column:
    """True in every ``year`` and ``month`` that can hold a time in the bounds, and where they are NULL."""
    month, inside = 12 * F.col("year") + F.col("month"), F.lit(True)
    if from_ts is not None and MIN_EPOCH_MS <= from_ts <= MAX_EPOCH_MS:
        inside &= month >= month_number(from_ts)
    if to_ts is not None and MIN_EPOCH_MS <= to_ts <= MAX_EPOCH_MS:
        inside &= month <= month_number(to_ts)
    return month.isNull() | inside


def apply_filters(df: DataFrame, filters: PositionFilters | None) -> DataFrame:
    if filters is None:
        return df
    require_columns(df, filters.referenced_columns())
    conditions = []
    if filters.vessel_id:
        conditions.append(F.col("vessel_id") == F.lit(filters.vessel_id))
    if filters.from_ts is not None:
        conditions.append(F.col("timestamp") >= F.lit(int(filters.from_ts)))
    if filters.to_ts is not None:
        conditions.append(F.col("timestamp") <= F.lit(int(filters.to_ts)))
    if filters.year is not None:
        conditions.append(F.col("year") == F.lit(int(filters.year)))
    if filters.month is not None:
        conditions.append(F.col("month") == F.lit(int(filters.month)))
    if filters.min_speed is not None:
        conditions.append(F.col("speed") >= F.lit(float(filters.min_speed)))
    if filters.max_speed is not None:
        conditions.append(F.col("speed") <= F.lit(float(filters.max_speed)))
    if filters.calendar_partitions and (filters.from_ts is not None or filters.to_ts is not None):
        require_columns(df, ["year", "month"])
        conditions.append(months_between(filters.from_ts, filters.to_ts))
    conditions.extend(F.expr(predicate) for predicate in filters.where)
    for condition in conditions:
        df = df.filter(condition)
    return df
