"""Epoch-millisecond time to timestamp and UTC calendar parts.

The parts are computed with integer arithmetic on the milliseconds and
``date_from_unix_date``, so they are UTC whatever the session time zone.
Instants outside years 1 to 9999 give NULL instead of an overflow error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 0001-01-01T00:00:00.000Z and 9999-12-31T23:59:59.999Z in epoch milliseconds.
MIN_EPOCH_MS = -62135596800000
MAX_EPOCH_MS = 253402300799999

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000


def in_calendar_range(ms: Column) -> Column:
    return ms.between(MIN_EPOCH_MS, MAX_EPOCH_MS)


def event_timestamp(ms: Column) -> Column:
    return F.when(in_calendar_range(ms), F.timestamp_millis(ms))


def calendar_columns(ms_column: str = "timestamp") -> dict[str, Column]:
    """``event_ts``, ``year``, ``month``, ``day`` and ``hour`` of an epoch-ms column."""
    ms = F.col(ms_column)
    ok = in_calendar_range(ms)
    day_number = F.floor(ms / F.lit(MS_PER_DAY)).cast("int")
    date = F.when(ok, F.date_from_unix_date(day_number))
    hour = F.when(ok, F.floor(F.pmod(ms, F.lit(MS_PER_DAY)) / F.lit(MS_PER_HOUR)).cast("int"))
    return {
        "event_ts": F.when(ok, F.timestamp_millis(ms)),
        "year": F.year(date),
        "month": F.month(date),
        "day": F.dayofmonth(date),
        "hour": hour,
    }
