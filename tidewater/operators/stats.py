"""Grouped statistics: row count plus min, max, mean and population deviation.

All aggregates are Spark built-ins with partial (map-side) aggregation, so a
hot group key costs one partial row per map task in the shuffle.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tidewater.operators.filters import require_columns, split_list
from tidewater.operators.listing import sort_key

#: The aggregate behind each column suffix.
STATISTICS = {"min": F.min, "max": F.max, "avg": F.avg, "stddev": F.stddev_pop}


def require_numeric(df: DataFrame, columns: Iterable[str]) -> None:
    types = {f.name: f.dataType for f in df.schema.fields}
    bad = sorted({c for c in columns if not isinstance(types[c], NumericType)})
    if bad:
        raise ValueError(f"Non-numeric metric columns: {', '.join(bad)}")


def grouped_stats(
    df: DataFrame,
    group_by: str | Iterable[str] | None = None,
    metrics: str | Iterable[str] | None = "speed",
) -> DataFrame:
    """One row per distinct key combination (NULL keys form their own group).

    ``records`` counts the group's rows; ``m_min``, ``m_max``, ``m_avg`` and
    ``m_stddev`` (population) use the non-NULL values of each metric ``m`` and
    are NULL when there are none.  NaN is above every number, so it makes max,
    mean and deviation NaN.  No keys gives one row over all input.
    """
    keys = split_list(group_by)
    measures = split_list(metrics)
    require_columns(df, [*keys, *measures])
    require_numeric(df, measures)
    statistics = [
        aggregate(F.col(measure).cast("double")).alias(f"{measure}_{suffix}")
        for measure in measures
        for suffix, aggregate in STATISTICS.items()
    ]
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("records"), *statistics)


def top_groups(
    stats: DataFrame,
    order_by: str | Iterable[str] | None = None,
    order_desc: bool = False,
    limit: int | None = 50,
    then_by: str | Iterable[str] | None = None,
) -> DataFrame:
    """Order by any output column (NULLs first ascending), then keep ``limit`` rows.

    ``then_by`` columns, ascending, break ties so that the rows kept at the
    cut are always the same.
    """
    keys, ties = split_list(order_by), split_list(then_by)
    require_columns(stats, [*keys, *ties])
    if keys or ties:
        stats = stats.orderBy(*[sort_key(k, order_desc) for k in keys], *[sort_key(k, False) for k in ties])
    return stats.limit(int(limit)) if limit is not None else stats
