"""Traffic on a map of square cells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Cells per degree, and the speed in knots up to which a vessel counts as slow.
CELLS_PER_DEGREE = 64
SLOW_KNOTS = 1.0


def map_cell(degrees: str, cells_per_degree: int = CELLS_PER_DEGREE) -> Column:
    """Number of the cell that holds a longitude or latitude; negative ones round down."""
    return F.floor(F.col(degrees) * cells_per_degree)


def is_slow(slow_knots: float = SLOW_KNOTS) -> Column:
    """Whether a report's speed is known and at most ``slow_knots`` (NaN is above every number)."""
    return F.coalesce(F.col("speed") <= slow_knots, F.lit(False))


def traffic_density(
    clean: DataFrame, cells_per_degree: int = CELLS_PER_DEGREE, slow_knots: float = SLOW_KNOTS
) -> DataFrame:
    """Reports, distinct vessels and slow reports per year, month and map cell.

    Vessels are counted exactly, in two steps: first per cell and vessel, which
    spreads a busy cell over many tasks, then per cell over one row a vessel.
    """
    cell = ["year", "month", "cell_x", "cell_y"]
    placed = clean.withColumns(
        {"cell_x": map_cell("lon", cells_per_degree), "cell_y": map_cell("lat", cells_per_degree)}
    )
    per_vessel = placed.groupBy(*cell, "vessel_id").agg(
        F.count(F.lit(1)).alias("reports"), F.count_if(is_slow(slow_knots)).alias("slow_reports")
    )
    return per_vessel.groupBy(*cell).agg(
        F.sum("reports").alias("reports"), F.count(F.lit(1)).alias("vessels"), F.sum("slow_reports").alias("slow_reports")
    )
