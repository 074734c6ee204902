"""Numbering the rows of groups that may be too large for one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bits of ``monotonically_increasing_id`` that number the rows of one partition.
ROW_BITS = 33


def numbered(rows: DataFrame, group: str, order: list[Column], position: str, size: str) -> DataFrame:
    """Add each row's ``position`` in its group, from 0, and the ``size`` of the group.

    Rows are dealt out by ranges of group and order, so a large group lies in
    several partitions one after another.  Only the number of rows that each
    partition holds of a group is added up over the group.  The sorted rows are
    checkpointed, because their numbers depend on where they lie.
    """
    sort = [F.col(group), *order]
    placed = (
        rows.repartitionByRange(*sort).sortWithinPartitions(*sort).withColumn("_row", F.monotonically_increasing_id())
    ).checkpoint()
    placed = placed.withColumn("_piece", F.shiftright("_row", ROW_BITS))
    pieces = placed.groupBy(group, "_piece").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    whole = Window.partitionBy(group)
    before = whole.orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select(
        F.col(group).alias("_group"),
        F.col("_piece").alias("_of_piece"),
        (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_offset"),
        F.sum("_rows").over(whole).alias(size),
    )
    same = F.col(group).eqNullSafe(F.col("_group")) & (F.col("_piece") == F.col("_of_piece"))
    return (
        placed.join(pieces, same)
        .withColumn(position, F.col("_row") + F.col("_offset"))
        .drop("_row", "_piece", "_group", "_of_piece", "_offset")
    )
