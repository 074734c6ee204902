"""Row identity and text helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = "abcdefghijklmnopqrstuvwxyz"


def whole_text(column: str | Column) -> Column:
    """The text, with null read as the empty string."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; every other character stays as it is."""
    return F.translate(text, UPPER, LOWER)


def documents(df: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The columns ``doc_id``, ``text`` (null read as empty) and ``text_key``.

    ``doc_id`` and ``text_key`` together name a row's content, also where ids
    are null or repeated: rows that agree in both are interchangeable, so facts
    found about one of them hold for all.
    """
    text = whole_text(text_column)
    return df.select(
        F.col(id_column).cast("long").alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("text_key")
    )


def same_document(left: DataFrame, right: DataFrame) -> Column:
    """Join condition on document identity that also matches null ids."""
    return left["doc_id"].eqNullSafe(right["doc_id"]) & (left["text_key"] == right["text_key"])
