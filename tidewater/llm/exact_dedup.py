"""Exact duplicates, combined in three stages so that no copy group is hot.

A group of equal texts may hold a large share of all rows.  Equal texts are
therefore combined first where they lie (the map side of the first
aggregation), then per digest and salt, and last over the salts of a digest.  The
result goes back to the members of a group by digest and salt.
Every stage groups by the digest *and* the full text, so a digest only finds
candidates and never decides that two texts are equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.rows import ascii_lower, whole_text

SALTS = 64


def distinct_texts(rows: DataFrame) -> DataFrame:
    """One row per distinct ``content``: its ``digest``, ``check``, ``keep_id``, ``group_size`` and the ``salts`` it has.

    ``rows`` holds ``doc_id``, ``content``, ``digest``, ``check`` and ``salt``.
    """
    per_salt = rows.groupBy("digest", "check", "salt", "content").agg(
        F.max("doc_id").alias("winner"), F.count(F.lit(1)).alias("copies")
    )
    return per_salt.groupBy("digest", "check", "content").agg(
        F.max("winner").alias("keep_id"), F.sum("copies").alias("group_size"), F.collect_set("salt").alias("salts")
    )


def exact_duplicates(
    docs: DataFrame,
    text_column: str = "text",
    id_column: str = "doc_id",
    digest: Column | None = None,
    salts: int = SALTS,
) -> DataFrame:
    """Find each row's group of equal texts and the row that stays.

    Texts are equal when identical after lower-casing A-Z; null counts as the
    empty text.  The largest id of a group stays.  Returns one row per input
    row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.
    Other input columns are not read.

    Ids should be unique: where the largest id of a group is repeated, each of
    its rows is marked as kept.  A null id loses against any other, and in a
    group of null ids only, ``keep_id`` is null and every row is kept.  An
    empty table gives an empty result.

    ``digest`` replaces SHA-256 of the normalised text.  Texts that differ but
    share the digest and the 64-bit check value end the job with an error;
    they are never merged.
    """
    content = ascii_lower(whole_text(text_column))
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), content.alias("content"))
    sha = F.sha2(F.col("content"), 256)
    rows = rows.select(
        "*",
        (sha if digest is None else digest).alias("digest"),
        F.xxhash64("content").alias("check"),
        F.pmod(F.xxhash64("doc_id"), F.lit(salts)).cast("short").alias("salt"),
    )
    groups = (
        distinct_texts(rows)
        .groupBy("digest", "check")
        .agg(
            F.max("keep_id").alias("keep_id"),
            F.max("group_size").alias("group_size"),
            F.count(F.lit(1)).alias("n"),
            F.first("salts").alias("salts"),
        )
        .select(
            "digest",
            "check",
            "keep_id",
            F.when(F.col("n") == 1, F.col("group_size"))
            .otherwise(F.raise_error(F.lit("two different texts share a digest and a check value")).cast("long"))
            .alias("group_size"),
            # One row for each salt, so that the members of a large group find it in as many tasks.
            F.explode("salts").alias("salt"),
        )
    )
    members = rows.select("doc_id", "digest", "check", "salt", *([] if digest is None else [sha.alias("sha")]))
    return members.join(groups, ["digest", "check", "salt"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest" if digest is None else "sha").alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, text_column: str = "text", id_column: str = "doc_id") -> DataFrame:
    """``docs`` without the rows whose text another, kept row holds; columns stay as they are."""
    found = exact_duplicates(docs, text_column, id_column).filter("kept").select(F.col("doc_id").alias("_kept_id"))
    return docs.join(found, docs[id_column].cast("long").eqNullSafe(found["_kept_id"]), "left_semi")
