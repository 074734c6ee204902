"""Size profiles of the directories in a recursive storage listing.

Every entry contributes to each of its ancestor directories: the entry is
exploded into its ancestor paths (bounded by the path depth), the counters are
summed per ancestor with map-side partial aggregation (the root, an ancestor
of everything, ships one partial row per map task), and the sums are joined to
the directory entries on their unique path.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.sizes import human_size


def ancestor_paths(path: Column) -> Column:
    """Every proper prefix of ``path`` that ends just before a ``/``."""
    parts = F.split(path, "/")
    prefixes = F.transform(
        F.sequence(F.lit(1), F.size(parts) - 1), lambda k: F.array_join(F.slice(parts, 1, k), "/")
    )
    return F.when(F.size(parts) > 1, prefixes).otherwise(F.array().cast("array<string>"))


def directory_profile(listing: DataFrame) -> DataFrame:
    """One row per directory entry R of ``(path, is_dir, length)``.

    ``dir_count``: directories whose path is R or starts with R + "/";
    ``file_count`` and ``content_size_bytes``: files below R (hidden and empty
    files included); ``content_size_human``: the readable size label.
    """
    entries = listing.select("path", "is_dir", "length")
    own_and_ancestors = F.when(
        F.col("is_dir"), F.concat(ancestor_paths(F.col("path")), F.array(F.col("path")))
    ).otherwise(ancestor_paths(F.col("path")))
    totals = (
        entries.select(F.explode(own_and_ancestors).alias("root"), "is_dir", "length")
        .groupBy("root")
        .agg(
            F.count_if(F.col("is_dir")).alias("dir_count"),
            F.count_if(~F.col("is_dir")).alias("file_count"),
            F.sum(F.when(~F.col("is_dir"), F.col("length"))).alias("content_size_bytes"),
        )
    )
    directories = entries.filter(F.col("is_dir")).select("path")
    profile = directories.join(totals, directories["path"] == totals["root"], "left")
    size = F.coalesce(F.col("content_size_bytes"), F.lit(0)).cast("bigint")
    return profile.select(
        "path",
        F.coalesce(F.col("dir_count"), F.lit(1)).cast("bigint").alias("dir_count"),
        F.coalesce(F.col("file_count"), F.lit(0)).cast("bigint").alias("file_count"),
        size.alias("content_size_bytes"),
        human_size(size).alias("content_size_human"),
    )


FILE_SYSTEM = "^[A-Za-z][A-Za-z0-9+.-]*://[^/]*"


def lies_in(path: Column, root: str) -> Column:
    """Whether ``path`` is ``root`` or lies below it."""
    return (path == root) | F.startswith(path, F.lit(f"{root}/"))


def dataset_profiles(listing: DataFrame, roots: list[str]) -> DataFrame:
    """The size profile of each named dataset, a folder or a single file.

    A path without scheme and host means that path on the listing's file
    system.  One row per distinct path as given; ``available`` is false, and
    the sizes are null, if the listing has nothing there.
    """
    path = F.col("path")
    local, is_local = F.regexp_replace(path, FILE_SYSTEM, ""), ~path.rlike(FILE_SYSTEM)
    roots = list(dict.fromkeys(roots))
    named = []
    for root in roots:
        bare, short = root.rstrip("/"), re.sub(FILE_SYSTEM, "", root.rstrip("/"))
        found = lies_in(local, short) if bare == short else lies_in(path, bare) | (is_local & lies_in(path, short))
        named.append(F.when(found, F.lit(root)))
    totals = (
        listing.select(F.explode(F.array_compact(F.array(*named))).alias("path"), "is_dir", "length")
        .groupBy("path")
        .agg(
            F.count_if("is_dir").alias("dir_count"),
            F.count_if(~F.col("is_dir")).alias("file_count"),
            F.sum(F.when(F.col("is_dir"), 0).otherwise(F.col("length"))).alias("content_size_bytes"),
        )
    )
    wanted = listing.sparkSession.range(1).select(F.explode(F.array(*[F.lit(r) for r in roots])).alias("path"))
    return wanted.join(totals, "path", "left").select(
        "path",
        F.col("dir_count").isNotNull().alias("available"),
        "dir_count",
        "file_count",
        "content_size_bytes",
        F.when(F.col("dir_count").isNotNull(), human_size(F.col("content_size_bytes"))).alias("content_size_human"),
    )
