"""Ancestor paths and directory profiles against a plain-Python definition."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidewater.operators.storage import ancestor_paths, directory_profile
from tidewater.sources.listing import read_storage_listing


def python_ancestors(path: str) -> list[str]:
    return [path[:i] for i, ch in enumerate(path) if ch == "/"]


PATHS = ["hdfs://host/a/b.csv", "/a/b/", "a", "a/b", "file:/tmp/x/y", "//", "a//b"]


def test_ancestor_paths(spark):
    df = spark.createDataFrame([(p,) for p in PATHS], "path string")
    got = {r["path"]: list(r["up"]) for r in df.select("path", ancestor_paths(F.col("path")).alias("up")).collect()}
    assert got == {p: python_ancestors(p) for p in PATHS}


def test_profile_matches_definition(spark):
    # Made-up listing with a hidden file, an empty file, an empty folder and a folder name prefix clash.
    entries = [
        ("s://b/raw", True, 0), ("s://b/raw/m1.csv", False, 1000), ("s://b/raw/.m1.csv.crc", False, 16),
        ("s://b/raw/sub", True, 0), ("s://b/raw/sub/m2.csv", False, 3000), ("s://b/raw/empty", True, 0),
        ("s://b/raw/_SUCCESS", False, 0), ("s://b/rawx", True, 0), ("s://b/rawx/z", False, 5),
    ]
    listing = spark.createDataFrame(entries, "path string, is_dir boolean, length long")
    got = {r["path"]: tuple(r)[1:4] for r in directory_profile(listing).collect()}
    expected = {}
    for root, is_dir, _ in entries:
        if not is_dir:
            continue
        below = [e for e in entries if e[0].startswith(root + "/")]
        dirs = 1 + sum(1 for e in below if e[1])
        files = [e for e in below if not e[1]]
        expected[root] = (dirs, len(files), sum(e[2] for e in files))
    assert got == expected


def test_profile_of_a_folder_is_the_same_by_path_and_uri(spark, tmp_path):
    (tmp_path / "a").mkdir()
    (tmp_path / "a" / "x.bin").write_bytes(b"123")
    plain, uri = (
        sorted(tuple(r) for r in directory_profile(read_storage_listing(spark, root)).collect())
        for root in (str(tmp_path), f"file://{tmp_path}")
    )
    assert plain == uri and len(plain) == 2
