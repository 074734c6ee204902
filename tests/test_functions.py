"""Scalar functions against plain-Python versions: size labels, signatures, CSV typing."""

from __future__ import annotations

import csv
import hashlib
import math
import re
from fractions import Fraction

from pyspark.sql import functions as F

from tidewater.functions.sizes import SIZE_UNITS, human_size
from tidewater.plans import catalog
from tidewater.schemas import RAW_FIELDS
from tidewater.sources.positions import csv_lines_to_reports


def python_label(n: int) -> str:
    value, unit = Fraction(n), 0
    while value >= 1024 and unit < len(SIZE_UNITS) - 1:
        value, unit = value / 1024, unit + 1
    if unit == 0:
        return f"{n} B"
    hundredths = round(value * 100)  # Fraction rounds half to even
    return f"{hundredths // 100}.{hundredths % 100:02d} {SIZE_UNITS[unit]}"


def test_human_size_matches_exact_rounding(spark):
    values = [0, 1, 1023, 1024, 1152, 1029, 1031, 10 * 1024 - 5, 1048575, 1048576, 196334210, 1031245918,
              4951873406, 1 << 40, (1 << 40) * 1500 + 12345, 5 * (1 << 30) + (1 << 30) * 5 // 1000]
    values += [1024 * k + 5 for k in range(1, 1500, 7)]
    df = spark.createDataFrame([(v,) for v in values], "n long")
    got = {r["n"]: r["label"] for r in df.select("n", human_size(F.col("n")).alias("label")).collect()}
    assert got == {v: python_label(v) for v in values}


def _text(value) -> str:
    if value is None:
        return "<NULL>"
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else repr(value)
    return str(value)


def test_signatures_match_python(spark, sf001):
    rows = catalog.record_signatures(spark, sf001).collect()
    assert rows
    for row in rows:
        text = "||".join(_text(row[c]) for c in RAW_FIELDS)
        assert row["signature"] == hashlib.sha256(text.encode("utf-8")).hexdigest()


INTEGER = re.compile(r"^[+-]?[0-9]+$")
DECIMAL = re.compile(r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$")


def _long(text):
    if text is None or not INTEGER.match(text):
        return None
    value = int(text)
    return value if -(2**63) <= value < 2**63 else None


def _double(text):
    if text == "NaN":
        return float("nan")
    return float(text) if text is not None and DECIMAL.match(text) else None


def python_parse(line: str) -> tuple:
    fields = next(csv.reader([line]))
    fields = (fields + [None] * 7)[:7]
    fields = [None if f == "" else f for f in fields]
    return (_long(fields[0]), fields[1], *[_double(f) for f in fields[2:]])


def _key(row):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)


def test_csv_lines_parse_like_python_csv(spark, sf001):
    lines = catalog.read_table(spark, sf001, "position_csv_lines")
    parsed = csv_lines_to_reports(lines).select("_row_id.file", "_row_id.pos", *RAW_FIELDS).collect()
    got = {(r[0], r[1]): _key(r[2:]) for r in parsed}
    expected = {
        (r["source_file"], r["line_no"]): _key(python_parse(r["line"]))
        for r in lines.collect()
        if r["line_no"] > 1 and r["line"] != ""
    }
    assert got == expected


def test_doubled_quotes_and_backslashes_inside_quotes(spark, scratch):
    """Quoted ids made up for the test, read from a file."""
    from pathlib import Path

    from tidewater.sources.positions import read_position_csv

    header = "timestamp,vessel_id,lon,lat,heading,speed,course"
    Path(scratch, "a.csv").write_text(f'{header}\n1,"a""b",2,3,4,5,6\n1,"a\\",2,3,4,5,6\n')
    rows = read_position_csv(spark, f"{scratch}/a.csv").collect()
    assert {(r["vessel_id"], r["lon"]) for r in rows} == {('a"b', 2.0), ("a\\", 2.0)}
