"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb

TABLES = [
    "position_reports",
    "position_csv_lines",
    "benchmark_runs",
    "benchmark_iterations",
    "storage_listing",
]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(tables_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, rel.fetchall()


def _norm(value, significant: int = 6):
    """A value made comparable: floats rounded coarsely, for sorting only."""
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        if value == 0 or math.isinf(value):
            return value
        digits = significant - 1 - int(math.floor(math.log10(abs(value))))
        return round(value, digits)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, significant) for v in value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v, significant)) for k, v in value.items()))
    return value


def _exact(value):
    """A value made comparable without rounding floats."""
    if isinstance(value, (list, tuple)):
        return tuple(_exact(v) for v in value)
    if isinstance(value, (dt.datetime, dict)):
        return _norm(value)
    return value


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_exact(v) for v in row) for row in rows), key=lambda r: repr(_norm(r)))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(r) for r in rows]


def compare(df, tables_dir: str, sql: str, ordered: bool = False) -> None:
    s_names, s_rows = spark_rows(df)
    d_names, d_rows = duckdb_rows(tables_dir, sql)
    assert s_names == d_names, f"columns differ: {s_names} vs {d_names}"
    assert len(s_rows) == len(d_rows), f"row counts differ: {len(s_rows)} vs {len(d_rows)}"
    if ordered:
        left = [tuple(_exact(v) for v in r) for r in s_rows]
        right = [tuple(_exact(v) for v in r) for r in d_rows]
    else:
        left, right = normalized(s_rows), normalized(d_rows)
    for i, (a, b) in enumerate(zip(left, right)):
        assert _same(a, b), f"row {i} differs:\n spark  {a}\n duckdb {b}"
