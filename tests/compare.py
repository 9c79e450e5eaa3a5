"""Row comparison for Spark results against DuckDB reference results."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("diary_summary", "diary_lines", "column_catalog", "category_rules")


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, list):
        return tuple(v)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return float(v)
    return v


def _sort_key(row):
    return tuple((v is None, "" if v is None else (round(v, 6) if isinstance(v, float) else v)) for v in row)


def same_values(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(spark_rows, duck, columns, ordered=False, rel=1e-9):
    """Equal as multisets (or in order), floats compared with a tolerance."""
    s = [tuple(_norm(r[c]) for c in columns) for r in spark_rows]
    d_cols, d_rows = duck
    idx = [d_cols.index(c) for c in columns]
    d = [tuple(_norm(r[i]) for i in idx) for r in d_rows]
    assert len(s) == len(d), f"row count {len(s)} != {len(d)}"
    if not ordered:
        s = sorted(s, key=_sort_key)
        d = sorted(d, key=_sort_key)
    for x, y in zip(s, d):
        assert all(same_values(a, b, rel) for a, b in zip(x, y)), f"{x} != {y}"
