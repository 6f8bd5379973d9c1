"""Helpers that compare a Spark result with a DuckDB reference query or with literal rows."""

from __future__ import annotations

import math

import duckdb

SOURCE_TABLES = ["tickets", "ticket_lines", "movements", "denied_sales", "products", "stock_levels",
                 "branches", "sales_uploads", "plan_requests", "model_store"]


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()], [d[0] for d in con.description]


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) if abs(v) < 1e12 else float(f"{v:.12g}")
    if hasattr(v, "item") and not isinstance(v, (list, tuple)):
        return _norm(v.item(), digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_norm(x, digits) for x in v.tolist())
    if type(v).__name__ == "Decimal":
        return _norm(float(v), digits)
    return v


def normalize(rows, digits=6):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def assert_same_rows(df, expected_rows, digits=6, columns=None):
    got = df.collect()
    if columns is not None:
        assert df.columns == columns, (df.columns, columns)
    a, b = normalize([tuple(r) for r in got], digits), normalize(expected_rows, digits)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"first difference:\n got {x}\n exp {y}"


def assert_matches_sql(df, data_dir, sql, digits=6):
    rows, cols = duck(data_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    assert_same_rows(df, rows, digits)
