"""Comparison of Spark results with independent DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from pathlib import Path

RAW_TABLES = ("pos_tickets", "pos_ticket_lines", "shops", "product_catalog", "vendor_master",
              "promo_assignments", "store_calendar", "inventory_snapshots")


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


def duck_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    import duckdb
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, dt.date):
        return ("d", v)
    if isinstance(v, decimal.Decimal):
        return ("n", float(v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)):
        if isinstance(v, float) and math.isnan(v):
            return ("nan", 0.0)
        return ("n", float(v))
    if isinstance(v, dict):
        return ("m", tuple(sorted(v.items())))
    if isinstance(v, (list, tuple)):
        return ("a", tuple(_norm(x) for x in v))
    if v is None:
        return ("z", None)
    return ("s", v)


def _sort_key(row):
    return tuple((t, "" if v is None else (round(v, 6) if t == "n" else str(v))) for t, v in row)


def _close(a, b) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == "n":
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_rows, duck: tuple[list[str], list[tuple]], columns: list[str] | None = None):
    """Multiset equality of two row sets with float tolerance, matched by column name."""
    d_cols, d_rows = duck
    s_rows = [r.asDict(recursive=True) for r in spark_rows]
    cols = columns or d_cols
    left = sorted((tuple(_norm(r[c]) for c in cols) for r in s_rows), key=_sort_key)
    right = sorted((tuple(_norm(r[d_cols.index(c)]) for c in cols) for r in d_rows), key=_sort_key)
    assert len(left) == len(right), f"row count {len(left)} != {len(right)}"
    for i, (a, b) in enumerate(zip(left, right)):
        if not all(_close(x, y) for x, y in zip(a, b)):
            raise AssertionError(f"row {i} differs:\n spark {a}\n sql   {b}")


def check_against_sql(spark, job, sql_name: str, tables_dir: str):
    from storepulse.sqlfiles import read_sql
    df = job(spark, tables_dir)
    duck = duck_rows(read_sql(sql_name), tables_dir)
    assert sorted(df.columns) == sorted(duck[0]), (df.columns, duck[0])
    assert_same_rows(df.collect(), duck, df.columns)
    return df
