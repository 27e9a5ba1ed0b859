"""Compare a report with an SQL statement run by DuckDB over the same tables.

Used by the test suite and handy when changing a plan: the SQL states what a
report returns without sharing any of the Spark plan's code.
"""

from __future__ import annotations

import datetime
import math
import os
from collections import Counter

import pandas as pd

TABLES = ["territories", "accounts", "invoices", "region", "nation", "customer", "supplier", "part",
          "orders", "lineitem", "events", "documents", "embeddings", "pages", "benchmark",
          "labels", "conversations"]


def run_sql(data_dir: str, sql: str) -> pd.DataFrame:
    import duckdb
    con = duckdb.connect()
    try:
        for t in TABLES:
            path = os.path.join(data_dir, f"{t}.parquet")
            if os.path.exists(path):
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
        return con.execute(sql).fetch_df()
    finally:
        con.close()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v.is_integer() and abs(v) < 2 ** 53:
            return int(v)
        return round(v, digits) if abs(v) < 1e6 else float(f"{v:.12g}")
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.datetime):
        return v.isoformat()
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day).isoformat()
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def _rows(df: pd.DataFrame, digits: int) -> Counter:
    out = Counter()
    for rec in df.astype(object).where(pd.notna(df), None).itertuples(index=False, name=None):
        out[tuple(_norm(v, digits) for v in rec)] += 1
    return out


def diff_frames(got: pd.DataFrame, want: pd.DataFrame, digits: int = 6) -> str | None:
    """None when both frames hold the same rows (any order); else a description."""
    if list(got.columns) != list(want.columns):
        return f"columns differ: {list(got.columns)} != {list(want.columns)}"
    a, b = _rows(got, digits), _rows(want, digits)
    if a == b:
        return None
    only_got = list((a - b).elements())[:5]
    only_want = list((b - a).elements())[:5]
    return (f"rows differ: {len(got)} vs {len(want)}; only in report {only_got}; "
            f"only in SQL {only_want}")
