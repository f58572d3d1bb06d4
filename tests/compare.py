"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ("order_lines", "order_uploads", "ship_sites", "factories", "assignments")


def duckdb_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        return v.item()
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row: tuple) -> tuple:
    parts = []
    for v in row:
        if isinstance(v, float):
            parts.append((1, f"{v:.6g}"))
        else:
            parts.append((0 if v is None else 1, str(v)))
    return tuple(parts)


def assert_same(spark_df, data_dir: str, sql: str, rel: float = 1e-9, abs_tol: float = 1e-9) -> int:
    """Assert that the Spark DataFrame and the DuckDB statement give the same rows."""
    left = spark_df.toPandas()
    right = duckdb_frame(data_dir, sql)
    assert list(left.columns) == list(right.columns), (list(left.columns), list(right.columns))
    cols = list(left.columns)
    a = sorted(_rows(left, cols), key=_key)
    b = sorted(_rows(right, cols), key=_key)
    assert len(a) == len(b), f"{len(a)} rows against {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        for c, u, v in zip(cols, x, y):
            if isinstance(u, float) or isinstance(v, float):
                assert u is not None and v is not None or u is v, (i, c, u, v, x, y)
                if u is not None:
                    assert math.isclose(float(u), float(v), rel_tol=rel, abs_tol=abs_tol), (i, c, u, v)
            else:
                assert u == v, (i, c, u, v, x, y)
    return len(a)
