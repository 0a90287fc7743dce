"""Compare a Spark result with SQL run by DuckDB over the same parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd


def duckdb_frame(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for file in os.listdir(tables_dir):
        name, kind = os.path.splitext(file)
        if kind == ".parquet":
            con.execute(f'CREATE VIEW "{name}" AS SELECT * FROM read_parquet(\'{os.path.join(tables_dir, file)}\')')
    return con.execute(sql).fetchdf()


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_norm(x, digits) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    return v


def _is_missing(x) -> bool:
    if x is None or x is pd.NaT or x is pd.NA:
        return True
    if isinstance(x, float):
        return math.isnan(x)
    return False


def rows_of(df: pd.DataFrame, digits: int = 6) -> list[tuple]:
    """Rows with missing values as None, sorted by a coarsely rounded form."""
    out = [tuple(None if _is_missing(x) else _norm(x, 12) for x in rec) for rec in df.astype(object).itertuples(index=False)]
    return sorted(out, key=lambda r: repr(tuple(_norm(x, 3) for x in r)))


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, tables_dir: str, sql: str, digits: int = 6) -> int:
    """Spark and DuckDB give the same multiset of rows, column for column."""
    got = spark_df.toPandas()
    want = duckdb_frame(tables_dir, sql)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    a, b = rows_of(got, digits), rows_of(want, digits)
    assert len(a) == len(b), (len(a), len(b))
    rel = 10.0 ** -digits
    diff = [(x, y) for x, y in zip(a, b) if not _close(x, y, rel)]
    assert not diff, diff[:5]
    return len(a)
