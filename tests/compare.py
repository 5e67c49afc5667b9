"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_result(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and getattr(v, "ndim", 0) == 1):
        return tuple(None if x is None else float(x) for x in list(v))
    if isinstance(v, float) and math.isnan(v):
        return None
    if not isinstance(v, (str, bytes, list, tuple, dict)) and not hasattr(v, "__len__"):
        try:
            if pd.isna(v):
                return None
        except (TypeError, ValueError):
            pass
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_datetime64()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((v is None, str(v)) for v in row)


def assert_same(spark_df, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    """Same columns and the same multiset of rows, floats within tolerance."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    cols = list(got.columns)
    a = sorted(_rows(got, cols), key=_sort_key)
    b = sorted(_rows(expected, cols), key=_sort_key)
    assert len(a) == len(b), f"{len(a)} rows against {len(b)}"
    for ra, rb in zip(a, b):
        for c, va, vb in zip(cols, ra, rb):
            if isinstance(va, tuple) and isinstance(vb, tuple):
                assert len(va) == len(vb), (c, ra, rb)
                for xa, xb in zip(va, vb):
                    assert math.isclose(xa, xb, rel_tol=rel, abs_tol=abs_tol), (c, ra, rb)
            elif isinstance(va, float) or isinstance(vb, float):
                if va is None or vb is None:
                    assert va is None and vb is None, (c, ra, rb)
                else:
                    assert math.isclose(float(va), float(vb), rel_tol=rel, abs_tol=abs_tol), (c, ra, rb)
            else:
                if hasattr(va, "astype") or hasattr(vb, "astype"):
                    assert pd.Timestamp(va) == pd.Timestamp(vb), (c, ra, rb)
                else:
                    assert va == vb, (c, ra, rb)
