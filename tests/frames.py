"""Comparison of Spark results with results computed independently, by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt

import duckdb
import numpy as np
import pandas as pd

TABLES = ["trips", "weather_feed", "transit_stops", "dock_feed", "poi_feed"]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if s.dtype == object and s.notna().any() and isinstance(s.dropna().iloc[0], dt.date):
            out[c] = pd.to_datetime(s)
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = pd.to_datetime(s).dt.tz_localize(None) if getattr(s.dt, "tz", None) else pd.to_datetime(s)
        elif s.dtype == object and len(s) and isinstance(s.dropna().iloc[0] if s.notna().any() else None, (list, np.ndarray)):
            out[c] = s.map(lambda v: tuple(np.round(np.asarray(v, dtype=float), 6)) if v is not None else None)
        elif pd.api.types.is_bool_dtype(s):
            out[c] = s.astype(object)
    return out


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-7, atol: float = 1e-7) -> None:
    """Same columns and the same multiset of rows, floats within tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a, e = _norm(actual), _norm(expected)
    keys = [c for c in a.columns if not pd.api.types.is_float_dtype(a[c])]
    floats = [c for c in a.columns if pd.api.types.is_float_dtype(a[c])]
    order = keys + floats
    a = a.sort_values(order, kind="mergesort", na_position="first").reset_index(drop=True)
    e = e.sort_values(order, kind="mergesort", na_position="first").reset_index(drop=True)
    for c in keys:
        left = a[c].astype(object).where(a[c].notna(), None).tolist()
        right = e[c].astype(object).where(e[c].notna(), None).tolist()
        if left != right:
            bad = next(i for i, (x, y) in enumerate(zip(left, right)) if x != y)
            raise AssertionError(f"column {c} differs at row {bad}: {left[bad]!r} != {right[bad]!r}")
    for c in floats:
        x = a[c].to_numpy(dtype=float)
        y = e[c].astype(float).to_numpy(dtype=float)
        np.testing.assert_allclose(x, y, rtol=rtol, atol=atol, equal_nan=True, err_msg=c)


def spark_rows(df) -> pd.DataFrame:
    return df.toPandas()
