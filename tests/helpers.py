"""Shared test helpers: DuckDB over the same tables, and frame comparison."""

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["housing_blocks", "model_versions", "version_contexts", "predictions", "score_requests",
          "response_log", "response_versions", "range_cases", "tool_calls", "questions"]


def duck(tables_dir: str, sql: str, also=()) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in [*TABLES, *also]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.sql(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist"):
        return v.tolist()
    return v


def assert_frames_match(a: pd.DataFrame, b: pd.DataFrame, tol: float = 1e-9, keys=None):
    """Same columns, same rows in any order (aligned by ``keys``, default all
    columns); doubles within ``tol``."""
    assert list(a.columns) == list(b.columns)
    assert len(a) == len(b), (len(a), len(b))
    a = a.copy()
    b = b.copy()
    for df in (a, b):
        for c in df.columns:
            if isinstance(df[c].dtype, pd.DatetimeTZDtype):
                df[c] = df[c].dt.tz_convert("UTC").dt.tz_localize(None)
            elif df[c].dtype == object and df[c].map(lambda v: isinstance(v, dt.date)).any():
                df[c] = pd.to_datetime(df[c])
            if not pd.api.types.is_numeric_dtype(df[c]):
                df[c] = df[c].map(lambda v: str(_norm(v)))
    keys = list(keys or a.columns)
    a = a.sort_values(keys, kind="stable").reset_index(drop=True)
    b = b.sort_values(keys, kind="stable").reset_index(drop=True)
    for c in a.columns:
        if pd.api.types.is_numeric_dtype(a[c]) and pd.api.types.is_numeric_dtype(b[c]):
            x = a[c].astype(float).to_numpy()
            y = b[c].astype(float).to_numpy()
            both_nan = np.isnan(x) & np.isnan(y)
            ok = np.isclose(x, y, rtol=tol, atol=tol) | both_nan
            assert ok.all(), (c, x[~ok][:5], y[~ok][:5])
        else:
            assert (a[c].astype(str).values == b[c].astype(str).values).all(), c
