"""Compare a Spark result with reference SQL run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["transactions", "score_requests", "request_fields", "model_weights"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            files = os.path.join(path, "*.parquet") if os.path.isdir(path) else path
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{files}')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object and len(s) and any(isinstance(v, (list, np.ndarray)) for v in s):
            out[c] = s.apply(lambda v: None if v is None else tuple(float(x) for x in v))
        elif s.dtype == object and len(s):
            out[c] = s.apply(lambda v: v.isoformat() if hasattr(v, "isoformat") and not isinstance(v, str) else v)
    return out


def _eq(a, b, rtol, atol) -> bool:
    if a is None or (isinstance(a, float) and math.isnan(a)) or a is pd.NaT:
        return b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NaT
    if b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NaT:
        return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_eq(x, y, rtol, atol) for x, y in zip(a, b))
    if isinstance(a, (float, np.floating)) or isinstance(b, (float, np.floating)):
        try:
            return math.isclose(float(a), float(b), rel_tol=rtol, abs_tol=atol)
        except (TypeError, ValueError):
            return False
    if isinstance(a, (bool, np.bool_)) or isinstance(b, (bool, np.bool_)):
        return bool(a) == bool(b)
    if isinstance(a, (int, np.integer)) and isinstance(b, (int, np.integer)):
        return int(a) == int(b)
    return a == b


def compare(spark_df, data_dir: str, sql: str, key: list[str] | None = None,
            rtol: float = 1e-9, atol: float = 1e-9) -> None:
    got = _normalise(spark_df.toPandas())
    want = _normalise(duck(data_dir).execute(sql).to_arrow_table().to_pandas(date_as_object=True))
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    sort_cols = key or [c for c in got.columns
                        if got[c].map(lambda v: v is None or v is pd.NaT or isinstance(
                            v, (str, int, float, bool, np.number, pd.Timestamp))).all()]
    if sort_cols:
        got = got.sort_values(sort_cols, na_position="first", kind="mergesort").reset_index(drop=True)
        want = want.sort_values(sort_cols, na_position="first", kind="mergesort").reset_index(drop=True)
    bad = []
    for i in range(len(got)):
        for c in got.columns:
            a, b = got.at[i, c], want.at[i, c]
            a = None if a is pd.NA else a
            b = None if b is pd.NA else b
            if not _eq(a, b, rtol, atol):
                bad.append((i, c, a, b))
                if len(bad) > 10:
                    break
        if len(bad) > 10:
            break
    assert not bad, f"mismatches (row, column, spark, sql): {bad}"
