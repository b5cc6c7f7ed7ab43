"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["klines", "kline_pages", "instruments", "asset_sectors", "news_pulls", "sent_alerts", "kline_archives"]


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_ts(s: pd.Series) -> pd.Series:
    if pd.api.types.is_datetime64_any_dtype(s):
        if getattr(s.dt, "tz", None) is not None:
            s = s.dt.tz_convert("UTC").dt.tz_localize(None)
        return s.astype("datetime64[ns]")
    return s


def _same(a, b, tol) -> bool:
    none_a = a is None or a is pd.NA or a is pd.NaT or (isinstance(a, float) and math.isnan(a))
    none_b = b is None or b is pd.NA or b is pd.NaT or (isinstance(b, float) and math.isnan(b))
    if none_a or none_b:
        return none_a and none_b
    if isinstance(a, (list, tuple, np.ndarray)) or isinstance(b, (list, tuple, np.ndarray)):
        a, b = list(a), list(b)
        return len(a) == len(b) and all(_same(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (float, np.floating)) or isinstance(b, (float, np.floating)):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(b)))
    if isinstance(a, (pd.Timestamp, np.datetime64)) or isinstance(b, (pd.Timestamp, np.datetime64)):
        return pd.Timestamp(a) == pd.Timestamp(b)
    if isinstance(a, (bool, np.bool_)) or isinstance(b, (bool, np.bool_)):
        return bool(a) == bool(b)
    if isinstance(a, (int, np.integer)) and isinstance(b, (int, np.integer)):
        return int(a) == int(b)
    return a == b


def assert_matches(spark_df, con, sql: str, key: list[str] | None, tol: float = 1e-9,
                   require_rows: bool = True) -> pd.DataFrame:
    left = spark_df.toPandas()
    right = con.execute(sql).df()
    assert sorted(left.columns) == sorted(right.columns), (list(left.columns), list(right.columns))
    right = right[list(left.columns)]
    for c in left.columns:
        left[c] = _norm_ts(left[c])
        right[c] = _norm_ts(right[c])
    assert len(left) == len(right), (len(left), len(right))
    if require_rows:
        assert len(left) > 0
    order = key or list(left.columns)
    sortable = [c for c in order if not isinstance(left[c].iloc[0] if len(left) else None, (list, np.ndarray))]
    left = left.sort_values(sortable, kind="stable").reset_index(drop=True)
    right = right.sort_values(sortable, kind="stable").reset_index(drop=True)
    for c in left.columns:
        for i, (a, b) in enumerate(zip(left[c].tolist(), right[c].tolist())):
            assert _same(a, b, tol), (c, i, a, b, left.iloc[i].to_dict())
    return left
