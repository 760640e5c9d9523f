"""Compare a Spark result with reference SQL evaluated by DuckDB over the same tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
        elif s.dtype == object:
            first = s.dropna().head(1)
            if len(first) and hasattr(first.iloc[0], "isoformat") and not isinstance(first.iloc[0], str):
                out[c] = pd.to_datetime(s)
    return out


def assert_same_rows(spark_df, expected: pd.DataFrame, keys: list[str], rel: float = 1e-9,
                     abs_tol: float = 1e-9) -> None:
    got = _normalise(spark_df.toPandas())
    exp = _normalise(expected)
    assert list(got.columns) == list(exp.columns), (list(got.columns), list(exp.columns))
    assert len(got) == len(exp), (len(got), len(exp))
    if keys:
        got = got.sort_values(keys, kind="mergesort").reset_index(drop=True)
        exp = exp.sort_values(keys, kind="mergesort").reset_index(drop=True)
    for c in got.columns:
        for i, (a, b) in enumerate(zip(got[c].tolist(), exp[c].tolist())):
            a_null = a is None or (isinstance(a, float) and math.isnan(a)) or a is pd.NaT
            b_null = b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NaT or b is pd.NA
            if a_null or b_null:
                assert a_null and b_null, (c, i, a, b, got.iloc[i].to_dict())
                continue
            if isinstance(a, float) or isinstance(b, float):
                assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol), (c, i, a, b)
            else:
                assert pd.Timestamp(a) == pd.Timestamp(b) if hasattr(a, "year") else a == b, (c, i, a, b)
