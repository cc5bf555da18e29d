"""Run DuckDB SQL over the parquet tables of a folder and compare results."""

from __future__ import annotations

import glob
import os

import duckdb
import pandas as pd


def run_sql(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normal(df: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            col = out[c]
            if getattr(col.dt, "tz", None) is not None:
                col = col.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = col.astype("datetime64[us]")
    return out.sort_values(keys, na_position="first").reset_index(drop=True)


def assert_same(got: pd.DataFrame, expected: pd.DataFrame, keys: list[str]) -> None:
    assert sorted(got.columns) == sorted(expected.columns)
    got = _normal(got[list(expected.columns)], keys)
    expected = _normal(expected, keys)
    assert len(got) == len(expected)
    for c in expected.columns:
        a, b = got[c], expected[c]
        if pd.api.types.is_float_dtype(a) or pd.api.types.is_float_dtype(b):
            assert ((a.astype(float) - b.astype(float)).abs().fillna(0) < 1e-6).all(), c
        else:
            assert [None if pd.isna(x) else x for x in a] == [None if pd.isna(x) else x for x in b], c
