"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["invoice_lines", "datamart_rfm", "datamart_rfmt"]


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalize(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if df[c].dtype == object:
            df[c] = df[c].map(
                lambda v: float(v) if hasattr(v, "as_tuple")
                else (tuple(v) if isinstance(v, (list, np.ndarray)) else v)
            )
        if str(df[c].dtype).startswith("datetime"):
            df[c] = pd.to_datetime(df[c]).astype("datetime64[us]")
    return df


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-9) -> None:
    """Same columns, same row count and the same rows in any order (floats within ``rtol``)."""
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    got, expected = _normalize(got), _normalize(expected)
    cols = list(got.columns)
    g = got.sort_values(cols, key=lambda s: s.astype(str)).reset_index(drop=True)
    e = expected.sort_values(cols, key=lambda s: s.astype(str)).reset_index(drop=True)
    for c in cols:
        a, b = g[c], e[c]
        if np.issubdtype(a.dtype, np.number) or np.issubdtype(b.dtype, np.number):
            bad = ~np.isclose(a.astype(float), b.astype(float), rtol=rtol, atol=1e-9, equal_nan=True)
        else:
            bad = ~((a == b) | (a.isna() & b.isna()))
        assert not bad.any(), f"column {c}: {int(bad.sum())} differ, e.g. {a[bad].iloc[0]!r} vs {b[bad].iloc[0]!r}"
