"""Profile alerts on the given tables, recomputed with pandas from the raw files."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
import pytest

from shopsight.operators.profile import DEFAULT_THRESHOLDS, profile_columns
from shopsight.plans import profiling


def _expected(df: pd.DataFrame, table: str, numeric: list[str], pairs: list[tuple[str, str]]) -> set:
    th = DEFAULT_THRESHOLDS
    rows = len(df)
    out = set()
    for c in df.columns:
        s = df[c]
        missing = int(s.isna().sum())
        distinct = int(s.dropna().nunique())
        non_null = rows - missing
        if distinct == 1:
            out.add((table, c, "constant"))
        if distinct == non_null and non_null > 1:
            out.add((table, c, "unique"))
        if s.dtype == object and c not in numeric and distinct >= th["high_cardinality"] and distinct < non_null:
            out.add((table, c, "high_cardinality"))
        if rows and missing / rows >= th["missing_share"]:
            out.add((table, c, "missing"))
        if missing == rows:
            out.add((table, c, "all_missing"))
        if c in numeric:
            x = s.dropna().astype(float)
            if rows and (x == 0).sum() / rows >= th["zeros_share"]:
                out.add((table, c, "zeros"))
            if len(x) > 2 and abs(x.skew()) >= th["skewness"]:
                out.add((table, c, "skewed"))
    for a, b in pairs:
        pearson = df[a].astype(float).corr(df[b].astype(float))
        spearman = df[a].astype(float).rank().corr(df[b].astype(float).rank())
        if abs(pearson) >= th["correlation"] or abs(spearman) >= th["correlation"]:
            out.add((table, f"{a}|{b}", "high_correlation"))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_alerts_follow_the_rules(spark, test_data_dir, folder):
    data = os.path.join(test_data_dir, folder)
    got = profiling.profile_alerts_job(spark, data, tempfile.mkdtemp(prefix="run-", dir="/tmp")).toPandas()
    got_set = {(r.table_name, r.column_name, r.alert) for r in got.itertuples()}

    lines = pd.read_parquet(os.path.join(data, "invoice_lines.parquet"))
    rfmt = pd.read_parquet(os.path.join(data, "datamart_rfmt.parquet"))
    attrs = ["recency", "frequency", "monetary_value", "tenure"]
    pairs = [(a, b) for i, a in enumerate(attrs) for b in attrs[i + 1:]]
    want = _expected(lines, "invoice_lines", ["index_no", "quantity", "unit_price", "customer_id"], [])
    want |= _expected(rfmt, "datamart_rfmt", ["customer_id", *attrs], pairs)
    assert got_set == want


def test_columns_are_counted_without_copying_rows_for_each(spark):
    texts = spark.createDataFrame([("a", "x"), ("b", "x"), (None, "x")], "one string, two string")
    found = profile_columns(texts)
    assert {r.column_name: (r.distinct, r.missing) for r in found.collect()} == {"one": (2, 1), "two": (1, 0)}
    assert "Expand" not in found._jdf.queryExecution().optimizedPlan().toString()
