"""The seeded sample with replacement on the given tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import pandas as pd
import pytest

from shopsight.operators import common
from shopsight.operators.sampling import sample_with_replacement
from shopsight.plans import invoices
from shopsight.plans.invoices import invoice_line_rejects
from shopsight.sources import invoices as line_source
from shopsight.sources.invoices import RAW_LINE_SCHEMA, clean_invoice_lines, distinct_lines, read_invoice_lines
from shopsight.sources.storage import table_path


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sample_is_exact_repeatable_and_spread(spark, test_data_dir, folder):
    data = os.path.join(test_data_dir, folder)
    got = invoices.sample_with_replacement_job(spark, data).toPandas()
    lines = pd.read_parquet(os.path.join(data, "invoice_lines.parquet")).drop_duplicates("index_no")
    n = len(lines)
    assert len(got) == int(round(0.2 * n))
    # Every drawn row is a stored line, unchanged.
    merged = got.merge(lines, left_on="line_id", right_on="index_no", suffixes=("", "_line"))
    assert len(merged) == len(got)
    for c in ["invoice_no", "quantity", "country"]:
        assert (merged[c] == merged[f"{c}_line"]).all()
    # m uniform draws from n lines hit about n (1 - (1 - 1/n)^m) distinct lines.
    m = len(got)
    expected = n * (1 - (1 - 1 / n) ** m)
    assert abs(got.line_id.nunique() - expected) < 6 * math.sqrt(expected)

    raw = read_invoice_lines(spark, table_path(data, "invoice_lines"))
    again = sample_with_replacement(distinct_lines(raw.repartition(5), ["invoice_no"]), "index_no", 0.2, 1)
    assert sorted(again.toPandas().index_no) == sorted(got.line_id)


def test_lines_are_checked_where_they_lie(spark):
    day = dt.datetime(2011, 1, 5)
    rows = [(i, f"{i}", "A", "CUP", 1, day, Decimal(i % 3), 7, "UK", day) for i in range(1, 9)]
    raw = spark.createDataFrame(rows + rows[:4], RAW_LINE_SCHEMA)
    found = invoice_line_rejects(clean_invoice_lines(raw))
    assert sorted((r.line_id, r.reasons) for r in found.collect()) == [(3, ["zero_price"]), (6, ["zero_price"])]
    # Only lines that are repeated are shuffled, so the rules are looked up before.
    assert "LeftAnti" in found._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("broadcast_keys", [100, 0])
def test_repeated_lines_are_dropped_in_tasks_of_bounded_size(spark, monkeypatch, broadcast_keys):
    monkeypatch.setattr(common, "ROWS_PER_TASK", 2)
    monkeypatch.setattr(line_source, "BROADCAST_KEYS", broadcast_keys)
    day = dt.datetime(2011, 1, 5)
    rows = [(i, f"{i}", "A", "CUP", 1, day, Decimal(1), 7, "UK", day) for i in range(1, 9)]
    found = line_source.without_repeats(spark.createDataFrame(rows * 2, RAW_LINE_SCHEMA))
    assert sorted(r.index_no for r in found.collect()) == list(range(1, 9))
    # 16 rows in twos, dealt before any task sorts them.
    assert "RepartitionByExpression [index_no" in (plan := found._jdf.queryExecution().optimizedPlan().toString())
    assert "], 8" in plan
