"""Product affinity and segment drift, checked against brute-force pandas versions."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from shopsight.plans import segments
from shopsight.sources.invoices import RAW_LINE_SCHEMA, read_invoice_lines
from shopsight.sources.storage import table_path


def _brute_force(lines: pd.DataFrame, seg: pd.DataFrame, n: int, min_buyers: int) -> pd.DataFrame:
    lines = lines.drop_duplicates("index_no")
    lines = lines[lines.customer_id.notna() & (lines.quantity > 0)]
    pairs = lines[["customer_id", "stock_code"]].drop_duplicates().merge(seg[["customer_id", "cluster"]])
    counts = pairs.groupby(["cluster", "stock_code"]).size().rename("buyers").reset_index()
    base = counts.groupby("stock_code").buyers.sum().rename("_base").reset_index()
    sizes = seg.groupby("cluster").size().rename("segment_customers").reset_index()
    total = len(seg)
    out = counts[counts.buyers >= min_buyers].merge(base).merge(sizes)
    out["segment_share"] = out.buyers / out.segment_customers
    out["base_share"] = out._base / total
    out["lift"] = (out.buyers * total) / (out.segment_customers * out._base)
    out = out.sort_values(["cluster", "lift", "buyers", "stock_code"], ascending=[True, False, False, True])
    out["rank"] = out.groupby("cluster").cumcount() + 1
    out = out[out["rank"] <= n]
    return out[["cluster", "rank", "stock_code", "buyers", "segment_customers", "segment_share", "base_share", "lift"]]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_affinity_matches_brute_force(spark, test_data_dir, folder):
    data = os.path.join(test_data_dir, folder)
    raw = read_invoice_lines(spark, table_path(data, "invoice_lines"))
    seg = segments.segments_from_invoices_job(spark, data, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    got = segments.product_affinity(raw, seg, n=10, min_buyers=2).toPandas()
    want = _brute_force(
        raw.select("index_no", "customer_id", "stock_code", "quantity").toPandas(), seg.toPandas(), 10, 2
    )
    assert len(got) > 0
    got = got.sort_values(["cluster", "rank"]).reset_index(drop=True)
    want = want.reset_index(drop=True)
    assert got[["cluster", "rank", "stock_code", "buyers", "segment_customers"]].values.tolist() == (
        want[["cluster", "rank", "stock_code", "buyers", "segment_customers"]].values.tolist()
    )
    for c in ["segment_share", "base_share", "lift"]:
        assert got[c].tolist() == pytest.approx(want[c].tolist(), rel=1e-12)


def test_affinity_counts_buyers_once_and_skips_returns(spark):
    def line(i, inv, code, q, cust):
        ts = dt.datetime(2011, 5, 1, 10, 0)
        return (i, inv, code, "ITEM", q, ts, Decimal("1.00"), cust, "UK", ts)

    rows = [
        line(1, "1", "A", 2, 1),
        line(2, "2", "A", 1, 1),   # a second purchase of A by customer 1: still one buyer
        line(3, "3", "A", 1, 2),
        line(4, "4", "B", 1, 3),
        line(5, "C5", "B", -1, 4),  # a return only: customer 4 is no buyer of B
        line(6, "6", "A", 1, None),  # a guest line
    ]
    rows.append(rows[3])  # a re-sent copy of line 4 counts once
    raw = spark.createDataFrame(rows, RAW_LINE_SCHEMA)
    seg = spark.createDataFrame([(1, 0), (2, 0), (3, 1), (4, 1)], "customer_id bigint, cluster int")
    got = [
        (r["cluster"], r["rank"], r["stock_code"], r["buyers"], r["lift"])
        for r in segments.product_affinity(raw, seg, n=10, min_buyers=1).orderBy("cluster", "rank").collect()
    ]
    # A: 2 of 2 buyers in cluster 0, 2 of 4 overall -> lift 2; B: 1 of 2 in cluster 1, 1 of 4 overall -> 2.
    assert got == [(0, 1, "A", 2, 2.0), (1, 1, "B", 1, 2.0)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_segment_drift_matches_brute_force(spark, test_data_dir, folder):
    data = os.path.join(test_data_dir, folder)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = read_invoice_lines(spark, table_path(data, "invoice_lines"))
    got = segments.segment_drift(spark, raw, out).toPandas()

    # Mid-year RFM by hand from the lines, scaled and assigned with the written model.
    before = pd.Timestamp("2011-06-01")
    lines = raw.select("index_no", "customer_id", "invoice_date", "quantity", "unit_price").toPandas()
    lines = lines.drop_duplicates("index_no")
    lines = lines[lines.customer_id.notna() & (lines.invoice_date < before)]
    lines["spend"] = lines.quantity.astype(float) * lines.unit_price.astype(float)
    mid = lines.groupby("customer_id").agg(
        last=("invoice_date", "max"), frequency=("index_no", "size"), monetary_value=("spend", "sum")
    )
    mid["recency"] = ((before - mid["last"]) / pd.Timedelta(days=1)).apply(np.floor)
    attrs = ["recency", "frequency", "monetary_value"]
    mid = mid[(mid[attrs] > 1e-9).all(axis=1)]
    scaling = spark.read.parquet(f"{out}/scaling").toPandas().set_index("column_name")
    z = np.column_stack([(np.log(mid[a].astype(float)) - scaling.log_mean[a]) / scaling.log_std[a] for a in attrs])
    centres = spark.read.parquet(f"{out}/centres").toPandas().sort_values("cluster")[segments.RFM_C].to_numpy(float)
    mid["cluster_before"] = ((z[:, None, :] - centres[None]) ** 2).sum(axis=2).argmin(axis=1)
    after = spark.read.parquet(f"{out}/segments").toPandas()[["customer_id", "cluster"]]
    both = after.merge(mid[["cluster_before"]], left_on="customer_id", right_index=True, how="left")
    want = both.groupby(["cluster_before", "cluster"], dropna=False).size()

    assert got.customers.sum() == len(after)
    got_map = {(None if pd.isna(b) else int(b), int(a)): int(n) for b, a, n in got.itertuples(index=False)}
    want_map = {(None if pd.isna(b) else int(b), int(a)): int(n) for (b, a), n in want.items()}
    assert got_map == want_map
