"""Streams and load-day merges: repeats across batches, late lines, reruns and restarts."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shopsight.plans import cohorts, rfm
from shopsight.sources.invoices import RAW_LINE_SCHEMA, clean_invoice_lines
from shopsight.streaming import feed
from shopsight.streaming.incremental import merge_customer_totals, merge_load_days, merged_days, read_line_table


def _row(i, inv, cust, ts, loaded, q=1, p="2.00"):
    t = dt.datetime.fromisoformat(ts)
    return (i, inv, "22423", "CAKE STAND", q, t, Decimal(p), cust, "UK", dt.datetime.fromisoformat(loaded))


# Three feed files in arrival order.  Line 2 is re-sent in the second file,
# and line 7 arrives late (in the third file) with an invoice date earlier
# than customer 20's other purchases, which moves that customer's cohort.
FILES = [
    [_row(1, "500", 10, "2011-01-05 10:00", "2011-01-05 11:00"),
     _row(2, "500", 10, "2011-01-05 10:00", "2011-01-05 11:00", q=3),
     _row(3, "501", None, "2011-01-06 09:00", "2011-01-06 10:00")],
    [_row(2, "500", 10, "2011-01-05 10:00", "2011-01-05 11:00", q=3),
     _row(4, "502", 20, "2011-03-02 12:00", "2011-03-02 13:00"),
     _row(5, "C503", 10, "2011-03-03 12:00", "2011-03-03 13:00", q=-1)],
    [_row(6, "504", 20, "2011-04-10 08:00", "2011-04-10 09:00"),
     _row(7, "505", 20, "2011-02-01 08:00", "2011-03-15 09:00", q=2),
     _row(6, "504", 20, "2011-04-10 08:00", "2011-04-10 09:00")],
]


ARROW_SCHEMA = pa.schema([
    ("index_no", pa.int64()), ("invoice_no", pa.string()), ("stock_code", pa.string()),
    ("description", pa.string()), ("quantity", pa.int32()), ("invoice_date", pa.timestamp("us")),
    ("unit_price", pa.decimal128(12, 2)), ("customer_id", pa.int64()), ("country", pa.string()),
    ("loaded_at", pa.timestamp("us")),
])


def _write_feed(spark, folder, upto):
    """Write the first ``upto`` feed files, one Parquet file each, as the export would."""
    for i in range(upto):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        if not os.path.exists(path):
            cols = list(zip(*FILES[i]))
            table = pa.table([pa.array(c, type=f.type) for c, f in zip(cols, ARROW_SCHEMA)], schema=ARROW_SCHEMA)
            pq.write_table(table, path)


def _all(spark):
    return spark.createDataFrame([r for f in FILES for r in f], RAW_LINE_SCHEMA)


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_ingest_stream_restarts_without_loss_or_repeats(spark, scratch):
    src = os.path.join(scratch, "feed")
    out = os.path.join(scratch, "out")
    os.makedirs(src)
    _write_feed(spark, src, 2)
    feed.run_stream(spark, src, out, feed.ingest_batch(out), max_files_per_trigger=1)
    assert feed.ingested_lines(spark, out).count() == 5
    _write_feed(spark, src, 3)
    feed.run_stream(spark, src, out, feed.ingest_batch(out), max_files_per_trigger=1)
    got = feed.ingested_lines(spark, out)
    expected = clean_invoice_lines(_all(spark))
    assert _rows(got, "line_id", "quantity", "loaded_at") == _rows(expected, "line_id", "quantity", "loaded_at")
    assert got.count() == 7


def test_replayed_batch_changes_nothing(spark, scratch):
    ledger = os.path.join(scratch, "lines")
    b0 = spark.createDataFrame(FILES[0], RAW_LINE_SCHEMA)
    b1 = spark.createDataFrame(FILES[1], RAW_LINE_SCHEMA)
    feed.new_lines(b0, 0, ledger)
    first = feed.new_lines(b1, 1, ledger).count()
    again = feed.new_lines(b1, 1, ledger).count()
    assert first == again == 2
    assert spark.read.parquet(ledger).count() == 5


def test_streamed_reports_equal_batch_reports(spark, scratch):
    src = os.path.join(scratch, "feed")
    os.makedirs(src)
    _write_feed(spark, src, 3)
    raw = _all(spark)

    out = os.path.join(scratch, "rfm")
    feed.run_stream(spark, src, out, feed.rfm_batch(out), max_files_per_trigger=1)
    got = feed.streamed_rfm(spark, out, rfm.YEAR_END_SNAPSHOT)
    cols = ("customer_id", "recency", "frequency", "monetary_value")
    assert _rows(got, *cols) == _rows(rfm.rfm_metrics(raw), *cols)

    out = os.path.join(scratch, "daily")
    feed.run_stream(spark, src, out, feed.daily_revenue_batch(out), max_files_per_trigger=1)
    daily = {r["day"]: (r["lines"], r["invoices"], float(r["revenue"])) for r in feed.daily_revenue(spark, out).collect()}
    assert daily[dt.date(2011, 1, 5)] == (2, 1, 8.0)
    assert daily[dt.date(2011, 2, 1)] == (1, 1, 4.0)
    assert sum(v[0] for v in daily.values()) == 7

    out = os.path.join(scratch, "cohorts")
    feed.run_stream(spark, src, out, feed.cohort_batch(out), max_files_per_trigger=1)
    got = feed.cohort_activity(spark, out)
    want = cohorts.calendar_cohort_retention(raw).select("cohort_month", "cohort_index", "customers")
    assert _rows(got, "cohort_month", "cohort_index", "customers") == _rows(
        want, "cohort_month", "cohort_index", "customers")
    moved = {(r["cohort_month"], r["cohort_index"]) for r in got.where(F.col("customers") > 0).collect()}
    assert (dt.date(2011, 2, 1), 1) in moved


def test_load_day_merges_rerun_and_resume(spark, scratch):
    raw = _all(spark)
    table, progress = os.path.join(scratch, "lines"), os.path.join(scratch, "progress")
    first_days = [dt.date(2011, 1, 5), dt.date(2011, 1, 6)]
    assert merge_load_days(raw, table, progress, days=first_days, days_per_commit=1) == first_days
    before = _rows(read_line_table(spark, table), "line_id", "quantity")
    assert merge_load_days(raw, table, progress, days=first_days) == []
    assert _rows(read_line_table(spark, table), "line_id", "quantity") == before
    resumed = merge_load_days(raw, table, progress)
    assert resumed[0] == dt.date(2011, 3, 2) and first_days[0] not in resumed
    assert merged_days(spark, progress) == set(first_days) | set(resumed)
    cols = ("line_id", "invoice_no", "quantity", "invoice_ts", "loaded_at")
    assert _rows(read_line_table(spark, table), *cols) == _rows(clean_invoice_lines(raw), *cols)


def test_customer_totals_fold_equals_full_computation(spark, scratch):
    raw = _all(spark)
    out = os.path.join(scratch, "totals")
    merge_customer_totals(raw, out, days=[dt.date(2011, 1, 5)])
    folded = merge_customer_totals(raw, out)
    again = merge_customer_totals(raw, out)
    got = {r["customer_id"]: (r["frequency"], float(r["monetary_value"])) for r in folded.collect()}
    assert got == {10: (3, 6.0), 20: (3, 8.0)}
    assert _rows(again, "customer_id", "frequency") == _rows(folded, "customer_id", "frequency")
    first = {r["customer_id"]: r["first_purchase_ts"] for r in folded.collect()}
    assert first[20] == dt.datetime(2011, 2, 1, 8, 0)


@pytest.mark.parametrize("files", [1, 3])
def test_partitioned_layout_keeps_one_row_per_line(spark, files):
    from shopsight.sources.storage import distinct_by_partition

    raw = _all(spark).withColumn("load_day", F.to_date("loaded_at"))
    laid = distinct_by_partition(raw, "load_day", "index_no", files)
    assert laid.count() == 7
