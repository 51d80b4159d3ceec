"""Entry points of the incremental and streaming jobs: ``*_job(spark, data_dir)``.

Each job reads the export feed ``<data_dir>/invoice_lines.parquet`` (as a
stream where the job streams), writes its state and results below a fresh
folder in the cluster's shared checkpoint folder (or ``out_dir``), and
returns the resulting table read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopsight.plans.cohorts import CALENDAR_COHORT_RETENTION_SQL
from shopsight.plans.invoices import CLEAN_INVOICE_LINES_SQL
from shopsight.plans.rfm import RFM_METRICS_SQL, YEAR_END_SNAPSHOT
from shopsight.sources.invoices import read_invoice_lines
from shopsight.sources.storage import is_folder, run_dir, table_path
from shopsight.streaming import feed
from shopsight.streaming.incremental import merge_customer_totals, merge_load_days, read_line_table


def _feed(spark: SparkSession, data_dir: str) -> dict[str, str | None]:
    """Where a stream finds the feed: the table's own folder, or its single file beside other tables."""
    path = table_path(data_dir, "invoice_lines")
    if is_folder(spark, path):
        return {"source": path, "file_glob": None}
    return {"source": data_dir, "file_glob": "invoice_lines.parquet"}


def merge_invoice_batches_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert the feed into the clean line table load day by load day."""
    out = out_dir or run_dir(spark, "merge_invoice_batches")
    raw = read_invoice_lines(spark, table_path(data_dir, "invoice_lines"))
    merge_load_days(raw, f"{out}/lines", f"{out}/lines_progress")
    return read_line_table(spark, f"{out}/lines")


def incremental_rfm_upsert_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-customer purchase totals kept by merging load days."""
    out = out_dir or run_dir(spark, "incremental_rfm_upsert")
    raw = read_invoice_lines(spark, table_path(data_dir, "invoice_lines"))
    return merge_customer_totals(raw, out)


def stream_invoice_lines_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest the feed as a stream into the clean line table."""
    out = out_dir or run_dir(spark, "stream_invoice_lines")
    feed.run_stream(spark, out_dir=out, **_feed(spark, data_dir), handle=feed.ingest_batch(out), name="ingest")
    return feed.ingested_lines(spark, out)


def streaming_daily_revenue_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily lines, invoices and revenue kept current from the streamed feed."""
    out = out_dir or run_dir(spark, "streaming_daily_revenue")
    feed.run_stream(spark, out_dir=out, **_feed(spark, data_dir), handle=feed.daily_revenue_batch(out), name="daily")
    return feed.publish(feed.daily_revenue(spark, out), f"{out}/daily_revenue")


def streaming_rfm_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-customer RFM kept current from the streamed feed (year-end snapshot)."""
    out = out_dir or run_dir(spark, "streaming_rfm")
    feed.run_stream(spark, out_dir=out, **_feed(spark, data_dir), handle=feed.rfm_batch(out), name="rfm")
    return feed.publish(feed.streamed_rfm(spark, out, YEAR_END_SNAPSHOT), f"{out}/customer_rfm")


def streaming_cohort_activity_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cohort-by-month active customer counts kept current from the streamed feed."""
    out = out_dir or run_dir(spark, "streaming_cohort_activity")
    feed.run_stream(spark, out_dir=out, **_feed(spark, data_dir), handle=feed.cohort_batch(out), name="cohorts")
    return feed.publish(feed.cohort_activity(spark, out), f"{out}/cohort_activity")


# ------------------------------------------------------------ reference SQL
# DuckDB SQL over the same tables: each kept table must equal a full recomputation.
MERGE_INVOICE_BATCHES_SQL = CLEAN_INVOICE_LINES_SQL
STREAM_INVOICE_LINES_SQL = CLEAN_INVOICE_LINES_SQL
STREAMING_RFM_SQL = RFM_METRICS_SQL

INCREMENTAL_RFM_UPSERT_SQL = """
WITH l AS (SELECT DISTINCT index_no, customer_id, invoice_date, quantity, unit_price
           FROM invoice_lines WHERE customer_id IS NOT NULL)
SELECT customer_id, min(invoice_date) AS first_purchase_ts, max(invoice_date) AS last_purchase_ts,
  count(*) AS frequency, sum(quantity * unit_price) AS monetary_value
FROM l GROUP BY customer_id
"""

STREAMING_DAILY_REVENUE_SQL = """
WITH l AS (SELECT DISTINCT index_no, invoice_no, invoice_date, quantity, unit_price FROM invoice_lines)
SELECT CAST(invoice_date AS DATE) AS day, count(*) AS lines, count(DISTINCT invoice_no) AS invoices,
  sum(quantity * unit_price) AS revenue
FROM l GROUP BY 1
"""

STREAMING_COHORT_ACTIVITY_SQL = f"""
WITH r AS ({CALENDAR_COHORT_RETENTION_SQL})
SELECT cohort_month, cohort_index, customers FROM r
"""
