"""Structured Streaming over the export feed: ingest and incrementally kept reports.

Every job reads the feed with ``readStream`` (explicit schema, Parquet files
in arrival order) and handles each micro-batch in ``foreachBatch`` with a
checkpoint location, so Spark tracks which files were processed and
replays an unfinished batch after a restart.  Each write of a batch is keyed
by its batch id and replaces that key's partition, so a replayed batch
rewrites the same files: nothing is lost and nothing counts twice.

Repeats across micro-batches are dropped against a line ledger: the
distinct lines of every batch, partitioned by load day and batch id.  A
repeat is identical to its original, ``loaded_at`` included, so a batch only
needs to check the ledger partitions of its own load days, and only those
of earlier batches (which keeps a replay idempotent).  Late lines are never
dropped: there is no watermark, and reports are keyed by event day or
customer, so a late line simply updates its day or customer.

Reports keep small per-batch delta tables and fold them on read:

* ``stream_invoice_lines`` - the ledger itself is the clean line table;
* ``streaming_daily_revenue`` - lines and revenue per day, plus a ledger of
  (day, invoice) pairs so distinct invoices per day stay exact;
* ``streaming_rfm`` - per-customer latest purchase, lines and spend;
* ``streaming_cohort_activity`` - the set of (customer, month) pairs; the
  cohort counts are recomputed from it, so a late line that moves a
  customer's first month moves all of its counts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.functions.dates import cohort_index, elapsed_days, month_start, timestamp_ntz
from shopsight.functions.numeric import line_total
from shopsight.sources.invoices import CLEAN_LINE_COLUMNS, read_invoice_stream, to_clean_lines
from shopsight.sources.storage import distinct_by_partition, overwrite_partitions, path_exists, write_table

DAY = "load_day"
BATCH = "batch_id"


def new_lines(batch: DataFrame, batch_id: int, ledger_path: str) -> DataFrame:
    """Record this micro-batch's unseen lines in the ledger and return them.

    Idempotent per ``batch_id``: lines of earlier batches are excluded, and
    the batch's own ledger partitions are overwritten.
    """
    spark = batch.sparkSession
    distinct = distinct_by_partition(to_clean_lines(batch).withColumn(DAY, F.to_date("loaded_at")), DAY, "line_id")
    days = [r[0] for r in distinct.select(DAY).distinct().collect()]
    if not days:
        return distinct.withColumn(BATCH, F.lit(batch_id).cast("long")).limit(0)
    fresh = distinct
    if path_exists(spark, ledger_path):
        seen = (
            spark.read.parquet(ledger_path)
            .where(F.col(DAY).isin(days) & (F.col(BATCH) < batch_id))
            .select("line_id")
        )
        fresh = distinct.join(seen, "line_id", "left_anti")
    overwrite_partitions(fresh.withColumn(BATCH, F.lit(batch_id).cast("long")), ledger_path, [DAY, BATCH])
    return spark.read.parquet(ledger_path).where(F.col(BATCH) == batch_id)


def run_stream(
    spark: SparkSession,
    source: str,
    out_dir: str,
    handle: Callable[[DataFrame, int], None],
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    name: str = "feed",
) -> None:
    """Process every feed file now in folder ``source`` (``availableNow``) and stop.

    Progress lives in ``<out_dir>/_checkpoint``; a later call with new files
    continues from there.
    """
    stream = read_invoice_stream(spark, source, file_glob, max_files_per_trigger)
    query = (
        stream.writeStream.foreachBatch(lambda df, bid: handle(df, int(bid)))
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .queryName(f"{name}_{abs(hash(out_dir)) % 10**8}")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {name} failed: {query.exception()}")


# ------------------------------------------------------------ batch handlers
def ingest_batch(out_dir: str) -> Callable[[DataFrame, int], None]:
    """Micro-batch handler that keeps the clean line table (the ledger)."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        new_lines(batch, batch_id, f"{out_dir}/lines")

    return handle


def daily_revenue_batch(out_dir: str) -> Callable[[DataFrame, int], None]:
    """Micro-batch handler for per-day lines, invoices and revenue."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = new_lines(batch, batch_id, f"{out_dir}/lines").withColumn("day", F.to_date("invoice_ts"))
        delta = fresh.groupBy("day").agg(
            F.count(F.lit(1)).alias("lines"), F.sum(line_total()).alias("revenue")
        ).withColumn(BATCH, F.lit(batch_id).cast("long"))
        pairs = fresh.select("day", "invoice_no").distinct()
        pairs_path = f"{out_dir}/day_invoices"
        if path_exists(spark, pairs_path):
            days = [r[0] for r in pairs.select("day").distinct().collect()]
            seen = spark.read.parquet(pairs_path).where(F.col("day").isin(days) & (F.col(BATCH) < batch_id))
            pairs = pairs.join(seen.select("day", "invoice_no"), ["day", "invoice_no"], "left_anti")
        overwrite_partitions(pairs.withColumn(BATCH, F.lit(batch_id).cast("long")), pairs_path, [BATCH])
        overwrite_partitions(delta, f"{out_dir}/day_deltas", [BATCH])

    return handle


def rfm_batch(out_dir: str) -> Callable[[DataFrame, int], None]:
    """Micro-batch handler for per-customer latest purchase, lines and spend."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = new_lines(batch, batch_id, f"{out_dir}/lines").where(F.col("customer_id").isNotNull())
        delta = fresh.groupBy("customer_id").agg(
            F.max("invoice_ts").alias("last_purchase_ts"),
            F.count(F.lit(1)).alias("lines"),
            F.sum(line_total()).alias("spend"),
        ).withColumn(BATCH, F.lit(batch_id).cast("long"))
        overwrite_partitions(delta, f"{out_dir}/customer_deltas", [BATCH])

    return handle


def cohort_batch(out_dir: str) -> Callable[[DataFrame, int], None]:
    """Micro-batch handler keeping each customer's active months."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        pairs = (
            batch.where(F.col("customer_id").isNotNull())
            .select("customer_id", month_start("invoice_date").alias("month"))
            .distinct()
        )
        path = f"{out_dir}/customer_months"
        if path_exists(spark, path):
            seen = spark.read.parquet(path).where(F.col(BATCH) < batch_id).select("customer_id", "month")
            pairs = pairs.join(seen, ["customer_id", "month"], "left_anti")
        overwrite_partitions(pairs.withColumn(BATCH, F.lit(batch_id).cast("long")), path, [BATCH])

    return handle


# ------------------------------------------------------------ folded reports
def ingested_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """The clean line table kept by the ingest stream."""
    return spark.read.parquet(f"{out_dir}/lines").select(*CLEAN_LINE_COLUMNS)


def daily_revenue(spark: SparkSession, out_dir: str) -> DataFrame:
    """Fold of the daily deltas: ``(day, lines, invoices, revenue)``."""
    deltas = spark.read.parquet(f"{out_dir}/day_deltas").groupBy("day").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("revenue").cast("decimal(33,2)").alias("revenue"),
    )
    invoices = spark.read.parquet(f"{out_dir}/day_invoices").groupBy("day").agg(
        F.count(F.lit(1)).alias("invoices")
    )
    return deltas.join(invoices, "day", "left").select(
        "day", "lines", F.coalesce("invoices", F.lit(0)).cast("bigint").alias("invoices"), "revenue"
    )


def streamed_rfm(spark: SparkSession, out_dir: str, snapshot: str) -> DataFrame:
    """Fold of the customer deltas into RFM at ``snapshot``."""
    folded = spark.read.parquet(f"{out_dir}/customer_deltas").groupBy("customer_id").agg(
        F.max("last_purchase_ts").alias("_last"),
        F.sum("lines").alias("_lines"),
        F.sum("spend").alias("_spend"),
    )
    return folded.select(
        "customer_id",
        elapsed_days("_last", timestamp_ntz(snapshot)).alias("recency"),
        F.col("_lines").cast("bigint").alias("frequency"),
        F.col("_spend").cast("double").alias("monetary_value"),
    )


def cohort_activity(spark: SparkSession, out_dir: str) -> DataFrame:
    """Active customers per (cohort month, calendar index) from the kept pairs."""
    pairs = spark.read.parquet(f"{out_dir}/customer_months").select("customer_id", "month")
    first = pairs.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    tagged = pairs.join(first, "customer_id")
    return tagged.groupBy(
        "cohort_month", cohort_index("month", "cohort_month").alias("cohort_index")
    ).agg(F.count(F.lit(1)).alias("customers"))


def publish(df: DataFrame, path: str) -> DataFrame:
    """Write a folded report (replacing the previous one) and read it back."""
    write_table(df, path)
    return df.sparkSession.read.parquet(path)


__all__ = [
    "cohort_activity",
    "daily_revenue",
    "ingested_lines",
    "new_lines",
    "run_stream",
    "streamed_rfm",
]
