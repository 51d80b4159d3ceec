"""Customer activity as bitmaps: who bought in which month, kept current by load day.

A bitmap holds one bit per customer id of a range of 32,768 ids, so the state
grows with customers and months and never with lines.  Each load day adds the
bitmaps of its own lines.  Setting a bit twice changes nothing, so late lines,
repeated rows and repeated merges need no care, and no earlier line is read
again.

Reports count customers in unions of these bitmaps only.  How many customers
two sets share follows from the sizes of both and of their union.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsight.functions.dates import cohort_index, month_start
from shopsight.plans.cohorts import CALENDAR_COHORT_RETENTION_SQL, with_retention_pct
from shopsight.sources.invoices import read_invoice_lines
from shopsight.sources.storage import checkpoint_lineage, path_exists, run_dir, table_path, write_table
from shopsight.streaming.incremental import DAY, DAYS_PER_COMMIT, merge_days

STATE_SCHEMA = f"month date, ids long, bits binary, {DAY} date"


def activity_bitmaps(raw: DataFrame, *by: Column) -> DataFrame:
    """Bitmaps of the customers active in each ``month``: one row per month and range of ``ids`` (and ``by``).

    Distinct customer months come first, so a customer with a third of all
    lines is a single row per task before anything is shuffled.
    """
    active = raw.where("customer_id is not null")
    pairs = active.select(*by, month_start("invoice_date").alias("month"), "customer_id").distinct()
    columns = [c for c in pairs.columns if c != "customer_id"]
    return pairs.groupBy(*columns, F.bitmap_bucket_number("customer_id").alias("ids")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("customer_id")).alias("bits")
    )


def merge_activity(raw: DataFrame, state_dir: str, days_per_commit: int | None = DAYS_PER_COMMIT) -> list[dt.date]:
    """Add the load days of ``raw`` to the state below ``state_dir``; returns the days that brought lines.

    ``raw`` may be the whole feed or only what is new.  Days merged already
    are skipped unless they bring other lines.
    """

    def merge(new: DataFrame, days: list[dt.date], again: set[dt.date]) -> None:
        bitmaps = activity_bitmaps(new, F.to_date("loaded_at").alias(DAY))
        bitmaps.repartition(DAY).write.mode("append").partitionBy(DAY).parquet(f"{state_dir}/bitmaps")

    return merge_days(raw, f"{state_dir}/progress", merge, days_per_commit=days_per_commit)


def read_activity(spark: SparkSession, state_dir: str) -> DataFrame:
    """One bitmap per ``month`` and range of ``ids``, all load days together."""
    path = f"{state_dir}/bitmaps"
    if not path_exists(spark, path):
        return spark.createDataFrame([], STATE_SCHEMA).drop(DAY)
    days = spark.read.schema(STATE_SCHEMA).parquet(path)
    return days.groupBy("month", "ids").agg(F.bitmap_or_agg("bits").alias("bits"))


def _known_so_far(active: DataFrame) -> DataFrame:
    """Per month and range of ids the customers ``known`` by the end of that month, also in months without activity there."""
    months, ranges = active.select("month").distinct(), active.groupBy("ids").agg(F.min("month").alias("since"))
    # A range has a row for every month since its first, so known customers carry over.
    grid = ranges.join(F.broadcast(months), F.col("month") >= F.col("since")).select("ids", "month")
    filled = grid.join(active, ["ids", "month"], "left")
    past = Window.partitionBy("ids").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return filled.select("ids", "month", "bits", F.bitmap_or_agg("bits").over(past).alias("known"))


def calendar_retention(active: DataFrame) -> DataFrame:
    """Calendar cohort retention from activity bitmaps, equal to that from all lines.

    A cohort are the customers known by the end of its month but not before.
    Its customers in a later month are those shared with all known by then,
    less those shared with all known a month earlier.
    """
    known = checkpoint_lineage(_known_so_far(active))
    cohorts = known.select("ids", F.col("month").alias("cohort_month"), "known")
    later = known.where("bits is not null").select("ids", "month", "bits")
    pairs = cohorts.join(later, "ids").where("cohort_month <= month")
    union = pairs.select("ids", "cohort_month", "month", F.explode(F.array("bits", "known")).alias("either"))
    union = union.groupBy("ids", "cohort_month", "month").agg(F.bitmap_count(F.bitmap_or_agg("either")).alias("either"))
    shared = (
        union.join(known.select("ids", F.col("month").alias("cohort_month"), F.bitmap_count("known").alias("n")), ["ids", "cohort_month"])
        .join(later.select("ids", "month", F.bitmap_count("bits").alias("m")), ["ids", "month"])
        .select("ids", "cohort_month", "month", (F.col("n") + F.col("m") - F.col("either")).alias("shared"))
    )
    earlier = F.lag("shared", 1, 0).over(Window.partitionBy("ids", "month").orderBy("cohort_month"))
    cells = shared.withColumn("customers", F.col("shared") - earlier)
    counts = cells.groupBy("cohort_month", cohort_index("month", "cohort_month").alias("cohort_index")).agg(
        F.sum("customers").alias("customers")
    )
    return with_retention_pct(counts.where("customers > 0")).select(
        "cohort_month", "cohort_index", "customers", "cohort_size", "retention_pct"
    )


def customer_flow(active: DataFrame) -> DataFrame:
    """New, retained, returning and lost customers of every month from the first to the last with activity.

    ``retained`` were active in the month before too, ``returning`` earlier
    but not then, and ``lost`` only then.
    """
    spread = active.agg(F.min("month").alias("first"), F.max("month").alias("last")).where("first is not null")
    months = spread.select(F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    known = checkpoint_lineage(_known_so_far(active))
    totals = known.groupBy("month").agg(
        F.coalesce(F.sum(F.bitmap_count("bits")), F.lit(0)).alias("active"), F.sum(F.bitmap_count("known")).alias("known")
    )
    # Every bitmap counts for its own month and for the next one; a month's union of the two tells what they share.
    own = active.select("month", "ids", "bits")
    both = own.unionByName(own.withColumn("month", F.add_months("month", 1)))
    either = both.groupBy("month", "ids").agg(F.bitmap_count(F.bitmap_or_agg("bits")).alias("n")).groupBy("month").agg(
        F.sum("n").alias("either")
    )
    # One row per month from here on.
    in_time = Window.orderBy("month")
    zero = F.lit(0).cast("long")
    past = in_time.rowsBetween(Window.unboundedPreceding, -1)
    table = months.join(totals, "month", "left").join(either, "month", "left").select(
        "month", F.coalesce("active", zero).alias("active"), "known", F.coalesce("either", zero).alias("either")
    )
    table = table.withColumns({
        "before": F.lag("active", 1, 0).over(in_time),
        "new_customers": F.coalesce(F.col("known") - F.coalesce(F.max("known").over(past), zero), zero),
    })
    table = table.withColumn("retained", F.col("active") + F.col("before") - F.col("either"))
    return table.select(
        "month", "active", "new_customers", "retained",
        (F.col("active") - F.col("new_customers") - F.col("retained")).alias("returning"),
        (F.col("before") - F.col("retained")).alias("lost"),
    )


def _merged(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    merge_activity(read_invoice_lines(spark, table_path(data_dir, "invoice_lines")), out)
    return read_activity(spark, out)


def monthly_customer_flow_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the feed's new load days, then report the customer flow of every month."""
    out = out_dir or run_dir(spark, "customer-flow")
    write_table(customer_flow(_merged(spark, data_dir, out)), f"{out}/monthly_customer_flow")
    return spark.read.parquet(f"{out}/monthly_customer_flow")


def incremental_calendar_retention_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the feed's new load days, then report calendar cohort retention."""
    out = out_dir or run_dir(spark, "calendar-retention")
    write_table(calendar_retention(_merged(spark, data_dir, out)), f"{out}/calendar_retention")
    return spark.read.parquet(f"{out}/calendar_retention")


# ------------------------------------------------------------ reference SQL
INCREMENTAL_CALENDAR_RETENTION_SQL = CALENDAR_COHORT_RETENTION_SQL

MONTHLY_CUSTOMER_FLOW_SQL = """
WITH a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', invoice_date) AS DATE) AS month
           FROM invoice_lines WHERE customer_id IS NOT NULL),
f AS (SELECT customer_id, min(month) AS first FROM a GROUP BY 1),
m AS (SELECT CAST(unnest(generate_series((SELECT min(month) FROM a)::TIMESTAMP, (SELECT max(month) FROM a)::TIMESTAMP,
                                         INTERVAL 1 MONTH)) AS DATE) AS month),
now AS (SELECT a.month, count(*) AS active, count(*) FILTER (f.first = a.month) AS new_customers,
          count(p.customer_id) AS retained
        FROM a JOIN f USING (customer_id)
        LEFT JOIN a p ON p.customer_id = a.customer_id AND p.month = a.month - INTERVAL 1 MONTH GROUP BY 1)
SELECT m.month, coalesce(n.active, 0) AS active, coalesce(n.new_customers, 0) AS new_customers,
  coalesce(n.retained, 0) AS retained,
  coalesce(n.active - n.new_customers - n.retained, 0) AS returning,
  coalesce(b.active, 0) - coalesce(n.retained, 0) AS lost
FROM m LEFT JOIN now n ON n.month = m.month LEFT JOIN now b ON b.month = m.month - INTERVAL 1 MONTH
"""
