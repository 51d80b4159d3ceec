"""Reports and checks over the invoice line table itself.

Shape, countries and distinct counts give a first look; invoice totals,
country and monthly revenue summarize trade; repeated lines, late invoices,
multi-country customers and rule-breaking lines check the feed; the clean
line table and its quarantine are what every later job reads.

Aggregates that sum money or count lines first drop repeats with the
even ``index_no`` shuffle; distinct counts and minima/maxima are unaffected
by repeats and skip that step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsight.functions.dates import MICROS_PER_DAY, month_start
from shopsight.functions.numeric import line_total, starts_with_c
from shopsight.operators.sampling import sample_with_replacement
from shopsight.sources.invoices import clean_invoice_lines, distinct_lines, read_invoice_lines, without_repeats
from shopsight.sources.storage import run_dir, table_path, write_table

LATE_AFTER_DAYS = 3


def table_shape(df: DataFrame) -> DataFrame:
    """Row count, column count and column names in stored order (one row)."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count",
        F.lit(len(df.columns)).cast("int").alias("column_count"),
        F.array(*[F.lit(c) for c in df.columns]).alias("column_names"),
    )


def country_list(raw: DataFrame) -> DataFrame:
    """Distinct country values exactly as stored (case and spaces distinguish)."""
    return raw.select("country").distinct()


def distinct_counts(raw: DataFrame) -> DataFrame:
    """Distinct customers (a missing id counts as one value) and invoices."""
    return raw.agg(
        (
            F.count_distinct("customer_id")
            + F.max(F.when(F.col("customer_id").isNull(), F.lit(1)).otherwise(F.lit(0)))
        ).cast("bigint").alias("customers"),
        F.count_distinct("invoice_no").alias("invoices"),
    )


def drop_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Remove columns by exact name; a name that doesn't exist is an error."""
    unknown = [n for n in names if n not in df.columns]
    if unknown:
        raise ValueError(f"no such column: {', '.join(unknown)}")
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c not in names])


def head_rows(raw: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` distinct lines by invoice time, then line id.

    ``dense_rank`` gives repeats of a line the same rank, and Spark applies
    the rank limit inside every map task before the single final sort, so
    only a few rows per task move.
    """
    order = Window.orderBy("invoice_date", "index_no")
    top = raw.withColumn("_r", F.dense_rank().over(order)).where(F.col("_r") <= n)
    top = top.dropDuplicates(["index_no"])
    return top.select(
        F.col("_r").cast("int").alias("position"),
        F.col("index_no").alias("line_id"),
        "invoice_no",
        "stock_code",
        "description",
        "quantity",
        "invoice_date",
        "unit_price",
        "customer_id",
        "country",
    )


def invoice_totals(raw: DataFrame) -> DataFrame:
    """One row per invoice: line count, units and net value, credit notes marked."""
    lines = distinct_lines(raw, ["invoice_no", "customer_id", "invoice_date", "country", "quantity", "unit_price"])
    return lines.groupBy("invoice_no", "customer_id", "invoice_date", "country").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum(line_total()).alias("total"),
    ).select(
        "invoice_no", "customer_id", "invoice_date", "country",
        starts_with_c().alias("is_cancellation"), "lines", "units", "total",
    )


def customer_countries(raw: DataFrame) -> DataFrame:
    """Customers whose lines carry more than one country value.

    The list of a customer's countries is bounded by the number of country
    values, so collecting it per customer is safe.
    """
    known = raw.where(F.col("customer_id").isNotNull())
    agg = known.groupBy("customer_id").agg(
        F.count_distinct("country").alias("countries"),
        F.sort_array(F.collect_set("country")).alias("country_list"),
        F.count_distinct("index_no").alias("lines"),
    )
    return agg.where(F.col("countries") > 1)


def country_summary(raw: DataFrame) -> DataFrame:
    """Customers, invoices, lines and net revenue per country value as stored."""
    lines = distinct_lines(raw, ["country", "customer_id", "invoice_no", "quantity", "unit_price"])
    return lines.groupBy("country").agg(
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("invoice_no").alias("invoices"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(line_total()).alias("revenue"),
    )


def monthly_revenue(raw: DataFrame) -> DataFrame:
    """Lines, invoices, active customers, net and cancelled revenue per month."""
    lines = distinct_lines(raw, ["invoice_date", "invoice_no", "customer_id", "quantity", "unit_price"])
    zero = F.lit(0).cast("decimal(23,2)")
    return lines.groupBy(month_start("invoice_date").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("invoice_no").alias("invoices"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum(line_total()).alias("revenue"),
        F.sum(F.when(starts_with_c(), line_total()).otherwise(zero)).alias("cancelled"),
    )


def cancellation_summary(raw: DataFrame) -> DataFrame:
    """Per customer: invoices, credit notes among them and their share."""
    agg = raw.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count_distinct("invoice_no").alias("invoices"),
        F.count_distinct(F.when(starts_with_c(), F.col("invoice_no"))).alias("cancellations"),
    )
    return agg.withColumn("cancel_share", F.try_divide(F.col("cancellations").cast("double"), F.col("invoices")))


def repeated_lines(raw: DataFrame) -> DataFrame:
    """Export rows that arrived more than once, with their copy count."""
    agg = raw.groupBy("index_no").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("invoice_no").alias("invoice_no"),
        F.min("loaded_at").alias("first_loaded_at"),
    )
    return agg.where(F.col("copies") > 1).select(
        F.col("index_no").alias("line_id"), "copies", "invoice_no", "first_loaded_at"
    )


def late_invoices(raw: DataFrame, days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Invoices with a line that reached the feed ``days`` or more after it was raised."""
    delay = F.timestamp_diff("MICROSECOND", F.col("invoice_date"), F.col("loaded_at"))
    agg = raw.groupBy("invoice_no").agg(
        F.max("customer_id").alias("customer_id"),
        F.min("invoice_date").alias("invoice_date"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.count_distinct("index_no").alias("lines"),
        F.max(delay).alias("_delay"),
    )
    floor_days = ((F.col("_delay") - F.pmod(F.col("_delay"), F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast(
        "bigint"
    )
    return agg.where(F.col("_delay") >= F.lit(days * MICROS_PER_DAY)).select(
        "invoice_no", "customer_id", "invoice_date", "last_loaded_at", "lines", floor_days.alias("delay_days")
    )


# Line rules, by name: each is true when a line breaks it.
def line_rule_checks() -> dict[str, F.Column]:
    """The validation rules of a clean line, as named Boolean expressions."""
    credit = starts_with_c()
    return {
        "null_customer": F.col("customer_id").isNull(),
        "zero_price": F.col("unit_price") == 0,
        "negative_price": F.col("unit_price") < 0,
        "sign_mismatch": (credit & (F.col("quantity") > 0))
        | (~credit & (F.col("quantity") < 0) & (F.coalesce(F.col("stock_code"), F.lit("")) != "DISC")),
        "bad_invoice_no": ~F.coalesce(F.col("invoice_no").rlike("^C?[0-9]+\\z"), F.lit(False)),
        "null_description": F.col("description").isNull()
        | F.col("description").rlike("^(?U)\\s*$"),
    }


def invoice_line_rejects(clean: DataFrame) -> DataFrame:
    """Clean lines that break at least one rule, with the broken rules sorted."""
    checks = line_rule_checks()
    names = sorted(checks)
    broken = F.filter(
        F.array(*[F.when(F.coalesce(checks[n], F.lit(False)), F.lit(n)) for n in names]),
        lambda x: x.isNotNull(),
    )
    return clean.select("line_id", "invoice_no", broken.alias("reasons")).where(F.size("reasons") > 0)


# ---------------------------------------------------------------- jobs
def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_invoice_lines(spark, table_path(data_dir, "invoice_lines"))


def table_shape_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns and column names of the raw line table."""
    return table_shape(_lines(spark, data_dir))


def country_list_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries appearing on invoice lines."""
    return country_list(_lines(spark, data_dir))


def distinct_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers and invoices."""
    return distinct_counts(_lines(spark, data_dir))


def drop_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw line table without the export's row number."""
    return drop_columns(_lines(spark, data_dir), ["index_no"])


def head_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five lines in time order."""
    return head_rows(_lines(spark, data_dir))


def invoice_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-invoice line count, units and net value."""
    return invoice_totals(_lines(spark, data_dir))


def customer_countries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with more than one country value."""
    return customer_countries(_lines(spark, data_dir))


def country_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, invoices, lines and revenue per country."""
    return country_summary(_lines(spark, data_dir))


def monthly_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, invoices, customers and cancellations per month."""
    return monthly_revenue(_lines(spark, data_dir))


def cancellation_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices and credit notes per customer."""
    return cancellation_summary(_lines(spark, data_dir))


def repeated_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the export that arrived more than once."""
    return repeated_lines(_lines(spark, data_dir))


def late_invoices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices that reached the feed three or more days late."""
    return late_invoices(_lines(spark, data_dir))


def clean_invoice_lines_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the clean line table, write it (replacing any earlier run) and read it back."""
    out = out_dir or run_dir(spark, "clean_invoice_lines")
    write_table(clean_invoice_lines(_lines(spark, data_dir)), f"{out}/clean_lines")
    return spark.read.parquet(f"{out}/clean_lines")


def invoice_line_rejects_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate clean lines; write rule breakers to a quarantine table and return them.

    The clean line table keeps every line; the quarantine only lists them.
    """
    out = out_dir or run_dir(spark, "invoice_line_rejects")
    clean = clean_invoice_lines(_lines(spark, data_dir))
    write_table(invoice_line_rejects(clean), f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def sample_with_replacement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded 20% sample of the distinct lines, drawn with replacement."""
    columns = ["invoice_no", "customer_id", "invoice_date", "quantity", "unit_price", "country"]
    lines = without_repeats(_lines(spark, data_dir).select("index_no", *columns), compared=columns)
    drawn = sample_with_replacement(lines, "index_no", fraction=0.2, seed=1)
    return drawn.select(
        F.col("index_no").alias("line_id"),
        "invoice_no", "customer_id", "invoice_date", "quantity", "unit_price", "country",
    )


# ------------------------------------------------------------ reference SQL
# DuckDB SQL over the same tables, used by the tests to check the jobs above.
TABLE_SHAPE_SQL = """
SELECT count(*) AS row_count, CAST(10 AS INTEGER) AS column_count,
  ['index_no', 'invoice_no', 'stock_code', 'description', 'quantity', 'invoice_date', 'unit_price',
   'customer_id', 'country', 'loaded_at'] AS column_names
FROM invoice_lines
"""

COUNTRY_LIST_SQL = "SELECT DISTINCT country FROM invoice_lines"

DISTINCT_COUNTS_SQL = """
SELECT count(DISTINCT customer_id) + max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) AS customers,
  count(DISTINCT invoice_no) AS invoices
FROM invoice_lines
"""

HEAD_ROWS_SQL = """
WITH l AS (SELECT DISTINCT * FROM invoice_lines)
SELECT CAST(row_number() OVER (ORDER BY invoice_date, index_no) AS INTEGER) AS position,
  index_no AS line_id, invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country
FROM l ORDER BY invoice_date, index_no LIMIT 5
"""

INVOICE_TOTALS_SQL = """
WITH l AS (SELECT DISTINCT index_no, invoice_no, customer_id, invoice_date, country, quantity, unit_price
           FROM invoice_lines)
SELECT invoice_no, customer_id, invoice_date, country, invoice_no LIKE 'C%' AS is_cancellation,
  count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units, sum(quantity * unit_price) AS total
FROM l GROUP BY invoice_no, customer_id, invoice_date, country
"""

CUSTOMER_COUNTRIES_SQL = """
SELECT customer_id, count(DISTINCT country) AS countries, list_sort(list(DISTINCT country)) AS country_list,
  count(DISTINCT index_no) AS lines
FROM invoice_lines WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(DISTINCT country) > 1
"""

COUNTRY_SUMMARY_SQL = """
WITH l AS (SELECT DISTINCT index_no, country, customer_id, invoice_no, quantity, unit_price FROM invoice_lines)
SELECT country, count(DISTINCT customer_id) AS customers, count(DISTINCT invoice_no) AS invoices,
  count(*) AS lines, sum(quantity * unit_price) AS revenue
FROM l GROUP BY country
"""

MONTHLY_REVENUE_SQL = """
WITH l AS (SELECT DISTINCT index_no, invoice_date, invoice_no, customer_id, quantity, unit_price FROM invoice_lines)
SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS month, count(*) AS lines,
  count(DISTINCT invoice_no) AS invoices, count(DISTINCT customer_id) AS customers,
  sum(quantity * unit_price) AS revenue,
  coalesce(sum(quantity * unit_price) FILTER (WHERE invoice_no LIKE 'C%'), 0) AS cancelled
FROM l GROUP BY 1
"""

CANCELLATION_SUMMARY_SQL = """
SELECT customer_id, count(DISTINCT invoice_no) AS invoices,
  count(DISTINCT invoice_no) FILTER (WHERE invoice_no LIKE 'C%') AS cancellations,
  CAST(count(DISTINCT invoice_no) FILTER (WHERE invoice_no LIKE 'C%') AS DOUBLE) / count(DISTINCT invoice_no)
    AS cancel_share
FROM invoice_lines WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

REPEATED_LINES_SQL = """
SELECT index_no AS line_id, count(*) AS copies, min(invoice_no) AS invoice_no, min(loaded_at) AS first_loaded_at
FROM invoice_lines GROUP BY index_no HAVING count(*) > 1
"""

LATE_INVOICES_SQL = """
SELECT invoice_no, max(customer_id) AS customer_id, min(invoice_date) AS invoice_date,
  max(loaded_at) AS last_loaded_at, count(DISTINCT index_no) AS lines,
  CAST(floor(max(date_diff('microsecond', invoice_date, loaded_at)) / 86400000000.0) AS BIGINT) AS delay_days
FROM invoice_lines GROUP BY invoice_no
HAVING max(date_diff('microsecond', invoice_date, loaded_at)) >= 259200000000
"""

CLEAN_INVOICE_LINES_SQL = """
SELECT DISTINCT index_no AS line_id, invoice_no, stock_code, description, quantity, invoice_date AS invoice_ts,
  unit_price, customer_id, country, loaded_at
FROM invoice_lines
"""

INVOICE_LINE_REJECTS_SQL = """
WITH l AS (SELECT DISTINCT * FROM invoice_lines),
r AS (
  SELECT index_no, invoice_no,
    list_sort(list_filter([
      CASE WHEN NOT regexp_full_match(invoice_no, 'C?[0-9]+') THEN 'bad_invoice_no' END,
      CASE WHEN unit_price < 0 THEN 'negative_price' END,
      CASE WHEN description IS NULL OR regexp_full_match(description, '\\s*') THEN 'null_description' END,
      CASE WHEN customer_id IS NULL THEN 'null_customer' END,
      CASE WHEN (invoice_no LIKE 'C%' AND quantity > 0)
             OR (invoice_no NOT LIKE 'C%' AND quantity < 0 AND stock_code <> 'DISC') THEN 'sign_mismatch' END,
      CASE WHEN unit_price = 0 THEN 'zero_price' END], lambda x: x IS NOT NULL)) AS reasons
  FROM l)
SELECT index_no AS line_id, invoice_no, reasons FROM r WHERE len(reasons) > 0
"""
