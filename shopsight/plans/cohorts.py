"""Monthly acquisition cohorts and their retention.

A customer's cohort is the month of its first purchase (credit notes
included; guest lines have no customer and are left out).  Two ages are
reported, as both are useful and they differ whenever a cohort skips a
month:

* ordinal periods (``monthly_cohort_retention``): a cohort's months that
  have activity, numbered 1, 2, 3 ... in time order;
* calendar indexes (``calendar_cohort_retention``): 12 x year difference +
  month difference + 1, so index 3 is always two calendar months later.

Plan shape: lines are first reduced to distinct ``(customer, month)`` pairs
with a map-side partial aggregate, so a customer holding a third of all
lines contributes at most one row per month per map task.  The cohort of a
customer is then a window over its few pairs, and the distinct customer
count per cell becomes a plain count.  Wide tables pivot on explicit
values, which fixes the schema and skips a discovery job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsight.functions.dates import cohort_index, invoice_period, month_label, month_start
from shopsight.functions.numeric import line_total, round_half_even, starts_with_c
from shopsight.sources.invoices import customer_lines, distinct_lines, read_invoice_lines
from shopsight.sources.storage import checkpoint_lineage, table_path

HEATMAP_INDEXES = list(range(1, 14))
CURVE_COHORTS = ["2011-01", "2011-02", "2011-03", "2011-04"]


def first_purchase_cohort(raw: DataFrame) -> DataFrame:
    """Per customer the earliest invoice time and its ``yyyy-MM`` cohort."""
    first = (
        raw.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("invoice_date").alias("first_purchase_ts"))
    )
    return first.withColumn("cohort_group", invoice_period("first_purchase_ts"))


def cohort_sizes(raw: DataFrame) -> DataFrame:
    """Customers acquired in each month (``cohort_group``)."""
    return first_purchase_cohort(raw).groupBy("cohort_group").agg(F.count(F.lit(1)).alias("customers"))


def customer_months(raw: DataFrame) -> DataFrame:
    """Distinct ``(customer_id, month)`` pairs with the customer's ``cohort_month``."""
    pairs = (
        raw.where(F.col("customer_id").isNotNull())
        .select("customer_id", month_start("invoice_date").alias("month"))
        .distinct()
    )
    return pairs.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))


def lines_with_cohort(raw: DataFrame) -> DataFrame:
    """Every distinct line with its customer's cohort month and calendar index.

    Guest lines keep null cohort columns.  They skip the join entirely, so
    the null key never piles up in one task.  The customers' cohort months
    are checkpointed, so both sides of the join on ``customer_id`` are plain
    shuffles, in which adaptive execution can split a hot customer.
    """
    lines = distinct_lines(raw, ["customer_id", "invoice_date"])
    first = (
        raw.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(month_start(F.min("invoice_date")).alias("cohort_month"))
    )
    first = checkpoint_lineage(first)
    known = lines.where(F.col("customer_id").isNotNull()).join(first, "customer_id")
    guests = lines.where(F.col("customer_id").isNull()).withColumn("cohort_month", F.lit(None).cast("date"))
    both = known.unionByName(guests)
    return both.select(
        F.col("index_no").alias("line_id"),
        "customer_id",
        month_start("invoice_date").alias("invoice_month"),
        "cohort_month",
        cohort_index(month_start("invoice_date"), F.col("cohort_month")).alias("cohort_index"),
    )


def _cohort_cells(raw: DataFrame) -> DataFrame:
    """Distinct invoices of known customers with their period and unit-price sum."""
    lines = customer_lines(raw, ["invoice_no", "invoice_date", "unit_price", "quantity"])
    return lines.groupBy(
        "customer_id", invoice_period("invoice_date").alias("invoice_period"), "invoice_no"
    ).agg(
        F.sum("unit_price").alias("_charges"),
        F.sum(line_total()).alias("_revenue"),
        F.count(F.lit(1)).alias("_lines"),
    )


def _with_cohort_group(raw: DataFrame, cells: DataFrame) -> DataFrame:
    """Add each customer's cohort; both sides of the join are plain shuffles, so a hot customer can be split."""
    first = checkpoint_lineage(first_purchase_cohort(raw).select("customer_id", "cohort_group"))
    return cells.join(first, "customer_id")


def cohort_rollup(raw: DataFrame) -> DataFrame:
    """Per cohort and invoice month: active customers, invoices and the sum of unit prices.

    ``total_charges`` sums unit prices and ignores quantities, a price-level
    measure rather than revenue; ``cohort_revenue_rollup`` gives net revenue.
    Lines are pre-aggregated per invoice before the cohort join, which
    shrinks the join input by the number of lines per invoice.
    """
    cells = _with_cohort_group(raw, _cohort_cells(raw))
    return cells.groupBy("cohort_group", "invoice_period").agg(
        F.count_distinct("customer_id").alias("total_users"),
        F.count_distinct("invoice_no").alias("total_orders"),
        F.sum("_charges").cast("decimal(22,2)").alias("total_charges"),
    )


def cohort_revenue_rollup(raw: DataFrame) -> DataFrame:
    """Per cohort and invoice month: customers, net revenue and cancelled lines."""
    cells = _with_cohort_group(raw, _cohort_cells(raw))
    return cells.groupBy("cohort_group", "invoice_period").agg(
        F.count_distinct("customer_id").alias("customers"),
        F.sum("_revenue").cast("decimal(33,2)").alias("revenue"),
        F.sum(F.when(starts_with_c(), F.col("_lines")).otherwise(F.lit(0))).cast("bigint").alias("cancelled_lines"),
    )


def monthly_cohort_retention(raw: DataFrame) -> DataFrame:
    """Share of each cohort active in its 1st, 2nd, 3rd ... active month.

    Months without activity get no number.  ``retention`` is a fraction of
    the cohort's first-period customers (period 1 is always 1.0).
    """
    pairs = (
        raw.where(F.col("customer_id").isNotNull())
        .select("customer_id", invoice_period("invoice_date").alias("invoice_period"))
        .distinct()
    )
    pairs = pairs.withColumn("cohort_group", F.min("invoice_period").over(Window.partitionBy("customer_id")))
    cells = pairs.groupBy("cohort_group", "invoice_period").agg(F.count(F.lit(1)).alias("total_users"))
    # One row per cohort and active month: a small table, safe to window per cohort.
    in_cohort = Window.partitionBy("cohort_group").orderBy("invoice_period")
    size = F.max(F.when(F.col("invoice_period") == F.col("cohort_group"), F.col("total_users"))).over(
        Window.partitionBy("cohort_group")
    )
    return cells.select(
        "cohort_group",
        F.row_number().over(in_cohort).cast("int").alias("cohort_period"),
        "invoice_period",
        "total_users",
        F.try_divide(F.col("total_users").cast("double"), size).alias("retention"),
    )


def _calendar_counts(raw: DataFrame) -> DataFrame:
    cm = customer_months(raw)
    return cm.groupBy(
        "cohort_month", cohort_index("month", "cohort_month").alias("cohort_index")
    ).agg(F.count(F.lit(1)).alias("customers"))


def with_retention_pct(counts: DataFrame) -> DataFrame:
    """Add each cohort's size and the percentage of it to customer counts per cohort and calendar index."""
    size = F.max(F.when(F.col("cohort_index") == 1, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    with_size = counts.withColumn("cohort_size", size)
    pct = F.try_divide(F.col("customers").cast("double") * F.lit(100.0), F.col("cohort_size"))
    return with_size.withColumn("retention_pct", round_half_even(pct, 2))


def calendar_cohort_retention(raw: DataFrame) -> DataFrame:
    """Percentage of each monthly cohort buying in each later calendar month."""
    return with_retention_pct(_calendar_counts(raw)).select(
        "cohort_month", "cohort_index", "customers", "cohort_size", "retention_pct"
    )


def cohort_revenue_retention(raw: DataFrame) -> DataFrame:
    """Net revenue each monthly cohort brings in each calendar month after acquisition.

    The money view of calendar retention: ``revenue_retention_pct`` is a
    cell's revenue as a percentage (two places) of the cohort's revenue in
    its first month, null when that first month nets to 0.  Lines are summed
    per (customer, month) first, with map-side partial aggregation, so even
    a customer holding a third of all lines leaves one row per month; the
    cohort window then runs over those few rows per customer.
    """
    lines = customer_lines(raw, ["invoice_date", "quantity", "unit_price"])
    per_month = lines.groupBy("customer_id", month_start("invoice_date").alias("month")).agg(
        F.sum(line_total()).alias("_revenue")
    )
    tagged = per_month.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    cells = tagged.groupBy(
        "cohort_month", cohort_index("month", "cohort_month").alias("cohort_index")
    ).agg(F.count(F.lit(1)).alias("customers"), F.sum("_revenue").cast("double").alias("revenue"))
    first = F.max(F.when(F.col("cohort_index") == 1, F.col("revenue"))).over(Window.partitionBy("cohort_month"))
    with_first = cells.withColumn("cohort_revenue", first)
    pct = F.try_divide(F.col("revenue") * F.lit(100.0), F.col("cohort_revenue"))
    return with_first.select(
        "cohort_month",
        "cohort_index",
        "customers",
        "revenue",
        "cohort_revenue",
        round_half_even(pct, 2).alias("revenue_retention_pct"),
    )


def cohort_line_averages(raw: DataFrame) -> DataFrame:
    """Mean quantity and unit price of the lines per cohort month and calendar index.

    The companions of the retention heat map: do later months of a cohort
    buy in larger or smaller units, at higher or lower prices?  Lines are
    distinct lines of known customers, returns included (they pull the mean
    quantity down).  Lines are first summed per (customer, month) with
    map-side partial aggregation, so a customer with a third of all lines
    leaves one row per month; the cohort window then runs over those few
    rows per customer, and the averages are exact sums over counts.
    """
    lines = customer_lines(raw, ["invoice_date", "quantity", "unit_price"])
    per_month = lines.groupBy("customer_id", month_start("invoice_date").alias("month")).agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum(F.col("quantity").cast("bigint")).alias("_quantity"),
        F.sum("unit_price").alias("_price"),
    )
    tagged = per_month.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    cells = tagged.groupBy(
        "cohort_month", cohort_index("month", "cohort_month").alias("cohort_index")
    ).agg(
        F.sum("_lines").alias("lines"),
        F.sum("_quantity").alias("_quantity"),
        F.sum("_price").alias("_price"),
    )
    return cells.select(
        "cohort_month",
        "cohort_index",
        F.col("lines").cast("bigint").alias("lines"),
        (F.col("_quantity").cast("double") / F.col("lines")).alias("avg_quantity"),
        (F.col("_price").cast("double") / F.col("lines")).alias("avg_unit_price"),
    )


def _estimated_customers() -> F.Column:
    """Estimated distinct customers from a mergeable sketch, exact for small groups."""
    return F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", F.lit(14))).cast("double")


def approx_calendar_retention(raw: DataFrame) -> DataFrame:
    """Calendar retention with estimated distinct customers.

    Lines shrink to distinct (customer, month) pairs before anything is
    joined.  Cohort membership stays exact, and the distinct counts of the
    cells are mergeable sketches.
    """
    pairs = customer_months(raw)
    cells = pairs.groupBy(
        "cohort_month", cohort_index("month", "cohort_month").alias("cohort_index")
    ).agg(_estimated_customers().alias("customers"))
    return with_retention_pct(cells).select(
        "cohort_month", "cohort_index", "customers", "cohort_size", "retention_pct"
    )


def approx_monthly_customers(raw: DataFrame) -> DataFrame:
    """Estimated distinct active customers per month (mergeable sketches)."""
    return (
        raw.where(F.col("customer_id").isNotNull())
        .groupBy(month_start("invoice_date").alias("month"))
        .agg(_estimated_customers().alias("customers_estimate"))
    )


def _pivot_indexes(long: DataFrame, row_key: str, col_key: str, value: str, values: list[int]) -> DataFrame:
    wide = long.groupBy(row_key).pivot(col_key, values).agg(F.first(value))
    return wide.select(row_key, *[F.col(str(v)) for v in values])


def cohort_counts_pivot(raw: DataFrame, indexes: list[int] = HEATMAP_INDEXES) -> DataFrame:
    """Active customers per cohort month (rows) and calendar index (columns)."""
    counts = _calendar_counts(raw).where(F.col("cohort_index").isin(indexes))
    return _pivot_indexes(counts, "cohort_month", "cohort_index", "customers", indexes)


def retention_heatmap(raw: DataFrame, indexes: list[int] = HEATMAP_INDEXES) -> DataFrame:
    """Percentage retention per cohort month and calendar index, with month labels."""
    wide = _pivot_indexes(calendar_cohort_retention(raw), "cohort_month", "cohort_index", "retention_pct", indexes)
    return wide.select("cohort_month", month_label("cohort_month").alias("month_label"),
                       *[F.col(str(v)) for v in indexes])


def cohort_users_unstacked(raw: DataFrame) -> DataFrame:
    """Active customers per ordinal period (rows) and cohort month (columns).

    The count behind the ordinal retention, unstacked the other way round
    from ``retention_transposed``: one column per ``yyyy-MM`` cohort, in
    order, null where a cohort has no such period.  Cohort columns come
    from the data; there is one per month, so the column list stays small
    however many lines there are.
    """
    # Cohorts x periods cells: a small table, written once and read twice.
    cells = checkpoint_lineage(monthly_cohort_retention(raw).select("cohort_period", "cohort_group", "total_users"))
    cohorts = [r[0] for r in cells.select("cohort_group").distinct().orderBy("cohort_group").collect()]
    wide = cells.groupBy("cohort_period").pivot("cohort_group", cohorts).agg(F.first("total_users"))
    return wide.select("cohort_period", *[F.col(f"`{c}`") for c in cohorts])


def retention_transposed(raw: DataFrame, periods: int = 13) -> DataFrame:
    """Ordinal retention of each cohort's first ``periods`` active periods, cohorts as rows."""
    values = list(range(1, periods + 1))
    ret = monthly_cohort_retention(raw).where(F.col("cohort_period") <= periods)
    return _pivot_indexes(ret, "cohort_group", "cohort_period", "retention", values)


def retention_curves(raw: DataFrame, cohorts: list[str] = CURVE_COHORTS, max_period: int = 12) -> DataFrame:
    """Ordinal retention series of chosen cohorts over periods 1 to ``max_period``."""
    ret = monthly_cohort_retention(raw)
    return ret.where(F.col("cohort_group").isin(cohorts) & F.col("cohort_period").between(1, max_period)).select(
        "cohort_group", "cohort_period", "retention"
    )


def retention_peak(raw: DataFrame, rank: int = 2, headroom: float = 3.0) -> DataFrame:
    """The ``rank``-th largest per-index peak retention and a colour-scale cap above it.

    One row.  The per-index maxima are one value per calendar index, a list
    bounded by the months the data spans.
    """
    peaks = calendar_cohort_retention(raw).groupBy("cohort_index").agg(F.max("retention_pct").alias("peak"))
    ordered = peaks.agg(F.sort_array(F.collect_list("peak"), asc=False).alias("_peaks"))
    second = F.try_element_at(F.col("_peaks"), F.lit(rank))
    return ordered.select(second.alias("second_peak"), (second + F.lit(headroom)).alias("color_cap"))


# ---------------------------------------------------------------- jobs
def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_invoice_lines(spark, table_path(data_dir, "invoice_lines"))


def first_purchase_cohort_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's first purchase and cohort month."""
    return first_purchase_cohort(_lines(spark, data_dir))


def lines_with_cohort_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line tagged with its customer's cohort and calendar index."""
    return lines_with_cohort(_lines(spark, data_dir))


def cohort_sizes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers acquired per month."""
    return cohort_sizes(_lines(spark, data_dir))


def cohort_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, invoices and unit-price sums per cohort and month."""
    return cohort_rollup(_lines(spark, data_dir))


def cohort_revenue_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, net revenue and cancelled lines per cohort and month."""
    return cohort_revenue_rollup(_lines(spark, data_dir))


def monthly_cohort_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal-period retention per cohort."""
    return monthly_cohort_retention(_lines(spark, data_dir))


def calendar_cohort_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar-index retention per cohort, in percent."""
    return calendar_cohort_retention(_lines(spark, data_dir))


def cohort_revenue_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net revenue per cohort and calendar index, as a share of the first month's."""
    return cohort_revenue_retention(_lines(spark, data_dir))


def cohort_line_averages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean quantity and unit price per cohort month and calendar index."""
    return cohort_line_averages(_lines(spark, data_dir))


def approx_calendar_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar retention from distinct-count sketches."""
    return approx_calendar_retention(_lines(spark, data_dir))


def approx_monthly_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated active customers per month."""
    return approx_monthly_customers(_lines(spark, data_dir))


def cohort_counts_pivot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide active-customer counts, cohorts by calendar index 1 to 13."""
    return cohort_counts_pivot(_lines(spark, data_dir))


def retention_heatmap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide percentage retention with month labels, indexes 1 to 13."""
    return retention_heatmap(_lines(spark, data_dir))


def cohort_users_unstacked_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active customers per ordinal period, one column per cohort month."""
    return cohort_users_unstacked(_lines(spark, data_dir))


def retention_transposed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide ordinal retention, cohorts by period 1 to 13."""
    return retention_transposed(_lines(spark, data_dir))


def retention_curves_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention series of the January to April 2011 cohorts."""
    return retention_curves(_lines(spark, data_dir))


def retention_peak_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second-highest per-index retention peak and the colour cap."""
    return retention_peak(_lines(spark, data_dir))


# ------------------------------------------------------------ reference SQL
# DuckDB SQL over the same tables, used by the tests to check the jobs above.
FIRST_PURCHASE_COHORT_SQL = """
SELECT customer_id, min(invoice_date) AS first_purchase_ts,
  strftime(min(invoice_date), '%Y-%m') AS cohort_group
FROM invoice_lines WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

COHORT_SIZES_SQL = """
WITH c AS (SELECT customer_id, strftime(min(invoice_date), '%Y-%m') AS cohort_group
           FROM invoice_lines WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT cohort_group, count(*) AS customers FROM c GROUP BY cohort_group
"""

LINES_WITH_COHORT_SQL = """
WITH l AS (SELECT DISTINCT index_no, customer_id, invoice_date FROM invoice_lines),
c AS (SELECT customer_id, CAST(date_trunc('month', min(invoice_date)) AS DATE) AS cohort_month
      FROM invoice_lines WHERE customer_id IS NOT NULL GROUP BY customer_id),
j AS (SELECT l.index_no, l.customer_id, CAST(date_trunc('month', l.invoice_date) AS DATE) AS invoice_month,
             c.cohort_month
      FROM l LEFT JOIN c ON l.customer_id = c.customer_id)
SELECT index_no AS line_id, customer_id, invoice_month, cohort_month,
  CAST((year(invoice_month) - year(cohort_month)) * 12 + month(invoice_month) - month(cohort_month) + 1 AS INTEGER)
    AS cohort_index
FROM j
"""

COHORT_ROLLUP_SQL = """
WITH l AS (SELECT DISTINCT index_no, customer_id, invoice_no, invoice_date, unit_price
           FROM invoice_lines WHERE customer_id IS NOT NULL),
c AS (SELECT customer_id, strftime(min(invoice_date), '%Y-%m') AS cohort_group FROM l GROUP BY customer_id)
SELECT cohort_group, strftime(invoice_date, '%Y-%m') AS invoice_period,
  count(DISTINCT l.customer_id) AS total_users, count(DISTINCT invoice_no) AS total_orders,
  sum(unit_price) AS total_charges
FROM l JOIN c ON l.customer_id = c.customer_id GROUP BY 1, 2
"""

COHORT_REVENUE_ROLLUP_SQL = """
WITH l AS (SELECT DISTINCT index_no, customer_id, invoice_no, invoice_date, quantity, unit_price
           FROM invoice_lines WHERE customer_id IS NOT NULL),
c AS (SELECT customer_id, strftime(min(invoice_date), '%Y-%m') AS cohort_group FROM l GROUP BY customer_id)
SELECT cohort_group, strftime(invoice_date, '%Y-%m') AS invoice_period,
  count(DISTINCT l.customer_id) AS customers, sum(quantity * unit_price) AS revenue,
  count(*) FILTER (WHERE invoice_no LIKE 'C%') AS cancelled_lines
FROM l JOIN c ON l.customer_id = c.customer_id GROUP BY 1, 2
"""

MONTHLY_COHORT_RETENTION_SQL = """
WITH p AS (SELECT DISTINCT customer_id, strftime(invoice_date, '%Y-%m') AS invoice_period
           FROM invoice_lines WHERE customer_id IS NOT NULL),
c AS (SELECT customer_id, invoice_period, min(invoice_period) OVER (PARTITION BY customer_id) AS cohort_group FROM p),
g AS (SELECT cohort_group, invoice_period, count(*) AS total_users FROM c GROUP BY 1, 2)
SELECT cohort_group,
  CAST(row_number() OVER (PARTITION BY cohort_group ORDER BY invoice_period) AS INTEGER) AS cohort_period,
  invoice_period, total_users,
  CAST(total_users AS DOUBLE) / max(CASE WHEN invoice_period = cohort_group THEN total_users END)
    OVER (PARTITION BY cohort_group) AS retention
FROM g
"""

COHORT_LINE_AVERAGES_SQL = """
WITH l AS (SELECT DISTINCT index_no, customer_id, invoice_date, quantity, unit_price
           FROM invoice_lines WHERE customer_id IS NOT NULL),
c AS (SELECT *, CAST(date_trunc('month', min(invoice_date) OVER (PARTITION BY customer_id)) AS DATE) AS cohort_month,
        CAST(date_trunc('month', invoice_date) AS DATE) AS m
      FROM l)
SELECT cohort_month,
  CAST((year(m) - year(cohort_month)) * 12 + month(m) - month(cohort_month) + 1 AS INTEGER) AS cohort_index,
  count(*) AS lines,
  CAST(sum(quantity) AS DOUBLE) / count(*) AS avg_quantity,
  CAST(sum(unit_price) AS DOUBLE) / count(*) AS avg_unit_price
FROM c GROUP BY 1, 2
"""

COHORT_USERS_UNSTACKED_SQL = f"""
WITH r AS ({MONTHLY_COHORT_RETENTION_SQL})
PIVOT (SELECT cohort_period, cohort_group, total_users FROM r)
ON cohort_group USING first(total_users) GROUP BY cohort_period
"""

CALENDAR_COHORT_RETENTION_SQL = """
WITH p AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', invoice_date) AS DATE) AS m
           FROM invoice_lines WHERE customer_id IS NOT NULL),
c AS (SELECT customer_id, m, min(m) OVER (PARTITION BY customer_id) AS cohort_month FROM p),
k AS (SELECT cohort_month,
        CAST((year(m) - year(cohort_month)) * 12 + month(m) - month(cohort_month) + 1 AS INTEGER) AS cohort_index,
        count(*) AS customers
      FROM c GROUP BY 1, 2),
s AS (SELECT *, max(CASE WHEN cohort_index = 1 THEN customers END) OVER (PARTITION BY cohort_month) AS cohort_size
      FROM k)
SELECT cohort_month, cohort_index, customers, cohort_size,
  round_even(CAST(customers AS DOUBLE) * 100.0 / cohort_size * 100, 0) / 100 AS retention_pct
FROM s
"""

COHORT_REVENUE_RETENTION_SQL = """
WITH l AS (SELECT DISTINCT index_no, customer_id, invoice_date, quantity, unit_price
           FROM invoice_lines WHERE customer_id IS NOT NULL),
p AS (SELECT customer_id, CAST(date_trunc('month', invoice_date) AS DATE) AS m,
        sum(CAST(quantity AS DECIMAL(10, 0)) * unit_price) AS revenue
      FROM l GROUP BY 1, 2),
c AS (SELECT *, min(m) OVER (PARTITION BY customer_id) AS cohort_month FROM p),
k AS (SELECT cohort_month,
        CAST((year(m) - year(cohort_month)) * 12 + month(m) - month(cohort_month) + 1 AS INTEGER) AS cohort_index,
        count(*) AS customers, CAST(sum(revenue) AS DOUBLE) AS revenue
      FROM c GROUP BY 1, 2),
s AS (SELECT *, max(CASE WHEN cohort_index = 1 THEN revenue END) OVER (PARTITION BY cohort_month) AS cohort_revenue
      FROM k)
SELECT cohort_month, cohort_index, customers, revenue, cohort_revenue,
  round_even(revenue * 100.0 / NULLIF(cohort_revenue, 0) * 100, 0) / 100 AS revenue_retention_pct
FROM s
"""

_PIVOT_COLS = ", ".join(f'max(CASE WHEN cohort_index = {i} THEN customers END) AS "{i}"' for i in HEATMAP_INDEXES)
COHORT_COUNTS_PIVOT_SQL = f"""
WITH r AS ({CALENDAR_COHORT_RETENTION_SQL})
SELECT cohort_month, {_PIVOT_COLS} FROM r WHERE cohort_index BETWEEN 1 AND 13 GROUP BY cohort_month
"""

_PCT_COLS = ", ".join(f'max(CASE WHEN cohort_index = {i} THEN retention_pct END) AS "{i}"' for i in HEATMAP_INDEXES)
RETENTION_HEATMAP_SQL = f"""
WITH r AS ({CALENDAR_COHORT_RETENTION_SQL})
SELECT cohort_month, strftime(cohort_month, '%b ''%y') AS month_label, {_PCT_COLS}
FROM r GROUP BY cohort_month
"""

_ORD_COLS = ", ".join(f'max(CASE WHEN cohort_period = {i} THEN retention END) AS "{i}"' for i in HEATMAP_INDEXES)
RETENTION_TRANSPOSED_SQL = f"""
WITH r AS ({MONTHLY_COHORT_RETENTION_SQL})
SELECT cohort_group, {_ORD_COLS} FROM r WHERE cohort_period <= 13 GROUP BY cohort_group
"""

RETENTION_CURVES_SQL = f"""
WITH r AS ({MONTHLY_COHORT_RETENTION_SQL})
SELECT cohort_group, cohort_period, retention FROM r
WHERE cohort_group IN ('2011-01', '2011-02', '2011-03', '2011-04') AND cohort_period BETWEEN 1 AND 12
"""

RETENTION_PEAK_SQL = f"""
WITH r AS ({CALENDAR_COHORT_RETENTION_SQL}),
p AS (SELECT cohort_index, max(retention_pct) AS peak FROM r GROUP BY cohort_index),
o AS (SELECT list(peak ORDER BY peak DESC) AS peaks FROM p)
SELECT peaks[2] AS second_peak, peaks[2] + 3 AS color_cap FROM o
"""
