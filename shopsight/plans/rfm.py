"""Recency, frequency and monetary value (RFM) per customer, scores and tiers.

* ``rfm_metrics`` - per customer: whole days since the last purchase at a
  snapshot, the number of distinct lines (or invoices) and net spend.
* ``rfm_scores`` - tertile scores R (recent scores high), F and M, their
  sum and a tier: ``Top`` for a score of 10 or more, ``Middle`` for 6 to 9,
  otherwise ``Low``.  Three bins sum to at most 9, so nobody is ``Top``
  unless ``q=4`` (quartile scores) is used.
* ``rfm_tiers`` - per tier, customers and the mean recency, frequency and
  spend, to one place.

Plan shape: repeats are dropped with a shuffle keyed by the line id (even
spread), then one ``groupBy(customer_id)`` whose partial aggregation turns
even a customer holding a third of all lines into one row per map task.
Spend is summed as an exact decimal and converted to double at the end, so
totals do not depend on partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.functions.dates import elapsed_days, timestamp_ntz
from shopsight.functions.numeric import exact_mean, line_total, round_half_even
from shopsight.operators.binning import quantile_bins
from shopsight.sources.extracts import read_rfm
from shopsight.sources.invoices import customer_lines, read_invoice_lines
from shopsight.sources.storage import table_path

# Snapshot of the analysed year: the day after the last invoice of 2011-12-09.
YEAR_END_SNAPSHOT = "2011-12-10 00:00:00"

RFM_ATTRIBUTES = ["recency", "frequency", "monetary_value"]
TIER_ORDER = ["Low", "Middle", "Top"]


def default_snapshot(raw: DataFrame) -> Column:
    """Midnight after the latest invoice time in the table."""
    last = raw.agg(F.max("invoice_date")).first()[0]
    if last is None:
        raise ValueError("no invoice lines to take a snapshot from")
    return timestamp_ntz(last.date() + dt.timedelta(days=1))


def rfm_metrics(
    raw: DataFrame,
    snapshot: str | Column | None = YEAR_END_SNAPSHOT,
    frequency: str = "lines",
    tenure: bool = False,
) -> DataFrame:
    """Per customer recency, frequency and monetary value (and tenure).

    ``recency`` (and ``tenure``) are floors of whole 24-hour days from the
    latest (earliest) invoice time to the snapshot; purchases after the
    snapshot give negative values.  ``frequency="lines"`` counts distinct
    lines, ``"invoices"`` distinct invoice numbers (a credit note counts as
    its own invoice).  ``monetary_value`` is the exact net spend as double.
    Guest lines (no customer) are left out.
    """
    if snapshot is None:
        snap = default_snapshot(raw)
    elif isinstance(snapshot, Column):
        snap = snapshot
    else:
        snap = timestamp_ntz(snapshot)
    lines = customer_lines(raw, ["invoice_no", "invoice_date", "quantity", "unit_price"])
    if frequency == "lines":
        freq = F.count(F.lit(1))
    elif frequency == "invoices":
        freq = F.count_distinct("invoice_no")
    else:
        raise ValueError(f"unknown frequency {frequency!r}")
    aggs = [
        F.max("invoice_date").alias("_last"),
        freq.alias("frequency"),
        F.sum(line_total()).alias("_spend"),
    ]
    if tenure:
        aggs.append(F.min("invoice_date").alias("_first"))
    agg = lines.groupBy("customer_id").agg(*aggs)
    cols = [
        "customer_id",
        elapsed_days("_last", snap).alias("recency"),
        F.col("frequency").cast("bigint").alias("frequency"),
        F.col("_spend").cast("double").alias("monetary_value"),
    ]
    if tenure:
        cols.append(elapsed_days("_first", snap).alias("tenure"))
    return agg.select(*cols)


def rfm_level(score: Column, top: int = 10, middle: int = 6) -> Column:
    """``Top`` if score >= top, ``Middle`` if middle <= score < top, else ``Low``."""
    return (
        F.when(score >= top, F.lit("Top"))
        .when((score >= middle) & (score < top), F.lit("Middle"))
        .otherwise(F.lit("Low"))
    )


def rfm_scores(
    metrics: DataFrame,
    q: int = 3,
    method: str = "exact",
    by: tuple[str, ...] = (),
    on_repeated_edges: str = "raise",
    top: int = 10,
    middle: int = 6,
) -> DataFrame:
    """Quantile scores r, f, m, their sum ``rfm_score`` and ``rfm_level``.

    Bins follow ``operators.binning``: right-closed at interpolated
    quantiles, ties share a bin, repeated edges fail.  r = q + 1 - recency
    bin, so the most recent customers score highest; f and m are their bins.
    ``by`` scores each group (e.g. snapshot) against its own edges.
    """
    binned = quantile_bins(metrics, RFM_ATTRIBUTES, q, by, method, on_repeated_edges)
    r = (F.lit(q + 1) - F.col("recency_bin")).cast("int")
    f = F.col("frequency_bin").cast("int")
    m = F.col("monetary_value_bin").cast("int")
    scored = binned.withColumns({"r": r, "f": f, "m": m}).drop(
        "recency_bin", "frequency_bin", "monetary_value_bin"
    )
    score = (F.col("r") + F.col("f") + F.col("m")).cast("int")
    scored = scored.withColumn("rfm_score", score)
    return scored.withColumn("rfm_level", rfm_level(F.col("rfm_score"), top, middle))


def rfm_tiers(scored: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per tier: mean recency, frequency and spend to one place, and customers."""
    return scored.groupBy(*by, "rfm_level").agg(
        round_half_even(F.avg("recency"), 1).alias("recency_mean"),
        round_half_even(F.avg("frequency"), 1).alias("frequency_mean"),
        round_half_even(exact_mean("monetary_value"), 1).alias("monetary_mean"),
        F.count(F.lit(1)).alias("customers"),
    )


def spend_tertiles(extract: DataFrame, col: str = "monetary_value") -> DataFrame:
    """Three equal-frequency spend groups with right-closed edges, every row kept."""
    binned = quantile_bins(extract.select("customer_id", col), [col], 3)
    return binned.select("customer_id", col, F.col(f"{col}_bin").alias("bin"))


def monthly_snapshots() -> list[str]:
    """Month starts of 2011 and the year-end snapshot."""
    return [f"2011-{m:02d}-01 00:00:00" for m in range(1, 13)] + [YEAR_END_SNAPSHOT]


def metrics_at_snapshots(raw: DataFrame, snapshots: list[str]) -> DataFrame:
    """RFM per (snapshot, customer) using only lines before each snapshot.

    Lines are first summed per customer and the first snapshot that sees
    them, so what fans out to the later snapshots is at most one row per
    customer and snapshot.
    """
    lines = customer_lines(raw, ["invoice_date", "quantity", "unit_price"])
    snaps = F.array(*[timestamp_ntz(s) for s in snapshots])
    since = F.array_min(F.filter(snaps, lambda s: F.col("invoice_date") < s))
    sums = lines.withColumn("_since", since).where("_since is not null").groupBy("customer_id", "_since").agg(
        F.max("invoice_date").alias("_last"),
        F.count(F.lit(1)).alias("_lines"),
        F.sum(line_total()).alias("_spend"),
    )
    fanned = sums.select("*", F.explode(F.filter(snaps, lambda s: s >= F.col("_since"))).alias("snapshot"))
    per = fanned.groupBy("snapshot", "customer_id").agg(
        F.max("_last").alias("_last"), F.sum("_lines").alias("_lines"), F.sum("_spend").alias("_spend")
    )
    return per.select(
        "snapshot",
        "customer_id",
        elapsed_days("_last", F.col("snapshot")).alias("recency"),
        F.col("_lines").cast("bigint").alias("frequency"),
        F.col("_spend").cast("double").alias("monetary_value"),
    )


# ---------------------------------------------------------------- jobs
def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_invoice_lines(spark, table_path(data_dir, "invoice_lines"))


def rfm_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM per customer from the invoice lines at the year-end snapshot."""
    return rfm_metrics(_lines(spark, data_dir))


def rfm_metrics_invoices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM per customer with frequency counted as distinct invoices."""
    return rfm_metrics(_lines(spark, data_dir), frequency="invoices")


def rfmt_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM plus tenure (days since the first purchase) per customer."""
    return rfm_metrics(_lines(spark, data_dir), tenure=True)


def rfm_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tertile R, F, M scores, score and tier for every customer."""
    scored = rfm_scores(rfm_metrics(_lines(spark, data_dir)))
    return scored.select(*["customer_id", *RFM_ATTRIBUTES, "r", "f", "m", "rfm_score", "rfm_level"])


def rfm_scores_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tertile scores with approximate inner edges, for very many customers."""
    scored = rfm_scores(rfm_metrics(_lines(spark, data_dir)), method="approx")
    return scored.select(*["customer_id", *RFM_ATTRIBUTES, "r", "f", "m", "rfm_score", "rfm_level"])


def rfm_quartile_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartile scores (3 to 12), under which the Top tier is reachable."""
    scored = rfm_scores(rfm_metrics(_lines(spark, data_dir)), q=4)
    return scored.select("customer_id", "r", "f", "m", "rfm_score", "rfm_level")


def rfm_tiers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and mean recency, frequency and spend per RFM tier."""
    return rfm_tiers(rfm_scores(rfm_metrics(_lines(spark, data_dir))))


def spend_tertiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend tertiles of the RFM extract."""
    return spend_tertiles(read_rfm(spark, table_path(data_dir, "datamart_rfm")))


def monthly_tier_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier counts and mean spend re-scored at every month start of 2011 and at year end.

    Each snapshot is scored against its own edges; a snapshot whose edges
    repeat contributes no rows.
    """
    metrics = metrics_at_snapshots(_lines(spark, data_dir), monthly_snapshots())
    scored = rfm_scores(metrics, by=("snapshot",), on_repeated_edges="drop")
    return scored.groupBy("snapshot", "rfm_level").agg(
        F.count(F.lit(1)).alias("customers"),
        round_half_even(exact_mean("monetary_value"), 2).alias("monetary_mean"),
    )


MID_YEAR_SNAPSHOT = "2011-06-01 00:00:00"


def tier_migration(raw: DataFrame, before: str = MID_YEAR_SNAPSHOT, after: str = YEAR_END_SNAPSHOT) -> DataFrame:
    """Customers per (tier before, tier after); ``New`` if no line before ``before``."""
    metrics = metrics_at_snapshots(raw, [before, after])
    scored = rfm_scores(metrics, by=("snapshot",)).select("snapshot", "customer_id", "rfm_level")
    b = scored.where(F.col("snapshot") == timestamp_ntz(before)).select(
        "customer_id", F.col("rfm_level").alias("tier_before")
    )
    a = scored.where(F.col("snapshot") == timestamp_ntz(after)).select(
        "customer_id", F.col("rfm_level").alias("tier_after")
    )
    moved = a.join(b, "customer_id", "left").select(
        F.coalesce("tier_before", F.lit("New")).alias("tier_before"), "tier_after"
    )
    return moved.groupBy("tier_before", "tier_after").agg(F.count(F.lit(1)).alias("customers"))


def tier_migration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How customers moved between tiers from 2011-06-01 to year end."""
    return tier_migration(_lines(spark, data_dir))


def tier_by_cohort(raw: DataFrame) -> DataFrame:
    """Customers and mean spend (two places) per acquisition cohort and RFM tier."""
    from shopsight.plans.cohorts import first_purchase_cohort

    scored = rfm_scores(rfm_metrics(raw)).select("customer_id", "monetary_value", "rfm_level")
    cohort = first_purchase_cohort(raw).select("customer_id", "cohort_group")
    return scored.join(cohort, "customer_id").groupBy("cohort_group", "rfm_level").agg(
        F.count(F.lit(1)).alias("customers"),
        round_half_even(exact_mean("monetary_value"), 2).alias("monetary_mean"),
    )


def tier_by_cohort_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the RFM tiers spread over the acquisition cohorts."""
    return tier_by_cohort(_lines(spark, data_dir))


# ------------------------------------------------------------ reference SQL
# DuckDB SQL over the same tables, used by the tests to check the jobs above.
RFM_METRICS_SQL = """
WITH l AS (
  SELECT DISTINCT index_no, customer_id, invoice_date, quantity, unit_price
  FROM invoice_lines WHERE customer_id IS NOT NULL)
SELECT customer_id,
  CAST(floor(date_diff('microsecond', max(invoice_date), TIMESTAMP '2011-12-10 00:00:00') / 86400000000.0) AS BIGINT) AS recency,
  count(*) AS frequency,
  CAST(sum(quantity * unit_price) AS DOUBLE) AS monetary_value
FROM l GROUP BY customer_id
"""

RFM_METRICS_INVOICES_SQL = """
WITH l AS (
  SELECT DISTINCT index_no, customer_id, invoice_no, invoice_date, quantity, unit_price
  FROM invoice_lines WHERE customer_id IS NOT NULL)
SELECT customer_id,
  CAST(floor(date_diff('microsecond', max(invoice_date), TIMESTAMP '2011-12-10 00:00:00') / 86400000000.0) AS BIGINT) AS recency,
  count(DISTINCT invoice_no) AS frequency,
  CAST(sum(quantity * unit_price) AS DOUBLE) AS monetary_value
FROM l GROUP BY customer_id
"""

RFMT_METRICS_SQL = """
WITH l AS (
  SELECT DISTINCT index_no, customer_id, invoice_date, quantity, unit_price
  FROM invoice_lines WHERE customer_id IS NOT NULL)
SELECT customer_id,
  CAST(floor(date_diff('microsecond', max(invoice_date), TIMESTAMP '2011-12-10 00:00:00') / 86400000000.0) AS BIGINT) AS recency,
  count(*) AS frequency,
  CAST(sum(quantity * unit_price) AS DOUBLE) AS monetary_value,
  CAST(floor(date_diff('microsecond', min(invoice_date), TIMESTAMP '2011-12-10 00:00:00') / 86400000000.0) AS BIGINT) AS tenure
FROM l GROUP BY customer_id
"""

RFM_SCORES_SQL = f"""
WITH m AS ({RFM_METRICS_SQL}),
e AS (
  SELECT quantile_cont(recency, [1/3, 2/3]) AS re,
         quantile_cont(frequency, [1/3, 2/3]) AS fe,
         quantile_cont(monetary_value, [1/3, 2/3]) AS me
  FROM m),
s AS (
  SELECT m.*,
    CAST(4 - (1 + CAST(recency > re[1] AS INT) + CAST(recency > re[2] AS INT)) AS INT) AS r,
    CAST(1 + CAST(frequency > fe[1] AS INT) + CAST(frequency > fe[2] AS INT) AS INT) AS f,
    CAST(1 + CAST(monetary_value > me[1] AS INT) + CAST(monetary_value > me[2] AS INT) AS INT) AS m
  FROM m, e)
SELECT customer_id, recency, frequency, monetary_value, r, f, m,
  CAST(r + f + m AS INT) AS rfm_score,
  CASE WHEN r + f + m >= 10 THEN 'Top' WHEN r + f + m >= 6 THEN 'Middle' ELSE 'Low' END AS rfm_level
FROM s
"""

RFM_QUARTILE_SCORES_SQL = f"""
WITH m AS ({RFM_METRICS_SQL}),
e AS (
  SELECT quantile_cont(recency, [0.25, 0.5, 0.75]) AS re,
         quantile_cont(frequency, [0.25, 0.5, 0.75]) AS fe,
         quantile_cont(monetary_value, [0.25, 0.5, 0.75]) AS me
  FROM m),
s AS (
  SELECT m.customer_id,
    CAST(5 - (1 + CAST(recency > re[1] AS INT) + CAST(recency > re[2] AS INT) + CAST(recency > re[3] AS INT)) AS INT) AS r,
    CAST(1 + CAST(frequency > fe[1] AS INT) + CAST(frequency > fe[2] AS INT) + CAST(frequency > fe[3] AS INT) AS INT) AS f,
    CAST(1 + CAST(monetary_value > me[1] AS INT) + CAST(monetary_value > me[2] AS INT) + CAST(monetary_value > me[3] AS INT) AS INT) AS m
  FROM m, e)
SELECT customer_id, r, f, m, CAST(r + f + m AS INT) AS rfm_score,
  CASE WHEN r + f + m >= 10 THEN 'Top' WHEN r + f + m >= 6 THEN 'Middle' ELSE 'Low' END AS rfm_level
FROM s
"""

RFM_TIERS_SQL = f"""
WITH s AS ({RFM_SCORES_SQL})
SELECT rfm_level,
  round_even(avg(recency) * 10, 0) / 10 AS recency_mean,
  round_even(avg(frequency) * 10, 0) / 10 AS frequency_mean,
  round_even(CAST(sum(CAST(monetary_value AS DECIMAL(28, 4))) AS DOUBLE) / count(*) * 10, 0) / 10 AS monetary_mean,
  count(*) AS customers
FROM s GROUP BY rfm_level
"""

SPEND_TERTILES_SQL = """
WITH e AS (SELECT quantile_cont(monetary_value, [1/3, 2/3]) AS me FROM datamart_rfm)
SELECT customer_id, monetary_value,
  CAST(1 + CAST(monetary_value > me[1] AS INT) + CAST(monetary_value > me[2] AS INT) AS INT) AS bin
FROM datamart_rfm, e
"""

TIER_BY_COHORT_SQL = f"""
WITH s AS ({RFM_SCORES_SQL}),
c AS (SELECT customer_id, strftime(min(invoice_date), '%Y-%m') AS cohort_group
      FROM invoice_lines WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT cohort_group, rfm_level, count(*) AS customers,
  round_even(CAST(sum(CAST(monetary_value AS DECIMAL(28, 4))) AS DOUBLE) / count(*) * 100, 0) / 100 AS monetary_mean
FROM s JOIN c ON s.customer_id = c.customer_id GROUP BY 1, 2
"""


def _snapshot_scores_sql(snapshots: list[str], keep_valid_only: bool) -> str:
    snaps = ", ".join(f"TIMESTAMP '{x}'" for x in snapshots)
    valid = ("WHERE len(list_distinct(re)) = 4 AND len(list_distinct(fe)) = 4 AND len(list_distinct(me)) = 4"
             if keep_valid_only else "")
    return f"""
WITH l AS (SELECT DISTINCT index_no, customer_id, invoice_date, quantity, unit_price
           FROM invoice_lines WHERE customer_id IS NOT NULL),
s AS (SELECT unnest([{snaps}]) AS snapshot),
m AS (SELECT snapshot, customer_id,
        CAST(floor(date_diff('microsecond', max(invoice_date), snapshot) / 86400000000.0) AS BIGINT) AS recency,
        count(*) AS frequency, CAST(sum(quantity * unit_price) AS DOUBLE) AS monetary_value
      FROM l JOIN s ON l.invoice_date < s.snapshot GROUP BY snapshot, customer_id),
e AS (SELECT snapshot, quantile_cont(recency, [0, 1/3, 2/3, 1]) AS re,
        quantile_cont(frequency, [0, 1/3, 2/3, 1]) AS fe,
        quantile_cont(monetary_value, [0, 1/3, 2/3, 1]) AS me
      FROM m GROUP BY snapshot),
ok AS (SELECT * FROM e {valid}),
sc AS (SELECT m.snapshot, m.customer_id, m.monetary_value,
        (4 - (1 + CAST(recency > re[2] AS INT) + CAST(recency > re[3] AS INT)))
        + (1 + CAST(frequency > fe[2] AS INT) + CAST(frequency > fe[3] AS INT))
        + (1 + CAST(monetary_value > me[2] AS INT) + CAST(monetary_value > me[3] AS INT)) AS score
      FROM m JOIN ok ON m.snapshot = ok.snapshot),
lv AS (SELECT *, CASE WHEN score >= 10 THEN 'Top' WHEN score >= 6 THEN 'Middle' ELSE 'Low' END AS rfm_level FROM sc)
"""


MONTHLY_TIER_COUNTS_SQL = _snapshot_scores_sql(monthly_snapshots(), True) + """
SELECT snapshot, rfm_level, count(*) AS customers, round_even(CAST(sum(CAST(monetary_value AS DECIMAL(28, 4))) AS DOUBLE) / count(*) * 100, 0) / 100 AS monetary_mean
FROM lv GROUP BY 1, 2
"""

TIER_MIGRATION_SQL = _snapshot_scores_sql([MID_YEAR_SNAPSHOT, YEAR_END_SNAPSHOT], False) + f"""
, b AS (SELECT customer_id, rfm_level AS tier_before FROM lv WHERE snapshot = TIMESTAMP '{MID_YEAR_SNAPSHOT}'),
a AS (SELECT customer_id, rfm_level AS tier_after FROM lv WHERE snapshot = TIMESTAMP '{YEAR_END_SNAPSHOT}')
SELECT coalesce(b.tier_before, 'New') AS tier_before, a.tier_after, count(*) AS customers
FROM a LEFT JOIN b ON a.customer_id = b.customer_id GROUP BY 1, 2
"""
