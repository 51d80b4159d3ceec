"""Will customers come back?  Time to the second purchase, projected spend and chance of a purchase."""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsight.functions.dates import MICROS_PER_DAY, timestamp_ntz
from shopsight.functions.numeric import line_total
from shopsight.plans.rfm import RFM_ATTRIBUTES, YEAR_END_SNAPSHOT, rfm_metrics
from shopsight.sources.invoices import customer_lines, read_invoice_lines
from shopsight.sources.storage import run_dir, table_path, write_table

#: Customers as they were 100 days before year end teach the repurchase model.
TRAINING_SNAPSHOT = "2011-09-01 00:00:00"
ATTRIBUTES = [*RFM_ATTRIBUTES, "tenure"]


def repeat_purchase_curve(raw: DataFrame, snapshot: str = YEAR_END_SNAPSHOT) -> DataFrame:
    """Share of customers who bought again within so many days (Kaplan-Meier estimate).

    A customer without a second purchase day counts as at risk up to the day
    before the snapshot.  One row per number of days after which somebody
    returned.  A customer's purchase days and the final curve are no longer
    than the calendar, whatever the number of lines.
    """
    seen = raw.where(F.col("customer_id").isNotNull() & (F.col("invoice_date") < timestamp_ntz(snapshot)))
    days = F.sort_array(F.collect_set(F.to_date("invoice_date")))
    customers = seen.groupBy("customer_id").agg(days.alias("on"))
    second = F.get("on", F.lit(1))
    last_seen = F.date_sub(timestamp_ntz(snapshot).cast("date"), 1)
    times = customers.select(
        F.date_diff(F.coalesce(second, last_seen), F.col("on")[0]).alias("days"), second.isNotNull().alias("back")
    )
    curve = times.groupBy("days").agg(F.count(F.lit(1)).alias("n"), F.count_if("back").alias("returned"))
    at_risk = F.sum("n").over(Window.orderBy(F.desc("days"))).alias("at_risk")
    curve = curve.select("days", at_risk, "returned")
    stayed_away = F.product(1 - F.col("returned") / F.col("at_risk")).over(Window.orderBy("days"))
    return curve.withColumn("returned_share", 1 - stayed_away).where("returned > 0")


def _digamma(x: np.ndarray) -> np.ndarray:
    """Derivative of the log-gamma function for positive ``x``."""
    y = x + 10
    series = np.log(y) - 1 / (2 * y) - 1 / (12 * y**2) + 1 / (120 * y**4) - 1 / (252 * y**6) + 1 / (240 * y**8)
    return series - sum(1 / (x + k) for k in range(10))


def fit_purchase_rates(customers: DataFrame) -> tuple[float, float] | None:
    """Shape and rate of the gamma distribution of daily purchase rates, by greatest likelihood.

    ``customers`` has ``repeats`` (purchases after the first) and
    ``tenure_days``.  For a given rate the best shape has a closed form, so
    one number is sought: each pass over the customers tries 16 rates and
    keeps the gap in which the likelihood peaks.  Returns None where customers
    vary no more than chance explains, since the likelihood then has no peak.
    """
    x, t = F.col("repeats"), F.col("tenure_days")
    total = customers.agg(F.sum(x), F.sum(t), F.count(F.lit(1))).first()
    if not total[0]:
        return None
    spread = customers.agg(F.sum((x - t * (total[0] / total[1])) ** 2 - x)).first()[0]
    if spread <= 0:
        return None
    # Different counts are few: n of them need at least n * n / 2 purchases.
    counts = np.array(customers.groupBy("repeats").count().collect(), dtype=float)
    mean_days = total[1] / total[2]
    low, high = np.log(mean_days * 1e-6), np.log(mean_days * 1e6)
    while high - low > 1e-11:
        grid = np.linspace(low, high, 18)
        sums = customers.agg(
            *[f for a in np.exp(grid[1:-1]).tolist() for f in (F.sum(F.log1p(t / a)), F.sum(x / (t + a)), F.sum(t / (t + a)))]
        ).first()
        slopes = []
        for a, (logs, bought, days) in zip(np.exp(grid[1:-1]), np.reshape(sums, (-1, 3))):
            shape = a * bought / days
            slopes.append(counts[:, 1] @ (_digamma(shape + counts[:, 0]) - _digamma(np.array(shape))) - logs)
        past = next((i for i, slope in enumerate(slopes, 1) if slope <= 0), len(grid) - 1)
        low, high = grid[past - 1], grid[past]
    return float(shape_at(customers, np.exp(low))), float(np.exp(low))


def shape_at(customers: DataFrame, rate: float) -> float:
    """The shape of greatest likelihood for a given rate."""
    x, t = F.col("repeats"), F.col("tenure_days")
    bought, days = customers.agg(F.sum(x / (t + float(rate))), F.sum(t / (t + float(rate)))).first()
    return rate * bought / days


def customer_lifetime_value(
    spark: SparkSession, raw: DataFrame, out_dir: str, snapshot: str = YEAR_END_SNAPSHOT, horizon: int = 365
) -> DataFrame:
    """Purchases and spend expected of each customer over the next ``horizon`` days.

    Repeat purchases are Poisson distributed, with a daily rate that varies
    between customers by a gamma distribution fitted on all of them.  A new
    customer's estimate therefore stays near the average until more is known.
    Without visible variation everyone gets the average rate.
    """
    snap = timestamp_ntz(snapshot)
    lines = customer_lines(raw.where(F.col("invoice_date") < snap), ["invoice_no", "invoice_date", "quantity", "unit_price"])
    customers = lines.groupBy("customer_id").agg(
        F.count_distinct("invoice_no").alias("purchases"),
        F.min("invoice_date").alias("first"),
        F.sum(line_total()).cast("double").alias("monetary_value"),
    )
    age = F.timestamp_diff("MICROSECOND", F.col("first"), snap) / F.lit(float(MICROS_PER_DAY))
    customers = customers.select("customer_id", "purchases", age.alias("tenure_days"), "monetary_value")
    write_table(customers, f"{out_dir}/customers")
    customers = spark.read.parquet(f"{out_dir}/customers").withColumn("repeats", F.col("purchases") - 1)
    fit = fit_purchase_rates(customers)
    if fit:
        rate = (F.col("repeats") + fit[0]) / (F.col("tenure_days") + fit[1])
    else:
        total = customers.agg(F.sum("repeats"), F.sum("tenure_days")).first()
        rate = F.lit(total[0] / total[1] if total[1] else 0.0)
    expected = customers.withColumn("expected_purchases", horizon * rate).drop("repeats")
    spend = F.col("expected_purchases") * F.col("monetary_value") / F.col("purchases")
    return expected.withColumn("projected_spend", spend)


def repurchase_probability(
    spark: SparkSession,
    raw: DataFrame,
    out_dir: str,
    learn_at: str = TRAINING_SNAPSHOT,
    snapshot: str = YEAR_END_SNAPSHOT,
) -> DataFrame:
    """Each customer's chance of buying again, as often as like customers did since ``learn_at``.

    A logistic regression on the logs of recency, frequency, spend and tenure
    learns who came back between the two times.  Its weights and the scaling
    statistics are written to ``out_dir/model``.  Fails if all or none of the
    customers came back.
    """

    def features(at: str) -> DataFrame:
        metrics = rfm_metrics(raw.where(F.col("invoice_date") < timestamp_ntz(at)), at, tenure=True)
        return metrics.withColumns({f"log_{c}": F.log1p(F.greatest(F.col(c), F.lit(0)).cast("double")) for c in ATTRIBUTES})

    since = (F.col("invoice_date") >= timestamp_ntz(learn_at)) & (F.col("invoice_date") < timestamp_ntz(snapshot))
    back = raw.where(since & F.col("customer_id").isNotNull()).select("customer_id").distinct()
    known = features(learn_at).join(back.withColumn("label", F.lit(1.0)), "customer_id", "left").fillna(0.0, ["label"])
    write_table(known, f"{out_dir}/training")
    known = spark.read.parquet(f"{out_dir}/training")
    stats = known.agg(
        F.avg("label").alias("share"),
        *[f(f"log_{c}").alias(f"{name}_{c}") for c in ATTRIBUTES for name, f in (("mean", F.avg), ("std", F.stddev_pop))],
    ).first()
    if stats["share"] is None or stats["share"] in (0.0, 1.0):
        raise ValueError("the repurchase model needs customers who came back and customers who did not")

    def scaled(c: str) -> Column:
        return (F.col(f"log_{c}") - stats[f"mean_{c}"]) / stats[f"std_{c}"] if stats[f"std_{c}"] else F.lit(0.0)

    assemble = VectorAssembler(inputCols=[f"z_{c}" for c in ATTRIBUTES], outputCol="features")
    vectors = lambda df: assemble.transform(df.withColumns({f"z_{c}": scaled(c) for c in ATTRIBUTES}))
    # The penalty is half of regParam times the squared weights.
    model = LogisticRegression(regParam=0.01, standardization=False, tol=1e-14, maxIter=1000).fit(vectors(known))
    weights = [
        (c, float(w), stats[f"mean_{c}"], stats[f"std_{c}"]) for c, w in zip(ATTRIBUTES, model.coefficients.toArray())
    ]
    fitted = [*weights, ("intercept", float(model.intercept), None, None)]
    write_table(spark.createDataFrame(fitted, "feature string, weight double, mean double, deviation double"), f"{out_dir}/model")
    scored = model.transform(vectors(features(snapshot)))
    return scored.select("customer_id", *ATTRIBUTES, vector_to_array("probability")[1].alias("probability"))


# ---------------------------------------------------------------- jobs
def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_invoice_lines(spark, table_path(data_dir, "invoice_lines"))


def repeat_purchase_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How soon new customers buy again."""
    return repeat_purchase_curve(_lines(spark, data_dir))


def customer_lifetime_value_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projected purchases and spend of every customer over the next year."""
    return customer_lifetime_value(spark, _lines(spark, data_dir), run_dir(spark, "customer_lifetime_value"))


def repurchase_probability_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's chance of buying again in the next 100 days."""
    return repurchase_probability(spark, _lines(spark, data_dir), run_dir(spark, "repurchase_probability"))


# ------------------------------------------------------------ reference SQL
# DuckDB SQL over the same tables, used by the tests to check the jobs above.
REPEAT_PURCHASE_CURVE_SQL = """
WITH d AS (SELECT customer_id, list_sort(list(DISTINCT CAST(invoice_date AS DATE))) AS days
           FROM invoice_lines WHERE customer_id IS NOT NULL AND invoice_date < TIMESTAMP '2011-12-10' GROUP BY customer_id),
t AS (SELECT CAST(coalesce(days[2], DATE '2011-12-09') - days[1] AS INTEGER) AS t, days[2] IS NOT NULL AS back FROM d),
r AS (SELECT t AS days, count(*) AS returned FROM t WHERE back GROUP BY t),
k AS (SELECT days, (SELECT count(*) FROM t WHERE t.t >= r.days) AS at_risk, returned FROM r)
SELECT days, at_risk, returned, 1 - product(1 - returned / at_risk) OVER (ORDER BY days) AS returned_share FROM k
"""
