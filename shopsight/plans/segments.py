"""Customer segmentation: scaling, elbow curves, k-means segments and their profiles.

Inputs are per-customer tables - the delivered RFM and RFM plus tenure
extracts, or RFM computed from the invoice lines.  Features are an explicit
column list, so the customer id is never logged, scaled or clustered.

* ``log_standardize_*`` - log each attribute to unskew it, then z-score it
  with the population deviation: the clustering input.  Rows with an
  attribute that is null, zero or negative have no log and are left out
  (the loaders quarantine them with the failing columns).
* ``*_elbow`` - cost per k so a person can choose k.
* ``*_segments`` - the chosen k, each customer's cluster, and per-cluster
  means, relative importance and snake-plot lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopsight.functions.dates import timestamp_ntz
from shopsight.functions.numeric import exact_mean, round_half_even
from shopsight.operators.bootstrap import bootstrap_means
from shopsight.operators.common import join_single_row
from shopsight.operators.density import histogram, kernel_density
from shopsight.operators.kmeans import KMeansFit, assign_clusters, fits_table, kmeans_fit, kmeans_sweep
from shopsight.operators.quantiles import exact_quantiles
from shopsight.operators.scaling import ScalerStats, apply_log_scaler, log_standardize, standardize
from shopsight.plans.rfm import MID_YEAR_SNAPSHOT, rfm_metrics, rfm_scores
from shopsight.sources.extracts import (
    RFM_COLUMNS,
    RFMT_COLUMNS,
    invalid_rows,
    loggable_rows,
    read_rfm,
    read_rfmt,
)
from shopsight.sources.invoices import customer_lines, read_invoice_lines
from shopsight.sources.storage import run_dir, table_path, write_table

RFM_Z = ["recency_z", "frequency_z", "monetary_z"]
RFMT_Z = ["recency_z", "frequency_z", "monetary_z", "tenure_z"]
RFM_C = ["recency_c", "frequency_c", "monetary_c"]
RFMT_C = ["recency_c", "frequency_c", "monetary_c", "tenure_c"]
SEED = 1


def describe_numeric(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per column: count, mean, sample deviation, min, interpolated quartiles, max.

    Quartiles are exact (linear interpolation at position (n - 1) p), the
    other statistics come from one aggregate over all columns.
    """
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.count(x).alias("count"),
                F.avg(x).alias("mean"),
                F.stddev_samp(x).alias("std"),
                F.min(x).alias("min"),
                F.max(x).alias("max"),
            )
        )
    moments = df.agg(F.array(*aggs).alias("_s")).select(F.inline("_s"))
    qs = exact_quantiles(df, cols, [0.25, 0.5, 0.75])
    wide = qs.groupBy("column_name").pivot("p", [0.25, 0.5, 0.75]).agg(F.first("quantile"))
    wide = wide.select("column_name", F.col("`0.25`").alias("p25"), F.col("`0.5`").alias("p50"),
                       F.col("`0.75`").alias("p75"))
    return moments.join(wide, "column_name", "left").select(
        "column_name", "count", "mean", "std", "min", "p25", "p50", "p75", "max"
    )


def log_standardized(extract: DataFrame, attrs: list[str], z_cols: list[str]) -> tuple[DataFrame, ScalerStats]:
    """``(customer_id, *z_cols)`` of the loggable rows, and the fitted statistics."""
    scaled, stats = log_standardize(extract, attrs, z_cols)
    return scaled.select("customer_id", *z_cols), stats


def segment(
    customers: DataFrame, attrs: list[str], z_cols: list[str], k: int, seed: int = SEED
) -> tuple[DataFrame, KMeansFit, ScalerStats]:
    """Log-scale ``attrs``, fit k-means and label every loggable customer.

    Returns the customers with raw attributes, z columns and ``cluster``,
    the fit (centres in scaled space, sizes, costs) and the scaler.
    """
    scaled, stats = log_standardize(customers, attrs, z_cols)
    fit = kmeans_fit(scaled, z_cols, k, seed)
    return assign_clusters(scaled, z_cols, fit.centres), fit, stats


def elbow(points: DataFrame, cols: list[str], centre_cols: list[str], ks: list[int], seed: int = SEED) -> DataFrame:
    """``(k, cluster, *centre_cols, size, cost)`` for every k in ``ks``."""
    fits = kmeans_sweep(points, cols, ks, seed)
    return fits_table(points, fits, centre_cols)


def centres_table(points: DataFrame, fit: KMeansFit, centre_cols: list[str]) -> DataFrame:
    """``(cluster, *centre_cols, size, cost)`` of one fit."""
    return fits_table(points, {fit.k: fit}, centre_cols).drop("k")


def cluster_summary(clustered: DataFrame, attrs: list[str], names: list[str]) -> DataFrame:
    """Per cluster: mean of each raw attribute to one place, and the cluster size."""
    return clustered.groupBy("cluster").agg(
        *[round_half_even(exact_mean(a), 1).alias(n) for a, n in zip(attrs, names)],
        F.count(F.lit(1)).alias("customers"),
    )


def relative_importance(clustered: DataFrame, attrs: list[str]) -> DataFrame:
    """Cluster mean / population mean - 1 per attribute, to two places.

    Population means are the size-weighted means of the (k) cluster rows, so
    the whole job is one aggregate over the customers.
    """
    per = clustered.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(F.col(a).cast("double")).alias(f"_s_{a}") for a in attrs]
    )
    long = per.select(
        "cluster",
        "_n",
        F.explode(F.array(*[F.struct(F.lit(a).alias("metric"), F.col(f"_s_{a}").alias("s")) for a in attrs])).alias("_m"),
    ).select("cluster", "_n", "_m.metric", "_m.s")
    everyone = Window.partitionBy("metric")
    pop_mean = F.sum("s").over(everyone) / F.sum("_n").over(everyone)
    ratio = F.try_divide(F.col("s") / F.col("_n"), pop_mean) - F.lit(1.0)
    return long.select("cluster", "metric", round_half_even(ratio, 2).alias("importance"))


def melt_metrics(clustered: DataFrame, z_cols: list[str], metrics: list[str]) -> DataFrame:
    """Long table ``(customer_id, cluster, metric, value)`` of scaled values."""
    renamed = clustered.select("customer_id", "cluster", *[F.col(z).alias(m) for z, m in zip(z_cols, metrics)])
    return renamed.unpivot(["customer_id", "cluster"], metrics, "metric", "value")


def snake_profile(melted: DataFrame) -> DataFrame:
    """Mean value per cluster and metric with a normal 95% interval."""
    agg = melted.groupBy("cluster", "metric").agg(
        F.avg("value").alias("mean"), F.count(F.lit(1)).alias("n"), F.stddev_samp("value").alias("_sd")
    )
    half = F.lit(1.96) * F.col("_sd") / F.sqrt(F.col("n").cast("double"))
    ok = F.col("n") > 1
    return agg.select(
        "cluster", "metric", "mean", "n",
        F.when(ok, F.col("mean") - half).alias("lower"),
        F.when(ok, F.col("mean") + half).alias("upper"),
    )


# ---------------------------------------------------------------- jobs
def _rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_rfm(spark, table_path(data_dir, "datamart_rfm"))


def _rfmt(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_rfmt(spark, table_path(data_dir, "datamart_rfmt"))


def _load_extract(spark: SparkSession, extract: DataFrame, attrs: list[str], name: str, out_dir: str | None) -> DataFrame:
    out = out_dir or run_dir(spark, f"load_{name}")
    write_table(invalid_rows(extract, attrs, name), f"{out}/quarantine")
    write_table(loggable_rows(extract, attrs), f"{out}/valid")
    return spark.read.parquet(f"{out}/valid")


def load_rfm_datamart_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the RFM extract: quarantine unloggable rows, write and return the rest."""
    return _load_extract(spark, _rfm(spark, data_dir), RFM_COLUMNS, "datamart_rfm", out_dir)


def load_rfmt_datamart_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the RFM plus tenure extract the same way."""
    return _load_extract(spark, _rfmt(spark, data_dir), RFMT_COLUMNS, "datamart_rfmt", out_dir)


def invalid_log_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract rows whose attributes cannot be logged, with the bad columns."""
    return invalid_rows(_rfm(spark, data_dir), RFM_COLUMNS, "datamart_rfm").unionByName(
        invalid_rows(_rfmt(spark, data_dir), RFMT_COLUMNS, "datamart_rfmt")
    )


def describe_numeric_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of the RFM extract's attributes."""
    return describe_numeric(_rfm(spark, data_dir), RFM_COLUMNS)


def standardize_raw_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scores of the raw RFM attributes (no log), all rows."""
    scaled, _ = standardize(_rfm(spark, data_dir), RFM_COLUMNS, RFM_Z)
    return scaled.select("customer_id", *RFM_Z)


def log_standardize_rfm_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-scaled RFM extract: the three-attribute clustering input."""
    return log_standardized(_rfm(spark, data_dir), RFM_COLUMNS, RFM_Z)[0]


def log_standardize_rfmt_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-scaled RFM plus tenure extract: the four-attribute clustering input."""
    return log_standardized(_rfmt(spark, data_dir), RFMT_COLUMNS, RFMT_Z)[0]


def histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-width histograms of the raw RFM attributes."""
    return histogram(_rfm(spark, data_dir), RFM_COLUMNS)


def histogram_scaled_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-width histograms of the log-standardized RFM attributes."""
    points = log_standardized(_rfm(spark, data_dir), RFM_COLUMNS, RFM_Z)[0]
    return histogram(points, RFM_Z)


def kernel_density_raw_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian density curves of the raw RFM attributes."""
    return kernel_density(_rfm(spark, data_dir), RFM_COLUMNS)


def kernel_density_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian density curves of the log-standardized RFM attributes."""
    points = log_standardized(_rfm(spark, data_dir), RFM_COLUMNS, RFM_Z)[0]
    return kernel_density(points, RFM_Z)


def rfm_elbow_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """K-means cost for k = 1..10 on the log-scaled RFM extract."""
    points = log_standardized(_rfm(spark, data_dir), RFM_COLUMNS, RFM_Z)[0]
    return elbow(points, RFM_Z, RFM_C, list(range(1, 11)))


def rfm_elbow_20_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """K-means cost for k = 1..20 on the log-scaled RFM extract."""
    points = log_standardized(_rfm(spark, data_dir), RFM_COLUMNS, RFM_Z)[0]
    return elbow(points, RFM_Z, RFM_C, list(range(1, 21)))


def rfm_elbow_raw_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """K-means cost for k = 1..20 on the raw, unscaled RFM values."""
    return elbow(_rfm(spark, data_dir), RFM_COLUMNS, RFM_C, list(range(1, 21)))


def rfmt_elbow_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """K-means cost for k = 1..10 on the log-scaled RFM plus tenure extract."""
    points = log_standardized(_rfmt(spark, data_dir), RFMT_COLUMNS, RFMT_Z)[0]
    return elbow(points, RFMT_Z, RFMT_C, list(range(1, 11)))


def rfm_segments(spark: SparkSession, data_dir: str) -> tuple[DataFrame, KMeansFit]:
    """Three RFM segments of the extract: labelled customers and the fit."""
    clustered, fit, _ = segment(_rfm(spark, data_dir), RFM_COLUMNS, RFM_Z, 3)
    return clustered.select("customer_id", *RFM_COLUMNS, *RFM_Z, "cluster"), fit


def rfm_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each loggable customer of the RFM extract with its k = 3 segment."""
    return rfm_segments(spark, data_dir)[0]


def rfm_cluster_centers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centres, sizes and costs of the three RFM segments in scaled space."""
    clustered, fit = rfm_segments(spark, data_dir)
    return centres_table(clustered, fit, RFM_C)


def rfm_cluster_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean raw recency, frequency and spend, and size, per RFM segment."""
    clustered, _ = rfm_segments(spark, data_dir)
    return cluster_summary(clustered, RFM_COLUMNS, ["recency_mean", "frequency_mean", "monetary_mean"])


def relative_importance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each RFM segment's attribute means relative to the population's."""
    clustered, _ = rfm_segments(spark, data_dir)
    return relative_importance(clustered, RFM_COLUMNS)


def melt_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled attribute values per customer and segment, long form."""
    clustered, _ = rfm_segments(spark, data_dir)
    return melt_metrics(clustered, RFM_Z, RFM_COLUMNS)


def snake_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean scaled value per segment and attribute with a 95% interval."""
    clustered, _ = rfm_segments(spark, data_dir)
    return snake_profile(melt_metrics(clustered, RFM_Z, RFM_COLUMNS))


def snake_plot_intervals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean scaled value per segment and attribute with its resampled 95% interval, which holds for skewed attributes too."""
    clustered, _ = rfm_segments(spark, data_dir)
    return bootstrap_means(melt_metrics(clustered, RFM_Z, RFM_COLUMNS), ["cluster", "metric"], "value", "customer_id")


def rfmt_segments(spark: SparkSession, data_dir: str) -> tuple[DataFrame, KMeansFit]:
    """Four RFM plus tenure segments of the extract."""
    clustered, fit, _ = segment(_rfmt(spark, data_dir), RFMT_COLUMNS, RFMT_Z, 4)
    return clustered.select("customer_id", *RFMT_COLUMNS, *RFMT_Z, "cluster"), fit


def rfmt_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each loggable customer of the RFMT extract with its k = 4 segment."""
    return rfmt_segments(spark, data_dir)[0].select("customer_id", *RFMT_COLUMNS, "cluster")


def rfmt_cluster_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean raw recency, frequency, spend and tenure, and size, per RFMT segment."""
    clustered, _ = rfmt_segments(spark, data_dir)
    return cluster_summary(
        clustered, RFMT_COLUMNS, ["recency_mean", "frequency_mean", "monetary_mean", "tenure_mean"]
    )


def _scaler_table(spark: SparkSession, stats: ScalerStats) -> DataFrame:
    schema = T.StructType(
        [
            T.StructField("column_name", T.StringType()),
            T.StructField("log_mean", T.DoubleType()),
            T.StructField("log_std", T.DoubleType()),
            T.StructField("customers", T.LongType()),
        ]
    )
    return spark.createDataFrame(stats.as_rows(), schema)


def segments_from_lines(
    spark: SparkSession,
    raw: DataFrame,
    out_dir: str,
    tenure: bool = False,
    k: int = 3,
    seed: int = SEED,
) -> DataFrame:
    """The whole segmentation from invoice lines, with its tables written.

    RFM (and tenure) per customer is computed once and written, which cuts
    the line-level lineage before the iterative fit; the labelled customers,
    the centres and the scaling statistics are written next to it.
    """
    return _segment_lines(spark, raw, out_dir, tenure, k, seed)[0]


def _segment_lines(
    spark: SparkSession, raw: DataFrame, out_dir: str, tenure: bool, k: int, seed: int
) -> tuple[DataFrame, KMeansFit, ScalerStats]:
    attrs = RFMT_COLUMNS if tenure else RFM_COLUMNS
    z_cols = RFMT_Z if tenure else RFM_Z
    c_cols = RFMT_C if tenure else RFM_C
    write_table(rfm_metrics(raw, tenure=tenure), f"{out_dir}/customer_metrics")
    metrics = spark.read.parquet(f"{out_dir}/customer_metrics")
    clustered, fit, stats = segment(metrics, attrs, z_cols, k, seed)
    write_table(clustered.select("customer_id", *attrs, *z_cols, "cluster"), f"{out_dir}/segments")
    write_table(centres_table(metrics, fit, c_cols), f"{out_dir}/centres")
    write_table(_scaler_table(spark, stats), f"{out_dir}/scaling")
    return spark.read.parquet(f"{out_dir}/segments"), fit, stats


def segment_drift(
    spark: SparkSession, raw: DataFrame, out_dir: str, before: str = MID_YEAR_SNAPSHOT, k: int = 3, seed: int = SEED
) -> DataFrame:
    """Customers per (segment before, segment after) under one fitted model.

    Segments are fitted on the year-end RFM of the invoice lines.  The same
    scaler and centres then score each customer's RFM as it stood at
    ``before`` (only lines before it, recency measured to it), so a change of
    segment means the customer moved, not the model.  ``cluster_before`` is
    null for customers with no line before ``before`` or whose values then
    cannot be logged (recency 0, net spend <= 0).
    """
    seg, fit, stats = _segment_lines(spark, raw, out_dir, False, k, seed)
    earlier = rfm_metrics(raw.where(F.col("invoice_date") < timestamp_ntz(before)), snapshot=before)
    scored = score_customers(earlier, stats, fit, RFM_Z).select(
        "customer_id", F.col("cluster").alias("cluster_before")
    )
    after = seg.select("customer_id", F.col("cluster").alias("cluster_after"))
    moved = after.join(scored, "customer_id", "left")
    return moved.groupBy("cluster_before", "cluster_after").agg(F.count(F.lit(1)).alias("customers"))


def segment_drift_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How customers moved between the three segments from 2011-06-01 to year end."""
    out = out_dir or run_dir(spark, "segment_drift")
    return segment_drift(spark, _raw_lines(spark, data_dir), out)


def _raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_invoice_lines(spark, table_path(data_dir, "invoice_lines"))


def segments_from_invoices_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Three k-means segments of customers computed from the invoice lines."""
    out = out_dir or run_dir(spark, "segments_from_invoices")
    seg = segments_from_lines(spark, _raw_lines(spark, data_dir), out)
    return seg.select("customer_id", *RFM_COLUMNS, "cluster")


def rfmt_segments_from_invoices_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Four k-means segments on RFM plus tenure computed from the invoice lines."""
    out = out_dir or run_dir(spark, "rfmt_segments_from_invoices")
    seg = segments_from_lines(spark, _raw_lines(spark, data_dir), out, tenure=True, k=4)
    return seg.select("customer_id", *RFMT_COLUMNS, "cluster")


def segment_tier_crosstab_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Customers per k-means segment and RFM tier, over the segmented customers."""
    out = out_dir or run_dir(spark, "segment_tier_crosstab")
    raw = _raw_lines(spark, data_dir)
    seg = segments_from_lines(spark, raw, out)
    metrics = spark.read.parquet(f"{out}/customer_metrics")
    tiers = rfm_scores(metrics).select("customer_id", "rfm_level")
    both = seg.select("customer_id", "cluster").join(tiers, "customer_id")
    return both.groupBy("cluster", "rfm_level").agg(F.count(F.lit(1)).alias("customers"))


def product_affinity(raw: DataFrame, segments: DataFrame, n: int = 10, min_buyers: int = 5) -> DataFrame:
    """The stock codes each segment buys more often than the segmented base does.

    A buyer of a code is a customer with a purchase line (quantity > 0) for
    it.  Per segment and code: ``segment_share`` = buyers / segment size,
    ``base_share`` = buyers over all segments / all segmented customers, and
    ``lift`` = segment_share / base_share, computed from exact integer
    products so equal ratios tie exactly.  Codes with fewer than
    ``min_buyers`` buyers in the segment are left out as noise; the report
    keeps the ``n`` highest lifts per segment (then more buyers, then the
    lower code).

    Lines shrink to distinct (customer, code) pairs before the join with
    the per-customer segment labels, and the per-(segment, code) counts
    aggregate map-side, so a code on a third of all lines is one row per
    task.  Base counts are a window over those per-segment counts (at most k
    rows per code), not a second pass over the lines; only the segment sizes
    (k rows) are broadcast.
    """
    # Copies of a line are equal in every column, so the purchase filter can
    # run before the copies are dropped and reach the scan.
    pairs = (
        customer_lines(raw.where(F.col("quantity") > 0), ["stock_code"])
        .select("customer_id", "stock_code")
        .distinct()
    )
    labels = segments.select("customer_id", "cluster")
    counts = pairs.join(labels, "customer_id").groupBy("cluster", "stock_code").agg(
        F.count(F.lit(1)).alias("buyers")
    )
    sizes = labels.groupBy("cluster").agg(F.count(F.lit(1)).alias("segment_customers"))
    sizes = join_single_row(sizes, sizes.agg(F.sum("segment_customers").alias("_all")))
    # A code has at most one row per segment here, so this window stays tiny
    # even for a code on a third of all lines, and the lines are read once.
    with_base = counts.withColumn("_base", F.sum("buyers").over(Window.partitionBy("stock_code")))
    scored = with_base.where(F.col("buyers") >= min_buyers).join(F.broadcast(sizes), "cluster")
    lift = (F.col("buyers") * F.col("_all")).cast("double") / (
        F.col("segment_customers") * F.col("_base")
    ).cast("double")
    scored = scored.select(
        "cluster",
        "stock_code",
        "buyers",
        "segment_customers",
        (F.col("buyers") / F.col("segment_customers")).alias("segment_share"),
        (F.col("_base") / F.col("_all")).alias("base_share"),
        lift.alias("lift"),
    )
    order = Window.partitionBy("cluster").orderBy(F.desc("lift"), F.desc("buyers"), "stock_code")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return ranked.select(
        "cluster", "rank", "stock_code", "buyers", "segment_customers", "segment_share", "base_share", "lift"
    )


def product_affinity_by_segment_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Top ten stock codes by lift for each of the three segments fitted on the invoice lines."""
    out = out_dir or run_dir(spark, "product_affinity_by_segment")
    raw = _raw_lines(spark, data_dir)
    seg = segments_from_lines(spark, raw, out)
    return product_affinity(raw, seg)


def score_customers(customers: DataFrame, stats: ScalerStats, fit: KMeansFit, z_cols: list[str]) -> DataFrame:
    """Scale new customers with fitted statistics and assign them to fitted centres."""
    kept = loggable_rows(customers, list(stats.columns))
    scaled = apply_log_scaler(kept, stats, z_cols)
    return assign_clusters(scaled, z_cols, fit.centres, distance="distance")


def score_invoice_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customers computed from invoice lines to the segments fitted on the extract."""
    scaled, stats = log_standardize(_rfm(spark, data_dir), RFM_COLUMNS, RFM_Z)
    fit = kmeans_fit(scaled, RFM_Z, 3, SEED)
    customers = rfm_metrics(_raw_lines(spark, data_dir))
    scored = score_customers(customers, stats, fit, RFM_Z)
    return scored.select("customer_id", *RFM_Z, "cluster", "distance")


# ------------------------------------------------------------ reference SQL
# DuckDB SQL over the same tables, used by the tests to check the jobs above.
_VALID_RFM = ("recency > 0 AND frequency > 0 AND monetary_value > 0 "
              "AND recency IS NOT NULL AND frequency IS NOT NULL AND monetary_value IS NOT NULL")
_VALID_RFMT = _VALID_RFM + " AND tenure > 0 AND tenure IS NOT NULL"

LOAD_RFM_DATAMART_SQL = f"SELECT * FROM datamart_rfm WHERE {_VALID_RFM}"
LOAD_RFMT_DATAMART_SQL = f"SELECT * FROM datamart_rfmt WHERE {_VALID_RFMT}"


def _bad_list(cols: list[str]) -> str:
    items = ", ".join(f"CASE WHEN {c} IS NULL OR {c} <= 0 THEN '{c}' END" for c in cols)
    return f"list_filter([{items}], lambda x: x IS NOT NULL)"


INVALID_LOG_ROWS_SQL = f"""
SELECT 'datamart_rfm' AS source, customer_id, {_bad_list(RFM_COLUMNS)} AS bad_columns
FROM datamart_rfm WHERE NOT ({_VALID_RFM})
UNION ALL
SELECT 'datamart_rfmt' AS source, customer_id, {_bad_list(RFMT_COLUMNS)} AS bad_columns
FROM datamart_rfmt WHERE NOT ({_VALID_RFMT})
"""

DESCRIBE_NUMERIC_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std,
  CAST(min({c}) AS DOUBLE) AS min, quantile_cont(CAST({c} AS DOUBLE), 0.25) AS p25,
  quantile_cont(CAST({c} AS DOUBLE), 0.5) AS p50, quantile_cont(CAST({c} AS DOUBLE), 0.75) AS p75,
  CAST(max({c}) AS DOUBLE) AS max FROM datamart_rfm"""
    for c in RFM_COLUMNS
)


def _z_sql(table: str, cols: list[str], z: list[str], log: bool, where: str) -> str:
    f = (lambda c: f"ln({c})") if log else (lambda c: f"CAST({c} AS DOUBLE)")
    vals = ", ".join(f"{f(c)} AS v_{c}" for c in cols)
    stats = ", ".join(f"avg(v_{c}) AS m_{c}, stddev_pop(v_{c}) AS s_{c}" for c in cols)
    outs = ", ".join(f"CASE WHEN s_{c} = 0 THEN 0.0 ELSE (v_{c} - m_{c}) / s_{c} END AS {o}" for c, o in zip(cols, z))
    return f"""
WITH v AS (SELECT customer_id, {vals} FROM {table} WHERE {where}),
s AS (SELECT {stats} FROM v)
SELECT customer_id, {outs} FROM v, s
"""


LOG_STANDARDIZE_RFM_SQL = _z_sql("datamart_rfm", RFM_COLUMNS, RFM_Z, True, _VALID_RFM)
LOG_STANDARDIZE_RFMT_SQL = _z_sql("datamart_rfmt", RFMT_COLUMNS, RFMT_Z, True, _VALID_RFMT)
STANDARDIZE_RAW_SQL = _z_sql("datamart_rfm", RFM_COLUMNS, RFM_Z, False, "TRUE")


def _histogram_sql(table: str, cols: list[str], names: list[str]) -> str:
    parts = []
    for c, n in zip(cols, names):
        parts.append(f"""
SELECT '{n}' AS column_name, CAST({c} AS DOUBLE) AS v FROM {table} WHERE {c} IS NOT NULL""")
    return " UNION ALL ".join(parts)


def histogram_sql(source: str) -> str:
    """DuckDB SQL of the histogram over ``source(column_name, v)``."""
    return f"""
WITH v AS ({source}),
p AS (SELECT column_name, count(*) AS n, min(v) AS lo, max(v) AS hi,
        quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM v GROUP BY column_name),
b AS (SELECT *, 2 * (q3 - q1) * pow(n, -1.0 / 3) AS w0 FROM p),
nb AS (SELECT *, CASE WHEN hi = lo THEN 1 WHEN w0 <= 0 THEN 50
                      ELSE greatest(1, least(50, CAST(ceil((hi - lo) / w0) AS INTEGER))) END AS nbins FROM b),
g AS (SELECT column_name, n, lo, hi, nbins, (hi - lo) / nbins AS w, i AS bin
      FROM nb, range(1, 51) t(i) WHERE i <= nbins),
e AS (SELECT *, lo + (bin - 1) * w AS lower, CASE WHEN bin = nbins THEN hi ELSE lo + bin * w END AS upper FROM g),
c AS (SELECT e.column_name, e.bin, count(v.v) AS cnt
      FROM e LEFT JOIN v ON v.column_name = e.column_name AND v.v >= e.lower
        AND (v.v < e.upper OR (e.bin = e.nbins AND v.v <= e.upper))
      GROUP BY e.column_name, e.bin)
SELECT e.column_name, CAST(e.bin AS INTEGER) AS bin, e.lower, e.upper, c.cnt AS count,
  CASE WHEN e.upper > e.lower THEN c.cnt / (e.n * (e.upper - e.lower)) END AS density
FROM e JOIN c ON e.column_name = c.column_name AND e.bin = c.bin
"""


HISTOGRAM_SQL = histogram_sql(_histogram_sql("datamart_rfm", RFM_COLUMNS, RFM_COLUMNS))
HISTOGRAM_SCALED_SQL = histogram_sql(
    " UNION ALL ".join(
        f"SELECT '{z}' AS column_name, {z} AS v FROM ({LOG_STANDARDIZE_RFM_SQL})" for z in RFM_Z
    )
)


def kernel_density_sql(source: str) -> str:
    """DuckDB SQL of the 100-point Gaussian density over ``source(column_name, v)``."""
    return f"""
WITH v AS ({source}),
p AS (SELECT column_name, count(*) AS n, stddev_samp(v) * pow(count(*), -0.2) AS h, min(v) AS lo, max(v) AS hi
      FROM v GROUP BY column_name HAVING stddev_samp(v) > 0),
g AS (SELECT column_name, n, h, i AS point,
        (lo - 3 * h) + (i - 1) * ((hi + 3 * h) - (lo - 3 * h)) / 99 AS x FROM p, range(1, 101) t(i))
SELECT g.column_name, CAST(g.point AS INTEGER) AS point, g.x,
  sum(exp(-0.5 * ((g.x - v.v) / g.h) * ((g.x - v.v) / g.h))) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM g JOIN v ON v.column_name = g.column_name
GROUP BY g.column_name, g.point, g.x, g.n, g.h
"""


KERNEL_DENSITY_RAW_SQL = kernel_density_sql(_histogram_sql("datamart_rfm", RFM_COLUMNS, RFM_COLUMNS))
KERNEL_DENSITY_SQL = kernel_density_sql(
    " UNION ALL ".join(
        f"SELECT '{z}' AS column_name, {z} AS v FROM ({LOG_STANDARDIZE_RFM_SQL})" for z in RFM_Z
    )
)
