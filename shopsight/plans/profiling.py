"""Profile reports of the raw line table and the RFM plus tenure extract.

The profile tables are written to a folder in Parquet (one sub-folder per
table) so a report or notebook can render them later; the jobs return the
written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopsight.operators.profile import (
    profile_alerts,
    profile_columns,
    profile_correlations,
    profile_overview,
    profile_top_values,
)
from shopsight.sources.extracts import RFMT_COLUMNS, read_rfmt
from shopsight.sources.invoices import read_invoice_lines
from shopsight.sources.storage import run_dir, table_path, write_table


def write_profile(tables: dict[str, DataFrame], path: str, fmt: str = "parquet") -> dict[str, str]:
    """Write each profile table to ``<path>/<name>`` (replacing earlier runs)."""
    written = {}
    for name, df in tables.items():
        write_table(df, f"{path}/{name}", fmt=fmt)
        written[name] = f"{path}/{name}"
    return written


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_invoice_lines(spark, table_path(data_dir, "invoice_lines"))


def _written(spark: SparkSession, name: str, df: DataFrame, out_dir: str | None) -> DataFrame:
    out = out_dir or run_dir(spark, "profile")
    path = write_profile({name: df}, out)[name]
    return spark.read.parquet(path)


def profile_overview_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows, columns, missing cells and duplicate rows of the raw line table.

    Rows with equal ``index_no`` are identical, so duplicates are counted on
    that one column.
    """
    return _written(spark, "overview", profile_overview(_lines(spark, data_dir), key="index_no"), out_dir)


def profile_columns_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-column profile of the raw line table."""
    return _written(spark, "columns", profile_columns(_lines(spark, data_dir)), out_dir)


def profile_top_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent values of every column of the raw line table."""
    return profile_top_values(_lines(spark, data_dir))


def profile_correlations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson and Spearman correlations of the RFMT extract's attributes."""
    rfmt = read_rfmt(spark, table_path(data_dir, "datamart_rfmt"))
    return profile_correlations(rfmt, RFMT_COLUMNS, "customer_id")


def profile_alerts_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Alerts for the raw line table and the RFMT extract, written with the profile."""
    out = out_dir or run_dir(spark, "profile_alerts")
    lines = _lines(spark, data_dir)
    rfmt = read_rfmt(spark, table_path(data_dir, "datamart_rfmt"))
    tables = {
        "lines_columns": profile_columns(lines),
        "lines_overview": profile_overview(lines, key="index_no"),
        "rfmt_columns": profile_columns(rfmt),
        "rfmt_overview": profile_overview(rfmt, key="customer_id"),
        "rfmt_correlations": profile_correlations(rfmt, RFMT_COLUMNS, "customer_id"),
    }
    paths = write_profile(tables, out)
    read = {k: spark.read.parquet(v) for k, v in paths.items()}
    alerts = profile_alerts("invoice_lines", read["lines_columns"], read["lines_overview"]).unionByName(
        profile_alerts("datamart_rfmt", read["rfmt_columns"], read["rfmt_overview"], read["rfmt_correlations"])
    )
    return _written(spark, "alerts", alerts, out)


# ------------------------------------------------------------ reference SQL
# DuckDB SQL over the same tables, used by the tests to check the jobs above.
_LINE_COLUMNS = ["index_no", "invoice_no", "stock_code", "description", "quantity", "invoice_date",
                 "unit_price", "customer_id", "country", "loaded_at"]
_NUMERIC = {"index_no", "quantity", "unit_price", "customer_id"}
_TYPES = {"index_no": "bigint", "invoice_no": "string", "stock_code": "string", "description": "string",
          "quantity": "int", "invoice_date": "timestamp_ntz", "unit_price": "decimal(12,2)",
          "customer_id": "bigint", "country": "string", "loaded_at": "timestamp_ntz"}

PROFILE_OVERVIEW_SQL = """
SELECT count(*) AS rows, CAST(10 AS INTEGER) AS columns,
  CAST(""" + " + ".join(f"count(*) - count({c})" for c in _LINE_COLUMNS) + """ AS BIGINT) AS missing_cells,
  CAST(""" + " + ".join(f"count(*) - count({c})" for c in _LINE_COLUMNS) + """ AS DOUBLE) / (count(*) * 10)
    AS missing_share,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM invoice_lines)) AS duplicate_rows,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM invoice_lines)) AS DOUBLE) / count(*)
    AS duplicate_share
FROM invoice_lines
"""


def _column_profile_sql(c: str) -> str:
    dt = _TYPES[c]
    if dt == "timestamp_ntz":
        mn, mx = f"strftime(min({c}), '%Y-%m-%d %H:%M:%S')", f"strftime(max({c}), '%Y-%m-%d %H:%M:%S')"
    else:
        mn, mx = f"CAST(min({c}) AS VARCHAR)", f"CAST(max({c}) AS VARCHAR)"
    if c in _NUMERIC:
        x = f"CAST({c} AS DOUBLE)"
        num = (f"avg({x}) AS mean, stddev_samp({x}) AS std, quantile_cont({x}, 0.25) AS p25, "
               f"quantile_cont({x}, 0.5) AS p50, quantile_cont({x}, 0.75) AS p75, "
               f"count(*) FILTER (WHERE {c} = 0) AS zeros, skewness({x}) AS skewness, kurtosis({x}) AS kurtosis")
    else:
        num = ("CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(NULL AS DOUBLE) AS p25, "
               "CAST(NULL AS DOUBLE) AS p50, CAST(NULL AS DOUBLE) AS p75, CAST(NULL AS BIGINT) AS zeros, "
               "CAST(NULL AS DOUBLE) AS skewness, CAST(NULL AS DOUBLE) AS kurtosis")
    if dt == "string":
        lens = f"CAST(min(length({c})) AS INTEGER) AS min_length, CAST(max(length({c})) AS INTEGER) AS max_length"
    else:
        lens = "CAST(NULL AS INTEGER) AS min_length, CAST(NULL AS INTEGER) AS max_length"
    return (f"SELECT '{c}' AS column_name, '{dt}' AS data_type, count(*) - count({c}) AS missing, "
            f"count(DISTINCT {c}) AS distinct, {mn} AS min_value, {mx} AS max_value, {num}, {lens} "
            f"FROM invoice_lines")


PROFILE_COLUMNS_SQL = "\nUNION ALL\n".join(_column_profile_sql(c) for c in _LINE_COLUMNS)


def _top_values_sql(c: str) -> str:
    text = (f"strftime({c}, '%Y-%m-%d %H:%M:%S')" if _TYPES[c] == "timestamp_ntz" else f"CAST({c} AS VARCHAR)")
    return f"SELECT '{c}' AS column_name, {text} AS value FROM invoice_lines"


PROFILE_TOP_VALUES_SQL = f"""
WITH v AS ({" UNION ALL ".join(_top_values_sql(c) for c in _LINE_COLUMNS)}),
c AS (SELECT column_name, value, count(*) AS count FROM v WHERE value IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value COLLATE "C" ASC) AS rank
      FROM c)
SELECT column_name, CAST(rank AS INTEGER) AS rank, value, count,
  CAST(count AS DOUBLE) / (SELECT count(*) FROM invoice_lines) AS share
FROM r WHERE rank <= 10
"""

_PAIRS = [(a, b) for i, a in enumerate(RFMT_COLUMNS) for b in RFMT_COLUMNS[i + 1:]]
PROFILE_CORRELATIONS_SQL = f"""
WITH r AS (SELECT *, {", ".join(f"rank() OVER (ORDER BY {c}) + (count(*) OVER (PARTITION BY {c}) - 1) / 2.0 AS r_{c}"
                                 for c in RFMT_COLUMNS)} FROM datamart_rfmt)
""" + " UNION ALL ".join(
    f"SELECT '{a}' AS column_a, '{b}' AS column_b, corr(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE)) AS pearson, "
    f"corr(r_{a}, r_{b}) AS spearman FROM r"
    for a, b in _PAIRS
)
