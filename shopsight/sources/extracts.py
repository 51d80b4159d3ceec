"""Per-customer feature extracts (RFM and RFM plus tenure).

The extracts arrive as files from another system.  Clustering logs every
attribute, so a row whose attribute is null, zero or negative cannot be
used; the loaders split such rows into a quarantine that names the failing
columns instead of letting a log silently turn them into nulls.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopsight.functions.numeric import log_guard_reasons

RFM_COLUMNS = ["recency", "frequency", "monetary_value"]
RFMT_COLUMNS = ["recency", "frequency", "monetary_value", "tenure"]

RFM_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("recency", T.LongType()),
        T.StructField("frequency", T.LongType()),
        T.StructField("monetary_value", T.DoubleType()),
    ]
)

RFMT_SCHEMA = T.StructType(RFM_SCHEMA.fields + [T.StructField("tenure", T.LongType())])


def read_rfm(spark: SparkSession, path: str) -> DataFrame:
    """Read the RFM extract with its explicit schema."""
    return spark.read.schema(RFM_SCHEMA).parquet(path)


def read_rfmt(spark: SparkSession, path: str) -> DataFrame:
    """Read the RFM plus tenure extract with its explicit schema."""
    return spark.read.schema(RFMT_SCHEMA).parquet(path)


def _files_by_header(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """Column names of the CSV files at ``path``, each with the files that have them in this order."""
    lines = spark.read.text(path).where("_metadata.file_block_start = 0")
    place = F.monotonically_increasing_id()
    first = lines.select("value", F.col("_metadata.file_path").alias("file"), place.alias("place"))
    found: dict[tuple[str, ...], list[str]] = {}
    for row in first.groupBy("file").agg(F.min_by("value", "place").alias("header")).collect():
        names = tuple(next(csv.reader([row["header"]]), []))
        # File names come as URIs, with escapes that the reader doesn't expect.
        found.setdefault(names, []).append(unquote(row["file"]))
    return found


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV files with a header row into the columns of ``schema``, found by name.

    Each file's own header counts, so files may have their columns in
    different orders.  A file without one of the columns, or a value that
    doesn't fit its type, is an error and never a silent null.  Empty fields
    are null, and without any file content there are no rows.
    """

    def typed(f: T.StructField) -> F.Column:
        value = F.col(f"`{f.name}`").try_cast(f.dataType)
        problem = F.concat(F.lit(f"{f.name} is no {f.dataType.simpleString()}: "), F.col(f"`{f.name}`"))
        unreadable = value.isNull() & F.col(f"`{f.name}`").isNotNull()
        return F.when(unreadable, F.raise_error(problem).cast(f.dataType)).otherwise(value).alias(f.name)

    rows = spark.createDataFrame([], schema)
    reader = spark.read.option("header", "true").option("enforceSchema", "false").option("mode", "FAILFAST")
    for names, files in _files_by_header(spark, path).items():
        if missing := [f.name for f in schema.fields if f.name not in names]:
            raise ValueError(f"{files[0]} has no column {', '.join(missing)}")
        texts = reader.schema(T.StructType([T.StructField(n, T.StringType()) for n in names])).csv(files)
        rows = rows.union(texts.select(*[typed(f) for f in schema.fields]))
    return rows


def load_csv_extracts(spark: SparkSession, rfm_path: str, rfmt_path: str) -> DataFrame:
    """Both per-customer CSV extracts in one typed table; ``extract`` names the one a row came from."""
    rfm = read_csv(spark, rfm_path, RFM_SCHEMA).withColumn("tenure", F.lit(None).cast("long"))
    rfmt = read_csv(spark, rfmt_path, RFMT_SCHEMA)
    columns = [f.name for f in RFMT_SCHEMA.fields]
    return rfm.select(F.lit("datamart_rfm").alias("extract"), *columns).union(
        rfmt.select(F.lit("datamart_rfmt").alias("extract"), *columns)
    )


def with_bad_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Add ``bad_columns``: the attributes that are null or not positive."""
    return df.withColumn("bad_columns", log_guard_reasons(cols))


def loggable_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows whose attributes are all non-null and greater than 0."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & (F.col(c) > 0)
    return df.where(cond)


def invalid_rows(df: DataFrame, cols: Sequence[str], source: str, key: str = "customer_id") -> DataFrame:
    """Rows that cannot be logged: ``(source, key, bad_columns)``."""
    return (
        with_bad_columns(df, cols)
        .where(F.size("bad_columns") > 0)
        .select(F.lit(source).alias("source"), key, "bad_columns")
    )
