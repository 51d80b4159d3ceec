"""The raw invoice line export and the clean line table built from it.

The export is delivered dirty: a re-sent batch repeats rows exactly (the
repeat has the same ``index_no``), guest checkouts have no customer and
credit notes carry negative quantities.  Rows with equal ``index_no`` are
identical in every column, so deduplicating on that one key is both exact
and cheap: the shuffle is keyed by a near-unique value and never skews, and
the map-side partial aggregate already removes repeats within a partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopsight.operators.common import spread_keys, spread_rows
from shopsight.sources.storage import checkpoint_lineage

RAW_LINE_SCHEMA = T.StructType(
    [
        T.StructField("index_no", T.LongType()),
        T.StructField("invoice_no", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("invoice_date", T.TimestampNTZType()),
        T.StructField("unit_price", T.DecimalType(12, 2)),
        T.StructField("customer_id", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

#: Keys that may go to every executor, about 200 MB there.
BROADCAST_KEYS = 4_000_000

CLEAN_LINE_COLUMNS = [
    "line_id",
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_ts",
    "unit_price",
    "customer_id",
    "country",
    "loaded_at",
]


def read_invoice_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw line export with its explicit schema (no inference)."""
    return spark.read.schema(RAW_LINE_SCHEMA).parquet(path)


def read_invoice_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read the raw line export as a stream of Parquet files in ``folder``.

    ``file_glob`` keeps only matching file names (for a folder that holds
    other tables too); ``max_files_per_trigger`` caps files per micro-batch.
    """
    reader = spark.readStream.schema(RAW_LINE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def distinct_lines(raw: DataFrame, cols: Sequence[str] = (), key: str = "index_no") -> DataFrame:
    """One row per line: the ``key`` column and ``cols``, repeats dropped.

    Rows that share ``key`` are copies of one row, equal in every column.
    Only the requested columns are shuffled, so the scan reads just those.
    """
    wanted = [key] + [c for c in cols if c != key]
    return raw.select(*wanted).distinct()


def without_repeats(df: DataFrame, key: str = "index_no", compared: Sequence[str] = ()) -> DataFrame:
    """One row per ``key``, or per ``key`` and ``compared`` columns, for wide rows of which few are repeated.

    Only the keys are shuffled to find those that occur more than once.  Rows
    with another key stay where they are, and repeats are dropped among the
    rest.  Too many repeated keys to send to every executor, and rows without
    a key, take the plain way.
    """
    repeated = spread_keys(df, key).groupBy(key).count().where("count > 1").select(key)
    repeated = checkpoint_lineage(repeated)
    if repeated.count() > BROADCAST_KEYS:
        return spread_rows(df, key, *compared).dropDuplicates([key, *compared])
    known = F.broadcast(repeated)
    again = df.join(known, key, "left_semi").unionByName(df.where(F.col(key).isNull()))
    once = df.where(F.col(key).isNotNull()).join(known, key, "left_anti")
    return once.unionByName(spread_rows(again, key, *compared).dropDuplicates([key, *compared])).select(df.columns)


def to_clean_lines(raw: DataFrame) -> DataFrame:
    """Rename raw columns to the clean line schema; no rows are changed."""
    return raw.select(
        F.col("index_no").alias("line_id"),
        "invoice_no",
        "stock_code",
        "description",
        "quantity",
        F.col("invoice_date").alias("invoice_ts"),
        "unit_price",
        "customer_id",
        "country",
        "loaded_at",
    )


def clean_invoice_lines(raw: DataFrame) -> DataFrame:
    """The clean line table: one row per distinct line, text kept as stored.

    Guest lines, cancellations and zero or negative prices are kept; only
    exact repeats go.  The row count equals the number of distinct
    ``index_no`` values.
    """
    return to_clean_lines(without_repeats(raw))


def customer_lines(raw: DataFrame, cols: Sequence[str] = ()) -> DataFrame:
    """Distinct lines of known customers only (guest lines filtered at the scan)."""
    wanted = ["customer_id"] + [c for c in cols if c != "customer_id"]
    return distinct_lines(raw.where(F.col("customer_id").isNotNull()), wanted)
