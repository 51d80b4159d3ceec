"""Reports on products: a catalogue, what is bought together, and which sale a return reverses."""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsight.functions.dates import MICROS_PER_DAY
from shopsight.functions.numeric import starts_with_c
from shopsight.operators.itemsets import frequent_sets
from shopsight.sources.invoices import distinct_lines, read_invoice_lines
from shopsight.sources.storage import table_path


def product_catalogue(raw: DataFrame) -> DataFrame:
    """One row per stock code: its usual description and price, and when it was sold.

    ``description`` is the most frequent one, ``usual_price`` the most
    frequent price above 0; ties go to the smallest.  ``names`` counts the
    descriptions that differ in more than case and white space, so more than
    1 means that a code was used for different products.  Blank descriptions
    don't count.  ``first_sold`` and ``last_sold`` leave out credit notes and
    lines without a positive quantity.

    Lines are first counted per code, description and price.  What follows
    reads these few rows, so a code on a third of all lines costs no more.
    """
    lines = distinct_lines(raw, ["stock_code", "description", "unit_price", "invoice_date", "quantity", "invoice_no"])
    sold = F.when((F.col("quantity") > 0) & ~starts_with_c(), F.to_date("invoice_date"))
    kinds = lines.groupBy("stock_code", "description", "unit_price").agg(
        F.count(F.lit(1)).alias("n"), F.min(sold).alias("first"), F.max(sold).alias("last")
    )
    total = lambda *cols: F.sum("n").over(Window.partitionBy("stock_code", *cols))
    kinds = kinds.withColumns({"text_n": total("description"), "price_n": total("unit_price")})
    name = F.trim(F.regexp_replace(F.lower("description"), r"(?U)\s+", " "))
    named = F.col("description").isNotNull() & (name != "")
    return kinds.groupBy("stock_code").agg(
        F.min(F.when(named, F.struct(-F.col("text_n"), "description")))["description"].alias("description"),
        F.count_distinct(F.when(named, name)).alias("names"),
        F.min(F.when(F.col("unit_price") > 0, F.struct(-F.col("price_n"), "unit_price")))["unit_price"].alias("usual_price"),
        F.min("first").alias("first_sold"),
        F.max("last").alias("last_sold"),
        F.sum("n").alias("lines"),
    )


def basket_rules(raw: DataFrame, percent: int = 1, confidence: float = 0.5) -> DataFrame:
    """Products bought together: "who buys these codes also buys that one".

    A basket is the set of stock codes that one invoice sells; credit notes
    and lines without a positive quantity are left out.  A rule is kept if at
    least ``percent`` % of the baskets hold all its codes, and at least the
    share ``confidence`` of those with the antecedent hold the consequent.
    No baskets give no rows.
    """
    bought = raw.where(~starts_with_c() & (F.col("quantity") > 0) & F.col("stock_code").isNotNull())
    baskets = bought.groupBy("invoice_no").agg(F.collect_set("stock_code").alias("items"))
    n, held = frequent_sets(baskets, percent)
    rules = []
    for items, count in held.items():
        for i, consequent in enumerate(items if len(items) > 1 else ()):
            antecedent = items[:i] + items[i + 1 :]
            share = count / held[antecedent]
            if share >= confidence:
                rules.append((list(antecedent), consequent, count, count / n, share, share / (held[consequent,] / n)))
    return raw.sparkSession.createDataFrame(
        rules, "antecedent array<string>, consequent string, baskets long, support double, confidence double, lift double"
    )


def _matched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Match the returns of a sorted partition; only purchases with units left are remembered.

    They are kept by the units left, latest first, so a return looks at one
    purchase per number of units and not at all that are open.
    """
    key, left, seen = None, {}, 0
    for batch in batches:
        found = []
        for row in batch.itertuples(index=False):
            if (row.customer_id, row.stock_code) != key:
                key, left = (row.customer_id, row.stock_code), {}
            if not row.returned:
                seen += 1
                heappush(left.setdefault(row.units, []), (-seen, row.index_no, row.at))
                continue
            units = min((n for n in left if n >= row.units), key=lambda n: left[n][0], default=None)
            line = days = None
            if units is not None:
                purchase = heappop(left[units])
                if not left[units]:
                    del left[units]
                if units > row.units:
                    heappush(left.setdefault(units - row.units, []), purchase)
                line, days = purchase[1], (row.at - purchase[2]) // MICROS_PER_DAY
            found.append((row.index_no, row.customer_id, row.stock_code, row.units, line, days))
        names = ["cancel_line_id", "customer_id", "stock_code", "units", "purchase_line_id", "days_between"]
        yield pd.DataFrame(found, columns=names).astype({"purchase_line_id": "Int64", "days_between": "Int64"})


def match_cancellations(raw: DataFrame) -> DataFrame:
    """The purchase line that each cancellation line reverses.

    In order of time, each cancellation takes its units from the customer's
    latest earlier purchase of the same stock code that has enough left.
    Without such a purchase, and for guests, ``purchase_line_id`` and
    ``days_between`` are null.

    Each match depends on those before it, so a customer's lines of one stock
    code are read in order by one task, as a stream.  Purchases of codes that
    the customer never returned are left out before the shuffle by key.
    """
    lines = distinct_lines(raw, ["invoice_no", "customer_id", "stock_code", "quantity", "invoice_date"])
    lines = lines.where((starts_with_c() & (F.col("quantity") < 0)) | (~starts_with_c() & (F.col("quantity") > 0)))
    lines = lines.select(
        "index_no", "customer_id", "stock_code", starts_with_c().alias("returned"),
        F.abs(F.col("quantity").cast("long")).alias("units"),
        F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("invoice_date")).alias("at"),
    )
    key = ["customer_id", "stock_code"]
    returns = lines.where("returned")
    sales = lines.where("not returned").join(returns.select(*key).distinct(), key, "left_semi").select(lines.columns)
    ordered = returns.where("customer_id is not null").union(sales).repartition(*key)
    ordered = ordered.sortWithinPartitions(*key, "at", "returned", "index_no")
    matched = ordered.mapInPandas(
        _matched,
        "cancel_line_id long, customer_id long, stock_code string, units long, purchase_line_id long, days_between long",
    )
    nothing = F.lit(None).cast("long")
    guests = returns.where("customer_id is null").select("index_no", *key, "units", nothing, nothing)
    return matched.union(guests)


# ---------------------------------------------------------------- jobs
def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_invoice_lines(spark, table_path(data_dir, "invoice_lines"))


def product_catalogue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product table that the line export lacks."""
    return product_catalogue(_lines(spark, data_dir))


def basket_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Association rules over all invoices, for cross-selling."""
    return basket_rules(_lines(spark, data_dir))


def match_cancellations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancellation lines with the purchase lines they reverse."""
    return match_cancellations(_lines(spark, data_dir))


# ------------------------------------------------------------ reference SQL
# DuckDB SQL over the same tables, used by the tests to check the jobs above.
PRODUCT_CATALOGUE_SQL = r"""
WITH l AS (SELECT DISTINCT * FROM invoice_lines),
d AS (SELECT stock_code, description, count(*) AS n,
        trim(regexp_replace(lower(description), '[\s\p{Z}]+', ' ', 'g')) AS name
      FROM l WHERE description IS NOT NULL GROUP BY stock_code, description),
t AS (SELECT stock_code, first(description ORDER BY n DESC, description) AS description, count(DISTINCT name) AS names
      FROM d WHERE name <> '' GROUP BY stock_code),
p AS (SELECT stock_code, unit_price, count(*) AS n FROM l WHERE unit_price > 0 GROUP BY stock_code, unit_price),
u AS (SELECT stock_code, first(unit_price ORDER BY n DESC, unit_price) AS usual_price FROM p GROUP BY stock_code),
s AS (SELECT stock_code, count(*) AS lines,
        min(CAST(invoice_date AS DATE)) FILTER (WHERE quantity > 0 AND invoice_no NOT LIKE 'C%') AS first_sold,
        max(CAST(invoice_date AS DATE)) FILTER (WHERE quantity > 0 AND invoice_no NOT LIKE 'C%') AS last_sold
      FROM l GROUP BY stock_code)
SELECT s.stock_code, t.description, coalesce(t.names, 0) AS names, u.usual_price, first_sold, last_sold, lines
FROM s LEFT JOIN t ON s.stock_code = t.stock_code LEFT JOIN u ON s.stock_code = u.stock_code
"""
