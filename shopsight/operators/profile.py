"""Table profiling as Spark aggregates: the tables behind a data-profile report.

* ``profile_overview`` - rows, columns, missing cells and duplicate rows.
* ``profile_columns`` - per column: type, missing, distinct, range as text,
  moments, exact quartiles, zeros, sample-corrected skewness and kurtosis,
  and text lengths.
* ``profile_top_values`` - the most frequent values per column.
* ``profile_correlations`` - Pearson and Spearman for every numeric pair.
* ``profile_alerts`` - rule flags over the two tables above.

Each is one or two passes: all per-column statistics come from a single
wide aggregate, quartiles and ranks from the distributed rank operator,
and top values keep only the best ten per column inside every map task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopsight.operators.common import join_single_row, spread_keys
from shopsight.operators.quantiles import exact_quantiles, value_ranks

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
TEXT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

DEFAULT_THRESHOLDS = {
    "missing_share": 0.05,
    "zeros_share": 0.10,
    "skewness": 20.0,
    "high_cardinality": 50,
    "correlation": 0.9,
}


def _is_numeric(dt: T.DataType) -> bool:
    return isinstance(dt, NUMERIC)


def _is_time(dt: T.DataType) -> bool:
    return isinstance(dt, (T.TimestampType, T.TimestampNTZType, T.DateType))


def as_text(col: Column, dt: T.DataType) -> Column:
    """A value as report text: numbers plain, times ``yyyy-MM-dd HH:mm:ss``."""
    if _is_time(dt):
        return F.date_format(col, TEXT_TIME_FORMAT)
    return col.cast("string")


def profile_overview(df: DataFrame, key: str | None = None) -> DataFrame:
    """One row: rows, columns, missing cells and shares, duplicate rows.

    With ``key`` (a column whose equal values mark identical rows) the
    duplicates come from a one-column distinct count; otherwise every
    column takes part in the distinct count.
    """
    n_cols = len(df.columns)
    missing = None
    for c in df.columns:
        term = F.sum(F.col(c).isNull().cast("long"))
        missing = term if missing is None else missing + term
    rows = F.count(F.lit(1))
    different = spread_keys(df, key).distinct() if key is not None else df.distinct()
    base = df.agg(rows.alias("rows"), missing.alias("missing_cells"))
    agg = join_single_row(base, different.agg(F.count(F.lit(1)).alias("_distinct")))
    return agg.select(
        "rows",
        F.lit(n_cols).cast("int").alias("columns"),
        F.col("missing_cells").cast("bigint").alias("missing_cells"),
        F.try_divide(F.col("missing_cells").cast("double"), F.col("rows") * F.lit(n_cols)).alias("missing_share"),
        (F.col("rows") - F.col("_distinct")).alias("duplicate_rows"),
        F.try_divide((F.col("rows") - F.col("_distinct")).cast("double"), F.col("rows")).alias("duplicate_share"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column of ``df`` with its profile statistics."""
    fields = df.schema.fields
    numeric = [f.name for f in fields if _is_numeric(f.dataType)]
    structs = []
    for f in fields:
        c = F.col(f.name)
        num = _is_numeric(f.dataType)
        text = isinstance(f.dataType, T.StringType)
        x = c.cast("double")
        structs.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.sum(c.isNull().cast("long")).alias("missing"),
                as_text(F.min(c), f.dataType).alias("min_value"),
                as_text(F.max(c), f.dataType).alias("max_value"),
                (F.avg(x) if num else F.lit(None).cast("double")).alias("mean"),
                (F.stddev_samp(x) if num else F.lit(None).cast("double")).alias("std"),
                (F.sum((c == 0).cast("long")) if num else F.lit(None).cast("long")).alias("zeros"),
                (F.skewness(x) if num else F.lit(None).cast("double")).alias("_g1"),
                (F.kurtosis(x) if num else F.lit(None).cast("double")).alias("_g2"),
                F.count(c).alias("_n"),
                (F.min(F.char_length(c)) if text else F.lit(None).cast("int")).cast("int").alias("min_length"),
                (F.max(F.char_length(c)) if text else F.lit(None).cast("int")).cast("int").alias("max_length"),
            )
        )
    stats = df.agg(F.array(*structs).alias("_p")).select(F.inline("_p"))
    # Each column is counted by a scan of its own: one aggregate over all of
    # them would expand every row once per column.
    distinct = reduce(DataFrame.unionByName, [
        df.agg(F.count_distinct(f.name).alias("distinct")).withColumn("column_name", F.lit(f.name)) for f in fields
    ])
    stats = stats.join(F.broadcast(distinct), "column_name")
    n = F.col("_n").cast("double")
    skew = F.when(n > 2, F.col("_g1") * F.sqrt(n * (n - 1)) / (n - 2))
    kurt = F.when(n > 3, ((n + 1) * F.col("_g2") + 6) * (n - 1) / ((n - 2) * (n - 3)))
    if numeric:
        qs = exact_quantiles(df, numeric, [0.25, 0.5, 0.75])
        wide = (
            qs.groupBy("column_name")
            .pivot("p", [0.25, 0.5, 0.75])
            .agg(F.first("quantile"))
            .select("column_name", F.col("`0.25`").alias("p25"), F.col("`0.5`").alias("p50"),
                    F.col("`0.75`").alias("p75"))
        )
        stats = stats.join(F.broadcast(wide), "column_name", "left")
    else:
        stats = stats.withColumns({p: F.lit(None).cast("double") for p in ("p25", "p50", "p75")})
    return stats.select(
        "column_name", "data_type", "missing", "distinct", "min_value", "max_value", "mean", "std",
        "p25", "p50", "p75", "zeros", skew.alias("skewness"), kurt.alias("kurtosis"),
        "min_length", "max_length",
    )


def profile_top_values(df: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most frequent non-null values per column, ties by text.

    The rank filter is applied inside each map task before the shuffle to
    the final ranking, so each task forwards at most ``n`` values per column.
    """
    # The exact value counts; its display text may be shorter (times are shown in seconds).
    shown = lambda f: F.struct(as_text(F.col(f.name), f.dataType).alias("shown"), F.col(f.name).cast("string").alias("exact"))
    texts = df.select(*[F.when(F.col(f.name).isNotNull(), shown(f)).alias(f.name) for f in df.schema.fields])
    counted = (
        texts.unpivot([], df.columns, "column_name", "value")
        .where(F.col("value").isNotNull())
        .groupBy("column_name", F.col("value.shown").alias("value"), F.col("value.exact").alias("exact"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    ranked = counted.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("column_name").orderBy(F.desc("count"), F.asc("value"), F.asc("exact"))),
    ).where(F.col("rank") <= n)
    rows = df.agg(F.count(F.lit(1)).alias("_rows"))
    return join_single_row(ranked, rows).select(
        "column_name", F.col("rank").cast("int").alias("rank"), "value", "count",
        F.try_divide(F.col("count").cast("double"), F.col("_rows")).alias("share"),
    )


def _pearson(a: Column, b: Column) -> Column:
    both = a.isNotNull() & b.isNotNull()
    x, y = F.when(both, a), F.when(both, b)
    sx, sy = F.stddev_pop(x), F.stddev_pop(y)
    return F.when((sx > 0) & (sy > 0), F.covar_pop(x, y) / (sx * sy))


def profile_correlations(df: DataFrame, cols: Sequence[str], key: str) -> DataFrame:
    """Pearson and Spearman correlation for every pair of ``cols`` in order.

    Spearman is the Pearson correlation of average ranks (ties share their
    mean rank).  Ranks come from the distributed rank operator and meet the
    rows again in a join keyed by (column, value); ``key`` identifies rows.
    """
    cols = list(cols)
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    typed = df.select(key, *[F.col(c).cast("double").alias(c) for c in cols])
    pearson = typed.agg(*[_pearson(F.col(a), F.col(b)).alias(f"{a}|{b}") for a, b in pairs])

    long = typed.unpivot([key], cols, "column_name", "value")
    ranks = value_ranks(long, "value", ["column_name"]).select(
        "column_name", "value", (F.col("rank0") + (F.col("copies") + 1) / 2.0).alias("rank")
    )
    ranked = long.join(ranks, ["column_name", "value"], "left")
    wide = ranked.groupBy(key).pivot("column_name", cols).agg(F.first("rank"))
    spearman = wide.agg(*[_pearson(F.col(a), F.col(b)).alias(f"{a}|{b}") for a, b in pairs])

    def longform(t: DataFrame, name: str) -> DataFrame:
        return t.select(
            F.explode(
                F.array(*[
                    F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"),
                             F.col(f"`{a}|{b}`").alias(name))
                    for a, b in pairs
                ])
            ).alias("_c")
        ).select("_c.*")

    return longform(pearson, "pearson").join(longform(spearman, "spearman"), ["column_a", "column_b"])


def profile_alerts(
    table: str,
    columns: DataFrame,
    overview_rows: DataFrame,
    correlations: DataFrame | None = None,
    thresholds: dict | None = None,
) -> DataFrame:
    """Rule flags per column: ``(table_name, column_name, alert, value)``.

    ``columns`` is a ``profile_columns`` table, ``overview_rows`` a one-row
    table with ``rows``, ``correlations`` a ``profile_correlations`` table.
    """
    th = {**DEFAULT_THRESHOLDS, **(thresholds or {})}
    p = join_single_row(columns, overview_rows.select("rows"))
    non_null = F.col("rows") - F.col("missing")
    rules = [
        ("constant", F.col("distinct") == 1, F.col("distinct").cast("double")),
        ("unique", (F.col("distinct") == non_null) & (non_null > 1), F.col("distinct").cast("double")),
        ("high_cardinality",
         (F.col("data_type") == "string") & (F.col("distinct") >= th["high_cardinality"])
         & (F.col("distinct") < non_null),
         F.col("distinct").cast("double")),
        ("missing", F.try_divide(F.col("missing").cast("double"), F.col("rows")) >= th["missing_share"],
         F.try_divide(F.col("missing").cast("double"), F.col("rows"))),
        ("all_missing", F.col("missing") == F.col("rows"), F.col("missing").cast("double")),
        ("zeros", F.try_divide(F.col("zeros").cast("double"), F.col("rows")) >= th["zeros_share"],
         F.try_divide(F.col("zeros").cast("double"), F.col("rows"))),
        ("skewed", F.abs(F.col("skewness")) >= th["skewness"], F.col("skewness")),
    ]
    flags = p.select(
        "column_name",
        F.explode(
            F.array(*[
                F.struct(F.lit(name).alias("alert"), F.coalesce(cond, F.lit(False)).alias("hit"),
                         val.alias("value"))
                for name, cond, val in rules
            ])
        ).alias("_r"),
    ).where(F.col("_r.hit")).select("column_name", F.col("_r.alert").alias("alert"), F.col("_r.value").alias("value"))
    if correlations is not None:
        corr = correlations.where(
            (F.abs(F.col("spearman")) >= th["correlation"]) | (F.abs(F.col("pearson")) >= th["correlation"])
        ).select(
            F.concat_ws("|", "column_a", "column_b").alias("column_name"),
            F.lit("high_correlation").alias("alert"),
            F.coalesce(F.col("spearman"), F.col("pearson")).alias("value"),
        )
        flags = flags.unionByName(corr)
    return flags.select(F.lit(table).alias("table_name"), "column_name", "alert", "value")
