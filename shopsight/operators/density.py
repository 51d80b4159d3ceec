"""Distribution tables behind histograms and density curves.

* ``histogram`` - equal-width bins over [min, max] per column, with the
  Freedman-Diaconis width 2 x IQR x n^(-1/3) (at most 50 bins), counts and
  densities; empty bins are kept so a chart gets every bar.
* ``kernel_density`` - a Gaussian kernel density on a 100-point grid from
  min - 3h to max + 3h, with Scott's bandwidth h = s x n^(-1/5).

Both first compute a few parameters per column (one aggregate, plus exact
quartiles for the histogram) and then make one pass over the values.
In the density pass every task adds up the whole grid over its own rows, so
only one row per column, grid point and task is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.operators.quantiles import exact_quantiles

MAX_BINS = 50
GRID_POINTS = 100


def histogram_bins(n: int, lo: float, hi: float, p25: float, p75: float, max_bins: int = MAX_BINS) -> int:
    """Number of Freedman-Diaconis bins for one column (1 if constant)."""
    if hi == lo:
        return 1
    width = 2.0 * (p75 - p25) * n ** (-1.0 / 3.0)
    if width <= 0:
        return max_bins
    return max(1, min(max_bins, math.ceil((hi - lo) / width)))


def _bin_expr(value, edges: list[float]):
    """1 + number of inner edges at or below the value (bins closed on the left)."""
    inner = F.array(*[F.lit(float(v)) for v in edges[1:-1]])
    return F.when(value.isNotNull(), F.lit(1) + F.size(F.filter(inner, lambda x: x <= value)))


def histogram(df: DataFrame, cols: Sequence[str], names: Sequence[str] | None = None,
              max_bins: int = MAX_BINS) -> DataFrame:
    """``(column_name, bin, lower, upper, count, density)`` per column and bin."""
    names = list(names) if names else list(cols)
    spark = df.sparkSession
    counts = df.agg(*[F.count(F.col(c)).alias(c) for c in cols]).first()
    qs = exact_quantiles(df, cols, [0.0, 0.25, 0.75, 1.0]).collect()
    q = {(r["column_name"], r["p"]): r["quantile"] for r in qs}
    edges: dict[str, list[float]] = {}
    for c in cols:
        n = int(counts[c])
        if n == 0:
            continue
        lo, hi = q[(c, 0.0)], q[(c, 1.0)]
        b = histogram_bins(n, lo, hi, q[(c, 0.25)], q[(c, 0.75)], max_bins)
        w = (hi - lo) / b
        edges[c] = [lo + i * w for i in range(b)] + [hi]
    if not edges:
        return spark.createDataFrame([], "column_name string, bin int, lower double, upper double, "
                                         "count bigint, density double")
    bins = {c: _bin_expr(F.col(c).cast("double"), e) for c, e in edges.items()}
    binned = df.select(*[bins[c].cast("int").alias(c) for c in edges])
    tallies = (
        binned.unpivot([], list(edges), "column_name", "bin")
        .where(F.col("bin").isNotNull())
        .groupBy("column_name", "bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    grid = [
        (c, i + 1, float(e[i]), float(e[i + 1]), int(counts[c]))
        for c, e in edges.items()
        for i in range(len(e) - 1)
    ]
    grid_df = spark.createDataFrame(
        grid, "column_name string, bin int, lower double, upper double, _n bigint"
    )
    out = grid_df.join(F.broadcast(tallies), ["column_name", "bin"], "left").select(
        "column_name",
        "bin",
        "lower",
        "upper",
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        F.when(
            F.col("upper") > F.col("lower"),
            F.coalesce(F.col("count"), F.lit(0)) / (F.col("_n") * (F.col("upper") - F.col("lower"))),
        ).alias("density"),
    )
    rename = dict(zip(cols, names))
    return out.withColumn("column_name", F.coalesce(*[
        F.when(F.col("column_name") == c, F.lit(n)) for c, n in rename.items()
    ], F.col("column_name")))


def kernel_density(df: DataFrame, cols: Sequence[str], names: Sequence[str] | None = None,
                   points: int = GRID_POINTS) -> DataFrame:
    """``(column_name, point, x, density)``: Gaussian KDE on an evenly spaced grid."""
    names = list(names) if names else list(cols)
    stats = df.agg(
        *[
            F.struct(
                F.count(F.col(c)).alias("n"),
                F.stddev_samp(F.col(c).cast("double")).alias("s"),
                F.min(F.col(c).cast("double")).alias("lo"),
                F.max(F.col(c).cast("double")).alias("hi"),
            ).alias(c)
            for c in cols
        ]
    ).first()
    grids = []
    for c, name in zip(cols, names):
        st = stats[c]
        n, s = int(st["n"]), st["s"]
        if n == 0 or s is None or s == 0 or math.isnan(s):
            continue
        h = s * n ** (-1.0 / 5.0)
        lo, hi = st["lo"] - 3 * h, st["hi"] + 3 * h
        x = lo + np.arange(points) * ((hi - lo) / (points - 1))
        grids.append((c, name, x, h, n * h * math.sqrt(2 * math.pi)))
    schema = "column_name string, point int, x double, density double"
    if not grids:
        return df.sparkSession.createDataFrame([], schema)

    def curves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(grids), points))
        for batch in batches:
            for k, (_, _, x, h, _) in enumerate(grids):
                values, copies = np.unique(batch.column(k).drop_null().to_numpy(), return_counts=True)
                sums[k] += copies @ np.exp(-0.5 * ((x - values[:, None]) / h) ** 2)
        for (_, name, x, _, norm), total in zip(grids, sums):
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * points), pa.array(np.arange(1, points + 1, dtype=np.int32)), pa.array(x), pa.array(total / norm)],
                ["column_name", "point", "x", "density"],
            )

    values = df.select(*[F.col(g[0]).cast("double") for g in grids])
    parts = values.mapInArrow(curves, schema)
    return parts.groupBy("column_name", "point", "x").agg(F.sum("density").alias("density"))
