"""Seeded sampling with replacement that gives the same rows on any cluster.

``DataFrame.sample(withReplacement=True)`` draws a Poisson number of copies
per row from a per-partition random stream: the sample size varies and the
rows depend on how the input is partitioned.  Here the sample has exactly
``m = round(fraction x n)`` rows, each an independent uniform draw over the
rows, and the result depends only on the seed and the data:

1. every row goes to one of 20,000 cells by a hash of its key, and the
   rows per cell are counted, which also tells how many rows there are;
   neighbouring cells form the buckets (one small table: a row per bucket);
2. how many of the m draws land in each bucket is one multinomial draw
   with the bucket sizes as weights, made with a seeded generator on that
   small table - m iid uniform draws over all rows split across buckets
   exactly so;
3. inside a bucket, draw ``j`` picks the row numbered
   ``xxhash64(seed, bucket, j) mod size`` in key order, and the draws meet
   the numbered rows in an ordinary shuffle join.

The number of buckets grows with the row count (about a million rows per
bucket at most), so numbering rows inside a bucket never needs a task
larger than that, and no step holds all rows in one task or on the driver.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 50_000
MOST_BUCKETS = 20_000


def sample_size(n: int, fraction: float) -> int:
    """``round(fraction x n)`` with ties to even."""
    return int(round(fraction * n))


def _bucket_count(n: int) -> int:
    """Buckets for ``n`` rows: about 50,000 rows each, and at most 20,000 buckets."""
    return max(1, math.ceil(n / max(ROWS_PER_BUCKET, math.ceil(n / MOST_BUCKETS))))


def sample_with_replacement(df: DataFrame, key: str, fraction: float = 0.2, seed: int = 1) -> DataFrame:
    """Exactly ``round(fraction x n)`` independent uniform draws of the rows of ``df``.

    ``key`` must identify a row; rows may be drawn several times or not at all.
    """
    spark = df.sparkSession
    cell = F.pmod(F.xxhash64(F.lit(int(seed)), F.col(key)), F.lit(MOST_BUCKETS))
    cells = df.groupBy(cell.alias("cell")).agg(F.count(F.lit(1)).alias("size")).toPandas()
    n = int(cells["size"].sum())
    m = sample_size(n, fraction)
    if m == 0:
        return df.limit(0)
    buckets = _bucket_count(n)
    tagged = df.withColumn("_bucket", F.floor(cell * buckets / MOST_BUCKETS).cast("int"))
    sizes = sorted(cells.groupby(cells["cell"] * buckets // MOST_BUCKETS)["size"].sum().items())
    rng = np.random.default_rng([int(seed), 0x5A4D])
    weights = np.array([s for _, s in sizes], dtype=float)
    per_bucket = rng.multinomial(m, weights / weights.sum())
    plan = spark.createDataFrame(
        [(int(b), int(s), int(k)) for (b, s), k in zip(sizes, per_bucket) if k > 0],
        "_bucket int, _size long, _draws long",
    )
    draws = plan.select(
        "_bucket", "_size", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_draws"))).alias("_j")
    ).select(
        "_bucket",
        F.pmod(F.xxhash64(F.lit(int(seed)), F.col("_bucket"), F.col("_j")), F.col("_size")).alias("_row"),
    )
    numbered = tagged.withColumn(
        "_row", (F.row_number().over(Window.partitionBy("_bucket").orderBy(key)) - 1).cast("long")
    )
    return draws.join(numbered, ["_bucket", "_row"]).drop("_bucket", "_row")
