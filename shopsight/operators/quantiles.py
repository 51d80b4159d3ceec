"""Exact and approximate quantiles, and global value ranks, without a single hot task.

Spark's exact ``percentile`` aggregate merges every distinct value of a
group into one task, which does not survive a column with hundreds of
millions of distinct values.  ``value_ranks`` instead computes the global
rank of every distinct value with work spread over the cluster:

1. count copies per distinct value (map-side partial aggregation, so a
   value held by a third of all rows shrinks to one row per partition);
2. cut the distinct values into ordered buckets at approximate quantiles
   (``percentile_approx`` keeps a bounded sketch per group);
3. a running sum of copies inside each bucket (a window partitioned by
   bucket, so each task sorts only its own slice);
4. bucket offsets from the per-bucket totals, a table of groups x buckets
   rows that is small by construction and broadcast back.

The per-value counts feed several branches of the plan (bucket bounds,
running sums, totals), so they are checkpointed once to the shared
checkpoint folder; the input is read and shuffled a single time.

Quantiles then read the values sitting at the two ranks around the
interpolation position, so only a handful of rows ever reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsight.sources.storage import checkpoint_lineage

_GROUP = "_qgroup"


def _bucket_count(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return max(1, int(buckets))
    value = df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")
    try:
        return max(1, int(value))
    except ValueError:
        return 200


def _smaller(bounds: str, value: Column, most: int) -> Column:
    """How many of the sorted ``bounds`` (fewer than ``most``) are below ``value``, by binary search."""
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(most.bit_length()))])
    further = lambda n, step: F.when(F.get(F.col(bounds), n + step - 1) < value, n + step).otherwise(n)
    return F.aggregate(steps, F.lit(0), further)


def value_ranks(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    buckets: int | None = None,
) -> DataFrame:
    """Distinct non-null values of ``value`` per group with their global ranks.

    Returns ``(*by, value, copies, rank0, n)`` where ``rank0`` is the 0-based
    position of the value's first copy in the group's ascending order and
    ``n`` the group's count of non-null values.  Ties share one row, so the
    average 1-based rank of a tied value is ``rank0 + (copies + 1) / 2``.
    """
    keys = list(by)
    base = df.where(F.col(value).isNotNull())
    if not keys:
        base = base.withColumn(_GROUP, F.lit(0))
        keys = [_GROUP]
    counts = checkpoint_lineage(base.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("copies")))

    nb = _bucket_count(df, buckets)
    if nb > 1:
        probs = [i / nb for i in range(1, nb)]
        bounds = counts.groupBy(*keys).agg(
            F.percentile_approx(F.col(value), probs, 100 * nb).alias("_bounds")
        )
        counts = counts.join(F.broadcast(bounds), keys).withColumn("_bucket", _smaller("_bounds", F.col(value), nb)).drop("_bounds")
    else:
        counts = counts.withColumn("_bucket", F.lit(0))

    in_bucket = (
        Window.partitionBy(*keys, "_bucket")
        .orderBy(value)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    counts = counts.withColumn("_cum", F.sum("copies").over(in_bucket))

    totals = counts.groupBy(*keys, "_bucket").agg(F.sum("copies").alias("_bt"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys,
        "_bucket",
        F.coalesce(F.sum("_bt").over(before), F.lit(0)).alias("_off"),
        F.sum("_bt").over(Window.partitionBy(*keys)).alias("n"),
    )
    ranked = counts.join(F.broadcast(offsets), [*keys, "_bucket"]).select(
        *keys,
        value,
        "copies",
        (F.col("_off") + F.col("_cum") - F.col("copies")).alias("rank0"),
        "n",
    )
    if keys == [_GROUP]:
        ranked = ranked.drop(_GROUP)
    return ranked


def _long_values(df: DataFrame, cols: Sequence[str], by: Sequence[str]) -> DataFrame:
    casted = df.select(*by, *[F.col(c).cast("double").alias(c) for c in cols])
    return casted.unpivot(list(by), list(cols), "column_name", "value")


def exact_quantiles(
    df: DataFrame,
    cols: Sequence[str],
    probs: Sequence[float],
    by: Sequence[str] = (),
    buckets: int | None = None,
) -> DataFrame:
    """Linearly interpolated quantiles of each column, per group.

    For n non-null values sorted ascending, the quantile at ``p`` sits at
    position ``(n - 1) p``; between two values it is interpolated linearly
    (the rule of ``percentile``, ``quantile_cont`` and pandas' default).
    Returns ``(*by, column_name, p, quantile)``; a group whose column has no
    values gives no rows.
    """
    by = list(by)
    ranked = value_ranks(_long_values(df, cols, by), "value", [*by, "column_name"], buckets)
    targets = F.array(
        *[
            F.struct(
                F.lit(i).alias("pi"),
                F.lit(float(p)).alias("p"),
                F.floor((F.col("n") - 1) * F.lit(float(p))).alias("lo"),
                F.ceil((F.col("n") - 1) * F.lit(float(p))).alias("hi"),
                ((F.col("n") - 1) * F.lit(float(p))).alias("pos"),
            )
            for i, p in enumerate(probs)
        ]
    )

    def covers(r: Column) -> Column:
        return (r >= F.col("rank0")) & (r < F.col("rank0") + F.col("copies"))

    hits = (
        ranked.withColumn("_t", targets)
        .where(F.exists("_t", lambda t: covers(t["lo"]) | covers(t["hi"])))
        .select(*by, "column_name", "value", "rank0", "copies", F.explode("_t").alias("t"))
        .where(covers(F.col("t.lo")) | covers(F.col("t.hi")))
    )
    picked = hits.groupBy(*by, "column_name", F.col("t.pi").alias("pi")).agg(
        F.first("t.p").alias("p"),
        F.first("t.pos").alias("pos"),
        F.first("t.lo").alias("lo"),
        F.first("t.hi").alias("hi"),
        F.max(F.when(covers(F.col("t.lo")), F.col("value"))).alias("v_lo"),
        F.max(F.when(covers(F.col("t.hi")), F.col("value"))).alias("v_hi"),
    )
    quantile = F.when(F.col("lo") == F.col("hi"), F.col("v_lo")).otherwise(
        (F.col("hi") - F.col("pos")) * F.col("v_lo") + (F.col("pos") - F.col("lo")) * F.col("v_hi")
    )
    return picked.select(*by, "column_name", "p", quantile.alias("quantile"))


def approx_quantiles(
    df: DataFrame,
    cols: Sequence[str],
    probs: Sequence[float],
    by: Sequence[str] = (),
    accuracy: int = 10000,
) -> DataFrame:
    """Quantiles from ``percentile_approx``: each is an actual column value whose
    rank is within n / ``accuracy`` of the exact position.  Returns
    ``(*by, column_name, p, quantile)`` like ``exact_quantiles``.
    """
    by = list(by)
    long = _long_values(df, cols, by)
    agg = long.groupBy(*by, "column_name").agg(
        F.percentile_approx("value", [float(p) for p in probs], accuracy).alias("_q")
    )
    return agg.select(
        *by,
        "column_name",
        F.posexplode("_q").alias("pi", "quantile"),
    ).select(
        *by,
        "column_name",
        F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("pi") + 1).alias("p"),
        "quantile",
    )


def collect_quantiles(quantiles: DataFrame, cols: Sequence[str], probs: Sequence[float]) -> dict[str, list[float]]:
    """Bring an ungrouped quantile table (a few rows) to the driver as ``{column: [q...]}``."""
    found: dict[str, dict[float, float]] = {c: {} for c in cols}
    for row in quantiles.collect():
        found[row["column_name"]][row["p"]] = row["quantile"]
    out: dict[str, list[float]] = {}
    for c in cols:
        if len(found[c]) != len(probs):
            raise ValueError(f"column {c!r} has no values to take quantiles of")
        out[c] = [found[c][float(p)] for p in probs]
    return out
