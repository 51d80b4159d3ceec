"""Equal-frequency (quantile) bins with right-closed edges.

Edges are the minimum, the interpolated quantiles at 1/q ... (q-1)/q and the
maximum.  A value's bin is 1 + the number of inner edges strictly below it,
so bins are closed on the right, the minimum lands in bin 1, tied values
share a bin and null stays null.  Repeated edges make bins ambiguous and are
an error (or, per group, drop that group).  ``ntile`` would split ties and a
left-closed bucketizer would move values sitting on an edge up a bin, which
is why neither is used.

The input is checkpointed once (it feeds both the edge computation and the
scoring), edges are computed as a small table (one row per group) and
joined back with a broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsight.operators.common import join_single_row
from shopsight.operators.quantiles import approx_quantiles, exact_quantiles
from shopsight.sources.storage import checkpoint_lineage


def edge_probs(q: int) -> list[float]:
    """Probabilities 0, 1/q, ..., 1 of the q + 1 edges."""
    return [i / q for i in range(q + 1)]


def edges_table(
    df: DataFrame,
    cols: Sequence[str],
    q: int,
    by: Sequence[str] = (),
    method: str = "exact",
    accuracy: int = 10000,
) -> DataFrame:
    """One row per group with an ``<col>_edges`` array of q + 1 edges per column.

    ``method="approx"`` takes the inner edges from ``percentile_approx``
    (each an actual value within n / accuracy ranks of the exact position)
    and the outer edges from exact ``min`` / ``max``.
    """
    by = list(by)
    probs = edge_probs(q)
    if method == "exact":
        qs = exact_quantiles(df, cols, probs, by)
    elif method == "approx":
        inner = approx_quantiles(df, cols, probs[1:-1], by, accuracy)
        outer = (
            df.select(*by, *[F.col(c).cast("double").alias(c) for c in cols])
            .unpivot(by, list(cols), "column_name", "value")
            .groupBy(*by, "column_name")
            .agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
        )
        outer = outer.select(
            *by,
            "column_name",
            F.explode(
                F.array(
                    F.struct(F.lit(0.0).alias("p"), F.col("lo").alias("quantile")),
                    F.struct(F.lit(1.0).alias("p"), F.col("hi").alias("quantile")),
                )
            ).alias("e"),
        ).select(*by, "column_name", "e.p", "e.quantile")
        qs = inner.unionByName(outer)
    else:
        raise ValueError(f"unknown quantile method {method!r}")
    per_col = qs.groupBy(*by, "column_name").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("p", "quantile"))), lambda s: s["quantile"]).alias(
            "edges"
        )
    )
    return (
        per_col.groupBy(*by)
        .pivot("column_name", list(cols))
        .agg(F.first("edges"))
        .select(*by, *[F.col(c).alias(f"{c}_edges") for c in cols])
    )


def bin_of(value: Column, edges: Column, q: int) -> Column:
    """1 + number of inner edges strictly below ``value``; null stays null."""
    inner = F.slice(edges, 2, q - 1)
    return F.when(value.isNull() | edges.isNull(), F.lit(None).cast("int")).otherwise(
        (F.lit(1) + F.size(F.filter(inner, lambda e: e < value))).cast("int")
    )


def edges_repeat(edges: Column) -> Column:
    """True when two edges of the array are equal."""
    return F.size(F.array_distinct(edges)) < F.size(edges)


def attach_edges(df: DataFrame, edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Put each group's edge arrays on its rows (broadcast: one row per group)."""
    by = list(by)
    if by:
        return df.join(F.broadcast(edges), by, "left")
    return join_single_row(df, edges)


def quantile_bins(
    df: DataFrame,
    cols: Sequence[str],
    q: int = 3,
    by: Sequence[str] = (),
    method: str = "exact",
    on_repeated_edges: str = "raise",
    suffix: str = "_bin",
) -> DataFrame:
    """Add ``<col><suffix>`` bins for each column of ``cols``.

    ``on_repeated_edges="raise"`` fails the query when a column's edges
    repeat; ``"drop"`` leaves out the rows of every group whose edges repeat.
    """
    by = list(by)
    df = checkpoint_lineage(df)
    edges = edges_table(df, cols, q, by, method)
    joined = attach_edges(df, edges, by)
    repeated = F.lit(False)
    for c in cols:
        repeated = repeated | F.coalesce(edges_repeat(F.col(f"{c}_edges")), F.lit(False))
    if on_repeated_edges == "raise":
        guard = F.when(
            repeated,
            F.raise_error(F.lit(f"quantile bin edges repeat for one of {list(cols)}; bins are not unique")),
        )
        joined = joined.where(guard.isNull())
    elif on_repeated_edges == "drop":
        joined = joined.where(~repeated)
    else:
        raise ValueError(f"unknown on_repeated_edges {on_repeated_edges!r}")
    out = joined
    for c in cols:
        out = out.withColumn(f"{c}{suffix}", bin_of(F.col(c).cast("double"), F.col(f"{c}_edges"), q))
    return out.drop(*[f"{c}_edges" for c in cols])
