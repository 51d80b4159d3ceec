"""Feature scaling: z-scores with the population deviation, and log-then-scale.

Fitting is one global aggregate (mean and population standard deviation of
every column at once); the few resulting numbers are the whole fitted
scaler.  Applying it is a projection with those numbers as literals, so the
same statistics can score other customers later.  A constant column scales
to 0 rather than dividing by zero.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.sources.extracts import loggable_rows


@dataclass(frozen=True)
class ScalerStats:
    """Fitted statistics per column: mean and population standard deviation."""

    columns: tuple[str, ...]
    means: tuple[float, ...]
    deviations: tuple[float, ...]
    count: int

    def as_rows(self) -> list[tuple[str, float, float, int]]:
        return [(c, m, s, self.count) for c, m, s in zip(self.columns, self.means, self.deviations)]


def fit_scaler(df: DataFrame, cols: Sequence[str]) -> ScalerStats:
    """Mean and population deviation of each column, in one aggregate."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"_m{i}"), F.stddev_pop(x).alias(f"_s{i}")]
    row = df.agg(*aggs).first()
    means = tuple(float(row[f"_m{i}"]) if row[f"_m{i}"] is not None else math.nan for i in range(len(cols)))
    devs = tuple(float(row[f"_s{i}"]) if row[f"_s{i}"] is not None else math.nan for i in range(len(cols)))
    return ScalerStats(tuple(cols), means, devs, int(row["_n"]))


def apply_scaler(df: DataFrame, stats: ScalerStats, out_cols: Sequence[str] | None = None,
                 inputs: Sequence[str] | None = None) -> DataFrame:
    """Add z-score columns ``(x - mean) / deviation``; 0 where the deviation is 0."""
    outs = list(out_cols) if out_cols else [f"{c}_z" for c in stats.columns]
    ins = list(inputs) if inputs else list(stats.columns)
    new = {}
    for c, o, m, s in zip(ins, outs, stats.means, stats.deviations):
        x = F.col(c).cast("double")
        if not s or math.isnan(s) or s == 0.0:
            new[o] = F.when(x.isNotNull(), F.lit(0.0))
        else:
            new[o] = (x - F.lit(m)) / F.lit(s)
    return df.withColumns(new)


def standardize(df: DataFrame, cols: Sequence[str], out_cols: Sequence[str] | None = None) -> tuple[DataFrame, ScalerStats]:
    """Fit on ``df`` and add z-score columns; returns the table and the statistics."""
    stats = fit_scaler(df, cols)
    return apply_scaler(df, stats, out_cols), stats


def with_logs(df: DataFrame, cols: Sequence[str], prefix: str = "_ln_") -> DataFrame:
    """Add natural-log columns; callers keep only rows where every column is positive."""
    return df.withColumns({f"{prefix}{c}": F.ln(F.col(c).cast("double")) for c in cols})


def log_standardize(
    df: DataFrame, cols: Sequence[str], out_cols: Sequence[str] | None = None, on_invalid: str = "drop"
) -> tuple[DataFrame, ScalerStats]:
    """Log each attribute to reduce skew, then z-score it: the clustering input.

    Rows with a null, zero or negative attribute have no log.
    ``on_invalid="drop"`` leaves them out; ``"raise"`` fails the query on the
    first such row instead.
    """
    if on_invalid == "drop":
        kept = loggable_rows(df, cols)
    elif on_invalid == "raise":
        bad = F.lit(False)
        for c in cols:
            bad = bad | F.col(c).isNull() | (F.col(c) <= 0)
        kept = df.where(F.when(bad, F.raise_error(F.lit(f"cannot take the log of {list(cols)}: a value is <= 0 or null"))).isNull())
    else:
        raise ValueError(f"unknown on_invalid {on_invalid!r}")
    logged = with_logs(kept, cols)
    ln_cols = [f"_ln_{c}" for c in cols]
    stats = fit_scaler(logged, ln_cols)
    outs = list(out_cols) if out_cols else [f"{c}_z" for c in cols]
    scaled = apply_scaler(logged, stats, outs).drop(*ln_cols)
    return scaled, ScalerStats(tuple(cols), stats.means, stats.deviations, stats.count)


def apply_log_scaler(df: DataFrame, stats: ScalerStats, out_cols: Sequence[str]) -> DataFrame:
    """Scale the logs of new rows with statistics fitted elsewhere (rows must be positive)."""
    logged = with_logs(df, stats.columns)
    ln_cols = [f"_ln_{c}" for c in stats.columns]
    return apply_scaler(logged, stats, out_cols, ln_cols).drop(*ln_cols)
