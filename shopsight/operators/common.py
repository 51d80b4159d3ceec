"""Small helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_KEY = "_one_row_key"

#: Rows of one key column that a task groups at once.
KEYS_PER_TASK = 1_000_000

#: Whole rows that a task sorts at once.
ROWS_PER_TASK = 250_000


def spread_keys(df: DataFrame, key: str) -> DataFrame:
    """The non-null values of ``key``, equal ones together, in tasks of about a million.

    For a nearly unique column: grouping it before the shuffle would save
    nothing, and what a task holds doesn't grow with the table.
    """
    keys = df.select(key).where(F.col(key).isNotNull())
    return keys.repartition(-(-keys.count() // KEYS_PER_TASK) or 1, key)


def spread_rows(df: DataFrame, *keys: str) -> DataFrame:
    """The rows of ``df``, those equal in ``keys`` together, in tasks of about 250,000.

    For wide rows that are sorted or grouped next: tasks cut by their
    compressed bytes can hold many times as much in memory.
    """
    return df.repartition(-(-df.count() // ROWS_PER_TASK) or 1, *keys)


def join_single_row(df: DataFrame, single: DataFrame) -> DataFrame:
    """Put the columns of a one-row table (totals, parameters) on every row of ``df``.

    An equi-join on a constant key with the one-row side broadcast: every
    task gets the single row, nothing is shuffled and no pairs are formed.
    """
    return (
        df.withColumn(_KEY, F.lit(0))
        .join(F.broadcast(single.withColumn(_KEY, F.lit(0))), _KEY)
        .drop(_KEY)
    )
