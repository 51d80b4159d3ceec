"""Frequent item sets (Apriori, Agrawal and Srikant 1994), counted level by level over all baskets.

One pass counts the sets of one size in every basket: a batch of baskets
becomes one row of bits per item, and the baskets that hold a set are the
bits its items have in common.  A task keeps a batch and one count per set,
so its memory doesn't grow with the baskets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Baskets, and sets, held against each other at once.
BASKETS, SETS = 8192, 4096


def larger_sets(sets: list[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """Sets of one more item of which every part is in ``sets`` (sorted tuples of one length)."""
    known, found = set(sets), []
    for start, group in groupby(sorted(sets), key=lambda s: s[:-1]):
        for a, b in combinations([s[-1] for s in group], 2):
            whole = (*start, a, b)
            if all(whole[:i] + whole[i + 1 :] in known for i in range(len(start))):
                found.append(whole)
    return found


def set_counter(items: list[str], sets: np.ndarray):
    """Arrow function: ``place`` (row of ``sets``) and ``n``, the baskets of a task that hold the set.

    A set has the places of its items in ``items``.  Sets that no basket holds are left out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, total = pa.array(items), np.zeros(len(sets), np.int64)
        for whole in batches:
            for at in range(0, whole.num_rows, BASKETS):
                held = whole.column("items").slice(at, BASKETS)
                item = pc.index_in(held.flatten(), known).fill_null(len(items)).to_numpy()
                has = np.zeros((len(items) + 1, BASKETS), bool)
                has[item, np.repeat(np.arange(len(held)), pc.list_value_length(held).to_numpy())] = True
                bits = np.packbits(has, axis=1).view(np.uint64)
                for first in range(0, len(sets), SETS):
                    part = sets[first : first + SETS]
                    common = bits[part[:, 0]]
                    for column in part.T[1:]:
                        common &= bits[column]
                    total[first : first + SETS] += np.bitwise_count(common).sum(axis=1, dtype=np.int64)
        place = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total[place])], ["place", "n"])

    return count


def frequent_sets(baskets: DataFrame, percent: int) -> tuple[int, dict[tuple[str, ...], int]]:
    """The number of baskets, and how many hold each set that at least ``percent`` % of them hold.

    ``baskets`` has one row per basket with its distinct ``items``.  Sets are
    tuples in the order of code points.  Their number depends on what is bought
    together and not on how many baskets there are.
    """
    baskets = baskets.select("items").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        total = baskets.count()
        single = baskets.select(F.explode("items").alias("item")).groupBy("item").agg(F.count("*").alias("n"))
        counts = {r.item: r.n for r in single.where(F.col("n") * 100 >= percent * total).collect()}
        items = sorted(counts)
        found = {(item,): counts[item] for item in items}
        sets = larger_sets([(i,) for i in range(len(items))])
        while sets:
            parts = baskets.mapInArrow(set_counter(items, np.array(sets)), "place long, n long")
            counted = parts.groupBy("place").agg(F.sum("n").alias("n"))
            rows = counted.where(F.col("n") * 100 >= percent * total).collect()
            found |= {tuple(items[i] for i in sets[r.place]): r.n for r in rows}
            sets = larger_sets([sets[r.place] for r in rows])
        return total, found
    finally:
        baskets.unpersist()
