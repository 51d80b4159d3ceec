"""Keys under which similar sets meet, and only few others do."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.llm.text import mixed

#: Keeps rounding errors from making a limit tighter than it is.
SLACK = 1e-9


def meeting_keys(places: np.ndarray, sizes: np.ndarray, similarity: float) -> Iterator[tuple[np.ndarray, int, np.ndarray, bool]]:
    """Where a set looks for others that share the member at one of its places, rarest first, and no rarer one.

    ``sizes`` has the size of the set behind each place.  Similar sets of m and n
    members share (m + n) * similarity / (1 + similarity) of them, so
    the first shared one stands early in both, the earlier the more their sizes
    differ.  The larger set asks for all sizes its place allows, in blocks of
    2**level sizes, and the smaller one answers on every level.  Yields the
    numbers of the places, the level, their blocks, and whether they ask.
    """
    largest = np.floor((sizes - places) * (1 + similarity) / similarity - sizes + SLACK).astype(np.int64)
    low = np.ceil(similarity * sizes - SLACK).astype(np.int64)
    high = np.minimum(sizes, largest) + 1
    widest = sizes * (1 - similarity) / similarity + 1 + SLACK
    for level in range(int(widest.max(initial=0)).bit_length()):
        answers = np.flatnonzero((largest >= sizes) & (1 << level <= widest))
        yield answers, level, sizes[answers] >> level, False
        odd = np.flatnonzero((low < high) & (low & 1 == 1))
        yield odd, level, low[odd], True
        low[odd] += 1
        odd = np.flatnonzero((low < high) & (high & 1 == 1))
        high[odd] -= 1
        yield odd, level, high[odd], True
        low, high = low >> 1, high >> 1


def similar_set_keys(sets: DataFrame, similarity: float) -> DataFrame:
    """Buckets in which every two sets of at least this Jaccard ``similarity`` meet, one as asking and one as answering.

    ``sets`` has ``item`` (one row each) and ``members``, an array of
    integers.  Returns ``bucket``, ``item``, ``asks`` and ``place``: how many
    members of the set are rarer than the one behind the bucket.  Members that
    many sets share come last, so sets that differ in more than the similarity
    allows seldom meet, however much they have in common.
    """
    each = sets.select("item", F.explode(F.array_distinct("members")).alias("member"))
    counts = each.groupBy("member").agg(F.count("*").alias("n"))
    # The count in the high 32 bits, the member in the low ones.
    ranked = F.shiftleft("n", 32).bitwiseOR(F.col("member").cast("long").bitwiseAND(0xFFFFFFFF))
    rarest_first = each.join(counts, "member").groupBy("item").agg(F.array_sort(F.collect_list(ranked)).alias("members"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1024):
                batch = whole.slice(at, 1024)
                members = batch.column("members")
                flat, count = members.flatten().to_numpy(), np.diff(members.offsets.to_numpy())
                of = np.repeat(np.arange(len(count)), count)
                place = np.arange(len(flat)) - np.repeat(np.cumsum(count) - count, count)
                met = np.flatnonzero(flat >> 32 > 1)
                of, place, size, member = of[met], place[met], count[of[met]].astype(np.int64), flat[met].astype(np.uint64)
                for found, level, block, asks in meeting_keys(place, size, similarity):
                    key = mixed(mixed(block.astype(np.uint64) << np.uint64(6) | np.uint64(level)) ^ member[found])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(key.view(np.int64)), batch.column("item").take(pa.array(of[found])),
                         pa.array(np.full(len(found), asks)), pa.array(place[found].astype(np.int32))],
                        ["bucket", "item", "asks", "place"],
                    )

    return rarest_first.mapInArrow(find, "bucket long, item long, asks boolean, place int")
