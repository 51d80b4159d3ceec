"""Approximate nearest neighbours in balanced posting lists.

Vectors are filed under the centroids near them; those at a boundary go into
several lists.  A query looks up its nearest centroids in a small in-memory
graph and reads only the lists whose distance is within a ratio of the best.
How many lists that takes is measured on some of the queries, whose true
neighbours are found by comparing them with every vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsight.llm.tables import stored
from shopsight.sources.storage import table_path


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared Euclidean distance of every row of ``a`` to every row of ``b``."""
    return np.maximum((a**2).sum(1)[:, None] + (b**2).sum(1)[None, :] - 2 * a @ b.T, 0)


def balanced_centroids(sample: np.ndarray, lists: int) -> np.ndarray:
    """Means of ``lists`` (a power of two) equally large parts, from repeated halving along the widest direction."""
    parts = [sample]
    while len(parts) < lists:
        halves = []
        for part in parts:
            centred = part - part.mean(0)
            direction = centred[np.abs((centred**2).sum(1)).argmax()]
            for _ in range(8):
                direction = centred.T @ (centred @ direction)
                direction /= np.linalg.norm(direction) or 1
            order = np.argsort(centred @ direction, kind="stable")
            halves += [part[order[: len(part) // 2]], part[order[len(part) // 2 :]]]
        parts = halves
    return np.array([p.mean(0) for p in parts])


@dataclass
class CentroidGraph:
    """Centroids, each linked to its nearest others, and the places where a search starts."""

    centroids: np.ndarray
    links: np.ndarray
    entries: np.ndarray

    @classmethod
    def build(cls, centroids: np.ndarray, degree: int = 24, entries: int = 32) -> CentroidGraph:
        links = [
            np.argsort(squared_distances(centroids[i : i + 512], centroids), 1)[:, 1 : degree + 1]
            for i in range(0, len(centroids), 512)
        ]
        spread = np.unique(np.linspace(0, len(centroids) - 1, entries).astype(int))
        return cls(centroids, np.concatenate(links), spread)

    def search(self, vectors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and distances of about the ``width`` nearest centroids of each vector, nearest first.

        All vectors walk the graph at once.  Each step opens the nearest
        nearest centroid that a vector hasn't opened yet, until none is left among its best.
        A search wide enough to meet every centroid compares them all instead.
        """
        if width * max(self.links.shape[1], 1) >= len(self.centroids):
            distance = squared_distances(vectors, self.centroids)
            best = np.argsort(distance, 1, kind="stable")[:, :width]
            return best, np.sqrt(np.take_along_axis(distance, best, 1))
        n, rows = len(vectors), np.arange(len(vectors))[:, None]
        distance = np.full((n, len(self.centroids)), np.inf, np.float32)
        distance[:, self.entries] = squared_distances(vectors, self.centroids[self.entries])
        opened = np.zeros((n, len(self.centroids)), dtype=bool)
        width = min(width, len(self.centroids))
        while True:
            best = np.argpartition(distance, width - 1, axis=1)[:, :width]
            waiting = np.where(opened[rows, best], np.inf, distance[rows, best])
            nearest = waiting.argmin(1)
            active = np.flatnonzero(np.isfinite(waiting[rows[:, 0], nearest]))
            if not len(active) or not self.links.shape[1]:
                break
            at = best[active, nearest[active]]
            opened[active, at] = True
            near = self.links[at]
            distance[active[:, None], near] = ((vectors[active, None, :] - self.centroids[near]) ** 2).sum(2)
        found = np.take_along_axis(distance, best, 1)
        order = np.argsort(found, 1, kind="stable")
        return np.take_along_axis(best, order, 1), np.sqrt(np.take_along_axis(found, order, 1))


def true_neighbours(rows: DataFrame, wanted: np.ndarray, own_ids: np.ndarray, k: int) -> DataFrame:
    """The ``k`` nearest other vectors of each row of ``wanted``, by comparison with all ``rows``.

    Returns ``trial`` (row number in ``wanted``), ``vec_id`` and ``embedding``.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("vec_id").to_numpy()
            if not len(ids):
                continue
            near = squared_distances(wanted, batch.column("embedding").flatten().to_numpy().reshape(len(ids), -1))
            near[own_ids[:, None] == ids] = np.inf
            best = np.argpartition(near, min(k, len(ids)) - 1, 1)[:, :k]
            trial, place = np.nonzero(np.isfinite(np.take_along_axis(near, best, 1)))
            at = best[trial, place]
            yield pa.RecordBatch.from_arrays(
                [pa.array(trial.astype(np.int32)), pa.array(near[trial, at]),
                 batch.column("vec_id").take(pa.array(at)), batch.column("embedding").take(pa.array(at))],
                ["trial", "distance", "vec_id", "embedding"],
            )

    found = rows.select("vec_id", "embedding").mapInArrow(
        compare, "trial int, distance double, vec_id long, embedding array<double>"
    )
    rank = F.dense_rank().over(Window.partitionBy("trial").orderBy("distance", "vec_id"))
    found = found.withColumn("rank", rank).where(F.col("rank") <= k)
    return found.dropDuplicates(["trial", "vec_id"]).select("trial", "vec_id", "embedding")


def nearest_vectors(
    vectors: DataFrame,
    queries: F.Column,
    k: int = 10,
    list_size: int = 500,
    max_lists: int = 4096,
    copies: int = 4,
    boundary: float = 1.1,
    probes: int = 48,
    ratio: float = 1.6,
    block: int = 4096,
    recall: float = 0.95,
    trials: int = 128,
) -> DataFrame:
    """The ``k`` nearest other vectors of every row for which ``queries`` holds.

    ``vectors`` has ``vec_id`` and ``embedding``.  A vector takes no part if it
    is null or zero, holds a null or a non-finite component, or has another
    length than most.  Rows with one ``vec_id`` count once.

    Centroids are fitted on at most ``32 * lists`` sampled vectors, with
    ``lists`` up to ``max_lists``; every vector is filed.  It goes into up to
    ``copies`` lists whose centroid is within ``boundary`` times its smallest
    distance; a query reads up to ``probes`` lists within ``ratio``.  Both limits
    are raised until the lists read hold the share ``recall`` of the true
    neighbours of ``trials`` queries.  Long lists and many queries of one list
    are cut into blocks for separate tasks.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (Euclidean
    distance in double precision), nearest first, ties to the smaller
    ``vec_id``.  An empty table gives no rows.
    """
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"),
        F.coalesce(queries, F.lit(False)).alias("asks"),
    ).where("vec_id is not null and embedding is not null")
    rows = rows.where(F.coalesce(whole, F.lit(False)) & F.exists("embedding", lambda x: x != 0))
    sizes = rows.groupBy(F.size("embedding").alias("dim")).count().orderBy(F.desc("count"), "dim").first()
    if sizes is None:
        sizes = (1, 0)
    dim, total = sizes[0], sizes[1]
    rows = rows.where(F.size("embedding") == dim)
    lists = 1
    while lists < max_lists and lists * list_size < total:
        lists *= 2
    sample = rows.select("vec_id", "embedding").orderBy(F.xxhash64("vec_id"), "vec_id").limit(32 * lists).collect()
    graph = CentroidGraph.build(balanced_centroids(np.array([r.embedding for r in sample]).reshape(-1, dim), lists)) if sample else None

    def lists_of(points: np.ndarray, width: int, most: float) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers of ``points``, and the lists that each is filed in or reads."""
        near, distance = graph.search(points, max(width, 16))
        near, distance = near[:, :width], distance[:, :width]
        row, place = np.nonzero(distance <= most * distance[:, :1] + 1e-12)
        return row, near[row, place]

    # The sample has the smallest hashes, so these queries are outside it unless the table is small.
    asking = rows.where("asks").select("vec_id", "embedding").orderBy(F.desc(F.xxhash64("vec_id")), "vec_id")
    asking = asking.limit(trials).collect() if lists > 1 else []
    if asking:
        wanted = np.array([r.embedding for r in asking])
        true = true_neighbours(rows, wanted, np.array([r.vec_id for r in asking]), k).collect()
        trial = np.array([r.trial for r in true], np.int64)
        order, distance = graph.search(wanted, lists)
        place = np.argsort(order, 1)
        row, filed_in = lists_of(np.array([r.embedding for r in true]).reshape(-1, dim), copies, boundary)
        # The first list on a query's way that holds the neighbour.
        first = np.full(len(true), lists)
        np.minimum.at(first, row, place[trial[row], filed_in])
        if len(first):
            probes = max(probes, int(np.sort(first)[ceil(recall * len(first)) - 1]) + 1)
            read = first < probes
            reach = distance[trial[read], first[read]] / np.maximum(distance[trial[read], 0], 1e-12)
            ratio = max(ratio, float(reach.max()) * (1 + 1e-9))

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole_batch in batches:
            for start in range(0, whole_batch.num_rows, 1024):
                batch = whole_batch.slice(start, 1024)
                points = batch.column("embedding").flatten().to_numpy().reshape(-1, dim)
                asks = batch.column("asks").to_numpy(zero_copy_only=False)
                for query, chosen in ((False, np.arange(len(points))), (True, np.flatnonzero(asks))):
                    if not len(chosen):
                        continue
                    row, found_in = lists_of(points[chosen], *((probes, ratio) if query else (copies, boundary)))
                    at = pa.array(chosen[row])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(found_in.astype(np.int32)), pa.array(np.full(len(row), query)),
                         batch.column("vec_id").take(at), batch.column("embedding").take(at)],
                        ["list", "query", "vec_id", "embedding"],
                    )

    filed = rows.mapInArrow(file, "list int, query boolean, vec_id long, embedding array<double>")
    filed = stored(filed, "posting-lists")
    blocks = stored(
        filed.groupBy("list").agg(
            F.ceil((F.count_if(~F.col("query")) + 1) / block).cast("int").alias("parts"),
            F.ceil((F.count_if("query") + 1) / block).cast("int").alias("askers"),
        ),
        "posting-lists",
    )
    # A list's vectors and queries meet in every combination of their blocks.
    spread = filed.join(F.broadcast(blocks), "list")
    own = lambda count: F.pmod(F.xxhash64("vec_id"), F.col(count)).cast("int")
    all_of = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    members = spread.where("not query").withColumn("part", own("parts")).withColumn("asker", all_of("askers"))
    asked = spread.where("query").withColumn("asker", own("askers")).withColumn("part", all_of("parts"))
    key = ["list", "part", "asker"]

    def compare(posted: pa.Table, asking: pa.Table) -> pa.Table:
        ids = posted.column("vec_id").to_numpy()
        query_ids = asking.column("vec_id").to_numpy()
        out = []
        if len(ids) and len(query_ids):
            points, wanted = (
                t.column("embedding").combine_chunks().flatten().to_numpy().reshape(-1, dim) for t in (posted, asking)
            )
            for start in range(0, len(wanted), 256):
                near = squared_distances(wanted[start : start + 256], points)
                for i, row in enumerate(near, start):
                    row[ids == query_ids[i]] = np.inf
                    edge = np.partition(row, k - 1)[k - 1] if len(row) > k else np.inf
                    close = np.flatnonzero((row <= edge * (1 + 1e-9) + 1e-9) & np.isfinite(row))
                    exact = np.sqrt(((points[close] - wanted[i]) ** 2).sum(1))
                    best = np.lexsort((ids[close], exact))[:k]
                    out.append((np.full(len(best), query_ids[i]), ids[close][best], exact[best]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    # New names' ids tell the two sides apart, which come from one table.
    fields = [F.col(c).alias(c) for c in (*key, "vec_id", "embedding")]
    found = members.select(fields).groupBy(*key).cogroup(asked.select(fields).groupBy(*key))
    found = found.applyInArrow(compare, "query_id long, vec_id long, score double")
    once = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return once.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten nearest neighbours of every hundredth row of the embeddings table."""
    return nearest_vectors(spark.read.parquet(table_path(data_dir, "embeddings")), F.col("vec_id") % 100 == 0)
