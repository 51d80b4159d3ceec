"""Recall of the nearest-vector search when the vectors fill many lists."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from shopsight.llm import posting_lists


def test_queries_find_their_neighbours_among_many_lists(spark):
    x = np.random.default_rng(5).normal(size=(12_000, 32))
    x /= np.linalg.norm(x, axis=1)[:, None]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    # 2,048 lists, far more than a query reads at least.
    got = posting_lists.nearest_vectors(df.repartition(8), F.col("vec_id") % 40 == 0, list_size=8).toPandas()
    hits = 0
    for q, mine in got.groupby("query_id"):
        distance = ((x - x[q]) ** 2).sum(1)
        distance[q] = np.inf
        hits += len({*mine.vec_id} & {*np.argsort(distance)[:10]})
    assert hits >= 0.9 * 10 * 300
