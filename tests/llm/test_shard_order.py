"""Shards tell metadata apart by whole texts and never replace document columns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shopsight.llm.sharding import hilbert_shards, write_shards


def test_sources_with_a_long_common_beginning_are_told_apart(spark):
    # Made-up addresses that differ only at their ends.
    docs = spark.range(1600).select(
        F.col("id").alias("doc_id"), F.lit("some words").alias("text"), F.lit(None).cast("string").alias("lang"),
        F.concat(F.lit("https://archive.example.org/texts/"), F.format_string("%02d", F.col("id") % 16)).alias("source"),
    )
    placed = hilbert_shards(docs, shards=16, carry=("source",))
    per_shard = placed.groupBy("shard").agg(F.countDistinct("source").alias("n"), F.count("*").alias("rows")).collect()
    assert [(r.n, r.rows) for r in per_shard] == [(1, 100)] * 16


def test_clashing_columns_are_refused(spark, scratch):
    docs = spark.createDataFrame([(1, "a", "s", "en", 5)], "doc_id long, text string, source string, lang string, size int")
    with pytest.raises(ValueError, match="size"):
        write_shards(docs, f"{scratch}/shards")
