"""Stages of the corpus pipeline hand over long texts in small batches."""

from __future__ import annotations

import pyarrow as pa

import corpus_pipeline


def test_long_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"])

    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key)
    docs = spark.range(400, numPartitions=1).selectExpr("id AS doc_id", "repeat(char(97 + id % 26), 50000) AS text")
    try:
        corpus_pipeline.one_of_each(spark, docs.limit(1), "")
        found = [r["size"] for r in docs.mapInArrow(sizes, "size long").collect()]
    finally:
        spark.conf.set(key, before)
    assert sum(found) >= 400 * 50_000
    assert max(found) < 2 * corpus_pipeline.BATCH_BYTES
