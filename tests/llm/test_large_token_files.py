"""Flat token files larger than any single value that Spark may hold."""

from __future__ import annotations

import numpy as np

from shopsight.llm import token_counts


def test_files_may_be_larger_than_a_value(spark, scratch):
    # Made-up ids; 0 ends a document.
    lengths = [40, 3, 0, 75, 12]
    np.array([x for n in lengths for x in [*range(1, n + 1), 0]], "<u2").tofile(f"{scratch}/50% of it.bin")
    limit = "spark.sql.sources.binaryFile.maxLength"
    spark.conf.set(limit, "64")
    try:
        rows = token_counts.count_tokens(token_counts.read_token_blocks(spark, scratch, 32), end_id=0)
        assert [r.n_tokens for r in rows.orderBy("document").collect()] == lengths
    finally:
        spark.conf.unset(limit)
