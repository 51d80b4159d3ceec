"""Repeated passages are reported and removed up to their true ends."""

from __future__ import annotations

from shopsight.llm import paragraphs


def test_passages_reach_to_their_ends(spark):
    # Made-up words, all on one line; passages of 51 to 170 words that two documents share.
    rows, lengths = [], range(51, 171, 7)
    for i, n in enumerate(lengths):
        shared = [f"s{i}x{k}" for k in range(n)]
        for doc in (i, 100 + i):
            rows.append((doc, " ".join([*(f"a{doc}x{k}" for k in range(35)), *shared, *(f"b{doc}x{k}" for k in range(35))])))
    found = paragraphs.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.start) for r in found) == [(100 + i, 35) for i in range(len(lengths))]
    # A near-equal paragraph at the end may hold up to two words more.
    assert all(0 <= r.end - 35 - lengths[r.doc_id - 100] <= 2 for r in found)
