"""Near-equal paragraphs that differ near their start or hold no long untouched run."""

from __future__ import annotations

import random

from shopsight.llm import paragraphs


def test_near_equal_and_short_paragraphs_are_found(spark):
    # Made-up words: pairs of 60-word lines with one changed word, and equal 30-word lines, each between other lines.
    r = random.Random(4)
    word = lambda: f"w{r.randrange(10**9)}"
    line = lambda n: [word() for _ in range(n)]
    rows = []
    for i in range(80):
        one = line(60 if i < 40 else 30)
        other = [*one]
        if i < 40:
            other[r.randrange(5, 55)] = word()
        rows += [(k, "\n".join(" ".join(x) for x in (line(40), part, line(40)))) for k, part in ((i, one), (100 + i, other))]
    found = paragraphs.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    # A near-equal run of words at the end may hold up to two words more.
    reached = lambda r: r.start == 40 and 0 <= r.end - (100 if r.doc_id < 140 else 70) <= 2
    whole = {r.doc_id - 100 for r in found if reached(r) and r.kept_doc_id == r.doc_id - 100}
    assert len(whole & {*range(40)}) >= 36 and whole >= {*range(40, 80)}
