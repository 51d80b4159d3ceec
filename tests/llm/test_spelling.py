"""Spelling variants against a comparison of all words with each other."""

from __future__ import annotations

import random
import re
from collections import Counter

from shopsight.llm.spelling import spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def by_comparison(texts, min_length=6, min_count=5, ratio=5):
    counts = Counter()
    for text in texts:
        runs = re.findall("[A-Za-z\u00C0-\u00FF]+", text or "")
        counts.update("".join(c.lower() if c <= "Z" else c for c in run) for run in runs)
    words = {w: n for w, n in counts.items() if len(w) >= min_length and n >= min_count}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    best = {w: min(near[w], key=lambda v: (-words[v], v), default=None) for w in words}
    form = {w: v if v and words[v] >= ratio * words[w] else None for w, v in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def test_variants_by_comparison(spark):
    # Made-up words over few letters, so that many lie one edit apart.
    rng = random.Random(7)
    words = ["".join(rng.choice("abÉé") for _ in range(rng.randint(5, 9))) for _ in range(300)]
    words += ["aaaaaa", "aaaaaaa", "aaaaaaaa", "Colour-colours", "COLOUR", "naïveté", "na\u00D7vet\u00E9s"]
    texts = [None, "", " ", "12 3", "x" * 5000]
    for w in words:
        texts += [f"{w}\n{w.upper() if w.isascii() else w}, {w}"] * rng.choice([1, 2, 2, 10, 60])
    docs = spark.createDataFrame([(t, "clash") for t in texts], "text string, word string")
    found = [tuple(r) for r in spelling_variants(docs).collect()]
    expected = by_comparison(texts)
    assert len(found) == len(expected)
    assert set(found) == expected
    assert any(r[1] and r[2] != r[1] for r in found)


def test_no_words(spark):
    docs = spark.createDataFrame([(None,), ("a b",)], "text string")
    assert spelling_variants(docs).count() == 0
    assert spelling_variants(docs.limit(0)).count() == 0
