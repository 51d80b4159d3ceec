"""Similar sets meet under their rarest members; crowds of unlike ones are not paired."""

from __future__ import annotations

import random
from itertools import combinations

from pyspark.sql import functions as F

from shopsight.llm import paragraphs
from shopsight.llm.components import bucket_components
from shopsight.llm.similar_sets import similar_set_keys


def test_all_similar_sets_meet_asking_and_answering(spark):
    # Made-up sets: changed copies of a few, of many sizes, and some that share nothing.
    rng = random.Random(3)
    bases = [[rng.randrange(-(2**31), 2**31) for _ in range(n)] for n in (1, 4, 18, 59, 140)]
    sets = [[]]
    for _ in range(250):
        base = rng.choice(bases)
        kept = rng.sample(base, rng.randint(len(base) * 3 // 4, len(base)))
        sets.append(kept + kept[:2] + [rng.randrange(40) for _ in range(rng.randint(0, len(base) // 8))])
    for similarity in (0.5, 0.8, 1.0):
        keys = similar_set_keys(spark.createDataFrame(list(enumerate(sets)), "item long, members array<int>"), similarity)
        asks, answers = keys.where("asks").withColumnRenamed("item", "a"), keys.where("not asks").withColumnRenamed("item", "b")
        met = {tuple(sorted(r)) for r in asks.join(answers, "bucket").where("a <> b").select("a", "b").distinct().collect()}
        like = {
            (i, j) for (i, x), (j, y) in combinations(enumerate(map(set, sets)), 2) if x and y and len(x & y) >= similarity * len(x | y)
        }
        assert like and like <= met


def test_crowd_of_unlike_copies_is_not_paired(spark, monkeypatch):
    # Made-up line of 87 words; each copy has one or two words of its own, and most copies are not near-equal.
    rng = random.Random(5)
    line = [f"w{i}" for i in range(87)]
    copies = [line]
    for i in range(399):
        copy = list(line)
        for place in rng.sample(range(5, 80), 1 + (i % 4 > 0)):
            copy[place] = f"own{i}x{place}"
        copies.append(copy)
    seen = []

    def counted(members, verify, *finer):
        def count(pairs):
            pairs = pairs.cache()
            seen.append(pairs.count())
            return verify(pairs)

        return bucket_components(members, count, *finer)

    monkeypatch.setattr(paragraphs, "bucket_components", counted)
    docs = spark.createDataFrame([(i, " ".join(c)) for i, c in enumerate(copies)], "doc_id long, text string")
    found = paragraphs.repeated_passages(docs).where(F.col("n_words") == 87).select("doc_id").collect()

    shingles = [{tuple(c[k : k + 5]) for k in range(83)} for c in copies]
    linked = {i for i, s in enumerate(shingles) if i and len(s & shingles[0]) >= 0.8 * len(s | shingles[0])}
    assert len(linked) >= 100 and {r.doc_id for r in found} == linked
    # Formed pairwise, the copies that share a band make over 60,000 pairs.
    assert sum(seen) < 20 * len(copies)
