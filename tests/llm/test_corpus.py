"""Corpus operators against brute force, round trips and held-out accuracy on small rows."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopsight.llm import bpe, components, language_id, packing, paragraphs, posting_lists
from shopsight.llm import quality_gam, quality_rules, sharding, simhash, token_counts
from shopsight.llm.tokens import tokenizer_path, word_store

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, start int, score string, length string"
WORDS = "river stone lantern market window garden copper violin harbour meadow ticket winter saddle orchard".split()


def prose(seed: int, n: int) -> str:
    """Made-up sentences for these tests."""
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + r.choice(["", "s", "ed", "ing", "er", "."]) for _ in range(n))


@pytest.fixture(scope="module")
def odd_rows():
    """Nulls in every column, empty, blank and very long texts, repeated rows and clashing column names."""
    shared = prose(99, 60)
    near = shared.split()
    near[30] = "changed"
    texts = [
        None, "", " \n\t ", "one", "ONE", prose(1, 40), prose(1, 40), prose(2, 5000), "x" * 30_000,
        prose(3, 30) + " " + shared + " " + prose(4, 30), prose(5, 25) + " " + " ".join(near), shared + "\n" + prose(6, 80),
        "a\nb\na\n\n" + "same words again " * 20, "<|endoftext|> don't stop\r\n  é́ 中文 \U0001f600", "12 34 !!",
    ]
    rows = [(i, t, "en" if i % 3 else None, None if i % 5 else "s", None, 7, "x", None) for i, t in enumerate(texts)]
    return [*rows, rows[5], rows[9]]


@pytest.fixture(scope="module")
def docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(3, "doc_id")


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_packing_holds_every_id_once(docs, odd_rows):
    rows = packing.packed_pieces(docs).toPandas()
    reference = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    sequences = rows.sort_values("offset").groupby("sequence_id")
    for _, s in sequences:
        assert s.offset.tolist() == [0, *np.cumsum(s.length)[:-1]] and s.length.sum() <= 2048
    total = 0
    for doc_id, text, *_ in odd_rows:
        ids = np.array(reference.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        total += len(ids)
        for p in rows[rows.doc_id == doc_id].itertuples():
            assert p.doc_tokens == len(ids)
            assert p.ids_crc32 == zlib.crc32(ids[p.start : p.start + p.length].tobytes())
    assert rows.length.sum() == total


def test_harmonic_cuts_fill_their_slots():
    for n in range(1, 6000, 7):
        cuts = packing.harmonic_cuts(n, 2048, 32, 0.99)
        assert sum(c for c, _ in cuts) == n
        assert all(0.99 * (2048 // k) <= c <= 2048 // k for c, k in cuts if k)


def test_fingerprints_and_links_match_brute_force(docs, odd_rows):
    def fingerprint(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {r[0]: fingerprint(r[1]) for r in odd_rows}
    root = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    root[a] = root[b] = min(root[a], root[b])
    got = simhash.documents_with_components(docs).collect()
    assert len(got) == len(odd_rows)
    assert all(r.fingerprint == f"{prints[r.doc_id]:016x}" and r.component_id == root[r.doc_id] for r in got)


def test_components_of_chains_stars_and_crowded_buckets(spark):
    r = random.Random(1)
    pairs = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (300, 250)]
    r.shuffle(pairs)
    got = dict(components.connected_components(spark.createDataFrame(pairs, "x long, y long")).collect())
    want = {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)} | {250: 250, 300: 250}
    assert got == want
    # One bucket; items are linked when they are at most 2 apart.
    items = [0, 2, 4, 6, 20, 21, 23, 40, 50, 52]
    members = spark.createDataFrame([(1, i) for i in items], "bucket int, item long")
    got = dict(components.bucket_components(members, lambda p: p.where("b - a <= 2")).collect())
    assert got == {0: 0, 2: 0, 4: 0, 6: 0, 20: 20, 21: 20, 23: 20, 50: 50, 52: 50}


def test_hilbert_curve_moves_one_cell_at_a_time(spark):
    cells = spark.range(512).selectExpr("int(id % 8) a", "int(id div 8 % 8) b", "int(id div 64) c")
    walk = cells.withColumn("at", sharding.curve_index([F.col("a"), F.col("b"), F.col("c")], 3)).orderBy("at").collect()
    assert [r["at"] for r in walk] == list(range(512))
    assert all(sum(abs(x - y) for x, y in zip(p[:3], q[:3])) == 1 for p, q in zip(walk, walk[1:]))


def test_shards_are_even_and_gapless(docs, odd_rows, scratch):
    rows = sharding.hilbert_shards(docs, shards=4).toPandas()
    counts = rows.groupby("shard").slot.agg(["count", "min", "max"])
    assert len(rows) == len(odd_rows) and counts["count"].max() - counts["count"].min() <= 1
    assert (counts["min"] == 0).all() and (counts["max"] == counts["count"] - 1).all()
    texts = {r[0]: (r[1] or "").encode() for r in odd_rows}
    assert all(s == len(texts[i]) + 8 and c == zlib.crc32(texts[i]) for i, s, c in zip(rows.doc_id, rows["size"], rows.text_crc32))
    sharding.write_shards(docs, f"{scratch}/shards", shards=4)
    assert docs.sparkSession.read.parquet(f"{scratch}/shards").count() == len(odd_rows)


def test_token_files_are_counted_across_blocks(spark, scratch):
    # Made-up ids; 0 ends a document, and the last document has no end.
    lengths = [5, 0, 0, 17, 1, 40, 3]
    ids = [x for n in lengths for x in [*range(1, n + 1), 0]][:-1]
    np.array(ids, "<u2").tofile(f"{scratch}/a.bin")
    np.zeros(0, "<u2").tofile(f"{scratch}/empty.bin")
    for block in (2, 6, 16, 1 << 20):
        rows = token_counts.count_tokens(token_counts.read_token_blocks(spark, scratch, block), end_id=0)
        assert [r.n_tokens for r in rows.orderBy("document").collect()] == lengths


def test_byte_bpe_equals_the_library_and_round_trips(docs, odd_rows):
    path = tokenizer_path("byte_bpe_50k.json")
    reference = Tokenizer.from_file(path)
    for r in bpe.decode_documents(bpe.encode_documents(docs, path), path).collect():
        text = odd_rows[r.doc_id][1] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == reference.encode(text, add_special_tokens=False).ids
        assert r.text == text


def test_word_stores_equal_the_library_on_random_text():
    r = random.Random(3)
    parts = [*"aabtheT 's'S.,!<>|\n\t\r\x0b\x1c\x85\xa0　 éßİς12٣中́", "😀", "<|endoftext|>", "  ", "'re", "don't"]
    texts = ["".join(r.choice(parts) for _ in range(r.randint(0, 40))) for _ in range(3000)]
    for name, store in (("byte_bpe_50k.json", bpe.byte_bpe), ("word_bpe_49k.json", word_store)):
        path = tokenizer_path(name)
        store = store(path)
        flat, at = (store[1] if isinstance(store, tuple) else store).text_ids(pa.array(texts))
        want = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
        assert all(flat[a:b].tolist() == w.ids for a, b, w in zip(at, at[1:], want))


def test_quality_features_match_the_statistics(docs):
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = quality_rules.text_statistics(docs).collect()
    got = quality_gam.text_features(pa.array([texts[r.doc_id] for r in rows], pa.string())).T
    for r, features in zip(rows, got):
        chars, words, lines = max(r.word_chars, 1), max(r.n_words, 1), max(r.n_lines, 1)
        assert features.tolist() == [
            r.n_symbols / chars, r.n_capitals / chars, r.n_repeat_words / words, r.n_dup_lines / lines,
            r.word_chars / words, r.n_words / lines, r.n_words,
        ]


def test_statistics_match_brute_force(docs, odd_rows):
    def count(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        inside = {j for i, run in enumerate(runs) if runs.count(run) > 1 for j in range(i, i + 8)} if len(runs) < 999 else None
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), None if inside is None else len(inside)

    for r in quality_rules.text_statistics(docs).collect():
        want = count(odd_rows[r.doc_id][1] or "")
        assert r[1:5] == want[:4]
        if want[4] is not None:
            assert r.n_repeat_words == want[4]


def test_decision_list_finds_a_planted_rule():
    cells = [((a, b), fold, 10 * (a >= 2 and b <= 1), 10 * (not (a >= 2 and b <= 1))) for a in range(4) for b in range(4) for fold in (0, 1)]
    rules = quality_rules.learn_rules(cells, bins=4, features=2)
    assert {key for key, *_ in cells if any(quality_rules._covers(r, key) for r in rules)} == {(2, 0), (2, 1), (3, 0), (3, 1)}


def test_additive_model_learns_an_interaction():
    x = np.random.default_rng(0).uniform(size=(3, 4000))
    good = ((x[0] > 0.5) ^ (x[1] > 0.5)).astype(float)
    model = quality_gam.fit_additive_model(x[:, :3000], good[:3000])
    assert ((model.score(x[:, 3000:]) >= 0.5) == good[3000:]).mean() > 0.95


def test_held_out_accuracy_on_the_tables(spark, test_data_dir):
    folder = os.path.join(test_data_dir, "sf0.01")
    read = lambda name: spark.read.parquet(f"{folder}/{name}.parquet")
    quality = quality_gam.document_quality_job(spark, folder).join(read("labels"), "doc_id").where("held_out").toPandas()
    assert (quality.predicted == quality.quality).mean() > 0.95
    found = language_id.document_languages_job(spark, folder).join(read("documents"), "doc_id").where("held_out").toPandas()
    assert (found.lang_pred == found.lang).mean() > 0.95
    kept = quality_rules.quality_verdicts_job(spark, folder).where("not base_failed").join(read("labels"), "doc_id").toPandas()
    assert (kept.kept == (kept.quality == 1)).mean() > 0.95


def test_passages_are_found_in_running_text(docs, odd_rows):
    found = paragraphs.repeated_passages(docs)
    assert {r.doc_id for r in found.collect()} == {6, 10, 11}
    assert {r.kept_doc_id for r in found.collect()} == {5, 9}
    left = {r.doc_id: r.text for r in paragraphs.without_passages(docs, found).collect()}
    assert left[9] == odd_rows[9][1] and prose(6, 80)[-300:] in left[11]
    assert len(left[11].split()) < 120 and left[8] == odd_rows[8][1]


def test_nearest_vectors_match_brute_force(spark):
    r = np.random.default_rng(2)
    x = r.normal(size=(1500, 8)).round(3)
    x[700:720] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    # Made-up vectors that take no part.
    rows += [(2000, None), (2100, [0.0] * 8), (2200, [float("nan")] * 8), (2300, [None, *[1.0] * 7]), (2400, [1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = posting_lists.nearest_vectors(df, F.col("vec_id") % 100 == 0, list_size=100, block=64).toPandas()
    hits = 0
    for q in range(0, 1500, 100):
        distance = np.sqrt(((x - x[q]) ** 2).sum(1))
        distance[q] = np.inf
        mine = got[got.query_id == q].sort_values("rank")
        assert mine["rank"].tolist() == list(range(1, 11)) and np.allclose(mine.score, distance[mine.vec_id])
        hits += len({*mine.vec_id} & {*np.lexsort((np.arange(1500), distance))[:10]})
    assert hits >= 0.9 * 150 and set(got.query_id) == set(range(0, 1500, 100))
    assert got[got.query_id == 0].sort_values("rank").vec_id.tolist() == list(range(700, 710))


def test_empty_tables(spark, none):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    path = tokenizer_path("byte_bpe_50k.json")
    results = [
        packing.packed_pieces(none), simhash.near_duplicates(none), sharding.document_shards(none),
        bpe.decode_documents(bpe.encode_documents(none, path), path), quality_gam.document_quality(none, labels),
        language_id.document_languages(none), quality_rules.quality_verdicts(none, labels), paragraphs.repeated_passages(none),
        posting_lists.nearest_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)),
    ]
    assert all(r.isEmpty() for r in results)


def test_pipeline_keeps_columns_and_packs_what_is_left(spark, test_data_dir):
    import corpus_pipeline

    folder = os.path.join(test_data_dir, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = components.stored(stage(spark, docs, folder), "stage")
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.5 * counts[0]
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert pieces.select("doc_id").distinct().count() == counts[-1]
