"""Substring deduplication: repeated passages, found as near-equal paragraphs inside texts.

Texts are read as overlapping paragraphs of fixed length that start where the
words themselves say so, hence at the same words in every copy of a passage,
wherever it stands.  Those whose start occurs in several documents, and the
texts' own paragraphs (lines) whatever they start with, are filed by MinHash
bands, verified by their exact Jaccard similarity and joined into components.  Each component stays in one document.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shopsight.llm.components import bucket_components
from shopsight.llm.similar_sets import similar_set_keys
from shopsight.llm.tables import discard, stored
from shopsight.llm.text import joined_bytes, mixed, ragged_take, run_hashes, span_hashes, text_slices, word_spans
from shopsight.sources.storage import table_path

#: Words of a shingle, of a paragraph, and of the shortest passage that is always found.
SHINGLE, PARAGRAPH, PASSAGE = 5, 22, 51


def tune_bands(similarity: float, recall: float, rows: int) -> int:
    """Bands of ``rows`` MinHash values each that catch a pair of this similarity with this chance."""
    return ceil(log(1 - recall) / log(1 - similarity**rows))


def window_minima(values: np.ndarray, size: int) -> np.ndarray:
    """Smallest of every ``size`` consecutive values, by doubling the window."""
    width = 1
    while 2 * width <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    rest = size - width
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def paragraph_starts(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Word numbers at which paragraphs start.

    Of every run of starts that fit in the shortest passage, the one with the
    smallest shingle hash is taken.  ``first`` has the first word of each
    text, plus the total.
    """
    span = PASSAGE - PARAGRAPH + 1
    begin, fits = first[:-1], np.diff(first) - PARAGRAPH + 1
    short, long = (fits > 0) & (fits < span), fits >= span
    # The low bits hold the place, so a minimum also tells where it is.
    low = np.uint64((1 << max(int(len(shingles)).bit_length(), 1)) - 1)
    placed = (shingles & ~low) | np.arange(len(shingles), dtype=np.uint64)
    found = []
    if long.any():
        counts = fits[long] - span + 1
        at = np.repeat(begin[long] - (np.cumsum(counts) - counts), counts) + np.arange(int(counts.sum()))
        found.append(window_minima(placed, span)[at])
    if short.any():
        edges = np.stack((begin[short], begin[short] + fits[short]), 1).ravel()
        found.append(np.minimum.reduceat(np.append(placed, ~np.uint64(0)), edges)[::2])
    return np.unique(np.concatenate(found) & low).astype(np.int64) if found else np.zeros(0, np.int64)


def _shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the shingle at each word and of the word, the first word of each text, and the line each word is on."""
    data, offsets = joined_bytes(texts)
    starts, ends, first = word_spans(data, offsets)
    lines = np.searchsorted(np.flatnonzero(data == 0x0A), starts)
    words = span_hashes(data, starts, ends)
    return run_hashes(words, SHINGLE), words, first, lines


def _short_hashes(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(32)).astype(np.uint32)


def _lists(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Short hashes of the runs of ``flat``, one list each."""
    offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(_short_hashes(ragged_take(flat, starts, lengths)).view(np.int32)))


def beginning_hashes(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash of every beginning of each run of ``words``; ``lengths`` has the words of each run."""
    edges = np.cumsum(lengths) - lengths
    place = np.arange(len(words)) - np.repeat(edges, lengths)
    factors = mixed(np.arange(1, int(lengths.max(initial=0)) + 1, dtype=np.uint64)) | np.uint64(1)
    sums = np.append(np.uint64(0), np.cumsum(words * factors[place]))
    return mixed(sums[1:] - np.repeat(sums[edges], lengths))


def with_beginnings(docs: DataFrame, edges: DataFrame) -> DataFrame:
    """``edges`` with what follows there: hashes of the nearest word, the nearest two and so on, as far as a passage can go on.

    An edge lies before word number ``at`` of ``doc_id``; ``onwards`` tells
    whether the words after it or those before it count.  Only documents with
    an edge are read.
    """
    given = [c for c in edges.columns if c != "doc_id"]
    # A paragraph has two edges, so a document's list is bounded by its text.
    wanted = stored(edges.groupBy("doc_id").agg(F.collect_set(F.struct(*given)).alias("edges")), "edges")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            _, words, first, _ = _shingles(batch.column("text"))
            of_text = batch.column("edges")
            edge = of_text.flatten()
            text = np.repeat(np.arange(len(of_text)), np.diff(of_text.offsets.to_numpy()))
            at = edge.field("at").to_numpy()
            # Of a repeated id with several texts, each text has the edges that lie in it.
            fits = np.flatnonzero(at <= np.diff(first)[text])
            if not len(fits):
                continue
            edge, text, at = edge.take(pa.array(fits)), text[fits], at[fits]
            onwards = edge.field("onwards").to_numpy(zero_copy_only=False)
            place = first[text] + at
            left = np.minimum(np.where(onwards, first[text + 1] - place, at), PASSAGE - PARAGRAPH + 1)
            both_ways = np.concatenate((words, words[::-1]))
            near = ragged_take(both_ways, np.where(onwards, place, 2 * len(words) - place), left)
            hashes = pa.array(beginning_hashes(near, left).view(np.int64))
            found = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(left)).astype(np.int32)), hashes)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(text)), *(edge.field(c) for c in given), found], ["doc_id", *given, "beginnings"]
            )

    types = ", ".join(f"{c} {edges.schema[c].dataType.simpleString()}" for c in given)
    texts = docs.select("doc_id", "text").join(wanted, "doc_id")
    found = stored(texts.mapInArrow(read, f"doc_id long, {types}, beginnings array<bigint>"), "beginnings")
    discard(wanted)
    return found


def _extensions(docs: DataFrame, ends: DataFrame, kept: DataFrame) -> DataFrame:
    """Words next to the removed passages that the kept document has next to its paragraph of the same component too.

    Every beginning of the words at an edge is looked up by its hash, so rows
    grow with the passages and not with pairs of them.
    """
    edge = lambda onwards: F.struct(F.lit(onwards).alias("onwards"), F.col("end" if onwards else "start").alias("at"))
    going = ends.select("doc_id", "component_id", F.explode(F.array(F.when(F.col("first"), edge(False)), F.when(F.col("last"), edge(True)))).alias("edge"))
    going = going.where("edge is not null").select("doc_id", "component_id", "edge.*", F.lit(False).alias("stays"))
    own = kept.select("doc_id", "component_id", F.inline(F.array(edge(False), edge(True))), F.lit(True).alias("stays"))
    own = own.join(going.select("component_id", "onwards").distinct(), ["component_id", "onwards"], "left_semi")
    edges = with_beginnings(docs, going.unionByName(own))
    each = F.posexplode("beginnings").alias("n", "beginning")
    known = edges.where("stays").select("component_id", "onwards", each).distinct()
    met = edges.where("not stays").select("doc_id", "component_id", "onwards", "at", each)
    met = met.join(stored(known, "beginnings"), ["component_id", "onwards", "n", "beginning"])
    longest = met.groupBy("doc_id", "component_id", "onwards", "at").agg((F.max("n") + 1).alias("more"))
    return longest.select(
        "doc_id", F.expr("if(onwards, at, at - more)").alias("start"), F.expr("if(onwards, at + more, at)").alias("end"), "component_id"
    )


def _shared_parts(going: DataFrame, kept: DataFrame, contents: DataFrame) -> DataFrame:
    """Removed paragraphs without the words at their ends that the kept document's paragraphs don't have.

    Those equal to a kept paragraph stay whole, as do those that are only
    linked with it through others and share no shingle.
    """
    key = ["doc_id", "start", "end", "component_id", "kept_doc_id"]
    same = kept.select("component_id", "content").distinct()
    edited = stored(going.join(same, ["component_id", "content"], "left_anti").select(*key, "content"), "edited")
    compared = same.join(edited.select("component_id").distinct(), "component_id", "left_semi")
    known = compared.join(contents, "content").select("component_id", F.explode("shingles").alias("shingle")).distinct()
    own = edited.join(contents, "content").select(*key, F.posexplode("shingles").alias("at", "shingle"))
    found = own.join(stored(known, "kept-shingles"), ["component_id", "shingle"]).groupBy(*key).agg(
        F.min("at").alias("first_at"), F.max("at").alias("last_at")
    )
    cut = edited.drop("content").join(found, key, "left").select(
        "doc_id", (F.col("start") + F.coalesce("first_at", F.lit(0))).alias("start"),
        F.coalesce(F.col("start") + F.col("last_at") + SHINGLE, "end").alias("end"), "component_id", "kept_doc_id",
    )
    return going.join(same, ["component_id", "content"], "left_semi").select(*key).unionByName(cut)


def band_keys(hashes: np.ndarray, sizes: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One key per paragraph and band of ``rows`` MinHash values; ``sizes`` has the hashes of each paragraph."""
    factors = mixed(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)
    keys = np.zeros((len(sizes), bands), np.uint64)
    if not len(sizes):
        return keys
    sets, edges = mixed(hashes.astype(np.uint64)), np.cumsum(sizes) - sizes
    for band in range(bands):
        key = np.full(len(sizes), band + 1, np.uint64)
        for factor in factors[band * rows : (band + 1) * rows]:
            key = mixed(key * np.uint64(31) + np.minimum.reduceat(sets * factor, edges))
        keys[:, band] = key
    return keys


def paragraph_anchors(docs: DataFrame, bands: int, rows: int) -> DataFrame:
    """``doc_id``, ``piece`` and ``anchor`` of each paragraph that another document may hold too.

    A piece is a start (word number) in the high 32 bits and a number of words
    in the low ones.  A paragraph of fixed length has its first shingle's hash
    as anchor.  A line of at least that length is a paragraph as a whole, with
    all its band keys as anchors.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            shingles, _, first, lines = _shingles(batch.column("text"))
            at = paragraph_starts(shingles, first)
            begin = np.flatnonzero(np.diff(lines, prepend=-1))
            size = np.diff(np.append(begin, len(lines)))
            begin, size = begin[size >= PARAGRAPH], size[size >= PARAGRAPH]
            inside = _short_hashes(ragged_take(shingles, begin, size - SHINGLE + 1))
            keys = band_keys(inside, size - SHINGLE + 1, bands, rows)
            anchors = np.concatenate((shingles[at], keys.ravel()))
            size = np.concatenate((np.full(len(at), PARAGRAPH), np.repeat(size, bands)))
            at = np.concatenate((at, np.repeat(begin, bands)))
            text = np.searchsorted(first, at, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(text)), pa.array((at - first[text]) << 32 | size),
                 pa.array(anchors.view(np.int64))],
                ["doc_id", "piece", "anchor"],
            )

    return docs.select("doc_id", "text").mapInArrow(find, "doc_id long, piece long, anchor long")


def shared_paragraphs(docs: DataFrame, bands: int, rows: int) -> DataFrame:
    """Paragraphs with an anchor that another document has too, with hashes of their shingles.

    ``content`` is a hash of their set of shingles.
    """
    anchors = stored(paragraph_anchors(docs, bands, rows), "anchors")
    owners = anchors.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    common = stored(owners.where("low < high").select("anchor"), "anchors")
    # A document has at most two paragraphs per word, so its list is bounded by its text.
    wanted = stored(anchors.join(common, "anchor").groupBy("doc_id").agg(F.collect_set("piece").alias("pieces")), "pieces")
    discard(anchors, common)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            shingles, _, first, _ = _shingles(batch.column("text"))
            pieces = batch.column("pieces")
            text = np.repeat(np.arange(len(pieces)), np.diff(pieces.offsets.to_numpy()))
            piece = pieces.flatten().to_numpy()
            start, size = piece >> 32, piece & 0xFFFFFFFF
            # Of a repeated id with several texts, each text has the pieces that fit in it.
            fits = start + size <= np.diff(first)[text]
            text, start, size = text[fits], start[fits], size[fits]
            if not len(text):
                continue
            at, count = first[text] + start, size - SHINGLE + 1
            inside, edges = ragged_take(shingles, at, count), np.cumsum(count) - count
            # A hash of the set: repeated shingles count once, in any order.
            owner = np.repeat(np.arange(len(at)), count)
            ordered = inside[np.lexsort((inside, owner))]
            ordered[1:][(ordered[1:] == ordered[:-1]) & (owner[1:] == owner[:-1])] = 0
            content = mixed(np.add.reduceat(mixed(ordered), edges))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(text)), pa.array(start.astype(np.int32)),
                 pa.array((start + size).astype(np.int32)), pa.array(content.view(np.int64)),
                 _lists(shingles, at, count)],
                ["doc_id", "start", "end", "content", "shingles"],
            )

    texts = docs.select("doc_id", "text").join(wanted, "doc_id")
    found = stored(texts.mapInArrow(read, "doc_id long, start int, end int, content long, shingles array<int>"), "paragraphs")
    discard(wanted)
    return found


def _banded(contents: DataFrame, bands: int, rows: int) -> DataFrame:
    """Bucket keys of each content: one per band of ``rows`` MinHash values."""

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1024):
                batch = whole.slice(at, 1024)
                shingles = batch.column("shingles")
                hashes = shingles.flatten().to_numpy().view(np.uint32)
                keys = band_keys(hashes, np.diff(shingles.offsets.to_numpy()), bands, rows)
                of = pa.array(np.repeat(np.arange(batch.num_rows), bands))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.ravel().view(np.int64)), batch.column("content").take(of)], ["bucket", "item"]
                )

    return contents.mapInArrow(file, "bucket long, item long")


def repeated_passages(docs: DataFrame, similarity: float = 0.8, recall: float = 0.95, rows: int = 6) -> DataFrame:
    """Passages that another document holds too and that should go.

    Paragraphs are near-equal from a Jaccard ``similarity`` of their five-word
    shingles on.  Of every component of them the document with the smallest
    ``doc_id`` keeps its paragraphs; the others' are returned, joined where
    they overlap or touch, and extended by the words at both ends that the
    kept document has there too.  Any passage of at least 51 words that stands
    in several documents is found in all of them.  So is any line of at least
    22 words, if equal; of near-equal ones the share ``recall`` or more is found.

    Returns ``doc_id``, ``start`` and ``end`` (word numbers, end excluded),
    ``n_words``, ``component_id`` and ``kept_doc_id``.  Null, empty and short
    texts have no passages, repeats inside one document are no finding, rows
    with a null ``doc_id`` are left alone, repeated rows count once, and an
    empty table gives no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    docs = docs.where("doc_id is not null")
    bands = tune_bands(similarity, recall, rows)
    found = shared_paragraphs(docs, bands, rows)
    contents = stored(found.select("content", "shingles").dropDuplicates(["content"]), "contents")

    def similar(pairs: DataFrame) -> DataFrame:
        a = contents.select(F.col("content").alias("a"), F.col("shingles").alias("of_a"))
        b = contents.select(F.col("content").alias("b"), F.col("shingles").alias("of_b"))
        shared, either = F.size(F.array_intersect("of_a", "of_b")), F.size(F.array_union("of_a", "of_b"))
        return pairs.join(a, "a").join(b, "b").where(shared >= similarity * either)

    def by_rare_shingles(items: DataFrame) -> DataFrame:
        sets = contents.select(F.col("content").alias("item"), F.col("shingles").alias("members"))
        return similar_set_keys(sets.join(items, "item"), similarity)

    roots = bucket_components(_banded(contents, bands, rows), similar, by_rare_shingles)
    placed = found.select("doc_id", "start", "end", "content").join(roots.withColumnRenamed("node", "content"), "content", "left")
    placed = placed.select("doc_id", "start", "end", "content", F.coalesce("root", "content").alias("component_id")).distinct()
    placed = stored(placed, "placed")
    discard(found)
    keepers = placed.groupBy("component_id").agg(F.min("doc_id").alias("kept_doc_id"), F.max("doc_id").alias("other"))
    keepers = stored(keepers.where("kept_doc_id < other").drop("other"), "keepers")
    owned = placed.join(keepers, "component_id")
    kept, going = stored(owned.where("doc_id = kept_doc_id"), "kept"), owned.where("doc_id <> kept_doc_id")
    # Only where no other paragraph goes on does a passage have an end to look for.
    in_text = Window.partitionBy("doc_id").orderBy("start", "end", "component_id")
    before = F.max("end").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    reached = F.max("end").over(in_text.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ends = going.withColumns({
        "first": F.coalesce(F.col("start") > before, F.lit(True)),
        "last": (F.col("end") == reached) & F.coalesce(F.lead("start").over(in_text) > reached, F.lit(True)),
    })
    ends = stored(ends, "passage-ends")
    discard(placed)
    spans = _shared_parts(ends, kept, contents)
    longer = _extensions(docs, ends, kept).join(keepers, "component_id")
    spans = stored(spans.unionByName(longer), "spans")
    discard(kept, ends, contents)
    # Only paragraphs that overlap or touch are one passage: words between two passages may stand nowhere else.
    in_text = Window.partitionBy("doc_id").orderBy("start", "component_id")
    before = F.max("end").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    passage = F.sum(F.coalesce(F.col("start") > before, F.lit(True)).cast("int")).over(in_text)
    joined = spans.withColumn("passage", passage).groupBy("doc_id", "passage").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.min("component_id").alias("component_id"),
        F.min("kept_doc_id").alias("kept_doc_id"),
    )
    return joined.select("doc_id", "start", "end", (F.col("end") - F.col("start")).alias("n_words"), "component_id", "kept_doc_id")


@F.arrow_udf(StringType())
def _without_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for text, cuts in zip(texts.to_pylist(), spans.to_pylist()):
        if text is None or not cuts:
            out.append(text)
            continue
        data, offsets = joined_bytes(pa.array([text]))
        starts, _, _ = word_spans(data, offsets)
        starts = np.append(starts, len(data) - 1)
        whole, kept, at = data.tobytes(), [], 0
        # Of a repeated id with several texts, each text loses the passages that lie inside it.
        cuts = [c for c in cuts if c["end"] < len(starts)]
        for cut in sorted(cuts, key=lambda c: c["start"]):
            kept.append(whole[at : starts[cut["start"]]])
            at = int(starts[cut["end"]])
        kept.append(whole[at : len(data) - 1])
        out.append(b"".join(kept).decode("utf-8"))
    return pa.array(out, pa.string())


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Cut ``passages`` out of the texts; documents that lose every word are left out.

    All columns of ``docs`` stay; ``n_chars``, where there is one, follows the text.
    """
    spans = passages.groupBy(F.col("doc_id").alias("_of")).agg(F.collect_list(F.struct("start", "end")).alias("_spans"))
    cut = docs.join(stored(spans, "spans"), F.col("doc_id") == F.col("_of"), "left")
    changed = F.col("_spans").isNotNull()
    text = F.coalesce(_without_spans(F.when(changed, F.col("text")), "_spans"), "text")
    cut = cut.withColumn("text", text).where(~changed | F.col("text").rlike("[^ \\t-\\r]"))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars")))
    return cut.select(*docs.columns)


def repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated passages of the documents table."""
    return repeated_passages(spark.read.parquet(table_path(data_dir, "documents")))
