"""SimHash near-duplicates: 64-bit fingerprints linked at a few differing bits.

Two fingerprints that differ in at most ``d`` bits agree, up to one bit, in
one of ``(d + 1) // 2`` segments.  So every fingerprint is filed under each of
its segments with one bit left out, and equal keys give all candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.llm.components import bucket_components
from shopsight.llm.tables import stored
from shopsight.llm.text import joined_bytes, text_slices, word_spans
from shopsight.sources.storage import table_path

#: Fingerprints that one task files under their keys.
ITEMS_PER_TASK = 20_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def text_fingerprints(texts: pa.Array, shingle: int, seed: int = 42) -> np.ndarray:
    """64-bit fingerprint of each text: a bit is set if over half of its shingle hashes have it.

    Words are runs without ASCII white space, with A-Z in lower case.  A text
    of fewer words than ``shingle`` is one shingle; without a word it is 0.
    """
    data, offsets = joined_bytes(texts)
    starts, ends, first = word_spans(data, offsets)
    out = np.zeros(len(texts), np.uint64)
    if not len(starts):
        return out
    # Keep each word and one blank after it, so a shingle is one run of bytes.
    sizes = ends - starts
    at = np.cumsum(sizes + 1) - (sizes + 1)
    spaced = np.full(int(at[-1] + sizes[-1] + 1), 0x20, np.uint8)
    inside = np.ones(len(spaced), dtype=bool)
    inside[at + sizes] = False
    cover = np.zeros(len(data) + 1, np.int8)
    cover[starts] += 1
    cover[ends] -= 1
    spaced[inside] = _LOWER[data[np.cumsum(cover[:-1], dtype=np.int8).astype(bool)]]
    words = np.diff(first)
    shingles = np.where(words > 0, np.maximum(words - shingle + 1, 1), 0)
    has = np.flatnonzero(shingles)
    shingles = shingles[has]
    begin = np.cumsum(shingles) - shingles
    index = np.repeat(first[:-1][has] - begin, shingles) + np.arange(int(shingles.sum()))
    last = np.minimum(index + shingle - 1, np.repeat(first[1:][has] - 1, shingles))
    whole, digest = spaced.tobytes(), xxhash.xxh64_intdigest
    spans = zip(at[index].tolist(), (at + sizes)[last].tolist())
    hashes = np.fromiter((digest(whole[a:b], seed) for a, b in spans), np.uint64, len(index))
    # Per text, count the set bits one byte lane at a time.
    lanes = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)
    bits = np.zeros((len(has), 64), dtype=bool)
    for lane in range(8):
        ones = np.unpackbits(lanes[:, lane : lane + 1], axis=1, bitorder="little")
        bits[:, 8 * lane : 8 * lane + 8] = 2 * np.add.reduceat(ones, begin, axis=0, dtype=np.int64) > shingles[:, None]
    out[has] = np.packbits(bits, axis=1, bitorder="little").view("<u8").ravel()
    return out


def fingerprints(docs: DataFrame, shingle: int, carry: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, ``fp`` (the fingerprint as a signed long) and ``carry`` of every row; see :func:`text_fingerprints`."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            fp = text_fingerprints(batch.column("text"), shingle).view(np.int64)
            carried = [batch.column(c) for c in carry]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(fp), *carried], ["doc_id", "fp", *carry])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *carry)
    types = "".join(f", `{c}` {docs.schema[c].dataType.simpleString()}" for c in carry)
    return rows.mapInArrow(hashed, f"doc_id long, fp long{types}")


def wildcard_keys(fp: str, max_bits: int) -> F.Column:
    """Keys of a fingerprint: each segment with each of its bits left out in turn.

    A key is the segment's masked value, or'ed with the number of the bit left
    out in bits that no segment value reaches.
    """
    segments = (max_bits + 1) // 2 or 1
    edges = [64 * s // segments for s in range(segments + 1)]
    keys = []
    for low, high in zip(edges, edges[1:]):
        value = F.shiftrightunsigned(F.col(fp), low).bitwiseAND((1 << (high - low)) - 1)
        keys += [
            F.struct(F.lit(low + bit).cast("byte").alias("bit"), value.bitwiseAND(~(1 << bit)).alias("value"))
            for bit in range(high - low)
        ]
    return F.array(*keys)


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3, carry: tuple[str, ...] = ()) -> DataFrame:
    """Link documents whose fingerprints differ in at most ``max_bits`` (1 to 62) bits.

    Returns one row per input row: ``doc_id``, ``fp`` and ``component_id``,
    the smallest ``doc_id`` that can be reached over links, itself included,
    then ``root``, a fingerprint of the component that no other one has, and
    the columns ``carry``.
    Null, empty and blank texts have fingerprint 0 and are linked like any
    other.  Rows with a null ``doc_id`` get a component but never name one,
    unless all its rows have none.  An empty table gives no rows, and other
    input columns are left out.

    Equal fingerprints are one item from the start, however many copies there
    are, so only distinct fingerprints are indexed and compared.
    """
    prints = stored(fingerprints(docs, shingle, carry), "fingerprints")
    items = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    # Every item becomes 64 rows, so small tasks are cut from what reads as a small table.
    items = items.repartition(items.count() // ITEMS_PER_TASK + 1)
    members = items.select(F.explode(wildcard_keys("fp", max_bits)).alias("bucket"), F.col("fp").alias("item"))
    roots = bucket_components(
        members.select(
            # Bit number and masked value in one long: the value has at most 32 bits for 3 or more bits.
            F.xxhash64("bucket.bit", "bucket.value").alias("bucket") if max_bits < 3
            else F.shiftleft(F.col("bucket.bit").cast("long"), 32).bitwiseOR(F.col("bucket.value")).alias("bucket"),
            "item",
        ),
        lambda pairs: pairs.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits),
    )
    rooted = items.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    names = stored(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "components")
    named = stored(rooted.join(names, "root").select("fp", "component_id", "root"), "components")
    return prints.join(named, "fp").select("doc_id", "fp", "component_id", "root", *carry)


def one_per_component(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """Exactly one row of each near-duplicate component, with all columns of ``docs``.

    The row with the smallest ``doc_id`` stays; null ids come last, and of
    different texts with one id the one with the smallest SHA-256 stays.  Rows
    equal in both are interchangeable.  An empty table gives no rows.
    """
    rows = docs.select(
        F.struct(*docs.columns).alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text",
        F.sha2(F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary"), 256).alias("digest"),
    )
    found = near_duplicates(rows, shingle, max_bits, carry=("digest",))
    own = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "digest")
    counted = stored(found.groupBy("root", own.alias("own")).agg(F.count("*").alias("n")), "row-counts")
    first = counted.groupBy("root").agg(F.min("own").alias("first"))
    # Only rows that go and rows that are there several times need to be looked up.
    marked = counted.join(first, "root").withColumn("goes", F.col("own") != F.col("first")).where("goes or n > 1")
    marked = stored(marked.select("own", "goes"), "row-marks")
    looked_up = rows.select("row", own.alias("own")).join(marked, "own", "left")
    single = looked_up.where("goes is null").select("row.*")
    repeated = looked_up.where("not goes").groupBy("own").agg(F.first("row").alias("row")).select("row.*")
    return single.unionByName(repeated)


def documents_with_components(docs: DataFrame) -> DataFrame:
    """Fingerprint (hexadecimal) and near-duplicate component of each document."""
    return near_duplicates(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of the documents table."""
    return documents_with_components(spark.read.parquet(table_path(data_dir, "documents")))
