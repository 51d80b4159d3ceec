"""Harmonic packing: fill fixed-length training sequences with pieces of documents.

A sequence of capacity C holds exactly k pieces of a class whose pieces are at
most C / k long.  Each worker packs the rows of its own partition, so nothing
is shuffled, and a retried task rebuilds the same sequences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.llm.text import text_slices
from shopsight.llm.tokens import tokenizer_path, word_store
from shopsight.sources.storage import table_path

PIECES = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
])


def harmonic_cuts(n: int, capacity: int, classes: int, fill: float) -> list[tuple[int, int]]:
    """Cut ``n`` tokens into (length, class) pieces that fill their classes well.

    A piece of class k takes at least the share ``fill`` of the slot
    ``capacity // k``.  A longer remainder gives up a piece of exactly the
    next smaller slot.  What is shorter than the last class's slot gets
    class 0: it goes into the sequences that each worker fills back to back.
    """
    cuts = [(capacity, 1)] * (n // capacity)
    rest = n % capacity
    while rest:
        k = capacity // rest
        if k > classes:
            cuts.append((rest, 0))
            break
        if rest < fill * (capacity // k):
            k += 1
            if k > classes:
                cuts.append((rest, 0))
                break
        piece = min(rest, capacity // k)
        cuts.append((piece, k))
        rest -= piece
    return cuts


class _Worker:
    """Open sequences of one task: one for each class, and one filled back to back."""

    def __init__(self, capacity: int, classes: int, fill: float):
        self.capacity, self.classes, self.fill = capacity, classes, fill
        self.open: list[list[tuple]] = [[] for _ in range(classes + 1)]
        self.room = capacity
        self.next_id = TaskContext.get().partitionId() << 33
        self.out: list[tuple] = []

    def _close(self, k: int) -> None:
        offset = 0
        for doc, start, ids, total in self.open[k]:
            self.out.append((doc, start, len(ids), ids.tobytes(), total, self.next_id, offset))
            offset += len(ids)
        self.open[k] = []
        self.next_id += 1

    def _pour(self, doc, start: int, ids: np.ndarray, total: int) -> None:
        while len(ids):
            part, ids = ids[: self.room], ids[self.room :]
            self.open[0].append((doc, start, part, total))
            start += len(part)
            self.room -= len(part)
            if not self.room:
                self._close(0)
                self.room = self.capacity

    def add(self, doc, ids: np.ndarray) -> None:
        start = 0
        for length, k in harmonic_cuts(len(ids), self.capacity, self.classes, self.fill):
            part = ids[start : start + length].copy()
            if k:
                self.open[k].append((doc, start, part, len(ids)))
                if len(self.open[k]) == k:
                    self._close(k)
            else:
                self._pour(doc, start, part, len(ids))
            start += length

    def finish(self) -> None:
        """Pour the classes' unfinished sequences together, so only one sequence stays short."""
        for k in range(1, self.classes + 1):
            for piece in self.open[k]:
                self._pour(*piece)
            self.open[k] = []
        if self.open[0]:
            self._close(0)

    def rows(self) -> pa.RecordBatch:
        columns = list(zip(*self.out)) or [()] * len(PIECES)
        self.out = []
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, PIECES)], schema=PIECES)


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = 2048,
    end_id: int = 1,
    classes: int = 32,
    fill: float = 0.99,
) -> DataFrame:
    """Pack whole documents into sequences of at most ``capacity`` tokens.

    A document is the ids of its text by the word tokenizer at path
    ``tokenizer``, then ``end_id``; a null or empty text is ``end_id`` alone.
    It is cut into pieces, and every id lies in exactly one of them.

    Returns one row per piece: ``doc_id``, ``start`` (ids of the document
    before it), ``length``, ``ids`` (little-endian unsigned 32-bit),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence.  Repeated
    rows are packed as often as they occur, a null ``doc_id`` stays null, an
    empty table gives no rows, and other input columns are left out.  Only
    the last sequence of each partition, and a class's rounding (``1 - fill``
    at most), leaves padding.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, worker = word_store(tokenizer), _Worker(capacity, classes, fill)
        for batch in text_slices(batches):
            flat, at = store.text_ids(batch.column("text"))
            for i, doc in enumerate(batch.column("doc_id").to_pylist()):
                worker.add(doc, np.append(flat[at[i] : at[i + 1]], np.uint32(end_id)))
            yield worker.rows()
        worker.finish()
        yield worker.rows()

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(
        pack,
        "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
    )


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Pieces of all documents in 2048-token sequences, ids given by their checksum."""
    packed = pack_documents(docs, tokenizer_path("word_bpe_49k.json"))
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def packed_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents table into training sequences."""
    return packed_pieces(spark.read.parquet(table_path(data_dir, "documents")))
