"""Token counts of documents in flat token files that have no index.

A flat file is token ids one after another, with one id that ends every
document.  Files are searched in blocks; a prefix scan over the blocks joins
documents that reach from one block into the next.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


#: Bytes of token files that one task reads.
TASK_BYTES = 8 << 20


def _opened(uri: str) -> pa.NativeFile:
    """The file at ``uri``, opened for reads at any place, without Spark."""
    # Spark gives paths as they are, without the escapes of a URI.
    store, path = FileSystem.from_uri(quote(uri, safe="/:@"))
    return store.open_input_file(path)


def _opens(uri: str) -> bool:
    try:
        _opened(uri).close()
    except (OSError, pa.ArrowException):
        return False
    return True


def read_token_blocks(spark: SparkSession, path: str, block_bytes: int = 1 << 20) -> DataFrame:
    """Blocks of the flat files below ``path``: ``file``, ``block`` (from 0) and ``data``.

    Files may have any size: they are listed by length only, and each task
    opens them where they are and reads its own blocks.  Stores that only Spark
    can open are the exception.  There a file is read as one value, so it has
    to stay below 2 GB and fit in a task's memory.  Empty files have no blocks.
    """
    files = spark.read.format("binaryFile").load(path).where("length > 0")
    starts = F.sequence(F.lit(0), F.expr(f"cast((length - 1) div {block_bytes} as int)"))
    listed = files.agg(F.min("path"), F.sum("length")).first()
    if listed[0] is None or _opens(listed[0]):
        ranges = files.select(F.col("path").alias("file"), F.explode(starts).alias("block"))

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i, (uri, block) in enumerate(zip(*(c.to_pylist() for c in batch.columns))):
                    with _opened(uri) as source:
                        data = source.read_at(block_bytes, block * block_bytes)
                    yield pa.RecordBatch.from_arrays(
                        [*(c.slice(i, 1) for c in batch.columns), pa.array([data], pa.binary())], ["file", "block", "data"]
                    )

        # One large file is shared out among many tasks, too.
        tasks = (listed[1] or 0) // TASK_BYTES + 1
        return ranges.repartition(tasks).mapInArrow(read, "file string, block int, data binary")
    blocks = F.transform(
        starts,
        lambda i: F.struct(i.alias("block"), F.substring("content", i * block_bytes + 1, F.lit(block_bytes)).alias("data")),
    )
    return files.select(F.col("path").alias("file"), F.inline(blocks))


def count_tokens(blocks: DataFrame, end_id: int, width: int = 2) -> DataFrame:
    """One row per document of the flat files: ``file``, ``document`` (from 0), ``start`` and ``n_tokens``.

    ``blocks`` has ``file``, ``block`` and ``data``; all blocks of a file but
    the last have the same length, a multiple of ``width`` (bytes of a
    little-endian id).  The end ids aren't counted.  Two end ids in a row hold
    an empty document between them.  Tokens after the last end id are a document too.  Null
    or empty blocks hold nothing, and no blocks give no rows.
    """
    kind = np.dtype(f"<u{width}")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, data in enumerate(batch.column("data")):
                if not data.is_valid:
                    continue
                ids = np.frombuffer(data.as_buffer(), kind)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("file").slice(i, 1), batch.column("block").slice(i, 1), pa.array([len(ids)], pa.int64()),
                     pa.array([np.flatnonzero(ids == end_id)], pa.list_(pa.int64()))],
                    ["file", "block", "n", "ends"],
                )

    found = blocks.select("file", F.col("block").cast("int"), "data").mapInArrow(
        search, "file string, block int, n long, ends array<long>"
    )
    order = Window.partitionBy("file").orderBy("block")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    placed = found.withColumn("at", F.coalesce(F.sum("n").over(before), F.lit(0)))
    ends = F.transform("ends", lambda e: e + F.col("at"))
    last_block = F.lead("block").over(order).isNull()
    length = F.col("at") + F.col("n")
    open_end = last_block & (F.col("n") > 0) & (F.coalesce(F.get("ends", F.size("ends") - 1), F.lit(-1)) < F.col("n") - 1)
    placed = placed.select(
        "file", "block", F.when(open_end, F.concat(ends, F.array(length))).otherwise(ends).alias("ends")
    )
    scanned = placed.select(
        "file",
        "ends",
        F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)).alias("documents"),
        (F.coalesce(F.max(F.array_max("ends")).over(before), F.lit(-1)) + 1).alias("begin"),
    )
    previous = lambda i: F.coalesce(F.get("ends", i - 1) + 1, F.col("begin"))
    documents = F.transform(
        "ends",
        lambda end, i: F.struct(
            (F.col("documents") + i).alias("document"), previous(i).alias("start"), (end - previous(i)).alias("n_tokens")
        ),
    )
    return scanned.select("file", F.inline(documents))
