"""Shards along a Hilbert curve over several metadata columns.

Rows that are close in every column lie close on the curve, so a run of the
curve covers a narrow range of each column, and file statistics prune reads by
any of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsight.llm.tables import stored
from shopsight.sources.storage import table_path


def curve_steps(dims: int) -> list[int]:
    """The Hilbert curve in ``dims`` dimensions as a table of steps.

    A state is the curve's orientation in a cube: the corner ``e`` where it
    enters and the axis ``d`` along which it leaves.  Entry
    ``state * 2**dims + corner`` holds ``place * states + next state``: the
    place on the curve of the sub-cube at that corner, and its orientation.
    """
    size = 1 << dims
    states = dims * size

    def turn(x: int, by: int) -> int:
        by %= dims
        return ((x << by) | (x >> (dims - by))) & (size - 1)

    gray = [i ^ (i >> 1) for i in range(size)]
    place_of = {g: i for i, g in enumerate(gray)}
    trailing_ones = [next(k for k in range(dims + 1) if not i >> k & 1) for i in range(size)]
    steps = []
    for state in range(states):
        e, d = divmod(state, dims)
        for corner in range(size):
            place = place_of[turn(corner ^ e, -(d + 1))]
            enter = gray[2 * ((place - 1) // 2)] if place else 0
            axis = trailing_ones[place if place % 2 else place - 1] if place else 0
            entered, left = e ^ turn(enter, d + 1), (d + axis + 1) % dims
            steps.append(place * states + entered * dims + left)
    return steps


def curve_index(cells: list[Column], bits: int) -> Column:
    """Place on the Hilbert curve of a point given by one ``bits``-bit cell number per dimension."""
    dims = len(cells)
    size, states = 1 << dims, dims << dims
    steps = F.array(*[F.lit(s).cast("long") for s in curve_steps(dims)])
    corners = F.array(*[
        reduce(
            lambda a, b: a.bitwiseOR(b),
            [F.shiftleft(F.shiftright(c, level).bitwiseAND(1), i) for i, c in enumerate(cells)],
        )
        for level in reversed(range(bits))
    ])

    def descend(at: Column, corner: Column) -> Column:
        step = F.element_at(steps, (at % states * size + corner + 1).cast("int"))
        return F.floor(at / states) * size * states + step

    return F.floor(F.aggregate(corners, F.lit(0).cast("long"), descend) / states)


def _text_edges(values: DataFrame, cells: int) -> list[str]:
    """Upper ends of all cells but the last, which cut a text column ``value`` into about equally many rows.

    Texts are compared whole.  Only distinct values are sorted, and only the
    edges reach the driver.
    """
    counts = values.where("value is not null").groupBy("value").agg(F.count("*").alias("n"))
    counts = stored(counts.orderBy("value").withColumn("part", F.spark_partition_id()), "shard-values")
    parts = counts.groupBy("part").agg(F.sum("n").alias("held"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    parts = parts.select(
        "part", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"), F.sum("held").over(everywhere).alias("total")
    )
    in_part = Window.partitionBy("part").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = counts.withColumn("first", F.sum("n").over(in_part) - F.col("n")).join(parts, "part")
    cell = F.expr(f"(before + first) * {cells} div total").alias("cell")
    edges = placed.groupBy(cell).agg(F.max("value").alias("edge")).orderBy("cell").collect()
    return [r.edge for r in edges[:-1]]


def hilbert_shards(
    docs: DataFrame, by: tuple[str, ...] = ("source", "lang"), shards: int = 24, bits: int = 4, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Cut documents, in Hilbert order of the columns ``by`` and their size, into equal runs.

    Each dimension is quantised into ``2**bits`` cells of about equally many
    rows; texts are told apart and ordered by their whole length.  Rows in one cell follow each other by ``doc_id``.  Shard sizes
    differ by one row at most, whatever values are frequent.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 8 for the id;
    null: 8), ``text_crc32`` (null: that of an empty text), ``curve``,
    ``shard`` (from 0), ``slot`` (gapless from 0 in its shard) and the columns
    ``carry``.  Null metadata sorts first, repeated rows all get a slot, and
    an empty table gives no rows.
    """
    data = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    texts = [dict(docs.dtypes)[c] == "string" for c in by] + [False]
    # Null numbers come first; null texts are in the first cell as well.
    values = [F.col(c) if text else F.coalesce(F.col(c).cast("double"), F.lit(float("-inf"))) for c, text in zip(by, texts)]
    values.append(F.octet_length(data).cast("double"))
    rows = stored(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            (F.octet_length(data) + 8).cast("long").alias("size"),
            F.crc32(data).alias("text_crc32"),
            F.struct(*[value.alias(f"d{i}") for i, value in enumerate(values)]).alias("point"),
            F.struct(*carry, F.lit(None).alias("_")).alias("carried") if carry else F.lit(0).alias("carried"),
        ),
        "shard-rows",
    )
    dims = len(by) + 1
    shares = [k / (1 << bits) for k in range(1, 1 << bits)]
    places = [F.col(f"point.d{i}") for i in range(dims)]
    numbers = rows.agg(*[F.percentile_approx(F.lit(0.0) if text else p, shares, 10_000) for p, text in zip(places, texts)]).first()
    edges = [
        _text_edges(rows.select(p.alias("value")), 1 << bits) if text else of_numbers or []
        for p, text, of_numbers in zip(places, texts, numbers)
    ]
    cells = [
        reduce(lambda a, b: a + b, [F.coalesce((p > F.lit(e)).cast("int"), F.lit(0)) for e in own], F.lit(0))
        for p, own in zip(places, edges)
    ]
    ordered = rows.withColumn("curve", curve_index(cells, bits)).drop("point")
    ordered = ordered.orderBy("curve", "doc_id", "size", "text_crc32")
    # The id that Spark gives a row is its partition's number and its place there.
    ordered = stored(ordered.withColumn("row", F.monotonically_increasing_id()), "shard-order")
    part = F.shiftright("row", 33).alias("part")
    # One row per partition: the rows before it, and the total.
    parts = ordered.groupBy(part).agg(F.count("*").alias("n"))
    up_to = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everywhere = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    parts = parts.select(
        "part", (F.sum("n").over(up_to) - F.col("n")).alias("before"), F.sum("n").over(everywhere).alias("total")
    )
    ranked = ordered.withColumn("part", part).join(parts, "part")
    ranked = ranked.withColumn("rank", F.expr("before + (row & ((1L << 33) - 1))"))
    ranked = ranked.withColumn("shard", F.expr(f"cast(rank * {shards} div total as int)"))
    return ranked.select(
        "doc_id", "size", "text_crc32", "curve", "shard",
        F.expr(f"rank - (shard * total + {shards - 1}) div {shards}").alias("slot"),
        *[F.col("carried")[c].alias(c) for c in carry],
    )


def write_shards(docs: DataFrame, path: str, **options) -> None:
    """Write whole documents to ``path``, one folder per shard, each file a run of the curve.

    The columns that say where a document lies are added to its own, so a
    document column of such a name is an error.
    """
    if clash := {"size", "text_crc32", "curve", "shard", "slot"} & set(docs.columns):
        raise ValueError(f"rename these columns first: {', '.join(sorted(clash))}")
    kept = tuple(c for c in docs.columns if c != "doc_id")
    placed = hilbert_shards(docs, carry=kept, **options)
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(docs: DataFrame) -> DataFrame:
    """Shard and slot of each document; the shards' row counts are at most one apart."""
    return hilbert_shards(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "curve",
    )


def document_shards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place the documents table in 24 shards."""
    return document_shards(spark.read.parquet(table_path(data_dir, "documents")))
