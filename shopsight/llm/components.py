"""Groups of linked items: connected components, and links found through shared buckets.

Both work on Spark tables only.  Links, labels and buckets never reach the
driver, and no task takes a whole group: minima are pre-aggregated before the
shuffle, and joins on a frequent key have two plain sides, which adaptive
execution can split.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.llm.tables import discard, stored

#: Rows of three numbers that may go to every executor, about 12 MB.  Beyond it both sides are shuffled.
BROADCAST_ROWS = 500_000


def _flattened(parent: DataFrame) -> DataFrame:
    """Follow the (node, root) pointers of a stored table, which is deleted, to their ends by pointer doubling."""
    while True:
        up = parent.select(F.col("node").alias("root"), F.col("root").alias("higher"))
        higher = F.coalesce("higher", "root")
        moved = (higher != F.col("root")).alias("moved")
        further = stored(parent.join(up, "root", "left").select("node", higher.alias("root"), moved), "pointers")
        discard(parent)
        parent = further
        if parent.where("moved").isEmpty():
            return parent


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has two columns of one orderable type, a node pair per row;
    repeated pairs, both directions and self-links are fine, and pairs with a
    null are left out.  Returns ``node`` and ``root`` for every node of a
    pair of different nodes; no links give no rows.

    Every round points each node to its smallest neighbour, follows these
    pointers to their ends and contracts the links to what they lead to.  A
    round at least halves the nodes that still have links.
    """
    a, b = links.columns
    links = links.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).where(F.col(a) != F.col(b))
    links = stored(links.distinct(), "links")
    found = None
    while found is None or not links.isEmpty():
        both = links.union(links.select("b", "a"))
        parent = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
        parent = _flattened(stored(parent.select("node", F.least("node", "root").alias("root")), "pointers"))
        if found is None:
            found = parent
        else:
            step = parent.select(F.col("node").alias("root"), F.col("root").alias("next"))
            higher = found.join(step, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
            higher = stored(higher, "roots")
            discard(found)
            found = higher
        at_a = parent.select(F.col("node").alias("a"), F.col("root").alias("ra"))
        at_b = parent.select(F.col("node").alias("b"), F.col("root").alias("rb"))
        rest = links.join(at_a, "a").join(at_b, "b").where("ra <> rb")
        rest = stored(rest.select(F.least("ra", "rb").alias("a"), F.greatest("ra", "rb").alias("b")).distinct(), "links")
        discard(links)
        if parent is not found:
            discard(parent)
        links = rest
    discard(links)
    return found.select("node", "root")


def _with_links(roots: DataFrame, links: DataFrame) -> DataFrame:
    """Components under further links."""
    if links.isEmpty():
        return roots
    # Known components are one link per item now.
    return connected_components(roots.select(F.col("root").alias("a"), F.col("node").alias("b")).union(links))


def _linked_across(keys: DataFrame, roots: DataFrame, verify: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Components that also have the links between asking and answering items of a bucket.

    Each bucket's members are first held against its hub, the answering item
    with the smallest ``place``.  Then most of a crowd lie in the hub's
    component, and only the others are paired with all they meet.
    """
    keys = stored(keys, "keys")

    def around_hubs(roots: DataFrame) -> DataFrame:
        each = keys.join(roots.withColumnRenamed("node", "item"), "item", "left").withColumn("root", F.coalesce("root", "item"))
        hubs = each.where("not asks").groupBy("bucket").agg(F.min(F.struct("place", "item", "root")).alias("hub"))
        return each.join(hubs, "bucket").select("bucket", "item", "asks", "root", "hub", (F.col("root") != F.col("hub.root")).alias("apart"))

    def links(pairs: DataFrame) -> DataFrame:
        pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        return stored(verify(pairs).select("a", "b"), "links")

    spokes = around_hubs(roots).where("apart").select(F.col("item").alias("a"), F.col("hub.item").alias("b"))
    roots = _with_links(roots, links(spokes))
    placed = stored(around_hubs(roots).drop("hub"), "keys")
    discard(keys)
    asking = placed.where("asks").select("bucket", F.col("item").alias("a"), F.col("root").alias("ra"), F.col("apart").alias("apart_a"))
    answering = placed.where("not asks").select("bucket", F.col("item").alias("b"), F.col("root").alias("rb"), F.col("apart").alias("apart_b"))
    met = asking.where("apart_a").join(answering, "bucket").union(asking.where("not apart_a").join(answering.where("apart_b"), "bucket"))
    more = links(met.where("ra <> rb"))
    discard(placed)
    return _with_links(roots, more)


def bucket_components(
    members: DataFrame, verify: Callable[[DataFrame], DataFrame], finer: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Components under links between items that share a bucket and pass ``verify``.

    ``members`` has ``bucket`` and ``item`` (one row per membership).
    ``verify`` takes distinct pairs ``a < b`` and returns those that are
    links.  Returns ``node`` and ``root`` (the smallest linked item) for every
    linked item.

    The result is that of verifying all pairs of every bucket, without forming
    them: first each bucket's members are held against its smallest and its
    largest item.  Only in buckets whose members then still lie in different
    components are pairs across these components verified.

    Where many items are alike but not linked, these pairs grow with the square
    of their number.  ``finer`` avoids that: it takes the items left (``item``)
    and returns buckets in which every two linked ones meet, with ``bucket``,
    ``item``, ``asks`` and ``place`` as in ``similar_set_keys``.
    """
    ends = members.groupBy("bucket").agg(F.min("item").alias("low"), F.max("item").alias("high"), F.count("*").alias("n"))
    ends = stored(ends.where("low < high"), "buckets")
    wide = ends.where("n > 2").select("bucket", "low", "high")
    crowded = members.join(F.broadcast(wide) if wide.count() <= BROADCAST_ROWS else wide, "bucket")
    crowded = stored(crowded.select("bucket", "item", "low", "high"), "crowded")
    pairs = (
        ends.select(F.col("low").alias("a"), F.col("high").alias("b"))
        .union(crowded.select("low", "item"))
        .union(crowded.select("item", "high"))
        .where("a < b")
        .distinct()
    )
    links = stored(verify(pairs).select("a", "b"), "links")
    discard(ends)
    roots = connected_components(links)
    discard(links)

    root = F.coalesce("root", "item").alias("root")
    labelled = crowded.join(roots.withColumnRenamed("node", "item"), "item", "left").select("bucket", "item", root)
    labelled = stored(labelled.distinct(), "labelled")
    discard(crowded)
    mixed = labelled.groupBy("bucket").agg(F.min("root").alias("r0"), F.max("root").alias("r1")).where("r0 < r1")
    still_open = stored(labelled.join(mixed.select("bucket"), "bucket"), "labelled")
    discard(labelled)
    if finer is not None:
        roots = _linked_across(finer(still_open.select("item").distinct()), roots, verify)
        discard(still_open)
        return roots
    left = still_open.select("bucket", F.col("item").alias("a"), F.col("root").alias("ra"))
    right = still_open.select("bucket", F.col("item").alias("b"), F.col("root").alias("rb"))
    rest = left.join(right, "bucket").where("ra < rb")
    rest = rest.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    more = stored(verify(rest).select("a", "b"), "links")
    discard(still_open)
    return _with_links(roots, more)
