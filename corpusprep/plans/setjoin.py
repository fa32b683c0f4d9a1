"""Groups of sets linked by a high Jaccard similarity, without comparing all pairs.

Each set's elements stand in one order for all sets, the rarest first. Two linked sets differ in
few elements, so the first element that both have comes early in both: only the first elements of
each set are indexed, and a pair is a candidate only if its elements stand early enough for the
two sizes. No link is lost, whatever the order; a good one keeps candidates few.

A family of near copies shares many elements, and its pairs grow with its square. So each member
is first compared with one, that with the fewest rarer elements, which is closest to what all have in
common. Members linked to it need no comparison among themselves. Only sets that are still in
different groups are compared pair by pair.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusprep.session import broadcast_if_small, materialize


def needed_overlap(a: Column, b: Column, percent: int) -> Column:
    """Elements that sets of sizes ``a`` and ``b`` must share to be linked."""
    return F.ceil((a + b) * percent / (100 + percent))


def indexed(size: Column, percent: int) -> Column:
    """How many of a set's first elements are indexed."""
    return size - F.ceil(size * percent / 100) + 1


def _possible(a: str, b: str, percent: int) -> Column:
    """Whether two sets can be linked if the element at ``place`` is the first that both have."""
    need = needed_overlap(F.col(f"{a}.size"), F.col(f"{b}.size"), percent)
    return (F.col(f"{a}.size") - F.col(f"{a}.place") >= need) & (F.col(f"{b}.size") - F.col(f"{b}.place") >= need)


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest of them, its larger or its other neighbours."""
    if larger:
        edges = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    # Stored before the join, which can then split the edges of a node with many.
    least = materialize(edges.groupBy("src").agg(F.least("src", F.min("dst")).alias("least")))
    linked = edges.join(broadcast_if_small(least), "src")
    moved = linked.where("dst > src" if larger else "dst <> least").select(F.col("dst").alias("src"), F.col("least").alias("dst"))
    if not larger:
        moved = moved.unionByName(least.select("src", F.col("least").alias("dst")))
    return materialize(moved.distinct())


def _are_stars(edges: DataFrame) -> bool:
    """Whether each node has one edge down or only edges from above."""
    ends = edges.select(F.col("src").alias("node"), F.lit(1).alias("down"), F.lit(0).alias("up")).unionByName(
        edges.select(F.col("dst").alias("node"), F.lit(0).alias("down"), F.lit(1).alias("up")))
    nodes = ends.groupBy("node").agg(F.sum("down").alias("down"), F.max("up").alias("up"))
    return nodes.where("down + up > 1").limit(1).count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """node, label (smallest node of its component) for every node of ``edges``
    (columns src, dst; treated as undirected).

    Edges are moved until each component is a star around its smallest node, by turns those to a
    node's larger neighbours and those to its smaller ones. The number of turns grows with
    the logarithm of the edges, also for long chains. Each turn is stored in the shared
    checkpoint folder; only a count reaches the driver.
    """
    loops = edges.where("src = dst").select(F.col("src").alias("node"), F.col("dst").alias("label"))
    edges = materialize(edges.where("src <> dst").select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct())
    while not _are_stars(edges):
        edges = _stars(_stars(edges, larger=True), larger=False)
    labels = edges.select(F.col("src").alias("node"), F.col("dst").alias("label"))
    roots = labels.select(F.col("label").alias("node"), "label")
    return materialize(labels.unionByName(roots).unionByName(loops).groupBy("node").agg(F.min("label").alias("label")))


def linked_sets(index: DataFrame, verify: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """node, label (smallest set of its group) for every set that is linked to another.

    ``index`` has key (an element), set_id, size (of the set) and place (of the element in it, from 0),
    with at least the first ``indexed`` elements of every set. ``verify`` gets pairs src, dst and
    returns those that are linked.
    """
    # One shuffle of four numbers a row serves both the groups and the join.
    parted = index.select("key", F.struct("place", "set_id", "size").alias("one")).repartition("key")
    groups = parted.groupBy("key").agg(F.min("one").alias("hub"), F.min("one.size").alias("least"), F.count(F.lit(1)).alias("n")).where("n > 1")
    partner = F.greatest("least", F.ceil(F.col("one.size") * percent / 100))
    shared = materialize(parted.join(groups, "key").where(
        F.col("one.size") - F.col("one.place") >= needed_overlap(F.col("one.size"), partner, percent)).select("key", "one", "hub"))
    near = materialize(shared.where((F.col("one.set_id") != F.col("hub.set_id")) & _possible("one", "hub", percent))
                       .select(F.col("one.set_id").alias("src"), F.col("hub.set_id").alias("dst")).distinct())
    links = materialize(verify(near))
    labels = connected_components(links)

    labelled = materialize(shared.withColumn("node", F.col("one.set_id")).join(broadcast_if_small(labels), "node", "left")
                           .select("key", "one", F.coalesce("label", "node").alias("label")))
    open_keys = materialize(labelled.groupBy("key").agg(
        F.min_by("label", "one").alias("main"), F.min("label").alias("least"), F.max("label").alias("most"))
        .where("least < most").select("key", "main"))
    rest = labelled.join(broadcast_if_small(open_keys), "key")
    pairs = rest.where("label <> main").alias("a").join(
        rest.alias("b"), (F.col("a.key") == F.col("b.key")) & (F.col("a.label") != F.col("b.label")) & _possible("a.one", "b.one", percent))
    ids = [F.col("a.one.set_id"), F.col("b.one.set_id")]
    pairs = pairs.select(F.greatest(*ids).alias("src"), F.least(*ids).alias("dst")).distinct()
    seen = near.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    more = materialize(verify(materialize(pairs.join(seen, ["src", "dst"], "left_anti"))))
    if more.isEmpty():
        return labels
    return connected_components(labels.select(F.col("node").alias("src"), F.col("label").alias("dst")).unionByName(more.select("src", "dst")))
