"""Connected components and directed circles of a large set of links, without gathering them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kaiji.sources.store import stored


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``; the root is the component's smallest node.

    Alternates the two star operations of Kiveris et al., "Connected
    Components in MapReduce and Beyond": hang every larger neighbour, then
    every smaller one, under the smallest neighbour.  Each round is grouped
    minima (summed up before the shuffle) and joins that Spark can split, and
    is written to the shared folder, so no task holds one component.  The
    rounds end when every node hangs directly under its root.
    """
    edges = stored(
        links.filter("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), "links"
    )
    before = None
    while (now := _state(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        low = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("low"))
        large = both.join(low, "node").filter("root > node").select(F.col("root").alias("node"), F.col("low").alias("root")).distinct()
        low = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(low, "node").filter("root <> low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        edges = stored(small.unionByName(low.withColumnRenamed("low", "root")).distinct(), "links")
    return edges.unionByName(edges.select(F.col("root").alias("node"), "root").distinct())


def _state(edges: DataFrame) -> tuple:
    """A fingerprint of the set of links, to see when it stops changing."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())


def circles(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node on a directed circle of ``links(a, b)``.

    Nodes that reach each other share a root, the smallest of them.  Each turn
    first drops links that begin or end a chain, which most do.  Then every node
    learns the smallest node that reaches it; those with the same one that also
    lead back to it are one group.  The turns end when no link is left.  Rounds
    within a turn follow the longest shortest path, each with grouped minima and
    joins, written to the shared folder.
    """
    edges = stored(links.filter("a <> b").select("a", "b").distinct(), "arcs")
    found = [edges.select(F.col("a").alias("node"), F.col("a").alias("root")).limit(0)]
    while not (edges := _inner(edges)).isEmpty():
        least = _least_origins(edges)
        ends = [least.select(F.col("node").alias(end), "root") for end in ("a", "b")]
        edges = stored(edges.join(ends[0], "a").join(ends[1], ["b", "root"]).select("a", "b", "root"), "arcs")
        members = _leading_back(edges)
        found.append(members)
        for end in ("a", "b"):
            edges = edges.join(members.select(F.col("node").alias(end)), end, "left_anti")
        edges = edges.select("a", "b")
    members = reduce(DataFrame.unionByName, found)
    # A root that nothing leads back to is on no circle.
    return members.join(members.filter("node <> root").select("root").distinct(), "root", "left_semi").select("node", "root")


def _inner(edges: DataFrame) -> DataFrame:
    """Links that some link leads to and some link follows, until that holds for all."""
    edges, before = stored(edges, "arcs"), -1
    while (now := edges.count()) != before:
        before = now
        follows = edges.select(F.col("b").alias("a")).distinct()
        leads = edges.select(F.col("a").alias("b")).distinct()
        edges = stored(edges.join(follows, "a", "left_semi").join(leads, "b", "left_semi").select("a", "b"), "arcs")
    return edges


def _least_origins(edges: DataFrame) -> DataFrame:
    """``(node, root)``: the smallest node that reaches each node, or the node itself."""
    nodes = edges.select(F.col("a").alias("node")).unionByName(edges.select(F.col("b").alias("node"))).distinct()
    state = stored(nodes.select("node", F.col("node").alias("root"), F.lit(True).alias("moved")), "origins")
    while not (moved := state.filter("moved")).isEmpty():
        offers = edges.join(moved.select(F.col("node").alias("a"), "root"), "a").groupBy(F.col("b").alias("node")).agg(F.min("root").alias("offer"))
        better = F.coalesce(F.col("offer") < F.col("root"), F.lit(False))
        state = stored(state.join(offers, "node", "left").select("node", F.least("root", "offer").alias("root"), better.alias("moved")), "origins")
    return state.select("node", "root")


def _leading_back(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for the roots of ``edges(a, b, root)`` and all nodes from which a path leads to their root."""
    last = members = stored(edges.select(F.col("root").alias("node"), "root").distinct(), "members")
    while not last.isEmpty():
        before = edges.join(last.select(F.col("node").alias("b")), "b").select(F.col("a").alias("node"), "root").distinct()
        last = stored(before.join(members, "node", "left_anti").select("node", "root"), "members")
        members = stored(members.unionByName(last), "members")
    return members
