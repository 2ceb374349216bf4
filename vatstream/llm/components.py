"""Connected components of a stored edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vatstream.llm.staging import stage


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the neighbours of every node (those above it, or below) to the smallest one."""
    if larger:
        pairs = edges.select(F.col("a").alias("node"), F.col("b").alias("near")).union(edges.select("b", "a"))
    else:
        pairs = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near"))
    least = stage(pairs.groupBy("node").agg(F.min("near").alias("least"))
                  .select("node", F.least("node", "least").alias("least")), "component-minima")
    linked = pairs.join(least, "node").filter("near > node" if larger else "near <> least").select(
        F.col("near").alias("a"), F.col("least").alias("b"))
    if not larger:
        linked = linked.union(least.select("node", "least"))
    return linked.filter("a <> b").distinct()


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node has one centre, and every centre is its own."""
    centres = edges.selectExpr("inline(array(struct(a as node, b as centre), struct(b as node, b as centre)))")
    return centres.groupBy("node").agg(F.min("centre").alias("low"), F.max("centre").alias("high")).filter(
        "low < high").isEmpty()


def shrink_components(edges: DataFrame) -> DataFrame:
    """One large and one small star: fewer steps lead from any node to its component's smallest.

    The edges returned, from a node `a` to a smaller one `b`, connect what `edges` connects. Nodes
    that share a `b` are of one component, though not all of a component need share one yet.
    """
    return stage(_star(stage(_star(edges, larger=True), "component-edges"), larger=False), "component-edges")


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node that has an edge: (node, component), the smallest node's id.

    `edges` has long columns a and b. Alternating large and small stars shrink every component
    to a star around its smallest node, in a number of rounds that grows with the logarithm of
    the number of nodes. Each round is stored, and a node with very many neighbours is only
    ever joined, never gathered in one task. An empty table has no components.
    """
    edges = stage(edges.select("a", "b").filter("a <> b"), "component-edges")
    while True:
        edges = shrink_components(edges)
        if _all_stars(edges):
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b")).distinct()
