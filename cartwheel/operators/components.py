"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has a link.

    ``edges`` holds nodes ``a`` and ``b`` of any type that has an order. Returns ``node`` and
    ``root``. Each turn links the larger neighbours of every node to its
    smallest neighbour, then the smaller ones, until only stars are left; a
    chain of n nodes takes about log n turns. Links are never gathered by node,
    so a node with very many of them is no burden. Links of a node to itself,
    repeated links and NULL ends change nothing.
    """
    links = (
        edges.where("a != b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
        .checkpoint()
    )
    before = None
    while True:
        links = _to_smallest(_to_smallest(links, larger=True), larger=False).checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to the smallest node around it."""
    ways = links.select("a", "b")
    if larger:
        ways = ways.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = ways.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = ways.join(least, "a").where(F.col("b") > F.col("a") if larger else F.col("b") != F.col("least"))
    out = moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not larger:
        out = out.union(least.select("a", F.col("least").alias("b")))
    return out.where("a != b").distinct()
