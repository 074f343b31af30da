"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarerisk.session import checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) of every node in ``links`` (columns ``a`` and ``b``, long): root is the component's least node.

    Each round hangs the neighbours of a node on its least neighbour, first the greater and then
    the smaller ones, until nothing changes. Only minimums are gathered per node, never its
    neighbours, so a node with very many links is no burden. Self-links and repeats are ignored.
    """
    held = checkpoint(_directed(links, "a", "b"))
    state = _state(held)
    while state[0]:
        both = held.unionByName(held.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        held = _directed(both.join(least, "a").where("b > a"), "b", "m")
        least = held.groupBy("a").agg(F.min("b").alias("m"))
        held = held.join(least, "a")
        held = checkpoint(_directed(held.select("b", "m").union(held.select("a", "m")).toDF("b", "m"), "b", "m"))
        before, state = state, _state(held)
        if state == before:
            break
    roots = held.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(roots.select("root", "root").distinct())


def _directed(links: DataFrame, a: str, b: str) -> DataFrame:
    """Distinct links from the greater to the smaller node."""
    return (links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
            .where("a <> b").distinct())


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
