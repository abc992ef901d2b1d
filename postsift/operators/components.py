"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (columns ``a``, ``b``) can reach.

    Returns ``node`` and ``component``.  Links are rewired in turns towards the
    smallest neighbour: first those to larger neighbours, then those to smaller
    ones, until every component is a star around its smallest node.  That takes
    a number of turns in the order of the logarithm of the longest path, each
    written to the checkpoint folder, and never more links than there were.
    """
    stars = materialize(_ordered(links), "links")
    seen = None
    while (now := _digest(stars)) != seen:
        seen = now
        stars = materialize(_to_smaller(_to_larger(stars)), "links")
    nodes = stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(stars.select("b", "b").distinct())


def _ordered(links: DataFrame) -> DataFrame:
    return (links.where("a != b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _digest(links: DataFrame):
    return links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b").cast("long"))).first()


def _to_larger(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to its smallest one."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _to_smaller(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least).distinct()
