"""Connected components of a graph given as an edge table.

Alternates two steps until nothing changes: every node sends the smallest node
near it to its larger neighbours, then to its smaller ones.  Both keep the
components and flatten them into stars around their smallest node, in a number of
rounds that grows with the logarithm of the longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenalytics.session import materialize


def _stars(edges: DataFrame, large: bool) -> DataFrame:
    """One step.  ``edges`` has rows (a, b) with a > b, once each."""
    if large:
        near = edges.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e"))
        near = near.select("e.a", "e.b")
    else:
        near = edges
    # Smallest neighbour per node, combined before the shuffle: a node with many
    # neighbours is never gathered in one place.
    least = near.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    moved = near.join(least, "a")
    if large:
        pairs = moved.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        pairs = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))
    return pairs.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has a link.

    ``links`` has columns ``a`` and ``b``.  Returns ``node`` and ``component``;
    the smallest node of each component is left out.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    state = None
    while True:
        now = edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
        edges = materialize(_stars(_stars(edges, large=True), large=False))
