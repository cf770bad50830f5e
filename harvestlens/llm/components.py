"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestlens.llm.tables import stored


def _least_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("other").alias("least"))


def _with_least_neighbour(links: DataFrame, least: DataFrame) -> DataFrame:
    """``links(node, other)`` with the least of the node and its neighbours as ``least``."""
    return links.join(least, "node").withColumn("least", F.least("node", "least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's least neighbour."""
    both = edges.union(edges.select("other", "node"))
    # A node may have a large share of all links.  Spark splits such a key in a join
    # of plain tables only, so the least neighbours are stored first.
    found = _with_least_neighbour(both, stored(_least_neighbours(both), "least")).where("other > node")
    return found.select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the least of them.

    ``edges`` hold each link once, with ``node > other``.
    """
    found = _with_least_neighbour(edges, _least_neighbours(edges))
    moved = found.select(F.col("other").alias("node"), F.col("least").alias("other"))
    own = found.select("node", F.col("least").alias("other"))
    return moved.union(own).where("node != other").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links(a, b)`` with the least node it can reach.

    Returns ``node`` and ``component``, one row per node that has a link to
    another node.  Links with a null end or from a node to itself say nothing
    and are ignored.  Each round is stored in the shared folder, and rounds end
    when the links stop changing, after a number of rounds that grows with the
    logarithm of the longest path.
    """
    edges = stored(
        links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct(),
        "links",
    )
    before = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select("node", F.col("other").alias("component"))
        before = now
        edges = stored(_small_star(_large_star(edges)), "links")
