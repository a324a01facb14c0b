"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hangar.session import checkpoint_root


def star(pairs: DataFrame) -> DataFrame:
    """Of rows (node, other): every row with ``least``, the smallest of its node's neighbourhood.

    A graph has about as many nodes as links, so its nodes are joined by sort-merge and never
    broadcast: Spark's driver would have to hold them.
    """
    least = pairs.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
    return pairs.hint("merge").join(least, "node")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the undirected ``links`` (a, b): component is the
    smallest node that can be reached.

    Each round turns every node's neighbourhood into a star around its smallest member, first
    towards larger neighbours, then towards smaller ones, until nothing changes; the number of
    rounds grows with the logarithm of the longest chain. Minima are pre-aggregated before the
    shuffle and joined back; adaptive execution splits that join where a node has very many
    neighbours. Every round is checkpointed in the shared folder.
    """
    checkpoint_root(links.sparkSession)

    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    edges = edges.checkpoint()
    state = None
    while True:
        both = edges.selectExpr("a AS node", "b AS other").unionAll(edges.selectExpr("b AS node", "a AS other"))
        large = star(both).where("other > node").selectExpr("other AS node", "least AS other").distinct()
        small = star(large)
        edges = small.selectExpr("other AS a", "least AS b").unionAll(small.selectExpr("node AS a", "least AS b"))
        edges = edges.where("a != b").distinct().checkpoint()
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            roots = edges.select(F.col("b").alias("a"), "b").distinct()
            return edges.unionAll(roots).toDF("node", "component")
        state = now
