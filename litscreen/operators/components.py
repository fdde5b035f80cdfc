"""Connected components of a graph given as pairs of node numbers.

Rounds of two steps turn every component into a star around its smallest
node: each node passes the smallest node it knows on to its larger
neighbours, then to its smaller ones. The number of rounds grows with the
logarithm of the component sizes. No neighbour list is ever gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from litscreen.workspace import staged


def _pass_on(edges: DataFrame, larger: bool) -> DataFrame:
    """Edges ``(a, b)`` with ``a < b``. Connect the larger (or the smaller)
    neighbours of each node, and in the latter case the node itself, to the
    smallest node among the node and its neighbours."""
    if larger:
        around = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionAll(edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
    else:
        around = edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    least = around.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    met = around.join(least, "u")
    passed = met.where("v > u") if larger else met.where("v <> m")
    linked = passed.select(F.col("m").alias("a"), F.col("v").alias("b"))
    if not larger:
        linked = linked.unionAll(least.select(F.col("m").alias("a"), F.col("u").alias("b")))
    return linked.distinct()


def connected(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges`` (two columns of whole
    numbers, the smaller first), where ``root`` is the smallest node of its
    component. No edges give no rows."""
    a, b = edges.columns
    edges = staged(edges.select(F.col(a).alias("a"), F.col(b).alias("b")), "edges")
    state = None
    while True:
        after = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if after == state or not after[0]:
            break
        state = after
        edges = staged(_pass_on(_pass_on(edges, larger=True), larger=False), "edges")
    stars = edges.select(F.col("b").alias("node"), F.col("a").alias("root"))
    return stars.unionAll(stars.select(F.col("root").alias("node"), "root").distinct())
