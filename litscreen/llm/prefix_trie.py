"""The trie of conversation beginnings that several conversations share.

A node stands for one sequence of first turns. It is named by hashes that all
conversations with that beginning compute alike, so nodes meet by grouping.

What a node passes up to all the nodes above it is summed by depth bands. Each
node is exploded only to the nodes above it within its band of fixed height.
The tops of the bands form a trie of their own, which is lower by the height of
a band and is summed first in the same way; then the completed total of each
top counts where the band above ends. So rounds grow with the logarithm of the
depth, and no row is exploded more often than a band is high.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from litscreen.workspace import staged

#: Height of a depth band.
BAND = 8
#: Conversation ids in one piece of a list of ids.
PIECE = 4096


def _root() -> Column:
    """The node without turns."""
    return F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))


def _running(rows: DataFrame, value: Column, fold: Callable[[Column], Column], name: str) -> DataFrame:
    """Add ``name``: ``value`` folded over each conversation's turns so far, by a
    sum or an exclusive or. A conversation that lies in several parts of the
    table is folded in each part and continued from the parts before; only these
    few continuations are joined."""
    rows = rows.withColumn("_value", value)
    parts = rows.groupBy("conversation", "part").agg(fold(F.col("_value")).alias("_whole"))
    earlier = Window.partitionBy("conversation").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    continued = parts.withColumn("_before", fold(F.col("_whole")).over(earlier)).where("_before is not null").drop("_whole")
    so_far = Window.partitionBy("conversation", "part").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    here, before = fold(F.col("_value")).over(so_far), F.coalesce("_before", F.lit(0))
    rows = rows.withColumn("_here", here).join(continued, ["conversation", "part"], "left")
    both = F.col("_here") + before if fold is F.sum else F.col("_here").bitwiseXOR(before)
    return rows.withColumn(name, both).drop("_value", "_here", "_before")


def _beginnings(turns: DataFrame, key: str, order: str, role: str, text: str) -> DataFrame:
    """One row per turn: ``conversation``, ``depth`` (from 1), the ``node`` that
    it leads to, that node's ``parent``, and the ``bytes`` of the text."""
    said = [F.coalesce(c, F.lit("")) for c in (role, text)]
    asked = turns.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("conversation"), F.col(order).alias("turn"), said[0].alias("role"), said[1].alias("text"))
    in_order = ["conversation", F.col("turn").asc_nulls_first(), "role", "text"]
    rows = staged(
        asked.repartitionByRange(*in_order).sortWithinPartitions(*in_order).select(
            "conversation", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at"),
            F.octet_length("text").cast("long").alias("bytes"), F.xxhash64("role", "text").alias("said_a"),
            F.xxhash64(F.lit(1), "text", "role").alias("said_b")), "turns")
    rows = _running(rows, F.lit(1).cast("long"), F.sum, "depth")
    for h in "ab":  # each turn is hashed with its place, so beginnings can be combined in any order
        rows = rows.withColumn(f"own_{h}", F.xxhash64("depth", f"said_{h}"))
    rows = staged(rows, "hashed")
    for h in "ab":
        rows = _running(rows, F.col(f"own_{h}"), F.bit_xor, h)
    parent = F.struct(*(F.col(h).bitwiseXOR(F.col(f"own_{h}")).alias(h) for h in "ab"))
    return staged(rows.select("conversation", "depth", F.struct("a", "b").alias("node"), parent.alias("parent"), "bytes"), "beginnings")


def _lines(rows: DataFrame, reach: int, band: int) -> DataFrame:
    """For each node whose depth is a multiple of ``reach``: the ``line`` from
    the top of its band down to itself."""
    step = (F.col("depth") / reach).cast("long")
    bands = F.array_compact(F.array(F.floor((step - 1) / band), F.when(step % band == 0, F.floor(step / band))))
    placed = rows.where(F.col("depth") % reach == 0).select("conversation", F.explode(bands).alias("band"), step.alias("step"), "node")
    lines = placed.groupBy("conversation", "band").agg(F.sort_array(F.collect_list(F.struct("step", "node")))["node"].alias("line"))
    lines = lines.select(F.when(F.col("band") == 0, F.concat(F.array(_root()), "line")).otherwise(F.col("line")).alias("line"))
    each = lines.select(F.posexplode("line").alias("i", "node"), "line").where("i > 0")
    return each.select("node", F.slice("line", F.lit(1), F.col("i") + 1).alias("line")).dropDuplicates(["node"])


def subtree_sums(values: DataFrame, rows: DataFrame, deepest: int, names: list[str], band: int = BAND, reach: int = 1) -> DataFrame:
    """Sum the columns ``names`` of ``values`` (one row per ``node``) over the
    subtree of each node. ``rows`` hold the beginnings of all conversations."""
    if deepest < reach:
        return values  # the root alone
    values, lines = staged(values, "values"), staged(_lines(rows, reach, band), "lines")
    totals = [F.sum(n).alias(n) for n in names]
    below = lines.join(values, "node").select(F.col("line")[0].alias("node"), *names).groupBy("node").agg(*totals)
    tops = subtree_sums(below, rows, deepest, names, band, reach * band)
    whole = staged(values.unionByName(tops).groupBy("node").agg(*totals), "completed")
    spread = lines.join(whole, "node").select(F.explode(F.slice("line", F.lit(2), F.size("line"))).alias("node"), *names)
    return spread.groupBy("node").agg(*totals).unionByName(whole.where(F.col("node") == _root()))


def _digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each node, in
    ascending order and joined by commas. The ids are joined in pieces of
    bounded size; a node's pieces pass one after the other."""
    pieces = ends.groupBy("node", F.floor(F.col("conversation") / PIECE).alias("piece")).agg(
        F.array_join(F.sort_array(F.collect_list("conversation")).cast("array<string>"), ",").alias("ids"))

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, digest = None, None
        for batch in batches:
            out = []
            for a, b, ids in batch.itertuples(index=False):
                if (a, b) == at:
                    digest.update(b",")
                else:
                    if at:
                        out.append((*at, digest.hexdigest()))
                    at, digest = (a, b), hashlib.sha256()
                digest.update(ids.encode())
            yield pd.DataFrame(out, columns=["a", "b", "ends_sha256"])
        if at:
            yield pd.DataFrame([(*at, digest.hexdigest())], columns=["a", "b", "ends_sha256"])

    ordered = pieces.repartition("node").sortWithinPartitions("node", "piece").select("node.a", "node.b", "ids")
    return ordered.mapInPandas(hashed, "a long, b long, ends_sha256 string").select(F.struct("a", "b").alias("node"), "ends_sha256")


def prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, *, key: str = "conv_id", order: str = "turn", role: str = "role",
    text: str = "text", band: int = BAND,
) -> DataFrame:
    """One row per beginning that any conversation has, from the root without
    turns down: ``conv_id`` (the smallest conversation with it), ``depth``
    (turns), ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``,
    ``n_leaves`` (ends of the trie below or at the node), ``saved_tokens`` (bytes
    of text that need not be processed again if shared turns are kept: per node
    of the subtree, its last text once for every conversation but one) and
    ``ends_sha256`` (of the ids of the conversations that are complete here).

    ``conversations`` may name further conversations, in its column ``key``,
    that have no turns. Turns are ordered by ``order``, nulls first, and equal
    ones by role and text, so repeated rows are repeated turns. A null role or
    text counts as empty. Turns without a conversation are left out. Without any
    conversation there are no rows. Keys are whole numbers.
    """
    rows = _beginnings(turns, key, order, role, text)
    last = rows.groupBy("conversation").agg(F.max_by("node", "depth").alias("node"))
    if conversations is not None:
        named = conversations.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("conversation")).distinct()
        last = named.join(last, "conversation", "full").select("conversation", F.coalesce("node", _root()).alias("node"))
    ends = staged(last, "ends")
    least = F.min("conversation").alias("conv_id")
    root = ends.agg(least, F.count("*").alias("n_convs")).where("n_convs > 0").select(
        _root().alias("node"), F.lit(None).cast(rows.schema["parent"].dataType).alias("parent"), "conv_id", F.lit(0).cast("long").alias("depth"),
        "n_convs", F.lit(0).cast("long").alias("bytes"))
    inner = rows.groupBy("node").agg(
        F.min("parent.a").alias("a"), F.min("parent.b").alias("b"), least, F.min("depth").alias("depth"), F.count("*").alias("n_convs"),
        F.min("bytes").alias("bytes"))
    nodes = staged(root.unionByName(inner.withColumn("parent", F.struct("a", "b")).drop("a", "b")), "nodes")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = staged(nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)).cast("long")), "nodes")
    values = nodes.select(
        "node", (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_tokens"))
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    sums = subtree_sums(values, rows, deepest, ["n_leaves", "saved_tokens"], band)
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(parents, "parent", "left").join(sums, "node").join(_digests(ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
