"""Find near-duplicate texts by SimHash.

A text's fingerprint is the bitwise majority of the hashes of its word
shingles. Texts are linked when their fingerprints differ in few bits. To
find the links, the 64 bits are split into blocks: fingerprints that differ
in at most ``d`` bits agree in all but ``d`` blocks, so they meet in a join on
some choice of the others. With twice as many blocks as ``d``, such a key
fixes half of the bits. That keeps chance meetings rare in large corpora and
bounds what meets in a dense group of copies, because only the free bits can
vary there. Every link leaves the join once, at the first choice that fits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from litscreen.operators.components import connected
from litscreen.workspace import staged

HASH_SEED = 42
_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)


def fingerprint_of(text: str, shingle: int = 3) -> int:
    """The fingerprint as a signed 64-bit integer. Words are split at ASCII
    white space after lower-casing A-Z; a text of fewer words than a shingle
    is one shingle; a text without words has fingerprint zero."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        hashes = [xxhash.xxh64_intdigest(joined, HASH_SEED)]
    else:
        starts = np.cumsum([0, *(len(w) + 1 for w in words)]).tolist()
        digest = xxhash.xxh64_intdigest
        hashes = [digest(joined[a : b - 1], HASH_SEED) for a, b in zip(starts, starts[shingle:])]
    columns = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
    set_bits = np.concatenate([np.bincount(columns[:, i], minlength=256) @ _BITS for i in range(8)])
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column | str, shingle: int = 3) -> Column:
    """SimHash of a text column as a ``long``; null texts count as empty."""

    @F.pandas_udf("long")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([fingerprint_of(t or "", shingle) for t in batch], dtype="int64")

    return hashed.asNondeterministic()(text)


def _block_masks(blocks: int) -> list[int]:
    edges = [64 * i // blocks for i in range(blocks + 1)]
    return [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def links(prints: DataFrame, *, key: str, value: str, max_bits: int = 3) -> DataFrame:
    """Pairs ``a < b`` of keys whose fingerprints differ in at most
    ``max_bits`` bits. Give each distinct fingerprint once."""
    masks = _block_masks(max(2 * max_bits, 1))
    choices = [sum(c) for c in combinations(masks, len(masks) - max_bits)]
    keyed = prints.select(
        F.col(key).alias("k"), F.col(value).alias("v"),
        F.posexplode(F.array(*[F.col(value).bitwiseAND(F.lit(_signed(m))) for m in choices])).alias("choice", "part"),
    )
    left = keyed.select(F.col("k").alias("a"), F.col("v").alias("va"), "choice", "part")
    right = keyed.select(F.col("k").alias("b"), F.col("v").alias("vb"), F.col("choice").alias("c2"), F.col("part").alias("p2"))
    differing = F.col("va").bitwiseXOR(F.col("vb"))
    first = F.coalesce(*[F.when(differing.bitwiseAND(F.lit(_signed(m))) == 0, F.lit(i)) for i, m in enumerate(choices)])
    close = (F.bit_count(differing) <= max_bits) & (first == F.col("choice"))
    met = (F.col("choice") == F.col("c2")) & (F.col("part") == F.col("p2")) & (F.col("a") < F.col("b"))
    return left.join(right, met & close).select("a", "b")


def near_duplicates(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = 3,
) -> DataFrame:
    """One row per document: ``key``, ``fingerprint`` (long) and
    ``component_id``, the smallest key that it reaches over links.

    Equal fingerprints are one node, however many documents share them. Null
    and empty texts have fingerprint zero and link like any other. Keys are
    whole numbers without nulls; repeated keys give repeated rows. Documents
    without a partner are their own component; an empty table gives no rows.
    """
    prints = staged(docs.select(F.col(key), fingerprint(text, shingle).alias("fingerprint")))
    nodes = staged(prints.groupBy("fingerprint").agg(F.min(key).alias("node")))
    groups = connected(links(nodes, key="node", value="fingerprint", max_bits=max_bits))
    roots = nodes.join(groups, "node", "left").select("fingerprint", F.coalesce("root", "node").alias("component_id"))
    return prints.join(roots, "fingerprint").select(key, "fingerprint", "component_id")
