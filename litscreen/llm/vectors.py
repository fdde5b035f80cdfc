"""Link vectors of one label that point almost the same way.

Vectors are sorted by length and label and packed into parts of a few thousand.
Every two parts that share a label are compared by matrix products. The parts
are read where they lie, so no vector is copied for its partners: only counts
and the edges of a spanning forest leave a task, never the pairs themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, FloatType

from litscreen.operators.components import connected
from litscreen.workspace import staged

#: Vectors that one part holds at most, and its bytes.
PART_VECTORS, PART_BYTES = 4096, 4 * 1024**2
#: Vectors of a part that are compared at a time.
ROWS = 1024

_PACKED = "dims int, low long, high long, ids binary, labels binary, vectors binary"
_LINKED = "id long, links long, other long"


def _pack(batches: Iterator[pa.RecordBatch], most: int, size: int) -> Iterator[pa.RecordBatch]:
    """Rows of ``id, label, vector`` as parts of vectors of one length, without
    those that have no direction. ``low`` and ``high`` are the part's labels."""
    for batch in batches:
        ids, labels = (batch.column(i).to_numpy() for i in (0, 1))
        lengths = pc.list_value_length(batch.column(2)).to_numpy()
        cuts = (np.flatnonzero(np.diff(lengths)) + 1).tolist()
        out = []
        for first, last in zip([0, *cuts], [*cuts, len(lengths)]):
            step = max(1, min(most, size // (8 * int(lengths[first])))) if last > first else 1
            for i in range(first, last, step):
                j = min(i + step, last)
                values = batch.column(2).slice(i, j - i).flatten().to_numpy(zero_copy_only=False).reshape(j - i, -1)
                largest = np.abs(values).max(1)
                usable = np.isfinite(largest) & (largest > 0)
                if usable.any():
                    held = labels[i:j][usable]
                    out.append((values.shape[1], held[0], held[-1], ids[i:j][usable].tobytes(), held.tobytes(), values[usable].tobytes()))
        if out:
            types = [pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
            names = ["dims", "low", "high", "ids", "labels", "vectors"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)


def _directions(data: bytes, dims: int, kind: str) -> np.ndarray:
    values = np.frombuffer(data, kind).reshape(-1, dims).astype(np.float64)
    values /= np.abs(values).max(1)[:, None]
    return values / np.linalg.norm(values, axis=1)[:, None]


class _Part:
    """What a task has found out about the vectors of a part: how many ``links``
    they have, and the smallest id that each reaches, its ``root``."""

    def __init__(self, ids: bytes, labels: bytes):
        self.ids, self.labels = np.frombuffer(ids, np.int64), np.frombuffer(labels, np.int64)
        self.links = np.zeros(len(self.ids), np.int64)
        self.roots = self.ids.copy()
        self.edges: list[np.ndarray] = []

    def lower(self, at: np.ndarray, roots: np.ndarray) -> bool:
        """Give vectors smaller roots. An edge between the old and the new one
        keeps all vectors together that had the old one."""
        old = self.roots[at]
        down = roots < old
        if down.any():
            self.edges.append(np.unique(np.stack([old[down], roots[down]]), axis=1))
            self.roots[at[down]] = roots[down]
        return bool(down.any())

    def of_label(self, label: int) -> slice:
        return slice(*(int(np.searchsorted(self.labels, label, side)) for side in ("left", "right")))

    def rows(self) -> Iterator[np.ndarray]:
        linked = self.links > 0
        yield np.stack([self.ids[linked], self.links[linked], self.ids[linked]])
        for old, new in self.edges:
            yield np.stack([old, np.zeros_like(old), new])


def _link(a: _Part, b: _Part, left: np.ndarray, right: np.ndarray, cosine: float) -> None:
    """Compare the vectors ``left`` of ``a`` with those of the same label in ``b``."""
    for label in np.intersect1d(a.labels, b.labels).tolist():
        mine, other = a.of_label(label), b.of_label(label)
        for start in range(mine.start, mine.stop, ROWS):
            rows = slice(start, min(start + ROWS, mine.stop))
            near = left[rows] @ right[other].T >= cosine
            near &= a.ids[rows][:, None] != b.ids[other]
            at, to = np.flatnonzero(near.any(1)), np.flatnonzero(near.any(0))
            if not len(at):
                continue
            a.links[rows] += near.sum(1)
            if a is not b:
                b.links[other] += near.sum(0)
            near, at, to = near[np.ix_(at, to)], at + start, to + other.start
            none, lowered = np.iinfo(np.int64).max, True
            while lowered:
                lowered = b.lower(to, np.where(near, a.roots[at][:, None], none).min(0))
                lowered |= a.lower(at, np.where(near, b.roots[to], none).min(1))


def _meet(batches: Iterator[pa.RecordBatch], cosine: float, kind: str) -> Iterator[pa.RecordBatch]:
    """Each row holds two parts of vectors with ``dims`` numbers."""
    parts: dict[int, _Part] = {}
    for batch in batches:
        for i in range(batch.num_rows):
            dims, one, ids, labels, left, two, *other, right = (column[i].as_py() for column in batch.columns)
            a = parts.setdefault(one, _Part(ids, labels))
            b = parts.setdefault(two, _Part(*other))
            _link(a, b, _directions(left, dims, kind), _directions(right, dims, kind), cosine)
    for part in parts.values():
        for columns in part.rows():
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "links", "other"])


def near_vectors(
    vectors: DataFrame, *, key: str = "vec_id", vector: str = "embedding", label: str = "label", cosine: float = 0.98,
) -> DataFrame:
    """One row per vector: ``key``, ``n_links`` (other vectors of its label
    with at least that cosine), ``component_id`` (the smallest key it reaches
    over links) and ``kept`` (whether that is its own).

    Vectors that are null, empty or zero, that hold null or non-finite
    numbers, or whose label is null link with nothing. Vectors of different
    lengths never link. Keys and labels are whole numbers, keys unique and
    not null; an empty table gives no rows.
    """
    single = vectors.schema[vector].dataType in (ArrayType(FloatType(), True), ArrayType(FloatType(), False))
    kind, values = ("float32", F.col(vector)) if single else ("float64", F.col(vector).cast("array<double>"))
    usable = vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & (F.size(vector) > 0)).select(
        F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), values.alias("vector"))
    order = [F.size("vector"), F.col("label"), F.col("id")]
    most, size = PART_VECTORS, PART_BYTES
    packed = usable.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(lambda b: _pack(b, most, size), _PACKED)
    parts = staged(packed.withColumn("number", F.monotonically_increasing_id()), "vectors")
    a, b = parts.alias("a"), parts.alias("b")

    def edge(part: str, end: str):
        return F.struct(F.col(f"{part}.dims"), F.col(f"{part}.{end}"))

    meeting = (F.col("a.number") <= F.col("b.number")) & (edge("a", "low") <= edge("b", "high")) & (edge("b", "low") <= edge("a", "high"))
    pairs = a.join(b, meeting).select(
        "a.dims", *[F.col(f"{part}.{c}").alias(f"{part}_{c}") for part in "ab" for c in ("number", "ids", "labels", "vectors")])
    found = staged(pairs.mapInArrow(lambda rows: _meet(rows, cosine, kind), _LINKED), "links")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    edges = found.where("id <> other").select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()
    roots = connected(edges).withColumnRenamed("node", "id")
    keys = vectors.select(F.col(key), F.col(key).cast("long").alias("id"))
    root = F.coalesce("root", "id")
    return keys.join(counts, "id", "left").join(roots, "id", "left").select(
        key, F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), root.alias("component_id"), (root == F.col("id")).alias("kept"),
    )
