"""Pack documents into training sequences of a fixed width.

The documents of a partition form one stream of tokens in their order. The
stream is cut into windows of at most ``width`` tokens by dynamic
programming over the places where a cut does little harm: document ends,
sentence ends and, in long stretches without either, every 32nd token. The
total of padding and cut penalties is minimal for each run of about a million
tokens.
"""

from __future__ import annotations

import functools
import zlib
from collections import deque
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from litscreen.llm import bpe

#: Costs of a cut, in padding tokens: between sentences and inside one.
SENTENCE_CUT = 2
INNER_CUT = 5
#: Longest stretch of tokens without a place to cut.
STRETCH = 32
#: Tokens planned together. Only the end of each run is not filled up.
RUN_TOKENS = 1 << 20

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def plan_windows(places: Sequence[int], costs: Sequence[int], width: int) -> list[int]:
    """Where to cut a stream of ``places[-1]`` tokens: the chosen places, the
    last included. Places rise from above 0 with no gap over ``width``.

    The cheapest plan up to a place extends the plan with the lowest
    ``total + start`` among the starts within reach, which a queue in rising
    order keeps at its head."""
    came: dict[int, int] = {}
    queue: deque[tuple[int, int]] = deque([(0, 0)])  # (total + start, start)
    for place, cost in zip(places, costs):
        low = place - width
        while queue[0][1] < low:
            queue.popleft()
        key, came[place] = queue[0]
        key += width + cost  # the new total and its own place
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, place))
    cuts, place = [], places[-1]
    while place > 0:
        cuts.append(place)
        place = came[place]
    return cuts[::-1]


def _cut_places(documents: list[np.ndarray], ends_sentence: np.ndarray) -> tuple[list[int], list[int]]:
    places, costs, base = [], [], 0
    for ids in documents:
        marks = (np.flatnonzero(ends_sentence[ids[:-1]]) + 1).tolist() if len(ids) > 1 else []
        last = 0
        for mark in [*marks, len(ids)]:
            while mark - last > STRETCH:
                last += STRETCH
                places.append(base + last)
                costs.append(INNER_CUT)
            if mark > last:
                places.append(base + mark)
                costs.append(0 if mark == len(ids) else SENTENCE_CUT)
                last = mark
        base += len(ids)
    return places, costs


@functools.lru_cache(maxsize=2)
def _sentence_ends(vocabulary: bytes) -> np.ndarray:
    """Which ids end a sentence or a line."""
    tokens = bpe.codec(vocabulary).tokens
    return np.array([t.rstrip()[-1:] in (b".", b"!", b"?") or b"\n" in t for t in tokens] + [False])


def _pieces(run: list[tuple[int, bytes]], width: int, ends: np.ndarray, sequence: int, with_ids: bool) -> tuple[list, int]:
    places, costs = _cut_places([np.frombuffer(ids, "<u4") for _, ids in run], ends)
    rows, doc, start = [], 0, 0
    filled = 0
    for cut in plan_windows(places, costs, width):
        room, offset = cut - filled, 0
        while room:
            key, ids = run[doc]
            n = min(room, len(ids) // 4 - start)
            part = ids[4 * start : 4 * (start + n)]
            row = (key, start, n, zlib.crc32(part), len(ids) // 4, sequence, offset)
            rows.append((*row, np.frombuffer(part, "<u4").astype(np.int64)) if with_ids else row)
            room, offset, start = room - n, offset + n, start + n
            if 4 * start == len(ids):
                doc, start = doc + 1, 0
        filled, sequence = cut, sequence + 1
    return rows, sequence


def pack(
    docs: DataFrame, vocabulary: bytes, *, key: str = "doc_id", text: str = "text",
    width: int = 1024, end_id: int = 0, with_ids: bool = False,
) -> DataFrame:
    """Pack every document into sequences of at most ``width`` tokens.

    Returns one row for each piece of a document: where it starts in the
    document, its length and CRC-32, the document's tokens, its sequence and
    its place there; with ``with_ids`` also the token ids. Each document ends
    with ``end_id``. A null or empty text is that one token; a null key stays
    null; repeated rows are packed once each; an empty table gives no rows.
    Sequence ids are unique, and the same for the same input partitions.
    """
    schema = PIECES.replace("doc_id long", f"doc_id {docs.schema[key].dataType.simpleString()}") + ", ids array<long>" * with_ids

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, ends = bpe.codec(vocabulary), _sentence_ends(vocabulary)
        last = end_id.to_bytes(4, "little")
        sequence = TaskContext.get().partitionId() << 36
        run, tokens, kind = [], 0, None

        def flush() -> pa.RecordBatch:
            nonlocal sequence
            rows, sequence = _pieces(run, width, ends, sequence, with_ids)
            types = [kind] + [pa.int64()] * 6 + [pa.list_(pa.int64())] * with_ids
            names = [f.split()[0] for f in schema.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for batch in batches:
            kind = batch.schema[0].type
            for id_, value in zip(batch.column(0).to_pylist(), bpe.texts(batch, 1)):
                run.append((id_, codec.encode(value) + last))
                tokens += len(run[-1][1]) // 4
                if tokens >= RUN_TOKENS:
                    yield flush()
                    run, tokens = [], 0
        if run:
            yield flush()
        codec.forget()

    return docs.select(F.col(key), F.col(text)).mapInArrow(tasks, schema)
