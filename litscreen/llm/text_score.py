"""Score texts with a language model of word pairs, learned from the corpus.

The model mixes how often a word followed the word before it with how often it
occurs at all. It grows with the corpus, so no task ever holds all of it. It is
cut into shards by the first word of a pair, and each shard is a compact trie
(:mod:`litscreen.llm.elias_fano`).

Texts are first turned into blocks of word numbers. Each block asks every shard
once about the different pairs it holds, and says how often it saw them in texts
that may teach. The shard adds these counts up, builds its trie and answers all
blocks. Every word comes first in some pair, so pairs tell the counts of words too.
Pairs of a very frequent first word are spread over all shards, by their second
word. Only the questions carry hashes of words; the block that meets the answers
knows the shard of each word instead.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from litscreen.llm.elias_fano import PairTrie, probability
from litscreen.workspace import staged

#: Words in a block of texts, and words of the corpus per shard of the model.
BLOCK_WORDS = 400_000
SHARD_WORDS = 1_000_000
#: Most words that are treated as very frequent; it bounds what the driver reads.
FREQUENT_WORDS = 10_000
#: Weight of a word's overall frequency, in words seen after the one before it.
PRIOR_WORDS = 50.0

#: Number 0 in each block: the end of a text, which is also what comes before
#: the first word of the next. White space is in no word, so this hash is free.
_END = xxhash.xxh64_intdigest(b"\n")
#: Stands for a null key, which numpy does not have.
_NO_KEY = -(2**63)
_PARTS = "block long, shard int, parts array<binary>"
#: Numbers of so many bytes are worth compressing.
_LARGE = 1 << 14
_LARGE_MARK = 128


class _Numbers(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = n = len(self) + 1
        return n


def _rows(rows: Iterable[tuple[int, int, list[np.ndarray]]]) -> pa.RecordBatch:
    blocks, shards, parts = zip(*rows)
    data = [[np.ascontiguousarray(p).tobytes() for p in ps] for ps in parts]
    return pa.RecordBatch.from_arrays(
        [pa.array(blocks, pa.int64()), pa.array(shards, pa.int32()), pa.array(data, pa.list_(pa.binary()))], ["block", "shard", "parts"])


def _counts(values: np.ndarray) -> np.ndarray:
    """Numbers in as few bytes each as the largest needs. Many of them are
    compressed, all first bytes before all second ones. The width comes last."""
    width = next(w for w in (1, 2, 4, 8) if int(values.max(initial=0)) < 1 << 8 * w)
    data = values.astype(f"<u{width}").view(np.uint8)
    if len(data) >= _LARGE:
        packed = np.frombuffer(pa.compress(data.reshape(-1, width).T.tobytes(), "zstd"), np.uint8)
        return np.concatenate([packed, np.array([len(data)], "<i8").view(np.uint8), np.array([width + _LARGE_MARK], np.uint8)])
    return np.append(data, np.uint8(width))


def _counted(data: bytes) -> np.ndarray:
    width = data[-1]
    if width > _LARGE_MARK:
        width -= _LARGE_MARK
        planes = np.frombuffer(pa.decompress(data[:-9], int.from_bytes(data[-9:-1], "little"), "zstd"), np.uint8)
        return np.ascontiguousarray(planes.reshape(width, -1).T).view(f"<u{width}").ravel().astype(np.int64)
    return np.frombuffer(data, f"<u{width}", (len(data) - 1) // width).astype(np.int64)


def _blocks(batches: Iterator[pa.RecordBatch], block_words: int) -> Iterator[pa.RecordBatch]:
    """Texts as numbers of the words of their block: keys, whether they teach,
    words per text, word numbers, and hashes of the words by number."""
    number, made = _Numbers(), 0
    keys, learns, sizes, words = [], [], [], []
    total = 0

    def block() -> pa.RecordBatch:
        hashes = np.array([_END, *map(xxhash.xxh64_intdigest, number)], "<u8")
        parts = [np.array(keys, "<i8"), np.array(learns, np.uint8), np.array(sizes, "<i8"), _counts(np.concatenate(words)), hashes]
        return _rows([((TaskContext.get().partitionId() << 32) + made, -1, parts)])

    for batch in batches:
        for key, learn, text in zip(*(c.to_pylist() for c in batch.columns)):
            found = text.lower().split() if text else []
            keys.append(key)
            learns.append(bool(learn))
            sizes.append(len(found) + 1)
            words.append(np.fromiter((*map(number.__getitem__, found), 0), np.uint32, len(found) + 1))
            total += len(found) + 1
            if total >= block_words:
                yield block()
                number, made, total = _Numbers(), made + 1, 0
                keys, learns, sizes, words = [], [], [], []
    if keys:
        yield block()


class _Frequent:
    """Hashes of the very frequent words in order, and their counts."""

    def __init__(self, counts: dict[int, int]):
        self.hashes = np.array(sorted(counts), "<u8")
        self.counts = np.array([counts[h] for h in sorted(counts)], np.int64)

    def places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where in ``hashes`` very frequent words are, and which ones."""
        which = np.searchsorted(self.hashes, hashes)
        at = np.flatnonzero(which < len(self.hashes))
        at = at[self.hashes[which[at]] == hashes[at]]
        return at, which[at]


class _Pairs:
    """A block's different pairs, and the shard to ask about each. Those of very
    frequent first words come last in a shard; before them, every other word of
    the shard has its pairs, in the order of the words."""

    def __init__(self, words: np.ndarray, home: np.ndarray, frequent: np.ndarray):
        spread = np.zeros(len(home), bool)
        spread[frequent] = True
        first = np.append(0, words[:-1])
        pairs, self.of = np.unique(first * len(home) + words, return_inverse=True)
        self.first, self.second = pairs // len(home), pairs % len(home)
        usual = np.flatnonzero(~spread)
        order, self.word_shards = _dealt(home[usual])
        self.word_order = usual[order]
        apart = spread[self.first]
        self.order, self.shards = _dealt(2 * np.where(apart, home[self.second], home[self.first]) + apart)

    def of_shard(self, shard: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Words but very frequent ones, their pairs, and pairs of frequent ones."""
        cuts = np.searchsorted(self.shards, [2 * shard, 2 * shard + 1, 2 * shard + 2])
        words = np.searchsorted(self.word_shards, [shard, shard + 1])
        return self.word_order[words[0] : words[1]], self.order[cuts[0] : cuts[1]], self.order[cuts[1] : cuts[2]]


def _dealt(shard: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(shard, kind="stable")
    return order, shard[order]


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of equal values start, and their lengths."""
    starts = np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.zeros(0, np.int64)
    return starts, np.diff(np.append(starts, len(values)))


def _ask(batches: Iterator[pa.RecordBatch], shards: int, frequent: _Frequent) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for number, parts in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
            hashes, rows = np.frombuffer(parts[4], "<u8"), []
            often, which = frequent.places(hashes)
            rank = np.zeros(len(hashes), np.int64)
            rank[often] = which
            pairs = _Pairs(_counted(parts[3]), (hashes % np.uint64(shards)).astype(np.int64), often)
            teaches = np.repeat(np.frombuffer(parts[1], np.uint8), np.frombuffer(parts[2], "<i8"))
            seen = np.bincount(pairs.of, teaches, len(pairs.first)).astype(np.int64)
            followers = np.bincount(pairs.first, minlength=len(hashes))
            for shard in range(shards):
                words, usual, apart = pairs.of_shard(shard)
                asked = np.append(usual, apart)
                if len(asked):
                    starts, lengths = _runs(pairs.first[apart])
                    rows.append((number, shard, [
                        hashes[words], _counts(rank[pairs.first[apart[starts]]]), _counts(np.append(followers[words], lengths)),
                        (hashes[pairs.second[asked]] >> np.uint64(32)).astype("<u4"), _counts(seen[asked])]))
            yield _rows(rows)


def _await(batches: Iterator[pa.RecordBatch], shards: int, frequent: _Frequent) -> Iterator[pa.RecordBatch]:
    """Blocks with the shard of each word in place of its hash."""
    for batch in batches:
        for number, parts in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
            hashes = np.frombuffer(parts[4], "<u8")
            home = (hashes % np.uint64(shards)).astype(np.int64)
            block = [np.frombuffer(p, np.uint8) for p in (parts[0], parts[2], parts[3])]
            yield _rows([(number, -1, [*block, _counts(home), *map(_counts, frequent.places(hashes))])])


def _answer(batches: Iterator[pa.RecordBatch], frequent: _Frequent) -> Iterator[pa.RecordBatch]:
    """Rows come by shard: build its model and answer each block with the count
    of every word and the probability of every pair."""
    asked: list[tuple[int, list[bytes]]] = []
    at = None
    for batch in batches:
        for block, shard, parts in zip(*(c.to_pylist() for c in batch.columns)):
            if shard != at and asked:
                yield from _answers(at, asked, frequent)
                asked = []
            at = shard
            asked.append((block, parts))
    if asked:
        yield from _answers(at, asked, frequent)


def _summed(keys: list[np.ndarray], counts: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Different rows of ``keys`` in order, with their total counts."""
    order = np.lexsort(keys[::-1])
    keys = [k[order] for k in keys]
    new = np.flatnonzero(np.logical_or.reduce([np.append(True, k[1:] != k[:-1]) for k in keys])) if len(order) else order
    return [k[new] for k in keys], np.add.reduceat(counts[order], new) if len(order) else counts


def _answers(shard: int, asked: list[tuple[int, list[bytes]]], frequent: _Frequent) -> Iterator[pa.RecordBatch]:
    def firsts(parts: list[bytes]) -> np.ndarray:
        return np.repeat(np.append(np.frombuffer(parts[0], "<u8"), frequent.hashes[_counted(parts[1])]), _counted(parts[2]))

    pairs = []
    for _, parts in asked:
        seen = _counted(parts[4])
        pairs.append((firsts(parts)[seen > 0], np.frombuffer(parts[3], "<u4")[seen > 0], seen[seen > 0]))
    (first, second), together = _summed([np.concatenate([p[i] for p in pairs]) for i in (0, 1)], np.concatenate([p[2] for p in pairs]))
    del pairs
    # Every word that teaches is followed by one, so its pairs add up to its count.
    heads, lengths = _runs(first)
    known, totals = first[heads], np.add.reduceat(together, heads) if len(heads) else heads
    often, which = frequent.places(known)
    totals[often] = frequent.counts[which]
    trie = PairTrie(PairTrie.build(first, second, together / (np.repeat(totals, lengths) + PRIOR_WORDS)))
    known, totals = np.append(known, np.uint64(2**64 - 1)), np.append(totals, 0)
    for block, parts in asked:
        words = np.frombuffer(parts[0], "<u8")
        at = np.searchsorted(known, words)
        yield _rows([(block, shard, [_counts(np.where(known[at] == words, totals[at], 0)), trie.find(firsts(parts), np.frombuffer(parts[3], "<u4"))])])


def _score(batches: Iterator[pa.RecordBatch], frequent: _Frequent, total: int, distinct: int) -> Iterator[pa.RecordBatch]:
    """Rows come by block: its texts, then the answers of the shards in order."""
    pairs, keys, sizes, words, counts, chances = None, *[np.zeros(0)] * 5

    def scored() -> pa.RecordBatch:
        alone = (counts + 1) / (total + distinct + 1)
        prior = PRIOR_WORDS / (counts[pairs.first] + PRIOR_WORDS)
        mixed = np.log10(chances + prior * alone[pairs.second])[pairs.of]
        starts = np.cumsum(sizes) - sizes
        base = np.log10(alone)[words]
        columns = [
            pa.array(keys), pa.array(sizes), pa.array(np.add.reduceat((counts > 0)[words].astype(np.int64), starts)),
            pa.array(np.add.reduceat(base, starts)), pa.array(np.add.reduceat(mixed, starts))]
        return pa.RecordBatch.from_arrays(columns, ["key", "n_tokens", "n_known", "base_score", "score"])

    for batch in batches:
        for shard, parts in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            if shard < 0:
                if pairs:
                    yield scored()
                keys, sizes = np.frombuffer(parts[0], "<i8"), np.frombuffer(parts[1], "<i8")
                words, home, often, which = map(_counted, parts[2:])
                pairs = _Pairs(words, home, often)
                counts, chances = np.zeros(len(home)), np.zeros(len(pairs.first))
                counts[often] = frequent.counts[which]
            else:
                known, usual, apart = pairs.of_shard(shard)
                counts[known] = _counted(parts[0])
                chances[np.append(usual, apart)] = probability(np.frombuffer(parts[1], "<u2"))
    if pairs:
        yield scored()


def _seen_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for parts in batch.column(2).to_pylist():
            hashes = np.frombuffer(parts[4], "<i8")
            teaches = np.repeat(np.frombuffer(parts[1], np.uint8), np.frombuffer(parts[2], "<i8"))
            seen = np.bincount(_counted(parts[3]), teaches, len(hashes)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(hashes[seen > 0]), pa.array(seen[seen > 0])], ["word", "n"])


def score(
    docs: DataFrame, learns: Column, *, key: str = "doc_id", text: str = "text", block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS,
) -> DataFrame:
    """One row per text: ``key``, ``n_tokens`` (words and the end of the text),
    ``n_known`` (those that occur in the texts that teach), ``train_tokens`` (all
    words and ends there), ``base_score`` (log10 probability by the frequency of
    words alone, each count raised by one) and ``score`` (log10 probability by
    the model).

    Texts teach where ``learns`` is true. Words are split at ASCII white space
    after lower-casing A-Z. A null text counts as empty and has only its end.
    Keys are whole numbers; they may be null or repeated. If no text teaches,
    both scores are 0, as the end of a text is then all the model can expect.
    """
    spark = docs.sparkSession
    rows = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(_NO_KEY)), F.coalesce(learns, F.lit(False)), F.col(text).cast("binary"))
    blocks = staged(rows.mapInArrow(lambda b: _blocks(b, block_words), _PARTS), "blocks")
    words = staged(blocks.mapInArrow(_seen_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    shards = 1 + total // shard_words
    often = words.where(F.col("n") > total // min(8 * shards, FREQUENT_WORDS)).collect() if shards > 1 else []
    frequent = _Frequent({r["word"] % 2**64: r["n"] for r in often})

    tasks = max(shards, int(spark.conf.get("spark.sql.shuffle.partitions")))
    asked = blocks.mapInArrow(lambda b: _ask(b, shards, frequent), _PARTS).repartition(tasks, "shard").sortWithinPartitions("shard")
    answers = asked.mapInArrow(lambda b: _answer(b, frequent), _PARTS)
    waiting = blocks.mapInArrow(lambda b: _await(b, shards, frequent), _PARTS)
    met = waiting.unionAll(answers).repartition("block").sortWithinPartitions("block", "shard")
    found = met.mapInArrow(
        lambda b: _score(b, frequent, total, distinct), "key long, n_tokens long, n_known long, base_score double, score double")
    return found.select(F.nullif("key", F.lit(_NO_KEY)).alias(key), "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
