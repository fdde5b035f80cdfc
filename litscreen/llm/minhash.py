"""Fingerprint documents by one-permutation MinHash.

Every word shingle is hashed once. The hash names a bin and a value, and each
bin keeps its smallest value. An empty bin takes the value of a full one,
which its own fixed sequence of random choices finds first, so that the
fingerprints of similar texts fill it alike (optimal densification). Only the
low bits of each bin are stored; the estimate of the similarity allows for
those that agree by chance.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, functions as F

BINS = 256
BITS = 8
SHINGLE_WORDS = 5
#: Words whose hashes a worker keeps before it starts afresh.
REMEMBERED_WORDS = 600_000

_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63], np.uint64)


class _Hashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word.encode())
        return value


_word_hashes = _Hashes()


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _shingle_hashes(text: str) -> np.ndarray:
    """Hashes of the runs of five words; a shorter text is one run, and an
    empty one has the run of no words."""
    words = np.fromiter(map(_word_hashes.__getitem__, text.lower().split()), np.uint64)
    if len(words) < SHINGLE_WORDS:
        words = np.concatenate([words, np.zeros(SHINGLE_WORDS - len(words), np.uint64)])
    n = len(words) - SHINGLE_WORDS + 1
    total = np.zeros(n, np.uint64)
    for i, factor in enumerate(_FACTORS):
        total = (total ^ words[i : i + n]) * factor
        total ^= total >> np.uint64(31)
    return _mixed(total)


@functools.lru_cache(maxsize=1)
def _choices() -> np.ndarray:
    """For each bin, the bins that it asks in turn when it is empty: enough
    random ones, then all others in order, so that a full one is found."""
    tries = 4 * BINS
    numbers = np.arange(BINS, dtype=np.uint64)[:, None] * np.uint64(1 << 20) + np.arange(1, tries + 1, dtype=np.uint64)
    in_order = (np.arange(BINS)[:, None] + np.arange(1, BINS)) % BINS
    return np.hstack([(_mixed(numbers) % np.uint64(BINS)).astype(np.int64), in_order])


def fingerprint_of(text: str) -> bytes:
    """The low bits of all bins, one byte each."""
    hashes = _shingle_hashes(text)
    hashes.sort()  # by bin, which the top bits name, then by value
    bins = (hashes >> np.uint64(56)).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    least, full = np.zeros(BINS, np.uint64), np.zeros(BINS, bool)
    least[bins[first]] = hashes[first]
    full[bins[first]] = True
    for tries in (slice(0, 24), slice(None)):  # few bins ask longer
        empty = np.flatnonzero(~full) if tries.stop else empty[~answered]
        if not len(empty):
            break
        asked = _choices()[empty, tries]
        hit = full[asked]
        answer = hit.argmax(1)
        answered = hit[np.arange(len(empty)), answer]
        least[empty[answered]] = least[asked[answered, answer[answered]]]
    return (least & np.uint64((1 << BITS) - 1)).astype(np.uint8).tobytes()


def likeness_of(a: bytes, b: bytes) -> float:
    """Estimated Jaccard similarity of the shingles behind two fingerprints:
    the share of equal bins, less those equal by chance."""
    equal = np.count_nonzero(np.frombuffer(a, np.uint8) == np.frombuffer(b, np.uint8)) / BINS
    chance = 2.0**-BITS
    return max(0.0, (equal - chance) / (1 - chance))


def fingerprint(text: Column | str) -> Column:
    """Fingerprints of a text column as hexadecimal digits. Equal texts have
    equal ones; null counts as empty."""

    @F.pandas_udf("string")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([fingerprint_of(t or "").hex() for t in batch], dtype=object)

    return hashed.asNondeterministic()(text)


def likeness(a: Column | str, b: Column | str) -> Column:
    """Similarity (0 to 1) estimated from two columns of fingerprints; null if
    either is null."""

    @F.pandas_udf("double")
    def compared(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([
            likeness_of(bytes.fromhex(x), bytes.fromhex(y)) if x and y else None for x, y in zip(a, b)
        ], dtype="float64")

    return compared(a, b)
