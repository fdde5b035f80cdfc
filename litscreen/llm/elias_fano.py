"""A compact trie of word pairs, read in place from one buffer.

Each level is a row of growing numbers in Elias-Fano form: the low bits of all
numbers packed side by side, and their high parts as gaps in a bit string. A
number takes about two bits more than its low part. The first level lists the
words that others follow, with a pointer to the followers of each. The second
lists the followers, each relative to its first word, with its probability in
16 bits. All lookups work on whole arrays of queries.

A trie is written as bytes and opened on any buffer that holds them, such as a
memory-mapped file; nothing is copied.
"""

from __future__ import annotations

import numpy as np

_U = np.uint64
#: Steps per power of two of the stored probabilities.
STEPS = 1024
#: Bits of a follower; also the width of the range that each first word has.
FOLLOWER_BITS = 32


def _select(words: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Place of the set bit with that rank (from 0) in each 64-bit word."""
    place = np.zeros(len(words), np.int64)
    for width in (32, 16, 8, 4, 2, 1):
        below = np.bitwise_count(words & _U((1 << width) - 1)).astype(np.int64)
        on = rank >= below
        rank = rank - below * on
        words = np.where(on, words >> _U(width), words)
        place += width * on
    return place


class Growing:
    """Numbers that never fall, in Elias-Fano form."""

    def __init__(self, low_bits: int, low: np.ndarray, high: np.ndarray, before: np.ndarray):
        self.low_bits, self.low, self.high, self.before = low_bits, low, high, before
        # A view of eight bytes from every byte on: a low part lies in one of them.
        self._windows = np.ndarray((max(len(low) - 7, 0),), "<u8", low, strides=(1,))

    @classmethod
    def of(cls, numbers: np.ndarray) -> "Growing":
        numbers = numbers.astype(_U)
        n, top = len(numbers), int(numbers[-1]) if len(numbers) else 0
        bits = min(max((top // max(n, 1)).bit_length() - 1, 0), 56)  # with a shift of up to 7, they fit into 8 bytes
        packed = []
        for i in range(0, n if bits else 0, 1 << 16):
            part = (numbers[i : i + (1 << 16), None] >> np.arange(bits, dtype=_U)) & _U(1)
            packed.append(np.packbits(part.astype(np.uint8).ravel(), bitorder="little"))
        low = np.concatenate([*packed, np.zeros(8, np.uint8)])
        flags = np.zeros(-(-(n + (top >> bits) + 1) // 64) * 64, np.uint8)
        flags[(numbers >> _U(bits)).astype(np.int64) + np.arange(n)] = 1
        high = np.packbits(flags, bitorder="little").view("<u8")
        before = np.cumsum(np.bitwise_count(high), dtype=np.int64)
        return cls(bits, low, high, (before - np.bitwise_count(high)).astype(np.uint32))

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self.before, at.astype(np.uint32), side="right") - 1
        ones = _select(self.high[word], at - self.before[word].astype(np.int64))
        value = (word * 64 + ones - at).astype(_U) << _U(self.low_bits)
        if self.low_bits:
            bit = at * self.low_bits
            value |= (self._windows[bit >> 3] >> (bit & 7).astype(_U)) & _U((1 << self.low_bits) - 1)
        return value


class PairTrie:
    """First words, pointers to their followers, followers, probabilities."""

    def __init__(self, buffer: bytes | memoryview | np.ndarray):
        data = np.frombuffer(buffer, np.uint8)
        count, at, parts = int(data[:8].view("<i8")[0]), 8, []
        sizes = data[8 : 8 + 8 * count].view("<i8").tolist()
        at += 8 * count
        for size in sizes:
            parts.append(data[at : at + size])
            at += -(-size // 8) * 8
        bits = parts[0].view("<i8").tolist()
        self.levels = [Growing(b, p[0], p[1].view("<u8"), p[2].view("<u4")) for b, p in zip(bits, (parts[1:4], parts[4:7], parts[7:10]))]
        self.codes = parts[10].view("<u2")
        self.firsts = bits[3]

    @staticmethod
    def build(first: np.ndarray, follower: np.ndarray, probability: np.ndarray) -> bytes:
        """Bytes of the trie of distinct pairs, sorted by first word (64-bit
        numbers) and follower (32-bit numbers)."""
        heads = np.flatnonzero(np.diff(first, prepend=first[:1] ^ _U(1))) if len(first) else np.zeros(0, np.int64)
        owner = np.repeat(np.arange(len(heads)), np.diff(np.append(heads, len(first))))
        levels = [Growing.of(x) for x in (
            first[heads], np.append(heads, len(first)), (owner.astype(_U) << _U(FOLLOWER_BITS)) | follower.astype(_U))]
        codes = np.clip(np.rint(-np.log2(probability) * STEPS), 0, 65534).astype("<u2")
        parts = [np.array([*(level.low_bits for level in levels), len(heads)], "<i8")]
        for level in levels:
            parts += [level.low, level.high, level.before]
        parts.append(codes)
        sizes = np.array([len(parts), *(p.nbytes for p in parts)], "<i8")
        return sizes.tobytes() + b"".join(p.tobytes().ljust(-(-p.nbytes // 8) * 8, b"\0") for p in parts)

    def find(self, first: np.ndarray, follower: np.ndarray) -> np.ndarray:
        """Codes of the probabilities of pairs, or 65535 where there is none.
        Pairs with the same first word are best asked side by side."""
        heads, pointers, followers = self.levels
        found = np.full(len(first), 65535, np.uint16)
        if not self.firsts or not len(first):
            return found
        runs = np.flatnonzero(np.append(True, first[1:] != first[:-1]))
        lengths = np.diff(np.append(runs, len(first)))
        owner = _successor(heads, first[runs], np.zeros(len(runs), np.int64), np.full(len(runs), self.firsts), _U(0), _U(2**64 - 1))
        known = owner < self.firsts
        known[known] = heads[owner[known]] == first[runs[known]]
        owner, asked = owner[known], np.flatnonzero(np.repeat(known, lengths))
        start, end = (np.repeat(pointers[owner + i].astype(np.int64), lengths[known]) for i in (0, 1))
        base = np.repeat(owner, lengths[known]).astype(_U) << _U(FOLLOWER_BITS)
        wanted = base | follower[asked].astype(_U)
        at = _successor(followers, wanted, start, end, base, base + _U(2**FOLLOWER_BITS - 1))
        inside = np.flatnonzero(at < end)
        inside = inside[followers[at[inside]] == wanted[inside]]
        found[asked[inside]] = self.codes[at[inside]]
        return found


def _successor(level: Growing, wanted: np.ndarray, start: np.ndarray, end: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """First place from ``start`` on, and before ``end``, of a number that is not
    smaller than the wanted one; ``end`` if there is none. The numbers differ and lie
    evenly between ``low`` and ``high``, as hashes do, so their places are
    guessed; every third step halves what is left."""
    result, open_ = start.copy(), np.flatnonzero(start < end)
    low, high = (np.broadcast_to(x, start.shape)[open_] for x in (low, high))
    start, end, wanted = start[open_], end[open_], wanted[open_]
    step = 0
    while len(open_):
        step += 1
        share = 0.5 if step % 3 == 0 else (wanted - low).astype(np.float64) / ((high - low).astype(np.float64) + 1)
        guess = np.minimum(start + ((end - start) * share).astype(np.int64), end - 1)
        value = level[guess]
        smaller, met = value < wanted, value == wanted
        start, end = np.where(smaller, guess + 1, start), np.where(smaller, end, guess)
        low, high = np.where(smaller, value, low), np.where(smaller, high, value)
        result[open_] = np.where(met, guess, start)
        left = (start < end) & ~met
        open_, start, end, wanted, low, high = (x[left] for x in (open_, start, end, wanted, low, high))
    return result


def probability(codes: np.ndarray) -> np.ndarray:
    """Probabilities behind codes; 0 for pairs that were not found."""
    return np.where(codes == 65535, 0.0, np.exp2(-codes.astype(np.float64) / STEPS))
