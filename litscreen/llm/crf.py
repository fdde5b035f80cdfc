"""A linear-chain conditional random field over words, in numpy batches.

A word's features are strings that depend on the word alone. Each feature
has a weight per label for each place it can stand in relative to the word
being labelled (before, at, behind), so the potentials of a whole batch are
sums of table rows. Chains of one batch advance together, one position at a
time. Training maximises the penalised log-likelihood with Adam.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field

import numpy as np

#: Words, single marks, and line ends.
TOKEN = re.compile(r"\w+|[^\w\s]|\n")
#: Longer chains are read in parts, so that a batch needs few steps. Each part
#: also reads some words on either side, and labels only its own.
CHAIN_WORDS = 128
OVERLAP_WORDS = 16
#: Words whose table rows a worker keeps before it starts afresh.
REMEMBERED_WORDS = 200_000

Features = Callable[[str], Sequence[str]]


def chain_starts(ends: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """First positions of the chains in a row of words. ``ends`` marks words
    that end a chain; ``documents`` are the first positions of the texts."""
    n = len(ends)
    return np.union1d(documents[documents < n], np.flatnonzero(ends[:-1]) + 1) if n else np.zeros(0, int)


def _parts(starts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words that the parts of all chains read, the first place of each part
    among them, and which of them the part labels: each word once, in order."""
    ends = np.append(starts[1:], n)
    many = -(-(ends - starts) // CHAIN_WORDS)
    chain = np.repeat(np.arange(len(starts)), many)
    own = starts[chain] + CHAIN_WORDS * (np.arange(len(chain)) - np.repeat(np.cumsum(many) - many, many))
    own_end = np.minimum(own + CHAIN_WORDS, ends[chain])
    first = np.maximum(own - OVERLAP_WORDS, starts[chain])
    sizes = np.minimum(own_end + OVERLAP_WORDS, ends[chain]) - first
    begins = np.cumsum(sizes) - sizes
    read = np.arange(sizes.sum()) + np.repeat(first - begins, sizes)
    return read, begins, (read >= np.repeat(own, sizes)) & (read < np.repeat(own_end, sizes))


def _steps(starts: np.ndarray, n: int) -> list[np.ndarray]:
    """The words at each position of the chains, longest chains first."""
    lengths = np.diff(np.append(starts, n))
    order = np.argsort(-lengths, kind="stable")
    active = np.searchsorted(-lengths[order], -np.arange(lengths.max() if len(lengths) else 0), side="left")
    by_length = starts[order]
    return [by_length[:k] + t for t, k in enumerate(active)]


@dataclass
class Chain:
    """A trained field. ``weights[place]`` has one row per feature, row 0 for
    unknown ones; ``places`` are offsets from the word to the feature."""

    labels: list[str]
    features: Features
    places: tuple[int, ...]
    index: dict[str, int] = field(default_factory=dict)
    weights: np.ndarray = field(default_factory=lambda: np.zeros((0, 0, 0), np.float32))
    transitions: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "_rows"}

    # Potentials -------------------------------------------------------

    def rows_of(self, words: Iterable[str], fresh: bool = False) -> np.ndarray:
        """Row numbers of words in the table of their weights. They hold until
        ``potentials`` has used them and the next batch comes."""
        table = self.__dict__.get("_rows")
        if table is None or fresh and len(table) > REMEMBERED_WORDS:
            table = self.__dict__["_rows"] = _Rows(self)
        rows = np.fromiter(map(table.__getitem__, words), np.int64)
        table.fill()
        return rows

    def forget(self) -> None:
        """Free the table of words, which otherwise stays with an idle worker."""
        self.__dict__.pop("_rows", None)

    def potentials(self, rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Unnormalised log score of each label at each word."""
        table, n = self._rows.table, len(rows)
        chain = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, n)))
        total = np.zeros((n, len(self.labels)), np.float32)
        for p, place in enumerate(self.places):
            if place == 0:
                total += table[p][rows]
            elif n > abs(place):
                here, there = (slice(-place, None), slice(None, place)) if place < 0 else (slice(None, -place), slice(place, None))
                same = chain[here] == chain[there]
                total[here] += table[p][rows[there]] * same[:, None]
        return total

    # Inference --------------------------------------------------------

    def marginals(self, scores: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Forward-backward: the probability of each label at each word."""
        read, begins, own = _parts(starts, len(scores))
        return self._forward_backward(scores[read], begins)[0][own]

    def _forward_backward(self, scores: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, float, np.ndarray]:
        steps = _steps(starts, len(scores))
        top = scores.max(1, keepdims=True)
        emit, move = np.exp(scores - top), np.exp(self.transitions)
        ahead, scale = np.empty_like(emit), np.ones((len(emit), 1))
        for t, at in enumerate(steps):
            ahead[at] = emit[at] if t == 0 else (ahead[at - 1] @ move) * emit[at]
            scale[at] = ahead[at].sum(1, keepdims=True)
            ahead[at] /= scale[at]
        back = np.ones_like(emit)
        pairs = np.zeros_like(move)
        for at in reversed(steps[1:]):
            behind = emit[at] * back[at] / scale[at]
            back[at - 1] = behind @ move.T
            pairs += ahead[at - 1].T @ behind * move
        likely = ahead * back
        return likely / likely.sum(1, keepdims=True), float((np.log(scale) + top).sum()), pairs

    def best(self, scores: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Viterbi: the most likely label sequence of each chain."""
        read, begins, own = _parts(starts, len(scores))
        return self._path(scores[read], begins)[own]

    def _path(self, scores: np.ndarray, starts: np.ndarray) -> np.ndarray:
        steps = _steps(starts, len(scores))
        total, came = scores.astype(np.float64), np.zeros(scores.shape, np.int8)
        for at in steps[1:]:
            paths = total[at - 1][:, :, None] + self.transitions
            came[at] = paths.argmax(1)
            total[at] += paths.max(1)
        labels = np.zeros(len(scores), np.int64)
        if steps:
            last = np.append(starts[1:], len(scores)) - 1
            labels[last] = total[last].argmax(1)
        for at in reversed(steps[1:]):
            labels[at - 1] = came[at, labels[at]]
        return labels

    # Training ---------------------------------------------------------

    def fit(self, chains: Sequence[tuple[Sequence[str], Sequence[int]]], rounds: int = 60, penalty: float = 0.1) -> "Chain":
        """Fit to chains of words and label numbers. Without chains every
        word gets the first label."""
        k = len(self.labels)
        self.transitions = np.zeros((k, k))
        self.weights = np.zeros((len(self.places), 1, k), np.float32)
        words = [w for ws, _ in chains for w in ws]
        if not words:
            self.weights[self.places.index(0), 0, 0] = 5.0
            return self
        distinct = {w: i for i, w in enumerate(dict.fromkeys(words))}
        lists = [self.features(w) for w in distinct]
        for f in (f for fs in lists for f in fs):
            self.index.setdefault(f, len(self.index) + 1)
        rows = np.fromiter(map(distinct.__getitem__, words), np.int64, len(words))
        owner = np.repeat(np.arange(len(lists)), [len(fs) for fs in lists])
        number = np.array([self.index[f] for fs in lists for f in fs])
        labels = np.array([y for _, ys in chains for y in ys])
        starts = np.cumsum([0, *(len(ws) for ws, _ in chains[:-1])])
        seen = np.zeros((k, k))
        inner = np.setdiff1d(np.arange(len(words)), starts)
        np.add.at(seen, (labels[inner - 1], labels[inner]), 1)
        truth = np.eye(k)[labels]
        chain = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(words))))
        weights = np.zeros((len(self.places), len(self.index) + 1, k))
        state = [np.zeros_like(a) for a in (weights, weights, self.transitions, self.transitions)]

        def per_word(w: np.ndarray) -> np.ndarray:
            return np.stack([np.bincount(owner, w[number, c], len(lists)) for c in range(k)], 1)

        def per_feature(g: np.ndarray) -> np.ndarray:
            return np.stack([np.bincount(number, g[owner, c], len(self.index) + 1) for c in range(k)], 1)

        for step in range(1, rounds + 1):
            self._rows = _Rows(self, np.stack([per_word(w) for w in weights]))
            likely, _, pairs = self._forward_backward(self.potentials(rows, starts).astype(np.float64), starts)
            wrong = truth - likely
            slopes = np.empty_like(weights)
            for p, place in enumerate(self.places):
                to = np.arange(len(words)) + place
                fits = (to >= 0) & (to < len(words))
                fits[fits] &= chain[to[fits]] == chain[fits]
                slopes[p] = per_feature(np.stack([np.bincount(rows[to[fits]], wrong[fits, c], len(lists)) for c in range(k)], 1))
            for i, (value, slope) in enumerate(((weights, slopes - penalty * weights), (self.transitions, seen - pairs - penalty * self.transitions))):
                mean, square = state[2 * i], state[2 * i + 1]
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope**2 - square)
                value += 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
        weights[:, 0] = 0
        self.weights = weights.astype(np.float32)
        del self.__dict__["_rows"]
        return self


class _Rows(dict):
    """Numbers words in the order they come and sums up their weights."""

    def __init__(self, model: Chain, table: np.ndarray | None = None):
        super().__init__()
        self.model, self.new = model, []
        self.table = np.zeros((len(model.places), 0, len(model.labels)), np.float32) if table is None else table

    def __missing__(self, word: str) -> int:
        self[word] = n = len(self)
        self.new.append(word)
        return n

    def fill(self) -> None:
        if not self.new:
            return
        known, weights = self.model.index.get, self.model.weights
        lists = [[known(f, 0) for f in self.model.features(w)] for w in self.new]
        owner = np.repeat(np.arange(len(lists)), [len(fs) for fs in lists])
        number = np.array([i for fs in lists for i in fs], np.int64)
        hit = number > 0
        added = np.zeros((len(weights), len(lists), weights.shape[2]), np.float32)
        for p in range(len(weights)):
            if len(self.model.index) == 0:
                added[p] = weights[p, 0]
            for c in range(weights.shape[2]):
                added[p, :, c] += np.bincount(owner[hit], weights[p, number[hit], c], len(lists))
        filled = self.table.shape[1]
        room = getattr(self, "_room", self.table)
        if room.shape[1] < filled + len(lists):
            room = np.zeros((len(weights), 2 * (filled + len(lists)), weights.shape[2]), np.float32)
            room[:, :filled] = self.table
            self._room = room
        room[:, filled : filled + len(lists)] = added
        self.table = room[:, : filled + len(lists)]
        self.new = []
