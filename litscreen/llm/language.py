"""Name the language of a text with character language models.

One interpolated Kneser-Ney model per language scores characters within
words, word borders included. The n-grams of all languages share one sorted
array of hashes for each order, with one column of probabilities per
language. A text gets the language under which its characters cost the fewest
bits; how far that is ahead of the others gives a confidence, calibrated on
documents that did not take part in counting.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

#: Documents per language that training may use, chosen by a hash.
SAMPLE_DOCUMENTS = 400
ORDER = 5
DISCOUNT = 0.75
#: Words whose costs a worker keeps before it starts afresh.
REMEMBERED_WORDS = 200_000
RESULT = "lang string, score double, bits double, accepted boolean"
_PRIME = np.uint64(0x9E3779B97F4A7C15)


def _characters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of words, each between two spaces, and where words start."""
    codes = np.frombuffer((" " + "  ".join(words) + " ").encode("utf-32-le"), "<u4").astype(np.uint64)
    sizes = np.array([len(w) + 2 for w in words])
    return codes, np.cumsum(sizes) - sizes


def _grams(words: list[str]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """For each order the hash of the n-gram that ends at each character, the
    place of the character in its word, and the number of its word."""
    codes, starts = _characters(words)
    word = np.repeat(np.arange(len(words)), np.diff(np.append(starts, len(codes))))
    place = np.arange(len(codes)) - starts[word]
    hashes, rolled = [], np.zeros(len(codes), np.uint64)
    for n in range(1, ORDER + 1):
        shifted = np.zeros_like(codes)
        shifted[n - 1 :] = codes[: len(codes) - n + 1] if n > 1 else codes
        rolled = (rolled ^ (shifted + np.uint64(n))) * _PRIME
        rolled = rolled ^ (rolled >> np.uint64(29))
        hashes.append(rolled.copy())
    return hashes, place, word


def _find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Rows of hashes in a sorted array; the row behind the last if absent."""
    at = np.searchsorted(keys, wanted)
    return np.where(keys[np.minimum(at, len(keys) - 1)] == wanted, at, len(keys)) if len(keys) else np.zeros(len(wanted), int)


@dataclass
class LanguageModel:
    """``grams[i]`` are the sorted hashes of n-grams of ``i + 1`` characters.
    Per language, ``seen[i]`` holds an n-gram's discounted share of its
    history, and ``rest[i]`` what each history, a row of ``grams[i - 1]``,
    leaves to shorter n-grams. The last row of both is for what is absent."""

    languages: list[str]
    grams: list[np.ndarray] = field(default_factory=list)
    seen: list[np.ndarray] = field(default_factory=list)
    rest: list[np.ndarray] = field(default_factory=list)
    slope: float = 10.0
    threshold: float = 0.5

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "_costs"}

    def fit(self, counts: dict[tuple[str, str], int]) -> "LanguageModel":
        """Fit to ``{(language, word): count}``."""
        pairs = sorted(counts)
        hashes, place, word = _grams([w for _, w in pairs])
        number = {lang: i for i, lang in enumerate(self.languages)}
        lang = np.array([number[l] for l, _ in pairs])[word]
        weight = np.array([counts[p] for p in pairs], float)[word]
        k = len(self.languages)
        for n in range(1, ORDER + 1):
            whole = place >= n - 1  # the n-gram lies within the word
            keys, row = np.unique(hashes[n - 1][whole], return_inverse=True)
            if n == ORDER:
                tally = np.bincount(row * k + lang[whole], weight[whole], len(keys) * k)
            else:
                # Shorter n-grams count by the different characters before them.
                longer = place >= n
                borders = whole & ~longer
                _, first = np.unique(np.stack([hashes[n][longer], lang[longer].astype(np.uint64)]), axis=1, return_index=True)
                tally = np.bincount(_find(keys, hashes[n - 1][longer][first]) * k + lang[longer][first], minlength=len(keys) * k).astype(float)
                begun = np.unique(_find(keys, hashes[n - 1][borders]) * k + lang[borders])
                tally[begun] += 1
            tally = tally.reshape(len(keys), k)
            of = np.zeros(len(keys), np.int64)
            if n > 1:
                of[row] = _find(self.grams[n - 2], hashes[n - 2][np.flatnonzero(whole) - 1])
            histories = len(self.grams[n - 2]) if n > 1 else 1
            total = np.stack([np.bincount(of, tally[:, c], histories) for c in range(k)], 1)
            kinds = np.stack([np.bincount(of, tally[:, c] > 0, histories) for c in range(k)], 1)
            safe = np.maximum(total, 1e-9)
            rest = np.where(total > 0, DISCOUNT * kinds / safe, 1.0)
            self.grams.append(keys)
            self.seen.append(np.vstack([np.maximum(tally - DISCOUNT, 0) / safe[of], np.zeros((1, k))]).astype(np.float32))
            self.rest.append(np.vstack([rest, np.ones((1, k))]).astype(np.float32))
        return self

    def word_costs(self, words: list[str]) -> np.ndarray:
        """Bits that each language spends on each word."""
        hashes, place, word = _grams(words)
        chance = np.full((len(place), len(self.languages)), 1e-5, np.float32)
        history = np.zeros(len(place), np.int64)
        for n in range(1, ORDER + 1):
            whole = np.flatnonzero(place >= n - 1)
            row = _find(self.grams[n - 1], hashes[n - 1][whole])
            chance[whole] = self.seen[n - 1][row] + self.rest[n - 1][history[whole]] * chance[whole]
            history = np.full(len(place) + 1, len(self.grams[n - 1]))
            history[whole + 1] = row
            history = history[:-1]
        bits = -np.log2(chance)
        bits[place == 0] = 0  # the space in front is given
        return np.add.reduceat(bits, np.flatnonzero(place == 0), axis=0)

    def entropies(self, texts: list[str]) -> np.ndarray:
        """Bits per character of each text under each language; NaN for texts
        without a letter."""
        table = self.__dict__.get("_costs")
        if table is None or len(table) > REMEMBERED_WORDS:
            table = self.__dict__["_costs"] = _Costs(self)
        rows = [np.fromiter(map(table.__getitem__, _words(t)), np.int64) for t in texts]
        costs, sizes = table.filled()
        out = np.full((len(texts), len(self.languages)), np.nan)
        for i, r in enumerate(rows):
            if len(r) and any(map(str.isalpha, texts[i])):
                out[i] = costs[r].sum(0, dtype=np.float64) / sizes[r].sum()
        return out

    def predict(self, texts: list[str]) -> pd.DataFrame:
        bits = self.entropies(texts)
        known = ~np.isnan(bits[:, 0]) if self.languages else np.zeros(len(texts), bool)
        best = np.zeros(len(texts), int)
        score = np.zeros(len(texts))
        if known.any():
            best[known] = bits[known].argmin(1)
            share = np.exp(-self.slope * (bits[known] - bits[known].min(1, keepdims=True)))
            score[known] = 1 / share.sum(1)
        least = np.where(known, np.take_along_axis(bits, best[:, None], 1)[:, 0], np.nan) if self.languages else np.full(len(texts), np.nan)
        names = [self.languages[b] if k else "und" for b, k in zip(best, known)]
        return pd.DataFrame({"lang": names, "score": score, "bits": least, "accepted": known & (score >= self.threshold)})


def _words(text: str) -> list[str]:
    return text.lower().split()


class _Costs(dict):
    """Numbers words as they come; their costs are worked out together."""

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.model, self.new = model, []
        self.costs, self.sizes = [np.zeros((0, len(model.languages)), np.float32)], [np.zeros(0)]

    def __missing__(self, word: str) -> int:
        self[word] = n = len(self)
        self.new.append(word)
        return n

    def filled(self) -> tuple[np.ndarray, np.ndarray]:
        if self.new:
            self.costs.append(self.model.word_costs(self.new))
            self.sizes.append(np.array([len(w) + 1.0 for w in self.new]))
            self.costs, self.sizes, self.new = [np.concatenate(self.costs)], [np.concatenate(self.sizes)], []
        return self.costs[0], self.sizes[0]


def train(docs: DataFrame, *, key: str = "doc_id", text: str = "text", lang: str = "lang", wrong: float = 0.01) -> LanguageModel:
    """Train from texts with a language; rows without either are left out.

    About ``SAMPLE_DOCUMENTS`` documents per language are used, chosen by a
    hash of the key. A tenth of them only calibrates: how steeply confidence
    falls with the distance between languages, and below which confidence at
    most a share of ``wrong`` of them would be named wrongly.
    """
    rows = docs.select(F.col(key).alias("k"), F.col(text).alias("t"), F.col(lang).alias("l"))
    counts = {r["l"]: r["n"] for r in rows.where("l is not null").groupBy("l").agg(F.count("*").alias("n")).collect()}
    model = LanguageModel(sorted(counts))
    if not counts:
        return model
    share = F.create_map(*[F.lit(x) for l, n in counts.items() for x in (l, min(1.0, SAMPLE_DOCUMENTS / n))])
    draw = F.pmod(F.xxhash64("k"), F.lit(1 << 20)) / (1 << 20)
    sample = rows.where("l is not null and t is not null").withColumn("draw", draw / share[F.col("l")]).where("draw < 1")
    words = (
        sample.where("draw < 0.9").select("l", F.explode(F.split(F.lower("t"), r"\s+")).alias("w")).where("w <> ''")
        .groupBy("l", "w").agg(F.count("*").alias("n"))
    )
    model.fit({(r["l"], r["w"]): r["n"] for r in words.toLocalIterator()} or {(l, "?"): 1 for l in counts})

    entropies = F.pandas_udf("array<double>")(lambda t: pd.Series(list(model.entropies(list(t)))))
    held = [(r["l"], np.array(r["e"])) for r in sample.where("draw >= 0.9").select("l", entropies("t").alias("e")).collect()]
    held = [(model.languages.index(l), e) for l, e in held if not np.isnan(e).any()]
    if held:
        truth, bits = np.array([l for l, _ in held]), np.stack([e for _, e in held])
        gap = bits - bits.min(1, keepdims=True)

        def loss(slope: float) -> float:
            return float(np.mean(np.log(np.exp(-slope * gap).sum(1)) + slope * gap[np.arange(len(truth)), truth]))

        model.slope = min((0.5 * 1.5**i for i in range(12)), key=loss)
        score = 1 / np.exp(-model.slope * gap).sum(1)
        order = np.argsort(-score)
        errors = np.cumsum(bits.argmin(1)[order] != truth[order]) / np.arange(1, len(order) + 1)
        fine = np.flatnonzero(errors <= wrong)
        model.threshold = float(score[order][fine[-1]]) if len(fine) else 1.0
    return model


def language(model: LanguageModel, text: Column | str) -> Column:
    """A column with ``lang``, its ``score`` (0 to 1), the ``bits`` per
    character, and whether the score passes the calibrated threshold
    (``accepted``). A null text or one without a letter is ``und`` with score
    0. The whole text counts, however long."""

    @F.pandas_udf(RESULT)
    def named(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [model.predict([t or "" for t in batch[i : i + 256]]) for i in range(0, len(batch), 256)]
            yield pd.concat(parts, ignore_index=True) if parts else model.predict([])

    return named.asNondeterministic()(text)
