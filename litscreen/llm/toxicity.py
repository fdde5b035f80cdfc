"""Score documents for toxicity by tagging offending words.

Reviewers label documents, not words. So the words, and beginnings of words,
that mark out the toxic documents of a bounded sample are found first; they
label the words of sampled sentences, and a conditional random field trained
on those sentences tags any text. Its forward-backward marginals give each
document a score and the places of its offending words.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from litscreen.llm.crf import TOKEN, Chain, chain_starts
from litscreen.workspace import staged

#: Labelled documents of each class, and sentences, that training may use.
SAMPLE_DOCUMENTS = 4_000
SAMPLE_SENTENCES = 8_000
#: Characters of a sentence from which it is cut for training, between words.
SENTENCE_CHARS = 600
#: Evidence (log-likelihood ratio) from which a word marks toxic documents by
#: itself, and from which it does so if it explains several others do not.
STRONG_EVIDENCE = 22.0
WEAK_EVIDENCE = 12.0

#: How much likelier an offending word is in the sentences used for training than
#: in any text. Scores are corrected for it.
SAMPLED_ODDS = 8.0

#: Lengths of the beginnings of words that are looked at beside whole words.
BEGINNINGS = (4, 5, 6, 7)
SENTENCE_ENDS = (".", "!", "?", "\n")
RESULT = "score double, spans array<struct<start: int, end: int>>"
_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
#: Texts that a worker holds as Python objects at a time.
TEXTS_AT_ONCE = 256


def word_features(word: str) -> list[str]:
    low = word.lower()
    found = ["any", "w:" + low]
    found += ["p:" + low[:n] for n in BEGINNINGS if len(low) >= n]
    return found


def _evidence(toxic: int, total: int, share: float) -> float:
    """Log-likelihood ratio of ``toxic`` of ``total`` against ``share``."""
    rate = toxic / total
    if rate <= share:
        return 0.0
    clean = total - toxic
    return 2 * (toxic * math.log(rate / share) + (clean * math.log((1 - rate) / (1 - share)) if clean else 0.0))


def _telling(marks: dict[str, tuple[set, float]]) -> set[str]:
    """The marks that explain the toxic documents: every strong one, then
    weak ones as long as each explains three documents not explained yet."""
    explained, chosen = set(), set()
    for mark, (documents, evidence) in sorted(marks.items(), key=lambda m: (-m[1][1], m[0])):
        if evidence >= STRONG_EVIDENCE or evidence >= WEAK_EVIDENCE and len(documents - explained) >= 3:
            chosen.add(mark)
            explained |= documents
    return chosen


def train(docs: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text", label: str = "toxic") -> Chain:
    """Train on the texts of ``docs`` that ``labels`` marks (1 is toxic; null
    labels and texts are left out). At most ``SAMPLE_DOCUMENTS`` of each class
    are used, chosen by a hash of the key before any text is read. Without a
    toxic or a clean text nothing is toxic.
    """
    marked = labels.select(F.col(key).alias("k"), F.col(label).cast("int").alias("y")).where("k is not null")
    chosen = [marked.where(F.col("y") == y).orderBy(F.xxhash64("k"), "k").limit(SAMPLE_DOCUMENTS) for y in (0, 1)]
    rows = docs.select(F.col(key).alias("k"), F.col(text).alias("t")).where("t is not null")
    sample = rows.join(F.broadcast(chosen[0].unionAll(chosen[1])), "k")
    sample = sample.withColumn("ws", F.split(F.lower("t"), r"[^\p{L}\p{N}]+"))
    # Copies of one text are one piece of evidence.
    sample = staged(sample.groupBy("y", F.xxhash64("ws")).agg(F.min(F.struct("k", "t", "ws")).alias("r")).select("y", "r.*"), "labelled")
    kept = {r["y"]: r["n"] for r in sample.groupBy("y").agg(F.count("*").alias("n")).collect()}
    model = Chain(["clean", "toxic"], word_features, (-1, 0, 1))
    if len(kept) < 2:
        return model.fit([])

    starts = F.flatten(F.array(*[
        F.transform(F.filter("ws", lambda w, n=n: F.length(w) >= n), lambda w, n=n: F.concat(F.lit("p:"), F.substring(w, 1, n)))
        for n in BEGINNINGS
    ]))
    marks = (
        sample.select("k", "y", F.explode(F.array_distinct(F.concat(F.transform("ws", lambda w: F.concat(F.lit("w:"), w)), starts))).alias("f"))
        .groupBy("f").agg(F.collect_list(F.when(F.col("y") == 1, F.col("k"))).alias("toxic"), F.count("*").alias("total"))
        .where("size(toxic) >= 3 and size(toxic) > 0.8 * total")
    )
    share = kept[1] / (kept[0] + kept[1])
    strong = _telling({r["f"]: (set(r["toxic"]), _evidence(len(r["toxic"]), r["total"], share)) for r in marks.collect()})

    sentences = (
        sample.select("y", F.explode(F.split("t", r"(?<=[.!?\n])")).alias("s"))
        .select("y", F.explode(F.regexp_extract_all("s", F.lit(r"(?s)(.{1,%d}(?:\s|$)|\S+)" % SENTENCE_CHARS))).alias("s"))
        .where(F.length("s") > 0)
    )
    # Of toxic documents, only sentences with a telling word: others may hold
    # offences that nobody has pointed out yet.
    words = [re.escape(m[2:]) + r"(?![\p{L}\p{N}])" * m.startswith("w:") for m in sorted(strong)]
    offending = F.col("s").rlike(r"(?iu)(?<![\p{L}\p{N}])(?:" + "|".join(words or ["(?!)"]) + ")")
    # Clean sentences with words that begin like telling ones show the difference.
    wanted = [(F.col("y") == 1) & offending, (F.col("y") == 0) & offending, (F.col("y") == 0) & ~offending]
    parts = [sentences.where(w).orderBy(F.xxhash64("s"), "s").limit(SAMPLE_SENTENCES // 3) for w in wanted]
    chains = []
    for row in parts[0].unionAll(parts[1]).unionAll(parts[2]).collect():
        words = TOKEN.findall(row["s"])[:SENTENCE_CHARS]
        if words:
            chains.append((words, [int(row["y"] == 1 and not strong.isdisjoint(word_features(w))) for w in words]))
    return model.fit(chains)


def tag(model: Chain, texts: list[str]) -> tuple[np.ndarray, list[list[tuple[int, int]]]]:
    """Scores of texts and the character ranges of their offending words.

    A document's score follows from the chance that at least one of its
    offending words is one, or the highest chance of any word if none passes one
    half.
    """
    words = [TOKEN.findall(t) for t in texts]
    sizes = np.array([len(w) for w in words], np.int64)
    documents = np.cumsum(sizes) - sizes
    flat = [w for ws in words for w in ws]
    score, spans = np.zeros(len(texts)), [[] for _ in texts]
    if not flat:
        return score, spans
    rows = model.rows_of(flat, fresh=True)
    ends = np.isin(rows, model.rows_of(SENTENCE_ENDS))
    starts = chain_starts(ends, documents[sizes > 0])
    chance = model.marginals(model.potentials(rows, starts), starts)[:, 1]
    score[sizes > 0] = np.maximum.reduceat(chance, documents[sizes > 0])
    hits = np.flatnonzero(chance > 0.5)
    owner = np.searchsorted(documents, hits, side="right") - 1
    for d in np.unique(owner):
        mine = hits[owner == d]
        score[d] = 1 - np.prod(1 - chance[mine])
        wanted = set((mine - documents[d]).tolist())
        spans[d] = [m.span() for i, m in enumerate(TOKEN.finditer(texts[d])) if i in wanted]
    score = np.clip(score, 0.0, 1.0)
    return score / (score + SAMPLED_ODDS * (1 - score)), spans


def toxicity(model: Chain, text: Column | str) -> Column:
    """A column with the ``score`` (0 to 1) and offending ``spans`` (character
    offsets, end exclusive) of a text. Null and empty texts score 0."""

    def tagged(texts: pa.Array) -> pa.Array:
        score, spans = tag(model, [t or "" for t in texts.to_pylist()])
        ranges = pa.array([[{"start": a, "end": b} for a, b in found] for found in spans], _SPANS)
        return pa.StructArray.from_arrays([pa.array(score), ranges], ["score", "spans"])

    @F.arrow_udf(RESULT)
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.concat_arrays([tagged(batch[i : i + TEXTS_AT_ONCE]) for i in range(0, max(len(batch), 1), TEXTS_AT_ONCE)])
        model.forget()

    return scored.asNondeterministic()(text)
