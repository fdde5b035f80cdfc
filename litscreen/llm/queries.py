"""Apply each operator to the corpus tables.

Every function takes the session and the folder with the tables, and covers
the whole table. Vocabulary files are looked up in the folder that the
environment variable TOKENIZER_DIR names, unless a path is given.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from litscreen.llm import (
    bpe, language, licences, line_templates, packing, personal_data, simhash, text_score, toxicity, vectors,
)

#: Score from which a document counts as toxic.
TOXIC_SCORE = 0.7


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _vocabulary(path: str | None, name: str) -> bytes:
    return bpe.read_vocabulary(path or os.path.join(os.environ["TOKENIZER_DIR"], name))


def fold(key: str, folds: int) -> Column:
    """A document's fold, by the CRC-32 of its id as text."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(folds))


def pack_documents(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Pieces of all documents, packed into sequences of 1024 tokens."""
    return packing.pack(_table(spark, root, "documents"), _vocabulary(vocabulary, "byte_bpe_50k.json"))


def name_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document. Four fifths of them may teach it; the
    rest (``held_out``) shows how well it works."""
    docs = _table(spark, root, "documents")
    held_out = fold("doc_id", 5) == 0
    model = language.train(docs.where(~held_out))
    named = docs.select("doc_id", held_out.alias("held_out"), language.language(model, "text").alias("r"))
    return named.select("doc_id", "held_out", F.col("r.lang").alias("lang_pred"), "r.score", "r.bits", "r.accepted")


def find_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts of the exact kinds, a digest
    of their spans, and all spans as ``kind:start:end``."""
    found = _table(spark, root, "documents").select("doc_id", personal_data.personal_data("text").alias("s"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("s", lambda s: s["kind"].isin(*kinds))

    exact = of(*personal_data.BASE_KINDS)
    counts = [F.size(of(k)).cast("long").alias(f"n_{k}") for k in personal_data.BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(exact), 256).alias("base_sha256"), listed(F.col("s")).alias("spans"))


def drop_boilerplate_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that recur across documents."""
    return line_templates.drop_recurring_lines(_table(spark, root, "documents")).select("doc_id", "text", "dropped_lines")


def encode_and_decode(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Token count and digests of every document's ids and of the bytes that
    they decode to."""
    content = _vocabulary(vocabulary, "byte_bpe_50k.tiktoken")

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = bpe.codec(content)
        for batch in batches:
            rows = []
            for text in batch:
                ids = codec.encode(text or "")
                rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(codec.decode(ids)).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
        codec.forget()

    return _table(spark, root, "documents").select("doc_id", digests.asNondeterministic()("text").alias("r")).select("doc_id", "r.*")


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """SimHash of every document and the group of near-duplicates it is in."""
    groups = simhash.near_duplicates(_table(spark, root, "documents"), shingle=3, max_bits=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def link_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links of every vector at a cosine of 0.98, and its group."""
    return vectors.near_vectors(_table(spark, root, "embeddings"), cosine=0.98)


def scan_licences(spark: SparkSession, root: str) -> DataFrame:
    """Every licence notice in the documents, one per row."""
    found = _table(spark, root, "documents").select("doc_id", F.explode(licences.licences("text")).alias("r"))
    return found.select("doc_id", "r.licence", "r.dice", F.col("r.start").alias("first_word"), F.col("r.end").alias("end_word"))


def train_toxicity(docs: DataFrame, labels: DataFrame) -> toxicity.Chain:
    """A tagger trained on two thirds of the labelled documents."""
    return toxicity.train(docs, labels.where(fold("doc_id", 3) != 1))


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, with the places of offending words."""
    docs = _table(spark, root, "documents")
    model = train_toxicity(docs, _table(spark, root, "labels"))
    scored = docs.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), toxicity.toxicity(model, "text").alias("r"))
    return scored.select("doc_id", "held_out", "r.score", (F.col("r.score") >= TOXIC_SCORE).cast("int").alias("predicted"), "r.spans")


def score_texts(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every document. Six sevenths of them may teach the
    model; the rest (``held_out``) shows how well it expects new texts."""
    learns = fold("doc_id", 7) != 2
    scored = text_score.score(_table(spark, root, "documents"), learns)
    return scored.select("doc_id", (~learns).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
