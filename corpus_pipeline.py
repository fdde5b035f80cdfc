"""Turn raw documents into packed training sequences.

Five stages in a row: reject toxic documents, drop boilerplate lines, keep one
document of each group of near-duplicates, mask personal data, and pack what
is left. Each stage's result is written before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from litscreen.llm import bpe, line_templates, packing, personal_data, queries, simhash, toxicity
from litscreen.llm.bit_filter import parted_by_partner
from litscreen.workspace import staged


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold."""
    model = queries.train_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(toxicity.toxicity(model, "text")["score"] < queries.TOXIC_SCORE)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that recur across them."""
    return _with_length(line_templates.drop_recurring_lines(docs).select(*docs.columns))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates, the document with the smallest id.
    Ids may be null, which comes last, or repeated."""
    rows = staged(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered")
    groups = simhash.near_duplicates(rows, key="__row", shingle=3, max_bits=3)
    members = staged(groups.join(rows.select("__row", "doc_id"), "__row").drop("fingerprint"), "members")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "__row"))["__row"]
    kept = members.groupBy("component_id").agg(first.alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = staged(members.join(kept, "component_id").where("__row <> first").select("__row", F.xxhash64("__row").alias("__mark")), "copies")
    # Few texts are copies, so the others are not shuffled. An anti join would be
    # moved before the parting, and would shuffle all of them.
    likely, others = parted_by_partner(rows.withColumn("__mark", F.xxhash64("__row")), copies, "__mark")
    found = likely.join(copies.select("__row", F.lit(True).alias("__copy")), "__row", "left")
    return found.where("__copy IS NULL").drop("__copy").unionByName(others).drop("__row", "__mark")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with the kind of data in place of personal data."""
    masked = personal_data.redacted("text")
    return _with_length(docs.select(*(masked.alias(c) if c == "text" else F.col(c) for c in docs.columns)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of 1024."""
    vocabulary = bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return packing.pack(docs, vocabulary, with_ids=True)


def _with_length(docs: DataFrame) -> DataFrame:
    """``docs`` with the character count that goes with the new text."""
    return docs.select(*(F.length("text").cast("long").alias(c) if c == "n_chars" else F.col(c) for c in docs.columns))


STAGES = [
    ("toxicity", reject_toxic),
    ("line_dedup", drop_boilerplate),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
