"""Check the main table and its classifier against what else is known."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litscreen.functions.keys import pmid_to_int
from litscreen.operators.learn import usable_labels
from litscreen.operators.merge import key_set, relevant, retracted_keys
from litscreen.operators.prepare import to_papers
from litscreen.operators.scoring import score
from litscreen.schemas import PAPER_COLUMNS, PREDICTION, RELEVANT


def scored_newest(citations: DataFrame, model: Any) -> DataFrame:
    """Papers with an id, in their newest version by ``modified_date`` (NULL
    oldest), with ``is_relevant``. Versions of the same day all count."""
    papers = to_papers(citations, keep=["modified_date"]).where(F.col("pmid").isNotNull())
    latest = papers.groupBy("pmid").agg(F.max("modified_date").alias("_latest"))
    newest = papers.join(latest, "pmid").where(F.col("modified_date").eqNullSafe(F.col("_latest"))).select(*PAPER_COLUMNS)
    called = F.coalesce(F.col(PREDICTION) == RELEVANT, F.lit(False))
    return score(newest, model).select(*PAPER_COLUMNS, called.alias("is_relevant"))


def reconcile(main: DataFrame, citations: DataFrame, model: Any) -> DataFrame:
    """Papers on which the main table and the citation store differ, with the
    first ``status`` that applies: ``missing`` (relevant, but not in the table),
    ``unknown`` (not in the store), ``irrelevant`` (no newest version is relevant)
    or ``outdated`` (no row of the table equals a newest version; NULL equals '').

    Rows are compared by a digest of their text, so text is not shuffled."""
    texts = [F.coalesce(c, F.lit("")) for c in PAPER_COLUMNS if c != "pmid"]
    digest = F.struct(F.xxhash64(*texts), F.xxhash64(F.lit(1), *reversed(texts))).alias("digest")
    zero, one = F.lit(0), F.lit(1)
    held = main.where(F.col("pmid").isNotNull()).select("pmid", digest, one.alias("held"), zero.alias("known"), zero.alias("wanted"))
    store = scored_newest(citations, model).select(
        "pmid", digest, zero.alias("held"), one.alias("known"), F.col("is_relevant").cast("int").alias("wanted"))
    flags = ["held", "known", "wanted"]
    rows = held.unionByName(store).groupBy("pmid", "digest").agg(*[F.max(c).alias(c) for c in flags])
    same = F.max(F.col("held") * F.col("known")).alias("same")
    papers = rows.groupBy("pmid").agg(*[F.max(c).alias(c) for c in flags], same)
    status = (
        F.when((F.col("held") == 0) & (F.col("wanted") == 1), "missing")
        .when((F.col("held") == 1) & (F.col("known") == 0), "unknown")
        .when((F.col("held") == 1) & (F.col("wanted") == 0), "irrelevant")
        .when((F.col("held") == 1) & (F.col("same") == 0), "outdated"))
    return papers.select("pmid", status.alias("status")).where(F.col("status").isNotNull())


def evaluate_classifier(labels: DataFrame, citations: DataFrame, model: Any) -> DataFrame:
    """One row that compares ``model`` with the reviewers: papers judged relevant
    or irrelevant by how the model calls them, papers on which reviewers disagree
    (``n_conflicting``), papers missing from the citations (``n_unmatched``),
    ``precision`` and ``recall`` (NULL where nothing can be divided)."""
    judged = usable_labels(labels).groupBy("pmid").agg(F.max("is_relevant").alias("yes"), F.min("is_relevant").alias("always"))
    found = citations.withColumn("_id", pmid_to_int(F.col("pmid")))
    found = found.join(judged.select(F.col("pmid").alias("_id")), "_id", "left_semi")  # only judged papers are scored
    called = scored_newest(found, model).groupBy("pmid").agg(F.max("is_relevant").alias("called"))
    both = judged.join(called, "pmid", "left")
    clear, known = F.col("yes") == F.col("always"), F.col("called").isNotNull()
    counts = {
        "true_relevant": clear & F.col("yes") & F.col("called"), "false_relevant": clear & ~F.col("yes") & F.col("called"),
        "missed_relevant": clear & F.col("yes") & ~F.col("called"), "true_irrelevant": clear & ~F.col("yes") & ~F.col("called"),
        "n_conflicting": ~clear, "n_unmatched": clear & ~known,
    }
    table = both.agg(*[F.count_if(c).alias(name) for name, c in counts.items()])
    found, called_so, judged_so = F.col("true_relevant"), F.col("false_relevant"), F.col("missed_relevant")
    return table.select(
        "*", F.try_divide(found, found + called_so).alias("precision"), F.try_divide(found, found + judged_so).alias("recall"))


def journal_changes(main: DataFrame, scored: DataFrame) -> DataFrame:
    """Papers that an update inserts, replaces and retracts, per journal
    (``medline_ta``, NULL as ''). A paper whose rows name several journals counts
    in each; arrivals without an id are papers of their own."""
    journal = F.coalesce("medline_ta", F.lit("")).alias("medline_ta")
    arrived = relevant(scored).select(journal, "pmid")
    known = key_set(main).withColumn("_held", F.lit(True))
    zero = F.lit(0).cast("long")
    counted = arrived.where(F.col("pmid").isNotNull()).distinct().join(known, "pmid", "left").groupBy("medline_ta").agg(
        F.count_if(F.col("_held").isNull()).alias("n_inserted"), F.count("_held").alias("n_replaced")).withColumn("n_retracted", zero)
    nameless = arrived.where(F.col("pmid").isNull()).groupBy("medline_ta").agg(F.count(F.lit(1)).alias("n_inserted"))
    gone = main.select("pmid", journal).join(key_set(retracted_keys(main, scored)), "pmid", "left_semi").distinct()
    gone = gone.groupBy("medline_ta").agg(F.count(F.lit(1)).alias("n_retracted"))
    names = ["n_inserted", "n_replaced", "n_retracted"]
    every = counted.unionByName(nameless, allowMissingColumns=True).unionByName(gone, allowMissingColumns=True)
    return every.groupBy("medline_ta").agg(*[F.coalesce(F.sum(n), zero).alias(n) for n in names])


def table_history(ledger: DataFrame, scored: DataFrame) -> DataFrame:
    """Every run of the ledger with ``n_changes``, the relevant arrivals of its
    batch: 0 for a batch without any, NULL for a run that is no update of a batch.
    ``scored`` holds the scored arrivals of all batches, with their ``batch_id``."""
    changes = scored.where(F.col(PREDICTION) == RELEVANT).groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"))
    updated = (F.col("kind") == "update") & F.col("batch_id").isNotNull()
    return ledger.join(changes, "batch_id", "left").select(
        "version", "kind", "as_of", "batch_id", "n_rows", F.when(updated, F.coalesce("n", F.lit(0))).cast("long").alias("n_changes"))
