"""Find out which records are the same work, by the identifiers they carry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litscreen.functions.keys import pmid_to_int
from litscreen.functions.text import strip_ws
from litscreen.operators.components import connected
from litscreen.workspace import staged


def _squeezed(text: str) -> Column:
    """Lower case without any white space; NULL if nothing remains."""
    return F.nullif(F.lower(F.regexp_replace(text, r"(?U)\s+", "")), F.lit(""))


def duplicate_works(citations: DataFrame) -> DataFrame:
    """Papers that are one work under several ids: ``pmid`` and ``work_pmid``, the
    smallest id of the work. Works that have one id only are left out.

    Two papers are one work if any of their rows share the DOI, the PMC id, or
    both title and authors, whatever their case and white space, and also if a
    third paper links them so. Empty values link nothing.

    Each shared value links its papers to the smallest of them only, so a value
    that very many papers share adds no pairs. Only digests are shuffled.
    """
    marks = {"doi": _squeezed("doi"), "pmc": _squeezed("pmc"), "text": F.concat(_squeezed("title"), F.lit(" "), _squeezed("authors"))}
    digests = F.array_compact(F.array(*[F.sha2(F.concat(F.lit(f"{kind} "), value), 256) for kind, value in marks.items()]))
    papers = citations.select(pmid_to_int(F.col("pmid")).alias("pmid"), F.explode(digests).alias("mark"))
    papers = staged(papers.where(F.col("pmid").isNotNull()).distinct(), "marks")
    first = papers.groupBy("mark").agg(F.min("pmid").alias("first"), F.max("pmid").alias("last")).where("first < last")
    links = papers.join(first, "mark").where("first < pmid").select("first", "pmid").distinct()
    return connected(links).select(F.col("node").alias("pmid"), F.col("root").alias("work_pmid"))


def with_known_ids(papers: DataFrame, citations: DataFrame) -> DataFrame:
    """``papers`` in which a row without ``pmid`` gets the id that ``citations``
    give to its DOI or PMC id, if that is one id only. Case and surrounding white
    space do not matter, and empty values match nothing. All rows stay, repeated
    ones too, and rows that have an id are never changed."""
    def code(column: str) -> Column:
        return F.nullif(F.lower(strip_ws(F.col(column))), F.lit(""))

    lost = papers.where(F.col("pmid").isNull())
    found = lost
    for name in ("doi", "pmc"):
        ids = citations.select(code(name).alias(f"_{name}"), pmid_to_int(F.col("pmid")).alias("_id")).dropna()
        bounds = ids.groupBy(f"_{name}").agg(F.min("_id").alias(f"_{name}_low"), F.max("_id").alias(f"_{name}_high"))
        found = found.withColumn(f"_{name}", code(name)).join(bounds, f"_{name}", "left")
    low, high = F.least("_doi_low", "_pmc_low"), F.greatest("_doi_high", "_pmc_high")
    repaired = found.withColumn("pmid", F.when(low == high, low)).select(*papers.columns)
    return papers.where(F.col("pmid").isNotNull()).unionByName(repaired)
