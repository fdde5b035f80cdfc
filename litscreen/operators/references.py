"""Which papers cite which, read from the citation records, and what follows
for the main table: papers it may lack, and papers that build on withdrawn work."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litscreen.functions import xml as X
from litscreen.functions.keys import pmid_to_int
from litscreen.functions.text import strip_ws
from litscreen.operators.merge import key_set
from litscreen.sources.citations import XML_OPTIONS

_LINKS = (
    "MedlineCitation STRUCT<PMID: STRUCT<_VALUE: STRING>, CommentsCorrectionsList: STRUCT<CommentsCorrections: "
    "ARRAY<STRUCT<_RefType: STRING, PMID: STRUCT<_VALUE: STRING>>>>>, _malformed STRING"
)


def cited_papers(records: DataFrame) -> DataFrame:
    """Distinct pairs ``pmid, cited_pmid`` from a ``record`` column. Only works
    that a record marks as cited count, not errata or comments. Malformed records
    and ids that are missing or no numbers give no pair."""
    citing = records.where(F.col("record").contains("Cites"))
    parsed = F.from_xml(X.strip_inline_markup(F.col("record")), _LINKS, XML_OPTIONS)
    rows = citing.select(F.explode(F.array(parsed)).alias("x")).where("x._malformed is null")
    links = F.filter("x.MedlineCitation.CommentsCorrectionsList.CommentsCorrections", lambda c: c["_RefType"] == "Cites")
    pairs = rows.select(
        pmid_to_int(F.col("x.MedlineCitation.PMID._VALUE")).alias("pmid"), F.explode(links["PMID"]["_VALUE"]).alias("cited"))
    return pairs.select("pmid", pmid_to_int(F.col("cited")).alias("cited_pmid")).dropna().distinct()


def citation_chase(links: DataFrame, main: DataFrame) -> DataFrame:
    """Papers that papers of ``main`` cite and ``main`` lacks: ``pmid`` and
    ``n_citing``, the number of papers that cite it."""
    known = key_set(main)
    cited = links.join(known, "pmid", "left_semi").groupBy(F.col("cited_pmid").alias("pmid")).agg(F.count(F.lit(1)).alias("n_citing"))
    return cited.join(known, "pmid", "left_anti")


def retraction_alerts(links: DataFrame, main: DataFrame, removal_keys: DataFrame) -> DataFrame:
    """Papers of ``main`` that cite retracted or withdrawn work: ``pmid,
    cited_pmid`` and ``noted_on``, the first day on which that was noted."""
    reason = F.lower(strip_ws(F.col("reason")))
    discredited = removal_keys.where(reason.isin("retracted", "withdrawn") & F.col("pmid").isNotNull())
    noted = discredited.groupBy(F.col("pmid").alias("cited_pmid")).agg(F.min("noted_on").alias("noted_on"))
    return links.join(noted, "cited_pmid").join(key_set(main), "pmid", "left_semi").select("pmid", "cited_pmid", "noted_on")
