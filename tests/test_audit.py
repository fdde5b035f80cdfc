"""Checks of the main table, citation links, many phrases and alerts. All papers,
judgements and links are made up for the tests."""

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from litscreen.operators import audit, references
from litscreen.operators.scoring import SubstringRule, score
from litscreen.schemas import CITATION_COLUMNS, MAIN_COLUMNS, PAGE_SCHEMA
from litscreen.sources import pages as P
from litscreen.workspace import staged

RULE = SubstringRule("cohort")


def citations(spark, rows):
    """Rows of id text, abstract, day of the revision and journal."""
    kinds = {"added_date": "date", "modified_date": "date"}
    schema = ", ".join(f"{c} {kinds.get(c, 'string')}" for c in CITATION_COLUMNS)
    full = []
    for pmid, abstract, day, journal in rows:
        known = {"pmid": pmid, "abstract": abstract, "medline_ta": journal, "modified_date": day and dt.date(2024, 1, day)}
        full.append(tuple(known.get(c, None if c in kinds else "") for c in CITATION_COLUMNS))
    return spark.createDataFrame(full, schema)


def papers(spark, rows):
    schema = ", ".join(f"{c} {'int' if c == 'pmid' else 'string'}" for c in MAIN_COLUMNS)
    full = [tuple({"pmid": p, "abstract": a, "medline_ta": j, "prediction": "Relevant"}.get(c, "") for c in MAIN_COLUMNS) for p, a, j in rows]
    return spark.createDataFrame(full, schema)


def test_each_way_in_which_table_and_store_differ(spark):
    store = citations(spark, [
        ("1", "cohort", 1, None), ("1", "cohort, revised", 2, ""), (" 02 ", "cohort", None, ""), ("3", "cohort", 1, ""), ("3", "none", 2, ""),
        ("4", "none", 5, ""), ("4", "cohort", 5, ""), ("5", None, 1, ""), ("6", "cohort", 1, None), ("x", "cohort", 1, ""), ("7", "cohort", 3, "")])
    main = papers(spark, [
        (1, "cohort", ""), (3, "cohort", ""), (4, "none", ""), (6, "cohort", None), (6, "cohort", ""), (8, "cohort", ""), (None, "cohort", ""),
        (7, "cohort", "J")])
    got = dict(map(tuple, audit.reconcile(main, store, RULE).collect()))
    assert got == {1: "outdated", 2: "missing", 3: "irrelevant", 7: "outdated", 8: "unknown"}


def test_six_counts_of_a_classifier_add_up(spark):
    labels = [(1, " Relevant"), (1, "relevant"), (2, "IRRELEVANT"), (3, "Relevant"), (4, "irrelevant"), (5, "relevant"), (5, "irrelevant"),
              (6, "relevant"), (7, "unsure"), (None, "relevant"), (8, None)]
    rated = spark.createDataFrame([(p, label, "r") for p, label in labels], "pmid int, label string, reviewer string")
    store = citations(spark, [("1", "cohort", 1, ""), ("2", "cohort", 1, ""), ("3", "cohort", 1, ""), ("3", None, 2, ""), ("4", "", 1, ""), ("5", "", 1, "")])
    got = audit.evaluate_classifier(rated, store, RULE).collect()
    assert [tuple(r) for r in got] == [(1, 1, 1, 1, 1, 1, 0.5, 0.5)]
    assert [tuple(r) for r in audit.evaluate_classifier(rated.limit(0), store, RULE).collect()] == [(0, 0, 0, 0, 0, 0, None, None)]


def test_changes_per_journal_and_per_run(spark):
    main = papers(spark, [(1, "", "A"), (1, "", "B"), (2, "", None), (3, "", "A"), (None, "", "A")])
    arrived = score(papers(spark, [
        (1, "cohort", "C"), (1, "cohort", "C"), (2, "none", "A"), (4, "cohort", "A"), (4, "cohort", "B"), (None, "cohort", "A"),
        (None, "cohort", "A"), (5, "none", "D")]), RULE)
    got = {r[0]: tuple(r)[1:] for r in audit.journal_changes(main, arrived).collect()}
    assert got == {"A": (3, 0, 0), "B": (1, 0, 0), "C": (0, 1, 0), "": (0, 0, 1)}
    runs = [(1, "setup", 1, 9), (2, "update", 2, 9), (3, "update", 2, 9), (4, "update", None, None), (5, "update", 3, 9), (6, "Update", 2, 9)]
    day = dt.date(2024, 1, 1)
    ledger = spark.createDataFrame([(v, k, day, b, n) for v, k, b, n in runs], "version long, kind string, as_of date, batch_id long, n_rows long")
    history = audit.table_history(ledger, arrived.withColumn("batch_id", F.lit(2).cast("long"))).orderBy("version").collect()
    assert [r["n_changes"] for r in history] == [None, 6, 6, None, 0, None]


def cites(pmid, *links):
    listed = "".join(f'<CommentsCorrections RefType="{kind}"><RefSource>x</RefSource>{f"<PMID Version=\"1\">{p}</PMID>" if p else ""}'
                     "</CommentsCorrections>" for kind, p in links)
    return (f'<PubmedArticle><MedlineCitation><PMID Version="1">{pmid}</PMID><CommentsCorrectionsList>{listed}</CommentsCorrectionsList>'
            "</MedlineCitation></PubmedArticle>")


def test_cited_papers_the_table_lacks_and_withdrawn_ones(spark):
    records = [
        cites(1, ("Cites", "10"), ("Cites", "010"), ("ErratumIn", "11"), ("Cites", "2"), ("Cites", ""), ("Cites", "x1")),
        cites(1, ("Cites", "12")), cites("02", ("Cites", "10")), cites(3, ("Cites", "13")), cites("", ("Cites", "10")), cites(2),
        "<PubmedArticle><MedlineCitation><PMID>2</PMID></MedlineCitation></PubmedArticle>",
        "<PubmedArticle><MedlineCitation><PMID>2</PMID>Cites & more</MedlineCitation></PubmedArticle>"]
    links = references.cited_papers(spark.createDataFrame([(r,) for r in records], "record string"))
    assert sorted(map(tuple, links.collect())) == [(1, 2), (1, 10), (1, 12), (2, 10), (3, 13)]
    main = papers(spark, [(1, "", ""), (2, "", ""), (2, "", ""), (None, "", "")])
    assert sorted(map(tuple, references.citation_chase(links, main).collect())) == [(10, 2), (12, 1)]
    first, second = dt.date(2023, 5, 1), dt.date(2023, 6, 1)
    keys = [(10, " Retracted", second), (10, "withdrawn", first), (10, "duplicate", dt.date(2020, 1, 1)), (2, None, first), (13, "retracted", first)]
    alerts = references.retraction_alerts(links, main, spark.createDataFrame(keys, "pmid int, reason string, noted_on date"))
    assert sorted(map(tuple, alerts.collect())) == [(1, 10, first), (2, 10, first)]


def test_of_copies_landed_together_all_reports_choose_the_same(spark):
    at, body = dt.datetime(2024, 1, 1), "<PubmedArticleSet>{}</PubmedArticleSet>"
    rows = [(f"{i}.xml", 1, at, body.format(f"<PubmedArticle>{i * k}</PubmedArticle>" * k)) for i in range(8) for k in (1, 2, 3)]
    landed = spark.createDataFrame(rows, PAGE_SCHEMA)
    records = P.page_records(P.latest_pages(landed)).groupBy("file_name").count()
    assert sorted(map(tuple, records.collect())) == sorted((r["file_name"], r["n_records"]) for r in P.source_file(landed).collect())
