"""Streams over a landing folder of XML pages, one folder per batch. The
records are made up for the tests."""

import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from litscreen.operators import merge
from litscreen.operators.prepare import to_papers
from litscreen.operators.scoring import SubstringRule, score
from litscreen.plans import jobs
from litscreen.plans.store import TableStore
from litscreen.schemas import MAIN_COLUMNS, PAGE_SCHEMA, PAPER_COLUMNS
from litscreen.sources.pages import read_pages
from litscreen.streaming import updates

RULE = SubstringRule("cohort")


def record(pmid, abstract, revised="2024-01-02"):
    y, m, d = revised.split("-")
    return (f"<PubmedArticle><MedlineCitation><PMID>{pmid}</PMID>"
            f"<DateRevised><Year>{y}</Year><Month>{m}</Month><Day>{d}</Day></DateRevised>"
            f"<Article><ArticleTitle>Paper {pmid}</ArticleTitle><Abstract><AbstractText>{abstract}"
            f"</AbstractText></Abstract></Article></MedlineCitation></PubmedArticle>")


def page(folder, name, records):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write('<?xml version="1.0"?>\n<PubmedArticleSet>\n' + "\n".join(records) + "\n</PubmedArticleSet>\n")


def bag(df):
    return Counter(tuple(r) for r in df.select(*MAIN_COLUMNS).collect())


def test_update_stream_over_xml_batches_with_restart(spark, scratch):
    landing, ckpt = os.path.join(scratch, "landing"), os.path.join(scratch, "ckpt")
    page(f"{landing}/1", "results0.xml", [record(1, "a cohort"), record(2, "no"), record(3, "cohorts")])
    st = TableStore(spark, os.path.join(scratch, "store"))
    jobs.setup(st, read_pages(spark, f"{landing}/1", batch_id=1), RULE, dt.date(2024, 1, 4), 1)
    page(f"{landing}/2", "results1.xml", [record(1, "none"), record(4, "cohort"), record(4, "cohort v2", "2024-02-01")])
    updates.start_update_stream(spark, st, landing, RULE, ckpt, source="xml").awaitTermination()
    assert st.has_batch(2)
    after2 = bag(st.current())

    # The batch-2 page is fetched again under the same name: not read again.
    page(f"{landing}/2", "results1.xml", [record(99, "cohort")])
    page(f"{landing}/batch_id=3", "results2.xml", [record(3, "nothing here"), record(5, "cohort")])
    updates.start_update_stream(spark, st, landing, RULE, ckpt, source="xml").awaitTermination()

    def papers(folder, b):
        return jobs.arrival_papers(read_pages(spark, folder, batch_id=b), latest_only=True).select(*PAPER_COLUMNS)

    expect = merge.upsert_retract(st.current(), score(papers(f"{landing}/batch_id=3", 3), RULE))
    assert after2 != bag(st.current())
    assert {r["pmid"] for r in st.current().collect()} == {4, 5}
    assert [r["title"] for r in st.current().where("pmid = 4").collect()] == ["Paper 4"]
    assert st.current().where("pmid = 4").collect()[0]["abstract"] == "cohort v2"
    assert bag(expect) == bag(st.current())
    assert sorted(r["batch_id"] for r in st.ledger().where("batch_id is not null").collect()) == [1, 2, 3]


def test_parse_stream_over_xml_pages(spark, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    page(f"{landing}/7", "a.xml", [record(1, "x"), record(2, "y")])
    page(f"{landing}/8", "b.xml", [record(3, "z")])
    updates.start_parse_stream(spark, landing, out, source="xml").awaitTermination()
    got = sorted((r["batch_id"], r["pmid"], r["file_name"]) for r in updates.parsed_records(spark, out).collect())
    assert got == [(7, "1", "a.xml"), (7, "2", "a.xml"), (8, "3", "b.xml")]
    page(f"{landing}/8", "c.xml", [record(4, "w")])
    updates.start_parse_stream(spark, landing, out, source="xml").awaitTermination()
    assert updates.parsed_records(spark, out).count() == 4


def test_parse_stream_keeps_damaged_records_and_the_earliest_copy(spark, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    early, late = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    bad, cut = record(2, "salt & pepper"), record(3, "z")[:60]
    rows = [
        ("a.xml", 1, late, f"<PubmedArticleSet>{record(9, 'later copy')}</PubmedArticleSet>"),
        ("a.xml", 1, early, f"<PubmedArticleSet>{record(1, 'x')}{bad}{cut}"),
        ("b.xml", 1, late, f"<PubmedArticleSet>{record(8, 'later copy')}</PubmedArticleSet>"),
        ("b.xml", 1, early, ""),
        ("c.xml", None, None, f"<PubmedArticleSet>{record(4, 'y')}</PubmedArticleSet>"),
    ]
    pages = spark.createDataFrame(rows, PAGE_SCHEMA)
    pages.unionAll(pages).write.parquet(landing)
    for _ in range(2):
        updates.start_parse_stream(spark, landing, out, max_files_per_trigger=1).awaitTermination()
        assert sorted(r["pmid"] for r in updates.parsed_records(spark, out).collect()) == ["1", "4"]
    damaged = {r["position"]: r["damaged"] for r in updates.damaged_records(spark, out).collect()}
    assert damaged == {1: bad, None: cut}


def test_change_feed_after_a_rebuild_has_the_changes_of_every_batch(spark, scratch):
    landing = os.path.join(scratch, "landing")
    page(f"{landing}/1", "a.xml", [record(1, "a cohort"), record(2, "cohort")])
    page(f"{landing}/2", "b.xml", [record(1, "none")])
    page(f"{landing}/3", "c.xml", [record(2, "cohort again"), record(3, "cohort")])
    st = TableStore(spark, os.path.join(scratch, "store"))

    def shaped(citations):
        return to_papers(citations, keep=["batch_id"]).withColumn("title", F.upper("title"))

    jobs.rebuild(st, updates.landed_pages(spark, landing, source="xml"), RULE, preprocess=shaped)
    feed = sorted((r["batch_id"], r["pmid"], r["title"]) for r in updates.change_feed(st).collect())
    assert feed == [(1, 1, "PAPER 1"), (1, 2, "PAPER 2"), (3, 2, "PAPER 2"), (3, 3, "PAPER 3")]
    assert sorted(r["pmid"] for r in st.current_changes().collect()) == [2, 3]
    assert sorted(r["abstract"] for r in st.current().collect()) == ["cohort", "cohort again"]


def test_late_pages_never_bring_back_an_older_version(spark, scratch):
    landing, ckpt = os.path.join(scratch, "landing"), os.path.join(scratch, "ckpt")
    page(f"{landing}/1", "a.xml", [record(1, "cohort of the setup"), record(2, "cohort")])
    st = TableStore(spark, os.path.join(scratch, "store"))
    jobs.setup(st, read_pages(spark, f"{landing}/1", batch_id=1), RULE, dt.date(2024, 1, 4), 1)
    page(f"{landing}/2", "b.xml", [record(3, "cohort, newest", "2024-01-20"), record(4, "cohort in batch 2"), record(8, "no", "2024-01-20")])
    page(f"{landing}/3", "c.xml", [record(4, "cohort in batch 3", "2023-01-01"), record(5, "nothing")])
    for preprocess in (None, to_papers):
        updates.start_update_stream(spark, st, landing, RULE, ckpt, source="xml", preprocess=preprocess).awaitTermination()
        before = bag(st.current())
        late = {None: ("b2.xml", 6, "cohort, late"), to_papers: ("b3.xml", 7, "cohort, later still")}[preprocess]
        page(f"{landing}/2", late[0], [
            record(3, "older and irrelevant", "2024-01-10"), record(4, "revised later, but in an earlier batch", "2024-05-05"),
            record(8, "cohort, but an older version", "2024-01-10"), record(1, "cohort, newer than the setup"), record(late[1], late[2])])
        updates.start_update_stream(spark, st, landing, RULE, ckpt, source="xml", preprocess=preprocess).awaitTermination()
        now = {r["pmid"]: r["abstract"] for r in st.current().collect()}
        assert now == {r[0]: r[11] for r in before} | {1: "cohort, newer than the setup", late[1]: late[2]}
    assert sorted(r["batch_id"] for r in st.ledger().where("batch_id is not null").collect()) == [1, 2, 3]
    feed = sorted((r["batch_id"], r["pmid"]) for r in updates.change_feed(st).collect())
    assert feed == [(1, 1), (1, 2), (2, 1), (2, 1), (2, 3), (2, 4), (2, 6), (2, 7), (3, 4)]
