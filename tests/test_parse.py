"""Golden XML and awkward inputs for the page reader and the record parser.

The records below are made up for the tests (invented ids, names and text).
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from litscreen.sources import citations as C
from litscreen.sources import pages as P
from litscreen.plans import jobs

GOLDEN = """<?xml version="1.0" encoding="UTF-8"?>
<PubmedArticleSet>
<PubmedArticle>
  <MedlineCitation>
    <PMID Version="1">101</PMID>
    <DateRevised><Year>2024</Year><Month>01</Month><Day>29</Day></DateRevised>
    <Article>
      <Journal><JournalIssue><PubDate><Year>2019</Year></PubDate></JournalIssue></Journal>
      <ArticleTitle>Role of <i>E. coli</i> in gut</ArticleTitle>
      <ELocationID EIdType="pii">S01</ELocationID>
      <ELocationID EIdType="doi">10.1000/a101</ELocationID>
      <Abstract>
        <AbstractText Label="AIM">H<sub>2</sub>O &amp; p &lt; 0.05</AbstractText>
        <AbstractText Label="RESULTS">One thing.</AbstractText>
      </Abstract>
      <AuthorList>
        <Author><LastName>Núñez</LastName><ForeName>Ari</ForeName>
          <AffiliationInfo><Affiliation>Lab A</Affiliation></AffiliationInfo>
          <AffiliationInfo><Affiliation>Lab B</Affiliation></AffiliationInfo></Author>
        <Author><CollectiveName>Gut Group</CollectiveName></Author>
      </AuthorList>
      <PublicationTypeList><PublicationType UI="D01">Review</PublicationType></PublicationTypeList>
    </Article>
    <MedlineJournalInfo><Country>Spain</Country><MedlineTA>J Gut</MedlineTA>
      <NlmUniqueID>0012345</NlmUniqueID></MedlineJournalInfo>
    <ChemicalList><Chemical><NameOfSubstance UI="D02">Water</NameOfSubstance></Chemical></ChemicalList>
    <CommentsCorrectionsList><CommentsCorrections><PMID>999</PMID></CommentsCorrections></CommentsCorrectionsList>
    <MeshHeadingList>
      <MeshHeading><DescriptorName UI="D03">Humans</DescriptorName></MeshHeading>
      <MeshHeading><DescriptorName UI="D04">Colon</DescriptorName></MeshHeading>
    </MeshHeadingList>
    <OtherID Source="NLM">X7</OtherID>
    <KeywordList><Keyword>flora</Keyword></KeywordList>
    <KeywordList><Keyword>diet</Keyword></KeywordList>
  </MedlineCitation>
  <PubmedData>
    <History><PubMedPubDate PubStatus="entrez"><Year>2019</Year><Month>3</Month><Day>5</Day></PubMedPubDate></History>
    <ArticleIdList><ArticleId IdType="pmc">PMC55</ArticleId></ArticleIdList>
  </PubmedData>
</PubmedArticle>
<PubmedArticle>
  <MedlineCitation>
    <PMID>102</PMID>
    <Article>
      <Journal><JournalIssue><PubDate><MedlineDate>1998 Dec-1999 Jan</MedlineDate></PubDate></JournalIssue></Journal>
      <ArticleTitle>Sparse</ArticleTitle>
    </Article>
  </MedlineCitation>
</PubmedArticle>
</PubmedArticleSet>
"""

EXPECTED_1 = {
    "pmid": "101", "pmc": "PMC55", "title": "Role of E. coli in gut", "medline_ta": "J Gut",
    "pubdate": "2019", "authors": "Ari Núñez; Gut Group", "affiliations": "Lab A; Lab B",
    "publication_types": "D01:Review", "mesh_terms": "D03:Humans; D04:Colon", "keywords": "flora; diet",
    "chemical_list": "D02:Water", "abstract": "AIM: H2O & p < 0.05\nRESULTS: One thing.",
    "country": "Spain", "other_id": "X7", "doi": "10.1000/a101", "nlm_unique_id": "0012345",
    "added_date": dt.date(2019, 3, 5), "modified_date": dt.date(2024, 1, 29), "file_name": "page0.xml",
}
EXPECTED_2 = {k: "" for k in EXPECTED_1} | {
    "pmid": "102", "title": "Sparse", "pubdate": "1998", "added_date": None, "modified_date": None,
    "file_name": "page0.xml",
}


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(text)


def parse_folder(spark, folder, permissive=False):
    recs = P.page_records(P.read_pages(spark, folder), permissive)
    return {r["pmid"]: r.asDict() for r in C.citations_from_records(recs, permissive=permissive).collect()}


def test_golden_fields(spark, scratch):
    write(scratch, "page0.xml", GOLDEN)
    got = parse_folder(spark, scratch)
    assert got["101"] == EXPECTED_1
    assert got["102"] == EXPECTED_2


def test_nested_pmid_never_counts(spark, scratch):
    write(scratch, "page0.xml", GOLDEN)
    assert "999" not in parse_folder(spark, scratch)


def test_doctype_needs_no_network(spark, scratch):
    doc = GOLDEN.replace(
        "<PubmedArticleSet>\n", '<!DOCTYPE PubmedArticleSet PUBLIC "-//X//DTD X//EN" "http://example.invalid/x.dtd">\n'
        "<PubmedArticleSet>\n", 1)
    write(scratch, "page0.xml", doc)
    assert parse_folder(spark, scratch)["101"] == EXPECTED_1


def test_cut_off_page_fails_by_default_and_is_quarantined_when_permissive(spark, scratch):
    cut = GOLDEN[: GOLDEN.index("<ArticleTitle>Sparse")]
    write(scratch, "page0.xml", cut)
    with pytest.raises(Exception, match="cut-off"):
        parse_folder(spark, scratch)
    assert set(parse_folder(spark, scratch, permissive=True)) == {"101"}
    frag = P.corrupt_records(P.read_pages(spark, scratch)).collect()
    assert len(frag) == 1 and frag[0]["fragment"] == cut[cut.rindex("<PubmedArticle>"):]
    status = P.page_audit(P.read_pages(spark, scratch)).collect()[0]["status"]
    assert status == "truncated"


@pytest.mark.parametrize("text", ["salt & pepper", "p < 0.05", "<b", "</Article>"])
def test_malformed_record_fails_by_default_and_keeps_its_text_when_permissive(spark, scratch, text):
    write(scratch, "page0.xml", GOLDEN.replace("Sparse", text))
    with pytest.raises(Exception, match="malformed citation record"):
        parse_folder(spark, scratch)
    assert parse_folder(spark, scratch, permissive=True) == {"101": EXPECTED_1}
    pages = P.read_pages(spark, scratch)
    bad = C.malformed_records(P.page_records(pages)).collect()
    assert [(r["position"], text in r["record"]) for r in bad] == [(1, True)]
    assert P.corrupt_records(pages).count() == 0


def test_record_left_open_before_a_complete_one_is_reported(spark, scratch):
    cut = GOLDEN.replace("</PubmedArticle>", "", 1)
    write(scratch, "page0.xml", cut)
    with pytest.raises(Exception, match="cut-off"):
        parse_folder(spark, scratch)
    assert set(parse_folder(spark, scratch, permissive=True)) == {"102"}
    pages = P.read_pages(spark, scratch)
    assert [r["fragment"] for r in P.corrupt_records(pages).collect()] == [cut[cut.index("<PubmedArticle>"):]]
    assert [(r["status"], r["n_records"]) for r in P.page_audit(pages).collect()] == [("truncated", 1)]


def test_lists_of_people_have_no_empty_entries(spark, scratch):
    doc = GOLDEN.replace("<Affiliation>Lab A</Affiliation>", "<Affiliation></Affiliation>")
    write(scratch, "page0.xml", doc.replace("<ForeName>Ari</ForeName>", "<ForeName></ForeName>"))
    got = parse_folder(spark, scratch)["101"]
    assert (got["affiliations"], got["authors"]) == ("Lab B", "Núñez; Gut Group")


def test_empty_and_error_pages_give_no_rows(spark, scratch):
    write(scratch, "a.xml", " \n ")
    write(scratch, "z.xml", "")
    write(scratch, "b.xml", "<html><body>429 Too Many Requests</body></html>")
    write(scratch, "c.xml", '<?xml version="1.0"?>\n<PubmedArticleSet>\n</PubmedArticleSet>\n')
    assert parse_folder(spark, scratch) == {}
    audit = {r["file_name"]: r["status"] for r in P.page_audit(P.read_pages(spark, scratch)).collect()}
    assert audit == {"a.xml": "empty", "b.xml": "not_citations", "c.xml": "no_records"}


def test_only_xml_files_directly_in_folder_and_file_path_reads_folder(spark, scratch):
    write(scratch, "page0.xml", GOLDEN)
    write(scratch, "notes.txt", GOLDEN.replace("101", "201"))
    write(os.path.join(scratch, "sub"), "page1.xml", GOLDEN.replace("101", "301"))
    assert set(parse_folder(spark, scratch)) == {"101", "102"}
    assert set(parse_folder(spark, os.path.join(scratch, "page0.xml"))) == {"101", "102"}


def test_repeated_record_in_page_gives_two_rows(spark, scratch):
    rec = GOLDEN[GOLDEN.index("<PubmedArticle>"): GOLDEN.index("</PubmedArticle>") + len("</PubmedArticle>")]
    write(scratch, "p.xml", "<PubmedArticleSet>\n" + rec + "\n" + rec + "\n</PubmedArticleSet>\n")
    recs = P.page_records(P.read_pages(spark, scratch)).collect()
    assert [r["position"] for r in recs] == [0, 1]
    assert all(r["record"] == rec for r in recs)


def test_dirty_ids_stay_text_then_cast(spark):
    from litscreen.functions.keys import pmid_to_int

    vals = [" 12 ", "0123.0", " 0123.0", "x", "", "2147483648", "12.7", None, "-0"]
    df = spark.createDataFrame([(v,) for v in vals], "pmid string")
    got = [r[0] for r in df.select(pmid_to_int(F.col("pmid"))).collect()]
    assert got == [12, 123, 123, None, None, None, 12, None, 0]


def test_empty_batch_gives_typed_empty_result(spark):
    from litscreen.schemas import PAGE_SCHEMA

    empty = spark.createDataFrame([], PAGE_SCHEMA)
    out = jobs.parse_pages(empty)
    assert out.count() == 0
    assert "pmid" in out.columns and "added_date" in out.columns


def test_latest_copy_of_refetched_page_wins(spark, monkeypatch):
    t0, t1 = dt.datetime(2024, 1, 1, 1), dt.datetime(2024, 1, 1, 2)
    rows = [("p.xml", 1, t0, "old"), ("p.xml", 1, t1, "new"), ("p.xml", 2, t0, "other batch"),
            ("q.xml", 1, t1, "a"), ("q.xml", 1, t1, "b")]
    df = spark.createDataFrame(rows, "file_name string, batch_id long, landed_at timestamp, content string")
    got = {(r["batch_id"], r["file_name"]): r["content"] for r in P.latest_pages(df).collect()}
    assert got == {(1, "p.xml"): "new", (2, "p.xml"): "other batch", (1, "q.xml"): "b"}
    # Text of pages with one copy is not shuffled, unless too many have several.
    plan = P.latest_pages(df.where("batch_id = 2"))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    monkeypatch.setattr(P, "BROADCAST_PAGES", 1)
    assert {(r["batch_id"], r["file_name"]): r["content"] for r in P.latest_pages(df).collect()} == got
    monkeypatch.undo()
    again = P.latest_pages(P.latest_pages(df))
    assert sorted(again.collect()) == sorted(P.latest_pages(df).collect())


def test_read_citations_spreads_pages_over_requested_partitions(spark, scratch):
    from litscreen.sources.citations import read_citations

    for i in range(4):
        write(scratch, f"page{i}.xml", GOLDEN.replace(">101<", f">10{i}1<"))
    one = read_citations(spark, scratch)
    spread = read_citations(spark, scratch, partitions=3)
    assert spread.rdd.getNumPartitions() == 3
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, spread.collect()))
    assert one.columns == list(EXPECTED_1)[:16] + ["file_name", "added_date", "modified_date"]


def test_work_folders_live_under_the_checkpoint_dir(spark):
    from litscreen.workspace import new_folder, shared_root

    root = shared_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    assert new_folder(spark, "x").startswith(root + "/litscreen/x-")
