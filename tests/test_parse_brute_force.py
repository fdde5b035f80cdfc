"""The Spark parse of the landed pages against a plain-Python parse of the
same records, written independently with ElementTree from the field rules."""

import datetime as dt
import os
import re
import xml.etree.ElementTree as ET

import pytest

from litscreen import catalog
from litscreen.sources.citations import PARSED_FIELDS

RECORD = re.compile(r"<PubmedArticle(?:\s[^<>]*)?>.*?</PubmedArticle>", re.S)
INLINE = {"i", "b", "u", "sub", "sup"}


def text_of(el):
    """Element text with inline markup removed and its text kept."""
    if el is None:
        return None
    out = [el.text or ""]
    for child in el:
        if child.tag in INLINE or child.tag.startswith("mml:"):
            out.append(text_of(child))
        out.append(child.tail or "")
    return "".join(out)


def coded(el):
    ui = el.get("UI")
    t = el.text or ""
    return t if ui is None else f"{ui}:{t}"


def date_of(el):
    if el is None:
        return None
    try:
        return dt.date(int(el.findtext("Year").strip()), int(el.findtext("Month").strip()),
                       int(el.findtext("Day").strip()))
    except (AttributeError, TypeError, ValueError):
        return None


def parse(record):
    root = ET.fromstring(record)
    mc = root.find("MedlineCitation")
    pdata = root.find("PubmedData")
    art = mc.find("Article") if mc is not None else None
    f = {}
    f["pmid"] = (mc.findtext("PMID") or "") if mc is not None else ""
    ids = pdata.findall("ArticleIdList/ArticleId") if pdata is not None else []
    pmc = [a for a in ids if a.get("IdType") == "pmc"]
    f["pmc"] = (pmc[0].text or "") if pmc else ""
    eloc = [e for e in (art.findall("ELocationID") if art is not None else []) if e.get("EIdType") == "doi"]
    adoi = [a for a in ids if a.get("IdType") == "doi"]
    f["doi"] = (eloc[0].text or "") if eloc else ((adoi[0].text or "") if adoi else "")
    f["other_id"] = "; ".join(o.text or "" for o in mc.findall("OtherID"))
    f["title"] = (text_of(art.find("ArticleTitle")) or "") if art is not None else ""
    secs = art.findall("Abstract/AbstractText") if art is not None else []
    f["abstract"] = "\n".join(
        (f"{s.get('Label')}: " if s.get("Label") is not None else "") + text_of(s) for s in secs)
    authors = art.findall("AuthorList/Author") if art is not None else []
    names = []
    for a in authors:
        coll = a.find("CollectiveName")
        if coll is not None:
            names.append(coll.text or "")
        else:
            names.append(" ".join(x for x in (a.findtext("ForeName"), a.findtext("LastName")) if x is not None))
    f["authors"] = "; ".join(names)
    f["affiliations"] = "; ".join(
        aff.text or "" for a in authors for aff in a.findall("AffiliationInfo/Affiliation"))
    f["publication_types"] = "; ".join(
        coded(p) for p in (art.findall("PublicationTypeList/PublicationType") if art is not None else []))
    f["mesh_terms"] = "; ".join(coded(d) for d in mc.findall("MeshHeadingList/MeshHeading/DescriptorName"))
    f["chemical_list"] = "; ".join(coded(c) for c in mc.findall("ChemicalList/Chemical/NameOfSubstance"))
    f["keywords"] = "; ".join(k.text or "" for kl in mc.findall("KeywordList") for k in kl.findall("Keyword"))
    f["medline_ta"] = mc.findtext("MedlineJournalInfo/MedlineTA") or ""
    f["country"] = mc.findtext("MedlineJournalInfo/Country") or ""
    f["nlm_unique_id"] = mc.findtext("MedlineJournalInfo/NlmUniqueID") or ""
    pd_el = art.find("Journal/JournalIssue/PubDate") if art is not None else None
    year = pd_el.findtext("Year") if pd_el is not None else None
    md = pd_el.findtext("MedlineDate") if pd_el is not None else None
    f["pubdate"] = year if year is not None else (md[:4] if md is not None else "")
    hist = pdata.findall("History/PubMedPubDate") if pdata is not None else []
    entrez = [h for h in hist if h.get("PubStatus") == "entrez"]
    f["added_date"] = date_of(entrez[0]) if entrez else None
    f["modified_date"] = date_of(mc.find("DateRevised"))
    return f


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_spark_parse_equals_python_parse(spark, sf_small, which):
    root = sf_small if which == "sf0.001" else os.path.join(os.path.dirname(sf_small), "odd")
    if not os.path.isdir(root):
        pytest.skip("no odd-rows tables")
    records = catalog._records(spark, root, None).select("file_name", "batch_id", "position", "record")
    expected = {}
    for r in records.collect():
        expected[(r["batch_id"], r["file_name"], r["position"])] = parse(r["record"])
    from litscreen.sources.citations import parse_records

    got = parse_records(catalog._records(spark, root, None), PARSED_FIELDS,
                        keep=["file_name", "batch_id", "position"]).collect()
    assert len(got) == len(expected) > 0
    mismatches = []
    for row in got:
        want = expected[(row["batch_id"], row["file_name"], row["position"])]
        for field in PARSED_FIELDS:
            if row[field] != want[field]:
                mismatches.append((row["file_name"], row["position"], field, row[field], want[field]))
    assert mismatches == []
