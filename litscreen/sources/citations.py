"""Parse citation records into typed rows.

Each record (one ``<PubmedArticle>`` element, see
:func:`litscreen.sources.pages.page_records`) is parsed by Spark's built-in
``from_xml`` with an explicit schema, so parsing runs in the JVM and never
infers types (inference would turn the journal id ``0012345`` into 12345).
Only the elements behind the requested fields go into that schema, which is
the XML counterpart of column pruning.

Field rules (missing text is ``''``, lists keep document order and repeats
and are joined with ``'; '``, entities are decoded, other text is kept
exactly, untrimmed):

==================  ==========================================================
pmid                text of the PMID directly under MedlineCitation (cited
                    papers' nested PMIDs never count), uncast
pmc                 first PubmedData ArticleId with IdType ``pmc``
doi                 first Article/ELocationID with EIdType ``doi``, else the
                    first ArticleId with IdType ``doi``
other_id            every OtherID
title               Article/ArticleTitle, inline markup removed
abstract            ``LABEL: text`` per AbstractText (plain text when it has
                    no Label), one section per line, inline markup removed
authors             CollectiveName, else ``ForeName LastName``
affiliations        every Affiliation, by author then document order
publication_types   ``UI:text`` per PublicationType
mesh_terms          ``UI:text`` per MeshHeading/DescriptorName
chemical_list       ``UI:text`` per Chemical/NameOfSubstance
keywords            every Keyword of every KeywordList
medline_ta,
country,
nlm_unique_id       MedlineJournalInfo children (leading zeros kept)
pubdate             PubDate/Year, else the first four characters of
                    PubDate/MedlineDate
added_date          the PubMedPubDate with PubStatus ``entrez`` (NULL if none)
modified_date       DateRevised (NULL if none)
==================  ==========================================================
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litscreen.functions import xml as X
from litscreen.schemas import CITATION_COLUMNS, PAPER_FIELDS_RAW

# from_xml options: keep surrounding white space so text comes back exactly.
# A record that is not well-formed comes back with its text in _malformed.
XML_OPTIONS = {"ignoreSurroundingSpaces": "false", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_malformed"}

_CODED = "STRUCT<_VALUE: STRING, _UI: STRING>"
_DATE = "STRUCT<Year: STRING, Month: STRING, Day: STRING>"
_ARTICLE_IDS = ("PubmedData", "ArticleIdList", "ArticleId:ARRAY<STRUCT<_VALUE: STRING, _IdType: STRING>>")

# Element paths each output field needs. The last step carries its type.
_NEEDS: dict[str, list[tuple[str, ...]]] = {
    "pmid": [("MedlineCitation", "PMID:STRUCT<_VALUE: STRING>")],
    "pmc": [_ARTICLE_IDS],
    "doi": [
        ("MedlineCitation", "Article", "ELocationID:ARRAY<STRUCT<_VALUE: STRING, _EIdType: STRING>>"),
        _ARTICLE_IDS,
    ],
    "other_id": [("MedlineCitation", "OtherID:ARRAY<STRING>")],
    "title": [("MedlineCitation", "Article", "ArticleTitle:STRING")],
    "abstract": [
        ("MedlineCitation", "Article", "Abstract",
         "AbstractText:ARRAY<STRUCT<_VALUE: STRING, _Label: STRING>>")
    ],
    "authors": [
        ("MedlineCitation", "Article", "AuthorList",
         "Author:ARRAY<STRUCT<LastName: STRING, ForeName: STRING, CollectiveName: STRING, "
         "AffiliationInfo: ARRAY<STRUCT<Affiliation: STRING>>>>")
    ],
    "publication_types": [
        ("MedlineCitation", "Article", "PublicationTypeList", f"PublicationType:ARRAY<{_CODED}>")
    ],
    "mesh_terms": [
        ("MedlineCitation", "MeshHeadingList", f"MeshHeading:ARRAY<STRUCT<DescriptorName: {_CODED}>>")
    ],
    "chemical_list": [
        ("MedlineCitation", "ChemicalList", f"Chemical:ARRAY<STRUCT<NameOfSubstance: {_CODED}>>")
    ],
    "keywords": [("MedlineCitation", "KeywordList:ARRAY<STRUCT<Keyword: ARRAY<STRING>>>")],
    "medline_ta": [("MedlineCitation", "MedlineJournalInfo", "MedlineTA:STRING")],
    "country": [("MedlineCitation", "MedlineJournalInfo", "Country:STRING")],
    "nlm_unique_id": [("MedlineCitation", "MedlineJournalInfo", "NlmUniqueID:STRING")],
    "pubdate": [
        ("MedlineCitation", "Article", "Journal", "JournalIssue",
         "PubDate:STRUCT<Year: STRING, MedlineDate: STRING>")
    ],
    "added_date": [
        ("PubmedData", "History",
         "PubMedPubDate:ARRAY<STRUCT<_PubStatus: STRING, Year: STRING, Month: STRING, Day: STRING>>")
    ],
    "modified_date": [("MedlineCitation", f"DateRevised:{_DATE}")],
}
_NEEDS["affiliations"] = _NEEDS["authors"]

PARSED_FIELDS = [c for c in CITATION_COLUMNS if c != "file_name"]


def record_schema(fields: Iterable[str]) -> str:
    """DDL for ``from_xml`` holding only the elements ``fields`` need."""
    tree: dict = {}
    for f in fields:
        for path in _NEEDS[f]:
            node = tree
            for step in path[:-1]:
                node = node.setdefault(step, {})
            name, typ = path[-1].split(":", 1)
            node[name] = typ

    def render(node: dict) -> str:
        parts = []
        for k, v in node.items():
            parts.append(f"{k}: " + (v if isinstance(v, str) else f"STRUCT<{render(v)}>"))
        return ", ".join(parts)

    return ", ".join(
        f"{k} " + (v if isinstance(v, str) else f"STRUCT<{render(v)}>") for k, v in tree.items()
    )


def _text(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))


def _filled(c: Column) -> Column:
    return F.nullif(c, F.lit(""))


def _join(arr: Column, sep: str = "; ") -> Column:
    return F.coalesce(F.array_join(arr, sep), F.lit(""))


def _coded(item: Column) -> Column:
    """``UI:text`` for a coded element; plain text when it has no UI."""
    return F.when(item["_UI"].isNull(), _text(item["_VALUE"])).otherwise(
        F.concat(item["_UI"], F.lit(":"), _text(item["_VALUE"]))
    )


def _first(arr: Column, attr: str, value: str) -> Column:
    return F.get(F.filter(arr, lambda e: e[attr] == value), 0)


def _present_text(elem: Column) -> Column:
    return F.when(elem.isNotNull(), _text(elem["_VALUE"]))


def _date(d: Column) -> Column:
    s = F.concat_ws("-", F.trim(d["Year"]), F.trim(d["Month"]), F.trim(d["Day"]))
    return F.try_to_date(s, "yyyy-M-d")


def field_expr(name: str, x: Column) -> Column:
    """Expression for one citation field over the parsed record struct ``x``."""
    mc, pd = x["MedlineCitation"], x["PubmedData"]
    if name == "pmid":
        return _text(mc["PMID"]["_VALUE"])
    if name == "pmc":
        return _text(_present_text(_first(pd["ArticleIdList"]["ArticleId"], "_IdType", "pmc")))
    if name == "doi":
        eloc = _first(mc["Article"]["ELocationID"], "_EIdType", "doi")
        aid = _first(pd["ArticleIdList"]["ArticleId"], "_IdType", "doi")
        return F.coalesce(_present_text(eloc), _present_text(aid), F.lit(""))
    if name == "other_id":
        return _join(mc["OtherID"])
    if name == "title":
        return _text(mc["Article"]["ArticleTitle"])
    if name == "abstract":
        sections = F.transform(
            mc["Article"]["Abstract"]["AbstractText"],
            lambda s: F.when(s["_Label"].isNull(), _text(s["_VALUE"])).otherwise(
                F.concat(s["_Label"], F.lit(": "), _text(s["_VALUE"]))
            ),
        )
        return _join(sections, "\n")
    if name == "authors":
        names = F.transform(
            mc["Article"]["AuthorList"]["Author"],
            lambda a: F.coalesce(
                _filled(a["CollectiveName"]), F.concat_ws(" ", _filled(a["ForeName"]), _filled(a["LastName"]))),
        )
        return _join(F.filter(names, lambda n: n != ""))
    if name == "affiliations":
        per_author = F.transform(
            mc["Article"]["AuthorList"]["Author"],
            lambda a: F.coalesce(
                F.transform(a["AffiliationInfo"], lambda i: i["Affiliation"]),
                F.array().cast("array<string>"),
            ),
        )
        return _join(F.filter(F.flatten(per_author), lambda a: a != ""))
    if name == "publication_types":
        return _join(F.transform(mc["Article"]["PublicationTypeList"]["PublicationType"], _coded))
    if name == "mesh_terms":
        return _join(F.transform(mc["MeshHeadingList"]["MeshHeading"], lambda h: _coded(h["DescriptorName"])))
    if name == "chemical_list":
        return _join(F.transform(mc["ChemicalList"]["Chemical"], lambda c: _coded(c["NameOfSubstance"])))
    if name == "keywords":
        lists = F.transform(
            mc["KeywordList"], lambda kl: F.coalesce(kl["Keyword"], F.array().cast("array<string>"))
        )
        return _join(F.flatten(lists))
    if name == "medline_ta":
        return _text(mc["MedlineJournalInfo"]["MedlineTA"])
    if name == "country":
        return _text(mc["MedlineJournalInfo"]["Country"])
    if name == "nlm_unique_id":
        return _text(mc["MedlineJournalInfo"]["NlmUniqueID"])
    if name == "pubdate":
        pdate = mc["Article"]["Journal"]["JournalIssue"]["PubDate"]
        return F.coalesce(pdate["Year"], F.substring(pdate["MedlineDate"], 1, 4), F.lit(""))
    if name == "added_date":
        return _date(_first(pd["History"]["PubMedPubDate"], "_PubStatus", "entrez"))
    if name == "modified_date":
        return _date(mc["DateRevised"])
    raise KeyError(name)


def _parsed(records: DataFrame, fields: list[str], keep: list[str]) -> DataFrame:
    """``keep`` and the parsed record as the struct ``_x``.

    The struct comes out of a generator: filters on the fields stay above it,
    so the optimizer cannot copy from_xml into a pushed filter and parse each
    record twice."""
    schema = record_schema(fields) + ", _malformed STRING"
    parsed = F.from_xml(X.strip_inline_markup(F.col("record")), schema, XML_OPTIONS)
    return records.select(*keep, F.explode(F.array(parsed)).alias("_x"))


def parse_records(
    records: DataFrame,
    fields: Iterable[str] = PARSED_FIELDS,
    keep: Iterable[str] = ("file_name",),
    permissive: bool = False,
    malformed: str | None = None,
) -> DataFrame:
    """Parse a ``record`` column into citation fields.

    ``fields`` are the citation fields to produce (default: all 18 parsed
    ones); ``keep`` are input columns carried through in front of them, in
    order. Inline markup (i, b, u, sub, sup, mml:*) is removed before
    parsing so its text stays in titles and abstracts.

    A record that is not well-formed XML, such as one with a bare ``&``, fails
    the read unless ``permissive``; then it gives no row and is left to
    :func:`malformed_records`. With ``malformed``, a column named in ``keep``,
    it gives a row that has its text (without inline markup) in that column.
    """
    fields = list(fields)
    keep = list(keep)
    x = F.col("_x")
    if malformed:
        note = F.coalesce(F.col("_x")["_malformed"], F.col(malformed)).alias(malformed)
        keep_out = [note if c == malformed else F.col(c) for c in keep]
        return _parsed(records, fields, keep).select(*keep_out, *[field_expr(f, x).alias(f) for f in fields])
    sound = x["_malformed"].isNull()
    if not permissive:
        start = F.substring(x["_malformed"], 1, 200)
        msg = F.concat(F.lit("malformed citation record; read it with permissive=True to quarantine it: "), start)
        sound = F.when(sound, F.lit(True)).otherwise(F.raise_error(msg).cast("boolean"))
    return _parsed(records, fields, keep).where(sound).select(*keep, *[field_expr(f, x).alias(f) for f in fields])


def malformed_records(records: DataFrame) -> DataFrame:
    """Complete records that are not well-formed XML, as they came:
    ``batch_id, file_name, position, record``."""
    keep = ["batch_id", "file_name", "position", "record"]
    return _parsed(records, ["pmid"], keep).where(F.col("_x")["_malformed"].isNotNull()).select(*keep)


def citations_from_records(records: DataFrame, keep_extra: Iterable[str] = (), permissive: bool = False,
                           malformed: str | None = None) -> DataFrame:
    """All 19 citation columns in their standard order, plus ``keep_extra``.
    Malformed records are treated as by :func:`parse_records`."""
    extra = list(keep_extra)
    parsed = parse_records(records, PARSED_FIELDS, keep=["file_name", *extra], permissive=permissive, malformed=malformed)
    return parsed.select(*PAPER_FIELDS_RAW, "file_name", "added_date", "modified_date", *extra)


def read_citations(spark, path: str, partitions: int | None = None, permissive: bool = False) -> DataFrame:
    """Citation rows (19 columns) of every ``*.xml`` page in a landing folder.

    A cut-off or malformed record fails the read unless ``permissive``; see
    :func:`litscreen.sources.pages.page_records` and :func:`parse_records`.
    """
    from litscreen.sources.pages import page_records, read_pages

    recs = page_records(read_pages(spark, path, partitions=partitions), permissive)
    return citations_from_records(recs, permissive=permissive).select(*CITATION_COLUMNS)
