"""Write citation rows as XML export pages.

Each row becomes one ``<PubmedArticle>`` record in the MEDLINE citation
layout, under a ``<PubmedArticleSet>`` root, at most ``page_size`` records per
page file; Spark's XML writer escapes ``&``, ``<`` and ``>``. The layout is
chosen so that :func:`litscreen.sources.citations.parse_records` gives back
every text field exactly (NULL text becomes ``''``) and both dates
unchanged: delimited lists are written one element per item, abstract lines
one ``AbstractText`` each, coded items ``UI:text`` as a ``UI`` attribute and
text. Affiliations, which the flat row no longer ties to authors, go under
the first author. No DOCTYPE is written, so pages parse without network
access.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litscreen.functions.xml import RECORD_TAG, ROOT_TAG
from litscreen.schemas import PAGE_SIZE


def _items(text: Column, sep: str = "; ") -> Column:
    """Delimited text to its items; NULL when empty (nothing is written)."""
    return F.when(F.coalesce(text, F.lit("")) != "", F.split(text, sep, -1))


def _coded(item: Column) -> Column:
    """``UI:text`` to a UI attribute and text; an item without ``:`` is
    written as plain text."""
    has_ui = F.instr(item, ":") > 0
    after = F.substring(item, F.instr(item, ":") + 1, F.length(item))
    return F.struct(
        F.when(has_ui, F.substring_index(item, ":", 1)).alias("_UI"),
        F.when(has_ui, after).otherwise(item).alias("_VALUE"),
    )


def _date(d: Column) -> Column:
    return F.when(
        d.isNotNull(),
        F.struct(
            F.year(d).cast("string").alias("Year"),
            F.lpad(F.month(d).cast("string"), 2, "0").alias("Month"),
            F.lpad(F.dayofmonth(d).cast("string"), 2, "0").alias("Day"),
        ),
    )


def _author(entry: Column, affs: Column) -> Column:
    sp = F.instr(entry, " ")
    plain = (sp > 1) & (sp < F.length(entry)) & ~entry.rlike(r"^\s|\s$")
    fore = F.when(plain, F.substring_index(entry, " ", 1))
    last = F.when(plain, F.substring(entry, sp + 1, F.length(entry))).when(
        ~entry.contains(" ") & (entry != ""), entry
    )
    collective = F.when(fore.isNull() & last.isNull(), entry)
    return F.struct(
        last.alias("LastName"),
        fore.alias("ForeName"),
        collective.alias("CollectiveName"),
        affs.alias("AffiliationInfo"),
    )


def _authors(authors: Column, affiliations: Column) -> Column:
    names = _items(authors)
    affs = F.transform(_items(affiliations), lambda a: F.struct(a.alias("Affiliation")))
    none = F.lit(None).cast("array<struct<Affiliation:string>>")
    listed = F.transform(names, lambda e, i: _author(e, F.when(i == 0, affs).otherwise(none)))
    # Affiliations without any author still need an element to live in.
    only_affs = F.when(affs.isNotNull(), F.array(_author(F.lit(""), affs)))
    return F.coalesce(listed, only_affs)


def citation_record(c: dict[str, Column] | None = None) -> Column:
    """The nested record struct of one flat citation row."""
    col = c or {}

    def g(name: str) -> Column:
        return col.get(name, F.col(name))

    def text(name: str) -> Column:
        return F.when(F.coalesce(g(name), F.lit("")) != "", g(name))

    def coded_list(name: str) -> Column:
        return F.transform(_items(g(name)), _coded)

    article = F.struct(
        F.struct(F.struct(F.struct(text("pubdate").alias("Year")).alias("PubDate")).alias("JournalIssue"))
        .alias("Journal"),
        text("title").alias("ArticleTitle"),
        F.when(text("doi").isNotNull(),
               F.array(F.struct(F.lit("doi").alias("_EIdType"), g("doi").alias("_VALUE"))))
        .alias("ELocationID"),
        F.when(text("abstract").isNotNull(),
               F.struct(F.split(g("abstract"), "\n", -1).alias("AbstractText"))).alias("Abstract"),
        F.when(_authors(g("authors"), g("affiliations")).isNotNull(),
               F.struct(_authors(g("authors"), g("affiliations")).alias("Author"))).alias("AuthorList"),
        F.when(text("publication_types").isNotNull(),
               F.struct(coded_list("publication_types").alias("PublicationType")))
        .alias("PublicationTypeList"),
    )
    journal_info = F.struct(
        text("country").alias("Country"),
        text("medline_ta").alias("MedlineTA"),
        text("nlm_unique_id").alias("NlmUniqueID"),
    )
    medline = F.struct(
        F.struct(F.coalesce(g("pmid"), F.lit("")).alias("_VALUE")).alias("PMID"),
        _date(g("modified_date")).alias("DateRevised"),
        article.alias("Article"),
        journal_info.alias("MedlineJournalInfo"),
        F.when(text("chemical_list").isNotNull(), F.struct(
            F.transform(coded_list("chemical_list"), lambda x: F.struct(x.alias("NameOfSubstance")))
            .alias("Chemical"))).alias("ChemicalList"),
        F.when(text("mesh_terms").isNotNull(), F.struct(
            F.transform(coded_list("mesh_terms"), lambda x: F.struct(x.alias("DescriptorName")))
            .alias("MeshHeading"))).alias("MeshHeadingList"),
        _items(g("other_id")).alias("OtherID"),
        F.when(text("keywords").isNotNull(), F.array(F.struct(_items(g("keywords")).alias("Keyword"))))
        .alias("KeywordList"),
    )
    entrez = F.when(
        g("added_date").isNotNull(),
        F.array(F.struct(F.lit("entrez").alias("_PubStatus"), *[
            _date(g("added_date"))[k].alias(k) for k in ("Year", "Month", "Day")
        ])),
    )
    pubmed_data = F.struct(
        F.when(entrez.isNotNull(), F.struct(entrez.alias("PubMedPubDate"))).alias("History"),
        F.when(text("pmc").isNotNull(), F.struct(
            F.array(F.struct(F.lit("pmc").alias("_IdType"), g("pmc").alias("_VALUE"))).alias("ArticleId")
        )).alias("ArticleIdList"),
    )
    return F.struct(medline.alias("MedlineCitation"), pubmed_data.alias("PubmedData"))


def write_citations(citations: DataFrame, path: str, page_size: int = PAGE_SIZE) -> None:
    """Write citation rows as XML pages under ``path`` (a new folder), at
    most ``page_size`` records per page, each page with its own file name.

    Every task writes its own pages, so the export scales with the input's
    partitions; no single task collects the hits. Records are written one
    per line without indentation, which keeps pages compact for the readers
    that load a page whole.
    """
    records = citations.select(citation_record().alias("r")).select("r.*")
    (
        records.write.format("xml")
        .option("rootTag", ROOT_TAG)
        .option("rowTag", RECORD_TAG)
        .option("indent", "")
        .option("maxRecordsPerFile", page_size)
        .mode("errorifexists")
        .save(path)
    )
