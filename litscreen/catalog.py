"""Every job and report, run over a folder of Parquet tables.

``root`` holds one Parquet table per name: ``landing_pages`` (raw export
pages, one row per page file), ``citations`` (parsed citation store),
``main_papers`` (current table of relevant papers), ``relevance_labels``,
``removal_keys``, ``search_queries`` and ``run_ledger``. Each function takes
``(spark, root)`` plus keyword parameters and returns a DataFrame. Jobs that
publish work in a new store under the session's shared checkpoint folder
(:mod:`litscreen.workspace`); nothing is ever written under ``root``.

The default classifier is :data:`DEFAULT_MODEL`, a rule that calls a paper
``Relevant`` when its abstract contains ``cohort``; pass ``model=`` to use a
fitted classifier instead.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litscreen.operators import audit, health, identity, learn, merge, prepare, references, related, review, search
from litscreen.operators.scoring import PythonOnly, SubstringRule, keep_label, score
from litscreen.plans import jobs, store as store_mod
from litscreen.plans.store import TableStore
from litscreen.schemas import CITATION_COLUMNS, MAIN_COLUMNS, PAPER_COLUMNS
from litscreen.sources import citations as cit_mod
from litscreen.sources import pages as pages_mod
from litscreen.sources.export import write_citations
from litscreen.workspace import new_folder

# Defaults of the pending run: the setup batch, the batch waiting to be
# applied, its run date and the look-back it implies.
SETUP_BATCH = 1
UPDATE_BATCH = 22
RUN_DATE = date(2024, 1, 30)
LOOKBACK_DAYS = 6
DEFAULT_MODEL = SubstringRule("cohort")


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def landing(spark: SparkSession, root: str, batch_id: int | None = None) -> DataFrame:
    return pages_mod.landing_table(spark, f"{root.rstrip('/')}/landing_pages.parquet", batch_id)


def _records(spark: SparkSession, root: str, batch_id: int | None) -> DataFrame:
    return pages_mod.page_records(pages_mod.latest_pages(landing(spark, root, batch_id)), permissive=True)


def _parsed(spark, root, batch_id, fields) -> DataFrame:
    return cit_mod.parse_records(_records(spark, root, batch_id), ["pmid", *fields], permissive=True)


# --- pages and parsing -------------------------------------------------------

def xml_scan(spark: SparkSession, root: str, batch_id: int = UPDATE_BATCH) -> DataFrame:
    """Complete records of one batch's pages, with their page."""
    return _records(spark, root, batch_id).select("batch_id", "file_name", "record")


def citation_parse(spark: SparkSession, root: str) -> DataFrame:
    """Every complete record of every landed page as one 19-column citation row."""
    return cit_mod.citations_from_records(_records(spark, root, None), permissive=True).select(*CITATION_COLUMNS)


def parse_ids(spark: SparkSession, root: str, batch_id: int = UPDATE_BATCH) -> DataFrame:
    return _parsed(spark, root, batch_id, ["pmc", "doi", "other_id"]).select(
        "file_name", "pmid", "pmc", "doi", "other_id")


def parse_text(spark: SparkSession, root: str, batch_id: int = UPDATE_BATCH) -> DataFrame:
    return _parsed(spark, root, batch_id, ["title", "abstract"]).select("file_name", "pmid", "title", "abstract")


def parse_people(spark: SparkSession, root: str, batch_id: int = UPDATE_BATCH) -> DataFrame:
    return _parsed(spark, root, batch_id, ["authors", "affiliations"]).select(
        "file_name", "pmid", "authors", "affiliations")


def parse_coded_lists(spark: SparkSession, root: str, batch_id: int = UPDATE_BATCH) -> DataFrame:
    fields = ["publication_types", "mesh_terms", "chemical_list", "keywords"]
    return _parsed(spark, root, batch_id, fields).select("file_name", "pmid", *fields)


def parse_journal_dates(spark: SparkSession, root: str, batch_id: int = UPDATE_BATCH) -> DataFrame:
    fields = ["medline_ta", "country", "nlm_unique_id", "pubdate", "added_date", "modified_date"]
    return _parsed(spark, root, batch_id, fields).select("file_name", "pmid", *fields)


def source_file(spark: SparkSession, root: str) -> DataFrame:
    return pages_mod.source_file(landing(spark, root))


def page_audit(spark: SparkSession, root: str) -> DataFrame:
    return pages_mod.page_audit(landing(spark, root))


def corrupt_records(spark: SparkSession, root: str) -> DataFrame:
    """Cut-off records of damaged pages, also written as a side table of the
    read under the shared folder."""
    quarantine = pages_mod.corrupt_records(pages_mod.latest_pages(landing(spark, root)))
    folder = new_folder(spark, "quarantine")
    quarantine.write.parquet(folder)
    return spark.read.schema(quarantine.schema).parquet(folder)


def page_dedupe(spark: SparkSession, root: str) -> DataFrame:
    return pages_mod.latest_pages(landing(spark, root))


def late_pages(spark: SparkSession, root: str) -> DataFrame:
    return pages_mod.late_pages(landing(spark, root), table(spark, root, "run_ledger"))


def batch_inventory(spark: SparkSession, root: str) -> DataFrame:
    return pages_mod.batch_inventory(landing(spark, root))


# --- shaping and scoring -------------------------------------------------------

def to_papers(spark: SparkSession, root: str) -> DataFrame:
    return prepare.to_papers(table(spark, root, "citations"))


def invalid_keys(spark: SparkSession, root: str) -> DataFrame:
    return prepare.invalid_keys(table(spark, root, "citations"))


def feature_frame(spark: SparkSession, root: str) -> DataFrame:
    return prepare.feature_frame(prepare.to_papers(table(spark, root, "citations")))


def model_score(spark: SparkSession, root: str, model: Any = None) -> DataFrame:
    """Score every paper with a Python classifier (Arrow batches, the model
    broadcast once to the executors)."""
    clf = model or PythonOnly(DEFAULT_MODEL)
    return score(prepare.to_papers(table(spark, root, "citations")), clf)


def keep_relevant(spark: SparkSession, root: str) -> DataFrame:
    return keep_label(table(spark, root, "relevance_labels"), column="label")


def screen_citations(spark: SparkSession, root: str, model: Any = DEFAULT_MODEL) -> DataFrame:
    return keep_label(score(prepare.to_papers(table(spark, root, "citations")), model))


def fill_missing_text(citations: DataFrame) -> DataFrame:
    """Example replacement shaping step: papers as :func:`to_papers` makes
    them, with NULL text features filled with ``''`` and titles trimmed, for a
    classifier that cannot take missing values."""
    papers = prepare.to_papers(citations)
    return papers.fillna("", subset=[c for c in PAPER_COLUMNS if c != "pmid"]).withColumn(
        "title", F.trim(F.col("title"))
    )


def custom_preprocess(spark: SparkSession, root: str, preprocess=fill_missing_text,
                      model: Any = DEFAULT_MODEL) -> DataFrame:
    """Screen the citation store with a user-supplied shaping step in place
    of the standard one."""
    return keep_label(score(jobs.shape(table(spark, root, "citations"), preprocess), model))


def _adopted(spark: SparkSession, root: str) -> TableStore:
    """A new store whose first version is the given main table."""
    st = TableStore(spark, new_folder(spark, "store"))
    st.publish(table(spark, root, "main_papers"), "adopt", RUN_DATE, None)
    return st


def rescore_table(spark: SparkSession, root: str, model: Any = DEFAULT_MODEL) -> DataFrame:
    st = _adopted(spark, root)
    jobs.rescore(st, model, RUN_DATE)
    return st.current()


# --- jobs ------------------------------------------------------------------------

def setup_job(spark: SparkSession, root: str, batch_id: int = SETUP_BATCH,
              model: Any = DEFAULT_MODEL) -> DataFrame:
    st = TableStore(spark, new_folder(spark, "store"))
    jobs.setup(st, landing(spark, root, batch_id), model, RUN_DATE, batch_id)
    return st.current()


def update_job(spark: SparkSession, root: str, batch_id: int = UPDATE_BATCH,
               model: Any = DEFAULT_MODEL) -> DataFrame:
    st = _adopted(spark, root)
    jobs.update(st, landing(spark, root, batch_id), model, RUN_DATE, batch_id)
    return st.current()


def apply_removals(spark: SparkSession, root: str) -> DataFrame:
    st = _adopted(spark, root)
    jobs.apply_removals(st, table(spark, root, "removal_keys"), RUN_DATE)
    return st.current()


def rebuild_table(spark: SparkSession, root: str, model: Any = DEFAULT_MODEL) -> DataFrame:
    pages = landing(spark, root)
    dates = {
        r["batch_id"]: r["d"]
        for r in pages.groupBy("batch_id").agg(F.max(pages_mod.utc_date(F.col("landed_at"))).alias("d")).collect()
    }
    st = TableStore(spark, new_folder(spark, "store"))
    jobs.rebuild(st, pages, model, dates)
    return st.current()


def _hits(spark: SparkSession, root: str, first: Callable[[DataFrame], DataFrame] = lambda c: c) -> DataFrame:
    """Citations that match the saved searches; ``first`` narrows them before
    any text is searched."""
    terms = search.search_terms(table(spark, root, "search_queries"))
    return search.search_any(first(table(spark, root, "citations")), terms)


def select_all_job(spark: SparkSession, root: str) -> DataFrame:
    sel = jobs.select_all(table(spark, root, "citations"), table(spark, root, "search_queries"),
                          new_folder(spark, "landing"))
    return sel.rows


def select_recent_job(spark: SparkSession, root: str, as_of: date = RUN_DATE) -> DataFrame:
    sel = jobs.select_recent(table(spark, root, "citations"), table(spark, root, "search_queries"),
                             table(spark, root, "run_ledger"), as_of, new_folder(spark, "landing"))
    return sel.rows


def xml_export(spark: SparkSession, root: str, page_size: int = 10000) -> DataFrame:
    """Write the citation store as XML pages, read them back and parse them."""
    folder = new_folder(spark, "export")
    write_citations(table(spark, root, "citations"), folder, page_size)
    recs = pages_mod.page_records(pages_mod.read_pages(spark, folder))
    return cit_mod.citations_from_records(recs).select(*CITATION_COLUMNS)


# --- merge steps -----------------------------------------------------------------

def _arrivals(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    return jobs.arrival_papers(landing(spark, root, batch_id)).select(*PAPER_COLUMNS)


def _scored(spark: SparkSession, root: str, batch_id: int, model: Any) -> DataFrame:
    """Scored arrivals, written once: what reads them several times neither
    parses nor scores them again."""
    folder = new_folder(spark, "arrivals")
    score(_arrivals(spark, root, batch_id), model).write.parquet(folder)
    return spark.read.parquet(folder)


def common_keys(spark: SparkSession, root: str, batch_id: int = UPDATE_BATCH) -> DataFrame:
    return merge.common_keys(table(spark, root, "main_papers"), _arrivals(spark, root, batch_id))


def remove_keys(spark: SparkSession, root: str) -> DataFrame:
    return merge.remove_keys(table(spark, root, "main_papers"), table(spark, root, "removal_keys"))


def append_rows(spark: SparkSession, root: str, batch_id: int = UPDATE_BATCH,
                model: Any = DEFAULT_MODEL) -> DataFrame:
    main = table(spark, root, "main_papers").select(*MAIN_COLUMNS)
    return merge.append_rows(main, merge.relevant(_scored(spark, root, batch_id, model)))


def upsert_retract(spark: SparkSession, root: str, batch_id: int = UPDATE_BATCH,
                   model: Any = DEFAULT_MODEL) -> DataFrame:
    return merge.upsert_retract(table(spark, root, "main_papers"), _scored(spark, root, batch_id, model))


def change_set(spark: SparkSession, root: str, batch_id: int = UPDATE_BATCH,
               model: Any = DEFAULT_MODEL) -> DataFrame:
    """The change set that the update job writes beside the new table."""
    st = _adopted(spark, root)
    jobs.update(st, landing(spark, root, batch_id), model, RUN_DATE, batch_id)
    return st.current_changes()


def retracted_keys(spark: SparkSession, root: str, batch_id: int = UPDATE_BATCH,
                   model: Any = DEFAULT_MODEL) -> DataFrame:
    return merge.retracted_keys(table(spark, root, "main_papers"), _scored(spark, root, batch_id, model))


def change_summary(spark: SparkSession, root: str, batch_id: int = UPDATE_BATCH,
                   model: Any = DEFAULT_MODEL) -> DataFrame:
    return merge.change_summary(table(spark, root, "main_papers"), _scored(spark, root, batch_id, model))


def keep_latest_version(spark: SparkSession, root: str, batch_id: int = UPDATE_BATCH) -> DataFrame:
    arrivals = jobs.arrival_papers(landing(spark, root, batch_id), latest_only=True)
    return arrivals.select(*PAPER_COLUMNS, "file_name", "added_date", "modified_date")


def version_diff(spark: SparkSession, root: str, batch_id: int = UPDATE_BATCH,
                 model: Any = DEFAULT_MODEL) -> DataFrame:
    """Paper ids an update inserts, removes or changes. Only ids among the
    arrivals can change, so both versions are narrowed to them first (a
    semi join on the small arrival key set) before whole rows are compared."""
    main = table(spark, root, "main_papers").select(*MAIN_COLUMNS)
    scored = _scored(spark, root, batch_id, model)
    after = merge.upsert_retract(main, scored)
    keys = merge.key_set(scored)
    return merge.version_diff(main.join(keys, "pmid", "left_semi"), after.join(keys, "pmid", "left_semi"))


def key_health(spark: SparkSession, root: str) -> DataFrame:
    return health.key_health(table(spark, root, "main_papers"))


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return health.duplicate_keys(table(spark, root, "main_papers"))


def journal_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows, papers and NULL ids of the main table per journal."""
    return health.journal_summary(table(spark, root, "main_papers"))


def label_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Papers whose reviewer labels disagree, for adjudication."""
    return learn.label_conflicts(table(spark, root, "relevance_labels"))


def reconcile_table(spark: SparkSession, root: str, model: Any = DEFAULT_MODEL) -> DataFrame:
    """Papers on which the main table and the citation store differ."""
    return audit.reconcile(table(spark, root, "main_papers"), table(spark, root, "citations"), model)


def evaluate_classifier(spark: SparkSession, root: str, model: Any = DEFAULT_MODEL) -> DataFrame:
    """The classifier's calls against the reviewers' judgements."""
    return audit.evaluate_classifier(table(spark, root, "relevance_labels"), table(spark, root, "citations"), model)


def journal_changes(spark: SparkSession, root: str, batch_id: int = UPDATE_BATCH, model: Any = DEFAULT_MODEL) -> DataFrame:
    """Where an update lands: papers inserted, replaced and retracted per journal."""
    return audit.journal_changes(table(spark, root, "main_papers"), _scored(spark, root, batch_id, model))


def table_history(spark: SparkSession, root: str, model: Any = DEFAULT_MODEL) -> DataFrame:
    """Every run of the ledger with the size of its change set. The pages of all
    batches are parsed and scored in one pass."""
    arrived = jobs.parse_pages(landing(spark, root))
    scored = score(prepare.to_papers(arrived, keep=["batch_id"]), model)
    return audit.table_history(table(spark, root, "run_ledger"), scored)


def citation_chase(spark: SparkSession, root: str) -> DataFrame:
    """Papers that the table's papers cite and the table lacks."""
    return references.citation_chase(references.cited_papers(_records(spark, root, None)), table(spark, root, "main_papers"))


def retraction_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Papers of the table that cite retracted or withdrawn work."""
    links = references.cited_papers(_records(spark, root, None))
    return references.retraction_alerts(links, table(spark, root, "main_papers"), table(spark, root, "removal_keys"))


def link_duplicate_papers(spark: SparkSession, root: str) -> DataFrame:
    """Works that the citation store holds under several paper ids."""
    return identity.duplicate_works(table(spark, root, "citations"))


def repair_ids(spark: SparkSession, root: str) -> DataFrame:
    """The main table after papers without an id got theirs from the citation store."""
    st = _adopted(spark, root)
    jobs.repair_ids(st, table(spark, root, "citations"), RUN_DATE)
    return st.current()


def related_papers(spark: SparkSession, root: str, batch_id: int = UPDATE_BATCH, model: Any = DEFAULT_MODEL) -> DataFrame:
    """The ten papers of the table most similar to each relevant paper of an update."""
    arrivals = jobs.arrival_papers(landing(spark, root, batch_id), latest_only=True).select(*PAPER_COLUMNS)
    return related.related_papers(keep_label(score(arrivals, model)), table(spark, root, "main_papers"))


# --- search --------------------------------------------------------------------

def search_any(spark: SparkSession, root: str) -> DataFrame:
    return _hits(spark, root)


def search_hits_per_query(spark: SparkSession, root: str) -> DataFrame:
    return search.hits_per_query(table(spark, root, "citations"), table(spark, root, "search_queries"))


def search_alerts(spark: SparkSession, root: str, batch_id: int = UPDATE_BATCH, model: Any = DEFAULT_MODEL) -> DataFrame:
    """What each saved search finds among the relevant papers of an update."""
    arrivals = jobs.arrival_papers(landing(spark, root, batch_id), latest_only=True).select(*PAPER_COLUMNS)
    return search.search_alerts(
        keep_label(score(arrivals, model)), table(spark, root, "search_queries"), table(spark, root, "main_papers"))


def suggest_searches(spark: SparkSession, root: str) -> DataFrame:
    """What each keyword and MeSH name of the main table would find as a search."""
    names = ("main_papers", "citations", "search_queries")
    return search.suggest_searches(*[table(spark, root, name) for name in names])


def query_validation(spark: SparkSession, root: str) -> DataFrame:
    return search.query_validation(table(spark, root, "search_queries"))


def _window(as_of: date, days: int) -> tuple[date, date]:
    return as_of - timedelta(days=days), as_of


def modified_since(spark: SparkSession, root: str, as_of: date = RUN_DATE,
                   days: int = LOOKBACK_DAYS) -> DataFrame:
    start, end = _window(as_of, days)
    return _hits(spark, root, lambda c: search.changed_since(c, start, end, on=("modified_date",)))


def added_since(spark: SparkSession, root: str, as_of: date = RUN_DATE,
                days: int = LOOKBACK_DAYS) -> DataFrame:
    start, end = _window(as_of, days)
    return _hits(spark, root, lambda c: search.changed_since(c, start, end, on=("added_date",)))


def new_or_modified(spark: SparkSession, root: str, as_of: date = RUN_DATE,
                    days: int = LOOKBACK_DAYS) -> DataFrame:
    start, end = _window(as_of, days)
    return _hits(spark, root, lambda c: search.changed_since(c, start, end)).select("pmid").distinct()


def hit_count(spark: SparkSession, root: str) -> DataFrame:
    return search.hit_count(_hits(spark, root))


def approx_hit_count(spark: SparkSession, root: str) -> DataFrame:
    terms = search.search_terms(table(spark, root, "search_queries"))
    return search.approx_hit_count(table(spark, root, "citations"), terms)


def approx_distinct_papers(spark: SparkSession, root: str) -> DataFrame:
    return search.approx_distinct_papers(_hits(spark, root))


# --- run state -------------------------------------------------------------------

def last_run(spark: SparkSession, root: str) -> DataFrame:
    return store_mod.last_run(table(spark, root, "run_ledger"))


def lookback_window(spark: SparkSession, root: str, as_of: date = RUN_DATE) -> DataFrame:
    return store_mod.lookback_window(table(spark, root, "run_ledger"), as_of)


# --- learning --------------------------------------------------------------------

def _trained(spark: SparkSession, root: str):
    model = learn.train(table(spark, root, "relevance_labels"), table(spark, root, "citations"))
    path = learn.save(model, new_folder(spark, "model"))
    return learn.load(path)


def train_relevance_model(spark: SparkSession, root: str) -> DataFrame:
    """Fit, save and reload the relevance model, then score the latest
    version of every paper in the citation store."""
    model = _trained(spark, root)
    papers = learn.latest_papers(table(spark, root, "citations"))
    return score(papers, model).select("pmid", "prediction")


def review_queue(spark: SparkSession, root: str) -> DataFrame:
    """Papers nobody has judged, the likeliest relevant ones first."""
    return review.review_queue(table(spark, root, "relevance_labels"), table(spark, root, "citations"))


def learned_setup_job(spark: SparkSession, root: str, batch_id: int = SETUP_BATCH) -> DataFrame:
    return setup_job(spark, root, batch_id, model=_trained(spark, root))

# --- reference SQL ---------------------------------------------------------------
# DuckDB statements over the same tables (registered as views under their
# names) that state what several of these functions return. The test suite
# runs them and compares results as multisets.

def _sql_trim(x: str) -> str:
    return "regexp_replace(" + x + r", '^\s+|\s+$', '', 'g')"


def _sql_match(c: str, t: str) -> str:
    word = r"'(^|[^\p{L}\p{N}])' || regexp_escape(" + t + r") || '($|[^\p{L}\p{N}])'"
    return " OR ".join(
        f"CASE WHEN contains(lower({c}.{f}), {t}) THEN regexp_matches(lower({c}.{f}), {word}) ELSE false END"
        for f in ("title", "abstract", "keywords", "mesh_terms")
    )


_SQL_PMID = (
    "CASE WHEN regexp_full_match(" + _sql_trim("pmid") + r", '[+-]?[0-9]+(\.[0-9]*)?') "
    "THEN TRY_CAST(regexp_extract(" + _sql_trim("pmid") + r", '^([+-]?[0-9]+)', 1) AS INTEGER) END"
)
_SQL_PAPERS = (
    "papers AS (SELECT " + _SQL_PMID + " AS pmid, pmc, title, medline_ta, pubdate, authors AS author, "
    "affiliations AS affiliation, publication_types, mesh_terms, keywords, chemical_list, abstract, "
    "country, other_id, doi, nlm_unique_id FROM citations)"
)
_SQL_RULE = "CASE WHEN contains(abstract, 'cohort') THEN 'Relevant' ELSE 'Irrelevant' END"
_SQL_TERMS = (
    "terms AS (SELECT DISTINCT lower(" + _sql_trim("phrase") + ") AS term FROM search_queries "
    "WHERE active AND phrase IS NOT NULL), usable AS (SELECT term FROM terms WHERE term <> '')"
)
_SQL_HITS = (
    _SQL_TERMS + ", hits AS (SELECT c.* FROM citations c WHERE EXISTS (SELECT 1 FROM usable u WHERE "
    + _sql_match("c", "u.term") + "))"
)
_SQL_LATEST_PAGES = (
    "latest AS (SELECT file_name, batch_id, landed_at, content FROM (SELECT *, row_number() OVER "
    "(PARTITION BY batch_id, file_name ORDER BY landed_at DESC, content DESC) AS rn FROM landing_pages) "
    "WHERE rn = 1)"
)
_SQL_RECORD = r"'(?s)<PubmedArticle(?:\s[^<>]*)?>.*?</PubmedArticle>'"
_SQL_TAIL = r"regexp_extract(content, '(?s)^.*(<PubmedArticle(?:\s[^<>]*)?>.*)$', 1)"
_SQL_AUDITED = (
    _SQL_LATEST_PAGES + ", audited AS (SELECT batch_id, file_name, landed_at, "
    "len(regexp_extract_all(content, " + _SQL_RECORD + ")) AS n_records, "
    "CASE WHEN content IS NULL OR regexp_full_match(content, '\\s*') THEN 'empty' "
    "WHEN NOT regexp_matches(content, '<PubmedArticleSet[\\s>/]') THEN 'not_citations' "
    "WHEN NOT contains(content, '</PubmedArticleSet>') OR (" + _SQL_TAIL + " <> '' AND NOT contains("
    + _SQL_TAIL + ", '</PubmedArticle>')) THEN 'truncated' "
    "WHEN len(regexp_extract_all(content, " + _SQL_RECORD + ")) = 0 THEN 'no_records' ELSE 'ok' END AS status "
    "FROM latest)"
)
_SQL_WINDOW_6 = "BETWEEN DATE '2024-01-24' AND DATE '2024-01-30'"

XML_SCAN_RECORDS_SQL = (
    "WITH " + _SQL_LATEST_PAGES + " SELECT batch_id, file_name, unnest(regexp_extract_all(content, "
    + _SQL_RECORD + ")) AS record FROM latest WHERE batch_id = 22"
)

RECORDS_PER_PAGE_SQL = (
    "WITH " + _SQL_LATEST_PAGES + " SELECT batch_id, file_name, "
    "len(regexp_extract_all(content, " + _SQL_RECORD + "))::BIGINT AS n_records FROM latest"
)

PAGE_STATUS_SQL = (
    "WITH " + _SQL_AUDITED + " SELECT batch_id, file_name, status, n_records::BIGINT AS n_records FROM audited"
)

CUT_OFF_RECORDS_SQL = (
    "WITH " + _SQL_LATEST_PAGES + " SELECT batch_id, file_name, " + _SQL_TAIL + " AS fragment FROM latest "
    "WHERE " + _SQL_TAIL + " <> '' AND NOT contains(" + _SQL_TAIL + ", '</PubmedArticle>')"
)

LATEST_PAGE_COPIES_SQL = "WITH " + _SQL_LATEST_PAGES + " SELECT * FROM latest"

LATE_PAGES_SQL = (
    "WITH runs AS (SELECT batch_id, arg_max(as_of, version) AS run_as_of FROM run_ledger "
    "WHERE batch_id IS NOT NULL GROUP BY batch_id) "
    "SELECT p.batch_id, p.file_name, p.landed_at, r.run_as_of, "
    "CAST(CAST(timezone('UTC', p.landed_at) AS DATE) - r.run_as_of AS INTEGER) AS days_late "
    "FROM landing_pages p JOIN runs r ON p.batch_id = r.batch_id "
    "WHERE CAST(timezone('UTC', p.landed_at) AS DATE) > r.run_as_of"
)

BATCH_SUMMARY_SQL = (
    "WITH " + _SQL_AUDITED + " SELECT batch_id, count(*)::BIGINT AS n_pages, sum(n_records)::BIGINT AS n_records, "
    "count(*) FILTER (WHERE status <> 'ok')::BIGINT AS n_damaged, min(landed_at) AS first_landed, "
    "max(landed_at) AS last_landed FROM audited GROUP BY batch_id"
)

PAPERS_SQL = "WITH " + _SQL_PAPERS + " SELECT * FROM papers"

INVALID_ID_TEXTS_SQL = (
    "SELECT pmid AS pmid_text, count(*)::BIGINT AS n_rows FROM citations WHERE (" + _SQL_PMID + ") IS NULL "
    "GROUP BY pmid"
)

FEATURES_SQL = (
    "WITH " + _SQL_PAPERS + " SELECT abstract, title, medline_ta, keywords, publication_types, chemical_list, "
    "country, author, mesh_terms FROM papers"
)

RULE_SCORES_SQL = "WITH " + _SQL_PAPERS + " SELECT *, " + _SQL_RULE + " AS prediction FROM papers"

RELEVANT_LABELS_SQL = "SELECT * FROM relevance_labels WHERE label = 'Relevant'"

SCREENED_PAPERS_SQL = (
    "WITH " + _SQL_PAPERS + " SELECT *, 'Relevant' AS prediction FROM papers WHERE contains(abstract, 'cohort')"
)

FILLED_SCREENED_PAPERS_SQL = (
    "WITH " + _SQL_PAPERS + ", filled AS (SELECT pmid, coalesce(pmc, '') AS pmc, trim(coalesce(title, ''), ' ') AS title, "
    "coalesce(medline_ta, '') AS medline_ta, coalesce(pubdate, '') AS pubdate, coalesce(author, '') AS author, "
    "coalesce(affiliation, '') AS affiliation, coalesce(publication_types, '') AS publication_types, "
    "coalesce(mesh_terms, '') AS mesh_terms, coalesce(keywords, '') AS keywords, "
    "coalesce(chemical_list, '') AS chemical_list, coalesce(abstract, '') AS abstract, "
    "coalesce(country, '') AS country, coalesce(other_id, '') AS other_id, coalesce(doi, '') AS doi, "
    "coalesce(nlm_unique_id, '') AS nlm_unique_id FROM papers) "
    "SELECT *, 'Relevant' AS prediction FROM filled WHERE contains(abstract, 'cohort')"
)

RESCORED_TABLE_SQL = (
    "SELECT * EXCLUDE (prediction), 'Relevant' AS prediction FROM main_papers WHERE contains(abstract, 'cohort')"
)

TABLE_AFTER_REMOVALS_SQL = (
    "SELECT m.* FROM main_papers m WHERE m.pmid IS NULL OR NOT EXISTS "
    "(SELECT 1 FROM removal_keys k WHERE k.pmid = m.pmid)"
)

ROWS_WITHOUT_REMOVED_KEYS_SQL = TABLE_AFTER_REMOVALS_SQL

KEY_HEALTH_SQL = (
    "WITH per_key AS (SELECT pmid, count(*) AS n FROM main_papers GROUP BY pmid) "
    "SELECT (SELECT count(*) FROM main_papers)::BIGINT AS n_rows, "
    "coalesce((SELECT n FROM per_key WHERE pmid IS NULL), 0)::BIGINT AS n_null_keys, "
    "(SELECT count(pmid) FROM per_key)::BIGINT AS n_keys, "
    "(SELECT count(*) FROM per_key WHERE pmid IS NOT NULL AND n >= 2)::BIGINT AS n_repeated_keys, "
    "coalesce((SELECT sum(n) FROM per_key WHERE pmid IS NOT NULL AND n >= 2), 0)::BIGINT AS n_rows_repeated, "
    "((SELECT count(*) FROM main_papers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM main_papers)))::BIGINT "
    "AS n_identical_extra"
)

REPEATED_IDS_SQL = (
    "SELECT pmid, sum(c)::BIGINT AS n_rows, count(*)::BIGINT AS n_distinct FROM "
    "(SELECT *, count(*) AS c FROM main_papers WHERE pmid IS NOT NULL GROUP BY ALL) GROUP BY pmid HAVING sum(c) >= 2"
)

SEARCH_HITS_SQL = "WITH " + _SQL_HITS + " SELECT * FROM hits"

HITS_PER_QUERY_SQL = (
    "WITH q AS (SELECT query_id, phrase, lower(" + _sql_trim("phrase") + ") AS term "
    "FROM search_queries WHERE active AND phrase IS NOT NULL), uq AS (SELECT * FROM q WHERE term <> '') "
    "SELECT uq.query_id, uq.phrase, count(c.file_name)::BIGINT AS n_rows, count(DISTINCT c.pmid)::BIGINT AS n_pmids "
    "FROM uq LEFT JOIN citations c ON (" + _sql_match("c", "uq.term") + ") "
    "GROUP BY uq.query_id, uq.phrase"
)

SEARCH_PROBLEMS_SQL = (
    "SELECT query_id, 'null' AS issue FROM search_queries WHERE phrase IS NULL "
    "UNION ALL SELECT query_id, 'blank' AS issue FROM search_queries "
    "WHERE phrase IS NOT NULL AND " + _sql_trim("phrase") + " = '' "
    "UNION ALL SELECT query_id, 'repeat' AS issue FROM (SELECT query_id, row_number() OVER (PARTITION BY lower("
    + _sql_trim("phrase") + ") ORDER BY query_id) AS rn FROM search_queries "
    "WHERE active AND phrase IS NOT NULL AND " + _sql_trim("phrase") + " <> '') WHERE rn > 1"
)

HITS_REVISED_IN_WINDOW_SQL = "WITH " + _SQL_HITS + " SELECT * FROM hits WHERE modified_date " + _SQL_WINDOW_6

HITS_ADDED_IN_WINDOW_SQL = "WITH " + _SQL_HITS + " SELECT * FROM hits WHERE added_date " + _SQL_WINDOW_6

NEW_OR_REVISED_IDS_SQL = (
    "WITH " + _SQL_HITS + " SELECT DISTINCT pmid FROM hits WHERE modified_date " + _SQL_WINDOW_6
    + " OR added_date " + _SQL_WINDOW_6
)

HIT_AND_PAGE_COUNT_SQL = (
    "WITH " + _SQL_HITS + " SELECT count(*)::BIGINT AS n_hits, CAST(ceil(count(*) / 10000) AS BIGINT) AS n_pages "
    "FROM hits"
)

SELECTED_HITS_SQL = SEARCH_HITS_SQL

RECENT_HIT_IDS_SQL = (
    "WITH " + _SQL_HITS + ", last AS (SELECT arg_max(as_of, version) AS l FROM run_ledger WHERE batch_id IS NOT NULL), "
    "win AS (SELECT DATE '2024-01-30' - CAST((DATE '2024-01-30' - l) + 1 AS INTEGER) AS s FROM last) "
    "SELECT DISTINCT pmid FROM hits, win WHERE modified_date BETWEEN win.s AND DATE '2024-01-30' "
    "OR added_date BETWEEN win.s AND DATE '2024-01-30'"
)

LAST_RUN_SQL = (
    "SELECT version, as_of, batch_id FROM run_ledger WHERE batch_id IS NOT NULL ORDER BY version DESC LIMIT 1"
)

LOOKBACK_WINDOW_SQL = (
    "WITH l AS (SELECT as_of AS l FROM run_ledger WHERE batch_id IS NOT NULL ORDER BY version DESC LIMIT 1) "
    "SELECT l AS last_run, DATE '2024-01-30' AS as_of, CAST((DATE '2024-01-30' - l) + 1 AS INTEGER) AS days, "
    "DATE '2024-01-30' - CAST((DATE '2024-01-30' - l) + 1 AS INTEGER) AS window_start, "
    "DATE '2024-01-30' AS window_end FROM l"
)


JOURNAL_SUMMARY_SQL = (
    "SELECT medline_ta, count(*)::BIGINT AS n_rows, count(DISTINCT pmid)::BIGINT AS n_papers, "
    "count(*) FILTER (WHERE pmid IS NULL)::BIGINT AS n_null_ids FROM main_papers GROUP BY medline_ta"
)

LABEL_CONFLICTS_SQL = (
    "WITH l AS (SELECT pmid, reviewer, lower(" + _sql_trim("label") + ") AS l FROM relevance_labels "
    "WHERE pmid IS NOT NULL), u AS (SELECT * FROM l WHERE l IN ('relevant', 'irrelevant')) "
    "SELECT pmid, count(*)::BIGINT AS n_labels, count(*) FILTER (WHERE l = 'relevant')::BIGINT AS n_relevant, "
    "count(*) FILTER (WHERE l = 'irrelevant')::BIGINT AS n_irrelevant, "
    "array_to_string(list_sort(list_distinct(list(reviewer))), '; ') AS reviewers FROM u GROUP BY pmid "
    "HAVING count(*) FILTER (WHERE l = 'relevant') > 0 AND count(*) FILTER (WHERE l = 'irrelevant') > 0"
)

def _sql_squeezed(x: str) -> str:
    return "nullif(lower(regexp_replace(" + x + r", '[\s\p{Z}\x0B\x85]+', '', 'g')), '')"


WORKS_WITH_SEVERAL_IDS_SQL = (
    "WITH RECURSIVE p AS MATERIALIZED (SELECT DISTINCT " + _SQL_PMID + " AS pmid, " + _sql_squeezed("doi") + " AS doi, "
    + _sql_squeezed("pmc") + " AS pmc, " + _sql_squeezed("title") + " || ' ' || " + _sql_squeezed("authors") + " AS text FROM citations), "
    "marks AS (SELECT pmid, 'd' || doi AS mark FROM p UNION SELECT pmid, 'p' || pmc FROM p UNION SELECT pmid, 't' || text FROM p), "
    "links AS MATERIALIZED (SELECT DISTINCT a.pmid AS a, b.pmid AS b FROM marks a JOIN marks b USING (mark) WHERE a.pmid <> b.pmid), "
    "reached AS (SELECT DISTINCT a AS pmid, a AS work_pmid FROM links UNION SELECT l.b, r.work_pmid FROM reached r JOIN links l ON l.a = r.pmid) "
    "SELECT pmid, min(work_pmid) AS work_pmid FROM reached GROUP BY pmid"
)

TABLE_WITH_REPAIRED_IDS_SQL = (
    "WITH c AS (SELECT " + _SQL_PMID + " AS id, lower(" + _sql_trim("doi") + ") AS doi, lower(" + _sql_trim("pmc") + ") AS pmc FROM citations), "
    "codes AS (SELECT id, 'd' || doi AS code FROM c WHERE doi <> '' UNION SELECT id, 'p' || pmc FROM c WHERE pmc <> ''), "
    "m AS (SELECT *, row_number() OVER () AS n, 'd' || lower(" + _sql_trim("doi") + ") AS d, 'p' || lower(" + _sql_trim("pmc") + ") AS p FROM main_papers), "
    "found AS (SELECT n, min(id) AS id FROM m JOIN codes ON code IN (d, p) WHERE pmid IS NULL GROUP BY n HAVING count(DISTINCT id) = 1) "
    "SELECT m.* EXCLUDE (n, d, p) REPLACE (coalesce(m.pmid, found.id) AS pmid) FROM m LEFT JOIN found USING (n)"
)

KEYWORDS_AS_SEARCHES_SQL = (
    "WITH " + _SQL_TERMS + ", items AS (SELECT unnest(string_split(keywords, '; ')) AS item FROM main_papers UNION ALL "
    "SELECT regexp_replace(unnest(string_split(mesh_terms, '; ')), '(?s)^[^:]*:', '') FROM main_papers), "
    "phrases AS (SELECT DISTINCT lower(" + _sql_trim("item") + ") AS phrase FROM items WHERE " + _sql_trim("item") + " <> ''), "
    "papers AS MATERIALIZED (SELECT " + _SQL_PMID + " AS id, * FROM citations), "
    "saved AS (SELECT DISTINCT id FROM papers c JOIN usable u ON " + _sql_match("c", "u.term") + "), "
    "hits AS (SELECT DISTINCT phrase, id FROM papers c JOIN phrases ON (" + _sql_match("c", "phrase") + ") WHERE id IS NOT NULL), "
    "flags AS (SELECT *, id IN (SELECT pmid FROM main_papers WHERE pmid IS NOT NULL) AS held, "
    "id IN (SELECT id FROM saved WHERE id IS NOT NULL) AS found FROM hits) "
    "SELECT phrase, count(id)::BIGINT AS n_hits, count(*) FILTER (WHERE held)::BIGINT AS n_relevant, "
    "count(*) FILTER (WHERE held AND NOT found)::BIGINT AS n_missed FROM phrases LEFT JOIN flags USING (phrase) GROUP BY phrase"
)

# Query name -> reference SQL, for the functions above that SQL can state.
REFERENCE_SQL = {
    "link_duplicate_papers": WORKS_WITH_SEVERAL_IDS_SQL,
    "repair_ids": TABLE_WITH_REPAIRED_IDS_SQL,
    "suggest_searches": KEYWORDS_AS_SEARCHES_SQL,
    "journal_summary": JOURNAL_SUMMARY_SQL,
    "label_conflicts": LABEL_CONFLICTS_SQL,
    "xml_scan": XML_SCAN_RECORDS_SQL,
    "source_file": RECORDS_PER_PAGE_SQL,
    "page_audit": PAGE_STATUS_SQL,
    "corrupt_records": CUT_OFF_RECORDS_SQL,
    "page_dedupe": LATEST_PAGE_COPIES_SQL,
    "late_pages": LATE_PAGES_SQL,
    "batch_inventory": BATCH_SUMMARY_SQL,
    "to_papers": PAPERS_SQL,
    "invalid_keys": INVALID_ID_TEXTS_SQL,
    "feature_frame": FEATURES_SQL,
    "model_score": RULE_SCORES_SQL,
    "keep_relevant": RELEVANT_LABELS_SQL,
    "screen_citations": SCREENED_PAPERS_SQL,
    "custom_preprocess": FILLED_SCREENED_PAPERS_SQL,
    "rescore_table": RESCORED_TABLE_SQL,
    "apply_removals": TABLE_AFTER_REMOVALS_SQL,
    "remove_keys": ROWS_WITHOUT_REMOVED_KEYS_SQL,
    "key_health": KEY_HEALTH_SQL,
    "duplicate_keys": REPEATED_IDS_SQL,
    "search_any": SEARCH_HITS_SQL,
    "search_hits_per_query": HITS_PER_QUERY_SQL,
    "query_validation": SEARCH_PROBLEMS_SQL,
    "modified_since": HITS_REVISED_IN_WINDOW_SQL,
    "added_since": HITS_ADDED_IN_WINDOW_SQL,
    "new_or_modified": NEW_OR_REVISED_IDS_SQL,
    "hit_count": HIT_AND_PAGE_COUNT_SQL,
    "select_all_job": SELECTED_HITS_SQL,
    "select_recent_job": RECENT_HIT_IDS_SQL,
    "last_run": LAST_RUN_SQL,
    "lookback_window": LOOKBACK_WINDOW_SQL,
}
