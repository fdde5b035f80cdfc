"""End-to-end jobs: set up the main table, apply updates, remove papers,
re-score, select and export search hits, rebuild from history.

Jobs are stateless functions over a :class:`~litscreen.plans.store.TableStore`
and input DataFrames. Every job that publishes writes a fresh version and
commits it with one ledger row, so a failure at any point before that row
leaves the previous table in force.

Scored arrivals are written once to the run's folder before the table and
the change set are derived from them: the classifier runs exactly once per
record, the lineage is cut at a durable file (a lost executor recomputes from
there, not from the XML), and both outputs read the same labels.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date
from functools import partial
from typing import Any

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litscreen.functions.keys import pmid_to_int
from litscreen.operators import identity
from litscreen.operators.merge import keep_latest_version, relevant, remove_keys, upsert_retract
from litscreen.operators.prepare import to_papers
from litscreen.operators.scoring import keep_label, score
from litscreen.operators.search import changed_since, search_any, search_terms
from litscreen.plans.store import LATE, NULL_RANGE, VERSIONS_SCHEMA, TableStore, id_range, resolve_window
from litscreen.schemas import MAIN_COLUMNS, PAGE_SIZE, PAPER_COLUMNS
from litscreen.sources.citations import citations_from_records, malformed_records
from litscreen.sources.export import write_citations
from litscreen.sources.pages import corrupt_records, latest_pages, page_records
from litscreen.workspace import staged

Preprocess = Callable[[DataFrame], DataFrame]

PROVENANCE = ["file_name", "added_date", "modified_date", "batch_id", "position"]


def parse_pages(pages: DataFrame, permissive: bool = True, deduplicated: bool = False) -> DataFrame:
    """Citation rows (19 columns plus ``batch_id`` and ``position``) of the
    latest copy of every page (``deduplicated``: the pages already are).
    Cut-off and malformed records fail the read unless ``permissive``."""
    latest = pages if deduplicated else latest_pages(pages)
    recs = page_records(latest, permissive)
    return citations_from_records(recs, keep_extra=["batch_id", "position"], permissive=permissive)


def shape(citations: DataFrame, preprocess: Preprocess | None = None) -> DataFrame:
    """Papers from citation rows, by ``preprocess`` (default
    :func:`~litscreen.operators.prepare.to_papers`)."""
    return (preprocess or to_papers)(citations)


def arrival_papers(pages: DataFrame, permissive: bool = True, latest_only: bool = False,
                   deduplicated: bool = False) -> DataFrame:
    """Papers of a landed batch with their provenance columns; with
    ``latest_only`` only the newest version of each paper id is kept."""
    shaped = to_papers(parse_pages(pages, permissive, deduplicated), keep=PROVENANCE)
    return keep_latest_version(shaped) if latest_only else shaped


def _side_tables(latest: DataFrame, permissive: bool) -> dict[str, DataFrame]:
    """What a run keeps beside its table: the pages it applied, and the cut-off
    and malformed records that it passed over."""
    pages = {"pages": latest.select("batch_id", "file_name")}
    if not permissive:
        return pages
    return pages | {"quarantine": corrupt_records(latest), "malformed": malformed_records(page_records(latest, True))}


def _latest_for_run(pages: DataFrame) -> DataFrame:
    """Latest copy of every page, kept for the run: records and quarantined
    fragments both come from it, so pages are read and de-duplicated once.
    A lost cached block is recomputed from the pages."""
    return latest_pages(pages).persist(StorageLevel.MEMORY_AND_DISK)


#: What tells the versions of a paper apart, from the oldest to the newest.
VERSION = ["batch_id", "modified_date", "file_name", "position"]


def _versions(arrivals: DataFrame) -> DataFrame:
    """The newest version of each paper among ``arrivals``: its id and
    :data:`VERSION`, as far as a custom shaping step has kept it."""
    kept = [F.col(c) if c in arrivals.columns else F.lit(None) for c in VERSION]
    types = dict(VERSIONS_SCHEMA)
    version = F.struct(*[k.cast(types[c]).alias(c) for k, c in zip(kept, VERSION)])
    newest = arrivals.where(F.col("pmid").isNotNull()).groupBy("pmid").agg(F.max(version).alias("v"))
    return newest.select("pmid", "v.*")


def not_superseded(arrivals: DataFrame, applied: DataFrame) -> DataFrame:
    """Arrivals of late pages without those that an applied version of the same
    paper supersedes: one of a later batch, or a newer one of the same batch.
    Arrivals without an id are all kept."""
    both = _versions(arrivals).withColumn("late", F.lit(True)).unionByName(applied.withColumn("late", F.lit(False)))
    newest = both.groupBy("pmid").agg(F.max(F.struct(*VERSION, "late"))["late"].alias("late"))
    return arrivals.join(newest.where(~F.col("late")), "pmid", "left_anti")


def _stage_scored(store: TableStore, attempt: str, papers: DataFrame, model: Any) -> DataFrame:
    path = f"{attempt}/arrivals"
    score(papers, model).write.mode("errorifexists").parquet(path)
    return store.spark.read.parquet(path)


def setup(store: TableStore, pages: DataFrame, model: Any, as_of: date, batch_id: int | None = None,
          permissive: bool = True, preprocess: Preprocess | None = None) -> int:
    """Build the main table from one batch of pages: parse, shape, score,
    keep ``Relevant`` papers, publish as a new version with a ``setup``
    ledger row. A batch without records publishes an empty table."""
    version = store.next_version()
    attempt = store.new_attempt(version)
    latest = _latest_for_run(pages)
    try:
        papers = shape(parse_pages(latest, permissive, deduplicated=True), preprocess or partial(to_papers, keep=PROVENANCE))
        scored = _stage_scored(store, attempt, papers, model)
        table = keep_label(scored).select(*MAIN_COLUMNS)
        return store.publish(table, "setup", as_of, batch_id, changes=table,
                             side_tables=_side_tables(latest, permissive) | {"versions": _versions(scored)},
                             attempt=attempt, version=version)
    finally:
        latest.unpersist()


def update(store: TableStore, pages: DataFrame, model: Any, as_of: date, batch_id: int | None = None,
           permissive: bool = True, preprocess: Preprocess | None = None,
           latest_only: bool = False, late: bool = False) -> int | None:
    """Merge one batch into the current table (see
    :func:`~litscreen.operators.merge.upsert_retract`) and write its change
    set beside it. Only the stored id ranges the arrivals fall in are read
    and rewritten; relevant arrivals with a NULL id are added to the NULL
    range without rewriting it. A batch the ledger already records is skipped
    (returns None), unless ``pages`` are ``late`` ones that it lacked. Of those,
    papers count only if no newer version was applied since, and the ledger
    records the run as late pages, not as the batch again. With ``latest_only``
    only the newest version of each paper in the batch is applied."""
    if batch_id is not None and not late and store.has_batch(batch_id):
        return None
    version = store.next_version()
    attempt = store.new_attempt(version)
    latest = _latest_for_run(pages)
    try:
        citations = parse_pages(latest, permissive, deduplicated=True)
        if preprocess is not None and (latest_only or late):
            keyed = citations.withColumn("_text", F.col("pmid")).withColumn("pmid", pmid_to_int(F.col("pmid")))
            keyed = keep_latest_version(keyed) if latest_only else keyed
            keyed = not_superseded(keyed, store.versions()) if late else keyed
            citations = keyed.withColumn("pmid", F.col("_text")).drop("_text")
        papers = shape(citations, preprocess or partial(to_papers, keep=PROVENANCE))
        if preprocess is None:
            papers = keep_latest_version(papers) if latest_only else papers
            papers = not_superseded(papers, store.versions()) if late else papers
        scored = _stage_scored(store, attempt, papers, model)
        # Only the id ranges the arrivals fall in are read and rewritten; the
        # number of ranges is small, so their list is collected.
        touched = sorted(
            r[0] for r in scored.where(F.col("pmid").isNotNull()).select(id_range(F.col("pmid"))).distinct().collect()
        )
        versions = _versions(scored if "batch_id" in scored.columns else scored.withColumn("batch_id", F.lit(batch_id)))
        return store.publish(upsert_retract(store.current(touched), scored), LATE if late else "update", as_of, batch_id,
                             changes=relevant(scored), side_tables=_side_tables(latest, permissive) | {"versions": versions},
                             attempt=attempt, version=version, replaces=touched)
    finally:
        latest.unpersist()


def apply_removals(store: TableStore, removal_keys: DataFrame, as_of: date) -> tuple[int, int]:
    """Drop every paper listed in ``removal_keys`` (any reason) and publish
    the rest as a new version. Only the stored id ranges that hold such papers
    are read and rewritten. Returns ``(version, rows_removed)``; the count is
    also kept beside the version, see :meth:`TableStore.report`."""
    version = store.next_version()
    attempt = store.new_attempt(version)
    keys = removal_keys.where(F.col("pmid").isNotNull())
    touched = [r[0] for r in keys.select(id_range(F.col("pmid"))).distinct().collect()]
    main = store.current(touched)
    kept = remove_keys(main, keys)
    removed = main.count() - kept.count()
    report = store.spark.createDataFrame([(removed,)], "rows_removed long")
    store.publish(kept, "removal", as_of, None, side_tables={"report": report}, attempt=attempt,
                  version=version, replaces=touched)
    return version, removed


def repair_ids(store: TableStore, citations: DataFrame, as_of: date) -> tuple[int, int, int]:
    """Give papers of the current table that lack an id the one that their DOI
    or PMC id has in ``citations`` and publish the result as a new version. Only
    the rows without an id are read and rewritten; repaired ones join the stored
    range of their new id. Returns ``(version, rows_repaired, rows_without_id)``;
    the counts are also kept beside the version, see :meth:`TableStore.report`."""
    rows = staged(identity.with_known_ids(store.current([NULL_RANGE]), citations), "repaired")
    repaired, left = rows.agg(F.count("pmid"), F.count_if(F.col("pmid").isNull())).first()
    report = store.spark.createDataFrame([(repaired, left)], "rows_repaired long, rows_without_id long")
    version = store.publish(rows, "repair", as_of, None, side_tables={"report": report}, replaces=[NULL_RANGE])
    return version, repaired, left


def rescore(store: TableStore, model: Any, as_of: date) -> int:
    """Score the current table again with ``model`` and keep only the papers
    it still calls ``Relevant``; publish as a new version."""
    version = store.next_version()
    attempt = store.new_attempt(version)
    scored = _stage_scored(store, attempt, store.current().select(*PAPER_COLUMNS), model)
    return store.publish(keep_label(scored), "rescore", as_of, None, attempt=attempt, version=version)


@dataclass
class Selection:
    """Result of a selection job: the selected rows, the export folder and
    the counts reported for it, which are also written to ``<folder>.report``."""

    rows: DataFrame
    folder: str
    n_hits: int
    n_pages: int


def _stage_and_export(rows: DataFrame, folder: str, page_size: int) -> Selection:
    """Write the selected rows once beside the landing folder and export them
    from there as XML pages: the search runs once and the rows returned are
    exactly the rows exported."""
    spark = rows.sparkSession
    path = f"{folder.rstrip('/')}.rows"
    rows.write.mode("errorifexists").parquet(path)
    snapshot = spark.read.schema(rows.schema).parquet(path)
    write_citations(snapshot, folder, page_size)
    n = snapshot.count()
    selection = Selection(snapshot, folder, n, -(-n // page_size))
    report = spark.createDataFrame([(n, selection.n_pages)], "n_hits long, n_pages long")
    report.write.mode("errorifexists").parquet(f"{folder.rstrip('/')}.report")
    return selection


def select_all(citations: DataFrame, queries: DataFrame, folder: str,
               page_size: int = PAGE_SIZE) -> Selection:
    """Every citation matching the saved searches, exported as XML pages of
    at most ``page_size`` records into the new landing ``folder``. Fails
    when no usable phrase exists."""
    return _stage_and_export(search_any(citations, search_terms(queries)), folder, page_size)


def newest_rows(rows: DataFrame, key: str = "pmid") -> DataFrame:
    """One row per id text: the latest ``modified_date`` (NULL oldest), then
    the latest ``added_date``, then the greatest file name."""
    order = ["modified_date", "added_date", "file_name"]
    rest = [c for c in rows.columns if c not in order and c != key]
    best = F.max(F.struct(*order, *rest)).alias("_b")
    out = rows.groupBy(key).agg(best)
    return out.select(key, *[F.col("_b")[c].alias(c) for c in order + rest]).select(*rows.columns)


def select_recent(citations: DataFrame, queries: DataFrame, ledger: DataFrame, as_of: date,
                  folder: str, page_size: int = PAGE_SIZE) -> Selection:
    """Hits added or revised within the look-back window since the last
    run, one per paper id text. Fails before any write when the last run is
    under a day before ``as_of`` or there is none. Each selected paper's
    newest row is exported as XML pages into the new landing ``folder``."""
    start, end, _ = resolve_window(ledger, as_of)
    terms = search_terms(queries)
    selected = search_any(changed_since(citations, start, end), terms)
    selection = _stage_and_export(newest_rows(selected), folder, page_size)
    return replace(selection, rows=selection.rows.select("pmid"))


def rebuild(store: TableStore, pages: DataFrame, model: Any,
            run_dates: dict[int, date] | None = None, permissive: bool = True,
            preprocess: Preprocess | None = None) -> int:
    """Rebuild the main table from all landed history in one pass.

    Applying the first batch as a setup and every later batch in ascending
    order as an update leaves, for each paper id, exactly the relevant
    arrivals of the last batch that id arrived in (an update removes every
    row of an arriving id before adding its relevant arrivals), plus every
    relevant arrival with a NULL id, which nothing ever removes. So all pages
    are parsed and scored once, the last batch per id is one aggregation, and
    one join keeps the rows of that batch: no per-batch rewrite of the table.

    The result is published once; the ledger gets one row per folded batch,
    in batch order, all naming that version, so later runs skip them; the
    change sets of all batches are kept. A ``preprocess`` step must pass on the
    ``batch_id`` of its citations.
    """
    version = store.next_version()
    attempt = store.new_attempt(version)
    latest = _latest_for_run(pages)
    try:
        papers = shape(parse_pages(latest, permissive, deduplicated=True), preprocess or partial(to_papers, keep=PROVENANCE))
        papers = papers.select(*PAPER_COLUMNS, *[c for c in PROVENANCE if c in papers.columns])
        scored = _stage_scored(store, attempt, papers, model)
        last = (
            scored.where(F.col("pmid").isNotNull())
            .groupBy("pmid")
            .agg(F.max("batch_id").alias("_last_batch"))
        )
        kept = scored.join(last, "pmid", "left").where(
            F.col("pmid").isNull() | (F.col("batch_id") == F.col("_last_batch"))
        )
        batches = sorted(r[0] for r in latest.select("batch_id").distinct().collect() if r[0] is not None)
        if not batches:
            raise ValueError("no landed batch to rebuild from")
        dates = run_dates or {}
        table = keep_label(kept).select(*MAIN_COLUMNS)
        folded = [("update", dates.get(b, date.today()), b) for b in batches[1:]]
        return store.publish(table, "setup", dates.get(batches[0], date.today()), batches[0],
                             changes=keep_label(scored),
                             side_tables=_side_tables(latest, permissive) | {"versions": _versions(scored)}, attempt=attempt,
                             version=version, folded=folded)
    finally:
        latest.unpersist()
