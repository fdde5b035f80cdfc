"""Jobs over the versioned store: publishing, replays, failures, selection
and export round trips."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from litscreen import catalog
from litscreen.operators import merge
from litscreen.operators.scoring import SubstringRule, score
from litscreen.plans import jobs
from litscreen.plans.store import RunTooSoon, TableStore, last_run
from litscreen.schemas import CITATION_COLUMNS, MAIN_COLUMNS, PAPER_COLUMNS
from litscreen.sources import citations as C
from litscreen.sources import pages as P
from litscreen.sources.export import write_citations

RULE = SubstringRule("cohort")
DAY = dt.date(2024, 1, 30)


def rows(df):
    return Counter(tuple(r) for r in df.select(*MAIN_COLUMNS).collect())


def store(spark, scratch, root):
    st = TableStore(spark, os.path.join(scratch, "store"))
    st.adopt(catalog.table(spark, root, "main_papers"), catalog.table(spark, root, "run_ledger"))
    return st


def test_setup_publishes_version_ledger_row_and_quarantine(spark, scratch, sf_mid):
    st = TableStore(spark, os.path.join(scratch, "store"))
    pages = catalog.landing(spark, sf_mid, 1)
    v = jobs.setup(st, pages, RULE, DAY, 1)
    led = st.ledger().where(F.col("version") == v).collect()[0]
    table = st.current()
    assert (led["kind"], led["batch_id"], led["n_rows"]) == ("setup", 1, table.count())
    assert table.columns == MAIN_COLUMNS and table.where(F.col("prediction") != "Relevant").count() == 0
    quarantine = spark.read.parquet(f"{led['location']}/quarantine").collect()
    assert [r["file_name"] for r in quarantine] == ["results1.xml"]


def test_update_equals_upsert_and_skips_replays(spark, scratch, sf_mid):
    st = store(spark, scratch, sf_mid)
    main = st.current()
    expect = rows(merge.upsert_retract(main, score(catalog._arrivals(spark, sf_mid, 22), RULE)))
    v = jobs.update(st, catalog.landing(spark, sf_mid, 22), RULE, DAY, 22)
    assert rows(st.current()) == expect
    n_ledger = st.ledger().count()
    assert jobs.update(st, catalog.landing(spark, sf_mid, 22), RULE, DAY, 22) is None
    assert st.ledger().count() == n_ledger
    changes = spark.read.parquet(st.ledger().where(F.col("version") == v).collect()[0]["location"] + "/changes")
    assert rows(changes) == rows(merge.relevant(score(catalog._arrivals(spark, sf_mid, 22), RULE)))


class Exploding:
    """A classifier that fails mid-run."""

    def predict(self, frame):
        raise RuntimeError("model crashed")


def test_failure_before_ledger_row_keeps_old_table(spark, scratch, sf_mid):
    st = store(spark, scratch, sf_mid)
    before, ledger_before = rows(st.current()), st.ledger().count()
    with pytest.raises(Exception, match="model crashed"):
        jobs.update(st, catalog.landing(spark, sf_mid, 22), Exploding(), DAY, 22)
    assert rows(st.current()) == before
    assert st.ledger().count() == ledger_before
    jobs.update(st, catalog.landing(spark, sf_mid, 22), RULE, DAY, 22)
    assert st.ledger().count() == ledger_before + 1


def test_rebuild_equals_setup_then_updates_in_order(spark, scratch, sf_small):
    got = rows(catalog.rebuild_table(spark, sf_small))
    pages = catalog.landing(spark, sf_small)
    ids = sorted(r[0] for r in pages.select("batch_id").distinct().collect())
    papers = lambda b: jobs.arrival_papers(pages.where(F.col("batch_id") == b)).select(*PAPER_COLUMNS)
    table = spark.createDataFrame(merge.relevant(score(papers(ids[0]), RULE)).collect(), merge.relevant(
        score(papers(ids[0]), RULE)).schema)
    for b in ids[1:]:
        table = spark.createDataFrame(merge.upsert_retract(table, score(papers(b), RULE)).collect(), table.schema)
    assert got == rows(table)


def test_removals_report_rows_removed(spark, scratch, sf_mid):
    st = store(spark, scratch, sf_mid)
    n0 = st.current().count()
    v, removed = jobs.apply_removals(st, catalog.table(spark, sf_mid, "removal_keys"), DAY)
    assert removed == n0 - st.current().count() and removed > 0
    assert st.report().first()["rows_removed"] == removed
    assert st.ledger().where(F.col("version") == v).collect()[0]["kind"] == "removal"
    assert last_run(st.ledger()).collect()[0]["batch_id"] is not None


def test_select_recent_refuses_runs_under_a_day_apart(spark, scratch, sf_small):
    folder = os.path.join(scratch, "landing")
    with pytest.raises(RunTooSoon):
        jobs.select_recent(catalog.table(spark, sf_small, "citations"), catalog.table(spark, sf_small, "search_queries"),
                           catalog.table(spark, sf_small, "run_ledger"), dt.date(2024, 1, 25), folder)
    assert not os.path.exists(folder)


def test_lookback_window_examples(spark):
    from litscreen.plans.store import lookback_window

    def window(last, today):
        led = spark.createDataFrame([(1, "update", last, 5, 10)],
                                    "version long, kind string, as_of date, batch_id long, n_rows long")
        r = lookback_window(led, today).collect()[0]
        return r["days"], r["window_start"], r["window_end"]

    assert window(dt.date(2024, 1, 25), dt.date(2024, 1, 30)) == (6, dt.date(2024, 1, 24), dt.date(2024, 1, 30))
    assert window(dt.date(2024, 1, 29), dt.date(2024, 1, 30)) == (2, dt.date(2024, 1, 28), dt.date(2024, 1, 30))
    assert window(dt.date(2024, 2, 28), dt.date(2024, 3, 1)) == (3, dt.date(2024, 2, 27), dt.date(2024, 3, 1))
    for last in (dt.date(2024, 1, 30), dt.date(2024, 1, 31)):
        with pytest.raises(Exception, match="less than one day"):
            window(last, dt.date(2024, 1, 30))


def test_select_all_exports_pages_that_parse_back(spark, scratch, sf_small):
    folder = os.path.join(scratch, "landing")
    sel = jobs.select_all(catalog.table(spark, sf_small, "citations"), catalog.table(spark, sf_small, "search_queries"),
                          folder, page_size=25)
    assert sel.n_hits == sel.rows.count() and sel.n_pages == -(-sel.n_hits // 25)
    back = C.citations_from_records(P.page_records(P.read_pages(spark, folder)))
    per_page = back.groupBy("file_name").count().collect()
    assert max(r["count"] for r in per_page) <= 25
    cols = [c for c in CITATION_COLUMNS if c != "file_name"]
    norm = [F.coalesce(F.col(c), F.lit("")).alias(c) if c not in ("added_date", "modified_date") else F.col(c)
            for c in cols]
    assert Counter(sel.rows.select(*norm).collect()) == Counter(back.select(*cols).collect())


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_xml_export_round_trip(spark, sf_small, which):
    root = sf_small if which == "sf" else os.path.join(os.path.dirname(sf_small), "odd")
    if not os.path.isdir(root):
        pytest.skip("no odd-rows tables")
    src = catalog.table(spark, root, "citations")
    back = catalog.xml_export(spark, root, page_size=50)
    cols = [c for c in CITATION_COLUMNS if c != "file_name"]
    norm = [F.coalesce(F.col(c), F.lit("")).alias(c) if c not in ("added_date", "modified_date") else F.col(c)
            for c in cols]
    assert Counter(src.select(*norm).collect()) == Counter(back.select(*cols).collect())
    assert back.select("file_name").distinct().count() >= -(-src.count() // 50)


def test_rebuild_records_every_batch_once_in_one_commit(spark, scratch, sf_small):
    pages = catalog.landing(spark, sf_small)
    st = TableStore(spark, os.path.join(scratch, "store"))
    v = jobs.rebuild(st, pages, RULE)
    led = st.ledger().orderBy("version").collect()
    batches = sorted(r[0] for r in pages.select("batch_id").distinct().collect())
    assert [r["batch_id"] for r in led] == batches and led[-1]["version"] == v
    assert len({r["location"] for r in led}) == 1
    assert jobs.update(st, pages.where(F.col("batch_id") == batches[-1]), RULE, DAY, batches[-1]) is None


def test_update_rewrites_only_the_id_ranges_it_touches(spark, scratch, sf_mid):
    from litscreen.plans.store import id_range

    st = store(spark, scratch, sf_mid)
    head = lambda: st.ledger().where("n_rows is not null").orderBy(F.col("version").desc()).first()["location"]
    before = {r["range"]: r["path"] for r in st._manifest(head())}
    scored = score(catalog._arrivals(spark, sf_mid, 22), RULE)
    touched = {r[0] for r in scored.where("pmid is not null").select(id_range(F.col("pmid"))).distinct().collect()}
    jobs.update(st, catalog.landing(spark, sf_mid, 22), RULE, DAY, 22)
    after = {}
    for r in st._manifest(head()):
        after.setdefault(r["range"], []).append(r["path"])
    for rng, path in before.items():
        if rng not in touched:
            assert path in after[rng]
    assert all(p.startswith(head()) for rng in touched & set(after) for p in after[rng])
    assert st.ledger().orderBy(F.col("version").desc()).first()["n_rows"] == st.current().count()
