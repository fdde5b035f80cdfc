"""Merge rules of an update, on small hand-made tables (ids and titles are
made up for the tests)."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from litscreen.operators import merge
from litscreen.schemas import MAIN_COLUMNS, MAIN_SCHEMA, PAPER_COLUMNS


def table(spark, rows):
    """Rows of (pmid, title, prediction); other columns are ''."""
    full = []
    for pmid, title, pred in rows:
        vals = {c: "" for c in MAIN_COLUMNS}
        vals.update(pmid=pmid, title=title, prediction=pred)
        full.append(tuple(vals[c] for c in MAIN_COLUMNS))
    return spark.createDataFrame(full, MAIN_SCHEMA)


MAIN = [(1, "a", "Relevant"), (2, "b", "Relevant"), (3, "c", "Relevant"), (7, "g", "Relevant"),
        (7, "g2", "Relevant"), (None, "h", "Relevant"), (8, "i", "Relevant"), (9, "j", "Relevant")]
ARRIVALS = [(2, "b2", "Relevant"), (3, "c2", "Irrelevant"), (4, "d", "Relevant"), (5, "e", "Irrelevant"),
            (6, "f", "Relevant"), (6, "f2", "Relevant"), (7, "g3", "Relevant"), (None, "h2", "Relevant"),
            (8, "i2", "relevant"), (9, "j2", None)]


def pairs(df):
    return Counter((r["pmid"], r["title"]) for r in df.collect())


def test_upsert_retract_cases(spark):
    main, arr = table(spark, MAIN), table(spark, ARRIVALS)
    after = merge.upsert_retract(main, arr)
    assert pairs(after) == Counter([(1, "a"), (2, "b2"), (4, "d"), (6, "f"), (6, "f2"), (7, "g3"),
                                    (None, "h"), (None, "h2")])
    assert after.columns == MAIN_COLUMNS
    assert pairs(merge.relevant(arr)) == Counter([(2, "b2"), (4, "d"), (6, "f"), (6, "f2"), (7, "g3"),
                                                 (None, "h2")])


def test_common_and_retracted_keys_treat_null_as_value(spark):
    main, arr = table(spark, MAIN), table(spark, ARRIVALS)
    assert sorted(merge.common_keys(main, arr).collect(), key=str) == sorted(
        [(2,), (3,), (7,), (8,), (9,), (None,)], key=str)
    assert sorted(r[0] for r in merge.retracted_keys(main, arr).collect()) == [3, 8, 9]


def test_remove_keys_keeps_null_ids_and_ignores_null_keys(spark):
    main = table(spark, MAIN)
    keys = spark.createDataFrame([(7,), (7,), (None,), (42,)], "pmid int")
    assert pairs(merge.remove_keys(main, keys)) == pairs(main) - Counter([(7, "g"), (7, "g2")])


def test_change_summary_laws(spark):
    main, arr = table(spark, MAIN), table(spark, ARRIVALS)
    s = {r["outcome"]: r["n"] for r in merge.change_summary(main, arr).collect()}
    assert s == {"kept": 2, "removed": 6, "replacing": 2, "inserted": 4, "rejected": 4, "retracted_keys": 3}
    assert s["kept"] + s["removed"] == len(MAIN)
    assert s["kept"] + s["replacing"] + s["inserted"] == merge.upsert_retract(main, arr).count()


def test_applying_a_batch_twice_equals_once_with_non_null_ids(spark):
    main = table(spark, [r for r in MAIN if r[0] is not None])
    arr = table(spark, [r for r in ARRIVALS if r[0] is not None])
    once = merge.upsert_retract(main, arr)
    twice = merge.upsert_retract(once, arr)
    assert pairs(once) == pairs(twice)


def test_keep_latest_version(spark):
    cols = PAPER_COLUMNS + ["file_name", "added_date", "modified_date", "position"]
    d = dt.date

    def row(pmid, title, fname, mod, pos):
        vals = {c: "" for c in cols}
        vals.update(pmid=pmid, title=title, file_name=fname, added_date=None, modified_date=mod, position=pos)
        return tuple(vals[c] for c in cols)

    schema = ", ".join(
        f"{c} {'int' if c in ('pmid', 'position') else 'date' if c in ('added_date', 'modified_date') else 'string'}" for c in cols)
    rows = [row(1, "old", "a.xml", d(2020, 1, 1), 0), row(1, "new", "a.xml", d(2021, 1, 1), 1),
            row(1, "undated", "z.xml", None, 2), row(2, "p0", "a.xml", d(2020, 1, 1), 0),
            row(2, "p3", "a.xml", d(2020, 1, 1), 3), row(2, "b-file", "b.xml", d(2020, 1, 1), 0),
            row(None, "n1", "a.xml", None, 5), row(None, "n2", "a.xml", None, 6)]
    out = merge.keep_latest_version(spark.createDataFrame(rows, schema))
    assert pairs(out) == Counter([(1, "new"), (2, "b-file"), (None, "n1"), (None, "n2")])


def test_version_diff_matches_brute_force(spark):
    main, arr = table(spark, MAIN), table(spark, ARRIVALS)
    after = merge.upsert_retract(main, arr)
    got = {r["pmid"]: r["change"] for r in merge.version_diff(main, after).collect()}
    before_rows, after_rows = Counter(main.collect()), Counter(after.collect())
    ids = {r["pmid"] for r in before_rows} | {r["pmid"] for r in after_rows}
    want = {}
    for i in ids - {None}:
        b = Counter({k: v for k, v in before_rows.items() if k["pmid"] == i})
        a = Counter({k: v for k, v in after_rows.items() if k["pmid"] == i})
        if not b:
            want[i] = "inserted"
        elif not a:
            want[i] = "removed"
        elif a != b:
            want[i] = "changed"
    assert got == want


def test_remove_keys_is_one_anti_join_over_one_scan(spark, scratch):
    path = scratch + "/main"
    table(spark, MAIN).write.parquet(path)
    main, arr = spark.read.parquet(path), table(spark, ARRIVALS)
    out = merge.remove_keys(main, arr)
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join LeftAnti") == 1 and plan.count("Relation [") == 1
    assert out.where(F.col("pmid").isNull()).count() == 1
