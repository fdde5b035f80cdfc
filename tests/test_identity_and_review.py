"""Works under several ids, repaired ids, suggested searches, the reading order
and related papers. All papers and judgements are made up for the tests."""

import datetime as dt
import math
import random
import re
from collections import Counter

from litscreen.operators import identity, review
from litscreen.plans import jobs
from litscreen.plans.store import TableStore
from litscreen.schemas import CITATION_COLUMNS, MAIN_COLUMNS

DAY = dt.date(2024, 1, 1)


def citations(spark, rows):
    dates = {"added_date", "modified_date"}
    schema = ", ".join(f"{c} {'date' if c in dates else 'string'}" for c in CITATION_COLUMNS)
    return spark.createDataFrame([tuple(r.get(c, None if c in dates else "") for c in CITATION_COLUMNS) for r in rows], schema)


def papers(spark, rows):
    schema = ", ".join(f"{c} {'int' if c == 'pmid' else 'string'}" for c in MAIN_COLUMNS)
    return spark.createDataFrame([tuple(r.get(c, None if c == "pmid" else "") for c in MAIN_COLUMNS) for r in rows], schema)


def test_papers_linked_through_others_are_one_work(spark):
    rows = [
        {"pmid": "9", "doi": "10.1/A b"}, {"pmid": "5", "doi": "10.1/ aB", "pmc": "PMC1"}, {"pmid": "5", "pmc": "pmc 2"},
        {"pmid": "07", "pmc": "PMC2"}, {"pmid": "8", "title": "One Title", "authors": "Ann B"},
        {"pmid": "6", "title": "onetitle", "authors": "ANN b"}, {"pmid": "4", "title": "One Title"}, {"pmid": "3", "title": "One Title"},
        {"pmid": "2", "doi": None, "pmc": " "}, {"pmid": "1", "doi": None, "pmc": ""}, {"pmid": "x", "doi": "10.1/ab"},
        {"pmid": "11", "title": "ab", "authors": "c"}, {"pmid": "12", "title": "a", "authors": "bc"}]
    got = identity.duplicate_works(citations(spark, rows + rows[:3]))
    assert dict(map(tuple, got.collect())) == {5: 5, 7: 5, 9: 5, 6: 6, 8: 6} and got.count() == 5
    assert identity.duplicate_works(citations(spark, rows[8:9])).count() == 0


def test_lost_ids_come_back_only_if_clear(spark, scratch):
    store = citations(spark, [
        {"pmid": "1", "doi": "D1"}, {"pmid": "01", "doi": " d1 "}, {"pmid": "2", "doi": "d2"}, {"pmid": "3", "doi": "d2"},
        {"pmid": "4", "pmc": "P4"}, {"pmid": "5", "doi": "d5"}, {"pmid": "x", "doi": "d6"}, {"pmid": "8", "doi": ""}, {"pmid": "2000001", "pmc": "P9"}])
    main = papers(spark, [
        {"doi": "d1 ", "title": "a"}, {"doi": "d1 ", "title": "a"}, {"doi": "d2", "title": "b"}, {"pmc": "p4", "doi": None, "title": "c"},
        {"doi": "d5", "pmc": "P4", "title": "d"}, {"doi": "d6", "title": "e"}, {"title": "f"}, {"pmid": 7, "doi": "d1", "title": "g"},
        {"pmc": "P9", "title": "h"}, {"pmid": 1, "title": "i"}, {"pmid": 2_000_002, "title": "j"}])
    want = Counter([("a", 1), ("a", 1), ("b", None), ("c", 4), ("d", None), ("e", None), ("f", None), ("g", 7), ("h", 2_000_001), ("i", 1), ("j", 2_000_002)])
    table = TableStore(spark, f"{scratch}/store")
    table.publish(main, "setup", DAY, 1)
    assert jobs.repair_ids(table, store, DAY) == (2, 4, 4)
    assert Counter((r["title"], r["pmid"]) for r in table.current().collect()) == want
    assert [tuple(r) for r in table.report().collect()] == [(4, 4)]
    assert jobs.repair_ids(table, store, DAY) == (3, 0, 4)
    assert Counter((r["title"], r["pmid"]) for r in table.current().collect()) == want
    assert Counter((r["title"], r["pmid"]) for r in identity.with_known_ids(main, store).collect()) == want


def test_likely_relevant_papers_are_read_first(spark):
    draw = random.Random(1)
    words = [f"w{i}" for i in range(40)]
    texts = {i: " ".join(draw.choices(words, k=12)) + (" cohort" if i % 3 == 0 else "") for i in range(1, 241)}
    store = citations(spark, [{"pmid": str(i), "abstract": t} for i, t in texts.items()] + [{"pmid": "x"}, {"pmid": "200", "abstract": texts[200]}])
    marks = [(i, " RELEVANT" if i % 3 == 0 else "irrelevant") for i in range(1, 121)] + [(130, "unsure"), (131, None), (None, "relevant")]
    labels = spark.createDataFrame(marks, "pmid int, label string")
    queue = [r["pmid"] for r in review.review_queue(labels, store).orderBy("position").collect()]
    assert sorted(queue) == list(range(121, 241)) and all(p % 3 == 0 for p in queue[:40])
    unjudged = review.review_queue(labels.limit(0), store).orderBy("position").collect()
    assert [tuple(r) for r in unjudged] == [(i, i) for i in range(1, 241)]
    one_kind = review.review_queue(labels.where("pmid = 1"), store)
    assert sorted(r["position"] for r in one_kind.collect()) == list(range(1, 240))
