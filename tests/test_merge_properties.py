"""Properties of the update rule on generated tables (made-up ids and
titles): applying a batch twice equals once, and the change summary adds up."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from litscreen.operators import merge
from litscreen.schemas import MAIN_COLUMNS, MAIN_SCHEMA

ids = st.integers(min_value=1, max_value=6)
labels = st.sampled_from(["Relevant", "Irrelevant", "relevant", None])
rows = st.lists(st.tuples(ids, st.sampled_from(["a", "b", "c"]), labels), max_size=8)


def frame(spark, data):
    full = []
    for pmid, title, pred in data:
        vals = {c: "" for c in MAIN_COLUMNS}
        vals.update(pmid=pmid, title=title, prediction=pred)
        full.append(tuple(vals[c] for c in MAIN_COLUMNS))
    return spark.createDataFrame(full, MAIN_SCHEMA)


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(main=rows, arrivals=rows)
def test_update_is_idempotent_and_summary_adds_up(spark, main, arrivals):
    m = frame(spark, [(i, t, "Relevant") for i, t, _ in main])
    a = frame(spark, arrivals)
    once = merge.upsert_retract(m, a)
    once_rows = bag(once)
    assert bag(merge.upsert_retract(spark.createDataFrame(list(once_rows.elements()), MAIN_SCHEMA), a)) == once_rows
    s = {r["outcome"]: r["n"] for r in merge.change_summary(m, a).collect()}
    assert s["kept"] + s["removed"] == len(main)
    assert s["kept"] + s["replacing"] + s["inserted"] == sum(once_rows.values())
    assert s["replacing"] + s["inserted"] + s["rejected"] == len(arrivals)
