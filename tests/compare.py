"""Multiset comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "landing_pages", "citations", "main_papers", "relevance_labels", "removal_keys",
    "search_queries", "run_ledger",
]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, (int, decimal.Decimal)) and not isinstance(v, bool):
        return ("n", int(v)) if int(v) == v else ("n", float(v))
    if isinstance(v, float):
        return ("n", int(v)) if v.is_integer() else ("n", round(v, 9))
    return ("v", v)


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return list(rel.columns), [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def diff(spark_df, con, sql: str, limit: int = 5) -> str | None:
    """None when both sides hold the same rows (as multisets) under the same
    column names; otherwise a short description of the difference."""
    cols, expected = rows_of_duck(con, sql)
    if [c.lower() for c in cols] != [c.lower() for c in spark_df.columns]:
        return f"columns differ: spark {spark_df.columns} vs sql {cols}"
    got = rows_of_spark(spark_df)
    g, e = sorted(got, key=_key), sorted(expected, key=_key)
    if g == e:
        return None
    from collections import Counter

    cg, ce = Counter(map(_key, g)), Counter(map(_key, e))
    only_g = list((cg - ce).elements())[:limit]
    only_e = list((ce - cg).elements())[:limit]
    return (f"rows differ: spark {len(g)} vs sql {len(e)}; only in spark {str(only_g)[:1500]}; "
            f"only in sql {str(only_e)[:1500]}")
