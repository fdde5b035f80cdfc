"""Key checks of the main table: NULL ids, repeated ids, repeated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = "pmid"


def _rows_per_key(table: DataFrame, key: str) -> DataFrame:
    """Rows per id (NULL ids form one group); only the id column is read and
    shuffled, with map-side partial counts."""
    return table.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))


def _distinct_rows_per_key(table: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Distinct whole rows (NULL equal to NULL) per id, for the ids in
    ``keys`` only. Identical rows share their id, so only ids on two or more
    rows can hold repeats: whole rows are shuffled for those ids alone."""
    rows = table.join(keys.select(key), table[key].eqNullSafe(keys[key]), "left_semi")
    distinct = rows.groupBy(*table.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return distinct.groupBy(key).agg(F.count(F.lit(1)).alias("_distinct"))


def duplicate_keys(table: DataFrame, key: str = KEY) -> DataFrame:
    """Non-null ids found on two or more rows: ``pmid, n_rows, n_distinct``
    (rows with that id, and distinct whole rows among them)."""
    repeated = _rows_per_key(table.select(key), key).where(F.col(key).isNotNull() & (F.col("_rows") >= 2))
    distinct = _distinct_rows_per_key(table, repeated, key)
    return repeated.join(distinct, key).select(
        key, F.col("_rows").cast("long").alias("n_rows"), F.col("_distinct").cast("long").alias("n_distinct")
    )


def key_health(table: DataFrame, key: str = KEY) -> DataFrame:
    """One row: ``n_rows, n_null_keys, n_keys, n_repeated_keys,
    n_rows_repeated, n_identical_extra``."""
    per_key = _rows_per_key(table.select(key), key)
    distinct = _distinct_rows_per_key(table, per_key.where(F.col("_rows") >= 2), key)
    folded = per_key.join(distinct.withColumnRenamed(key, "_k"), per_key[key].eqNullSafe(F.col("_k")), "left")
    nonnull = F.col(key).isNotNull()
    repeated = nonnull & (F.col("_rows") >= 2)
    return folded.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.sum(F.when(~nonnull, F.col("_rows"))), F.lit(0)).cast("long").alias("n_null_keys"),
        F.count_if(nonnull).cast("long").alias("n_keys"),
        F.count_if(repeated).cast("long").alias("n_repeated_keys"),
        F.coalesce(F.sum(F.when(repeated, F.col("_rows"))), F.lit(0)).cast("long").alias("n_rows_repeated"),
        F.coalesce(F.sum(F.col("_rows") - F.coalesce(F.col("_distinct"), F.col("_rows"))), F.lit(0))
        .cast("long").alias("n_identical_extra"),
    )


def journal_summary(table: DataFrame) -> DataFrame:
    """Rows, distinct paper ids and NULL ids per journal (``medline_ta``) of
    the main table. A journal holding a large share of the table is one
    grouping key; map-side partial aggregation reduces it to one row per task
    before the shuffle, and the distinct count is done in two steps."""
    return table.groupBy("medline_ta").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("pmid").alias("n_papers"),
        F.count_if(F.col("pmid").isNull()).alias("n_null_ids"),
    )
