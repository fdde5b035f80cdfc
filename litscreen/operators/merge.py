"""Apply an arriving batch of scored papers to the main table.

The central rule (:func:`upsert_retract`): every main row whose ``pmid`` is
the ``pmid`` of some arrival goes, whatever the arrival's label; then every
arrival labelled exactly ``Relevant`` is added. So a re-arrived paper is
replaced by its relevant arrivals, or retracted when none is relevant; new
relevant papers are inserted; old rows are never scored again. NULL ids never
match, so main rows with a NULL ``pmid`` always stay.

Scale notes. The arrival key set is one integer column, de-duplicated with a
partial aggregation; Spark's adaptive execution broadcasts it at run time
when its measured size is under the broadcast threshold and shuffles both
sides otherwise; a hot key on the main side (NULL ids included) is split by
adaptive execution's skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litscreen.schemas import MAIN_COLUMNS, PREDICTION, RELEVANT

KEY = "pmid"


def key_set(df: DataFrame, key: str = KEY) -> DataFrame:
    """Distinct non-null ids of ``df`` as a one-column frame."""
    return df.select(key).where(F.col(key).isNotNull()).distinct()


def common_keys(main: DataFrame, arrivals: DataFrame, key: str = KEY) -> DataFrame:
    """Distinct ids present on both sides; NULL counts as a value here (one
    NULL row when both sides hold a NULL id)."""
    return main.select(key).intersect(arrivals.select(key))


def remove_keys(df: DataFrame, keys: DataFrame, key: str = KEY) -> DataFrame:
    """Rows of ``df`` whose id is in no row of ``keys``; every copy of a
    matched id goes. NULL ids in ``df`` stay (an anti join keeps rows whose
    key equals nothing) and NULL keys remove nothing.

    One scan of ``df``. When the join is shuffled rather than broadcast, its
    NULL-id rows share one partition; adaptive execution's skew handling
    splits such a partition for anti joins."""
    return df.join(key_set(keys, key), key, "left_anti")


def append_rows(kept: DataFrame, added: DataFrame) -> DataFrame:
    """Bag union by column name; duplicates are kept."""
    return kept.unionByName(added)


def relevant(scored: DataFrame, label: str = RELEVANT) -> DataFrame:
    """The change set of an update: arrivals labelled exactly ``label``, in
    main-table columns."""
    return scored.where(F.col(PREDICTION) == F.lit(label)).select(*MAIN_COLUMNS)


def upsert_retract(main: DataFrame, scored: DataFrame, label: str = RELEVANT) -> DataFrame:
    """The main table after applying one scored batch (see module doc)."""
    return append_rows(remove_keys(main.select(*MAIN_COLUMNS), scored), relevant(scored, label))


def retracted_keys(main: DataFrame, scored: DataFrame, label: str = RELEVANT,
                   key: str = KEY) -> DataFrame:
    """Ids an update removes without a replacement: common ids that no
    relevant arrival carries. NULL counts as a value on both sides."""
    accepted = scored.where(F.col(PREDICTION) == F.lit(label)).select(key)
    return common_keys(main, scored, key).subtract(accepted)


def change_summary(main: DataFrame, scored: DataFrame, label: str = RELEVANT,
                   key: str = KEY) -> DataFrame:
    """Counts of what one update does, one row per outcome (all six always
    present): kept, removed, replacing, inserted, rejected, retracted_keys.

    Laws: kept + removed = main rows; kept + replacing + inserted = rows of
    :func:`upsert_retract`.
    """
    arrival_keys = key_set(scored, key).withColumn("_hit", F.lit(True))
    main_keys = key_set(main, key).withColumn("_in_main", F.lit(True))

    m = main.select(key).join(arrival_keys, key, "left")
    main_counts = m.agg(
        F.count_if(F.col("_hit").isNull()).alias("kept"),
        F.count_if(F.col("_hit").isNotNull()).alias("removed"),
    )
    a = scored.select(key, (F.col(PREDICTION) == F.lit(label)).alias("_rel")).join(
        main_keys, key, "left"
    )
    rel = F.coalesce(F.col("_rel"), F.lit(False))
    arrival_counts = a.agg(
        F.count_if(rel & F.col("_in_main").isNotNull()).alias("replacing"),
        F.count_if(rel & F.col("_in_main").isNull()).alias("inserted"),
        F.count_if(~rel).alias("rejected"),
    )
    retracted = retracted_keys(main, scored, label, key).agg(F.count(F.lit(1)).alias("retracted_keys"))
    parts = [
        main_counts.selectExpr("stack(2, 'kept', kept, 'removed', removed) AS (outcome, n)"),
        arrival_counts.selectExpr(
            "stack(3, 'replacing', replacing, 'inserted', inserted, 'rejected', rejected) AS (outcome, n)"
        ),
        retracted.selectExpr("'retracted_keys' AS outcome", "retracted_keys AS n"),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("outcome", F.col("n").cast("long").alias("n"))


def keep_latest_version(arrivals: DataFrame, key: str = KEY) -> DataFrame:
    """One row per non-null id: the newest version by ``modified_date``
    (NULL oldest), then the greatest ``file_name``, then the later
    ``position`` in its page. Rows with a NULL id are all kept.

    Written as a ``max`` over a struct, a hash aggregation whose partial step
    keeps one candidate per id and task before the shuffle; a hot id therefore
    costs one row per task, not one task holding all its rows.
    """
    cols = [c for c in arrivals.columns if c != key]
    order = ["modified_date", "file_name", "position"]
    rest = [c for c in cols if c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_best")
    newest = arrivals.where(F.col(key).isNotNull()).groupBy(key).agg(best)
    newest = newest.select(key, *[F.col("_best")[c].alias(c) for c in order + rest])
    return newest.select(*arrivals.columns).unionByName(arrivals.where(F.col(key).isNull()))


def version_diff(before: DataFrame, after: DataFrame, key: str = KEY) -> DataFrame:
    """Per non-null id whose rows differ between two table versions:
    ``inserted`` (only after), ``removed`` (only before) or ``changed`` (both,
    with different multisets of whole rows; NULL equals NULL).

    Aggregations only: whole rows are counted per side by grouping on every
    column (grouping treats NULLs as equal), then folded per id.
    """
    cols = list(before.columns)
    one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")
    b = before.select(*cols, one.alias("_nb"), zero.alias("_na"))
    a = after.select(*cols, zero.alias("_nb"), one.alias("_na"))
    rows = (
        b.unionByName(a)
        .where(F.col(key).isNotNull())
        .groupBy(*cols)
        .agg(F.sum("_nb").alias("_nb"), F.sum("_na").alias("_na"))
    )
    per_key = rows.groupBy(key).agg(
        F.sum("_nb").alias("_b"),
        F.sum("_na").alias("_a"),
        F.max((F.col("_nb") != F.col("_na")).cast("int")).alias("_diff"),
    )
    change = (
        F.when(F.col("_b") == 0, "inserted")
        .when(F.col("_a") == 0, "removed")
        .when(F.col("_diff") == 1, "changed")
    )
    return per_key.select(key, change.alias("change")).where(F.col("change").isNotNull())

