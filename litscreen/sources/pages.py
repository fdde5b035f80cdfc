"""Landed XML export pages: reading, de-duplication, auditing and splitting
into citation records.

A *pages* DataFrame has the columns ``file_name, batch_id, landed_at,
content``: one row per page file. It comes either from a landing folder of
``*.xml`` files (:func:`read_pages`) or from a landing table that stores the
pages as rows (:func:`landing_table`). Everything downstream works on either.

A page is the unit of input parallelism. The citation service caps a page at
10,000 records, so a page is bounded (tens of MB) and a whole-page read per
task is safe; records are split out in the same task and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from litscreen.functions import xml as X
from litscreen.schemas import PAGE_SCHEMA

PAGE_KEY = ["batch_id", "file_name"]
#: Most page keys to broadcast: some 10 MB.
BROADCAST_PAGES = 100_000


def read_pages(spark: SparkSession, path: str, batch_id: int | None = None,
               partitions: int | None = None) -> DataFrame:
    """Read every ``*.xml`` page directly inside a landing folder.

    A path naming one ``.xml`` file reads that file's whole folder.
    Subfolders and other files are ignored. Each file is read whole as bytes
    (a page never splits across tasks); ``landed_at`` is the file's
    modification time. Spark's file sources skip zero-byte files, so such a
    page yields no row at all. By default there is one input split per file;
    ``partitions`` spreads the pages over that many tasks (one shuffle).
    """
    folder = path.rstrip("/")
    if folder.endswith(".xml"):
        folder = folder.rsplit("/", 1)[0]
    df = spark.read.format("binaryFile").load(folder + "/*.xml")
    if partitions:
        df = df.repartition(partitions)
    return df.select(
        F.regexp_extract(F.col("path"), r"([^/]*)$", 1).alias("file_name"),
        F.lit(batch_id).cast("long").alias("batch_id"),
        F.col("modificationTime").alias("landed_at"),
        F.decode(F.col("content"), "UTF-8").alias("content"),
    )


def landing_table(spark: SparkSession, path: str, batch_id: int | None = None) -> DataFrame:
    """Pages stored as rows of a Parquet landing table, optionally one batch.

    The batch filter reaches the Parquet scan as a pushed filter, so only
    that batch's row groups are read.
    """
    df = spark.read.schema(PAGE_SCHEMA).parquet(path)
    if batch_id is not None:
        df = df.where(F.col("batch_id") == F.lit(batch_id).cast("long"))
    return df


def latest_pages(pages: DataFrame) -> DataFrame:
    """One row per (batch_id, file_name): the copy with the latest
    ``landed_at``; among copies landed at the same instant, the greatest
    content. A retry that fetched a page again thus replaces the old copy.

    Page text is not moved for pages with one copy. The keys of the others are
    looked up first, from the key columns alone, and only those pages are
    grouped. Should they be too many to broadcast, all pages are grouped.
    """
    pages = pages.select("file_name", "batch_id", "landed_at", "content")
    repeated = pages.groupBy(*PAGE_KEY).count().where("count > 1").select(*[F.col(c).alias(f"_{c}") for c in PAGE_KEY])
    found = repeated.limit(BROADCAST_PAGES + 1).count()
    if found == 0:
        return pages
    if found > BROADCAST_PAGES:
        return _newest_copies(pages)
    same = F.col("batch_id").eqNullSafe(F.col("_batch_id")) & F.col("file_name").eqNullSafe(F.col("_file_name"))
    single = pages.join(F.broadcast(repeated), same, "left_anti")
    return single.unionAll(_newest_copies(pages.join(F.broadcast(repeated), same, "left_semi")))


def _newest_copies(pages: DataFrame) -> DataFrame:
    newest = pages.groupBy(*PAGE_KEY).agg(F.max(F.struct("landed_at", "content")).alias("best"))
    return newest.select("file_name", "batch_id", "best.landed_at", "best.content")


def _records_array(content: Column, permissive: bool, file_name: Column) -> Column:
    recs = X.record_texts(content)
    if permissive:
        return recs
    msg = F.concat(F.lit("cut-off citation record in page "), F.coalesce(file_name, F.lit("?")),
                   F.lit("; read it with permissive=True to quarantine it"))
    return F.when(X.open_fragment(content).isNotNull(), F.raise_error(msg)).otherwise(recs)


def page_records(pages: DataFrame, permissive: bool = False) -> DataFrame:
    """Split pages into complete citation records, one row per record.

    Columns: ``batch_id, file_name, landed_at, position, record``; ``record``
    is the text of one ``<PubmedArticle>`` element byte for byte and
    ``position`` its 0-based place in the page. Empty pages, error pages and
    pages with a root but no records give no rows. A page cut off inside a
    record makes the read fail unless ``permissive``; then its complete
    records are kept and the cut record is left to :func:`corrupt_records`.
    """
    arr = _records_array(F.col("content"), permissive, F.col("file_name"))
    return pages.select(
        "batch_id", "file_name", "landed_at", F.posexplode(arr).alias("position", "record")
    )


def corrupt_records(pages: DataFrame) -> DataFrame:
    """One row per page with a record that never closes: ``batch_id,
    file_name, fragment``, the fragment running from the first such record's
    start tag to the end of the page exactly."""
    frag = X.open_fragment(F.col("content"))
    return pages.select("batch_id", "file_name", frag.alias("fragment")).where(
        F.col("fragment").isNotNull()
    )


def page_status(content: Column) -> Column:
    """First applicable status of a page: empty, not_citations, truncated,
    no_records or ok."""
    return (
        F.when(X.is_blank(content), "empty")
        .when(~X.has_root_start(content), "not_citations")
        .when(~X.has_root_end(content) | X.open_fragment(content).isNotNull(), "truncated")
        .when(X.record_count(content) == 0, "no_records")
        .otherwise("ok")
    )


def page_audit(pages: DataFrame) -> DataFrame:
    """Classify the latest copy of every page instead of failing on damaged
    ones: ``batch_id, file_name, status, n_records``."""
    return audited_pages(pages).select("batch_id", "file_name", "status", "n_records")


def source_file(pages: DataFrame) -> DataFrame:
    """Complete records in the latest copy of each page: ``batch_id,
    file_name, n_records``."""
    return audited_pages(pages, status=False).select("batch_id", "file_name", "n_records")


def audited_pages(pages: DataFrame, status: bool = True) -> DataFrame:
    """``batch_id, file_name, landed_at, n_records`` and ``status`` of the
    latest copy of every page, chosen as by :func:`latest_pages`."""
    facts = [X.record_count(F.col("content")).alias("n_records")]
    if status:
        facts.append(page_status(F.col("content")).alias("status"))
    return latest_pages(pages).select(*PAGE_KEY, "landed_at", *facts)


def batch_inventory(pages: DataFrame) -> DataFrame:
    """Per batch: pages, complete records, damaged pages and the first and
    last landing times, each page counted once. Pages are audited in the scan
    task; only one small row per page reaches the aggregations."""
    return audited_pages(pages).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_pages"),
        F.sum("n_records").cast("long").alias("n_records"),
        F.count_if(F.col("status") != "ok").cast("long").alias("n_damaged"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def late_pages(pages: DataFrame, ledger: DataFrame) -> DataFrame:
    """Pages that landed after the run of their batch, with days late.

    A batch's run date is the ``as_of`` of its newest ledger row. Landing
    times are compared as UTC calendar dates. Batches the ledger does not
    know (not applied yet) give no rows. The ledger has one row per run, so
    its per-batch summary is small next to the pages; Spark may broadcast it
    when its measured size allows.
    """
    runs = (
        ledger.where(F.col("batch_id").isNotNull())
        .groupBy("batch_id")
        .agg(F.max_by("as_of", "version").alias("run_as_of"))
    )
    landed_day = utc_date(F.col("landed_at"))
    out = pages.select("batch_id", "file_name", "landed_at").join(runs, "batch_id")
    days = F.datediff(landed_day, F.col("run_as_of"))
    return out.select(
        "batch_id", "file_name", "landed_at", "run_as_of", days.cast("int").alias("days_late")
    ).where(F.col("days_late") >= 1)
