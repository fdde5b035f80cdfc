"""Structured Streaming over a landing folder of export pages.

Two streams are offered:

* :func:`start_parse_stream` appends the parsed citation records of every newly
  landed page to a table.
* :func:`start_update_stream` keeps the main table current: the pages of each
  landed batch are one update, applied in ascending batch order.

Spark's checkpoint keeps the source progress of both, and a micro-batch
replayed after a failure or a restart changes nothing:

* the update stream commits through the store's run ledger: a batch the ledger
  records is skipped, and an update interrupted before its ledger row is
  applied again in full (its half-written folder is never referenced);
* the parse stream writes to Spark's own exactly-once file sink.

The landing folder holds either the XML pages themselves, one folder per
batch, or Parquet files of page rows (``file_name, batch_id, landed_at,
content``); files are picked up in arrival order, ``max_files_per_trigger``
at a time.
"""

from __future__ import annotations

from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from litscreen.functions.xml import open_fragment, record_texts
from litscreen.plans.jobs import Preprocess, update
from litscreen.plans.store import LATE, TableStore
from litscreen.schemas import PAGE_SCHEMA, PAPER_FIELDS_RAW
from litscreen.sources.citations import citations_from_records
from litscreen.sources.pages import PAGE_KEY, utc_date


def stream_pages(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None,
                 source: str = "parquet") -> DataFrame:
    """Streaming DataFrame of landed pages (``file_name, batch_id,
    landed_at, content``).

    ``source="parquet"``: files of page rows. ``source="xml"``: the pages
    themselves, as ``<landing>/<batch folder>/*.xml`` where the batch folder is
    named ``<n>`` or ``batch_id=<n>``; a page file is picked up once, so a
    page rewritten under the same name is not read again.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _pages(reader, landing, source)


def landed_pages(spark: SparkSession, landing: str, source: str = "parquet") -> DataFrame:
    """All pages landed so far, in the form of :func:`stream_pages`."""
    return _pages(spark.read, landing, source)


def _pages(reader: Any, landing: str, source: str) -> DataFrame:
    if source == "parquet":
        return reader.schema(PAGE_SCHEMA).parquet(landing)
    if source != "xml":
        raise ValueError(f"unknown page source {source!r}")
    files = (
        reader.format("binaryFile")
        .schema("path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY")
        .option("pathGlobFilter", "*.xml")
        .option("recursiveFileLookup", "true")
        .load(landing)
    )
    batch = F.regexp_extract(F.col("path"), r"/(?:batch_id=)?([0-9]+)/[^/]*$", 1)
    return files.select(
        F.regexp_extract(F.col("path"), r"([^/]*)$", 1).alias("file_name"),
        F.when(batch != "", batch.cast("long")).alias("batch_id"),
        F.col("modificationTime").alias("landed_at"),
        F.decode(F.col("content"), "UTF-8").alias("content"),
    )


PARSED_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in [*PAPER_FIELDS_RAW, "file_name"]]
    + [T.StructField("added_date", T.DateType()), T.StructField("modified_date", T.DateType())]
)
_COPY_FIELDS = [T.StructField("landed_at", T.TimestampType()), T.StructField("copy", T.StringType()),
                T.StructField("position", T.IntegerType()), T.StructField("damaged", T.StringType())]
_STREAMED_SCHEMA = T.StructType(PARSED_SCHEMA.fields + _COPY_FIELDS)


def _streamed_records(pages: DataFrame) -> DataFrame:
    """Citation rows of every copy of every page, with the copy they came from
    and their position in it. ``damaged`` holds the text of a malformed record.
    Each copy has one more row, without a position: its page was seen, and
    ``damaged`` there holds the cut-off record, if any."""
    copy = F.concat(F.hex(F.xxhash64("content")), F.uuid())
    copies = pages.select("*", copy.alias("copy"))
    page = F.struct(F.lit(None).cast("int").alias("position"), F.lit(None).cast("string").alias("record"),
                    open_fragment(F.col("content")).alias("damaged"))
    records = F.transform(record_texts(F.col("content")), lambda r, i: F.struct(
        i.alias("position"), r.alias("record"), F.lit(None).cast("string").alias("damaged")))
    rows = copies.select("batch_id", "file_name", "landed_at", "copy", F.inline(F.concat(F.array(page), records)))
    parsed = citations_from_records(rows, ["batch_id", "landed_at", "copy", "position", "damaged"], malformed="damaged")
    return parsed.select(*_STREAMED_SCHEMA.fieldNames())


def start_parse_stream(spark: SparkSession, landing: str, out: str,
                       max_files_per_trigger: int | None = None,
                       available_now: bool = True, source: str = "parquet") -> StreamingQuery:
    """Append the parsed records of every newly landed page under ``out``.
    Read the result with :func:`parsed_records` and :func:`damaged_records`.

    Spark's file sink commits each micro-batch once. The stream's progress is
    kept inside ``out``, so output and progress cannot be mixed up: a new
    ``out`` starts from the first page, an old one goes on where it stopped."""
    rows = _streamed_records(stream_pages(spark, landing, max_files_per_trigger, source))
    writer = rows.writeStream.format("parquet").option("path", out).option("checkpointLocation", f"{out}/_progress")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _counted_rows(spark: SparkSession, out: str) -> DataFrame:
    """Rows of the earliest-landed copy of every page. Only page keys are
    grouped; one copy name per page then selects the rows."""
    rows = spark.read.schema(_STREAMED_SCHEMA).parquet(out)
    first = rows.where("position is null").groupBy(*PAGE_KEY).agg(F.min(F.struct("landed_at", "copy")).alias("first"))
    return rows.join(first.select("first.copy"), "copy", "left_semi")


def parsed_records(spark: SparkSession, out: str) -> DataFrame:
    """Citation rows with their ``batch_id``. A page that was fetched again
    counts once, as its earliest copy."""
    return _counted_rows(spark, out).where("position is not null and damaged is null").select(*PARSED_SCHEMA.fieldNames())


def damaged_records(spark: SparkSession, out: str) -> DataFrame:
    """Text of the cut-off and malformed records that the stream passed over:
    ``batch_id, file_name, position, damaged``; a cut-off one has no position."""
    return _counted_rows(spark, out).where("damaged is not null").select(*PAGE_KEY, "position", "damaged")


def apply_micro_batch(store: TableStore, arrived: DataFrame, landed: DataFrame, model: Any,
                      preprocess: Preprocess | None = None) -> list[int]:
    """Apply the batches that a micro-batch touches, and any older ones not
    applied yet, in ascending order; returns the batch ids applied.

    A micro-batch may hold only some of a batch's pages, so each batch is
    read whole from ``landed``. Pages that land after their batch was applied
    add what they have to it: a paper in them counts unless a newer version was
    applied with the batch or since. A page that is fetched again under its old
    name is not applied again.
    """
    touched = {r[0] for r in arrived.select("batch_id").distinct().collect() if r[0] is not None}
    if not touched:
        return []
    recorded = store.ledger().where("n_rows is not null").select("batch_id")
    older = landed.where(F.col("batch_id") < max(touched)).select("batch_id").distinct()
    waiting = {r[0] for r in older.join(recorded, "batch_id", "left_anti").collect()}
    applied = []
    for b in sorted(touched | waiting):
        pages, late = landed.where(F.col("batch_id") == b), store.has_batch(b)
        if late:
            known = store.batch_pages(b)
            if known is None:
                continue
            pages = pages.join(known, "file_name", "left_anti")
            if pages.isEmpty():
                continue
        update(store, pages, model, landed_date(pages), b, permissive=True, preprocess=preprocess,
               latest_only=True, late=late)
        applied.append(b)
    return applied


def landed_date(pages: DataFrame) -> date:
    """UTC date of the latest landing in ``pages``: the batch's run date."""
    return pages.agg(F.max(utc_date(F.col("landed_at")))).collect()[0][0] or date.today()


def start_update_stream(spark: SparkSession, store: TableStore, landing: str, model: Any,
                        checkpoint: str, max_files_per_trigger: int | None = None,
                        available_now: bool = True, source: str = "parquet",
                        preprocess: Preprocess | None = None) -> StreamingQuery:
    """Keep ``store``'s main table current as batches land. Each update
    publishes a table version, its change set and a ledger row with its
    batch id; batches the ledger records are skipped."""

    def handle(df: DataFrame, epoch: int) -> None:
        apply_micro_batch(store, df, landed_pages(spark, landing, source), model, preprocess)

    writer = stream_pages(spark, landing, max_files_per_trigger, source).writeStream.foreachBatch(handle).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def change_feed(store: TableStore) -> DataFrame:
    """The change sets of every committed batch run, tagged with the batch:
    16 paper columns, ``prediction`` and ``batch_id``. Read through the
    ledger, so each update's rows appear once even after restarts."""
    runs = store.ledger().where("n_rows is not null and location is not null")
    runs = runs.where(F.col("batch_id").isNotNull() | (F.col("kind") == LATE))
    return store.changes([r[0] for r in runs.select("location").distinct().collect()]).where("batch_id is not null")
