"""A versioned Parquet store for the main table, driven by a run ledger.

Layout under ``root`` (any path Spark can write: HDFS, object store, local)::

    ledger/                                 one Parquet row per published run
    v<version>-<attempt>/papers/_range=<k>  rows written by that run, per id range
    v<version>-<attempt>/manifest           (range, path, n_rows) of every range
                                            folder making up that version
    v<version>-<attempt>/changes            its change set (relevant arrivals),
                                            with the batch of every row
    v<version>-<attempt>/...                other side tables of the run

A run writes its files into a fresh attempt folder, then appends its ledger
row; the ledger row is the commit point. A run that fails before that row
leaves the previous version and ledger in force, and its folder is simply
never referenced. Nothing is overwritten in place, so a job may read the
current table while writing the next one.

The table is stored in ranges of ``RANGE_WIDTH`` paper ids (NULL ids form a
range of their own). A version is the set of range folders its manifest
names, which may come from earlier versions: an update rewrites only the
ranges its arrivals fall in and reuses the rest by reference. New papers and
revisions cluster in recent id ranges, so a daily update rewrites a small
part of the table instead of all of it. Nothing is ever deleted.

Ledger columns: ``version, kind, as_of, batch_id, n_rows, location``. A row
with NULL ``n_rows`` is a failed run. ``batch_id`` names the landed batch a
setup or update applied; late pages of a batch and maintenance runs (removals,
re-scoring) leave it NULL, so the last *fetch* (see :func:`last_run`) only counts batch runs.
"""

from __future__ import annotations

import uuid
from datetime import date, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from litscreen.schemas import LEDGER_SCHEMA, MAIN_COLUMNS, MAIN_SCHEMA

STORE_LEDGER_SCHEMA = T.StructType(LEDGER_SCHEMA.fields + [T.StructField("location", T.StringType())])
MANIFEST_SCHEMA = T.StructType(
    [T.StructField("range", T.LongType()), T.StructField("path", T.StringType()),
     T.StructField("n_rows", T.LongType())]
)
#: Newest version of each paper that a run applied, kept in its side table.
VERSIONS_SCHEMA = [("batch_id", "long"), ("modified_date", "date"), ("file_name", "string"), ("position", "int")]
#: Kind of a run that applied pages which landed after their batch.
LATE = "late pages"
CHANGES_SCHEMA = T.StructType(MAIN_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])
_RANGED_SCHEMA = T.StructType(MAIN_SCHEMA.fields + [T.StructField("_range", T.LongType())])

# Paper ids per stored range, and the range that holds rows with a NULL id.
RANGE_WIDTH = 1_000_000
NULL_RANGE = -(1 << 40)


def id_range(pmid: Column) -> Column:
    """The stored range of a paper id."""
    return F.coalesce(F.floor(pmid.cast("double") / F.lit(RANGE_WIDTH)).cast("long"), F.lit(NULL_RANGE))


class NoCurrentTable(RuntimeError):
    """The ledger records no successful run."""


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def ledger_path(self) -> str:
        return f"{self.root}/ledger"

    def ledger(self) -> DataFrame:
        """All ledger rows (empty, with the ledger schema, for a new store)."""
        try:
            return self.spark.read.schema(STORE_LEDGER_SCHEMA).parquet(self.ledger_path)
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return self.spark.createDataFrame([], STORE_LEDGER_SCHEMA)
            raise

    def _head(self) -> dict | None:
        """Newest successful ledger row, collected (the ledger is one row per
        run, and only one row comes back)."""
        rows = (
            self.ledger()
            .where(F.col("n_rows").isNotNull() & F.col("location").isNotNull())
            .orderBy(F.col("version").desc())
            .limit(1)
            .collect()
        )
        return rows[0].asDict() if rows else None

    def next_version(self) -> int:
        row = self.ledger().agg(F.max("version").alias("v")).collect()[0]
        return int(row["v"] or 0) + 1

    def _manifest(self, location: str) -> list:
        """Range folders of a version (one row per folder; the number of id
        ranges is small, so they are collected)."""
        return self.spark.read.schema(MANIFEST_SCHEMA).parquet(f"{location}/manifest").collect()

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], MAIN_SCHEMA)
        return self.spark.read.schema(MAIN_SCHEMA).parquet(*paths)

    def current(self, ranges: list[int] | None = None) -> DataFrame:
        """The main table of the newest successful run; with ``ranges``, only
        the rows stored in those id ranges (only their files are read)."""
        head = self._head()
        if head is None:
            raise NoCurrentTable(f"no published table under {self.root}")
        wanted = None if ranges is None else set(ranges)
        paths = [r["path"] for r in self._manifest(head["location"]) if wanted is None or r["range"] in wanted]
        return self._read(paths)

    def current_changes(self) -> DataFrame:
        head = self._head()
        if head is None:
            raise NoCurrentTable(f"no published table under {self.root}")
        changes = self.changes([head["location"]])
        if head["kind"] != LATE:
            changes = changes.where(F.col("batch_id").eqNullSafe(F.lit(head["batch_id"])))
        return changes.drop("batch_id")

    def changes(self, locations: list[str]) -> DataFrame:
        """Change sets of the runs at ``locations``: main-table columns and
        ``batch_id``."""
        if not locations:
            return self.spark.createDataFrame([], CHANGES_SCHEMA)
        return self.spark.read.schema(CHANGES_SCHEMA).parquet(*[f"{loc}/changes" for loc in locations])

    def report(self) -> DataFrame:
        """What the newest run reported: ``rows_removed`` of a removal,
        ``rows_repaired`` and ``rows_without_id`` of a repair of ids."""
        return self.spark.read.parquet(f"{self._head()['location']}/report")

    def has_batch(self, batch_id: int) -> bool:
        """Whether a successful run already applied ``batch_id``."""
        hit = (
            self.ledger()
            .where((F.col("batch_id") == F.lit(batch_id)) & F.col("n_rows").isNotNull())
            .limit(1)
            .collect()
        )
        return bool(hit)

    def batch_pages(self, batch_id: int) -> DataFrame | None:
        """File names of the pages that runs of ``batch_id`` applied; None when
        the ledger has the batch from elsewhere, without its pages."""
        done = self.ledger().where(F.col("n_rows").isNotNull())
        runs = done.where((F.col("batch_id") == F.lit(batch_id)) | (F.col("kind") == LATE)).collect()
        if any(r["location"] is None for r in runs):
            return None
        paths = [f"{r['location']}/pages" for r in runs]
        if not paths:
            return self.spark.createDataFrame([], "file_name string")
        try:
            pages = self.spark.read.schema("batch_id long, file_name string").parquet(*paths)
        except AnalysisException as exc:
            if exc.getCondition() == "PATH_NOT_FOUND":  # an adopted version
                return None
            raise
        return pages.where(F.col("batch_id") == F.lit(batch_id)).select("file_name").distinct()

    def versions(self) -> DataFrame:
        """``pmid, batch_id, modified_date, file_name, position`` of the newest
        version of each paper in every run that applied pages."""
        runs = self.ledger().where(F.col("n_rows").isNotNull() & F.col("location").isNotNull())
        applied = runs.where(F.col("batch_id").isNotNull() | (F.col("kind") == LATE)).select("location").distinct().collect()
        schema = "pmid int, " + ", ".join(f"{name} {kind}" for name, kind in VERSIONS_SCHEMA)
        if not applied:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{r['location']}/versions" for r in applied])

    def new_attempt(self, version: int) -> str:
        return f"{self.root}/v{version}-{uuid.uuid4().hex[:12]}"

    def publish(
        self,
        table: DataFrame,
        kind: str,
        as_of: date,
        batch_id: int | None = None,
        changes: DataFrame | None = None,
        side_tables: dict[str, DataFrame] | None = None,
        attempt: str | None = None,
        version: int | None = None,
        folded: list[tuple[str, date, int]] | None = None,
        replaces: list[int] | None = None,
    ) -> int:
        """Write ``table`` (and its change set and side tables) as a new
        version, then append the ledger row that makes it current. Returns the
        version; the row count recorded in the ledger is read from the written
        files' metadata. ``folded`` lists further (kind, as_of, batch_id) runs
        the same table already reflects; their rows take the next versions and
        are appended in the same write, and ``changes`` must then name the
        ``batch_id`` of every row. With ``replaces``, ``table`` holds only
        the new rows of those id ranges (and rows to add to the NULL range);
        every other range is carried over from the current version."""
        version = version or self.next_version()
        attempt = attempt or self.new_attempt(version)
        if side_tables:
            for name, df in side_tables.items():
                df.write.mode("errorifexists").parquet(f"{attempt}/{name}")
        if changes is not None:
            batch = F.lit(batch_id) if folded is None else F.col("batch_id")
            changes.select(*MAIN_COLUMNS, batch.cast("long").alias("batch_id")).write.mode("errorifexists").parquet(
                f"{attempt}/changes"
            )
        manifest = self._write_ranges(table, attempt)
        if replaces is not None:
            head = self._head()
            kept = [] if head is None else [
                (r["range"], r["path"], r["n_rows"]) for r in self._manifest(head["location"])
                if r["range"] not in set(replaces)
            ]
            manifest = kept + manifest
        self.spark.createDataFrame(manifest, MANIFEST_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(
            f"{attempt}/manifest"
        )
        n_rows = sum(int(m[2]) for m in manifest)
        rows = [(version, kind, as_of, None if kind == LATE else batch_id, n_rows, attempt)]
        for i, (k, when, b) in enumerate(folded or [], start=1):
            rows.append((version + i, k, when, b, n_rows, attempt))
        self._append_rows(rows)
        return rows[-1][0]

    def _write_ranges(self, table: DataFrame, attempt: str) -> list[tuple[int, str, int]]:
        """Write rows partitioned by id range; returns their manifest rows,
        with counts read from the written files."""
        out = f"{attempt}/papers"
        ranged = table.select(*MAIN_COLUMNS).withColumn("_range", id_range(F.col("pmid")))
        # Range-partition by (range, id, row hash) so that each task holds a
        # contiguous span of ranges (few files per range, ids sorted for Parquet
        # min/max skipping) and a hot id or the NULL range spreads over tasks.
        ranged = ranged.repartitionByRange(
            F.col("_range"), F.col("pmid"), F.xxhash64(*[F.col(c) for c in MAIN_COLUMNS])
        ).sortWithinPartitions("_range", "pmid")
        ranged.write.mode("errorifexists").partitionBy("_range").parquet(out)
        counts = self.spark.read.schema(_RANGED_SCHEMA).parquet(out).groupBy("_range").count().collect()
        return sorted((int(r["_range"]), f"{out}/_range={int(r['_range'])}", int(r["count"])) for r in counts)

    def append_ledger(self, version: int, kind: str, as_of: date, batch_id: int | None,
                      n_rows: int | None, location: str | None) -> None:
        self._append_rows([(version, kind, as_of, batch_id, n_rows, location)])

    def _append_rows(self, rows: list[tuple]) -> None:
        """One append (one file): the rows become visible together."""
        self.spark.createDataFrame(rows, STORE_LEDGER_SCHEMA).coalesce(1).write.mode("append").parquet(
            self.ledger_path
        )

    def adopt(self, table: DataFrame, ledger: DataFrame) -> int:
        """Start a store from an existing main table and its run history: the
        history's rows are kept and ``table`` becomes the newest successful
        version. Returns that version."""
        hist = ledger.select(*[F.col(f.name).cast(f.dataType) for f in LEDGER_SCHEMA.fields])
        newest = (
            hist.where(F.col("n_rows").isNotNull()).orderBy(F.col("version").desc()).limit(1).collect()
        )
        if not newest:
            raise NoCurrentTable("the run history records no successful run")
        version = int(newest[0]["version"])
        attempt = self.new_attempt(version)
        manifest = self._write_ranges(table, attempt)
        self.spark.createDataFrame(manifest, MANIFEST_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(
            f"{attempt}/manifest"
        )
        table.limit(0).select(*MAIN_COLUMNS).write.mode("errorifexists").parquet(f"{attempt}/changes")
        none = [F.lit(None).cast(kind).alias(name) for name, kind in VERSIONS_SCHEMA]
        table.limit(0).select("pmid", *none).write.mode("errorifexists").parquet(f"{attempt}/versions")
        loc = F.when(F.col("version") == F.lit(version), F.lit(attempt)).cast("string")
        hist.withColumn("location", loc).coalesce(1).write.mode("append").parquet(self.ledger_path)
        return version


def last_run(ledger: DataFrame) -> DataFrame:
    """The newest ledger row with a batch id (``version, as_of, batch_id``);
    no row when there is none. Failed runs (NULL batch id) are ignored; a
    batch recorded twice does not matter."""
    best = ledger.where(F.col("batch_id").isNotNull()).agg(
        F.max_by(F.struct("version", "as_of", "batch_id"), "version").alias("r")
    )
    return best.where(F.col("r").isNotNull()).select("r.version", "r.as_of", "r.batch_id")


WINDOW_SCHEMA = "last_run date, as_of date, days int, window_start date, window_end date"


class RunTooSoon(RuntimeError):
    """There is no last run, or it is less than one day before the run date."""


def lookback_window(ledger: DataFrame, as_of: date) -> DataFrame:
    """One row: ``last_run, as_of, days, window_start, window_end``, where
    ``days = (as_of - last_run) + 1`` (one day of overlap) and the window is
    ``as_of - days`` to ``as_of``. Fails at once with :class:`RunTooSoon` when
    there is no last run or it is less than one day before ``as_of``."""
    newest = last_run(ledger).collect()
    if not newest:
        raise RunTooSoon("no last run in the run ledger")
    last = newest[0]["as_of"]
    days = (as_of - last).days + 1
    if days < 2:
        raise RunTooSoon(f"last run {last} is less than one day before {as_of}")
    row = (last, as_of, days, as_of - timedelta(days=days), as_of)
    return ledger.sparkSession.createDataFrame([row], WINDOW_SCHEMA)


def resolve_window(ledger: DataFrame, as_of: date) -> tuple[date, date, int]:
    """Start, end and days of the look-back window. Fails before any write
    when the run is too soon or there is no last run."""
    row = lookback_window(ledger, as_of).first()
    return row["window_start"], row["window_end"], row["days"]
