"""Incremental upserts of the clean tables, batch by batch, instead of rebuilds.

A ``VersionStore`` keeps, per key, the one source row the clean table is
built from (for postings: the latest version, valid or not, so that a late
older version can never bring back a job whose latest version is invalid).
A batch reads and rewrites only the hash buckets that its keys fall in, as new
files; one record then names them together with the batch (see
``sources.stores``). The clean table is a projection of the store.

Because the choice per key is a total order over rows, merging is
associative, commutative and idempotent: any cut of the input into batches,
and any replay of a batch, yields the clean table of all rows seen. A batch
that is in the store is skipped outright when replayed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobmart.operators import keep_first
from jobmart.plans import silver as S
from jobmart.schemas import COMPANIES, JOB_POSTINGS, SOURCES
from jobmart.sources import loads
from jobmart.sources.stores import Snapshot, bucket_count, buckets_of

@dataclass(frozen=True)
class StoreSpec:
    """How one clean table is chosen from its source rows."""

    source: str
    key: str  # SQL expression of the key
    order: list[str]  # SQL sort items making the choice total
    prepare: Callable[[DataFrame], DataFrame]  # rows eligible to be chosen
    publish: Callable[[DataFrame], DataFrame]  # chosen rows (with _key) -> clean rows
    bucket_key: str | None = None  # SQL expression rows are bucketed by; the key if None


POSTINGS = StoreSpec(
    source="job_postings",
    key="trim(job_id)",
    order=[S.desc("listed_time")]
    + [S.asc(n) for n, _ in JOB_POSTINGS.columns if n not in ("job_id", "listed_time")]
    + [S.asc("job_id")],
    prepare=lambda b: b.filter(S.all_non_blank(["job_id", "title", "location"])),
    publish=S.postings_from_versions,
)

COMPANY_RECORDS = StoreSpec(
    source="companies",
    key="trim(company_id)",
    order=[S.asc(n) for n, _ in COMPANIES.columns if n != "company_id"] + [S.asc("company_id")],
    prepare=lambda b: b.filter(S.all_non_blank(["company_id", "name"])),
    publish=S.companies_from_records,
)

COMPANY_SNAPSHOTS = StoreSpec(
    source="employee_counts",
    key="trim(company_id)",
    order=[S.desc("time_recorded"), S.asc("company_id"), S.asc("employee_count"), S.asc("follower_count")],
    prepare=S.valid_snapshots,
    publish=S.snapshots_output,
)


class VersionStore:
    """One chosen source row per key, kept under ``root`` and updated per batch.

    The number of key buckets bounds how much one batch rewrites. It is
    ``buckets`` if given, else the session's ``jobmart.upsert.buckets``; a store
    keeps the number it was first written with, so reopening it never deals
    keys anew.
    """

    def __init__(self, spark: SparkSession, root: str, spec: StoreSpec, buckets: int | None = None):
        self.spark, self.root, self.spec = spark, root.rstrip("/"), spec
        self.columns = SOURCES[spec.source].names
        self.buckets = bucket_count(spark, self.root, buckets)

    def snapshot(self) -> Snapshot:
        return Snapshot(self.spark, self.root, self.buckets)

    def merge_raw(self, raw: DataFrame, batch_id: int, feed: str = "batches") -> None:
        """Load a batch of raw text rows, quarantine its rejects and merge the rest."""
        source = SOURCES[self.spec.source]
        parsed = loads.parse(raw, source)
        self.merge(loads.loaded_rows(parsed, source), batch_id, loads.rejected_rows(parsed, source), feed)

    def merge(self, batch: DataFrame, batch_id: int, rejected: DataFrame | None = None, feed: str = "batches") -> None:
        """Merge a batch of bronze rows; a batch that the store includes changes nothing.

        The batches of a ``feed`` have to be numbered upwards. If another process
        changes the store meanwhile, the batch is merged into what it left.
        """
        by = self.spec.bucket_key or self.spec.key
        while not (snapshot := self.snapshot()).includes(feed, batch_id):
            rows = self.spec.prepare(batch).select(*self.columns)
            touched = buckets_of(rows, by, self.buckets)
            if snapshot.has("chosen"):
                rows = rows.unionByName(snapshot.read("chosen", touched))
            snapshot.replace("chosen", keep_first(rows, self.spec.key, self.spec.order).drop("_key"), by, touched, shuffle=False)
            if rejected is not None and not rejected.isEmpty():
                snapshot.append("rejected", rejected.withColumn("batch_id", F.lit(batch_id).cast("long")))
            if snapshot.commit(feed, batch_id):
                return

    def table(self, buckets: list[int] | None = None) -> DataFrame:
        """The clean table, or the given buckets of it: the chosen rows, validated and normalised."""
        snapshot = self.snapshot()
        if snapshot.has("chosen"):
            chosen = snapshot.read("chosen", buckets)
        else:
            chosen = self.spark.createDataFrame([], SOURCES[self.spec.source].spark_schema())
        return self.spec.publish(chosen.selectExpr("*", f"{self.spec.key} AS {S.KEY}"))

    def rejected(self) -> DataFrame:
        """Rows of all batches that didn't load, with the first field that failed."""
        snapshot = self.snapshot()
        if snapshot.has("rejected"):
            return snapshot.read("rejected")
        return self.spark.createDataFrame([], "table_name string, record_id string, bad_column string, bad_value string, batch_id long")


def row_order_batches(raw: DataFrame, n: int) -> list[DataFrame]:
    """Cut a table read from files into ``n`` consecutive batches of equal size, in row order (for backfills).

    A row's place is its number in its file after all rows of the files before.
    That doesn't depend on how Spark packs files into tasks, so batches read at
    different times, on more or fewer cores, never overlap or leave rows out.
    Only the files' numbers of rows are sent around; the rows stay where they are read.
    """
    placed = raw.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_index"))
    files = placed.groupBy("_file").agg((F.max("_index") + 1).alias("_rows"))
    before = F.sum("_rows").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1))
    total = F.sum("_rows").over(Window.partitionBy())
    starts = files.select("_file", F.coalesce(before, F.lit(0)).alias("_before"), total.alias("_total"))
    batch = F.floor((F.col("_before") + F.col("_index")) * n / F.col("_total"))
    numbered = placed.join(F.broadcast(starts), "_file").withColumn("_batch", batch)
    return [numbered.filter(F.col("_batch") == i).select(raw.columns) for i in range(n)]


def backfill(store: VersionStore, raw: DataFrame, n_batches: int = 4) -> DataFrame:
    """Merge a whole source into ``store`` as ``n_batches`` consecutive batches."""
    for i, batch in enumerate(row_order_batches(raw, n_batches)):
        store.merge_raw(batch, i)
    return store.table()
