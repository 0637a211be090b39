"""All bronze, silver and gold tables kept up to date delivery by delivery.

A delivery brings new rows of the eight sources. Bronze tables grow by them.
Silver tables keep one row, or a set of rows, for each key, and what a key keeps
follows from what it kept before and its new rows. So only the buckets of the
delivered keys are cleaned anew. Gold tables are rebuilt for the buckets whose
silver rows they read. A company shows in all its postings, so the buckets
of these follow wherever its name or size has changed.

All tables lie in one store and change by one record per delivery: readers
see the tables after one delivery or after the next, never a mix.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from jobmart.operators import keep_first
from jobmart.plans import merge as M
from jobmart.plans import silver as S
from jobmart.plans.layers import SourceLayers, build_gold
from jobmart.schemas import SOURCE_NAMES, SOURCES
from jobmart.sources import loads
from jobmart.sources.stores import Snapshot, buckets_of

FEED = "deliveries"
JOB_TABLES = ["job_postings", "benefits", "job_skills", "job_industries"]
#: Silver tables that choose one source row for each key. The chosen row is kept as it was loaded, valid or not.
CHOSEN = {s.source: s for s in (M.POSTINGS, M.COMPANY_RECORDS, M.COMPANY_SNAPSHOTS)}
#: For each gold table the silver tables whose changes reach it through the same key, in the order of building.
GOLD_FROM = {
    "job_postings": ["job_postings"],
    "companies": ["companies"],
    "job_skills": ["job_skills", "job_postings"],
    "job_industries": ["job_industries", "job_postings"],
    "benefits": ["benefits", "job_postings"],
    "employee_counts": ["employee_counts", "companies"],
    "company_industries": ["company_industries", "companies"],
    "company_specialities": ["company_specialities", "companies"],
    "companies_full": ["companies", "employee_counts", "company_industries", "company_specialities"],
    "job_postings_full": JOB_TABLES,
}
#: Gold tables that show the name or size of a posting's company.
SHOW_COMPANY = ("job_postings", "benefits", "job_postings_full")
WAVES = [["job_postings", "companies", "job_skills", "job_industries"], ["benefits", "employee_counts", "company_industries", "company_specialities"], ["companies_full", "job_postings_full"]]


def key_of(table: str) -> str:
    return "job_id" if table in (*JOB_TABLES, "job_postings_full") else "company_id"


class DeliveredLayers(SourceLayers):
    """The layers after the latest delivery, for analyses and checks; with ``buckets`` only those of one kind of key."""

    def __init__(self, snapshot: Snapshot, key: str | None = None, buckets: list[int] | None = None):
        super().__init__(snapshot.spark, snapshot.root)
        self.snapshot, self.key, self.buckets = snapshot, key, buckets

    def _read(self, layer: str, name: str) -> DataFrame:
        return self.snapshot.read(f"{layer}/{name}", self.buckets if key_of(name) == self.key else None)

    def bronze(self, name: str) -> DataFrame:
        return self.snapshot.read(f"bronze/{name}")

    def silver(self, name: str) -> DataFrame:
        return self._read("silver", name)

    def gold(self, name: str) -> DataFrame:
        return self._read("gold", name)


def _load(snapshot: Snapshot, name: str, raw: DataFrame) -> tuple[DataFrame, dict]:
    """Add a delivery's rows to bronze and its rejects to the quarantine; returns the new rows and their accounting."""
    source, seen = SOURCES[name], Observation(f"delivered_{name}")
    parsed = loads.parse(raw, source)
    rejected = F.count_if(F.col(loads.BAD_COLUMN).isNotNull()).alias("rejected")
    new = snapshot.append(f"bronze/{name}", loads.loaded_rows(parsed.observe(seen, F.count(F.lit(1)).alias("parsed"), rejected), source))
    found = {k: int(v) for k, v in seen.get.items()}
    if found["rejected"]:
        snapshot.append("bronze/rejected_rows", loads.rejected_rows(parsed, source))
    return new, found


def _clean(snapshot: Snapshot, name: str, new: DataFrame) -> list[int]:
    """Bring silver table ``name`` up to date with new bronze rows; returns the buckets it changed."""
    key, silver, kept = key_of(name), f"silver/{name}", f"chosen/{name}"
    if name in CHOSEN:
        spec = CHOSEN[name]
        rows = spec.prepare(new)
        buckets = buckets_of(rows, spec.key, snapshot.buckets)
        if snapshot.has(kept):
            rows = rows.unionByName(snapshot.read(kept, buckets))
        snapshot.replace(kept, keep_first(rows, spec.key, spec.order).drop("_key"), spec.key, buckets, shuffle=False)
        chosen = snapshot.read(kept, buckets).selectExpr("*", f"{spec.key} AS {S.KEY}")
        snapshot.replace(silver, spec.publish(chosen), key, buckets, shuffle=False)
        return buckets
    rows = S.SILVER_BUILDERS[name](new)
    buckets = buckets_of(rows, key, snapshot.buckets)
    if snapshot.has(silver):
        rows = rows.unionByName(snapshot.read(silver, buckets)).distinct()
    snapshot.replace(silver, rows, key, buckets)
    return buckets


def _postings_of_changed_companies(before: DataFrame | None, snapshot: Snapshot, buckets: list[int]) -> list[int]:
    """Job buckets with postings of companies whose name or size isn't what it was ``before``."""
    shown = ["company_id", "name", "company_size"]
    now = snapshot.read("silver/companies", buckets).select(shown)
    if before is not None:
        before = before.select(shown)
        now = now.exceptAll(before).unionByName(before.exceptAll(now))
    postings = snapshot.read("silver/job_postings").select("job_id", "company_id")
    return buckets_of(postings.join(now.select("company_id").distinct(), "company_id", "left_semi"), "job_id", snapshot.buckets)


def apply_delivery(spark: SparkSession, root: str, sources: dict[str, DataFrame], delivery: int) -> None:
    """Bring all tables under ``root`` up to date with a delivery: raw text rows of each of the eight sources.

    Deliveries are numbered upwards. One that is in the tables already changes
    nothing; one that was stopped before its record was written starts over.
    If another process commits a delivery meanwhile, this one is worked out
    anew on top of it.
    """
    while not (snapshot := Snapshot(spark, root)).includes(FEED, delivery):
        with ThreadPoolExecutor(len(SOURCE_NAMES)) as pool:
            loaded = dict(zip(SOURCE_NAMES, pool.map(lambda n: _load(snapshot, n, sources[n]), SOURCE_NAMES), strict=True))
            companies_before = snapshot.read("silver/companies") if snapshot.has("silver/companies") else None
            changed = dict(zip(SOURCE_NAMES, pool.map(lambda n: _clean(snapshot, n, loaded[n][0]), SOURCE_NAMES), strict=True))
            reached = _postings_of_changed_companies(companies_before, snapshot, changed["companies"]) if changed["companies"] else []

            def publish(name: str) -> None:
                buckets = {b for silver in GOLD_FROM[name] for b in changed[silver]}
                buckets = sorted(buckets.union(reached) if name in SHOW_COMPANY else buckets)
                rows = build_gold(DeliveredLayers(snapshot, key_of(name), buckets), name)
                snapshot.replace(f"gold/{name}", rows, key_of(name), buckets)

            for wave in WAVES:
                list(pool.map(publish, wave))
        if snapshot.commit(FEED, delivery, {"loads": {name: found for name, (_, found) in loaded.items()}}):
            return


def deliveries(spark: SparkSession, root: str) -> DataFrame:
    """The record of deliveries: rows parsed, loaded and rejected for each delivery and source."""
    each = "map<string,struct<parsed:long,rejected:long>>"
    records = spark.read.schema(f"notes struct<batch:long,loads:{each}>").json(f"{root.rstrip('/')}/_commits/*.json")
    found = records.select(F.col("notes.batch").alias("delivery"), F.explode("notes.loads").alias("table_name", "n"))
    return found.selectExpr("delivery", "table_name", "n.parsed AS rows_parsed", "n.parsed - n.rejected AS rows_loaded", "n.rejected AS rows_rejected")
