"""Refreshes, batch upserts and streams agree with the batch definitions.

Laws checked: a refresh writes the tables its definitions describe and a
rerun gives the same tables; any cut of a source into batches, and any
replay of a batch, upserts to the clean table of all rows seen so far; a
stream over files arriving in several triggers, stopped and restarted,
ends at the batch result.
"""

from __future__ import annotations

import os
import shutil
import uuid

import pytest
from pyspark.sql import functions as F

from jobmart import jobs
from jobmart.plans import merge as M
from jobmart.plans import refresh as R
from jobmart.plans.layers import StoredLayers
from jobmart.schemas import JOB_INDUSTRIES, JOB_POSTINGS, SOURCE_NAMES
from jobmart.sources.raw import read_source
from jobmart.sources.stores import BUCKETS_CONF, Snapshot
from jobmart.sources.tables import read_table
from jobmart.streaming.accounting import stream_load_accounting
from jobmart.streaming.postings import (
    stream_clean_postings,
    stream_into_store,
    stream_postings_by_industry,
)
from tests.compare import assert_same_rows
from tests.conftest import data_dir

SMALL = "sf0.001"


def collect(df):
    return [tuple(r) for r in df.collect()]


def fresh(scratch, name):
    return os.path.join(scratch, f"{name}-{uuid.uuid4().hex[:8]}")


@pytest.fixture(scope="module")
def refreshed(spark, scratch):
    root = fresh(scratch, "refresh")
    first = collect(R.full_refresh(spark, data_dir(SMALL), root))
    return root, first


def test_refresh_writes_the_defined_tables(spark, refreshed):
    root, counts = refreshed
    assert_same_rows(counts, collect(jobs.check_volumes(spark, data_dir(SMALL))), "volumes")
    stored = StoredLayers(spark, root)
    for name in ["job_postings", "companies", "job_postings_full", "companies_full"]:
        assert_same_rows(collect(stored.gold(name)), collect(jobs.layers(spark, data_dir(SMALL)).gold(name)), name)
    report = collect(R.read_load_counts(spark, root))
    assert_same_rows(report, collect(jobs.load_report(spark, data_dir(SMALL))), "load_report")
    rejected = collect(read_table(stored.spark, root, "bronze", "rejected_rows"))
    assert_same_rows(rejected, collect(jobs.quarantine_rejected_rows(spark, data_dir(SMALL))), "rejected")


def test_refresh_rerun_gives_the_same_tables(spark, refreshed):
    root, first = refreshed
    again = collect(R.full_refresh(spark, data_dir(SMALL), root))
    assert_same_rows(again, first, "rerun")


def test_postings_refresh(spark, scratch):
    root = fresh(scratch, "named")
    counts = {(t, layer): n for t, layer, n in collect(R.postings_refresh_named(spark, data_dir(SMALL), root))}
    L = jobs.layers(spark, data_dir(SMALL))
    assert counts[("job_postings", "bronze")] == L.bronze_postings_text().count()
    assert counts[("job_postings", "silver")] == L.silver_named("job_postings").count()
    assert counts[("benefits", "gold")] == L.gold_named("benefits").count()
    assert len(counts) == 12
    for (table, layer), n in counts.items():
        assert read_table(spark, root, f"postings_{layer}", table).count() == n, (table, layer)


@pytest.mark.parametrize("n_batches", [1, 3, 7])
def test_posting_upserts_equal_the_batch_table(spark, scratch, n_batches):
    store = M.VersionStore(spark, fresh(scratch, "merge"), M.POSTINGS, buckets=8)
    raw = read_source(spark, data_dir("odd"), "job_postings")
    got = M.backfill(store, raw, n_batches)
    assert_same_rows(collect(got), collect(jobs.silver_job_postings(spark, data_dir("odd"))), "merge")


def test_each_upsert_equals_the_table_of_rows_so_far(spark, scratch):
    from jobmart.plans import silver as S
    from jobmart.sources import loads

    store = M.VersionStore(spark, fresh(scratch, "prefix"), M.POSTINGS, buckets=4)
    raw = read_source(spark, data_dir(SMALL), "job_postings")
    batches = M.row_order_batches(raw, 3)
    seen = None
    for i, batch in enumerate(batches):
        store.merge_raw(batch, i)
        seen = batch if seen is None else seen.unionByName(batch)
        expected = S.silver_job_postings(loads.load_tolerant(seen, "job_postings"))
        assert_same_rows(collect(store.table()), collect(expected), f"after batch {i}")
    store.merge_raw(batches[1], 1)
    store.merge_raw(batches[0], 99)  # an old batch arriving again under a new id
    assert_same_rows(collect(store.table()), collect(expected), "replays")


@pytest.mark.parametrize("kind", ["replace", "append", "commit"])
def test_a_stopped_upsert_loses_nothing(spark, scratch, monkeypatch, kind):
    """A stop before or after a write leaves the store as it was; the batch then merges as if nothing had happened."""
    store = M.VersionStore(spark, fresh(scratch, "stopped"), M.POSTINGS, buckets=4)
    first, second = M.row_order_batches(read_source(spark, data_dir("odd"), "job_postings"), 2)
    store.merge_raw(first, 0)
    before = collect(store.table())
    original = getattr(Snapshot, kind)
    for late in (False, True):

        def stopping(self, *args, late=late, **more):
            if late and kind != "commit":
                original(self, *args, **more)
            raise InterruptedError("stopped for the test")

        monkeypatch.setattr(Snapshot, kind, stopping)
        with pytest.raises(InterruptedError):
            store.merge_raw(second, 1)
        monkeypatch.setattr(Snapshot, kind, original)
        assert_same_rows(collect(store.table()), before, "unchanged")
    store.merge_raw(second, 1)
    expected = collect(jobs.silver_job_postings(spark, data_dir("odd")))
    assert_same_rows(collect(store.table()), expected, "merged")
    rejected = collect(jobs.quarantine_rejected_rows(spark, data_dir("odd")).where("table_name = 'job_postings'"))
    assert_same_rows([r[:4] for r in collect(store.rejected())], rejected, "rejected")


def test_a_new_progress_folder_loses_nothing(spark, scratch, arriving, monkeypatch):
    """Batches are numbered from zero again, and files that came before arrive once more."""
    landing, root = fresh(scratch, "landing"), fresh(scratch, "stream")
    for folder, parts in (("first", [0]), ("second", [1, 2])):
        monkeypatch.setattr("jobmart.streaming.postings.stream_progress_path", lambda *a, folder=folder: fresh(scratch, folder))
        _landing_with(spark, arriving, "job_postings", parts, landing)
        store = stream_clean_postings(spark, f"{landing}/job_postings", root, files_per_trigger=1)
    assert_same_rows(collect(store.table()), collect(jobs.silver_job_postings(spark, data_dir(SMALL))), "stream")


def test_a_store_keeps_the_bucket_count_it_was_written_with(spark, scratch):
    root = fresh(scratch, "buckets")
    raw = read_source(spark, data_dir(SMALL), "job_postings")
    M.VersionStore(spark, root, M.POSTINGS, buckets=4).merge_raw(raw, 0)
    spark.conf.set(BUCKETS_CONF, "16")
    try:
        assert M.VersionStore(spark, root, M.POSTINGS).buckets == 4
        assert M.VersionStore(spark, fresh(scratch, "buckets"), M.POSTINGS).buckets == 16
    finally:
        spark.conf.unset(BUCKETS_CONF)
    (written,) = os.listdir(f"{root}/chosen")
    assert sorted(d for d in os.listdir(f"{root}/chosen/{written}") if d.startswith("_bucket=")) == [f"_bucket={i}" for i in range(4)]


@pytest.mark.parametrize(
    "spec,name",
    [(M.COMPANY_RECORDS, "silver_companies"), (M.COMPANY_SNAPSHOTS, "silver_employee_counts")],
)
def test_company_upserts_equal_the_batch_tables(spark, scratch, spec, name):
    store = M.VersionStore(spark, fresh(scratch, "company"), spec, buckets=4)
    raw = read_source(spark, data_dir("odd"), spec.source)
    got = M.backfill(store, raw.orderBy(F.rand(7)), 5)
    assert_same_rows(collect(got), collect(getattr(jobs, name)(spark, data_dir("odd"))), name)


@pytest.fixture(scope="module")
def arriving(spark, scratch):
    """The small postings, industries and snapshots split into several files, as if arriving over time."""
    folder = fresh(scratch, "arriving")
    for name in ["job_postings", "job_industries", "employee_counts"]:
        raw = read_source(spark, data_dir(SMALL), name)
        for i, part in enumerate(M.row_order_batches(raw, 3)):
            part.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}/part-{i}")
    return folder


def _landing_with(spark, src_folder, name, parts, dest):
    """Drop prepared part files into the watched folder ``dest/name``, one file per part."""
    os.makedirs(f"{dest}/{name}", exist_ok=True)
    for i in parts:
        part_dir = f"{src_folder}/{name}/part-{i}"
        (data_file,) = [f for f in os.listdir(part_dir) if f.endswith(".parquet")]
        shutil.copyfile(f"{part_dir}/{data_file}", f"{dest}/{name}/batch-{i}.parquet")


def test_stream_of_postings_restarts_to_the_batch_table(spark, scratch, arriving):
    landing, root = fresh(scratch, "landing"), fresh(scratch, "stream")
    _landing_with(spark, arriving, "job_postings", [0, 1], landing)
    stream_clean_postings(spark, f"{landing}/job_postings", root, files_per_trigger=1)
    _landing_with(spark, arriving, "job_postings", [2], landing)
    store = stream_clean_postings(spark, f"{landing}/job_postings", root, files_per_trigger=1)
    assert_same_rows(collect(store.table()), collect(jobs.silver_job_postings(spark, data_dir(SMALL))), "stream")


def test_stream_of_shares_ends_at_the_batch_shares(spark, scratch, arriving):
    landing, root = fresh(scratch, "landing"), fresh(scratch, "shares")
    for name in ["job_postings", "job_industries"]:
        _landing_with(spark, arriving, name, [0, 1, 2], landing)
    got = stream_postings_by_industry(
        spark, f"{landing}/job_postings", f"{landing}/job_industries", root, files_per_trigger=1
    )
    assert_same_rows(collect(got), collect(jobs.postings_by_industry(spark, data_dir(SMALL))), "shares")


def test_stream_accounting_ends_at_the_load_report(spark, scratch):
    root = fresh(scratch, "accounting")
    paths = {n: f"{data_dir(SMALL)}/{n}[.]parquet" for n in SOURCE_NAMES}
    got = stream_load_accounting(spark, paths, root)
    expected = collect(jobs.load_report(spark, data_dir(SMALL)))
    assert_same_rows(collect(got), expected, "accounting")
    again = stream_load_accounting(spark, paths, root)
    assert_same_rows(collect(again), expected, "restart")


def test_stream_of_shares_restarts_as_files_keep_arriving(spark, scratch, arriving):
    landing, root = fresh(scratch, "landing"), fresh(scratch, "shares")
    _landing_with(spark, arriving, "job_postings", [0, 1], landing)
    _landing_with(spark, arriving, "job_industries", [0], landing)
    watched = (f"{landing}/job_postings", f"{landing}/job_industries")
    stream_postings_by_industry(spark, *watched, root, files_per_trigger=1)
    _landing_with(spark, arriving, "job_postings", [2], landing)
    _landing_with(spark, arriving, "job_industries", [1, 2], landing)
    got = stream_postings_by_industry(spark, *watched, root, files_per_trigger=1)
    assert_same_rows(collect(got), collect(jobs.postings_by_industry(spark, data_dir(SMALL))), "restart")


def _posting_rows(spark, rows):
    """Made-up postings for the test: every field text, unnamed fields NULL."""
    names = JOB_POSTINGS.raw_column_names
    base = {"title": "Analyst", "location": "Paris", "views": "3", "applies": "1"}
    full = [tuple({**base, **r}.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, JOB_POSTINGS.text_schema())


def _drop_file(df, staging, dest):
    """Write ``df`` as one Parquet file and place it in the watched folder as ``dest``."""
    df.coalesce(1).write.parquet(staging)
    (data_file,) = [f for f in os.listdir(staging) if f.endswith(".parquet")]
    os.makedirs(os.path.dirname(dest), exist_ok=True)
    shutil.copyfile(f"{staging}/{data_file}", dest)


def test_stream_of_shares_drops_pairs_of_a_job_that_turns_invalid(spark, scratch):
    landing, root = fresh(scratch, "landing"), fresh(scratch, "shares")
    pairs = spark.createDataFrame(
        [("j1", "4"), ("j2", "4"), ("j2", "9"), ("j3", "9")], JOB_INDUSTRIES.text_schema()
    )
    _drop_file(pairs, fresh(scratch, "staging"), f"{landing}/job_industries/batch-0.parquet")
    first = _posting_rows(
        spark,
        [
            {"job_id": "j1", "listed_time": "1", "min_salary": "10", "max_salary": "20"},
            {"job_id": "j2", "listed_time": "1"},
            {"job_id": "j3", "listed_time": "1"},
        ],
    )
    _drop_file(first, fresh(scratch, "staging"), f"{landing}/job_postings/batch-0.parquet")
    watched = (f"{landing}/job_postings", f"{landing}/job_industries")
    before = collect(stream_postings_by_industry(spark, *watched, root))
    assert sorted(before) == [("4", 2, 50.0), ("9", 2, 50.0)]
    # A newer version of j1 whose minimum salary exceeds its maximum removes j1.
    later = _posting_rows(spark, [{"job_id": "j1", "listed_time": "2", "min_salary": "30", "max_salary": "20"}])
    _drop_file(later, fresh(scratch, "staging"), f"{landing}/job_postings/batch-1.parquet")
    after = collect(stream_postings_by_industry(spark, *watched, root))
    assert sorted(after) == [("4", 1, 33.33), ("9", 2, 66.67)]


def test_stream_of_snapshots_restarts_to_the_batch_table(spark, scratch, arriving):
    landing, root = fresh(scratch, "landing"), fresh(scratch, "snapshots")
    _landing_with(spark, arriving, "employee_counts", [2], landing)
    stream_into_store(spark, f"{landing}/employee_counts", root, M.COMPANY_SNAPSHOTS, files_per_trigger=1)
    _landing_with(spark, arriving, "employee_counts", [0, 1], landing)
    store = stream_into_store(
        spark, f"{landing}/employee_counts", root, M.COMPANY_SNAPSHOTS, files_per_trigger=1
    )
    expected = collect(jobs.silver_employee_counts(spark, data_dir(SMALL)))
    assert_same_rows(collect(store.table()), expected, "snapshots")


def test_cutting_into_batches_leaves_rows_where_they_are_read(spark, scratch):
    path = fresh(scratch, "rows")
    spark.range(100, numPartitions=4).write.parquet(path)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as for sources whose size Spark takes for large
    try:
        batches = M.row_order_batches(spark.read.parquet(path), 3)
        assert all("BroadcastHashJoin" in b._jdf.queryExecution().executedPlan().toString() for b in batches)
        assert sorted(r.id for b in batches for r in b.collect()) == list(range(100))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_merged_rows_are_shuffled_once(spark, scratch, monkeypatch):
    plans, write = [], type(spark.range(1)).write
    monkeypatch.setattr(type(spark.range(1)), "write", property(lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or write.fget(df)))
    store = M.VersionStore(spark, fresh(scratch, "once"), M.POSTINGS)
    for batch in range(2):
        store.merge(jobs.layers(spark, data_dir(SMALL)).bronze("job_postings"), batch)
    assert len(plans) == 2 and all("Window" in p and p.count("Exchange ") == 1 for p in plans)
