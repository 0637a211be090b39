"""Deliveries bring every table to what a full refresh over all rows so far gives."""

from __future__ import annotations

import os
import uuid

import pytest

from jobmart import jobs
from jobmart.plans import incremental as I
from jobmart.plans import quality as Q
from jobmart.plans.layers import GOLD_NAMES, SourceLayers
from jobmart.plans.merge import row_order_batches
from jobmart.schemas import SOURCE_NAMES
from jobmart.sources import stores
from jobmart.sources.raw import read_source
from jobmart.sources.stores import Snapshot
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def collect(df):
    return [tuple(r) for r in df.collect()]


def write_first(deliveries, upto, folder):
    """The rows of the first deliveries, as if they had come at once."""
    for name in SOURCE_NAMES:
        Q.union_all([d[name] for d in deliveries[:upto]]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def same_tables(snapshot, layers):
    delivered = I.DeliveredLayers(snapshot)
    for name in SOURCE_NAMES:
        assert_same_rows(collect(delivered.bronze(name)), collect(layers.bronze(name)), f"bronze {name}")
        assert_same_rows(collect(delivered.silver(name)), collect(layers.silver(name)), f"silver {name}")
    for name in GOLD_NAMES:
        assert_same_rows(collect(delivered.gold(name)), collect(layers.gold(name)), f"gold {name}")


@pytest.fixture
def root(scratch):
    return os.path.join(scratch, f"delivered-{uuid.uuid4().hex[:8]}")


def test_every_delivery_equals_a_full_refresh(spark, scratch, root):
    cut = {n: row_order_batches(read_source(spark, data_dir("odd"), n), 3) for n in SOURCE_NAMES}
    # Companies come last first, so that postings are there before their company and lose an older record of it.
    cut["companies"].reverse()
    deliveries = [{n: parts[i] for n, parts in cut.items()} for i in range(3)]
    deliveries[1]["benefits"] = deliveries[1]["benefits"].limit(0)
    for i, delivery in enumerate(deliveries):
        I.apply_delivery(spark, root, delivery, i)
        expected = write_first(deliveries, i + 1, f"{root}-upto-{i}")
        same_tables(Snapshot(spark, root), SourceLayers(spark, expected))
    number = Snapshot(spark, root).number
    I.apply_delivery(spark, root, deliveries[1], 1)
    assert Snapshot(spark, root).number == number == 3
    accounts = {(r.delivery, r.table_name): tuple(r)[2:] for r in I.deliveries(spark, root).collect()}
    assert len(accounts) == 24
    for name, parsed, loaded, rejected in collect(jobs.load_report(spark, expected)):
        assert [sum(accounts[i, name][k] for i in range(3)) for k in range(3)] == [parsed, loaded, rejected]


def test_a_stop_before_any_write_changes_nothing(spark, root, monkeypatch):
    """Every write of a delivery fails once; after that the delivery goes through and nothing is doubled."""
    first, second = ({n: parts[i] for n, parts in {n: row_order_batches(read_source(spark, data_dir("odd"), n), 2) for n in SOURCE_NAMES}.items()} for i in range(2))
    I.apply_delivery(spark, root, first, 0)
    before = collect(Q.check_volumes(I.DeliveredLayers(Snapshot(spark, root))))

    for kind, fails_at in [("append", 3), ("replace", 2), ("replace", 15), ("replace", 21), ("commit", 1)]:
        calls, original = [], getattr(stores.Snapshot, kind)

        def stopping(self, *args, calls=calls, fails_at=fails_at, original=original, **more):
            calls.append(1)
            if len(calls) == fails_at:
                raise InterruptedError("stopped for the test")
            return original(self, *args, **more)

        monkeypatch.setattr(stores.Snapshot, kind, stopping)
        with pytest.raises(InterruptedError):
            I.apply_delivery(spark, root, second, 1)
        monkeypatch.setattr(stores.Snapshot, kind, original)
        assert_same_rows(collect(Q.check_volumes(I.DeliveredLayers(Snapshot(spark, root)))), before, "unchanged")
    I.apply_delivery(spark, root, second, 1)
    same_tables(Snapshot(spark, root), SourceLayers(spark, data_dir("odd")))


def test_two_processes_that_deliver_at_once(spark, root, monkeypatch):
    """The second delivery is committed while the first is being worked out."""
    cut = {n: row_order_batches(read_source(spark, data_dir("sf0.001"), n), 2) for n in SOURCE_NAMES}
    deliveries = [{n: parts[i] for n, parts in cut.items()} for i in range(2)]
    I.apply_delivery(spark, root, {n: df.limit(0) for n, df in deliveries[0].items()}, 0)
    commit, between = stores.Snapshot.commit, []

    def interrupted(self, feed, batch, notes=None):
        if batch == 2 and not between:
            between.append(1)
            I.apply_delivery(spark, root, deliveries[0], 1)
        return commit(self, feed, batch, notes)

    monkeypatch.setattr(stores.Snapshot, "commit", interrupted)
    I.apply_delivery(spark, root, deliveries[1], 2)
    same_tables(Snapshot(spark, root), SourceLayers(spark, data_dir("sf0.001")))


def test_postings_are_shuffled_once_on_their_way_to_silver(spark, tmp_path, monkeypatch):
    shuffled, replace = {}, Snapshot.replace
    monkeypatch.setattr(Snapshot, "replace", lambda self, table, *a, shuffle=True: shuffled.update({table: shuffle}) or replace(self, table, *a, shuffle=shuffle))
    snapshot = Snapshot(spark, f"{tmp_path}/store")
    I._clean(snapshot, "job_postings", SourceLayers(spark, data_dir("sf0.001")).bronze("job_postings"))
    assert shuffled == {"chosen/job_postings": False, "silver/job_postings": False}
    assert_same_rows(collect(snapshot.read("silver/job_postings")), collect(SourceLayers(spark, data_dir("sf0.001")).silver("job_postings")), "silver")
