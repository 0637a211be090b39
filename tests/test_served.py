"""Queries served from refreshed warehouse tables equal their reference definitions.

After a refresh has built the layers from a folder of sources, the jobs
read the written tables instead of recomputing them; a change to any
source file sends them back to the sources.
"""

from __future__ import annotations

import os
import shutil

import pytest

from jobmart import jobs
from jobmart.plans import refresh as R
from jobmart.plans.layers import SourceLayers, StoredLayers
from jobmart.plans.reference_sql import reference_names, reference_sql
from jobmart.sources.tables import ROOT_CONF
from tests.compare import assert_same_rows
from tests.conftest import SOURCE_TABLES, data_dir, duckdb_over

FOLDER = "odd"


@pytest.fixture(scope="module")
def served(spark, scratch):
    root = os.path.join(scratch, "served-warehouse")
    spark.conf.set(ROOT_CONF, root)
    jobs.full_refresh(spark, data_dir(FOLDER)).collect()
    jobs.postings_refresh_named(spark, data_dir(FOLDER)).collect()
    yield duckdb_over(data_dir(FOLDER))
    spark.conf.unset(ROOT_CONF)


def test_layers_come_from_the_warehouse(spark, served):
    L = jobs.layers(spark, data_dir(FOLDER))
    assert isinstance(L, StoredLayers) and L.named is None


@pytest.mark.parametrize("name", reference_names())
def test_served_query_matches_reference(spark, served, name):
    df = getattr(jobs, name)(spark, data_dir(FOLDER))
    expected = served.sql(reference_sql(name))
    assert df.columns == list(expected.columns)
    assert_same_rows([tuple(r) for r in df.collect()], expected.fetchall(), name)


def test_changed_sources_are_not_served(spark, served, scratch):
    copy = os.path.join(scratch, "odd-copy")
    for t in SOURCE_TABLES:
        os.makedirs(copy, exist_ok=True)
        shutil.copyfile(f"{data_dir(FOLDER)}/{t}.parquet", f"{copy}/{t}.parquet")
    assert type(jobs.layers(spark, copy)) is SourceLayers


def test_a_single_table_from_other_sources_stops_serving(spark, scratch):
    root = os.path.join(scratch, "mixed-warehouse")
    copy = os.path.join(scratch, "small-copy")
    os.makedirs(copy, exist_ok=True)
    for t in SOURCE_TABLES:
        shutil.copyfile(f"{data_dir('sf0.001')}/{t}.parquet", f"{copy}/{t}.parquet")
    previous = spark.conf.get(ROOT_CONF, None)
    spark.conf.set(ROOT_CONF, root)
    try:
        jobs.full_refresh(spark, data_dir("sf0.001")).collect()
        assert isinstance(jobs.layers(spark, data_dir("sf0.001")), StoredLayers)
        stored = jobs.gold_companies(spark, data_dir("sf0.001")).count()
        assert isinstance(jobs.layers(spark, data_dir("sf0.001")), StoredLayers)
        written = jobs.gold_companies(spark, copy)
        assert written.count() == stored
        assert type(jobs.layers(spark, data_dir("sf0.001"))) is SourceLayers
    finally:
        if previous is None:
            spark.conf.unset(ROOT_CONF)
        else:
            spark.conf.set(ROOT_CONF, previous)


def test_table_jobs_write_their_tables_when_nothing_is_served(spark, scratch):
    root = os.path.join(scratch, "single-tables")
    previous = spark.conf.get(ROOT_CONF, None)
    spark.conf.set(ROOT_CONF, root)
    try:
        folder = data_dir("sf0.001")
        loaded = jobs.load_benefits(spark, folder)
        assert os.path.isdir(os.path.join(root, "bronze", "benefits"))
        report = {r["table_name"]: tuple(r) for r in jobs.load_report(spark, folder).collect()}
        assert [tuple(r) for r in R.read_load_counts(spark, root).collect()] == [report["benefits"]]
        assert report["benefits"][2] == loaded.count()
        jobs.load_companies(spark, folder)
        assert sorted(r["table_name"] for r in R.read_load_counts(spark, root).collect()) == ["benefits", "companies"]
        quality = jobs.quality_report(spark, folder)
        assert os.path.isdir(os.path.join(root, "checks", "quality_report"))
        assert quality.count() == 28
    finally:
        if previous is None:
            spark.conf.unset(ROOT_CONF)
        else:
            spark.conf.set(ROOT_CONF, previous)
