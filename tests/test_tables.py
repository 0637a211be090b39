"""Table jobs rebuild what they return, checks count what is stored, and upserts resume."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from jobmart import jobs
from jobmart.functions import id_format, mean_half_up, repair_id, sql_convert, sum_money
from jobmart.plans import merge as M
from jobmart.plans import refresh as R
from jobmart.plans.layers import StoredLayers
from jobmart.sources import raw
from jobmart.sources.tables import ROOT_CONF, read_manifest, read_table, rewrite_table, write_manifest, write_table
from tests.compare import assert_same_rows
from tests.conftest import data_dir

SMALL = "sf0.001"


@pytest.fixture(scope="module")
def root(spark, scratch):
    root = os.path.join(scratch, "tables-warehouse")
    spark.conf.set(ROOT_CONF, root)
    jobs.full_refresh(spark, data_dir(SMALL)).collect()
    yield root
    spark.conf.unset(ROOT_CONF)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_line_breaks_are_not_part_of_numbers(spark):
    values = ["3", "3.0", "3\n", "3\r", "1003.0\n", "\n3"]  # made up for the test
    df = spark.createDataFrame([(v,) for v in values], "x string")
    for kind in ("bigint", "double", "boolean"):
        assert [r[0] is None for r in df.selectExpr(sql_convert("x", kind)).collect()] == [False, False, True, True, True, True]
    assert rows(df.select(repair_id("x"))) == [("3",), ("3",), (None,), (None,), (None,), (None,)]
    assert [r[0] for r in df.select(id_format("x")).collect()] == ["integer", "float_integer", *["other"] * 4]


def test_a_damaged_table_is_noticed_and_repaired(spark, root):
    folder = data_dir(SMALL)
    before = read_table(spark, root, "gold", "companies").count()
    write_table(read_table(spark, root, "gold", "companies").limit(1), root, "gold", "companies")
    counted = {(r["table_name"], r["layer"]): r["row_count"] for r in jobs.check_volumes(spark, folder).collect()}
    assert counted["companies", "gold"] == 1
    assert jobs.gold_companies(spark, folder).count() == before
    assert read_table(spark, root, "gold", "companies").count() == before
    assert isinstance(jobs.layers(spark, folder), StoredLayers)


def test_writers_and_readers_at_once(spark, scratch):
    """Every reader gets one whole version, and what it got first stays readable to the end."""
    folder = os.path.join(scratch, "contended")
    write_table(spark.range(50).selectExpr("id", "0 AS writer"), folder, "silver", "shared")
    first = read_table(spark, folder, "silver", "shared")

    def work(i: int) -> None:
        for n in range(3):
            if i % 2:
                path = write_table(spark.range(50 + i).selectExpr("id", f"{i} AS writer"), folder, "silver", "shared")
                assert spark.read.parquet(path).where(f"writer = {i}").count() == 50 + i
            else:
                (found,) = read_table(spark, folder, "silver", "shared").groupBy("writer").count().collect()
                assert found["count"] == 50 + found["writer"]

    with ThreadPoolExecutor(16) as pool:
        list(pool.map(work, range(16)))
    assert first.count() == 50
    assert len(os.listdir(f"{folder}/silver/shared/_versions")) == 1 + 8 * 3


def test_changes_of_a_table_at_once_all_count(spark, scratch):
    folder = os.path.join(scratch, "changed")

    def add(i: int) -> None:
        row = spark.createDataFrame([(i,)], "i int")
        rewrite_table(spark, folder, "checks", "list", lambda old: row if old is None else old.unionByName(row).coalesce(1))

    with ThreadPoolExecutor(6) as pool:
        list(pool.map(add, range(6)))
    assert sorted(r.i for r in read_table(spark, folder, "checks", "list").collect()) == list(range(6))


def test_results_of_jobs_stay_readable(spark, root):
    folder = data_dir(SMALL)
    clean = jobs.silver_job_postings(spark, folder)
    for job in (jobs.gold_job_skills, jobs.gold_job_industries, jobs.gold_benefits):
        job(spark, folder)
    assert clean.count() > 0


def test_means_of_enormous_salaries(spark):
    """Made-up salaries, one of them of 34 digits, give a mean instead of an error."""
    pay = spark.createDataFrame([("a", 10.0), ("a", 20.005), ("b", 1e33), ("b", 1.0), ("c", None)], "k string, pay double")
    found = pay.groupBy("k").agg(sum_money("pay").alias("total"), F.count("pay").alias("n"))
    means = {r.k: r.m for r in found.select("k", mean_half_up("total", "n").alias("m")).collect()}
    assert means == {"a": 15.0, "b": 5e32, "c": None}


def test_an_empty_manifest_serves_nothing(spark, root):
    folder = data_dir(SMALL)
    expected = rows(jobs.top_skills(spark, folder))
    manifest = read_manifest(spark, root, R.MAIN_MANIFEST)
    write_manifest(spark, root, R.MAIN_MANIFEST, None)
    assert not isinstance(jobs.layers(spark, folder), StoredLayers)
    assert rows(jobs.top_skills(spark, folder)) == expected
    write_manifest(spark, root, R.MAIN_MANIFEST, manifest)


def test_batches_do_not_depend_on_how_files_are_packed(spark, scratch):
    path = os.path.join(scratch, "many-files")
    spark.range(5000).select(F.col("id").cast("string").alias("job_id")).repartition(7).write.parquet(path)
    table = spark.read.parquet(path)
    seen = []
    for i, size in enumerate(["128m", "8k", "1m", "2k"]):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        seen += [r[0] for r in M.row_order_batches(table, 4)[i].collect()]
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(seen, key=int) == [str(i) for i in range(5000)]


def test_upserts_publish_the_silver_table_and_resume(spark, root):
    folder = data_dir(SMALL)
    expected = rows(jobs.silver_companies(spark, folder))
    assert_same_rows(rows(jobs.merge_company_records(spark, folder)), expected, "merged")
    assert_same_rows(rows(jobs.merge_company_records(spark, folder)), expected, "merged again")
    assert_same_rows(rows(read_table(spark, root, "silver", "companies")), expected, "published")


def test_wide_tables_read_each_source_once(spark, root):
    written = jobs.RebuiltLayers(spark, data_dir(SMALL), root).gold("job_postings_full")
    plan = written._jdf.queryExecution().executedPlan().toString()
    assert raw.source_path(data_dir(SMALL), "job_postings", "parquet") not in plan


def test_dashboard_orders_ties_by_id_and_keeps_nulls(spark):
    from jobmart.plans.analyses import FOLLOWER_COLUMNS, top_companies_by_followers

    table = spark.createDataFrame(
        [("2", "A", 5, 1, "x", None), ("1", "B", 5, 1, "x", "FR")],
        "company_id string, company_name string, follower_count long, employee_count long, company_size_label string, country string",
    )
    assert [r.company_name for r in top_companies_by_followers(table).collect()] == ["B", "A"]
    assert top_companies_by_followers(table).columns == FOLLOWER_COLUMNS
