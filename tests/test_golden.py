"""A tiny dirty dataset with results derived by hand.

Every row below is made up for the test; each plants one fault (a stale
version, an invalid latest version, a float-formatted id, a blank title, a
missing count, a salary outlier, padded or repeated keys) whose effect on the
clean tables and the answers is known exactly.
"""

from __future__ import annotations

import os

import pytest

from jobmart import jobs
from jobmart.plans import silver as S
from jobmart.schemas import JOB_POSTINGS, SOURCES

N = None


def _posting(job_id, company, title, location, min_s, max_s, period, work, applies, views, listed, expiry):
    row = dict.fromkeys(JOB_POSTINGS.raw_column_names)
    row.update(
        job_id=job_id, company_name=company, title=title, location=location, min_salary=min_s,
        max_salary=max_s, pay_period=period, formatted_work_type=work, applies=applies,
        views=views, listed_time=listed, expiry=expiry,
    )
    return [row[c] for c in JOB_POSTINGS.raw_column_names]


POSTINGS = [
    _posting("1", "10.0", "analyst", "Paris", "50000", "70000", "yearly", "Full-time", "1", "5", "100", "200"),
    _posting("1", "10.0", " data engineer ", "Paris", "60000", "80000", "yearly", "Full-time", "2", "9", "150", "200"),
    _posting("2", "20.0", "Data Engineer", "Lyon", N, "100001", "YEARLY", "Contract", "0", "0", "100", N),
    _posting("3", "99.0", "Nurse", "Lille", "20", "30", "hourly", N, "1", "1", "100", "200"),
    _posting("4", "10.0", "Chef", "Nice", "10", "20", "yearly", "Full-time", "1", "1", "100", "200"),
    _posting("4", "10.0", "Chef", "Nice", "30", "20", "yearly", "Full-time", "1", "1", "150", "200"),
    _posting("5", "10.0", "Clerk", "Metz", N, N, N, "Full-time", N, "3", "100", "200"),
    _posting("6", "10.0", "  ", "Pau", N, N, N, "Full-time", "1", "1", "100", "200"),
    _posting("7", "abc", "Pilot", "Orly", N, "2000000", "yearly", "Full-time", "1", "1", "100", "200"),
    _posting("8", "10.0", "Guard", "Brest", N, N, N, "Full-time", "1", "1", "300", "200"),
]


def _company(cid, name, size, country):
    return [cid, name, N, size, N, country, N, N, N, N]


TABLES = {
    "job_postings": POSTINGS,
    "companies": [
        _company("10", "Acme", "3", "fr"),
        _company(" 10", "Acme bis", "3", "fr"),
        _company("20", "Beta", N, "us"),
        _company("30", "Gamma", "9", "us"),
        _company("40", "", "1", "de"),
    ],
    "employee_counts": [
        ["10", "100", "500", "1"], ["10", "120", "700", "2"], ["10", "-1", "900", "3"],
        ["20", "5", N, "1"], ["30", "7", "7", "1"],
    ],
    "job_industries": [["1", "4"], ["1", "4"], ["1", "10"], ["2", "4"], ["3", "14"], ["7", "4"], ["4", "4"]],
    "job_skills": [["1", "it"], ["1", " IT"], ["1", "eng"], ["2", "IT"], ["3", ""]],
    "benefits": [["1", "true", "Dental"], ["1", N, "Dental"], ["1", "false", "Dental"], ["9", "true", "Vision"]],
    "company_industries": [["10", "Software"], ["10", " Software "], ["20", "Software"], ["20", "Retail"], ["30", "Retail"]],
    "company_specialities": [["10", "ETL"], ["10", "etl"], ["20", N]],
}


@pytest.fixture(scope="module")
def golden(spark, scratch):
    folder = os.path.join(scratch, "golden")
    for name, rows in TABLES.items():
        spark.createDataFrame(rows, SOURCES[name].text_schema()).coalesce(1).write.mode(
            "overwrite"
        ).parquet(f"{folder}/{name}.parquet")
    return folder


def rows(spark, folder, name):
    return [tuple(r) for r in getattr(jobs, name)(spark, folder).collect()]


def test_layer_counts(spark, golden):
    expected = {
        "job_postings": (10, 4, 4), "companies": (5, 2, 2), "employee_counts": (5, 2, 1),
        "job_industries": (7, 6, 5), "job_skills": (5, 3, 3), "benefits": (4, 3, 2),
        "company_industries": (5, 4, 3), "company_specialities": (3, 2, 2),
    }
    got = {(t, layer): n for t, layer, n in rows(spark, golden, "check_volumes")}
    for table, (b, s, g) in expected.items():
        assert (got[(table, "bronze")], got[(table, "silver")], got[(table, "gold")]) == (b, s, g), table


def test_surviving_postings(spark, golden):
    silver = {r[0]: r for r in rows(spark, golden, "silver_job_postings")}
    assert sorted(silver) == ["1", "2", "3", "7"]
    names = jobs.silver_job_postings(spark, golden).columns
    job1 = dict(zip(names, silver["1"]))
    assert job1["title"] == "DATA ENGINEER" and job1["listed_time"] == 150
    assert job1["company_id"] == "10" and job1["pay_period"] == "YEARLY"
    assert dict(zip(names, silver["7"]))["company_id"] is None
    assert job1["remote_allowed"] is False and job1["sponsored"] is False


def test_missing_counts_can_count_as_zero(spark, golden):
    keep = {r[0]: r for r in rows(spark, golden, "silver_job_postings_keep_null_counts")}
    assert sorted(keep) == ["1", "2", "3", "5", "7"]
    names = jobs.silver_job_postings_keep_null_counts(spark, golden).columns
    assert dict(zip(names, keep["5"]))["applies"] == 0


def test_wide_tables_multiply(spark, golden):
    assert len(rows(spark, golden, "gold_companies_full")) == 4
    assert len(rows(spark, golden, "gold_job_postings_full")) == 11


EXPECTED = {
    "top_titles_by_industry": [("10", "DATA ENGINEER", 1, 1), ("14", "NURSE", 1, 1), ("4", "DATA ENGINEER", 2, 1), ("4", "PILOT", 1, 2)],
    "top_salaries_by_industry": [("10", "DATA ENGINEER", 80000.0, 1), ("4", "PILOT", 2000000.0, 1), ("4", "DATA ENGINEER", 90000.5, 2)],
    "postings_by_company_size": [("Non spécifié", 1, 50.0), ("51-200", 1, 50.0)],
    "postings_by_known_company_size": [(3, "51-200", 1, 100.0)],
    "postings_by_industry": [("4", 3, 60.0), ("10", 1, 20.0), ("14", 1, 20.0)],
    "postings_by_work_type": [("Full-time", 2, 66.67), ("Contract", 1, 33.33)],
    "postings_by_work_type_all": [("Full-time", 2, 50.0), ("Contract", 1, 25.0), (None, 1, 25.0)],
    "top_company_industries": [("Software", 2), ("Retail", 1)],
    "top_company_specialities": [("ETL", 1), ("etl", 1)],
    "top_companies_by_followers": [("Acme", 700, 120, "51-200", "FR")],
    "companies_by_country": [("FR", 1), ("US", 1)],
    "top_skills": [("IT", 2), ("ENG", 1)],
    "top_benefits": [("Dental", 2)],
    "check_headcount_by_size": [("51-200", 120.0, 1)],
    "check_join_coverage": [("bronze", 10, 0), ("silver", 4, 2)],
    "check_salary_outliers": [("7", None, None, 2000000.0)],
}


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_answer(spark, golden, name):
    assert rows(spark, golden, name) == EXPECTED[name]


def test_duplicate_keys_only_in_benefits(spark, golden):
    assert rows(spark, golden, "check_duplicate_keys") == [("benefits", "1|Dental", 2)]


def test_checks_fail_on_bronze_and_pass_on_silver(spark, golden):
    order = rows(spark, golden, "check_salary_order")
    assert [r[0] for r in order] == ["bronze"] and order[0][1] == "4"
    dates = rows(spark, golden, "check_date_order")
    assert [(r[0], r[1]) for r in dates] == [("bronze", "8")]
    sizes = rows(spark, golden, "check_size_domain")
    assert [(r[0], r[1], r[2]) for r in sizes] == [("bronze", "30", 9)]
    blank = {(t, layer): n for t, layer, n in rows(spark, golden, "check_blank_required")}
    assert blank[("job_postings", "bronze")] == 1 and blank[("job_postings", "silver")] == 0
    assert blank[("companies", "bronze")] == 1 and blank[("job_skills", "bronze")] == 1
    assert all(n == 0 for (t, layer), n in blank.items() if layer == "silver")


def test_invalid_latest_version_removes_the_job(spark, golden):
    latest = S.latest_posting_versions(jobs.layers(spark, golden).bronze("job_postings"))
    chosen = {r["_key"]: r for r in latest.collect()}
    assert chosen["4"]["min_salary"] == 30.0
    assert "4" not in {r[0] for r in rows(spark, golden, "silver_job_postings")}


def test_older_valid_snapshot_survives_an_invalid_newer_one(spark, golden):
    got = {r[0]: r for r in rows(spark, golden, "silver_employee_counts")}
    assert got["10"] == ("10", 120, 700, 2)
    assert "20" not in got


def test_padded_company_id_collapses(spark, golden):
    got = {r[0]: r for r in rows(spark, golden, "silver_companies")}
    assert sorted(got) == ["10", "20"]
    assert got["10"][1] == "Acme" and got["20"][3] == -1 and got["10"][5] == "FR"
