"""Laws the tables obey, plan shapes, and the error bounds of the approximate analyses."""

from __future__ import annotations

import json
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from jobmart import jobs
from jobmart.plans import analyses as A
from jobmart.plans import quality as Q
from jobmart.plans.layers import SourceLayers
from tests.compare import assert_same_rows
from tests.conftest import data_dir

FOLDER = "odd"


def collect(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def L(spark):
    return SourceLayers(spark, data_dir(FOLDER))


def test_load_accounting_adds_up(spark):
    for name, parsed, loaded, rejected in collect(jobs.load_report(spark, data_dir(FOLDER))):
        assert loaded + rejected == parsed, name
    per_table = Counter(r[0] for r in collect(jobs.quarantine_rejected_rows(spark, data_dir(FOLDER))))
    for name, _, _, rejected in collect(jobs.load_report(spark, data_dir(FOLDER))):
        assert per_table.get(name, 0) == rejected, name


def test_gold_postings_keep_every_clean_posting(L):
    assert L.gold("job_postings").count() == L.silver("job_postings").count()


def test_wide_tables_hold_the_product_of_matches(L):
    g = L.gold
    per_job = {}
    for child in ["job_industries", "job_skills", "benefits"]:
        for job_id, n in collect(g(child).groupBy("job_id").count()):
            per_job.setdefault(job_id, []).append(n)
    expected = sum(math.prod(per_job.get(j, [1])) for (j,) in collect(g("job_postings").select("job_id")))
    assert g("job_postings_full").count() == expected


def test_null_counts_variant_is_a_superset(spark):
    strict = {r[0]: r for r in collect(jobs.silver_job_postings(spark, data_dir(FOLDER)))}
    loose = {r[0]: r for r in collect(jobs.silver_job_postings_keep_null_counts(spark, data_dir(FOLDER)))}
    assert set(strict) <= set(loose)
    assert all(loose[k] == strict[k] for k in strict)


def test_dashboard_country_ranking_is_a_prefix(spark):
    top20 = collect(jobs.companies_by_country(spark, data_dir(FOLDER)))
    assert collect(jobs.companies_by_country_top15(spark, data_dir(FOLDER))) == top20[:15]


def test_results_do_not_depend_on_partitioning(spark, L):
    base = collect(A.top_titles_by_industry(L.gold("job_industries")))
    shuffled = SourceLayers(spark, data_dir(FOLDER))
    for name in ["job_postings", "job_industries"]:
        shuffled._cache[("raw", name)] = L.raw(name).repartition(13).orderBy(F.rand(3))
    assert_same_rows(collect(A.top_titles_by_industry(shuffled.gold("job_industries"))), base, "partitioning")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rankings_limit_rows_before_the_shuffle(spark, L):
    plan = _plan(jobs.top_titles_by_industry(spark, data_dir(FOLDER)))
    assert "WindowGroupLimit" in plan
    # The plan that builds the silver postings table, not the written table read back.
    silver_plan = _plan(L.silver("job_postings"))
    assert "WindowGroupLimit" in silver_plan


PLANS = {
    "top_titles_by_industry": lambda L: A.top_titles_by_industry(L.gold("job_industries")),
    "skill_pairs": lambda L: A.skill_pairs(L.gold("job_skills")),
    "salary_percentiles_by_industry": lambda L: A.salary_percentiles_by_industry(
        L.silver("job_industries"), L.silver("job_postings")
    ),
    "gold_job_postings_full": lambda L: L.gold("job_postings_full"),
    "quality_report": lambda L: Q.quality_report(L),
}


@pytest.mark.parametrize("name", sorted(PLANS))
def test_no_python_and_no_cartesian_product(L, name):
    plan = _plan(PLANS[name](L))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_analyses_over_written_tables_read_only_needed_columns(spark, scratch):
    from jobmart.plans import refresh as R
    from jobmart.plans.layers import StoredLayers

    root = f"{scratch}/pruning"
    R.full_refresh(spark, data_dir("sf0.001"), root)
    stored = StoredLayers(spark, root)
    plan = _plan(A.top_titles_by_industry(stored.gold("job_industries")))
    assert "ReadSchema: struct<industry_id:string,title:string>" in plan or "struct<title:string,industry_id:string>" in plan
    plan = _plan(A.postings_by_work_type(stored.gold("job_postings")))
    assert "description" not in plan and "skills_desc" not in plan


def test_skill_pairs_match_a_brute_force_count(spark, L):
    by_job = {}
    for job_id, skill in collect(L.gold("job_skills").select("job_id", "skill_abr")):
        by_job.setdefault(job_id, set()).add(skill)
    pairs = Counter()
    for skills in by_job.values():
        s = sorted(skills)
        for i, a in enumerate(s):
            for b in s[i + 1:]:
                pairs[(a, b)] += 1
    expected = sorted(((a, b, n) for (a, b), n in pairs.items()), key=lambda r: (-r[2], r[0], r[1]))[:20]
    assert collect(jobs.skill_pairs(spark, data_dir(FOLDER))) == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_distinct_counts_within_five_percent(spark, folder):
    exact = {c: n for c, n in collect(A.companies_by_country(SourceLayers(spark, data_dir(folder)).gold("companies"), 10**6))}
    approx = dict(collect(jobs.approx_companies_by_country(spark, data_dir(folder))))
    assert set(approx) == set(exact)
    within = [abs(approx[c] - exact[c]) <= 0.05 * exact[c] for c in exact]
    assert sum(within) >= 0.99 * len(within)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_quartiles_within_one_percent_of_rank(spark, folder):
    L = SourceLayers(spark, data_dir(folder))
    pairs = L.silver("job_industries").join(A.yearly_salaries(L.silver("job_postings")), "job_id")
    values = {}
    for ind, v in collect(pairs.select("industry_id", "max_salary")):
        values.setdefault(ind, []).append(v)
    approx = {r[0]: r for r in collect(jobs.approx_salary_percentiles_by_industry(spark, data_dir(folder)))}
    exact = {r[0]: r for r in collect(jobs.salary_percentiles_by_industry(spark, data_dir(folder)))}
    assert set(approx) == set(values)
    for ind, vs in values.items():
        vs.sort()
        n = len(vs)
        slack = max(1, math.floor(0.01 * n))
        assert approx[ind][1] == n == exact[ind][1]
        for k, p in ((2, 25), (3, 50), (4, 75)):
            rank = math.ceil(p * n / 100)
            assert exact[ind][k] == vs[rank - 1]
            positions = [i + 1 for i, v in enumerate(vs) if v == approx[ind][k]]
            assert positions and min(abs(pos - rank) for pos in positions) <= slack


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_top_titles_within_bounds(spark, folder):
    postings = SourceLayers(spark, data_dir(folder)).gold("job_postings")
    counts = Counter(t for (t,) in collect(postings.select("title")))
    n = sum(counts.values())
    e = 0.001 * n
    ranked = sorted(counts.values(), reverse=True)
    c20 = ranked[19] if len(ranked) >= 20 else 0
    got = dict(collect(jobs.approx_top_titles(spark, data_dir(folder))))
    assert len(got) <= 20
    for title, est in got.items():
        assert abs(est - counts[title]) <= e
        assert counts[title] >= c20 - 2 * e
    for title, c in counts.items():
        if c > c20 + 2 * e:
            assert title in got


def test_dashboard_answers_equal_the_single_queries_in_order(spark):
    folder = data_dir(FOLDER)
    single = {
        "top_titles_by_industry": jobs.top_titles_by_industry,
        "top_salaries_by_industry": jobs.top_salaries_by_industry,
        "postings_by_known_company_size": jobs.postings_by_known_company_size,
        "postings_by_industry": jobs.postings_by_industry,
        "postings_by_work_type": jobs.postings_by_work_type,
        "top_company_industries": jobs.top_company_industries,
        "top_company_specialities": jobs.top_company_specialities,
        "top_companies_by_followers": jobs.top_companies_by_followers,
        "companies_by_country_top15": jobs.companies_by_country_top15,
    }
    served: dict[str, list] = {}
    for name, position, row in collect(jobs.dashboard_refresh(spark, folder)):
        served.setdefault(name, []).append((position, row))
    assert set(served) == set(single)
    for name, job in single.items():
        df = job(spark, folder)
        positions = [p for p, _ in sorted(served[name])]
        assert positions == list(range(1, len(positions) + 1)), name
        got = [tuple(json.loads(r).get(c) for c in df.columns) for _, r in sorted(served[name])]
        assert got == collect(df), name


def test_listing_months_do_not_depend_on_the_session_time_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = collect(jobs.postings_by_listing_month(spark, data_dir(FOLDER)))
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        ahead = collect(jobs.postings_by_listing_month(spark, data_dir(FOLDER)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert utc == ahead and len(utc) > 1
