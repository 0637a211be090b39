"""Joins and merges along time against brute force, with hot keys, ties and missing values."""

from __future__ import annotations

import random
from statistics import median

import pytest

from jobmart import jobs
from jobmart.operators.temporal import as_of_join, merge_periods, merge_states
from jobmart.plans import market
from jobmart.plans.pay_estimates import estimate_missing_salaries
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("chunk", [1, 7, 1000])
def test_as_of_join_equals_brute_force(spark, chunk):
    made = random.Random(chunk)
    key = lambda: made.choice(["EUR"] * 6 + ["GBP", "CAD", "XXX", None])
    left = [(i, key(), made.choice([None, *range(-5, 60)]), 0.5) for i in range(500)]
    right = [(key(), made.choice([None, *range(0, 70, 3), 10**14]), made.choice([None, 1.0, 1.5, 0.7])) for _ in range(60)]
    right = [r for r in right if r[0] != "XXX"]
    found = as_of_join(
        spark.createDataFrame(left, "id long, currency string, t long, rate double"),
        spark.createDataFrame(right, "currency string, t long, rate double"),
        "currency", "t", "rate", chunk,
    )
    expected = []
    for i, currency, t, _ in left:
        known = [(-rt, rate) for c, rt, rate in right if None not in (c, rt, rate, t) and c == currency and rt <= t]
        expected.append((i, currency, t, min(known)[1] if known else None))
    assert found.columns == ["id", "currency", "t", "rate"]
    assert_same_rows(rows(found), expected, "as of")


@pytest.mark.parametrize("chunk", [1, 9, 10**6])
def test_merged_periods_equal_brute_force(spark, chunk):
    made = random.Random(chunk + 1)
    periods = []
    for _ in range(600):
        start = made.randint(-50, 400)
        periods.append((made.choice(["hot"] * 8 + ["a", "b", "c", None]), start, start + made.choice([0, 0, 1, 2, 3, 60 * (start > 300)])))
    periods += [("a", None, 5), ("a", 5, None), ("far", 10**15, 10**15), ("far", 0, 1)]
    found = merge_periods(spark.createDataFrame(periods, "k string, s long, e long"), ["k"], "s", "e", "n", chunk)
    expected, whole = [], [p for p in periods if None not in p]
    for k in {p[0] for p in whole}:
        merged = []
        for _, s, e in sorted(p for p in whole if p[0] == k):
            if merged and s <= merged[-1][2]:
                merged[-1] = (k, merged[-1][1], max(e, merged[-1][2]), merged[-1][3] + 1)
            else:
                merged.append((k, s, e, 1))
        expected += merged
    assert_same_rows(rows(found), expected, "merged")


def test_growth_takes_the_smallest_of_equal_times(spark):
    snapshots = [(" 1", 10, 5, 100), ("1", 9, 7, 100), ("1", 20, 1, 300), ("1", 20, 0, 300), ("1", -1, 0, 900), ("1", 7, 7, None)]
    snapshots += [("2", 5, 5, 1), ("2", 4, 4, 1), ("3", 0, 1, 1), ("3", 4, 4, 2), ("4", 3, 0, 1), ("4", 2, 0, 2), ("5", 1, 1, 1), ("5", 2, 2, 2)]
    companies = [(str(i), f"Company {i}") for i in range(1, 5)]
    found = market.company_growth(
        spark.createDataFrame(snapshots, "company_id string, employee_count long, follower_count long, time_recorded long"),
        spark.createDataFrame(companies, "company_id string, name string"),
    )
    expected = [("1", "Company 1", 100, 300, 9, 20, 7, 0, 122.22), ("3", "Company 3", 1, 2, 0, 4, 1, 4, None), ("4", "Company 4", 1, 2, 3, 2, 0, 0, -33.33)]
    assert_same_rows(rows(found), expected, "growth")


def test_postings_without_a_rate_stay(spark):
    postings = [
        ("1", "USD", 5_000, 10.0), ("2", "EUR", 4_999, 10.0), ("3", "EUR", 5_000, 10.0), ("4", None, 5_000, 10.0), ("5", "EUR", None, 10.0), ("6", "EUR", 5_000, None),
    ]
    frame = spark.createDataFrame(postings, "job_id string, currency string, listed_time long, max_salary double")
    frame = frame.selectExpr("*", "'T' AS title", "'YEARLY' AS pay_period", "CAST(NULL AS DOUBLE) AS min_salary", "CAST(NULL AS DOUBLE) AS med_salary")
    rates = spark.createDataFrame([("eur", 1.5, 5), ("EUR", 1.2, 5), ("EUR", -3.0, 5), ("EUR", 9.0, 6), ("EUR", 8.0, None)], "currency string, usd_rate double, time_recorded long")
    found = {r.job_id: (r.usd_rate, r.max_usd, r.min_usd) for r in market.salaries_usd(frame, rates).collect()}
    assert found == {"1": (1.0, 10.0, None), "2": (None, None, None), "3": (1.2, 12.0, None), "4": (None, None, None), "5": (None, None, None)}


@pytest.mark.parametrize("chunk", [1, 13, 10**6])
def test_merged_states_equal_brute_force(spark, chunk):
    made = random.Random(chunk)
    versions = {(made.choice(["hot"] * 8 + ["a", "b"]), made.randint(-30, 900)): (made.choice(["x", "x", "y", None]), made.choice([1.0, 1.0, None])) for _ in range(700)}
    data = [(*k, *v) for k, v in versions.items()] + [(None, 5, "x", 1.0), ("a", None, "x", 1.0)]
    found = merge_states(spark.createDataFrame(data, "k string, t long, v string, w double"), ["k"], "t", ["v", "w"], "until", "n", chunk)
    assert found.columns == ["k", "t", "until", "n", "v", "w"]
    expected = []
    for key in ("hot", "a", "b"):
        states = []
        for t, state in sorted(((t, s) for (k, t), s in versions.items() if k == key), key=lambda v: v[0]):
            if states and states[-1][3:] == state:
                states[-1] = (key, states[-1][1], states[-1][2] + 1, *state)
            else:
                states.append((key, t, 1, *state))
        starts = [s[1] for s in states[1:]] + [None]
        expected += [(k, t, until, n, *state) for (k, t, n, *state), until in zip(states, starts, strict=True)]
    assert_same_rows(rows(found), expected, "states")


ATTRIBUTES = "title string, company_id string, location string, formatted_experience_level string, formatted_work_type string, company_size long, remote_allowed boolean"


def estimates(spark, postings, skills):
    """Estimates for made-up postings of (job_id, title, level, pay)."""
    gold = [(i, title, None, "Here", level, None, None, None, None, None, pay) for i, title, level, pay in postings]
    gold = spark.createDataFrame(gold, f"job_id string, {ATTRIBUTES}, min_salary double, med_salary double, max_salary double")
    pay = gold.where("max_salary IS NOT NULL").selectExpr("job_id", "'YEARLY' AS pay_period", "max_salary AS max_usd")
    links = spark.createDataFrame(skills, "job_id string, skill_abr string")
    found = estimate_missing_salaries(gold, pay, links, spark.createDataFrame([], "job_id string, industry_id string"))
    return {r.job_id: (r.max_usd, r.estimated_max_usd) for r in found.collect()}


def test_pay_is_estimated_from_attributes(spark):
    made = random.Random(2)
    levels, postings, skills = {"junior": 0.6, "senior": 1.8, None: 1.0}, [], []
    for i in range(3000):
        level, skilled = made.choice(list(levels)), made.random() < 0.3
        pay = 80_000 * levels[level] * (1.4 if skilled else 1.0) * made.uniform(0.9, 1.1)
        postings.append((str(i), f"title {made.randrange(2000)}", level, None if i % 7 == 0 else 1e34 if i % 501 == 1 else 0.0 if i % 501 == 2 else pay))
        skills += [(str(i), "RARE")] * skilled
    postings += [("x1", None, None, None), ("x2", "never seen", "nor this", None)]
    found = estimates(spark, postings, skills)
    assert set(found) == {i for i, _, _, pay in postings if pay is None or i[-1] in "05"}
    assert all(estimate > 0 for _, estimate in found.values())
    usual = [(true, estimate) for true, estimate in found.values() if true and true < 1e9]
    middle = median(p for i, _, _, p in postings if p is not None and i[-1] not in "05")
    assert sum(abs(t - e) for t, e in usual) < 0.5 * sum(abs(t - middle) for t, _ in usual)


def test_no_estimates_without_pay(spark):
    assert estimates(spark, [("1", "A", None, None), ("5", "A", None, 10.0)], []) == {}


def test_estimates_are_no_worse_than_the_median(spark):
    folder = data_dir("sf0.1")
    found = [r for r in jobs.estimate_missing_salaries(spark, folder).collect() if r.max_usd is not None]
    pay = jobs.gold_salaries_usd(spark, folder).where("pay_period = 'YEARLY' AND max_usd IS NOT NULL AND right(job_id, 1) NOT IN ('0', '5')")
    middle = median(r.max_usd for r in pay.select("max_usd").collect())
    error, of_median = (sum(e) / len(found) for e in zip(*((abs(r.max_usd - r.estimated_max_usd), abs(r.max_usd - middle)) for r in found), strict=True))
    assert len(found) >= 200 and error <= 1.05 * of_median, (error, of_median)
