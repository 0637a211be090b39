"""The job market over time and across currencies: pay in dollars, vacancies, growth of companies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmart.functions import half_up_ratio
from jobmart.operators.temporal import as_of_join, merge_periods
from jobmart.plans import silver as S
from jobmart.plans.analyses import nearest_rank_quartiles, top_skills_by_industry

DOLLAR = "USD"
SALARIES = {"min_usd": "min_salary", "med_usd": "med_salary", "max_usd": "max_salary"}


def clean_rates(rates: DataFrame) -> DataFrame:
    """Loaded exchange rates as ``currency, usd_rate, listed_time``: upper-cased, above zero, time in milliseconds."""
    return rates.where("usd_rate > 0").select(
        F.upper("currency").alias("currency"), "usd_rate", (F.col("time_recorded").cast("decimal(38,0)") * 1000).alias("listed_time")
    )


def salaries_usd(gold_postings: DataFrame, rates: DataFrame) -> DataFrame:
    """Published postings that state pay, with the amounts in US dollars by the latest rate known when they were listed.

    Amounts stay per pay period. A posting without a currency, a time or a rate
    stays with null amounts.
    """
    paid = gold_postings.select("job_id", "title", "pay_period", "currency", F.col("listed_time").cast("decimal(38,0)"), *SALARIES.values())
    paid = paid.where(" OR ".join(f"{c} IS NOT NULL" for c in SALARIES.values()))
    dollars = F.col("currency").eqNullSafe(DOLLAR)
    rated = as_of_join(paid.where(~dollars), clean_rates(rates), "currency", "listed_time", "usd_rate")
    rated = rated.unionByName(paid.where(dollars).withColumn("usd_rate", F.lit(1.0)))
    amounts = [(F.col(salary) * F.col("usd_rate")).alias(name) for name, salary in SALARIES.items()]
    return rated.select("job_id", "title", "pay_period", "currency", "usd_rate", *amounts)


def code_names(lookup: DataFrame, code: Column, name: str, names: list[str]) -> DataFrame:
    """One name for each code, under the column names ``names``: the smallest, as codes can have several."""
    return lookup.groupBy(code.alias(names[0])).agg(F.min(name).alias(names[1]))


def industry_market_report(
    job_industries: DataFrame, gold_postings: DataFrame, job_skills: DataFrame, pay: DataFrame, industries: DataFrame, skills: DataFrame
) -> DataFrame:
    """For each posting industry its name, jobs, remote jobs, commonest skill and median yearly pay in US dollars.

    ``pay`` is the table of ``salaries_usd``. Industries whose code has no name, whose
    jobs need no skill or state no pay keep their row.
    """
    pairs = job_industries.select("industry_id", "job_id")
    jobs = pairs.join(gold_postings.select("job_id", "remote_allowed"), "job_id").groupBy("industry_id")
    demand = jobs.agg(F.count("*").alias("nb_offres"), F.count_if("remote_allowed").alias("nb_remote"))
    yearly = pairs.join(pay.where("pay_period = 'YEARLY'").select("job_id", "max_usd"), "job_id")
    median = nearest_rank_quartiles(yearly, "industry_id", "max_usd").select("industry_id", F.col("p50").alias("median_max_usd"))
    top = top_skills_by_industry(job_skills, job_industries, n=1).select("industry_id", F.col("skill_abr").alias("top_skill"))
    industry_names = code_names(industries, F.col("industry_id"), "industry_name", ["industry_id", "industry_name"])
    skill_names = code_names(skills, F.upper("skill_abr"), "skill_name", ["top_skill", "top_skill_name"])
    found = demand.join(median, "industry_id", "left").join(top, "industry_id", "left")
    return found.join(industry_names, "industry_id", "left").join(skill_names, "top_skill", "left").select(
        "industry_id", "industry_name", "nb_offres", "nb_remote", "median_max_usd", "top_skill", "top_skill_name"
    )


def vacancies(postings: DataFrame) -> DataFrame:
    """Clean postings of the same company, title and place that are open at a common moment, as one vacancy.

    Companies post a place again while it is still open, so postings count it
    several times. A posting without an expiry is open when it is listed only.
    """
    key = ["company_id", "title", "location"]
    periods = postings.select(*key, F.col("listed_time").alias("first_listed"), F.coalesce("expiry", "listed_time").alias("last_open"))
    return merge_periods(periods, key, "first_listed", "last_open", "nb_offres")


def company_growth(snapshots: DataFrame, gold_companies: DataFrame) -> DataFrame:
    """Headcount and followers of published companies in their first and latest valid snapshots.

    Companies with snapshots at two different times or more. Both snapshots
    come from one aggregate that adds up before the shuffle. Of several
    at one time the smallest counts.
    """
    valid = S.valid_snapshots(snapshots).where("time_recorded IS NOT NULL")
    ends = valid.groupBy(F.trim("company_id").alias("company_id")).agg(
        F.min(F.struct("time_recorded", "employee_count", "follower_count")).alias("first"),
        # Counts aren't negative; with the sign turned, the smallest is the largest.
        F.max(F.struct("time_recorded", (-F.col("employee_count")).alias("employees"), (-F.col("follower_count")).alias("followers"))).alias("last"),
    )
    found = ends.where("first.time_recorded < last.time_recorded").select(
        "company_id",
        F.col("first.time_recorded").alias("first_time"),
        F.col("last.time_recorded").alias("last_time"),
        F.col("first.employee_count").alias("employees_first"),
        (-F.col("last.employees")).alias("employees_last"),
        F.col("first.follower_count").alias("followers_first"),
        (-F.col("last.followers")).alias("followers_last"),
    )
    change = F.col("employees_last") - F.col("employees_first")
    percent = half_up_ratio(F.abs(change) * 100, "employees_first") * F.when(change < 0, -1.0).otherwise(1.0)
    names = gold_companies.select("company_id", F.col("name").alias("company_name"))
    growth = F.when(F.col("employees_first") > 0, percent + 0.0).alias("employee_growth")
    return found.join(names, "company_id").select("company_id", "company_name", *found.columns[1:], growth)
