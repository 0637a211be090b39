"""Gold tables: silver rows enriched with their parent's attributes.

Every join is an equi-join on one text key whose parent side is unique by
construction (one silver row per job or company). No side is forced to
broadcast: companies grow with the data, so the planner (with adaptive
execution) broadcasts a side only once its measured size is under the
threshold and otherwise shuffles, splitting skewed partitions. Postings
without a known company (NULL ``company_id``) are spread over many tasks
instead of all meeting in the task that owns the NULL key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.functions import size_label
from jobmart.operators import left_join_spreading_nulls, widen

GOLD_JOB_POSTINGS_COLUMNS = [
    "job_id", "company_id", "company_name", "company_size", "company_size_label", "title",
    "max_salary", "med_salary", "min_salary", "pay_period", "formatted_work_type", "location",
    "applies", "views", "job_posting_url", "application_url", "application_type",
    "formatted_experience_level", "skills_desc", "listed_time", "work_type", "currency",
    "compensation_type", "remote_allowed", "sponsored",
]


def gold_job_postings(postings: DataFrame, companies: DataFrame) -> DataFrame:
    """Clean postings with company name, size and size label; unmatched postings kept."""
    dim = companies.select(
        "company_id", F.col("name").alias("company_name"), "company_size"
    )
    joined = left_join_spreading_nulls(postings, dim, "company_id", spread_by=["job_id"])
    return joined.withColumn("company_size_label", size_label("company_size")).select(
        *GOLD_JOB_POSTINGS_COLUMNS
    )


def gold_benefits(benefits: DataFrame, gold_postings: DataFrame) -> DataFrame:
    """Benefits of published postings with the posting's title and company name."""
    parent = gold_postings.select("job_id", "title", "company_name")
    return benefits.join(parent, "job_id", "inner").select(
        "job_id", "title", "company_name", "inferred", F.col("type").alias("benefit_type")
    )


def _posting_bridge(bridge: DataFrame, postings: DataFrame, value: str, company: str) -> DataFrame:
    parent = postings.select("job_id", "title", company, "location", "formatted_work_type")
    return bridge.join(parent, "job_id", "inner").select(
        "job_id", "title", company, "location", "formatted_work_type", value
    )


def gold_job_skills(skills: DataFrame, postings: DataFrame) -> DataFrame:
    """Skills of clean postings with title, company id, location and work type."""
    return _posting_bridge(skills, postings, "skill_abr", "company_id")


def gold_job_industries(industries: DataFrame, postings: DataFrame) -> DataFrame:
    """Industries of clean postings with title, company id, location and work type."""
    return _posting_bridge(industries, postings, "industry_id", "company_id")


def gold_companies(companies: DataFrame) -> DataFrame:
    """Clean companies with a readable size label."""
    return companies.filter(F.col("name").isNotNull() & (F.trim(F.col("name")) != "")).select(
        "company_id", "name", "description", "company_size",
        size_label("company_size").alias("company_size_label"),
        "state", "country", "city", "zip_code", "address", "url",
    )


def _company_attrs(gold_comps: DataFrame) -> DataFrame:
    return gold_comps.select(
        "company_id", F.col("name").alias("company_name"), "country", "company_size",
        "company_size_label",
    )


def gold_employee_counts(counts: DataFrame, gold_comps: DataFrame) -> DataFrame:
    """Latest valid snapshot of each published company with its name, country and size."""
    return counts.join(_company_attrs(gold_comps), "company_id", "inner").select(
        "company_id", "company_name", "country", "company_size", "company_size_label",
        "employee_count", "follower_count", "time_recorded",
    )


def _company_bridge(bridge: DataFrame, gold_comps: DataFrame, value: str) -> DataFrame:
    return bridge.join(_company_attrs(gold_comps), "company_id", "inner").select(
        "company_id", "company_name", "country", "company_size", "company_size_label", value
    )


def gold_company_industries(industries: DataFrame, gold_comps: DataFrame) -> DataFrame:
    """Industries of published companies with name, country and size."""
    return _company_bridge(industries, gold_comps, "industry")


def gold_company_specialities(specialities: DataFrame, gold_comps: DataFrame) -> DataFrame:
    """Specialities of published companies with name, country and size."""
    return _company_bridge(specialities, gold_comps, "speciality")


def gold_companies_full(
    gold_comps: DataFrame, gold_counts: DataFrame, gold_inds: DataFrame, gold_specs: DataFrame
) -> DataFrame:
    """Wide company table: one row per company x snapshot x industry x speciality.

    The children may be silver tables: the joins start from the published
    companies, so others drop out. Each child is projected to the key and its
    own columns first, so only those columns are shuffled. Never sum or average over this table:
    a company appears once per combination.
    """
    base = gold_comps.select(
        "company_id", F.col("name").alias("company_name"), "description", "company_size",
        "company_size_label", "state", "country", "city", "url",
    )
    return widen(
        base,
        [
            gold_counts.select("company_id", "employee_count", "follower_count"),
            gold_inds.select("company_id", "industry"),
            gold_specs.select("company_id", "speciality"),
        ],
        "company_id",
    )


def gold_job_postings_full(
    gold_postings: DataFrame, gold_inds: DataFrame, gold_skills: DataFrame, gold_bens: DataFrame,
    company_columns: bool = True,
) -> DataFrame:
    """Wide posting table: one row per posting x industry x skill x benefit.

    ``company_columns=False`` gives the postings-script layout, which has the
    posting's company name but no company id, size or label.
    """
    company = (
        ["company_id", "company_name", "company_size", "company_size_label"]
        if company_columns
        else ["company_name"]
    )
    base = gold_postings.select(
        "job_id", *company, "title", "location", "formatted_work_type", "max_salary",
        "med_salary", "min_salary", "pay_period", "applies", "views", "remote_allowed",
        "sponsored",
    )
    return widen(
        base,
        [
            gold_inds.select("job_id", "industry_id"),
            gold_skills.select("job_id", "skill_abr"),
            gold_bens.select(
                "job_id", "benefit_type", F.col("inferred").alias("benefit_inferred")
            ),
        ],
        "job_id",
    )


GOLD_JOB_POSTINGS_NAMED_COLUMNS = [
    c for c in GOLD_JOB_POSTINGS_COLUMNS if c not in ("company_id", "company_size", "company_size_label")
]


def gold_job_postings_named(postings_named: DataFrame) -> DataFrame:
    """Postings-script gold postings: the posting's own company field, no company join."""
    return postings_named.select(*GOLD_JOB_POSTINGS_NAMED_COLUMNS)


def gold_job_skills_named(skills: DataFrame, postings_named: DataFrame) -> DataFrame:
    return _posting_bridge(skills, postings_named, "skill_abr", "company_name")


def gold_job_industries_named(industries: DataFrame, postings_named: DataFrame) -> DataFrame:
    return _posting_bridge(industries, postings_named, "industry_id", "company_name")


def gold_benefits_named(benefits: DataFrame, postings_named: DataFrame) -> DataFrame:
    return gold_benefits(benefits, postings_named)


def gold_job_postings_full_named(
    gold_postings: DataFrame, gold_inds: DataFrame, gold_skills: DataFrame, gold_bens: DataFrame
) -> DataFrame:
    return gold_job_postings_full(
        gold_postings, gold_inds, gold_skills, gold_bens, company_columns=False
    )
