"""The nine dashboard queries served together from the gold tables.

All nine answers are computed in one Spark job over shared gold sub-plans
and returned as one table of (query_name, position, row), where ``row`` is
the answer row as JSON and ``position`` its place in the answer's order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobmart.plans import analyses as A
from jobmart.plans.quality import union_all


def _answers(layers) -> dict[str, tuple[DataFrame, list[Column]]]:
    g, s = layers.gold, layers.silver
    return {
        "top_titles_by_industry": (
            A.top_titles_by_industry(g("job_industries")),
            [F.asc("industry_id"), F.asc("rang")],
        ),
        "top_salaries_by_industry": (
            A.top_salaries_by_industry(s("job_industries"), g("job_postings")),
            [F.asc("industry_id"), F.asc("rang")],
        ),
        "postings_by_known_company_size": (
            A.postings_by_known_company_size(g("job_postings")),
            [F.asc("company_size_order")],
        ),
        "postings_by_industry": (
            A.postings_by_industry(g("job_industries")),
            [F.desc("nb_offres"), F.asc("industry_id")],
        ),
        "postings_by_work_type": (
            A.postings_by_work_type(g("job_postings")),
            [F.desc("nb_offres"), F.asc("type_emploi")],
        ),
        "top_company_industries": (
            A.top_company_industries(g("company_industries")),
            [F.desc("nb_entreprises"), F.asc("industry")],
        ),
        "top_company_specialities": (
            A.top_company_specialities(g("company_specialities")),
            [F.desc("nb_entreprises"), F.asc("speciality")],
        ),
        "top_companies_by_followers": (
            A.top_companies_by_followers(g("employee_counts"), columns=[*A.FOLLOWER_COLUMNS, "company_id"]),
            [F.desc("follower_count"), F.asc("company_id")],
        ),
        "companies_by_country_top15": (
            A.companies_by_country(g("companies"), 15),
            [F.desc("nb_entreprises"), F.asc("country")],
        ),
    }


def dashboard_refresh(layers) -> DataFrame:
    """All nine dashboard answers in one table; each answer is a bounded top list."""
    frames = []
    for name, (df, order) in _answers(layers).items():
        shown = A.FOLLOWER_COLUMNS if name == "top_companies_by_followers" else df.columns
        position = F.row_number().over(Window.orderBy(*order)).cast("bigint")
        frames.append(
            df.select(
                F.lit(name).alias("query_name"),
                position.alias("position"),
                F.to_json(F.struct(*shown), {"ignoreNullFields": "false"}).alias("row"),
            )
        )
    return union_all(frames)
