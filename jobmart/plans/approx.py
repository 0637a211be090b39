"""Approximate analyses for inputs too large for exact distinct counts or sorts.

Each uses a mergeable sketch that Spark aggregates partially on every map
task and merges after the shuffle, so a busy group never has to be held
whole in one task and the shuffled state per group stays bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.functions import non_blank
from jobmart.plans.analyses import yearly_salaries

# Relative standard deviation of the HyperLogLog++ distinct counts.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summaries: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Items tracked by the frequent-items sketch; its count error is about
# 3.5 / (tracked / 0.75) of all rows, well inside a 0.1% budget.
TOP_K_TRACKED = 10_000


def approx_companies_by_country(companies: DataFrame) -> DataFrame:
    """Estimated distinct companies per non-blank country (HyperLogLog++)."""
    return (
        companies.filter(non_blank("country"))
        .groupBy("country")
        .agg(
            F.approx_count_distinct("company_id", DISTINCT_RSD)
            .cast("bigint")
            .alias("nb_entreprises_approx")
        )
        .orderBy(F.desc("nb_entreprises_approx"), F.asc("country"))
    )


def approx_salary_percentiles_by_industry(job_industries: DataFrame, postings: DataFrame) -> DataFrame:
    """Approximate quartiles of yearly ``max_salary`` per industry; exact counts."""
    pairs = job_industries.select("job_id", "industry_id").join(yearly_salaries(postings), "job_id")
    q = F.percentile_approx("max_salary", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (
        pairs.groupBy("industry_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("nb_offres"), q.alias("_q"))
        .select(
            "industry_id",
            "nb_offres",
            F.col("_q")[0].alias("p25"),
            F.col("_q")[1].alias("p50"),
            F.col("_q")[2].alias("p75"),
        )
        .orderBy("industry_id")
    )


def approx_top_titles(postings: DataFrame, k: int = 20) -> DataFrame:
    """Approximately the ``k`` most-posted titles, from a frequent-items sketch."""
    top = postings.agg(F.expr(f"approx_top_k(title, {k}, {TOP_K_TRACKED})").alias("_top"))
    return (
        top.select(F.explode("_top").alias("t"))
        .select(F.col("t.item").alias("title"), F.col("t.count").cast("bigint").alias("nb_offres_approx"))
        .orderBy(F.desc("nb_offres_approx"), F.asc("title"))
    )
