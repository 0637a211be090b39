"""The postings script's five analyses and its checks, each as one table over its own layers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobmart.functions import any_blank
from jobmart.plans import analyses as A
from jobmart.plans import quality as Q
from jobmart.schemas import REQUIRED

TABLES = ["job_postings", "benefits", "job_skills", "job_industries"]
KEYS = {"job_postings": ["job_id"], "benefits": ["job_id", "type"], "job_skills": ["job_id", "skill_abr"], "job_industries": ["job_id", "industry_id"]}


def postings_report(layers) -> DataFrame:
    """Titles, salaries, work types, skills and benefits in one table; each analysis keeps its own order in ``rang``."""
    gold = layers.gold_named
    industries, postings = gold("job_industries"), gold("job_postings")

    def part(name: str, rows: DataFrame, label: str, count: str | None = None, value: str | None = None, order: list[Column] | None = None) -> DataFrame:
        industry = F.col("industry_id") if "industry_id" in rows.columns else F.lit(None).cast("string")
        # These rankings have a row for each work type, or ten rows.
        rank = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order)) if order else F.col("rang")
        return rows.select(
            F.lit(name).alias("analysis"), industry.alias("industry_id"), F.col(label).alias("label"),
            (F.col(count) if count else F.lit(None)).cast("bigint").alias("nb_offres"),
            (F.col(value) if value else F.lit(None)).cast("double").alias("valeur"), rank.cast("bigint").alias("rang"),
        )

    most = F.desc("nb_offres")
    return Q.union_all([
        part("top_titles_by_industry", A.top_titles_by_industry(industries), "title", "nb_offres"),
        part("top_salaries_by_industry", A.top_salaries_by_industry(industries, postings), "title", value="avg_max_salary"),
        part("postings_by_work_type_all", A.postings_by_work_type(postings, keep_missing=True), "type_emploi", "nb_offres", "pourcentage", [most, F.asc_nulls_last("type_emploi")]),
        part("top_skills", A.top_skills(gold("job_skills")), "skill_abr", "nb_offres", order=[most, F.asc("skill_abr")]),
        part("top_benefits", A.top_benefits(gold("benefits")), "benefit_type", "nb_offres", order=[most, F.asc("benefit_type")]),
    ])


def quality_report(layers) -> DataFrame:
    """Rows that fail each check of the postings script's silver and gold tables, zeros included."""
    found = []

    def add(table: str, layer: str, rows: DataFrame, rules: dict[str, Column]) -> None:
        counts = rows.agg(*(rule.cast("bigint").alias(name) for name, rule in rules.items()))
        labels = counts.select(F.lit(table).alias("table_name"), F.lit(layer).alias("layer"), "*")
        found.append(labels.unpivot(["table_name", "layer"], list(rules), "check_name", "nb_lignes"))

    for table in TABLES:
        for layer, rows in (("silver", layers.silver_named(table)), ("gold", layers.gold_named(table))):
            keys = ["benefit_type" if c == "type" and layer == "gold" else c for c in KEYS[table]]
            per_key = rows.groupBy(*keys).agg(F.count("*").alias("rows"))
            add(table, layer, per_key, {"duplicate_key": F.coalesce(F.sum(F.col("rows") - 1), F.lit(0))})
        blank = {"blank_required": F.count_if(any_blank(REQUIRED[table] if table == "job_postings" else KEYS[table]))}
        plausible = {
            "salary_order": F.count_if(Q.salary_order_violation()),
            "date_order": F.count_if(Q.date_order_violation()),
            "negative_value": F.count_if(F.coalesce(F.least("views", "applies", *Q.SALARIES) < 0, F.lit(False))),
            "salary_outlier": F.count_if(Q.salary_outlier()),
        }
        add(table, "silver", layers.silver_named(table), blank | (plausible if table == "job_postings" else {}))
    return Q.union_all(found).select("check_name", "table_name", "layer", "nb_lignes")
