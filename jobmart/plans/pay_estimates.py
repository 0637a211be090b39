"""Estimates of the yearly pay of postings that state none, learned from those that do.

Every value of an attribute (a title, a place, a skill) moves the estimate away
from the median pay by as much as postings with that value differ from it. How
far each attribute is trusted is learned on other postings than its values' effects.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmart.operators import left_join_values
from jobmart.sources.tables import ensure_checkpoint_dir

ATTRIBUTES = ["title", "company_id", "location", "formatted_experience_level", "formatted_work_type", "company_size", "remote_allowed"]
LINKED = ["skill_abr", "industry_id"]
#: The words of a title tell of postings whose whole title is rare.
TITLE_WORD = "title_word"
NAMES = [*ATTRIBUTES, *LINKED, TITLE_WORD]
#: Pay differs from the median by a factor of e to this power at most, in learning; a misplaced decimal point can't move much.
LARGEST_DEVIATION = 2.0
#: A value's effect counts as if so many further postings with it had the median pay.
SHRINK = 5.0
#: As the same for the trust in each attribute.
RIDGE = 1.0


def _held_out() -> Column:
    return F.substring("job_id", -1, 1).isin("0", "5")


def _attribute_rows(postings: DataFrame, linked: list[DataFrame]) -> DataFrame:
    """``attribute, value`` of each posting with its other columns, a row for each value; every posting has a title row."""
    others = [c for c in postings.columns if c not in ATTRIBUTES]
    title = F.coalesce("title", F.lit(""))
    values = postings.select(*others, title.alias("title"), *(F.col(c).cast("string").alias(c) for c in ATTRIBUTES[1:]))
    found = values.unpivot(others, ATTRIBUTES, "attribute", "value").where("value IS NOT NULL")
    for name, table in zip(LINKED, linked, strict=True):
        links = table.select("job_id", F.lit(name).alias("attribute"), F.col(name).alias("value"))
        found = found.unionByName(postings.select(*others).join(links, "job_id"))
    words = F.array_distinct(F.split(F.lower("title"), r"\s+"))
    return found.unionByName(postings.select(*others, F.lit(TITLE_WORD).alias("attribute"), F.explode(words).alias("value")))


def _expected(rows: DataFrame, effects: DataFrame, total: str, n: str) -> DataFrame:
    """One row for each posting of ``rows`` with the mean effect of its values by attribute; unseen values have none."""
    effect = F.coalesce(F.col(total) / (F.col(n) + SHRINK), F.lit(0.0))
    joined = left_join_values(rows, effects.select("attribute", "value", "rows", total, n), ["attribute", "value"], "rows")
    means = [F.coalesce(F.avg(F.when(F.col("attribute") == a, effect)), F.lit(0.0)).alias(f"by_{a}") for a in NAMES]
    return joined.groupBy("job_id", "max_usd", "deviation").agg(*means)


def estimate_missing_salaries(gold_postings: DataFrame, pay: DataFrame, job_skills: DataFrame, job_industries: DataFrame) -> DataFrame:
    """Estimated yearly maximum pay in US dollars of postings without any salary, and of a held-out fifth of the others.

    ``pay`` is the table of ``market.salaries_usd``. Held out are jobs whose id ends in 0
    or 5: nothing is learned from them, and ``max_usd`` is their true pay to compare with.
    A posting with unknown attributes only gets the median. Without pay to learn from there are no rows.
    """
    yearly = pay.where("pay_period = 'YEARLY' AND max_usd IS NOT NULL").select("job_id", "max_usd")
    median = yearly.where(~_held_out()).agg(F.percentile_approx("max_usd", 0.5, 10_000)).first()[0]
    ensure_checkpoint_dir(gold_postings.sparkSession)
    median = None if median is None else max(float(median), 1.0)
    unpaid = F.coalesce("min_salary", "med_salary", "max_salary").isNull()
    postings = gold_postings.select("job_id", *ATTRIBUTES, unpaid.alias("unpaid")).join(yearly, "job_id", "left")
    postings = postings.where(F.lit(median is not None) & (F.col("unpaid") | F.col("max_usd").isNotNull())).drop("unpaid")
    deviation = F.ln(F.greatest("max_usd", F.lit(1.0)) / (median or 1.0))
    clipped = F.greatest(F.least(deviation, F.lit(LARGEST_DEVIATION)), F.lit(-LARGEST_DEVIATION))
    learned = F.col("max_usd").isNotNull() & ~_held_out()
    postings = postings.withColumn("deviation", F.when(learned, clipped))
    rows = _attribute_rows(postings, [job_skills, job_industries]).checkpoint()

    first_half = F.when(F.pmod(F.xxhash64("job_id"), F.lit(2)) == 0, F.col("deviation"))
    effects = rows.groupBy("attribute", "value").agg(
        F.count("*").alias("rows"), F.sum("deviation").alias("total"), F.count("deviation").alias("n"),
        F.sum(first_half).alias("half_total"), F.count(first_half).alias("half_n"),
    ).checkpoint()
    second_half = rows.where(F.col("deviation").isNotNull() & first_half.isNull())
    trust = _trust(_expected(second_half, effects, "half_total", "half_n"))
    asked = _expected(rows.where("deviation IS NULL"), effects, "total", "n")
    change = sum((F.col(f"by_{a}") * w for a, w in trust.items()), F.lit(0.0))
    return asked.select("job_id", "max_usd", (F.exp(change) * (median or 1.0)).alias("estimated_max_usd"))


def _trust(expected: DataFrame) -> dict[str, float]:
    """Weights of the attributes by least squares, from sums that Spark adds up over all postings."""
    columns = [F.col(f"by_{a}") for a in NAMES]
    products = [F.sum(a * b) for a in columns for b in [*columns, F.col("deviation")]]
    sums = np.array([s or 0.0 for s in expected.agg(*products).first()]).reshape(len(NAMES), len(NAMES) + 1)
    weights = np.linalg.solve(sums[:, :-1] + RIDGE * np.eye(len(NAMES)), sums[:, -1])
    return dict(zip(NAMES, weights.tolist(), strict=True))
