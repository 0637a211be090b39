"""Postings over time: every state a posting was in, and the stock of open postings day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobmart.operators.temporal import DAY_MS, merge_states
from jobmart.plans import silver as S

STATE_COLUMNS = [
    "company_id", "title", "location", "formatted_work_type", "remote_allowed", "max_salary", "med_salary", "min_salary", "pay_period", "currency",
]
#: First and last millisecond of the years 1 to 9999, which dates can hold.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def posting_history(bronze: DataFrame) -> DataFrame:
    """Each state of a posting with the time from which and until which it was current.

    Versions that repeat the state before them only count in ``nb_versions``.
    """
    versions = S.posting_versions(bronze).select("job_id", F.col("listed_time").alias("valid_from"), *STATE_COLUMNS)
    return merge_states(versions, ["job_id"], "valid_from", STATE_COLUMNS, "valid_to", "nb_versions")


def open_postings_by_day(postings: DataFrame, job_industries: DataFrame) -> DataFrame:
    """Clean postings that open, end and stay open on each (UTC) day of change, per posting industry.

    A posting ends when it expires or is closed, whichever is first. Ends before
    the listing don't count; without an end it ends when it opens. Postings
    without an industry count under a null one.
    """
    known = lambda c: F.when(F.col(c).between(FIRST_MS, LAST_MS), F.col(c))
    listed = postings.select("job_id", known("listed_time").alias("opens"), known("expiry").alias("expiry"), known("closed_time").alias("closed"))
    ends = F.least(*(F.when(F.col(c) >= F.col("opens"), F.col(c)) for c in ("expiry", "closed")))
    day = lambda c: F.date_add(F.lit("1970-01-01").cast("date"), F.expr(f"CAST(floor({c} / {DAY_MS}D) AS INT)"))
    periods = listed.where("opens IS NOT NULL").select("job_id", "opens", F.coalesce(ends, "opens").alias("ends"))
    periods = periods.join(job_industries.select("job_id", "industry_id"), "job_id", "left")
    change = lambda c, opened: F.struct(day(c).alias("day"), F.lit(opened).alias("opened"), F.lit(1 - opened).alias("ended"))
    changes = periods.select("industry_id", F.inline(F.array(change("opens", 1), change("ends", 0))))
    days = changes.groupBy("industry_id", "day").agg(F.sum("opened").alias("opened"), F.sum("ended").alias("ended"))
    so_far = Window.partitionBy("industry_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn("still_open", F.sum(F.col("opened") - F.col("ended")).over(so_far))
