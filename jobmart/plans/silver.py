"""Silver tables: cleaned, deduplicated and normalised bronze rows.

The order of the steps is part of the meaning. Postings and companies
choose one version per key first and validate it afterwards, so an invalid
latest version removes the entity; headcount snapshots are validated first,
so an older valid snapshot survives an invalid newer one.

Projections over the 27 posting fields are written as SQL expressions and
passed to ``selectExpr`` in one call each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.functions import q, sql_convert, sql_repair_id, sql_str
from jobmart.operators import keep_first
from jobmart.schemas import COMPANIES, JOB_POSTINGS, REQUIRED, UNKNOWN_COMPANY_NAME, UNKNOWN_SIZE

KEY = "_key"
UPPER_POSTING_TEXT = ("title", "pay_period", "currency")
NAMED_POSTING_COLUMNS = tuple(
    ("company_name" if n == "company_id" else n, t) for n, t in JOB_POSTINGS.columns
)


def non_blank(name: str) -> str:
    """SQL: the field holds a character other than a space (NULL is blank)."""
    return f"coalesce(trim(CAST({q(name)} AS STRING)) != '', false)"


def all_non_blank(names: list[str]) -> str:
    return " AND ".join(non_blank(n) for n in names)


def below_zero(name: str) -> str:
    """SQL: strictly negative; NULL is not."""
    return f"coalesce({q(name)} < 0, false)"


def greater(a: str, b: str) -> str:
    """SQL: ``a > b``, where a NULL side is not a violation."""
    return f"coalesce({q(a)} > {q(b)}, false)"


def asc(name: str) -> str:
    return f"{q(name)} ASC NULLS LAST"


def desc(name: str) -> str:
    return f"{q(name)} DESC NULLS LAST"


def _tie_order(columns, skip: tuple[str, ...]) -> list[str]:
    """The remaining columns in table order, ascending, NULLs last."""
    return [asc(name) for name, _ in columns if name not in skip]


def latest_posting_versions(bronze: DataFrame, columns=JOB_POSTINGS.columns) -> DataFrame:
    """Steps 1 and 2 of the clean postings: required fields, then one version per job.

    The newest ``listed_time`` wins (NULL last); ties go to the row smallest
    in the other columns in table order. Keyed on the trimmed ``job_id``,
    which is returned in ``_key``.
    """
    rows = bronze.filter(all_non_blank(REQUIRED["job_postings"]))
    order = [desc("listed_time")] + _tie_order(columns, ("job_id", "listed_time")) + [asc("job_id")]
    return keep_first(rows, "trim(job_id)", order, KEY)


def posting_is_valid(keep_null_counts: bool = False) -> str:
    """SQL for step 3: salaries NULL or >= 0, counts >= 0, min <= max, listed <= expiry."""
    rules = [f"NOT {below_zero(c)}" for c in ("min_salary", "med_salary", "max_salary")]
    if keep_null_counts:
        rules += [f"NOT {below_zero('views')}", f"NOT {below_zero('applies')}"]
    else:
        rules += ["coalesce(views >= 0 AND applies >= 0, false)"]
    rules += [f"NOT {greater('min_salary', 'max_salary')}", f"NOT {greater('listed_time', 'expiry')}"]
    return " AND ".join(rules)


def _normalised(columns, company: str, zero_counts: bool) -> list[str]:
    """SQL for step 4: trim text, upper-case title, pay period and currency,
    repair the company id (or default the company name), flags NULL to false."""
    out = []
    for name, type_name in columns:
        c = q(name)
        if name == "job_id":
            expr = KEY
        elif name == "company_id":
            expr = sql_repair_id(c)
        elif name == "company_name":
            expr = f"coalesce(nullif(trim({c}), ''), {sql_str(UNKNOWN_COMPANY_NAME)})"
        elif name in UPPER_POSTING_TEXT:
            expr = f"upper(trim({c}))"
        elif name in ("remote_allowed", "sponsored"):
            expr = f"coalesce({c}, false)"
        elif name in ("applies", "views") and zero_counts:
            expr = f"coalesce({c}, CAST(0 AS BIGINT))"
        elif type_name == "string":
            expr = f"trim({c})"
        else:
            expr = c
        out.append(f"{expr} AS {c}")
    return out


def postings_from_versions(latest: DataFrame, keep_null_counts: bool = False) -> DataFrame:
    """Steps 3 and 4 applied to the chosen version of each job."""
    return latest.filter(posting_is_valid(keep_null_counts)).selectExpr(
        *_normalised(JOB_POSTINGS.columns, "company_id", keep_null_counts)
    )


def silver_job_postings(bronze: DataFrame, keep_null_counts: bool = False) -> DataFrame:
    """Clean postings, one row per job.

    ``keep_null_counts`` treats missing views or applies as zero instead of
    removing the job.
    """
    return postings_from_versions(latest_posting_versions(bronze), keep_null_counts)


def posting_versions(bronze: DataFrame) -> DataFrame:
    """All versions of each job with a time, one for each ``listed_time``, written as clean postings but not validated."""
    rows = bronze.filter(f"{all_non_blank(REQUIRED['job_postings'])} AND listed_time IS NOT NULL")
    order = _tie_order(JOB_POSTINGS.columns, ("job_id", "listed_time")) + [asc("job_id")]
    versions = keep_first(rows, "struct(trim(job_id) AS job_id, listed_time)", order, "_version").withColumn(KEY, F.col("_version.job_id"))
    return versions.selectExpr(*_normalised(JOB_POSTINGS.columns, "company_id", False))


def silver_job_postings_named(text: DataFrame) -> DataFrame:
    """Postings-script cleaning over the 27 text columns of the strict load.

    Numbers and flags convert as in the tolerant load, but text that does
    not convert becomes NULL and the row stays. Same required fields and
    version choice as the main cleaning; only salary rules are checked
    (views, applies and expiry are not); the raw company field is kept as
    ``company_name`` with a default, and missing views and applies become 0.
    """
    columns = NAMED_POSTING_COLUMNS
    typed = text.selectExpr(*[f"{sql_convert(q(n), t)} AS {q(n)}" for n, t in columns])
    latest = latest_posting_versions(typed, columns)
    salary_ok = " AND ".join(
        [f"NOT {below_zero(c)}" for c in ("min_salary", "med_salary", "max_salary")]
        + [f"NOT {greater('min_salary', 'max_salary')}"]
    )
    return latest.filter(salary_ok).selectExpr(*_normalised(columns, "company_name", True))


def chosen_company_records(bronze: DataFrame) -> DataFrame:
    """Steps 1 and 2 of the clean companies: required fields, one row per trimmed id.

    The row smallest in the other columns in table order wins (ascending,
    NULLs last), so the choice never depends on arrival order.
    """
    rows = bronze.filter(all_non_blank(REQUIRED["companies"]))
    order = _tie_order(COMPANIES.columns, ("company_id",)) + [asc("company_id")]
    return keep_first(rows, "trim(company_id)", order, KEY)


def companies_from_records(chosen: DataFrame) -> DataFrame:
    """Steps 3 and 4: drop impossible sizes, normalise text, mark unknown size."""
    out = []
    for name, _ in COMPANIES.columns:
        c = q(name)
        if name == "company_id":
            expr = KEY
        elif name in ("state", "country"):
            expr = f"upper(trim({c}))"
        elif name == "company_size":
            expr = f"coalesce({c}, CAST({UNKNOWN_SIZE} AS BIGINT))"
        else:
            expr = f"trim({c})"
        out.append(f"{expr} AS {c}")
    return chosen.filter("company_size IS NULL OR company_size BETWEEN 0 AND 7").selectExpr(*out)


def silver_companies(bronze: DataFrame) -> DataFrame:
    """Clean companies, one row per trimmed company id."""
    return companies_from_records(chosen_company_records(bronze))


def valid_snapshots(bronze: DataFrame) -> DataFrame:
    """Snapshots with an id and non-negative, non-null headcount and followers."""
    return bronze.filter(
        f"{non_blank('company_id')} AND coalesce(employee_count >= 0, false)"
        " AND coalesce(follower_count >= 0, false)"
    )


def latest_snapshots(valid: DataFrame) -> DataFrame:
    """Newest valid snapshot per trimmed company id, ties by id, headcount, followers."""
    order = [desc("time_recorded"), asc("company_id"), asc("employee_count"), asc("follower_count")]
    return keep_first(valid, "trim(company_id)", order, KEY)


def snapshots_output(latest: DataFrame) -> DataFrame:
    return latest.selectExpr(
        f"{KEY} AS company_id", "employee_count", "follower_count", "time_recorded"
    )


def silver_employee_counts(bronze: DataFrame) -> DataFrame:
    """Latest valid headcount snapshot per company."""
    return snapshots_output(latest_snapshots(valid_snapshots(bronze)))


def _bridge(bronze: DataFrame, table: str, upper: bool = False) -> DataFrame:
    key, other = REQUIRED[table]
    value = f"upper(trim({q(other)}))" if upper else f"trim({q(other)})"
    return (
        bronze.filter(all_non_blank([key, other]))
        .selectExpr(f"trim({q(key)}) AS {q(key)}", f"{value} AS {q(other)}")
        .distinct()
    )


def silver_benefits(bronze: DataFrame) -> DataFrame:
    """Distinct (job, inferred, type) with the flag defaulted to false.

    A benefit both inferred and declared for one job stays as two rows.
    """
    return (
        bronze.filter(all_non_blank(REQUIRED["benefits"]))
        .selectExpr("trim(job_id) AS job_id", "coalesce(inferred, false) AS inferred", "trim(type) AS type")
        .distinct()
    )


def silver_job_skills(bronze: DataFrame) -> DataFrame:
    """Distinct (job, skill code), the code trimmed and upper-cased."""
    return _bridge(bronze, "job_skills", upper=True)


def silver_job_industries(bronze: DataFrame) -> DataFrame:
    """Distinct (job, industry code), codes compared as text."""
    return _bridge(bronze, "job_industries")


def silver_company_industries(bronze: DataFrame) -> DataFrame:
    """Distinct (company, industry name), case kept."""
    return _bridge(bronze, "company_industries")


def silver_company_specialities(bronze: DataFrame) -> DataFrame:
    """Distinct (company, speciality), case kept."""
    return _bridge(bronze, "company_specialities")


SILVER_BUILDERS = {
    "job_postings": silver_job_postings,
    "benefits": silver_benefits,
    "job_skills": silver_job_skills,
    "job_industries": silver_job_industries,
    "companies": silver_companies,
    "employee_counts": silver_employee_counts,
    "company_industries": silver_company_industries,
    "company_specialities": silver_company_specialities,
}
