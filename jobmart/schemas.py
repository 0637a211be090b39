"""Declared shape of the eight job-board sources and of their clean keys.

Every source arrives as text. A source column is declared with the type its
bronze table stores; CSV fields bind by position, JSON fields by key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

SPARK_TYPES = {
    "string": T.StringType(),
    "double": T.DoubleType(),
    "bigint": T.LongType(),
    "boolean": T.BooleanType(),
}


@dataclass(frozen=True)
class Source:
    """One landing-area source.

    ``columns`` are the bronze names and types in field order. ``raw_names``
    are the names the raw file carries in the same positions (the postings
    file heads its company-id field ``company_name``). ``fmt`` is ``csv`` or
    ``json``: CSV fields are trimmed of spaces and null tokens become NULL;
    JSON text is kept exactly as given.
    """

    name: str
    fmt: str
    columns: tuple[tuple[str, str], ...]
    raw_names: tuple[str, ...] | None = None

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def raw_column_names(self) -> list[str]:
        return list(self.raw_names) if self.raw_names else self.names

    @property
    def typed_columns(self) -> list[str]:
        return [c for c, t in self.columns if t != "string"]

    def spark_schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, SPARK_TYPES[t], True) for c, t in self.columns])

    def text_schema(self) -> T.StructType:
        """All-text schema under the raw names, as the file reader sees it."""
        return T.StructType([T.StructField(c, T.StringType(), True) for c in self.raw_column_names])


JOB_POSTINGS = Source(
    "job_postings",
    "csv",
    (
        ("job_id", "string"),
        ("company_id", "string"),
        ("title", "string"),
        ("description", "string"),
        ("max_salary", "double"),
        ("med_salary", "double"),
        ("min_salary", "double"),
        ("pay_period", "string"),
        ("formatted_work_type", "string"),
        ("location", "string"),
        ("applies", "bigint"),
        ("original_listed_time", "bigint"),
        ("remote_allowed", "boolean"),
        ("views", "bigint"),
        ("job_posting_url", "string"),
        ("application_url", "string"),
        ("application_type", "string"),
        ("expiry", "bigint"),
        ("closed_time", "bigint"),
        ("formatted_experience_level", "string"),
        ("skills_desc", "string"),
        ("listed_time", "bigint"),
        ("posting_domain", "string"),
        ("sponsored", "boolean"),
        ("work_type", "string"),
        ("currency", "string"),
        ("compensation_type", "string"),
    ),
    raw_names=(
        "job_id", "company_name", "title", "description", "max_salary", "med_salary",
        "min_salary", "pay_period", "formatted_work_type", "location", "applies",
        "original_listed_time", "remote_allowed", "views", "job_posting_url",
        "application_url", "application_type", "expiry", "closed_time",
        "formatted_experience_level", "skills_desc", "listed_time", "posting_domain",
        "sponsored", "work_type", "currency", "compensation_type",
    ),
)

BENEFITS = Source("benefits", "csv", (("job_id", "string"), ("inferred", "boolean"), ("type", "string")))

JOB_SKILLS = Source("job_skills", "csv", (("job_id", "string"), ("skill_abr", "string")))

JOB_INDUSTRIES = Source("job_industries", "json", (("job_id", "string"), ("industry_id", "string")))

COMPANIES = Source(
    "companies",
    "json",
    (
        ("company_id", "string"),
        ("name", "string"),
        ("description", "string"),
        ("company_size", "bigint"),
        ("state", "string"),
        ("country", "string"),
        ("city", "string"),
        ("zip_code", "string"),
        ("address", "string"),
        ("url", "string"),
    ),
)

EMPLOYEE_COUNTS = Source(
    "employee_counts",
    "csv",
    (
        ("company_id", "string"),
        ("employee_count", "bigint"),
        ("follower_count", "bigint"),
        ("time_recorded", "bigint"),
    ),
)

COMPANY_INDUSTRIES = Source("company_industries", "json", (("company_id", "string"), ("industry", "string")))

COMPANY_SPECIALITIES = Source(
    "company_specialities", "json", (("company_id", "string"), ("speciality", "string"))
)

# The eight sources in load order.
SOURCES: dict[str, Source] = {
    s.name: s
    for s in (
        JOB_POSTINGS,
        BENEFITS,
        JOB_SKILLS,
        JOB_INDUSTRIES,
        COMPANIES,
        EMPLOYEE_COUNTS,
        COMPANY_INDUSTRIES,
        COMPANY_SPECIALITIES,
    )
}
SOURCE_NAMES: list[str] = list(SOURCES)

# Tables that give names to codes and rates to currencies. They are loaded like the CSV sources.
LOOKUPS: dict[str, Source] = {
    s.name: s
    for s in (
        Source("industries", "csv", (("industry_id", "string"), ("industry_name", "string"))),
        Source("skills", "csv", (("skill_abr", "string"), ("skill_name", "string"))),
        Source("exchange_rates", "csv", (("currency", "string"), ("usd_rate", "double"), ("time_recorded", "bigint"))),
    )
}

# The postings file read as 27 text columns under its own header names.
JOB_POSTINGS_TEXT = Source(
    "job_postings",
    "csv",
    tuple((n, "string") for n in JOB_POSTINGS.raw_column_names),
)

# Columns that must hold a non-space character for a row to enter silver.
REQUIRED: dict[str, list[str]] = {
    "job_postings": ["job_id", "title", "location"],
    "benefits": ["job_id", "type"],
    "job_skills": ["job_id", "skill_abr"],
    "job_industries": ["job_id", "industry_id"],
    "companies": ["company_id", "name"],
    "employee_counts": ["company_id"],
    "company_industries": ["company_id", "industry"],
    "company_specialities": ["company_id", "speciality"],
}

# Keys the uniqueness checks test on each silver table.
SILVER_KEYS: dict[str, list[str]] = {
    "job_postings": ["job_id"],
    "benefits": ["job_id", "type"],
    "job_skills": ["job_id", "skill_abr"],
    "job_industries": ["job_id", "industry_id"],
    "companies": ["company_id"],
    "employee_counts": ["company_id", "time_recorded"],
    "company_industries": ["company_id", "industry"],
    "company_specialities": ["company_id", "speciality"],
}

# Keys the uniqueness check tests on the seven narrow gold tables.
GOLD_KEYS: dict[str, list[str]] = {
    "job_postings": ["job_id"],
    "benefits": ["job_id", "benefit_type"],
    "job_skills": ["job_id", "skill_abr"],
    "job_industries": ["job_id", "industry_id"],
    "companies": ["company_id"],
    "company_industries": ["company_id", "industry"],
    "company_specialities": ["company_id", "speciality"],
}

# Company size classes 0..7 and their display labels; any other size,
# the unknown marker -1 and NULL are shown as UNKNOWN_SIZE_LABEL.
SIZE_LABELS: list[tuple[int, str]] = [
    (0, "1 (Très petite)"),
    (1, "2-10"),
    (2, "11-50"),
    (3, "51-200"),
    (4, "201-500"),
    (5, "501-1000"),
    (6, "1001-5000"),
    (7, "5000+"),
]
UNKNOWN_SIZE_LABEL = "Non spécifié"
UNKNOWN_SIZE = -1

# Default for a posting whose own company field is missing or empty.
UNKNOWN_COMPANY_NAME = "Non spécifiée"

# Texts the CSV loader reads as NULL (compared exactly, after trimming spaces).
NULL_TOKENS: list[str] = ["NULL", "null", "N/A", ""]

# Words a boolean field accepts, compared case-insensitively; any plain
# decimal number is also accepted (zero is false, anything else true).
TRUE_WORDS: list[str] = ["true", "t", "yes", "y", "on", "1"]
FALSE_WORDS: list[str] = ["false", "f", "no", "n", "off", "0"]

SALARY_OUTLIER_LIMIT = 1_000_000
