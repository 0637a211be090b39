"""Business analyses over the gold tables: rankings, shares and distributions.

Each function aggregates first (partial aggregation on the map side, so a
busy company or industry is pre-reduced before any shuffle) and only then
ranks, limits or computes shares over the aggregated rows.

Where a gold table is unique on a key by construction, a row count stands
for a distinct count: gold postings hold one row per job, gold company
industries one row per (company, industry), and so on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobmart.functions import (
    id_format,
    mean_double,
    mean_half_up,
    non_blank,
    percent_half_up,
    repair_id,
    size_label,
    sum_money,
)
from jobmart.operators import share_of_total, top_k, top_n_per_group


def _rows() -> Column:
    """Row count as bigint."""
    return F.count(F.lit(1)).cast("bigint")


def _count_by(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    return df.groupBy(*keys).agg(_rows().alias(name))


def top_titles_by_industry(job_industries: DataFrame, n: int = 10) -> DataFrame:
    """Most-posted titles per industry with their rank (``rang`` <= n).

    Gold job industries carry each clean posting's title, and every one of
    their jobs is a gold posting, so the pairing with gold postings is the
    table itself.
    """
    counts = _count_by(job_industries, ["industry_id", "title"], "nb_offres")
    ranked = top_n_per_group(counts, ["industry_id"], [F.desc("nb_offres"), F.asc("title")], n)
    return ranked.select("industry_id", "title", "nb_offres", "rang").orderBy("industry_id", "rang")


def yearly_salaries(postings: DataFrame) -> DataFrame:
    """Postings paid yearly with a maximum salary: (job_id, title, max_salary)."""
    return postings.filter(
        (F.col("pay_period") == F.lit("YEARLY")) & F.col("max_salary").isNotNull()
    ).select("job_id", "title", "max_salary")


def top_salaries_by_industry(
    job_industries: DataFrame, postings: DataFrame, n: int = 10
) -> DataFrame:
    """Best-paid titles per industry by mean yearly ``max_salary``.

    Ranked by the unrounded mean, shown rounded half up to 2 places. Sums
    are exact (whole millionths), so ties and rounding never depend on the
    order rows were added in.
    """
    pairs = job_industries.select("job_id", "industry_id").join(
        yearly_salaries(postings), "job_id"
    )
    groups = pairs.groupBy("industry_id", "title").agg(
        sum_money("max_salary").alias("_sum"), _rows().alias("_n")
    )
    ranked = top_n_per_group(
        groups.withColumn("_mean", mean_double("_sum", "_n")),
        ["industry_id"],
        [F.desc("_mean"), F.asc("title")],
        n,
    )
    return ranked.select(
        "industry_id", "title", mean_half_up("_sum", "_n").alias("avg_max_salary"), "rang"
    ).orderBy("industry_id", "rang")


def _size_shares(df: DataFrame, size: Column, with_order: bool) -> DataFrame:
    groups = df.groupBy(size.alias("company_size")).agg(_rows().alias("nb_offres"))
    shares = share_of_total(groups, "nb_offres")
    cols = [size_label("company_size").alias("company_size_label"), "nb_offres", "pourcentage"]
    if with_order:
        cols = [F.col("company_size").alias("company_size_order")] + cols
    return shares.orderBy("company_size").select(*cols)


def postings_by_company_size(postings: DataFrame) -> DataFrame:
    """Postings per company size of matched companies, unknown size (-1) included.

    A gold posting has a company size exactly when it matched a published
    company (clean companies never hold a NULL size), so the filter below
    is the pairing with gold companies.
    """
    matched = postings.filter(F.col("company_size").isNotNull())
    return _size_shares(matched, F.col("company_size"), with_order=False)


def postings_by_known_company_size(postings: DataFrame) -> DataFrame:
    """Postings per known size class 0..7 (unmatched and unknown size left out)."""
    known = postings.filter(F.col("company_size").between(0, 7))
    return _size_shares(known, F.col("company_size"), with_order=True)


def postings_by_industry(job_industries: DataFrame) -> DataFrame:
    """Share of job-industry pairs per industry, largest first."""
    groups = _count_by(job_industries, ["industry_id"], "nb_offres")
    return share_of_total(groups, "nb_offres").orderBy(F.desc("nb_offres"), F.asc("industry_id"))


def postings_by_work_type(postings: DataFrame, keep_missing: bool = False) -> DataFrame:
    """Share of postings per work type, largest first.

    ``keep_missing`` keeps NULL and blank types as groups of their own and
    in the denominator; otherwise they are left out.
    """
    rows = postings if keep_missing else postings.filter(non_blank("formatted_work_type"))
    groups = rows.groupBy(F.col("formatted_work_type").alias("type_emploi")).agg(
        _rows().alias("nb_offres")
    )
    return share_of_total(groups, "nb_offres").orderBy(
        F.desc("nb_offres"), F.asc_nulls_last("type_emploi")
    )


def _top_values(df: DataFrame, value: str, name: str, k: int) -> DataFrame:
    groups = _count_by(df, [value], name)
    return top_k(groups, [F.desc(name), F.asc(value)], k)


def top_company_industries(company_industries: DataFrame, k: int = 10) -> DataFrame:
    """Industries with the most companies (one gold row per company and industry)."""
    return _top_values(company_industries, "industry", "nb_entreprises", k)


def top_company_specialities(company_specialities: DataFrame, k: int = 10) -> DataFrame:
    """Specialities with the most companies; ``ETL`` and ``etl`` stay apart."""
    return _top_values(company_specialities, "speciality", "nb_entreprises", k)


FOLLOWER_COLUMNS = ["company_name", "follower_count", "employee_count", "company_size_label", "country"]


def top_companies_by_followers(employee_counts: DataFrame, k: int = 10, columns: list[str] = FOLLOWER_COLUMNS) -> DataFrame:
    """Companies with the most followers in their latest valid snapshot; ties go to the smaller id."""
    return top_k(employee_counts, [F.desc("follower_count"), F.asc("company_id")], k).select(columns)


def companies_by_country(companies: DataFrame, k: int = 20) -> DataFrame:
    """Countries with the most published companies (one gold row per company)."""
    return _top_values(companies.filter(non_blank("country")), "country", "nb_entreprises", k)


def top_skills(job_skills: DataFrame, k: int = 10) -> DataFrame:
    """Skill codes requested by the most clean postings."""
    return _top_values(job_skills, "skill_abr", "nb_offres", k)


def top_benefits(benefits: DataFrame, k: int = 10) -> DataFrame:
    """Most frequent benefits; one inferred and one declared row count twice."""
    return _top_values(benefits, "benefit_type", "nb_offres", k)


def drilldown(ranking: DataFrame, industry_id: str) -> DataFrame:
    """One industry's slice of a per-industry ranking, by rank."""
    return ranking.filter(F.col("industry_id") == F.lit(industry_id)).orderBy("rang")


def industry_choices(job_industries: DataFrame) -> DataFrame:
    """Industries offered for the drill-down, sorted as text.

    Every industry with a gold pair has a rank-1 title, so these are the
    industries of the most-posted-titles ranking.
    """
    return job_industries.select("industry_id").distinct().orderBy("industry_id")


def top_skills_by_industry(
    job_skills: DataFrame, job_industries: DataFrame, n: int = 10
) -> DataFrame:
    """Skill codes requested by the most postings within each industry.

    ``job_skills`` may be the gold or the silver table: pairing with gold
    job industries already restricts to clean postings. Both sides are
    unique per (job, value), so a row count is a distinct-job count.
    """
    pairs = job_skills.select("job_id", "skill_abr").join(
        job_industries.select("job_id", "industry_id"), "job_id"
    )
    counts = _count_by(pairs, ["industry_id", "skill_abr"], "nb_offres")
    ranked = top_n_per_group(counts, ["industry_id"], [F.desc("nb_offres"), F.asc("skill_abr")], n)
    return ranked.select("industry_id", "skill_abr", "nb_offres", "rang").orderBy(
        "industry_id", "rang"
    )


def postings_by_company(postings: DataFrame, k: int = 20) -> DataFrame:
    """Companies with the most clean postings, with name and size label."""
    groups = (
        postings.filter(F.col("company_id").isNotNull())
        .groupBy("company_id")
        .agg(
            F.max("company_name").alias("company_name"),
            F.max("company_size_label").alias("company_size_label"),
            _rows().alias("nb_offres"),
        )
    )
    return top_k(groups, [F.desc("nb_offres"), F.asc("company_id")], k)


def salary_by_company_size(postings: DataFrame) -> DataFrame:
    """Mean yearly salary bounds per company size label (NULL size is unknown)."""
    yearly = postings.filter(F.col("pay_period") == F.lit("YEARLY"))
    groups = yearly.groupBy("company_size_label").agg(
        _rows().alias("nb_offres"),
        sum_money("min_salary").alias("_smin"),
        F.count("min_salary").alias("_nmin"),
        sum_money("max_salary").alias("_smax"),
        F.count("max_salary").alias("_nmax"),
    )
    return groups.select(
        "company_size_label",
        "nb_offres",
        mean_half_up("_smin", "_nmin").alias("avg_min_salary"),
        mean_half_up("_smax", "_nmax").alias("avg_max_salary"),
    ).orderBy("company_size_label")


def _skill_sets(job_skills: DataFrame) -> DataFrame:
    """Each job's distinct skills as one sorted array (bounded by the skill vocabulary)."""
    return job_skills.groupBy("job_id").agg(F.array_sort(F.collect_set("skill_abr")).alias("skills"))


def _pairs_of_sets(weighted: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, skill_a, skill_b, nb_offres) from rows of (keys, skills, jobs): each set's
    pairs (skill_a < skill_b) listed once and weighted by the jobs holding that set."""
    pairs = F.flatten(
        F.transform(
            "skills",
            lambda x, i: F.transform(
                F.slice("skills", i + 2, F.size("skills")),
                lambda y: F.struct(x.alias("skill_a"), y.alias("skill_b")),
            ),
        )
    )
    exploded = weighted.select(*keys, F.explode(pairs).alias("p"), "jobs").select(*keys, "p.*", "jobs")
    return exploded.groupBy(*keys, "skill_a", "skill_b").agg(F.sum("jobs").cast("bigint").alias("nb_offres"))


def skill_pairs(job_skills: DataFrame, k: int = 20) -> DataFrame:
    """Pairs of skill codes most often requested together.

    Each job's distinct skills become one sorted set (bounded by the skill
    vocabulary), identical sets are counted once with a weight, and only
    then are a set's pairs listed, so the work grows with the number of
    distinct skill sets rather than with the number of jobs.
    """
    weighted = _skill_sets(job_skills).groupBy("skills").agg(_rows().alias("jobs"))
    counts = _pairs_of_sets(weighted, [])
    return top_k(counts, [F.desc("nb_offres"), F.asc("skill_a"), F.asc("skill_b")], k)


def skill_pairs_by_industry(job_skills: DataFrame, job_industries: DataFrame, n: int = 10) -> DataFrame:
    """The skill pairs most often requested together within each posting industry.

    As for ``skill_pairs``, but identical skill sets are counted once per
    industry, and the ten pairs of each industry are ranked (``rang``).
    """
    weighted = (
        _skill_sets(job_skills)
        .join(job_industries.select("job_id", "industry_id"), "job_id")
        .groupBy("industry_id", "skills")
        .agg(_rows().alias("jobs"))
    )
    counts = _pairs_of_sets(weighted, ["industry_id"])
    ranked = top_n_per_group(
        counts, ["industry_id"], [F.desc("nb_offres"), F.asc("skill_a"), F.asc("skill_b")], n
    )
    return ranked.select("industry_id", "skill_a", "skill_b", "nb_offres", "rang").orderBy(
        "industry_id", "rang"
    )


QUARTILE_BUCKETS = 128


def nearest_rank_quartiles(
    values: DataFrame, group: str, value: str, buckets: int = QUARTILE_BUCKETS
) -> DataFrame:
    """Exact nearest-rank quartiles of ``value`` per ``group``: (group, nb_offres, p25, p50, p75).

    For p in 25/50/75 the answer is the smallest value whose running count
    reaches ceil(p * n / 100). No group is ranked in one task:

    1. rows are counted per (group, value), so repeated values collapse on
       the map side;
    2. each group's distinct values are cut into ``buckets`` ordered buckets
       at approximate quantiles (a mergeable sketch per group); the cut
       points only balance the work, the answer does not depend on them;
    3. bucket totals give each bucket's rank range, and so the bucket that
       holds each target rank;
    4. only those buckets (at most three per group) are ranked, one window
       partition per bucket and quartile.

    NULL values are left out.
    """
    freq = (
        values.filter(F.col(value).isNotNull())
        .groupBy(group, value)
        .agg(_rows().alias("_c"))
    )
    fractions = [i / buckets for i in range(1, buckets)]
    cuts = freq.groupBy(group).agg(
        F.percentile_approx(value, fractions, 10_000).alias("_cuts")
    )
    bucketed = freq.join(cuts, group).select(
        group,
        value,
        "_c",
        F.size(F.filter("_cuts", lambda cut: cut < F.col(value))).alias("_b"),
    )
    totals = bucketed.groupBy(group, "_b").agg(F.sum("_c").alias("_bc"))
    running = Window.partitionBy(group).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    ranges = totals.select(
        group,
        "_b",
        (F.sum("_bc").over(running) - F.col("_bc")).alias("_start"),
        F.sum("_bc").over(running).alias("_end"),
        F.sum("_bc").over(Window.partitionBy(group)).alias("_n"),
    )
    n = F.col("_n")
    targets = {"p25": (n + 3) / 4, "p50": (n + 1) / 2, "p75": (n * 3 + 3) / 4}
    wanted = ranges.select(
        group,
        "_b",
        "_n",
        F.explode(
            F.array(*[F.struct(F.lit(k).alias("_q"), F.floor(t).alias("_rank")) for k, t in targets.items()])
        ).alias("_t"),
        "_start",
        "_end",
    ).filter((F.col("_t._rank") > F.col("_start")) & (F.col("_t._rank") <= F.col("_end")))
    wanted = wanted.select(
        group, "_b", "_n", F.col("_t._q").alias("_q"), (F.col("_t._rank") - F.col("_start")).alias("_local")
    )
    inside = Window.partitionBy(group, "_b", "_q").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    reached = (
        bucketed.join(wanted, [group, "_b"])
        .withColumn("_cum", F.sum("_c").over(inside))
        .filter(F.col("_cum") >= F.col("_local"))
    )
    return reached.groupBy(group).agg(
        F.max("_n").cast("bigint").alias("nb_offres"),
        *[F.min(F.when(F.col("_q") == F.lit(k), F.col(value))).alias(k) for k in targets],
    )


def salary_percentiles_by_industry(job_industries: DataFrame, postings: DataFrame) -> DataFrame:
    """Exact nearest-rank quartiles of yearly ``max_salary`` per industry."""
    pairs = job_industries.select("job_id", "industry_id").join(
        yearly_salaries(postings), "job_id"
    )
    return nearest_rank_quartiles(pairs, "industry_id", "max_salary").orderBy("industry_id")


def salary_quartiles_by_currency(postings: DataFrame) -> DataFrame:
    """Exact quartiles of yearly ``max_salary`` per currency, postings without one left out.

    Salary rankings elsewhere mix currencies; this shows how far apart they
    are before any comparison across currencies is read.
    """
    yearly = postings.filter(
        (F.col("pay_period") == F.lit("YEARLY"))
        & F.col("max_salary").isNotNull()
        & non_blank("currency")
    )
    return nearest_rank_quartiles(yearly, "currency", "max_salary").orderBy("currency")


def salary_by_experience_level(postings: DataFrame) -> DataFrame:
    """Exact quartiles of yearly ``max_salary`` per experience level, missing levels left out.

    Shows how pay rises with seniority; currencies are mixed, as in every
    salary ranking here.
    """
    yearly = postings.filter(
        (F.col("pay_period") == F.lit("YEARLY"))
        & F.col("max_salary").isNotNull()
        & non_blank("formatted_experience_level")
    )
    return nearest_rank_quartiles(yearly, "formatted_experience_level", "max_salary").orderBy(
        "formatted_experience_level"
    )


def postings_by_company_size_and_industry(job_industries: DataFrame, postings: DataFrame) -> DataFrame:
    """Per posting industry, postings per company size class with their share of the industry.

    Unknown sizes (an unknown marker or no matched company) form one class,
    ordered last. The share window is partitioned by industry and runs over
    at most nine aggregated rows per industry.
    """
    known = F.col("company_size").between(0, 7)
    sized = job_industries.select("job_id", "industry_id").join(
        postings.select(
            "job_id",
            F.when(known, F.col("company_size")).alias("company_size_order"),
            "company_size_label",
        ),
        "job_id",
    )
    groups = sized.groupBy("industry_id", "company_size_order", "company_size_label").agg(
        _rows().alias("nb_offres")
    )
    total = F.sum("nb_offres").over(Window.partitionBy("industry_id"))
    return groups.withColumn("pourcentage", percent_half_up(F.col("nb_offres"), total)).orderBy(
        F.asc("industry_id"), F.asc_nulls_last("company_size_order")
    )


def company_id_repair_audit(bronze_postings: DataFrame, companies: DataFrame) -> DataFrame:
    """Raw posting company ids by format, and how many reach a company after repair.

    Postings are counted per (format, repaired id) before the join, so
    repeated ids and missing ids collapse on the map side and the join sees
    one row per distinct id instead of one per posting.
    """
    ids = companies.select(F.col("company_id").alias("_rid"), F.lit(True).alias("_hit")).distinct()
    per_id = bronze_postings.groupBy(
        id_format("company_id").alias("id_format"), repair_id("company_id").alias("_rid")
    ).agg(_rows().alias("_n"))
    joined = per_id.join(ids, "_rid", "left")
    return (
        joined.groupBy("id_format")
        .agg(
            F.sum("_n").cast("bigint").alias("nb_lignes"),
            F.sum(F.when(F.col("_hit"), F.col("_n")).otherwise(F.lit(0))).cast("bigint").alias("nb_matched"),
        )
        .orderBy("id_format")
    )


def postings_by_experience_level(postings: DataFrame) -> DataFrame:
    """Share of clean postings per experience level, missing levels left out, largest first."""
    rows = postings.filter(non_blank("formatted_experience_level"))
    groups = rows.groupBy("formatted_experience_level").agg(_rows().alias("nb_offres"))
    return share_of_total(groups, "nb_offres").orderBy(
        F.desc("nb_offres"), F.asc("formatted_experience_level")
    )


def remote_share_by_work_type(postings: DataFrame) -> DataFrame:
    """Per non-blank work type: clean postings and the percent allowing remote work."""
    groups = (
        postings.filter(non_blank("formatted_work_type"))
        .groupBy(F.col("formatted_work_type").alias("type_emploi"))
        .agg(
            _rows().alias("nb_offres"),
            F.count_if(F.col("remote_allowed")).cast("bigint").alias("nb_remote"),
        )
    )
    return groups.withColumn("pourcentage_remote", percent_half_up("nb_remote", "nb_offres")).orderBy(
        F.desc("nb_offres"), F.asc("type_emploi")
    )


def top_locations(postings: DataFrame, k: int = 20) -> DataFrame:
    """The locations with the most clean postings."""
    return _top_values(postings, "location", "nb_offres", k)


MILLIS_PER_DAY = 86_400_000


def postings_by_listing_month(postings: DataFrame) -> DataFrame:
    """Clean postings, and those allowing remote work, per month of listing (UTC).

    ``listed_time`` is in epoch milliseconds; the month comes from the whole
    UTC day, so it does not depend on the session time zone. Postings
    without a listing time are left out.
    """
    day = F.date_from_unix_date(F.floor(F.col("listed_time") / F.lit(MILLIS_PER_DAY)).cast("int"))
    return (
        postings.filter(F.col("listed_time").isNotNull())
        .groupBy(F.date_format(day, "yyyy-MM").alias("listing_month"))
        .agg(_rows().alias("nb_offres"), F.count_if(F.col("remote_allowed")).cast("bigint").alias("nb_remote"))
        .orderBy("listing_month")
    )


#: A word: letters and their combining marks.
WORD = r"\p{L}[\p{L}\p{M}]*"


def industry_keywords(postings: DataFrame, job_industries: DataFrame, n: int = 10) -> DataFrame:
    """The words that are commoner in an industry's job descriptions than in all, by the difference of their shares.

    A posting counts once for each word of its description. Ranked by the exact
    difference, which within an industry orders like ``count * all - count in all * size``.
    """
    found = F.array_distinct(F.transform(F.regexp_extract_all("description", F.lit(WORD), F.lit(0)), F.lower))
    words = postings.where("description IS NOT NULL").select("job_id", F.explode(found).alias("word"))
    links = job_industries.select("job_id", "industry_id")
    sizes = _count_by(links, ["industry_id"], "_size")
    overall = _count_by(words, ["word"], "_total").crossJoin(F.broadcast(postings.agg(_rows().alias("_all"))))
    counts = _count_by(words.join(links, "job_id"), ["industry_id", "word"], "nb_offres").join(sizes, "industry_id").join(overall, "word")
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    lead = counts.withColumn("_lead", exact("nb_offres") * exact("_all") - exact("_total") * exact("_size")).where("_lead > 0")
    ranked = top_n_per_group(lead, ["industry_id"], [F.desc("_lead"), F.asc("word")], n)
    shares = percent_half_up("nb_offres", "_size").alias("pourcentage"), percent_half_up("_total", "_all").alias("pourcentage_total")
    return ranked.select("industry_id", "word", "nb_offres", *shares, "rang")
