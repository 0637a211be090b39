"""Entry points: one function per job, each taking ``(spark, source_dir)``.

``source_dir`` is the landing area holding the eight raw sources as Parquet
tables of text (``{source_dir}/{name}.parquet``). Each function returns a
lazy DataFrame over the whole sources; the caller decides when to run it.
Jobs that maintain tables (refreshes, merges, streams) write under the
session's warehouse folder and return the resulting table.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from jobmart.plans import analyses as A
from jobmart.plans import approx as X
from jobmart.plans import dashboard as D
from jobmart.plans import history
from jobmart.plans import incremental as I
from jobmart.plans import market
from jobmart.plans import merge as M
from jobmart.plans import named_reports, pay_estimates, profile
from jobmart.plans import quality as Q
from jobmart.plans import refresh as R
from jobmart.plans import silver as S
from jobmart.plans.layers import RebuiltLayers, SourceLayers, StoredLayers
from jobmart.schemas import LOOKUPS, SOURCE_NAMES, SOURCES
from jobmart.sources import loads
from jobmart.sources import raw as raw_sources
from jobmart.sources.stores import Snapshot
from jobmart.sources.tables import (
    built_from,
    mark_building,
    source_fingerprint,
    warehouse_root,
    write_table,
)
from jobmart.streaming.accounting import stream_load_accounting as streaming_accounting
from jobmart.streaming.postings import stream_clean_postings, stream_into_store
from jobmart.streaming.postings import stream_postings_by_industry as streaming_shares

DEFAULT_INDUSTRY = "4"


def layers(spark: SparkSession, source_dir: str) -> SourceLayers:
    """The layers over ``source_dir``: read from the warehouse tables when a
    refresh built them from exactly these source files with these
    definitions, otherwise computed from the sources."""
    root = warehouse_root(spark)
    from_sources = SourceLayers(spark, source_dir)
    if not built_from(spark, root, R.MAIN_MANIFEST, source_dir, SOURCE_NAMES):
        return from_sources
    named = None if built_from(spark, root, R.NAMED_MANIFEST, source_dir, R.NAMED_SOURCES) else from_sources
    return StoredLayers(spark, root, source_dir, named=named)


def _served(spark: SparkSession, source_dir: str, named: bool = False) -> StoredLayers | None:
    """The stored layers when the warehouse tables (main, or postings-script with
    ``named``) were refreshed from exactly these sources by these definitions."""
    L = layers(spark, source_dir)
    if isinstance(L, StoredLayers) and (not named or L.named is None):
        return L
    return None


def _publish(spark: SparkSession, source_dir: str, write, named: bool = False) -> DataFrame:
    """Replace a table under the warehouse root and return it as written.

    ``write(root)`` builds the table from the sources, on every call, and returns
    the path of the version that it wrote. Unless the warehouse was refreshed from the same sources, it is first
    marked as being rebuilt, so that no reader is served a mix of tables built
    from different sources.
    """
    root = warehouse_root(spark)
    if _served(spark, source_dir, named) is None:
        mark_building(spark, root, R.NAMED_MANIFEST if named else R.MAIN_MANIFEST)
    return spark.read.parquet(write(root))


# Loads (bronze).


def _bronze(name: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        def write(root: str) -> str:
            written: dict = {}
            R.write_load_counts(spark, root, "bronze", [R.load_source(spark, source_dir, root, name, written=written)])
            return written["bronze", name]

        return _publish(spark, source_dir, write)

    job.__name__ = f"load_{name}"
    job.__doc__ = (
        f"Load raw {name} into bronze table {name}, replacing it: rejected rows are skipped, and rows "
        f"parsed, loaded and rejected are counted on the write and kept in bronze table load_report."
    )
    return job


load_job_postings = _bronze("job_postings")
load_benefits = _bronze("benefits")
load_job_skills = _bronze("job_skills")
load_job_industries = _bronze("job_industries")
load_companies = _bronze("companies")
load_employee_counts = _bronze("employee_counts")
load_company_industries = _bronze("company_industries")
load_company_specialities = _bronze("company_specialities")


def load_job_postings_strict(spark: SparkSession, source_dir: str) -> DataFrame:
    """Postings as 27 text columns under their header names, written as the postings
    script's bronze table; a malformed record fails the load before anything is written."""
    bronze = R.NAMED_PREFIX + "bronze"

    def write(root: str) -> str:
        written: dict = {}
        R.load_strict_postings(spark, source_dir, root, bronze, written=written)
        return written[bronze, "job_postings"]

    return _publish(spark, source_dir, write, named=True)


def load_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows parsed, loaded and rejected per source, counted on each call."""
    L = SourceLayers(spark, source_dir)
    return Q.union_all([loads.load_accounting(L.raw(n), n) for n in SOURCE_NAMES])


def quarantine_rejected_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every row a tolerant load rejects, with the first field that failed, written as
    the quarantine table bronze.rejected_rows."""
    return _publish(spark, source_dir, lambda root: R.write_rejected(spark, source_dir, root, SOURCE_NAMES))


def list_source_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Manifest of the landing area's source files with their sizes."""
    return raw_sources.list_source_files(spark, source_dir)


# Silver.


def _silver(name: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        def write(root: str) -> str:
            return RebuiltLayers(spark, source_dir, root).silver_path(name)

        return _publish(spark, source_dir, write)

    job.__name__ = f"silver_{name}"
    job.__doc__ = f"Silver {name}: cleaned and deduplicated bronze {name}, written as silver table {name}."
    return job


silver_job_postings = _silver("job_postings")
silver_benefits = _silver("benefits")
silver_job_skills = _silver("job_skills")
silver_job_industries = _silver("job_industries")
silver_companies = _silver("companies")
silver_employee_counts = _silver("employee_counts")
silver_company_industries = _silver("company_industries")
silver_company_specialities = _silver("company_specialities")


def silver_job_postings_keep_null_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean postings where missing views or applies count as zero."""
    return S.silver_job_postings(layers(spark, source_dir).bronze("job_postings"), keep_null_counts=True)


def silver_job_postings_named(spark: SparkSession, source_dir: str) -> DataFrame:
    """Postings-script clean postings, keeping the raw company field as a name; written
    as the postings script's silver table."""

    def write(root: str) -> str:
        return RebuiltLayers(spark, source_dir, root, R.NAMED_PREFIX).silver_path("job_postings", named=True)

    return _publish(spark, source_dir, write, named=True)


# Gold.


def _gold(name: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        def write(root: str) -> str:
            return write_table(RebuiltLayers(spark, source_dir, root).gold(name), root, "gold", name)

        return _publish(spark, source_dir, write)

    job.__name__ = f"gold_{name}"
    job.__doc__ = f"Gold {name}, written as gold table {name}."
    return job


gold_job_postings = _gold("job_postings")
gold_benefits = _gold("benefits")
gold_job_skills = _gold("job_skills")
gold_job_industries = _gold("job_industries")
gold_companies = _gold("companies")
gold_employee_counts = _gold("employee_counts")
gold_company_industries = _gold("company_industries")
gold_company_specialities = _gold("company_specialities")
gold_companies_full = _gold("companies_full")
gold_job_postings_full = _gold("job_postings_full")


def _gold_named(name: str):
    gold = R.NAMED_PREFIX + "gold"

    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        def write(root: str) -> str:
            return write_table(RebuiltLayers(spark, source_dir, root, R.NAMED_PREFIX).gold_named(name), root, gold, name)

        return _publish(spark, source_dir, write, named=True)

    job.__name__ = f"gold_{name}_named"
    job.__doc__ = f"Postings-script gold {name}, written as the postings script's gold table {name}."
    return job


gold_job_postings_named = _gold_named("job_postings")
gold_job_skills_named = _gold_named("job_skills")
gold_job_industries_named = _gold_named("job_industries")
gold_benefits_named = _gold_named("benefits")
gold_job_postings_full_named = _gold_named("job_postings_full")


def _lookup(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A lookup table, loaded like the CSV sources."""
    source = LOOKUPS[name]
    raw = raw_sources.read_text_table(spark, raw_sources.source_path(source_dir, name), source)
    return loads.loaded_rows(loads.parse(raw, source), source)


def _source_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The sources and lookup tables as text, exactly as given."""
    every = {**SOURCES, **LOOKUPS}
    return {n: raw_sources.read_text_table(spark, raw_sources.source_path(source_dir, n), source) for n, source in every.items()}


def profile_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each source column its missing, different and numeric values, and the most frequent one."""
    return profile.profile_columns(_source_tables(spark, source_dir))


def find_join_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which source columns share values, and which would once numbers are written alike."""
    return profile.find_join_keys(_source_tables(spark, source_dir))


def _salaries_usd(spark: SparkSession, source_dir: str) -> DataFrame:
    return market.salaries_usd(layers(spark, source_dir).gold("job_postings"), _lookup(spark, source_dir, "exchange_rates"))


def gold_salaries_usd(spark: SparkSession, source_dir: str) -> DataFrame:
    """Salaries of published postings in US dollars, written as gold table salaries_usd."""
    return _publish(spark, source_dir, lambda root: write_table(_salaries_usd(spark, source_dir), root, "gold", "salaries_usd"))


# Analyses.


def industry_market_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """One readable line for each posting industry: its name, jobs, remote jobs, commonest skill and median pay."""
    L = layers(spark, source_dir)
    lookups = (_lookup(spark, source_dir, n) for n in ("industries", "skills"))
    return market.industry_market_report(
        L.gold("job_industries"), L.gold("job_postings"), L.gold("job_skills"), _salaries_usd(spark, source_dir), *lookups
    )


def vacancies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vacancies behind the clean postings: overlapping postings of a company, title and place as one."""
    return market.vacancies(layers(spark, source_dir).silver("job_postings"))


def company_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headcount and followers of published companies, first and latest."""
    L = layers(spark, source_dir)
    return market.company_growth(L.bronze("employee_counts"), L.gold("companies"))


def estimate_missing_salaries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated yearly pay in US dollars of postings that state none, and of held-out postings that do."""
    L = layers(spark, source_dir)
    return pay_estimates.estimate_missing_salaries(
        L.gold("job_postings"), _salaries_usd(spark, source_dir), L.silver("job_skills"), L.silver("job_industries")
    )


def posting_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every state of each posting with its period, written as silver table posting_history."""
    build = lambda: history.posting_history(layers(spark, source_dir).bronze("job_postings"))
    return _publish(spark, source_dir, lambda root: write_table(build(), root, "silver", "posting_history"))


def open_postings_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Postings that open, end and stay open, per posting industry and day."""
    L = layers(spark, source_dir)
    return history.open_postings_by_day(L.silver("job_postings"), L.silver("job_industries"))


def industry_keywords(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten words that set each posting industry's job descriptions apart from all others."""
    L = layers(spark, source_dir)
    return A.industry_keywords(L.silver("job_postings"), L.gold("job_industries"))


def postings_report_named(spark: SparkSession, source_dir: str) -> DataFrame:
    """The postings script's five analyses over its own gold tables, in one table."""
    return named_reports.postings_report(layers(spark, source_dir))


def quality_report_named(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failing rows per check of the postings script's silver and gold tables."""
    return named_reports.quality_report(layers(spark, source_dir))


def top_titles_by_industry(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten most-posted titles in each posting industry."""
    return A.top_titles_by_industry(layers(spark, source_dir).gold("job_industries"))


def top_salaries_by_industry(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten best-paid titles in each posting industry by mean yearly maximum salary."""
    L = layers(spark, source_dir)
    return A.top_salaries_by_industry(L.silver("job_industries"), L.silver("job_postings"))


def postings_by_company_size(spark: SparkSession, source_dir: str) -> DataFrame:
    """Postings per company size class of matched companies, with shares."""
    return A.postings_by_company_size(layers(spark, source_dir).gold("job_postings"))


def postings_by_known_company_size(spark: SparkSession, source_dir: str) -> DataFrame:
    """Postings per known company size class 0..7, with shares."""
    return A.postings_by_known_company_size(layers(spark, source_dir).gold("job_postings"))


def postings_by_industry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of job-industry pairs per posting industry."""
    return A.postings_by_industry(layers(spark, source_dir).gold("job_industries"))


def postings_by_work_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of clean postings per work type, missing types left out."""
    return A.postings_by_work_type(layers(spark, source_dir).silver("job_postings"))


def postings_by_work_type_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of clean postings per work type, missing types as their own group."""
    return A.postings_by_work_type(
        layers(spark, source_dir).silver("job_postings"), keep_missing=True
    )


def top_company_industries(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten company industries with the most published companies."""
    return A.top_company_industries(layers(spark, source_dir).gold("company_industries"))


def top_company_specialities(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten company specialities with the most published companies."""
    return A.top_company_specialities(layers(spark, source_dir).gold("company_specialities"))


def top_companies_by_followers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten published companies with the most followers."""
    return A.top_companies_by_followers(layers(spark, source_dir).gold("employee_counts"))


def companies_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty countries with the most published companies."""
    return A.companies_by_country(layers(spark, source_dir).gold("companies"), 20)


def companies_by_country_top15(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fifteen countries with the most published companies (dashboard version)."""
    return A.companies_by_country(layers(spark, source_dir).gold("companies"), 15)


def top_skills(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten skill codes requested by the most clean postings."""
    return A.top_skills(layers(spark, source_dir).gold("job_skills"))


def top_benefits(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten most frequent benefits of published postings."""
    return A.top_benefits(layers(spark, source_dir).gold("benefits"))


def industry_drilldown(
    spark: SparkSession, source_dir: str, industry_id: str = DEFAULT_INDUSTRY
) -> DataFrame:
    """One industry's slice of the most-posted-titles ranking."""
    return A.drilldown(top_titles_by_industry(spark, source_dir), industry_id)


def salary_drilldown(
    spark: SparkSession, source_dir: str, industry_id: str = DEFAULT_INDUSTRY
) -> DataFrame:
    """One industry's slice of the best-paid-titles ranking."""
    return A.drilldown(top_salaries_by_industry(spark, source_dir), industry_id)


def industry_choices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sorted industries offered for the drill-down."""
    return A.industry_choices(layers(spark, source_dir).gold("job_industries"))


def top_skills_by_industry(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten most requested skill codes in each posting industry."""
    L = layers(spark, source_dir)
    return A.top_skills_by_industry(L.silver("job_skills"), L.gold("job_industries"))


def postings_by_company(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty companies with the most clean postings."""
    return A.postings_by_company(layers(spark, source_dir).gold("job_postings"))


def salary_by_company_size(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean yearly salary bounds of clean postings per company size class."""
    return A.salary_by_company_size(layers(spark, source_dir).gold("job_postings"))


def skill_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty skill pairs most often requested together."""
    return A.skill_pairs(layers(spark, source_dir).gold("job_skills"))


def skill_pairs_by_industry(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten skill pairs most often requested together in each posting industry."""
    L = layers(spark, source_dir)
    return A.skill_pairs_by_industry(L.gold("job_skills"), L.gold("job_industries"))


def salary_percentiles_by_industry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact quartiles of yearly maximum salary per posting industry."""
    L = layers(spark, source_dir)
    return A.salary_percentiles_by_industry(L.silver("job_industries"), L.silver("job_postings"))


def salary_quartiles_by_currency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact quartiles of yearly maximum salary per currency."""
    return A.salary_quartiles_by_currency(layers(spark, source_dir).silver("job_postings"))


def salary_by_experience_level(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact quartiles of yearly maximum salary per experience level."""
    return A.salary_by_experience_level(layers(spark, source_dir).silver("job_postings"))


def postings_by_company_size_and_industry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per posting industry, postings per company size class with their share of the industry."""
    L = layers(spark, source_dir)
    return A.postings_by_company_size_and_industry(L.gold("job_industries"), L.gold("job_postings"))


def company_id_repair_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw posting company ids by format, and how many reach a company after repair."""
    L = layers(spark, source_dir)
    return A.company_id_repair_audit(L.bronze("job_postings"), L.silver("companies"))


# Checks.


def check_volumes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts per source table in bronze, silver and gold, counted on each call."""
    return Q.check_volumes(layers(spark, source_dir))


def check_key_uniqueness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows against distinct keys in every silver table."""
    return Q.check_key_uniqueness(layers(spark, source_dir))


def check_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key values held by several rows in the silver tables."""
    return Q.check_duplicate_keys(layers(spark, source_dir))


def check_blank_required(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows with a missing or blank required field, per table and layer."""
    return Q.check_blank_required(layers(spark, source_dir))


def check_salary_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Postings whose minimum salary exceeds the maximum."""
    return Q.check_salary_order(layers(spark, source_dir))


def check_date_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Postings listed after their expiry."""
    return Q.check_date_order(layers(spark, source_dir))


def check_negative_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Negative counts and salaries per column and layer."""
    return Q.check_negative_values(layers(spark, source_dir))


def check_salary_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean postings with a salary above one million."""
    return Q.check_salary_outliers(layers(spark, source_dir).silver("job_postings"))


def check_size_domain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Companies whose size lies outside the classes and the unknown marker."""
    return Q.check_size_domain(layers(spark, source_dir))


def check_headcount_by_size(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean latest headcount per company size class."""
    return Q.check_headcount_by_size(layers(spark, source_dir).gold("employee_counts"))


def check_gold_uniqueness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows against distinct keys in seven gold tables."""
    return Q.check_gold_uniqueness(layers(spark, source_dir))


def check_join_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Postings that find their company, before and after id repair."""
    L = layers(spark, source_dir)
    return Q.check_join_coverage(
        L.bronze("job_postings"), L.bronze("companies"), L.silver("job_postings"), L.silver("companies")
    )


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failing-row counts of every row-level rule, per table and layer, written as
    table checks.quality_report (a refresh counts them on its own writes)."""

    def write(root: str) -> str:
        return write_table(Q.quality_report(layers(spark, source_dir)), root, "checks", "quality_report")

    return _publish(spark, source_dir, write)


# Approximate analyses.


def approx_companies_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated published companies per country."""
    return X.approx_companies_by_country(layers(spark, source_dir).gold("companies"))


def approx_salary_percentiles_by_industry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate quartiles of yearly maximum salary per posting industry."""
    L = layers(spark, source_dir)
    return X.approx_salary_percentiles_by_industry(L.silver("job_industries"), L.silver("job_postings"))


def approx_top_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximately the twenty most-posted clean titles."""
    return X.approx_top_titles(layers(spark, source_dir).silver("job_postings"))


# Table maintenance: refreshes, upserts and streams. They write under the
# session's warehouse folder (``tables.warehouse_root``).


def store_folder(spark: SparkSession, source_dir: str, name: str, *version) -> str:
    """Where a stateful job over ``source_dir`` keeps its state, so that calling it again resumes.

    A different ``version`` of the sources gets a folder of its own.
    """
    tag = hashlib.sha1(repr((source_dir.rstrip("/"), *version)).encode()).hexdigest()[:16]
    return f"{warehouse_root(spark)}/stores/{name}-{tag}"


def full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild all bronze, silver and gold tables and report their row counts."""
    return R.full_refresh(spark, source_dir, warehouse_root(spark))


def full_refresh_from_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Rebuild all tables from a landing area of CSV and JSON files and report their row counts.

    A source is ``{landing_dir}/{name}.csv`` or ``.json``, one file or a folder of files.
    """
    return R.full_refresh(spark, landing_dir, warehouse_root(spark), fmt="files")


def postings_refresh_named(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the postings-only tables and report their row counts."""
    return R.postings_refresh_named(spark, source_dir, warehouse_root(spark))


def dashboard_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nine dashboard answers in one batch."""
    return D.dashboard_refresh(layers(spark, source_dir))


def _backfill(spark: SparkSession, source_dir: str, spec, name: str, n_batches: int = 4) -> DataFrame:
    """Upsert a source in batches and publish its silver table; batches done before a stop are left as they are."""
    version = source_fingerprint(spark, source_dir, [spec.source])
    store = M.VersionStore(spark, store_folder(spark, source_dir, name, version), spec)
    raw = raw_sources.read_source(spark, source_dir, spec.source)
    write = lambda root: write_table(M.backfill(store, raw, n_batches), root, "silver", spec.source)
    return _publish(spark, source_dir, write)


def incremental_refresh(spark: SparkSession, source_dir: str, n_deliveries: int = 3) -> DataFrame:
    """Bring all bronze, silver and gold tables up to date with each of several deliveries; report their row counts.

    The sources are cut in row order into deliveries. Those already in the
    tables, from an earlier call that was stopped, are left as they are.
    """
    root = store_folder(spark, source_dir, "deliveries", source_fingerprint(spark, source_dir, SOURCE_NAMES), n_deliveries)
    cut = {n: M.row_order_batches(raw_sources.read_source(spark, source_dir, n), n_deliveries) for n in SOURCE_NAMES}
    for i in range(n_deliveries):
        I.apply_delivery(spark, root, {n: parts[i] for n, parts in cut.items()}, i)
    return Q.check_volumes(I.DeliveredLayers(Snapshot(spark, root)))


def merge_posting_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean postings built by upserting the postings in consecutive batches."""
    return _backfill(spark, source_dir, M.POSTINGS, "merge_posting_versions")


def merge_company_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest valid headcount per company built by upserting snapshots in batches."""
    return _backfill(spark, source_dir, M.COMPANY_SNAPSHOTS, "merge_company_snapshots")


def merge_company_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean companies built by upserting company records in batches."""
    return _backfill(spark, source_dir, M.COMPANY_RECORDS, "merge_company_records")


def stream_job_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean postings maintained by a stream over the posting files."""
    path = raw_sources.stream_source_path(source_dir, "job_postings")
    return stream_clean_postings(spark, path, store_folder(spark, source_dir, "stream_job_postings")).table()


def stream_company_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest valid headcount per company, maintained by a stream over the snapshot files."""
    path = raw_sources.stream_source_path(source_dir, "employee_counts")
    return stream_into_store(
        spark, path, store_folder(spark, source_dir, "stream_company_snapshots"), M.COMPANY_SNAPSHOTS
    ).table()


def stream_load_accounting(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows parsed, loaded and rejected per source, from eight streams."""
    paths = {n: raw_sources.stream_source_path(source_dir, n) for n in SOURCE_NAMES}
    return streaming_accounting(spark, paths, store_folder(spark, source_dir, "stream_load_accounting"))


def stream_postings_by_industry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of job-industry pairs per industry, from streams of postings and industries."""
    return streaming_shares(
        spark,
        raw_sources.stream_source_path(source_dir, "job_postings"),
        raw_sources.stream_source_path(source_dir, "job_industries"),
        store_folder(spark, source_dir, "stream_postings_by_industry"),
    )


# Further analyses of the clean postings.


def postings_by_experience_level(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of clean postings per experience level."""
    return A.postings_by_experience_level(layers(spark, source_dir).silver("job_postings"))


def remote_share_by_work_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean postings per work type and the percent that allow remote work."""
    return A.remote_share_by_work_type(layers(spark, source_dir).silver("job_postings"))


def postings_by_listing_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean postings, and those allowing remote work, per month of listing."""
    return A.postings_by_listing_month(layers(spark, source_dir).silver("job_postings"))


def top_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty locations with the most clean postings."""
    return A.top_locations(layers(spark, source_dir).silver("job_postings"))
