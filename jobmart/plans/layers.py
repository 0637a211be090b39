"""Lazy bronze, silver and gold DataFrames over one landing area or warehouse.

``SourceLayers`` derives every layer from the raw sources in one lazy plan;
``StoredLayers`` reads layers that ``plans.refresh`` has written. Analyses
and checks take DataFrames, so they run on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobmart.plans import gold as G
from jobmart.plans import silver as S
from jobmart.schemas import JOB_POSTINGS_TEXT, SOURCE_NAMES
from jobmart.sources.loads import load_strict_text, load_tolerant
from jobmart.sources.raw import read_source
from jobmart.sources.tables import read_table, write_table

GOLD_NAMES = SOURCE_NAMES + ["companies_full", "job_postings_full"]
NAMED_NAMES = ["job_postings", "benefits", "job_skills", "job_industries", "job_postings_full"]


class SourceLayers:
    """Every layer computed lazily from the sources under ``base``.

    DataFrames are built once per name and reused, so a plan that touches a
    layer twice carries identical sub-plans that Spark can share.
    """

    def __init__(self, spark: SparkSession, base: str, fmt: str = "parquet"):
        self.spark = spark
        self.base = base
        self.fmt = fmt
        self._cache: dict[tuple[str, str], DataFrame] = {}

    def _memo(self, layer: str, name: str, build) -> DataFrame:
        key = (layer, name)
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]

    def raw(self, name: str) -> DataFrame:
        return self._memo("raw", name, lambda: read_source(self.spark, self.base, name, self.fmt))

    def bronze(self, name: str) -> DataFrame:
        return self._memo("bronze", name, lambda: load_tolerant(self.raw(name), name))

    def silver(self, name: str) -> DataFrame:
        return self._memo("silver", name, lambda: S.SILVER_BUILDERS[name](self.bronze(name)))

    def gold(self, name: str) -> DataFrame:
        return self._memo("gold", name, lambda: build_gold(self, name))

    # Postings-script layers.
    def bronze_postings_text(self) -> DataFrame:
        def build():
            raw = read_source(self.spark, self.base, "job_postings", self.fmt, strict=True)
            return load_strict_text(raw, JOB_POSTINGS_TEXT)

        return self._memo("bronze_named", "job_postings", build)

    def silver_named(self, name: str) -> DataFrame:
        if name == "job_postings":
            return self._memo(
                "silver_named", name, lambda: S.silver_job_postings_named(self.bronze_postings_text())
            )
        return self.silver(name)

    def gold_named(self, name: str) -> DataFrame:
        return self._memo("gold_named", name, lambda: build_gold_named(self, name))


class RebuiltLayers(SourceLayers):
    """Layers for writing tables under ``root`` anew from the sources.

    A silver table is written when it is first needed and read back, so all
    that builds on it scans and cleans its source once.
    """

    def __init__(self, spark: SparkSession, base: str, root: str, named_prefix: str = "postings_"):
        super().__init__(spark, base)
        self.root, self.named_prefix = root, named_prefix
        self._paths: dict[tuple[str, str], str] = {}

    def silver_path(self, name: str, named: bool = False) -> str:
        """Write a silver table, if this object hasn't yet, and return the path of the version."""
        key = (self.named_prefix * named + "silver", name)
        if key not in self._paths:
            build = super().silver_named if named else super().silver
            self._paths[key] = write_table(build(name), self.root, *key)
        return self._paths[key]

    def silver(self, name: str) -> DataFrame:
        return self._memo("written", name, lambda: self.spark.read.parquet(self.silver_path(name)))

    def silver_named(self, name: str) -> DataFrame:
        if name != "job_postings":
            return self.silver(name)
        return self._memo("written_named", name, lambda: self.spark.read.parquet(self.silver_path(name, named=True)))


class StoredLayers(SourceLayers):
    """Layers read back from tables written under ``root``.

    Raw sources still come from ``source_dir``. ``named`` supplies the
    postings-only layers when they have not been written (for instance a
    ``SourceLayers`` over the same sources); otherwise they are read from the
    tables under ``named_prefix``.
    """

    def __init__(
        self, spark: SparkSession, root: str, source_dir: str | None = None,
        named_prefix: str = "postings_", named: SourceLayers | None = None,
    ):
        super().__init__(spark, base=source_dir or root)
        self.root = root
        self.named_prefix = named_prefix
        self.named = named
        #: Paths of tables, by layer and name, that are read instead of the latest version.
        self.paths: dict[tuple[str, str], str] = {}

    def table(self, layer: str, name: str) -> DataFrame:
        path = self.paths.get((layer, name))
        return self.spark.read.parquet(path) if path else read_table(self.spark, self.root, layer, name)

    def bronze(self, name: str) -> DataFrame:
        return self.table("bronze", name)

    def silver(self, name: str) -> DataFrame:
        return self.table("silver", name)

    def gold(self, name: str) -> DataFrame:
        return self.table("gold", name)

    def bronze_postings_text(self) -> DataFrame:
        if self.named is not None:
            return self.named.bronze_postings_text()
        return self.table(self.named_prefix + "bronze", "job_postings")

    def silver_named(self, name: str) -> DataFrame:
        if self.named is not None:
            return self.named.silver_named(name)
        return self.table(self.named_prefix + "silver", name)

    def gold_named(self, name: str) -> DataFrame:
        if self.named is not None:
            return self.named.gold_named(name)
        return self.table(self.named_prefix + "gold", name)


def build_gold(layers: SourceLayers, name: str) -> DataFrame:
    """Gold table ``name`` from the layers below it (dependency order of the refresh)."""
    s, g = layers.silver, layers.gold
    if name == "job_postings":
        return G.gold_job_postings(s("job_postings"), s("companies"))
    if name == "benefits":
        return G.gold_benefits(s("benefits"), g("job_postings"))
    if name == "job_skills":
        return G.gold_job_skills(s("job_skills"), s("job_postings"))
    if name == "job_industries":
        return G.gold_job_industries(s("job_industries"), s("job_postings"))
    if name == "companies":
        return G.gold_companies(s("companies"))
    if name == "employee_counts":
        return G.gold_employee_counts(s("employee_counts"), g("companies"))
    if name == "company_industries":
        return G.gold_company_industries(s("company_industries"), g("companies"))
    if name == "company_specialities":
        return G.gold_company_specialities(s("company_specialities"), g("companies"))
    if name == "companies_full":
        return G.gold_companies_full(
            g("companies"), s("employee_counts"), s("company_industries"), s("company_specialities")
        )
    if name == "job_postings_full":
        benefits = s("benefits").withColumnRenamed("type", "benefit_type")
        return G.gold_job_postings_full(g("job_postings"), s("job_industries"), s("job_skills"), benefits)
    raise KeyError(name)


def build_gold_named(layers: SourceLayers, name: str) -> DataFrame:
    """Postings-script gold table ``name``."""
    postings = layers.silver_named("job_postings")
    g = layers.gold_named
    if name == "job_postings":
        return G.gold_job_postings_named(postings)
    if name == "benefits":
        return G.gold_benefits_named(layers.silver_named("benefits"), postings)
    if name == "job_skills":
        return G.gold_job_skills_named(layers.silver_named("job_skills"), postings)
    if name == "job_industries":
        return G.gold_job_industries_named(layers.silver_named("job_industries"), postings)
    if name == "job_postings_full":
        return G.gold_job_postings_full_named(
            g("job_postings"), g("job_industries"), g("job_skills"), g("benefits")
        )
    raise KeyError(name)

