"""Full rebuilds of the layer tables, in dependency order.

``full_refresh`` loads the eight sources into bronze (setting rejected rows
aside and accounting for them), builds the eight silver tables from the
written bronze tables, the eight gold tables from silver and the two wide
tables from gold. Every layer is read back from storage before the next is
built, so each stage's lineage is cut at a table in the shared warehouse and
a lost executor only recomputes the current stage. Tables of one layer are
written concurrently; each write replaces its table in full, so running the
refresh again, or again after a stop part-way, gives the same tables.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobmart.plans import quality as Q
from jobmart.plans import silver as S
from jobmart.plans.layers import StoredLayers, build_gold, build_gold_named
from jobmart.schemas import JOB_POSTINGS_TEXT, SOURCE_NAMES, SOURCES
from jobmart.sources import loads
from jobmart.sources.raw import read_source
from jobmart.sources.tables import mark_building, mark_ready, read_table, rewrite_table, write_table

NAMED_PREFIX = "postings_"
MAIN_MANIFEST = "_manifest_layers"
NAMED_MANIFEST = "_manifest_postings"
NAMED_SOURCES = ["job_postings", "benefits", "job_skills", "job_industries"]
LOAD_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("rows_parsed", T.LongType(), False),
        T.StructField("rows_loaded", T.LongType(), False),
        T.StructField("rows_rejected", T.LongType(), False),
    ]
)
VOLUMES_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("layer", T.StringType(), False),
        T.StructField("row_count", T.LongType(), False),
    ]
)
PARALLEL_WRITES = 8


def _run_all(tasks: list, workers: int = PARALLEL_WRITES) -> list:
    """Run independent write jobs concurrently; Spark schedules them side by side."""
    with ThreadPoolExecutor(max_workers=workers) as pool:
        return [f.result() for f in [pool.submit(t) for t in tasks]]


def write_counted(
    df: DataFrame, root: str, layer: str, name: str, rules: dict[str, Column] | None = None,
    written: dict | None = None,
) -> tuple[int, dict[str, int]]:
    """Replace table ``layer.name`` with ``df``; return its row count and rule failure counts.

    ``written`` gets the path of the new version under ``(layer, name)``.

    Rows, and rows failing each of ``rules``, are counted by an observation
    on the write itself, in its final stage, so counting costs no second
    pass over the written table.
    """
    rules = rules or {}
    obs = Observation(f"rows_{layer}_{name}")
    metrics = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(rule).alias(check) for check, rule in rules.items()
    ]
    path = write_table(df.observe(obs, *metrics), root, layer, name)
    if written is not None:
        written[layer, name] = path
    got = obs.get
    return int(got["_rows"]), {check: int(got[check]) for check in rules}


def write_load_counts(spark: SparkSession, root: str, layer: str, rows: list[tuple]) -> None:
    """Replace the rows of these sources in table ``layer.load_report``."""
    new = spark.createDataFrame(rows, LOAD_REPORT_SCHEMA).coalesce(1)
    others = ~F.col("table_name").isin([r[0] for r in rows])
    rewrite_table(spark, root, layer, "load_report", lambda old: new if old is None else old.where(others).unionByName(new).coalesce(1))


def read_load_counts(spark: SparkSession, root: str, layer: str = "bronze") -> DataFrame:
    return read_table(spark, root, layer, "load_report").select(*LOAD_REPORT_SCHEMA.names)


def write_volumes(spark: SparkSession, root: str, layer: str, counts: list[tuple[str, str, int]]) -> DataFrame:
    """Write the row counts of a refresh as table ``layer.volumes`` and return it."""
    return spark.read.parquet(write_table(spark.createDataFrame(counts, VOLUMES_SCHEMA), root, layer, "volumes"))


def load_source(
    spark: SparkSession, source_dir: str, root: str, name: str, fmt: str = "parquet",
    layer: str = "bronze", failures: dict | None = None, written: dict | None = None,
) -> tuple[str, int, int, int]:
    """Load one source into ``layer.name``; return (name, parsed, loaded, rejected).

    Rows parsed and rejected are counted by an observation on the bronze
    write itself, so accounting costs no extra pass over the source. With
    ``failures`` (a dict), the loaded rows failing each quality rule of the
    table are counted on the same write and stored in it.
    """
    source = SOURCES[name]
    parsed = loads.parse(read_source(spark, source_dir, name, fmt), source)
    obs = Observation(f"load_{layer}_{name}")
    observed = parsed.observe(
        obs,
        F.count(F.lit(1)).alias("parsed"),
        F.count_if(F.col(loads.BAD_COLUMN).isNotNull()).alias("rejected"),
    )
    rules = Q.table_rules(name) if failures is not None else None
    _, failing = write_counted(loads.loaded_rows(observed, source), root, layer, name, rules, written)
    if failures is not None:
        failures.update(failing)
    metrics = obs.get
    n_parsed, n_rejected = int(metrics["parsed"]), int(metrics["rejected"])
    return name, n_parsed, n_parsed - n_rejected, n_rejected


def load_strict_postings(
    spark: SparkSession, source_dir: str, root: str, layer: str, fmt: str = "parquet",
    written: dict | None = None,
) -> int:
    """Load the postings as 27 text columns into ``layer.job_postings``; return the row count.

    Every record is parsed and checked before anything is written, so a
    malformed record fails the load and leaves the earlier table in place.
    """
    text = loads.load_strict_text(
        read_source(spark, source_dir, "job_postings", fmt, strict=True), JOB_POSTINGS_TEXT
    )
    # Touch every field so the reader parses (and validates) whole records.
    n_text = text.select(F.xxhash64(*text.columns).alias("h")).agg(F.count("h")).collect()[0][0]
    path = write_table(text, root, layer, "job_postings")
    if written is not None:
        written[layer, "job_postings"] = path
    return int(n_text)


def write_rejected(
    spark: SparkSession, source_dir: str, root: str, names: list[str], fmt: str = "parquet",
    layer: str = "bronze",
) -> str:
    """Write every rejected source row, with its first failing field, as ``layer.rejected_rows``; returns its path.

    One job over narrow scans: a reject needs only the first field and the
    typed fields, so long text columns are never read.
    """
    frames = []
    for name in names:
        raw = read_source(spark, source_dir, name, fmt)
        if loads.can_reject(raw, name):
            frames.append(loads.rejected_rows(loads.parse(raw, SOURCES[name]), SOURCES[name]))
    return write_table(Q.union_all(frames), root, layer, "rejected_rows")


def load_all(
    spark: SparkSession, source_dir: str, root: str, fmt: str = "parquet", written: dict | None = None
) -> tuple[dict[str, int], dict[str, dict[str, int]]]:
    """Load the eight sources and quarantine their rejects; write the load accounting.

    Returns the rows loaded into each bronze table and, per table, the
    loaded rows failing each quality rule.
    """
    failures: dict[str, dict[str, int]] = {n: {} for n in SOURCE_NAMES}
    tasks = [
        lambda n=n: load_source(spark, source_dir, root, n, fmt, failures=failures[n], written=written) for n in SOURCE_NAMES
    ]
    *rows, _ = _run_all([*tasks, lambda: write_rejected(spark, source_dir, root, SOURCE_NAMES, fmt)])
    write_load_counts(spark, root, "bronze", rows)
    return {name: loaded for name, _, loaded, _ in rows}, failures


def build_silver(stored: StoredLayers) -> tuple[dict[str, int], dict[str, dict[str, int]]]:
    """Silver tables from the written bronze tables; returns row and rule failure counts."""
    written = _run_all(
        [
            lambda n=n: write_counted(
                S.SILVER_BUILDERS[n](stored.bronze(n)), stored.root, "silver", n, Q.table_rules(n), stored.paths
            )
            for n in SOURCE_NAMES
        ]
    )
    return (
        {n: rows for n, (rows, _) in zip(SOURCE_NAMES, written)},
        {n: failing for n, (_, failing) in zip(SOURCE_NAMES, written)},
    )


def build_gold_layer(stored: StoredLayers) -> dict[str, int]:
    """Gold tables from silver, then the two wide tables from gold; returns their row counts."""
    counts: dict[str, int] = {}
    waves = [
        ["job_postings", "companies", "job_skills", "job_industries"],
        ["benefits", "employee_counts", "company_industries", "company_specialities"],
        ["companies_full", "job_postings_full"],
    ]
    for wave in waves:
        written = _run_all([lambda n=n: write_counted(build_gold(stored, n), stored.root, "gold", n, written=stored.paths) for n in wave])
        counts.update({n: rows for n, (rows, _) in zip(wave, written)})
    return counts


def full_refresh(spark: SparkSession, source_dir: str, root: str, fmt: str = "parquet") -> DataFrame:
    """Rebuild all bronze, silver and gold tables; return their row counts.

    The counts are those of the rows written, observed on each write, and
    are kept as ``checks.volumes``. The quality rules are counted on the
    bronze and silver writes in the same way and kept as
    ``checks.quality_report``.
    """
    mark_building(spark, root, MAIN_MANIFEST)
    stored = StoredLayers(spark, root, root)  # reads the versions written here, whatever other jobs write meanwhile
    bronze_rows, bronze_failing = load_all(spark, source_dir, root, fmt, stored.paths)
    silver_rows, silver_failing = build_silver(stored)
    layers = {"bronze": bronze_rows, "silver": silver_rows, "gold": build_gold_layer(stored)}
    failing = {"bronze": bronze_failing, "silver": silver_failing}
    report = [
        (check, n, layer, failing[layer][n][check])
        for n in SOURCE_NAMES
        for layer in failing
        for check in Q.table_rules(n)
    ]
    write_table(spark.createDataFrame(report, Q.QUALITY_REPORT_SCHEMA), root, "checks", "quality_report")
    volumes = write_volumes(
        spark, root, "checks", [(n, layer, layers[layer][n]) for n in SOURCE_NAMES for layer in layers]
    )
    if fmt == "parquet":
        mark_ready(spark, root, MAIN_MANIFEST, source_dir, SOURCE_NAMES)
    return volumes


def postings_refresh_named(
    spark: SparkSession, source_dir: str, root: str, fmt: str = "parquet", prefix: str = NAMED_PREFIX
) -> DataFrame:
    """Rebuild the postings-only tables: strict postings load, three bridges, silver and gold.

    The strict load is checked in full before anything is written, so a
    malformed record fails the job and leaves the earlier postings table in
    place.
    """
    bronze, silver, gold = prefix + "bronze", prefix + "silver", prefix + "gold"
    manifest = f"_manifest_{prefix.rstrip('_')}"
    mark_building(spark, root, manifest)
    stored = StoredLayers(spark, root, source_dir, named_prefix=prefix)
    n_text = load_strict_postings(spark, source_dir, root, bronze, fmt, stored.paths)
    bridges = ["benefits", "job_skills", "job_industries"]
    loaded = _run_all(
        [lambda n=n: load_source(spark, source_dir, root, n, fmt, layer=bronze, written=stored.paths) for n in bridges]
        + [lambda: write_rejected(spark, source_dir, root, bridges, fmt, layer=bronze)]
    )
    counts = {"bronze": {"job_postings": n_text}, "silver": {}, "gold": {}}
    counts["bronze"].update({name: n_loaded for name, _, n_loaded, _ in loaded[: len(bridges)]})
    silver_tables = {"job_postings": S.silver_job_postings_named(stored.bronze_postings_text())}
    silver_tables.update({n: S.SILVER_BUILDERS[n](stored.table(bronze, n)) for n in bridges})
    written = _run_all([lambda n=n, df=df: write_counted(df, root, silver, n, written=stored.paths) for n, df in silver_tables.items()])
    counts["silver"].update({n: rows for n, (rows, _) in zip(silver_tables, written)})
    names = ["job_postings", "benefits", "job_skills", "job_industries"]
    written = _run_all([lambda n=n: write_counted(build_gold_named(stored, n), root, gold, n, written=stored.paths) for n in names])
    counts["gold"].update({n: rows for n, (rows, _) in zip(names, written)})
    write_table(build_gold_named(stored, "job_postings_full"), root, gold, "job_postings_full")
    volumes = write_volumes(
        spark, root, prefix + "checks", [(n, layer, counts[layer][n]) for n in names for layer in counts]
    )
    if fmt == "parquet":
        mark_ready(spark, root, manifest, source_dir, NAMED_SOURCES)
    return volumes

