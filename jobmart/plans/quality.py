"""Data-quality checks. They report; they never change data or stop a run.

Counting checks compute all of a table's rule counts in one aggregation
pass (``count_if`` per rule) and then unpivot, instead of one scan per rule.
Listing checks return the offending rows themselves.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmart.functions import any_blank, gt, half_up_ratio, size_label
from jobmart.schemas import GOLD_KEYS, REQUIRED, SALARY_OUTLIER_LIMIT, SILVER_KEYS, SOURCE_NAMES

SALARIES = ["min_salary", "med_salary", "max_salary"]
NEGATIVE_COLUMNS = {
    "job_postings": ["views", "applies", "min_salary", "med_salary", "max_salary"],
    "employee_counts": ["employee_count", "follower_count"],
}
LAYERS = ("bronze", "silver")


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _counts(df: DataFrame, rules: dict[str, Column], labels: dict[str, str], name: str) -> DataFrame:
    """One aggregation pass counting rows per rule, unpivoted to one row per rule."""
    agg = df.agg(*[F.count_if(r).cast("bigint").alias(k) for k, r in rules.items()])
    lit_cols = [F.lit(v).alias(k) for k, v in labels.items()]
    return agg.select(*lit_cols, *rules.keys()).unpivot(
        list(labels), list(rules), "_rule", name
    )


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))


def check_volumes(layers, tables: list[str] = SOURCE_NAMES) -> DataFrame:
    """Row counts of each source table in its bronze, silver and gold layers."""
    frames = []
    for name in tables:
        for layer, get in (("bronze", layers.bronze), ("silver", layers.silver), ("gold", layers.gold)):
            frames.append(
                row_count(get(name)).select(
                    F.lit(name).alias("table_name"), F.lit(layer).alias("layer"), "row_count"
                )
            )
    return union_all(frames)


def _uniqueness(tables: dict[str, DataFrame], keys: dict[str, list[str]]) -> DataFrame:
    frames = []
    for name, df in tables.items():
        frames.append(
            df.agg(
                F.count(F.lit(1)).cast("bigint").alias("total_lignes"),
                F.count_distinct(*[F.col(k) for k in keys[name]]).cast("bigint").alias(
                    "total_distincts"
                ),
            ).select(F.lit(name).alias("table_name"), "total_lignes", "total_distincts")
        )
    return union_all(frames)


def check_key_uniqueness(layers) -> DataFrame:
    """Rows against distinct keys (all parts non-null) in every silver table."""
    return _uniqueness({n: layers.silver(n) for n in SOURCE_NAMES}, SILVER_KEYS)


def check_gold_uniqueness(layers) -> DataFrame:
    """Rows against distinct keys in the seven narrow gold tables."""
    return _uniqueness({n: layers.gold(n) for n in GOLD_KEYS}, GOLD_KEYS)


def check_duplicate_keys(layers) -> DataFrame:
    """Key values held by more than one row, in the silver tables but employee counts."""
    frames = []
    for name, keys in SILVER_KEYS.items():
        if name == "employee_counts":
            continue
        key_value = F.concat_ws("|", *[F.col(k).cast("string") for k in keys])
        frames.append(
            layers.silver(name)
            .groupBy(*keys)
            .agg(F.count(F.lit(1)).cast("bigint").alias("nb_lignes"))
            .filter(F.col("nb_lignes") > 1)
            .select(F.lit(name).alias("table_name"), key_value.alias("key_value"), "nb_lignes")
        )
    return union_all(frames)


def check_blank_required(layers) -> DataFrame:
    """Rows with a NULL or blank required field, per table, in bronze and silver."""
    frames = []
    for name in SOURCE_NAMES:
        for layer in LAYERS:
            df = getattr(layers, layer)(name)
            frames.append(
                df.agg(F.count_if(any_blank(REQUIRED[name])).cast("bigint").alias("nb_lignes")).select(
                    F.lit(name).alias("table_name"), F.lit(layer).alias("layer"), "nb_lignes"
                )
            )
    return union_all(frames)


def _listing(layers, table: str, rule: Column, cols: list[str]) -> DataFrame:
    return union_all(
        [
            getattr(layers, layer)(table)
            .filter(rule)
            .select(F.lit(layer).alias("layer"), *cols)
            for layer in LAYERS
        ]
    )


def salary_order_violation() -> Column:
    return gt("min_salary", "max_salary")


def date_order_violation() -> Column:
    return gt("listed_time", "expiry")


def salary_outlier() -> Column:
    return reduce(lambda a, b: a | b, [gt(c, F.lit(SALARY_OUTLIER_LIMIT)) for c in SALARIES])


def size_out_of_domain() -> Column:
    s = F.col("company_size")
    return s.isNotNull() & ~s.between(0, 7) & (s != F.lit(-1))


def negative_in(cols: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.coalesce(F.col(c) < 0, F.lit(False)) for c in cols])


def check_salary_order(layers) -> DataFrame:
    """Postings whose minimum salary exceeds the maximum, in bronze and silver."""
    return _listing(layers, "job_postings", salary_order_violation(), ["job_id", "min_salary", "max_salary"])


def check_date_order(layers) -> DataFrame:
    """Postings listed after their expiry, in bronze and silver."""
    return _listing(layers, "job_postings", date_order_violation(), ["job_id", "listed_time", "expiry"])


def check_size_domain(layers) -> DataFrame:
    """Companies with a size outside 0..7 other than the unknown marker -1."""
    return _listing(layers, "companies", size_out_of_domain(), ["company_id", "company_size"])


def check_salary_outliers(postings: DataFrame) -> DataFrame:
    """Clean postings with a salary above the outlier limit; they stay in the data."""
    return postings.filter(salary_outlier()).select("job_id", *SALARIES)


def check_negative_values(layers) -> DataFrame:
    """Negative counts and salaries per column, in bronze and silver."""
    frames = []
    for layer in LAYERS:
        for table, cols in NEGATIVE_COLUMNS.items():
            df = getattr(layers, layer)(table)
            rules = {c: F.coalesce(F.col(c) < 0, F.lit(False)) for c in cols}
            frames.append(
                _counts(df, rules, {"layer": layer, "table_name": table}, "nb_lignes")
                .withColumnRenamed("_rule", "column_name")
                .select("layer", "table_name", "column_name", "nb_lignes")
            )
    return union_all(frames)


def check_headcount_by_size(employee_counts: DataFrame) -> DataFrame:
    """Mean latest headcount per company size class, in size order.

    Gold employee counts are already restricted to published companies and
    carry their size, which is the pairing with gold companies.
    """
    groups = employee_counts.groupBy("company_size").agg(
        F.sum(F.col("employee_count").cast("decimal(38,0)")).alias("_sum"),
        F.count(F.lit(1)).cast("bigint").alias("nb_entreprises"),
    )
    return groups.orderBy("company_size").select(
        size_label("company_size").alias("company_size_label"),
        half_up_ratio("_sum", "nb_entreprises", 0).alias("avg_employees"),
        "nb_entreprises",
    )


def check_join_coverage(bronze_postings, bronze_companies, silver_postings, silver_companies) -> DataFrame:
    """Postings whose company id finds a company, before and after id repair.

    Postings are counted per company id before the join, so a busy or
    missing id is one row on the join's input, whatever its posting count.
    """

    def coverage(layer: str, child: DataFrame, parent: DataFrame) -> DataFrame:
        keys = parent.select("company_id").distinct().withColumn("_hit", F.lit(True))
        per_id = child.groupBy("company_id").agg(F.count(F.lit(1)).alias("_n"))
        joined = per_id.join(keys, "company_id", "left")
        return joined.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("total_rows"),
            F.coalesce(F.sum(F.when(F.col("_hit"), F.col("_n"))), F.lit(0)).cast("bigint").alias("matched_rows"),
        ).select(F.lit(layer).alias("layer"), "total_rows", "matched_rows")

    return coverage("bronze", bronze_postings, bronze_companies).unionByName(
        coverage("silver", silver_postings, silver_companies)
    )


QUALITY_REPORT_SCHEMA = "check_name string, table_name string, layer string, nb_lignes bigint"


def table_rules(table: str) -> dict[str, Column]:
    """The row-level rules of the quality report that apply to ``table``, by check name."""
    rules = {"blank_required": any_blank(REQUIRED[table])}
    if table == "job_postings":
        rules["salary_order"] = salary_order_violation()
        rules["date_order"] = date_order_violation()
        rules["salary_outlier"] = salary_outlier()
    if table in NEGATIVE_COLUMNS:
        rules["negative_value"] = negative_in(NEGATIVE_COLUMNS[table])
    if table == "companies":
        rules["size_domain"] = size_out_of_domain()
    return rules


def quality_report(layers) -> DataFrame:
    """Failing-row counts of every row-level rule, per table and layer.

    One aggregation per (table, layer) computes all its rules together; a
    row failing a rule on several columns counts once.
    """
    frames = []
    for table in SOURCE_NAMES:
        for layer in LAYERS:
            df = getattr(layers, layer)(table)
            frames.append(
                _counts(df, table_rules(table), {"table_name": table, "layer": layer}, "nb_lignes")
                .withColumnRenamed("_rule", "check_name")
                .select("check_name", "table_name", "layer", "nb_lignes")
            )
    return union_all(frames)
