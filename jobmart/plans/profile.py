"""What the source columns hold, as given, and which of them can join.

Both reports work on the different values of each column with their counts.
Common values are added up before the shuffle, so a column that holds
one value in most of its rows costs no more than others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobmart.functions import is_decimal_text, q, sql_clean_field
from jobmart.plans.quality import union_all

COLUMN = ["table_name", "column_name"]


def column_values(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, column_name, value`` for each field of each row of these tables of text."""
    fields = [t.unpivot([], [q(c) for c in t.columns], "column_name", "value").withColumn("table_name", F.lit(name)) for name, t in tables.items()]
    return union_all(fields).select(*COLUMN, "value")


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """For each column its rows, those without a value, the different values, the numeric ones and the most frequent one.

    Null, blank and null tokens are no values. Of equally frequent values the
    smallest is named. A column without rows or values has its row too.
    """
    spark = next(iter(tables.values())).sparkSession
    # A null of which there are none gives columns without rows their row.
    every = spark.createDataFrame([(name, c) for name, t in tables.items() for c in t.columns], "table_name string, column_name string")
    value = F.when(F.expr(sql_clean_field("value")).isNotNull(), F.col("value")).alias("value")
    counts = column_values(tables).select(*COLUMN, value).groupBy(*COLUMN, "value").agg(F.count("*").alias("n"))
    counts = counts.unionByName(every.selectExpr("*", "CAST(NULL AS STRING) AS value", "0L AS n"))
    of_values = lambda c: F.coalesce(F.sum(F.when(c, F.col("n"))), F.lit(0))
    most = F.max(F.when(F.col("value").isNotNull(), F.col("n")))
    totals = counts.groupBy(*COLUMN).agg(
        F.sum("n").alias("nb_lignes"),
        of_values(F.col("value").isNull()).alias("nb_missing"),
        F.count("value").alias("nb_distinct"),
        of_values(is_decimal_text(F.trim("value"))).alias("nb_numeric"),
        F.coalesce(most, F.lit(0)).alias("nb_top"),
    )
    top = counts.join(F.broadcast(totals.select(*COLUMN, F.col("nb_top").alias("n"))), [*COLUMN, "n"])  # one row for each column
    top = top.groupBy(*COLUMN).agg(F.min("value").alias("top_value"))
    return totals.join(top, COLUMN, "left").select(*COLUMN, "nb_lignes", "nb_missing", "nb_distinct", "nb_numeric", "top_value", "nb_top")


def number_key(text: Column) -> Column:
    """Plain decimal text without sign and zeros that don't change its number, however long; null for other text.

    ``'1003'``, ``'+1003.0'`` and ``'01003'`` give ``'1003.'``.
    """
    digits = F.ltrim(text, F.lit("+-"))
    whole, fraction = (F.split_part(digits, F.lit("."), F.lit(i)) for i in (1, 2))
    size = F.concat(F.ltrim(whole, F.lit("0")), F.lit("."), F.rtrim(fraction, F.lit("0")))
    return F.when(is_decimal_text(text), F.when(text.startswith("-") & (size != "."), F.concat(F.lit("-"), size)).otherwise(size))


def find_join_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """For each two columns of different tables how many values of the first are found in the second.

    ``nb_found`` counts the same text, ``nb_found_repaired`` also numbers written
    differently. Pairs without any match have no row. Surrounding spaces don't count.

    No two columns are joined. Each different text gets one number whose bits
    are the columns that hold it. What is left after counting equal
    numbers is small, and only that is spread over pairs of columns.
    """
    columns = [(name, c) for name, t in tables.items() for c in t.columns]
    if len(columns) > 63:
        raise ValueError(f"{len(columns)} columns, where 63 are possible at a time")
    bits = {column: 1 << i for i, column in enumerate(columns)}
    fields = {name: ", ".join(f"{bits[name, c]}L, {q(c)}" for c in t.columns) for name, t in tables.items()}
    values = union_all([t.selectExpr(f"stack({len(t.columns)}, {fields[name]}) AS (holder, value)") for name, t in tables.items()])
    values = values.select("holder", F.expr(sql_clean_field("value")).alias("text"))
    texts = values.where("text IS NOT NULL").groupBy("text").agg(F.bit_or("holder").alias("same"))
    # Text that is no number matches only itself, so all of it is counted under one null.
    counts = texts.groupBy(number_key(F.col("text")).alias("number"), "same").agg(F.count("*").alias("n"))
    repaired = F.when(F.col("number").isNull(), F.col("same")).otherwise(F.bit_or("same").over(Window.partitionBy("number")))
    held = counts.select("same", repaired.alias("repaired"), "n").groupBy("same", "repaired").agg(F.sum("n").alias("n"))

    known = F.array(*(F.struct(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), F.lit(bit).cast("long").alias("bit")) for (t, c), bit in bits.items()))
    within = lambda holders: F.explode(F.filter(known, lambda c: c["bit"].bitwiseAND(F.col(holders)) != 0))
    first = held.select("*", within("same").alias("a"))
    sizes = first.groupBy("a").agg(F.sum("n").alias("nb_values"))
    pairs = first.select("*", within("repaired").alias("b")).where("a.table_name != b.table_name").groupBy("a", "b")
    same = F.col("b.bit").bitwiseAND(F.col("same")) != 0
    found = pairs.agg(F.sum(F.when(same, F.col("n")).otherwise(0)).alias("nb_found"), F.sum("n").alias("nb_found_repaired"))
    return found.join(F.broadcast(sizes), "a").select(  # one row for each column
        "a.table_name",
        "a.column_name",
        F.col("b.table_name").alias("other_table"),
        F.col("b.column_name").alias("other_column"),
        "nb_values",
        "nb_found",
        "nb_found_repaired",
    )
