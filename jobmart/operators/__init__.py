"""Reusable DataFrame operators: dedup to one row per key, rankings, shares.

They are plain ``DataFrame -> DataFrame`` functions that compose with
``DataFrame.transform``. None collects data to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobmart.functions import percent_half_up


def keep_first(df: DataFrame, key: str, order: list[str], key_name: str = "_key") -> DataFrame:
    """One row per ``key`` (SQL expression): the first row by ``order`` (SQL sort items).

    Planned as ``row_number() = 1`` over a window, for which Spark adds a
    partial ``WindowGroupLimit`` before the shuffle: each map task forwards
    at most one row per key, so a key that holds a large share of all rows
    never reaches one task whole. ``order`` must make the choice total; rows
    tied on every sort field are identical in the output.
    Returns the original columns plus ``key_name``.
    """
    rn = f"row_number() OVER (PARTITION BY {key_name} ORDER BY {', '.join(order)}) AS _rn"
    return (
        df.selectExpr("*", f"{key} AS {key_name}")
        .selectExpr("*", rn)
        .filter("_rn = 1")
        .drop("_rn")
    )


def rank_within(df: DataFrame, group: list[str], order: list[Column], name: str = "rang") -> DataFrame:
    """Number rows 1, 2, ... inside each group with no shared ranks."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("bigint"))


def top_n_per_group(
    df: DataFrame, group: list[str], order: list[Column], n: int, name: str = "rang"
) -> DataFrame:
    """Keep the first ``n`` rows of each group by ``order``, numbered in ``name``.

    The filter on ``row_number`` lets Spark insert a ``WindowGroupLimit`` on
    both sides of the shuffle, so each task forwards at most ``n`` rows per
    group. Callers apply it to aggregated rows, one per group member.
    """
    return rank_within(df, group, order, name).filter(F.col(name) <= F.lit(n))


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """Global top ``k`` by a total order (planned as ``TakeOrderedAndProject``)."""
    return df.orderBy(*order).limit(k)


def share_of_total(df: DataFrame, count_col: str, name: str = "pourcentage") -> DataFrame:
    """Each group's percent of the sum over all groups, rounded half up to 2 places.

    Applied to aggregated rows (one per group), so the grand-total window
    sees a bounded number of rows.
    """
    total = F.sum(F.col(count_col)).over(Window.partitionBy())
    return df.withColumn(name, percent_half_up(F.col(count_col), total))


NULL_KEY_BUCKETS = 1024


def left_join_spreading_nulls(
    fact: DataFrame, dim: DataFrame, key: str, spread_by: list[str], buckets: int = NULL_KEY_BUCKETS
) -> DataFrame:
    """``fact LEFT JOIN dim USING (key)``, with NULL-keyed fact rows spread over many tasks.

    A NULL key never matches, yet a sort-merge join routes every such row to
    the one task that owns hash(NULL); when unmatched rows are a large share
    of the fact table, that task receives all of them. Joining on
    ``(key, spread)``, where ``spread`` is 0 for a present key and a hash
    bucket of ``spread_by`` for a missing one, leaves every match as it was
    and spreads the missing-key rows over ``buckets`` partitions. The bucket
    comes from the row's own values, not a random draw, so a retried task
    routes each row exactly as before. ``spread_by`` should be unique in
    ``fact`` (its key), so that repeated rows cannot gather in one bucket.
    """
    spread = "_spread"

    def with_spread(df: DataFrame, cols: list[str]) -> DataFrame:
        bucket = F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(buckets))
        return df.withColumn(spread, F.when(F.col(key).isNull(), bucket).otherwise(F.lit(0)))

    joined = with_spread(fact, spread_by).join(with_spread(dim, [key]), [key, spread], "left")
    return joined.drop(spread)


def left_join_values(rows: DataFrame, table: DataFrame, on: list[str], count: str, parts: int = 1000) -> DataFrame:
    """``rows LEFT JOIN table USING (on)``, where no value gathers its rows in one task.

    ``table`` has one row for each value, with its number of rows in ``count``. Values that
    hold more than one of ``parts`` equal shares of all rows, of which there are fewer than
    ``parts``, are broadcast; the others are joined by a shuffle. Nothing in ``on`` is null.
    """
    share = (table.agg(F.sum(count)).first()[0] or 0) / parts
    hot = F.broadcast(table.where(F.col(count) > share))
    rest = rows.join(hot.select(on), on, "left_anti").join(table.where(F.col(count) <= share), on, "left")
    return rows.join(hot, on).unionByName(rest)


#: Most combinations of one key that a wide table makes in one task.
TASK_COMBINATIONS = 1_000_000


def widen(base: DataFrame, children: list[DataFrame], key: str, most: int = TASK_COMBINATIONS) -> DataFrame:
    """Left-join several child tables on one key: one row per combination.

    A key with a, b and c child rows yields max(1,a)*max(1,b)*max(1,c) rows.
    All joins use the same key, so each input is shuffled once and the joins
    run back to back on the same partitioning. Keys of more than ``most``
    combinations are joined apart: before each join their rows so far are dealt
    to several parts, and every part meets the child's rows.
    """
    rows = reduce(DataFrame.unionByName, [c.groupBy(key).agg(F.count("*").alias("_rows")) for c in children])
    large = rows.groupBy(key).agg(F.ceil(F.product("_rows") / most).cast("int").alias("_parts")).where("_parts > 1")
    if large.isEmpty():
        return _left_joins(base, children, key)
    spread = base.join(large, key)
    for child in children:
        copies = child.join(large, key).withColumn("_part", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))).drop("_parts")
        part = F.pmod(F.xxhash64(*spread.columns), "_parts").cast("int")
        spread = spread.withColumn("_part", part).join(copies, [key, "_part"], "left").drop("_part")
    return _left_joins(base.join(large, key, "left_anti"), children, key).unionByName(spread.drop("_parts"))


def _left_joins(base: DataFrame, children: list[DataFrame], key: str) -> DataFrame:
    return reduce(lambda joined, child: joined.join(child, key, "left"), children, base)
