"""Joins and merges along time, for keys that may hold a large share of all rows.

Each key's time is cut into chunks of a fixed length. Rows are sorted within a
chunk only, and what a chunk needs to know of earlier ones comes from a table
of one row for each chunk. So a hot key is spread over as many tasks as it has
chunks, and chunks without rows cost nothing, however far apart rows are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_MS = 86_400_000


def as_of_join(left: DataFrame, right: DataFrame, by: str, at: str, value: str, chunk: int = DAY_MS) -> DataFrame:
    """``left`` with the column ``value`` of the latest row of ``right`` with the same ``by`` that isn't later.

    ``by`` and ``at`` (a whole number) name the key and the time in both tables.
    Of several rows of ``right`` at one time the smallest value counts. The value
    is null where there is none, also if the row's own ``by`` or ``at`` is null;
    every row of ``left`` stays once. A column ``value`` of ``left`` is replaced.
    """
    left = left.drop(value)
    known = F.col(by).isNotNull() & F.col(at).isNotNull()
    values = right.where(known & F.col(value).isNotNull()).groupBy(by, at).agg(F.min(value).alias("_value"))
    rows = left.where(known).select(F.col(by), F.col(at), F.struct("*").alias("_row"))
    events = rows.unionByName(values, allowMissingColumns=True).withColumn("_chunk", F.floor(F.col(at) / chunk))
    chunks = events.groupBy(by, "_chunk").agg(F.max_by("_value", F.when(F.col("_value").isNotNull(), F.col(at))).alias("_latest"))
    earlier = Window.partitionBy(by).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = chunks.select(by, "_chunk", F.last("_latest", ignorenulls=True).over(earlier).alias("_carried"))
    # Values come before the rows of the same time, as they count from then on.
    so_far = Window.partitionBy(by, "_chunk").orderBy(at, F.col("_row").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = events.withColumn("_last", F.last("_value", ignorenulls=True).over(so_far)).where(F.col("_row").isNotNull())
    found = found.join(carried, [by, "_chunk"], "left").select("_row.*", F.coalesce("_last", "_carried").alias(value))
    return found.unionByName(left.where(~known).withColumn(value, F.lit(None).cast(right.schema[value].dataType)))


def merge_periods(periods: DataFrame, key: list[str], start: str, end: str, count: str, chunk: int = DAY_MS) -> DataFrame:
    """Periods of the same key that overlap, directly or through others, merged into one.

    Returns ``key``, ``start``, ``end`` and ``count``, the number of periods merged.
    Both ends belong to a period, so periods that share one moment overlap. Rows
    with a null in ``key``, ``start`` or ``end`` take no part; ``end`` must not be
    before ``start``.
    """
    times = periods.dropna(subset=[*key, start, end]).groupBy(*key, start, end).agg(F.count("*").alias(count))
    times = times.withColumn("_chunk", F.floor(F.col(start) / chunk))
    place = [*key, "_chunk"]
    earlier = Window.partitionBy(*key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    reached = times.groupBy(*place).agg(F.max(end).alias("_end")).select(*place, F.max("_end").over(earlier).alias("_reached"))
    before = Window.partitionBy(*place).orderBy(start, end).rowsBetween(Window.unboundedPreceding, -1)
    upto = before.rowsBetween(Window.unboundedPreceding, 0)
    # A period begins a new one if it starts after all earlier ones have ended.
    reach = F.greatest("_reached", F.max(end).over(before))
    begins = times.join(reached, place).withColumn("_begin", F.when(reach.isNull() | (F.col(start) > reach), F.col(start)))
    begins = begins.withColumn("_begun", F.max("_begin").over(upto)).drop("_begin", "_reached")
    latest = begins.groupBy(*place).agg(F.max("_begun").alias("_begun")).select(*place, F.max("_begun").over(earlier).alias("_carried"))
    merged = begins.join(latest, place).groupBy(*key, F.coalesce("_begun", "_carried").alias("_first"))
    return merged.agg(F.max(end).alias(end), F.sum(count).alias(count)).select(*key, F.col("_first").alias(start), end, count)


def merge_states(versions: DataFrame, key: list[str], at: str, values: list[str], until: str, count: str, chunk: int = DAY_MS) -> DataFrame:
    """Consecutive versions of a key that agree in ``values`` (nulls are equal), merged into one state.

    Returns ``key``, ``at`` (the time of the state's first version), ``until`` (that of the
    next state, null for the last), ``count`` (its versions) and ``values``. Versions with a
    null in ``key`` or ``at`` take no part; a key has one version at a time.
    """
    place = [*key, "_chunk"]
    by_chunk = Window.partitionBy(*key).orderBy("_chunk")
    within = Window.partitionBy(*place).orderBy(at)
    earlier, later = by_chunk.rowsBetween(Window.unboundedPreceding, -1), by_chunk.rowsBetween(1, Window.unboundedFollowing)
    rows = versions.dropna(subset=[*key, at]).select(*key, at, F.struct(*values).alias("_state"), F.floor(F.col(at) / chunk).alias("_chunk"))
    ends = rows.groupBy(*place).agg(F.max_by("_state", at).alias("_last")).select(*place, F.lag("_last").over(by_chunk).alias("_before"))
    previous = F.coalesce(F.lag("_state").over(within), "_before")
    begins = rows.join(ends, place).withColumn("_begin", F.when(~previous.eqNullSafe(F.col("_state")), F.col(at))).drop("_before")
    begins = begins.withColumn("_begun", F.max("_begin").over(within.rowsBetween(Window.unboundedPreceding, 0)))
    # What a chunk has to know of the others: the latest state begun before it, and the first one begun after it.
    around = begins.groupBy(*place).agg(F.max("_begin").alias("_latest"), F.min("_begin").alias("_first"))
    around = around.select(*place, F.max("_latest").over(earlier).alias("_carried"), F.min("_first").over(later).alias("_next"))
    following = F.min("_begin").over(within.rowsBetween(1, Window.unboundedFollowing))
    states = begins.withColumn("_following", following).join(around, place).groupBy(*key, F.coalesce("_begun", "_carried").alias("_from"))
    found = states.agg(F.max_by(F.coalesce("_following", "_next"), at).alias(until), F.count("*").alias(count), F.min_by("_state", at).alias("_state"))
    return found.select(*key, F.col("_from").alias(at), until, count, "_state.*")
