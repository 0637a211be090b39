"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node in ``links`` (two long columns); root is the smallest node it reaches.

    Alternates two steps that keep components as they are: every node hands its
    larger neighbours to its smallest one, then its smaller neighbours. Chains
    and stars alike shrink to stars in about log(n) rounds. Each round is a
    few joins and is written to shared storage, so a lost executor costs at
    most one round.
    """
    a, b = links.columns
    links = stored(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    )
    state = None
    while True:
        both = links.union(links.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        large = both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low"))
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high").select("high", "low", "least")
        links = stored(
            small.select(F.inline(F.array(F.struct("high", F.col("least").alias("low")), F.struct(F.col("low").alias("high"), F.col("least").alias("low")))))
            .where("high != low")
            .distinct()
        )
        before, state = state, links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            break
    return links.select(F.col("high").alias("node"), F.col("low").alias("root")).union(links.select("low", "low").distinct())
