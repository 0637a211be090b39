"""Shared operators against plain Spark or brute-force equivalents on small built inputs."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from jobmart.operators import left_join_spreading_nulls
from jobmart.plans.analyses import nearest_rank_quartiles


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_left_join_spreading_nulls_matches_plain_left_join(spark):
    # Facts: a third of the rows have no key, one key is hot, and one fact
    # key has no dimension row.
    facts = [(f"j{i}", None if i % 3 == 0 else ("hot" if i % 3 == 1 else f"c{i % 7}"), i) for i in range(300)]
    facts.append(("j_orphan", "missing", -1))
    fact = spark.createDataFrame(facts, "job_id string, company_id string, n int")
    # The dimension has a NULL key and a key held twice; both must behave as in a plain join.
    dims = [("hot", "Hot Co"), ("c1", "One"), ("c2", "Two"), ("c2", "Two again"), (None, "No id")]
    dim = spark.createDataFrame(dims, "company_id string, name string")

    got = left_join_spreading_nulls(fact, dim, "company_id", spread_by=["job_id"])
    want = fact.join(dim, "company_id", "left")
    assert got.columns == want.columns
    assert _rows(got) == _rows(want)


def test_left_join_spreading_nulls_spreads_missing_keys(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        fact = spark.range(4000).select(
            F.col("id").cast("string").alias("job_id"), F.lit(None).cast("string").alias("company_id")
        )
        dim = spark.createDataFrame([("1", "One")], "company_id string, name string")
        joined = left_join_spreading_nulls(fact, dim, "company_id", spread_by=["job_id"])
        per_task = joined.groupBy(F.spark_partition_id().alias("p")).count().collect()
        assert sum(r["count"] for r in per_task) == 4000
        assert len(per_task) > 1
        assert max(r["count"] for r in per_task) < 4000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")


def _nearest_rank(values, p):
    ordered = sorted(values)
    rank = -(-p * len(ordered) // 100)  # ceil(p * n / 100)
    return ordered[rank - 1]


def test_nearest_rank_quartiles_match_brute_force(spark):
    rows = [("hot", float((i * 7919) % 1000)) for i in range(3000)]  # many repeats, many distinct values
    rows += [("one", 5.0), ("two", 1.0), ("two", 2.0), ("three", 3.0), ("three", 1.0), ("three", 2.0)]
    rows += [("same", 9.0)] * 50 + [("nulls", None), ("nulls", 4.0), ("nulls", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    groups: dict[str, list[float]] = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    want = {(g, len(vs), _nearest_rank(vs, 25), _nearest_rank(vs, 50), _nearest_rank(vs, 75)) for g, vs in groups.items()}
    for buckets in (2, 4, 128):
        got = {tuple(r) for r in nearest_rank_quartiles(df, "g", "v", buckets=buckets).collect()}
        assert got == want, buckets


def test_widen_spreads_keys_of_many_combinations(spark):
    from jobmart.operators import widen

    base = spark.createDataFrame([("hot", 1), ("cold", 2), ("none", 3), (None, 4)], "k string, b int")
    sizes = {"hot": (40, 30, 1), "cold": (1, 2, 0)}
    rows = [[(k, i) for k, n in sizes.items() for i in range(n[c])] for c in range(3)]
    children = [spark.createDataFrame(r, f"k string, c{c} int") for c, r in enumerate(rows)]
    plain, spread = (sorted(map(str, widen(base, children, "k", most).collect())) for most in (10**6, 100))
    assert plain == spread and len(plain) == 1200 + 2 + 2
