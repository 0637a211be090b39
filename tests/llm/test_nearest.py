"""Nearest neighbours against brute force."""

import numpy as np

from jobmart.llm import nearest


def brute_force(rows, query, k):
    vector = np.array(query[1], float)
    near = [(-(vector @ np.array(v, float)) / np.linalg.norm(vector) / np.linalg.norm(np.array(v, float)), i) for i, v in rows if i != query[0]]
    return [i for _, i in sorted((round(s, 12), i) for s, i in near)[:k]]


def test_odd_vectors_and_ties(spark):
    usable = [(i, [float(i % 3 + 1), 1.0]) for i in range(30)] + [(50, [-1.0, 0.5])]
    odd = [(60, None), (70, []), (80, [0.0, 0.0]), (90, [float("nan"), 1.0]), (100, [None, 1.0]), (110, [float("inf"), 1.0]), (None, [1.0, 1.0]), (120, [1.0, 2.0, 3.0])]
    vectors = spark.createDataFrame([(i, v, 1) for i, v in usable + odd], "vec_id long, embedding array<float>, rank int")
    found = {}
    for r in nearest.nearest(vectors, "vec_id % 10 = 0", k=5).collect():
        found.setdefault(r.query_id, {})[r.rank] = r.vec_id
    assert found == {q[0]: dict(enumerate(brute_force(usable, q, 5), 1)) for q in usable if q[0] % 10 == 0}
    assert nearest.nearest(vectors.limit(0), "true").count() == 0
    assert nearest.nearest(vectors.where("vec_id < 2"), "true").count() == 2


def test_recall_of_learned_parts(spark, monkeypatch):
    monkeypatch.setattr(nearest, "PART_VECTORS", 100)
    monkeypatch.setattr(nearest, "GROUP_VECTORS", 60)
    random = np.random.default_rng(1)
    centres = random.normal(size=(12, 16))
    vectors = np.concatenate([c + 0.3 * random.normal(size=(100, 16)) for c in centres]).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    found = {}
    for r in nearest.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), "vec_id % 20 = 0").collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    hits = sum(len(found[i] & set(brute_force(rows, rows[i], 5))) for i in range(0, 1200, 20))
    assert hits / 300 >= 0.9


def test_parts_are_balanced():
    vectors = np.random.default_rng(2).normal(size=(600, 8)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    sizes = np.bincount(nearest.balanced_parts(vectors, nearest.neighbour_graph(vectors, 10), 7))
    assert len(sizes) == 7 and sizes.max() <= 1.1 * 600 / 7 + 1
