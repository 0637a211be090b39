"""Approximate nearest neighbours through learned partitions.

On a bounded sample the neighbour graph is cut into balanced parts that keep
neighbours together, and a small network learns to tell a vector's part. It
then assigns every vector to its most probable part and sends queries to
several. Within those parts, vectors are ranked by their exact cosines.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobmart.llm.storage import stored

#: Vectors that the partition is learned from; also all that reaches the driver.
SAMPLE_VECTORS = 10_000
#: Part of the sample that isn't learned from but tells how many parts a query has to be sent to.
CALIBRATION_SHARE = 0.2
#: Vectors of a part, about; there is at least one part and at most one for 40 vectors of the sample.
PART_VECTORS = 1_000
#: Share of the nearest vectors that the parts a query is sent to have to hold.
WANTED_RECALL = 0.95
NEIGHBOURS = 10
HIDDEN = 128
#: Candidates or queries that are compared in one task.
GROUP_VECTORS = 50_000


def neighbour_graph(vectors: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` rows nearest to each row of unit vectors, itself not included."""
    found = []
    for start in range(0, len(vectors), 512):
        near = vectors[start : start + 512] @ vectors.T
        near[np.arange(len(near)), np.arange(start, start + len(near))] = -2
        found.append(np.argpartition(-near, k - 1, axis=1)[:, :k])
    return np.concatenate(found)


def balanced_parts(vectors: np.ndarray, graph: np.ndarray, parts: int, sweeps: int = 6) -> np.ndarray:
    """Part of each row: near equal sizes, few graph edges between parts.

    Starts from halves along the direction of largest spread, cut again and
    again, then moves rows to the part of most of their neighbours while that
    part has room.
    """
    part = np.zeros(len(vectors), np.int64)
    waiting = [(np.arange(len(vectors)), 0, parts)]
    while waiting:
        rows, first, count = waiting.pop()
        part[rows] = first
        if count > 1:
            own = vectors[rows] - vectors[rows].mean(axis=0)
            order = rows[np.argsort(own @ np.linalg.eigh(own.T @ own)[1][:, -1], kind="stable")]
            cut = len(rows) * (count // 2) // count
            waiting += [(order[:cut], first, count // 2), (order[cut:], first + count // 2, count - count // 2)]
    sizes, room = np.bincount(part, minlength=parts), math.ceil(1.1 * len(vectors) / parts)
    linked = [[] for _ in vectors]
    for row, near in enumerate(graph.tolist()):
        linked[row] += near
        for other in near:
            linked[other].append(row)
    for _ in range(sweeps):
        moved = 0
        for row, near in enumerate(linked):
            votes = np.bincount(part[near], minlength=parts)
            votes[sizes >= room] = -1
            best = int(votes.argmax())
            if votes[best] > np.count_nonzero(part[near] == part[row]):
                sizes[part[row]] -= 1
                sizes[best] += 1
                part[row] = best
                moved += 1
        if not moved:
            break
    return part


@dataclass
class PartModel:
    """A network with one hidden layer that gives the score of each part for unit vectors."""

    layers: list[np.ndarray]

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        a, b, c, d = self.layers
        return np.maximum(vectors @ a + b, 0) @ c + d


def learn_parts(sample: np.ndarray, parts: int, seed: int = 5) -> PartModel:
    """Learn to tell, for unit vectors, how their neighbours spread over balanced parts (Adam on cross entropy)."""
    random = np.random.default_rng(seed)
    sizes = [(sample.shape[1], HIDDEN), (HIDDEN,), (HIDDEN, parts), (parts,)]
    model = PartModel([(random.normal(size=s) * (2 / s[0]) ** 0.5 if len(s) == 2 else np.zeros(s)).astype(np.float32) for s in sizes])
    if parts == 1 or len(sample) <= NEIGHBOURS:
        return model
    graph = neighbour_graph(sample, NEIGHBOURS)
    part = balanced_parts(sample, graph, parts)
    target = np.zeros((len(sample), parts), np.float32)
    np.add.at(target, (np.arange(len(sample))[:, None], np.c_[part[:, None], part[graph]]), 1 / (NEIGHBOURS + 1))
    mean, square = [np.zeros_like(x) for x in model.layers], [np.zeros_like(x) for x in model.layers]
    step = 0
    for _ in range(15):
        order = random.permutation(len(sample))
        for start in range(0, len(order), 256):
            x, y = sample[order[start : start + 256]], target[order[start : start + 256]]
            a, b, c, d = model.layers
            hidden = np.maximum(x @ a + b, 0)
            out = hidden @ c + d
            out = np.exp(out - out.max(axis=1, keepdims=True))
            error = (out / out.sum(axis=1, keepdims=True) - y) / len(x)
            back = (error @ c.T) * (hidden > 0)
            step += 1
            for i, slope in enumerate([x.T @ back, back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]):
                mean[i] += 0.1 * (slope - mean[i])
                square[i] += 0.001 * (slope**2 - square[i])
                rate = 0.003 * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
                model.layers[i] = model.layers[i] - rate * mean[i] / (np.sqrt(square[i]) + 1e-8)
    return model


def parts_to_probe(model: PartModel, unseen: np.ndarray, k: int, wanted: float = WANTED_RECALL) -> int:
    """How many of its most probable parts a query needs so that they hold the share ``wanted`` of its nearest vectors.

    Measured on vectors that the model didn't learn from. Vectors without
    clusters need most parts, well separated ones a few.
    """
    parts = len(model.layers[-1])
    if parts == 1 or len(unseen) <= k:
        return parts
    order = np.argsort(-model.scores(unseen), axis=1, kind="stable")
    place = np.argsort(order, axis=1)[np.arange(len(unseen))[:, None], order[neighbour_graph(unseen, k), 0]]
    return int(np.quantile(place, wanted, method="higher")) + 1


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows of a column of equally long lists of floats."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if not len(column):
        return np.zeros((0, 1))
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def _unit(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(axis=1, keepdims=True, initial=0)
    vectors = vectors / largest
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def _best(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """``query_id, vec_id, score`` of the ``k`` nearest candidates of each query, and of those that tie with the last."""
    ids, vectors = candidates["id"].to_numpy().astype(np.int64), _matrix(candidates["vector"])
    norms = np.sqrt((vectors**2).sum(axis=1))
    own, wanted = queries["id"].to_numpy(), _matrix(queries["vector"])
    parts = []
    for start in range(0, len(own) if len(ids) else 0, 256):
        q, name = wanted[start : start + 256], own[start : start + 256]
        near = (q @ vectors.T) / norms / np.sqrt((q**2).sum(axis=1))[:, None]
        near[name[:, None] == ids[None, :]] = -9
        least = np.partition(near, max(0, len(ids) - k), axis=1)[:, max(0, len(ids) - k)]
        row, column = np.nonzero((near >= least[:, None] - 1e-12) & (near > -9))
        exact = (q[row] * vectors[column]).sum(axis=1) / (np.sqrt((q[row] ** 2).sum(axis=1)) * norms[column])
        parts.append(pa.table({"query_id": name[row], "vec_id": ids[column], "score": exact}))
    return pa.concat_tables(parts) if parts else pa.table({"query_id": ids[:0], "vec_id": ids[:0], "score": norms[:0]})


def nearest(vectors: DataFrame, is_query: str, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest rows found for each row where the SQL condition ``is_query`` holds.

    Nearness is the cosine, ties go to the smaller id, and rows with the query's
    own id aren't its neighbours. Rows without an id, and vectors that are null,
    zero, of another length than most or hold null or non-finite numbers take
    no part. Of equal vectors only the ``k + 1`` smallest ids can be among the
    nearest, so only those are candidates. Repeated rows count once.
    """
    vector = F.col(vector_column).cast("array<double>")
    usable = F.size(vector) > 0
    usable &= F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = vectors.where(F.col(id_column).isNotNull() & usable)
    rows = rows.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"), F.expr(is_query).alias("asks"))
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.where(F.size("vector") == (length.n if length else 0))
    smallest = F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    candidates = rows.select("id", "vector").withColumn("_rank", smallest).where(F.col("_rank") <= k + 1)
    repeat = F.row_number().over(Window.partitionBy("vector", "id").orderBy("_rank"))
    candidates = stored(candidates.withColumn("_repeat", repeat).where("_repeat = 1").select("id", "vector"))
    total = candidates.count()
    sample = candidates.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_VECTORS).select("vector").toArrow()
    sample = _unit(_matrix(sample["vector"])) if len(sample) else np.zeros((0, 1), np.float32)
    parts, unseen = max(1, min(total // PART_VECTORS, len(sample) // 40)), int(CALIBRATION_SHARE * len(sample))
    model = learn_parts(sample[unseen:], parts)
    probed = parts_to_probe(model, sample[:unseen], k)

    def route(count: int):
        @F.arrow_udf("array<int>")
        def most_probable(values: pa.Array) -> pa.Array:
            scores = model.scores(_unit(_matrix(values)))
            return pa.array(list(np.argsort(-scores, axis=1, kind="stable")[:, :count].astype(np.int32)), pa.list_(pa.int32()))

        return F.explode(most_probable("vector")).alias("part")

    placed = stored(candidates.select("id", "vector", route(1)))
    asked = stored(rows.where("asks").select("id", "vector", route(probed)))
    groups = [max(1, math.ceil((t.groupBy("part").count().agg(F.max("count")).first()[0] or 0) / GROUP_VECTORS)) for t in (placed, asked)]

    def split(table: DataFrame, own: int, other: str, others: int) -> DataFrame:
        """Deal the rows of a part into groups; each meets every group of the other side."""
        name = "a" if other == "b" else "b"
        dealt = table.withColumn(name, F.pmod(F.xxhash64("id"), F.lit(own)).cast("int"))
        return dealt.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))).groupBy("part", "a", "b")

    pairs = split(asked, groups[1], "a", groups[0]).cogroup(split(placed, groups[0], "b", groups[1]))
    found = pairs.applyInArrow(lambda queries, others: _best(queries, others, k), "query_id long, vec_id long, score double")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))  # for repeated ids
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
