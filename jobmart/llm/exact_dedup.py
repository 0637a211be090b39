"""Exact duplicates: counting quotient filters find repeated fingerprints, byte comparison settles them.

Each partition counts the 64-bit fingerprints of its texts in a counting
quotient filter. Filters keep their remainders sorted within each quotient, so
two of them merge by a sorted merge that loses nothing. The shuffle carries
filters cut into ranges of quotients, never texts. Only texts whose fingerprint
was counted more than once are then compared byte by byte.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobmart.llm.storage import small_or_shuffled, stored

QUOTIENT_BITS = 16
REMAINDER_BITS = 64 - QUOTIENT_BITS
#: Fingerprints that one merged range of quotients holds on average.
RANGE_FINGERPRINTS = 500_000


class QuotientFilter:
    """Counts of fingerprints, kept as a run of sorted remainders for each quotient.

    The quotient is the fingerprint's upper bits and isn't stored: ``runs``
    says how many remainders each quotient in ``first .. first + len(runs)``
    has, ``remainders`` and ``counts`` hold the runs one after the other.
    """

    def __init__(self, first: int, runs: np.ndarray, remainders: np.ndarray, counts: np.ndarray):
        self.first, self.runs, self.remainders, self.counts = first, runs, remainders, counts

    @classmethod
    def of(cls, fingerprints: np.ndarray, first: int = 0, quotients: int = 1 << QUOTIENT_BITS) -> QuotientFilter:
        values, counts = np.unique(fingerprints.astype(np.uint64), return_counts=True)
        return cls._from_sorted(values, counts, first, quotients)

    @classmethod
    def _from_sorted(cls, values: np.ndarray, counts: np.ndarray, first: int, quotients: int) -> QuotientFilter:
        runs = np.bincount((values >> np.uint64(REMAINDER_BITS)).astype(np.int64) - first, minlength=quotients)
        return cls(first, runs.astype(np.uint32), values & np.uint64((1 << REMAINDER_BITS) - 1), counts.astype(np.uint64))

    def fingerprints(self) -> np.ndarray:
        quotients = np.repeat(np.arange(self.first, self.first + len(self.runs), dtype=np.uint64), self.runs)
        return (quotients << np.uint64(REMAINDER_BITS)) | self.remainders

    def merge(self, *others: QuotientFilter) -> QuotientFilter:
        """The filter of all counted fingerprints together; counts of equal remainders add up."""
        every = (self, *others)
        values = np.concatenate([f.fingerprints() for f in every])
        order = np.argsort(values, kind="stable")  # merges the sorted runs
        values, counts = values[order], np.concatenate([f.counts for f in every])[order]
        starts = np.flatnonzero(np.r_[True, values[1:] != values[:-1]][: len(values)])
        totals = np.add.reduceat(counts, starts) if len(starts) else counts
        return self._from_sorted(values[starts], totals, self.first, len(self.runs))

    def cut(self, pieces: int) -> list[QuotientFilter]:
        """The filter cut into equal ranges of quotients."""
        width, ends = len(self.runs) // pieces, np.r_[0, np.cumsum(self.runs)]
        return [
            QuotientFilter(self.first + i, self.runs[i : i + width], self.remainders[a:b], self.counts[a:b])
            for i in range(0, len(self.runs), width)
            for a, b in [(ends[i], ends[i + width])]
        ]

    def repeated(self) -> np.ndarray:
        return self.fingerprints()[self.counts > 1]

    def columns(self) -> list[bytes]:
        return [self.runs.tobytes(), self.remainders.tobytes(), self.counts.tobytes()]

    @classmethod
    def read(cls, first: int, runs: bytes, remainders: bytes, counts: bytes) -> QuotientFilter:
        return cls(first, np.frombuffer(runs, np.uint32), np.frombuffer(remainders, np.uint64), np.frombuffer(counts, np.uint64))


def repeated_fingerprints(fingerprints: DataFrame, rows: int) -> DataFrame:
    """Column ``fingerprint``: those that occur more than once in the only column (long, no nulls) of ``fingerprints``.

    ``rows`` is about how many there are; it sets how finely the filters are cut for merging.
    """
    pieces = 1 << min(QUOTIENT_BITS, max(3, math.ceil(math.log2(max(1, rows / RANGE_FINGERPRINTS)))))

    def build(batches):
        seen = [b.column(0).to_numpy(zero_copy_only=False).view(np.uint64) for b in batches]
        if seen:
            parts = [f for f in QuotientFilter.of(np.concatenate(seen)).cut(pieces) if len(f.remainders)]
            data = list(zip(*([f.first, *f.columns()] for f in parts), strict=True))
            if data:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(data[0], pa.int32()), *(pa.array(x, pa.binary()) for x in data[1:])],
                    ["first", "runs", "remainders", "counts"],
                )

    def merge(table: pa.Table) -> pa.Table:
        filters = [QuotientFilter.read(*row.values()) for row in table.to_pylist()]
        return pa.table({"fingerprint": filters[0].merge(*filters[1:]).repeated().view(np.int64)})

    filters = fingerprints.mapInArrow(build, "first int, runs binary, remainders binary, counts binary")
    return filters.groupBy("first").applyInArrow(merge, "fingerprint long")


def normalised(text: Column) -> Column:
    """The text with A-Z in lower case and nothing else changed; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def mark_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with the columns ``text_sha256``, ``keep_id``, ``group_size`` and ``kept``.

    Texts are equal when they are the same bytes after lower-casing A-Z; a null
    text equals an empty one. Of equal texts the row with the largest id stays
    (ids that are null come last). Where several of them share that id, one
    stays and which of them is arbitrary, as id and text are the same. Columns
    of ``docs`` that have one of the four names are replaced.
    """
    new = ["text_sha256", "keep_id", "group_size", "kept"]
    docs = docs.drop(*(c for c in new if c not in (id_column, text_column)))
    same = normalised(F.col(text_column))
    rows = docs.count()
    repeated = stored(repeated_fingerprints(docs.select(F.xxhash64(same).alias("fingerprint")), rows))
    suspects = docs.select(F.col(id_column).alias("id"), same.alias("same"), F.xxhash64(same).alias("fingerprint")).join(
        small_or_shuffled(repeated), "fingerprint", "left_semi"
    )
    # Grouping by the text itself compares bytes. Copies within a task are counted before the shuffle.
    by_id = suspects.groupBy("same", "id").agg(F.count("*").alias("n"))
    groups = by_id.groupBy("same").agg(
        F.max("id").alias("keep_id"), F.sum("n").alias("group_size"), F.max_by("n", F.struct(F.col("id").isNotNull(), "id")).alias("_tied_ids")
    )
    groups = stored(groups.where("group_size > 1").select(F.sha2("same", 256).alias("text_sha256"), "keep_id", "group_size", "_tied_ids"))
    marked = docs.withColumn("text_sha256", F.sha2(same, 256)).join(small_or_shuffled(groups), "text_sha256", "left")
    marked = marked.withColumn("kept", F.col("_tied_ids").isNull() | F.col(id_column).eqNullSafe(F.col("keep_id")))
    marked = marked.withColumns(
        {"keep_id": F.when(F.col("_tied_ids").isNull(), F.col(id_column)).otherwise(F.col("keep_id")), "group_size": F.coalesce("group_size", F.lit(1))}
    )
    columns = [*docs.columns, *new]
    if groups.where("_tied_ids > 1").isEmpty():
        return marked.select(columns)
    tied = F.col("kept") & (F.coalesce("_tied_ids", F.lit(1)) > 1)
    first = F.row_number().over(Window.partitionBy("text_sha256").orderBy("keep_id")) == 1
    return marked.where(~tied).select(columns).unionByName(marked.where(tied).withColumn("kept", first).select(columns))
