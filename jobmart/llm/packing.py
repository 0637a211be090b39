"""Packing token sequences: dominance reduction, then best fit, over counts of lengths.

How pieces fill sequences depends on their lengths alone, and there are at most
``capacity`` different ones. So the plan is made from the number of pieces of
each length, a table whose size doesn't grow with the data, and says for each
length which sequences its pieces go to. Spark then numbers the pieces of each
length, without their tokens, and looks their places up.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobmart.llm.storage import small_or_shuffled, stored
from jobmart.llm.token_ids import text_encoder

#: Pieces that are numbered in one group on average.
GROUP_PIECES = 500_000
#: Texts whose tokens a worker holds at a time.
BATCH_TEXTS = 500


class Slot(NamedTuple):
    """``count`` pieces of a length, from number ``first`` on, go one each to the sequences from ``sequence`` on."""

    length: int
    first: int
    sequence: int
    offset: int
    count: int


class _Plan:
    def __init__(self, counts: dict[int, int], capacity: int):
        self.left = {n: c for n, c in counts.items() if c}
        self.lengths = sorted(self.left)
        self.used = dict.fromkeys(self.left, 0)
        self.capacity, self.sequences, self.slots = capacity, 0, []

    def place(self, length: int, sequence: int, offset: int, count: int) -> None:
        self.slots.append(Slot(length, self.used[length], sequence, offset, count))
        self.used[length] += count
        self.left[length] -= count
        if not self.left[length]:
            self.lengths.remove(length)

    def fix(self, members: tuple[int, ...]) -> None:
        """As many sequences of these members as the pieces left allow."""
        count = min(self.left[n] // members.count(n) for n in members)
        offset = 0
        for n in members:
            self.place(n, self.sequences, offset, count)
            offset += n
        self.sequences += count

    def dominating(self, length: int) -> tuple[int, ...] | None:
        """Members, ``length`` first, that do at least as well as any other sequence holding such a piece."""
        self.left[length] -= 1  # this piece itself
        try:
            room = self.capacity - length
            smallest = []
            for n in self.lengths[:4]:
                smallest += [n] * min(3, self.left[n])
            fits = [n for n in self.lengths[: bisect_right(self.lengths, room)][-2:] if self.left[n]]
            if not smallest or smallest[0] > room:
                return (length,)
            best = fits[-1]
            if best == room or len(smallest) < 2 or sum(smallest[:2]) > room:
                return (length, best)  # all that fits beside it would also fit in the place of best
            if len(smallest) > 2 and sum(smallest[:3]) <= room:
                return None
            # Two more pieces at most: the fullest pair dominates if its larger piece is the
            # largest that fits and no pair fits whose pieces both exceed its smaller one.
            total, large, small = max(
                ((a + b, a, b) for a in self.lengths if self.left[a] for b in [self._largest(min(a, room - a), a)] if b), default=(0, 0, 0)
            )
            if best >= total:
                return (length, best)
            above = []
            for n in self.lengths[bisect_right(self.lengths, small) :][:3]:
                above += [n] * min(2, self.left[n])
            return (length, large, small) if large == best and (len(above) < 2 or sum(above[:2]) > room) else None
        finally:
            self.left[length] += 1

    def _largest(self, most: int, beside: int) -> int:
        """The largest length up to ``most`` with a piece left beside one of length ``beside``; 0 if there is none."""
        for i in range(bisect_right(self.lengths, most) - 1, -1, -1):
            if self.left[self.lengths[i]] > (self.lengths[i] == beside):
                return self.lengths[i]
        return 0


def plan_sequences(counts: dict[int, int], capacity: int) -> list[Slot]:
    """Slots for ``counts[length]`` pieces of each length from 1 to ``capacity``, in few sequences.

    First Martello and Toth's dominance reduction: from the longest pieces
    down, sequences that provably do as well as any other for their longest
    piece are fixed and taken out. The rest goes, longest first, to the
    fullest sequence with room.
    """
    plan = _Plan(counts, capacity)
    for length in sorted(counts, reverse=True):
        while plan.left.get(length) and (members := plan.dominating(length)):
            plan.fix(members)
    rooms: list[tuple[int, int, int]] = []  # room left in each sequence, first sequence, sequences; sorted
    for length in list(reversed(plan.lengths)):
        while count := plan.left[length]:
            at = bisect_left(rooms, (length, -1, -1))
            if at == len(rooms):
                each = min(count, capacity // length)
                rooms.insert(at, (capacity, plan.sequences, count // each))
                plan.sequences += count // each
                at = bisect_left(rooms, (capacity, -1, -1))
            room, first, sequences = rooms.pop(at)
            each = min(count, room // length)
            filled = min(sequences, count // each)
            for i in range(each):
                plan.place(length, first, capacity - room + i * length, filled)
            parts = [(room - each * length, first, filled), (room, first + filled, sequences - filled)]
            for part in parts:
                if part[0] and part[2]:
                    rooms.insert(bisect_left(rooms, part), part)
    return plan.slots


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column, piece, start, length, ids``: the tokens of each text and ``end_id``, cut where longer than ``capacity``.

    Only the first piece of a long text may be shorter than ``capacity``.
    ``start`` counts the text's ids before the piece; ``ids`` is described in
    ``token_ids``. A null text counts as empty and gives the end id alone.
    """
    end = np.array([end_id], "<u4").tobytes()
    kind = docs.schema[id_column].dataType.simpleString()

    def cut(batches):
        encode = text_encoder(tokenizer).encode
        for batch in (b.slice(i, BATCH_TEXTS) for b in batches for i in range(0, b.num_rows, BATCH_TEXTS)):
            rows, numbers, starts, pieces = [], [], [], []
            for row, text in enumerate(batch.column(1)):
                ids = encode(text.as_py() or "") + end
                edges = list(range(len(ids), 0, -4 * capacity))[::-1]
                for i, (a, b) in enumerate(zip([0, *edges], edges, strict=False)):
                    rows.append(row)
                    numbers.append(i)
                    starts.append(a // 4)
                    pieces.append(ids[a:b])
            lengths = pa.array([len(p) // 4 for p in pieces], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(numbers, pa.int32()), pa.array(starts, pa.int64()), lengths, pa.array(pieces, pa.binary())],
                [id_column, "piece", "start", "length", "ids"],
            )

    return docs.select(id_column, text_column).mapInArrow(cut, f"`{id_column}` {kind}, piece int, start long, length long, ids binary")


def pack(pieces: DataFrame, capacity: int, length_column: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset`` (long): where each goes so that few sequences are used.

    Lengths are whole numbers from 1 to ``capacity``; others, null among them,
    are an error. Sequences have no gaps and hold ``capacity`` at most. All
    columns are kept, but for earlier ones of those two names.
    """
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    pieces = stored(pieces.select(columns).withColumn("_row", F.monotonically_increasing_id()))
    counts = dict(pieces.groupBy(length_column).count().limit(capacity + 1).collect())
    if any(n is None or not 1 <= n <= capacity for n in counts):
        raise ValueError(f"lengths have to be from 1 to {capacity}")
    slots = sorted(plan_sequences(counts, capacity))
    lengths, firsts, sequences, offsets, _ = np.array(slots, np.int64).reshape(-1, 5).T

    @F.arrow_udf("sequence_id long, offset long")
    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        length, number = length.to_numpy(zero_copy_only=False), number.to_numpy(zero_copy_only=False)
        at = np.searchsorted(lengths * 2.0**40 + firsts, length * 2.0**40 + number, side="right") - 1
        return pa.StructArray.from_arrays([pa.array(sequences[at] + number - firsts[at]), pa.array(offsets[at])], ["sequence_id", "offset"])

    # Number the pieces of each length within groups of bounded size, each from where the groups before it end.
    groups = max(1, math.ceil(sum(counts.values()) / GROUP_PIECES))
    rows = pieces.select("_row", F.col(length_column).cast("long").alias("_length"), F.pmod(F.xxhash64("_row"), F.lit(groups)).alias("_group"))
    before = Window.partitionBy("_length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("_length", "_group").count().select("_length", "_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("_length", "_group").orderBy("_row")) - 1
    numbered = rows.withColumn("_number", within).join(starts, ["_length", "_group"])
    places = stored(numbered.select("_row", place("_length", F.col("_number") + F.col("_before")).alias("_place")).select("_row", "_place.*"))
    return pieces.join(small_or_shuffled(places), "_row").select(*(F.col(f"`{c}`") for c in columns), "sequence_id", "offset")
