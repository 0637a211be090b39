"""Token files: Huffman-coded ids in blocks that decode on their own.

A file set is a folder with two Parquet tables. ``codes`` has the code length of
every token id; canonical codes follow from the lengths. ``blocks`` has about
a million ids a row: the documents in it, their numbers of ids, the code bits,
and the bit offset of every 256th id. From those checkpoints a block is decoded
at thousands of places at a time by table look-up.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobmart.llm.storage import stored
from jobmart.llm.token_ids import text_encoder

#: Longest code; the decoding table has two to this power entries.
LONGEST_CODE = 18
CHECKPOINT_IDS = 256
BLOCK_IDS = 1_000_000
#: Texts whose ids a worker holds at a time, but for a block's.
BATCH_TEXTS = 500
#: Words whose ids a worker keeps, twice this at most. Nothing else here needs memory, and each new word costs time.
KEPT_WORDS = 500_000
COUNTS = pa.list_(pa.struct([("token", pa.int64()), ("count", pa.int64())]))


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Lengths of the best prefix codes of up to ``longest`` bits for symbols with these positive counts (package-merge)."""
    n = len(counts)
    if n < 2:
        return np.ones(n, np.uint8)
    if n > 1 << longest:
        raise ValueError(f"{n} symbols don't fit codes of {longest} bits")
    order = np.argsort(counts, kind="stable")
    leaves, packages, levels = counts[order].astype(np.int64), np.zeros(0, np.int64), []
    for _ in range(longest):
        merged = np.concatenate([leaves, packages])
        rank = np.argsort(merged, kind="stable")
        levels.append(rank < n)
        merged = merged[rank]
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
    lengths, take = np.zeros(n, np.uint8), 2 * n - 2
    for is_leaf in reversed(levels):
        chosen = int(is_leaf[:take].sum())
        lengths[order[:chosen]] += 1
        take = 2 * (take - chosen)
    return lengths


class HuffmanCode:
    """Canonical code: shorter codes first, equal lengths by token id."""

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((symbols, lengths))
        self.symbols, self.lengths = symbols[order].astype(np.int64), lengths[order].astype(np.int64)
        self.longest = int(self.lengths.max(initial=1))
        spans = 1 << (self.longest - self.lengths)
        codes = (np.cumsum(spans) - spans) >> (self.longest - self.lengths)
        self.code = np.zeros(int(symbols.max(initial=0)) + 1, np.uint64)
        self.bits = np.zeros(len(self.code), np.int64)
        self.code[self.symbols], self.bits[self.symbols] = codes, self.lengths
        size = 1 << self.longest
        self.table_symbol = np.zeros(size, np.uint32)
        self.table_bits = np.ones(size, np.int64)
        self.table_symbol[: spans.sum()], self.table_bits[: spans.sum()] = np.repeat(self.symbols, spans), np.repeat(self.lengths, spans)

    def encode(self, ids: np.ndarray) -> tuple[bytes, bytes]:
        """The bits, and the bit offset of every ``CHECKPOINT_IDS``-th id."""
        bits = self.bits[ids]
        ends = np.cumsum(bits)
        at = ends - bits
        words = int(ends[-1] if len(ids) else 0) // 32 + 2
        shifted = self.code[ids] << (64 - (at & 31) - bits).astype(np.uint64)
        # The codes' bits don't overlap, so adding them up sets them; sums under 2**32 are exact.
        total = np.bincount(at >> 5, shifted >> np.uint64(32), words) + np.bincount((at >> 5) + 1, shifted & np.uint64(0xFFFFFFFF), words)
        return total.astype(">u4").tobytes(), at[::CHECKPOINT_IDS].astype("<u8").tobytes()

    def decode(self, bits: bytes, checkpoints: bytes, count: int) -> np.ndarray:
        words = np.frombuffer(bits, ">u4").astype(np.uint64)
        pairs = words[:-1] << np.uint64(32) | words[1:]
        at = np.frombuffer(checkpoints, "<u8").astype(np.int64)
        found = np.empty((CHECKPOINT_IDS, len(at)), np.uint32)
        last, mask = len(pairs) - 1, np.uint64((1 << self.longest) - 1)
        for step in range(CHECKPOINT_IDS if count else 0):
            window = pairs[np.minimum(at >> 5, last)] >> (64 - self.longest - (at & 31)).astype(np.uint64) & mask
            found[step] = self.table_symbol[window]
            at = at + self.table_bits[window]
        return found.T.ravel()[:count]


def to_planes(ids: bytes) -> bytes:
    """The lowest bytes of all ids, then the next ones, and so on: the upper ones are mostly zero and compress to next to nothing."""
    return np.frombuffer(ids, np.uint8).reshape(-1, 4).T.tobytes()


def from_planes(planes: bytes) -> bytes:
    return np.frombuffer(planes, np.uint8).reshape(4, -1).T.tobytes()


def encode_texts(docs: DataFrame, tokenizer: str, end_id: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``document, planes``: the tokens of each text and ``end_id``, as ``to_planes`` arranges them.

    Each task adds a row without ``planes`` that has its ``counts`` of all tokens.
    """
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches):
        encoder, total = text_encoder(tokenizer, KEPT_WORDS), np.zeros(0, np.int64)
        for batch in (b.slice(i, BATCH_TEXTS) for b in batches for i in range(0, b.num_rows, BATCH_TEXTS)):
            texts = [encoder.encode(text.as_py() or "") + end for text in batch.column(1)]
            found = np.bincount(np.frombuffer(b"".join(texts), "<u4"), minlength=len(total))
            found[: len(total)] += total
            total = found
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(map(to_planes, texts), pa.binary()), pa.nulls(len(texts), COUNTS)], names)
        tokens = np.flatnonzero(total)
        counts = pa.StructArray.from_arrays([pa.array(tokens), pa.array(total[tokens])], ["token", "count"])
        counts = pa.ListArray.from_arrays(pa.array([0, len(tokens)], pa.int32()), counts)
        yield pa.RecordBatch.from_arrays([pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()), counts], names)

    names = ["document", "planes", "counts"]
    schema = "document long, planes binary, counts array<struct<token:long,count:long>>"
    return docs.select(F.col(id_column).cast("long"), text_column).mapInArrow(encode, schema)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Write the ids of every text, each followed by ``end_id``, in ascending order of the id column (a long).

    A null text counts as empty. Null document ids come first; rows with equal
    ids follow each other in an order that only their texts decide.
    """
    spark = docs.sparkSession
    # With their hash beside them, neither the counts nor the search for ranges has to read the ids.
    encoded = stored(encode_texts(docs, tokenizer, end_id, id_column, text_column).withColumn("hash", F.xxhash64("planes")))
    counts = encoded.where("counts IS NOT NULL").select(F.inline("counts")).groupBy("token").agg(F.sum("count").alias("count"))
    counts = counts.orderBy("token").toPandas()  # as many rows as the vocabulary at most
    tokens, lengths = counts["token"].to_numpy(np.int64), code_lengths(counts["count"].to_numpy(np.int64))
    codes = spark.createDataFrame(pa.table({"token": tokens, "bits": lengths.astype(np.int32)}))
    codes.coalesce(1).write.parquet(f"{path}/codes")

    def encode_blocks(batches):
        code, shard = HuffmanCode(tokens, lengths), TaskContext.get().partitionId()
        start, ids, texts, waiting = 0, [], [], 0

        def block():
            nonlocal start, waiting
            sizes = [len(t) // 4 for t in texts]
            bits, checkpoints = code.encode(np.frombuffer(b"".join(texts), "<u4"))
            row = {"shard": shard, "start": start, "ids": sum(sizes), "documents": ids.copy(), "sizes": sizes, "checkpoints": checkpoints, "bits": bits}
            start, waiting = start + row["ids"], 0
            ids.clear()
            texts.clear()
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            for document, planes in zip(batch.column(0), batch.column(1), strict=True):
                ids.append(document.as_py())
                texts.append(from_planes(planes.as_py()))
                waiting += len(texts[-1]) // 4
                if waiting >= BLOCK_IDS:
                    yield block()
        if ids:
            yield block()

    schema = pa.schema([("shard", pa.int32()), ("start", pa.int64()), ("ids", pa.int64()), ("documents", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("checkpoints", pa.binary()), ("bits", pa.binary())])
    order = ["document", "hash"]
    ranged = encoded.where("counts IS NULL").select("document", "planes", "hash").repartitionByRange(*order).sortWithinPartitions(*order, "planes")
    blocks = ranged.mapInArrow(
        encode_blocks, "shard int, start long, ids long, documents array<long>, sizes array<long>, checkpoints binary, bits binary"
    )
    blocks.write.option("compression", "none").parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids`` of a file set; ``start`` counts the ids of all documents before."""
    codes = spark.read.parquet(f"{path}/codes").toPandas()
    tokens, lengths = codes["token"].to_numpy(np.int64), codes["bits"].to_numpy(np.int64)
    blocks = spark.read.schema("shard int, start long, ids long, documents array<long>, sizes array<long>, checkpoints binary, bits binary").parquet(f"{path}/blocks")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # over one row for each written file
    shards = blocks.groupBy("shard").agg(F.sum("ids").alias("n")).select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))

    def decode(batches):
        code = HuffmanCode(tokens, lengths)
        for batch in batches:
            for row in range(batch.num_rows):
                start, count, documents, sizes, checkpoints, bits = (batch.column(i)[row] for i in range(6))
                ids = code.decode(bits.as_py(), checkpoints.as_py(), count.as_py()).astype("<u4").tobytes()
                ends = np.cumsum(sizes.values.to_numpy())
                starts = ends - sizes.values.to_numpy()
                parts = pa.array([ids[4 * a : 4 * b] for a, b in zip(starts, ends, strict=True)], pa.binary())
                yield pa.RecordBatch.from_arrays([documents.values, pa.array(starts + start.as_py()), parts], ["doc_id", "start", "ids"])

    placed = blocks.join(F.broadcast(shards), "shard").select(F.expr("start + before AS start"), "ids", "documents", "sizes", "checkpoints", "bits")
    return placed.mapInArrow(decode, "doc_id long, start long, ids binary")
