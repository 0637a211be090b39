"""Near duplicates by SimHash, matched through Golay-code fuzzy hashing.

A fingerprint of 64 bits is cut into three segments. If two fingerprints differ
in two bits at most, then in one of the three neighbouring pairs of segments
(first and second, second and third, third and first) the first segment is
equal and the second differs in one bit at most. The perfect binary Golay code
decodes each segment to the one codeword within three bits. A segment one bit
away decodes to the same codeword or to one of at most five others, so a
fingerprint gets a few keys (equal segment, codeword index) and every link
shares one. Candidates with a common key are verified by their exact distance.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobmart.llm.components import connected_components
from jobmart.llm.storage import small_or_shuffled, stored

#: Generator polynomial of the binary (23, 12) Golay code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GOLAY_GENERATOR = 0b110001110101
#: First bit and length of the three segments.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Keys that more fingerprints share are resolved by common neighbours instead of pairs.
CROWDED = 100


def _syndrome(word: int) -> int:
    for shift in range(11, -1, -1):
        if word >> (shift + 11) & 1:
            word ^= GOLAY_GENERATOR << shift
    return word


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """The syndrome of each single bit, and the error pattern of up to three bits for each syndrome."""
    bits = np.array([_syndrome(1 << i) for i in range(23)], np.int64)
    errors = np.zeros(2048, np.int64)
    for n in (1, 2, 3):
        for places in combinations(range(23), n):
            errors[np.bitwise_xor.reduce(bits[list(places)])] = sum(1 << i for i in places)
    return bits, errors


BIT_SYNDROMES, ERRORS = _tables()


def codeword_index(words: np.ndarray) -> np.ndarray:
    """Index (12 bits) of the Golay codeword nearest to each word of 23 bits."""
    syndromes = np.zeros(words.shape, np.int64)
    for i, s in enumerate(BIT_SYNDROMES):
        syndromes ^= (words >> i & 1) * s
    return (words ^ ERRORS[syndromes]) >> 11


def fuzzy_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of distinct fingerprints: position of the fingerprint, key, and whether the key is its own.

    Two fingerprints within two bits share a key that is the own key of one of them at least.
    """
    places, keys, own = [], [], []
    parts = [(prints >> np.uint64(at)).astype(np.int64) & ((1 << n) - 1) for at, n in SEGMENTS]
    for pair in range(3):
        equal, near, bits = parts[pair], parts[(pair + 1) % 3], SEGMENTS[(pair + 1) % 3][1]
        head = (np.int64(pair) << 34) | (equal << 12)
        home = codeword_index(near)
        around = np.sort(np.stack([codeword_index(near ^ (1 << i)) for i in range(bits)], axis=1), axis=1)
        # Of two neighbouring codewords the larger one's fingerprints visit the smaller one.
        visit = (around < home[:, None]) & np.c_[np.ones(len(around), bool), around[:, 1:] != around[:, :-1]]
        row, column = np.nonzero(visit)
        places += [np.arange(len(prints)), row]
        keys += [head | home, head[row] | around[row, column]]
        own += [np.ones(len(prints), bool), np.zeros(len(row), bool)]
    return np.concatenate(places), np.concatenate(keys), np.concatenate(own)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of a text in UTF-8; 0 if it has no words."""
    words = text.lower().split()  # on bytes: A-Z and ASCII white space only
    if not words:
        return 0
    n = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(n)), strict=False))
    hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in shingles], np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 255 * 256):
        part = hashes[start : start + 255 * 256]
        part = np.r_[part, np.zeros(-len(part) % 255, np.uint64)]
        bits = np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 255, 64)
        ones += bits.sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def with_fingerprint(docs: DataFrame, text_column: str = "text", shingle_words: int = 3) -> DataFrame:
    """``docs`` with the column ``simhash`` (long, the 64 bits as a signed number); a null text counts as empty."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py(), shingle_words) for t in texts], np.uint64).view(np.int64))

    return docs.withColumn("simhash", simhash(F.coalesce(F.col(text_column), F.lit("")).cast("binary")))


def similar_fingerprints(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``a, b`` that join all fingerprints (the only column, distinct longs) within ``max_bits`` (1 or 2) bits.

    Every pair within that distance is connected by the links. Pairs are listed
    only for keys that few fingerprints share. Where many share one, each of
    them is linked to the smallest with a common neighbour one bit away: two
    fingerprints have such a neighbour exactly if they differ in two bits at most.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")

    def add_keys(batches):
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            places, keys, own = fuzzy_keys(values.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(values[places]), pa.array(own)], ["key", "simhash", "own"])

    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    keys = stored(prints.mapInArrow(add_keys, "key long, simhash long, own boolean"))
    crowded = stored(keys.groupBy("key").count().where(F.col("count") > CROWDED).select("key"))
    busy = not crowded.isEmpty()
    sparse = keys.join(small_or_shuffled(crowded), "key", "left_anti") if busy else keys
    a, b = sparse.toDF("key", "a", "own"), sparse.where("own").select("key", F.col("simhash").alias("b"))
    links = a.join(b, "key").where(near & (~F.col("own") | (F.col("a") < F.col("b")))).select("a", "b")
    if not busy:
        return links
    flips = [1 << i for i in range(63)] + [-(1 << 63)]
    members = keys.join(small_or_shuffled(crowded), "key", "left_semi").select("simhash").distinct()
    around = members.select(F.explode(F.array(F.col("simhash"), *(F.col("simhash").bitwiseXOR(F.lit(x)) for x in flips))).alias("middle"), "simhash")
    meets = around.groupBy("middle").agg(F.collect_list("simhash").alias("met")).where(F.size("met") > 1)  # 65 at most
    root = F.array_min("met")
    if max_bits == 1:
        meets, root = meets.where(F.array_contains("met", F.col("middle"))), F.col("middle")
    return links.union(meets.select(root.alias("a"), F.explode("met").alias("b")).where("a != b"))


def group_fingerprints(docs: DataFrame, id_column: str = "doc_id", max_bits: int = 2) -> DataFrame:
    """``docs``, which have a column ``simhash``, with ``component_id`` and ``first_of_component``.

    Rows link when their fingerprints differ in ``max_bits`` bits at most;
    ``component_id`` is the smallest id reachable over links, the row's own
    included. A null id is never the smallest, so a component has a null id
    only if all its rows do. ``first_of_component`` is true for one row of
    each component, which has the component's id. Columns that have one of the two names are replaced.
    """
    new = ["component_id", "first_of_component"]
    docs = docs.drop(*new)
    ids = docs.groupBy("simhash", F.col(id_column).alias("id")).agg(F.count("*").alias("n"))
    least = F.min(F.struct(F.col("id").isNull(), "id", "n"))
    prints = ids.groupBy("simhash").agg(least.alias("least"), F.sum("n").alias("rows"))
    prints = stored(prints.select("simhash", F.col("least.id").alias("least_id"), F.col("least.n").alias("leading"), "rows"))
    roots = connected_components(similar_fingerprints(prints.select("simhash"), max_bits))
    linked = prints.join(roots.withColumnRenamed("node", "simhash"), "simhash", "left").where("rows > 1 OR root IS NOT NULL")
    linked = stored(linked.withColumn("root", F.coalesce("root", "simhash")))
    order = F.struct(F.col("least_id").isNull(), "least_id", "simhash", "leading")
    first = linked.groupBy("root").agg(F.min(order).alias("_first"))
    groups = stored(linked.join(first, "root").select("simhash", F.struct("_first.least_id", "_first.simhash", "_first.leading").alias("_first")))
    own, single = F.col(id_column), F.col("_first").isNull()
    leads = own.eqNullSafe(F.col("_first.least_id")) & (F.col("simhash") == F.col("_first.simhash"))
    marked = docs.join(small_or_shuffled(groups), "simhash", "left").withColumns(
        {"component_id": F.when(single, own).otherwise(F.col("_first.least_id")), "first_of_component": single | leads}
    )
    columns = [*docs.columns, *new]
    if groups.where("_first.leading > 1").isEmpty():
        return marked.select(columns)
    tied = F.col("first_of_component") & (F.coalesce("_first.leading", F.lit(1)) > 1)
    one = F.row_number().over(Window.partitionBy("simhash").orderBy("component_id")) == 1
    return marked.where(~tied).select(columns).unionByName(marked.where(tied).withColumn("first_of_component", one).select(columns))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with ``simhash`` and the columns of ``group_fingerprints``; texts without words link with each other."""
    return group_fingerprints(with_fingerprint(docs, text_column, shingle_words), id_column, max_bits)
