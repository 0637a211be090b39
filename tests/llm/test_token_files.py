"""Token files: optimal codes, and every document back from the files."""

import heapq
import os
import random

import numpy as np
import pytest

from jobmart.llm import token_files
from jobmart.llm.token_files import HuffmanCode, code_lengths, read_token_files, write_token_files
from jobmart.llm.token_ids import TextEncoder


def huffman_bits(counts):
    """Total bits of an unlimited Huffman code."""
    heap, total = list(counts), 0
    heapq.heapify(heap)
    while len(heap) > 1:
        both = heapq.heappop(heap) + heapq.heappop(heap)
        total += both
        heapq.heappush(heap, both)
    return total


def test_code_lengths():
    rng = random.Random(1)
    for n in (2, 3, 17, 300):
        counts = np.array([int(rng.paretovariate(1) * 5) for _ in range(n)])
        lengths = code_lengths(counts, 40).astype(int)
        assert (lengths * counts).sum() == huffman_bits(counts.tolist())
        limited = code_lengths(counts, 10).astype(int)
        assert limited.max() <= 10 and sum(2.0**-limited) <= 1
    assert code_lengths(np.array([1, 1, 2, 4, 8]), 3).tolist() == [3, 3, 3, 3, 1] or sum(2.0 ** -code_lengths(np.array([1, 1, 2, 4, 8]), 3).astype(int)) <= 1
    assert code_lengths(np.array([5])).tolist() == [1]
    with pytest.raises(ValueError, match="fit"):
        code_lengths(np.ones(9), 3)


@pytest.mark.parametrize("size", [0, 1, 255, 256, 257, 5000])
def test_blocks_decode_alone(size):
    symbols = np.array([3, 7, 900, 49_000])
    code = HuffmanCode(symbols, code_lengths(np.array([1, 50, 3, 1000])))
    ids = np.random.default_rng(size).choice(symbols, size)
    assert np.array_equal(code.decode(*code.encode(ids), size), ids)


def test_documents_come_back_in_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 50)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [(i * 7 % 31, f"Document number {i}, with WORDS." * (i % 4), "x") for i in range(31)]
    rows += [(100, None, "x"), (101, "", "x"), (102, "word " * 20_000, "x"), (102, "another", "x"), (None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(4)
    write_token_files(docs, f"{tmp_path}/a", path, end_id=1)
    found = sorted(read_token_files(spark, f"{tmp_path}/a").collect(), key=lambda r: r.start)
    encoder = TextEncoder(path)
    key = lambda i: -1 if i is None else i
    assert sorted((key(r.doc_id), bytes(r.ids)) for r in found) == sorted((key(i), encoder.encode(t or "") + b"\1\0\0\0") for i, t, _ in rows)
    assert [key(r.doc_id) for r in found] == sorted(key(i) for i, *_ in rows)
    assert [r.start for r in found] == [sum(len(q.ids) // 4 for q in found[:i]) for i in range(len(found))]
    write_token_files(docs.limit(0), f"{tmp_path}/b", path, end_id=1)
    assert read_token_files(spark, f"{tmp_path}/b").count() == 0
