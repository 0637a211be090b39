"""Byte-level BPE against the tiktoken library, and the way back to the text."""

import os
import random

import numpy as np
import tiktoken
from pyspark.sql import functions as F

from jobmart.llm.byte_bpe import SPLIT_PATTERN, BytePairEncoder, byte_pair_encoder, decode_ids, encode_text


def ranks_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def library(ranks):
    return tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_equals_the_library():
    encoder, rng = byte_pair_encoder(ranks_file()), random.Random(1)
    expected = library(encoder.ranks)
    texts = ["", " ", "a  b   c \n d\n\n e \nf", "it's we'll 123 456,78 naïve ÉCOLE 中文字 🙂🙂 \x00\x1c", "ab" * 5000, " " * 300 + "x", "banana" * 300]
    texts += ["".join(rng.choice(letters) for _ in range(80)) for letters in ("ab", "the ing", "aeiou .,'s\n\t", "éèàß 中文") for _ in range(150)]
    for text in texts:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == expected.encode_ordinary(text), text[:80]
        assert encoder.decode(encoder.encode(text)) == text.encode()


def test_equals_the_library_for_other_merges():
    """With made-up lists of merges of two letters, where many tokens overlap."""
    rng = random.Random(2)
    for _ in range(20):
        ranks = {bytes([b]): b for b in range(256)}
        while len(ranks) < 300:  # join two tokens that meet somewhere
            text = "".join(rng.choice("ab") for _ in range(30))
            parts = [library(ranks).decode_single_token_bytes(t) for t in library(ranks).encode_ordinary(text)]
            at = rng.randrange(max(1, len(parts) - 1))
            ranks.setdefault(b"".join(parts[at : at + 2]), len(ranks))
        encoder, expected = BytePairEncoder(ranks), library(ranks)
        for _ in range(60):
            text = "".join(rng.choice("ab") for _ in range(rng.randrange(1, 40)))
            assert encoder.encode_piece(text.encode()) == expected.encode_ordinary(text)


def test_columns(spark):
    rows = [(1, "Some text"), (2, None), (3, ""), (4, "long " * 30_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("ids", encode_text(F.col("text"), ranks_file()))
    found = {r.doc_id: r.back for r in docs.select("doc_id", decode_ids(F.col("ids"), ranks_file()).alias("back")).collect()}
    assert found == {i: (t or "").encode() for i, t in rows}
