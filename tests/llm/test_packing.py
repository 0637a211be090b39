"""Packing: every piece once, no gaps, no sequence over its capacity, as few as an exhaustive search finds."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from jobmart.llm.packing import pack, plan_sequences, token_pieces
from jobmart.llm.token_ids import TextEncoder

ODD_TEXTS = [
    "", " ", "a", "Word. word, WORD it's we'll", "a  b   c \n d\n\n e \nf", "tab\there\x1cand   there", "naïve ÉCOLE Straße İ Σας 中文字 🙂🙂",
    "<|endoftext|> is text", "x" * 3000, "one two " * 2000, "3.14, 2,000. end.", "été ́",
    "wow!! what?! É!! ,, a** b$$$ c.%%% 日本!! dogs' ***", "ΑΣ ΑΣΑ Σ İx IİI ǅ ẞ K Å Ω Ǎ J̌ ǰ ﬁ ÉÁ",
]


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoding_word_by_word_equals_the_tokenizer(name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    tokenizer.encode_special_tokens = True
    encoder = TextEncoder(tokenizer_file(name))
    rng = random.Random(4)
    mixed = ["".join(rng.choice("aB é.,'s \n\t ́ß1!$ÉΣ") for _ in range(60)) for _ in range(300)]
    for text in ODD_TEXTS + mixed:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def fewest(items, capacity):
    """By exhaustive search."""
    best = len(items)

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(items):
            best = len(rooms)
            return
        for k, room in enumerate(rooms):
            if room >= items[i] and room not in rooms[:k]:
                place(i + 1, [*rooms[:k], room - items[i], *rooms[k + 1 :]])
        place(i + 1, [*rooms, capacity - items[i]])

    place(0, [])
    return best


def test_plans_are_valid_and_near_the_optimum():
    rng = random.Random(5)
    more = 0
    for _ in range(800):
        capacity = rng.randint(4, 30)
        items = sorted((rng.randint(1, capacity) for _ in range(rng.randint(0, 8))), reverse=True)
        slots = plan_sequences(dict(Counter(items)), capacity)
        assert sorted((s.length, s.first + i) for s in slots for i in range(s.count)) == sorted((n, i) for n, c in Counter(items).items() for i in range(c))
        filled = sorted((s.sequence + i, s.offset, s.length) for s in slots for i in range(s.count))
        ends = {}
        for sequence, offset, length in filled:
            assert offset == ends.get(sequence, 0)
            ends[sequence] = offset + length
        assert all(e <= capacity for e in ends.values())
        assert len(ends) >= fewest(items, capacity)
        more += len(ends) > fewest(items, capacity)
    assert more <= 4


def test_documents_come_back_from_their_sequences(spark):
    texts = [*ODD_TEXTS, None, "same text", "same text"]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(3, ODD_TEXTS[3], "x"), (None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string")
    path = tokenizer_file("byte_bpe_50k.json")
    packed = pack(token_pieces(docs, path, 64, end_id=2).withColumn("offset", F.lit("old")), 64).collect()
    encoder = TextEncoder(path)
    found, ends = {}, {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0) and r.offset + r.length <= 64 and r.length == len(r.ids) // 4
        ends[r.sequence_id] = r.offset + r.length
        found.setdefault(r.doc_id, []).append((r.piece, r.start, bytes(r.ids)))
    for doc_id, text, _ in rows:
        pieces = sorted(set(found[doc_id]))
        ids = b"".join(p[2] for p in pieces)
        assert ids == encoder.encode(text or "") + b"\2\0\0\0"
        assert [p[1] for p in pieces] == [sum(len(q[2]) // 4 for q in pieces[:i]) for i in range(len(pieces))]
        assert all(len(p[2]) == 256 for p in pieces[1:])
    assert len(found[3]) == 2 * len(set(found[3]))
    assert pack(token_pieces(docs.limit(0), path, 64, end_id=2), 64).count() == 0
    with pytest.raises(ValueError, match="from 1 to 4"):
        pack(spark.createDataFrame([(5,)], "length long"), 4)
    assert zlib.crc32(encoder.encode("a")) == spark.range(1).select(F.crc32(F.lit(encoder.encode("a")))).first()[0]
