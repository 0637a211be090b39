"""Aligned tokens against whole texts encoded by both libraries."""

from collections import Counter, defaultdict

import numpy as np

from jobmart.llm import alignment
from jobmart.llm.queries import aligned_tokens, tokenizer_file
from jobmart.llm.storage import stored

TEXTS = [
    None, "", " ", "one two  three", "a\n\n b \t c", " leading", "trailing \n", "naïve 日本語 text 😀😀 𓀀 ok", "it's the end. It's 2024, isn't it?",
    "holds <s> and <|endoftext|> as text", "a ▁ b", "x" * 5000, "one two  three", "fine words here", "\x00\x85 odd \x1f signs", "🏽‍♀️ é é",
]


def plain_groups(text):
    """The groups from whole texts and decoded bytes alone."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, decoders

    a, b = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json")), SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    a.encode_special_tokens = True
    if not text:
        return []
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    chars = {chr(c): c for c in printable} | {chr(256 + i): c for i, c in enumerate(c for c in range(256) if c not in printable)}
    found = a.encode(" " + text, add_special_tokens=False)
    left = [(i, bytes(chars[c] for c in t)) for i, t in zip(found.ids, found.tokens, strict=True)]
    right = [(i, b.id_to_piece(i)) for i in b.encode(text)]
    right = [(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()) for i, p in right]
    if not b"".join(t for _, t in left) == b"".join(t for _, t in right) == (" " + text).encode():
        return []
    ends = [set(np.cumsum([len(t) for _, t in side]).tolist()) for side in (left, right)]
    groups = []
    for side in (left, right):
        at, group, parts = 0, [], []
        for i, token in side:
            at += len(token)
            group.append(i)
            if at in ends[0] & ends[1]:
                parts.append(group)
                group = []
        groups.append(parts)
    return list(zip(*groups, strict=True))


def written(groups):
    return ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)


def test_groups_equal_whole_texts(spark):
    docs = spark.createDataFrame([(i, t, "given") for i, t in enumerate(TEXTS)], "doc_id long, text string, a_ids string")
    found = alignment.align_tokens(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    assert found.columns == ["doc_id", "text", *alignment.COLUMNS]
    texts = {r.doc_id: alignment.groups_text(*(np.frombuffer(r[c], "<u4") for c in alignment.COLUMNS)) for r in found.collect()}
    assert texts == {i: written(plain_groups(t)) for i, t in enumerate(TEXTS)}
    assert texts[10] == "" and texts[3]


def test_link_counts_equal_brute_force(spark, tmp_path, monkeypatch):
    texts = TEXTS + ["the end of the words"] * 5 + ["words end. The end!"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    groups = [plain_groups(t) for t in texts]
    counts = Counter((a[-1], b[-1]) for g in groups for a, b in g)
    highest = defaultdict(int)
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    every = []
    for _ in range(2):
        rows = aligned_tokens(spark, str(tmp_path)).orderBy("doc_id").collect()
        assert len(rows) == len(texts)
        for row, found in zip(rows, groups, strict=True):
            pairs = [(a[-1], b[-1]) for a, b in found]
            assert (row.n_a, row.n_b) == (sum(len(a) for a, _ in found), sum(len(b) for _, b in found))
            assert row.n_groups == row.n_links == len(found)
            assert row.count_sum == sum(counts[p] for p in pairs)
            assert row.n_best == sum(counts[p] == highest[p[1]] for p in pairs)
            assert bool(row.groups_sha256) == bool(found)
        every.append(rows)
        # The second time, all but ten links are joined by a shuffle.
        join = alignment.join_common
        monkeypatch.setattr(alignment, "join_common", lambda *a: join(*a, most=10))
    assert every[0] == every[1]


def test_no_rows(spark):
    empty = stored(spark.createDataFrame([], "row long, links array<long>"))
    assert alignment.link_totals(empty).count() == 0
