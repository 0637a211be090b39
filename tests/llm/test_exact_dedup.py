"""Exact duplicates against a plain grouping of the same rows."""

import hashlib

import numpy as np

from jobmart.llm.exact_dedup import QuotientFilter, mark_duplicates


def test_merged_filters_equal_one_filter_of_everything():
    random = np.random.default_rng(3)
    parts = [random.integers(0, 1 << 63, 50, np.uint64) for _ in range(3)]
    parts.append(np.r_[parts[0][:20], parts[1][:5], parts[0][:5]])
    merged = [f[0].merge(*f[1:]) for f in zip(*(QuotientFilter.of(p).cut(8) for p in parts), strict=True)]
    whole = QuotientFilter.of(np.concatenate(parts))
    assert np.array_equal(np.concatenate([f.fingerprints() for f in merged]), whole.fingerprints())
    assert np.array_equal(np.concatenate([f.counts for f in merged]), whole.counts)
    assert set(whole.repeated()) == set(parts[3])
    again = QuotientFilter.read(merged[2].first, *merged[2].columns())
    assert np.array_equal(again.fingerprints(), merged[2].fingerprints())


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def test_groups_equal_brute_force(spark):
    texts = [None, "", " ", "Same text", "same TEXT", "same text ", "ÉCOLE", "école", "École", "x" * 200_000, "X" * 200_000, "one"]
    rows = [(i, t, i % 3, "kept column") for i, t in enumerate(texts)] + [(None, "one", 0, None), (None, "alone", 0, None)]
    rows += [(100 + i, "hot", 1, None) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, group_size int, same string").repartition(5)
    found = mark_duplicates(docs)
    assert found.columns == ["doc_id", "text", "same", "text_sha256", "keep_id", "group_size", "kept"]
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(lowered(text), []).append(doc_id)
    result = found.collect()
    assert len(result) == len(rows)
    for r in result:
        group = groups[lowered(r.text)]
        keep = max((i for i in group if i is not None), default=None)
        assert (r.keep_id, r.group_size, r.kept) == (keep, len(group), r.doc_id == keep)
        assert r.text_sha256 == hashlib.sha256(lowered(r.text).encode()).hexdigest()


def test_repeated_rows_leave_one(spark):
    docs = spark.createDataFrame([(7, "a"), (7, "A"), (7, "a"), (3, "a"), (7, "b")], "doc_id long, text string")
    kept = mark_duplicates(docs).where("kept").collect()
    assert sorted((r.doc_id, r.text.lower(), r.group_size) for r in kept) == [(7, "a", 4), (7, "b", 1)]
    assert mark_duplicates(docs.limit(0)).count() == 0
