"""Dropped lines against a plain count of the same lines."""

import hashlib
from collections import defaultdict

from jobmart.llm import line_dedup
from jobmart.llm.queries import uncommon_lines

WHITE = " \t\n\v\f\r"


def key(line):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(WHITE))


def brute_force(rows, least_documents, least_length):
    documents = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            documents[key(line)].add(doc_id)
    common = {k for k, ids in documents.items() if len(ids) >= least_documents and len(k) >= least_length}
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if key(x) not in common]
        yield doc_id, text, len(lines), len(lines) - len(kept), "\n".join(kept)


ROWS = [
    (1, "Home\nfirst text\nAll rights reserved"), (2, " home \nsecond text\nall rights RESERVED\n"), (3, "HOME\r\n\n\nthird\v"),
    (4, None), (5, ""), (6, "\n"), (7, "home"), (7, "home"), (7, "other text\nthird"), (None, "home\nÉcole"), (None, "école\nÉcole"),
    (8, "once\n" * 50 + "once"), (9, "x" * 300_000 + "\nhome\n" + "y"), (10, "\n".join(["home", "middle", "home", "end"] * 500)), (11, "École "),
]


def test_equals_brute_force(spark, monkeypatch):
    docs = spark.createDataFrame([(*r, "given", 5) for r in ROWS], "doc_id long, text string, n_lines string, _at int").repartition(4)
    join = line_dedup.join_common
    for most in (1000, 1):  # broadcast all, or all but the commonest line by a shuffle
        monkeypatch.setattr(line_dedup, "join_common", lambda *a, most=most: join(*a, most=most))
        for least_documents, least_length in ((2, 1), (3, 1), (2, 0), (2, 5), (100, 1)):
            found = line_dedup.drop_common_lines(docs, least_documents, least_length)
            assert found.columns == ["doc_id", "text", "_at", "n_lines", "n_dropped", "kept_text"]
            got = sorted((repr((r.doc_id, r.text, r.n_lines, r.n_dropped, r.kept_text)) for r in found.collect()))
            assert got == sorted(map(repr, brute_force(ROWS, least_documents, least_length)))


def test_no_documents(spark):
    assert line_dedup.drop_common_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_digests(spark, tmp_path):
    rows = [(i, f"Shared line\nown line {i}\n{'in some' if i < 9 else 'rare'}") for i in range(12)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for r in uncommon_lines(spark, str(tmp_path)).collect():
        kept = rows[r.doc_id][1].partition("\n")[2]
        assert (r.n_lines, r.n_dropped, r.kept_sha256) == (3, 1, hashlib.sha256(kept.encode()).hexdigest())
