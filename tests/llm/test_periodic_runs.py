"""Periodic runs against their definition, tried at every distance."""

import hashlib

import numpy as np

from jobmart.llm import periodic_runs
from jobmart.llm.queries import periodic_passages


def plain_runs(words):
    found = {}
    for q in range(1, len(words) // 3 + 1):
        start = None
        for i in range(len(words) - q + 1):
            same = i + q < len(words) and words[i] == words[i + q]
            if same and start is None:
                start = i
            if not same and start is not None:
                if i + q - start >= max(24, 3 * q):
                    found.setdefault((start, i + q), q)
                start = None
    return sorted((s, e - s, q) for (s, e), q in found.items())


def made_up(random):
    """Random words with repeated stretches, some of them inside others and some next to each other."""
    words = random.integers(0, random.choice([2, 4, 30, 400]), random.integers(0, 260)).tolist()
    for _ in range(random.integers(0, 4)):
        part = random.integers(0, 6, random.integers(1, 30)).tolist() * random.integers(2, 9)
        at = random.integers(0, len(words) + 1)
        words[at:at] = part[: len(part) - random.integers(0, 5)]
    return words


def test_runs_equal_definition(monkeypatch):
    random = np.random.default_rng(11)
    for case in range(400):
        monkeypatch.setattr(periodic_runs, "BATCH_PAIRS", [1 << 20, 50][case % 2])
        words = made_up(random)
        assert periodic_runs.scan_segment(np.array(words, np.int64)) == plain_runs(words)


def test_all_words_equal_in_a_long_text():
    assert periodic_runs.scan_segment(np.zeros(300_000, np.int64)) == [(0, 300_000, 1)]


def test_texts(spark):
    random = np.random.default_rng(5)
    lists = [made_up(random) for _ in range(150)]
    texts = [None, "", " \n ", "word", "la " * 23, "la " * 24, "\x0b".join(["A", "a", "É"] * 9), *("  ".join(f"w{i}" for i in words) for words in lists)]
    rows = [(i, t, i) for i, t in enumerate(texts + texts[-3:])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs long").repartition(3)
    found = periodic_runs.with_runs(docs)
    assert found.columns == ["doc_id", "text", "runs", "collapsed_text"]
    summary = {r.doc_id: r for r in periodic_passages(docs).collect()}
    seen = 0
    for row in found.collect():
        words = [w.decode() for w in (row.text or "").encode().split()]
        expected = plain_runs(words)
        assert [tuple(r) for r in row.runs] == expected
        dropped = {i for start, length, period in expected for i in range(start + period, start + length)}
        kept = " ".join(w for i, w in enumerate(words) if i not in dropped)
        assert row.collapsed_text == kept
        digest = summary[row.doc_id]
        lines = "".join(f"{s},{n},{q}\n" for s, n, q in expected)
        assert (digest.n_runs, digest.runs_sha256) == (len(expected), hashlib.sha256(lines.encode()).hexdigest())
        assert digest.collapsed_sha256 == hashlib.sha256(kept.encode()).hexdigest()
        best = max(expected, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=(None, None, None))
        assert (digest.start, digest.length, digest.period) == best
        assert digest.exponent_milli == (1000 * best[1] // best[2] if expected else None)
        seen += len(expected)
    assert seen > 50
    assert periodic_runs.with_runs(docs.limit(0)).count() == 0
