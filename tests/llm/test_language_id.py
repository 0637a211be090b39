"""Language identification: forward-backward against enumeration, accuracy on texts not learned from."""

import os
import random
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from jobmart.llm.language_id import identify_language, learn_languages, posteriors
from jobmart.llm.queries import document_languages

WORDS = {"aa": ["kala", "mato", "kivi", "talo", "joki"], "bb": ["brecht", "strand", "schloss", "pfund", "krebs"]}


def test_posteriors_equal_enumeration():
    rng = np.random.default_rng(1)
    lengths, moves = np.array([5, 3, 3, 1]), rng.normal(size=(3, 3))
    scores = rng.normal(size=(12, 3)).astype(np.float32)
    found, expected = posteriors(scores, lengths, moves)
    start, total_moves = 0, np.zeros((3, 3))
    for n in lengths:
        mass, steps, total = np.zeros((n, 3)), np.zeros((3, 3)), 0.0
        for path in product(range(3), repeat=int(n)):
            weight = np.exp(sum(scores[start + i, s] for i, s in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:], strict=False)))
            total += weight
            for i, s in enumerate(path):
                mass[i, s] += weight
            for a, b in zip(path, path[1:], strict=False):
                steps[a, b] += weight
        assert np.allclose(found[start : start + n], mass / total, atol=1e-4)
        total_moves += steps / total
        start += n
    assert np.allclose(expected, total_moves, atol=1e-3)


def made_up(language, rng, words=30):
    """Invented text for this test."""
    return " ".join(rng.choice(WORDS[language]) + rng.choice(["", ".", ","]) for _ in range(words))


def test_odd_rows_and_mixed_text(spark):
    rng = random.Random(6)
    labelled = spark.createDataFrame([(made_up(k, rng), k) for k in WORDS for _ in range(20)] + [(None, "aa"), ("kala", None), ("123", "aa")], "text string, lang string")
    model = learn_languages(labelled)
    mixed = made_up("aa", rng, 60) + " " + made_up("bb", rng, 20)
    rows = [(made_up("aa", rng), "aa"), (made_up("bb", rng).upper(), "bb"), (None, "und"), ("", "und"), ("12 !? 3", "und"), (mixed, "aa"), ("talo " * 50_000, "aa")]
    found = identify_language(spark.createDataFrame(rows, "text string, lang_pred string"), model).collect()
    assert {(r.text, r.lang_pred) for r in found} == set(rows)
    assert all(0 <= r.lang_score <= 1 for r in found)
    assert abs(next(r.lang_score for r in found if r.text == mixed) - 0.75) < 0.05
    nothing = learn_languages(labelled.limit(0))
    assert {r.lang_pred for r in identify_language(labelled, nothing).collect()} == {"und"}
    assert identify_language(labelled.limit(0), model).count() == 0


def test_texts_without_spaces_count_whole(spark):
    rng = random.Random(8)
    joined = lambda language, words, mark="": mark.join(rng.choice(WORDS[language]) for _ in range(words))
    model = learn_languages(spark.createDataFrame([(joined(k, 60), k) for k in WORDS for _ in range(30)], "text string, lang string"))
    rows = [(joined("aa", 20, mark) + mark + joined("bb", 200, mark) + mark + joined("aa", 20, mark),) for mark in ("", ",", "\u3002")]
    found = identify_language(spark.createDataFrame(rows, "text string"), model).collect()
    assert all(r.lang_pred == "bb" and 0.7 < r.lang_score < 0.97 for r in found)


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").dropna()
    found = document_languages(spark, folder).where("held_out").join(truth, "doc_id")
    n, right = found.agg(F.count("*"), F.count_if(F.col("lang") == F.col("lang_pred"))).first()
    assert n > 100 and right / n > 0.95
