"""Reports on source columns against brute force, over made-up values: nulls, blanks, signs, zeros and very long numbers."""

from __future__ import annotations

import random
import re
from collections import Counter
from fractions import Fraction

import pytest

from jobmart.plans.profile import find_join_keys, profile_columns
from tests.compare import assert_same_rows

VALUES = [
    None, "", "  ", "NULL", " null", "N/A ", "n/a", "Null", "a", " a", "A", "é", "\U0001f600", "￿", "\ta",
    "1", "1.0", "+1", "01", " 1.00 ", "-1", "-1.50", "-01.5", "0", "-0", "+0.0", "10", "100", "0.5", "00.50", "1e1", "1.", ".5", "1\n", "--1", "+-1",
    "9" * 60, "9" * 60 + ".0", "9" * 59 + "8",
]


@pytest.fixture(scope="module")
def tables(spark):
    made = random.Random(5)
    make = lambda names, n: ([tuple(made.choice(VALUES) for _ in names) for _ in range(n)], names)
    given = {"one": make(["id", "name"], 60), "two": make(["id", "other.name"], 25), "none": make(["id"], 0), "nulls": ([(None,), (" ",)], ["id"])}
    return given, {t: spark.createDataFrame(rows, ", ".join(f"`{n}` string" for n in names)) for t, (rows, names) in given.items()}


def fields(given):
    return {(t, name): [row[i] for row in rows] for t, (rows, names) in given.items() for i, name in enumerate(names)}


def stripped(value):
    value = (value or "").strip(" ")
    return None if value in ("", "NULL", "null", "N/A") else value


def number(text):
    return Fraction(text) if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text) else None


def test_profile_equals_brute_force(tables):
    given, frames = tables
    expected = []
    for column, values in fields(given).items():
        held = [v for v in values if stripped(v)]
        top = min(Counter(held).items(), key=lambda x: (-x[1], x[0].encode()), default=(None, 0))
        numeric = sum(number(stripped(v)) is not None for v in held)
        expected.append((*column, len(values), len(values) - len(held), len(set(held)), numeric, *top))
    assert len(expected) == 6
    assert_same_rows([tuple(r) for r in profile_columns(frames).collect()], expected, "profile")


def test_join_keys_equal_brute_force(tables):
    given, frames = tables
    texts = {column: {stripped(v) for v in values} - {None} for column, values in fields(given).items()}
    expected = []
    for a, held in texts.items():
        for b, others in texts.items():
            numbers = {number(v) for v in others} - {None}
            repaired = sum(v in others or number(v) in numbers for v in held)
            if a[0] != b[0] and repaired:
                expected.append((*a, *b, len(held), len(held & others), repaired))
    assert any(found < repaired for *_, found, repaired in expected)
    assert_same_rows([tuple(r) for r in find_join_keys(frames).collect()], expected, "join keys")
