"""SimHash, Golay keys and components against brute force."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from jobmart.llm import simhash
from jobmart.llm.components import connected_components


def brute_components(prints, most):
    """Smallest index reachable for each of ``prints``."""
    label = list(range(len(prints)))
    links = [(i, j) for i, j in combinations(range(len(prints)), 2) if (prints[i] ^ prints[j]).bit_count() <= most]
    changed = True
    while changed:
        changed = False
        for i, j in links:
            if label[i] != label[j]:
                label[i] = label[j] = min(label[i], label[j])
                changed = True
    return label


def test_every_word_is_within_three_bits_of_its_codeword():
    words = np.random.default_rng(1).integers(0, 1 << 23, 2000)
    index = simhash.codeword_index(words)
    near = words ^ simhash.ERRORS[[simhash._syndrome(int(w)) for w in words]]
    assert all(simhash._syndrome(int(c)) == 0 for c in near)
    assert np.array_equal(index, near >> 11)
    assert max(int(w ^ c).bit_count() for w, c in zip(words, near, strict=True)) == 3


def test_prints_within_two_bits_share_a_key():
    rng = random.Random(2)
    for _ in range(400):
        a = rng.getrandbits(64)
        b = a ^ (1 << rng.randrange(64)) ^ (rng.random() < 0.7) * (1 << rng.randrange(64))
        if a == b:
            continue
        places, keys, own = simhash.fuzzy_keys(np.array([a, b], np.uint64))
        of = [{(k, o) for p, k, o in zip(places, keys, own, strict=True) if p == i} for i in (0, 1)]
        assert any(k == m and (o or n) for k, o in of[0] for m, n in of[1])


def test_fingerprint_counts_bits_of_shingles():
    text = "The cat\tsat on  the Cat sat on É" + " cat sat on" * 40_000
    words = text.encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text.encode(), 3) == expected
    assert simhash.fingerprint(b" \t\n", 3) == 0
    assert simhash.fingerprint(b"Two words", 3) == xxhash.xxh64_intdigest(b"two words", 42)


@pytest.mark.parametrize("crowded", [0, 3, 100])
@pytest.mark.parametrize("most", [1, 2])
def test_groups_equal_brute_force(spark, monkeypatch, crowded, most):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    rng = random.Random(crowded + most)
    centres = [rng.getrandbits(64) for _ in range(4)]
    prints = [c ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(5))) for c in centres for _ in range(25)]
    prints += prints[:5] + [rng.getrandbits(64) for _ in range(20)]
    rows = [(i, p - (1 << 64) if p >> 63 else p, "old") for i, p in enumerate(prints)]
    docs = spark.createDataFrame(rows, "doc_id long, simhash long, component_id string")
    found = simhash.group_fingerprints(docs, max_bits=most).collect()
    expected = brute_components(prints, most)
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(expected))
    assert sorted(r.doc_id for r in found if r.first_of_component) == sorted(set(expected))


def test_odd_rows(spark):
    rows = [(5, None), (4, ""), (3, " \n"), (None, ""), (2, "a b c d"), (1, "A B C D"), (None, "only one")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, r.text): (r.component_id, r.first_of_component) for r in simhash.near_duplicates(docs).collect()}
    assert [found[row] for row in rows] == [(3, False), (3, False), (3, True), (3, False), (1, False), (1, True), (None, True)]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(300, 299), (299, 300), (7, 7)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 150), 100), 299: 299, 300: 299}


def test_one_row_of_a_component_leads(spark):
    rows = [(None, 0), (None, 0), (None, 1), (7, 1 << 40 | 0xFFFF), (7, 1 << 40 | 0xFFFF), (8, 1 << 40 | 0xFFFF), (9, -1), (None, 0xFFFFFF << 20)]
    found = simhash.group_fingerprints(spark.createDataFrame(rows, "doc_id long, simhash long")).collect()
    assert len(found) == len(rows)
    assert sorted(str(r.component_id) for r in found if r.first_of_component) == ["7", "9", "None", "None"]
