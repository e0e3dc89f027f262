"""Near-duplicate search by fingerprints against a brute-force version."""

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from creatorlens.llm import simhash


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups(prints, radius):
    group = list(range(len(prints)))
    for a, b in combinations(range(len(prints)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= radius and group[a] != group[b]:
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
    return group


@pytest.mark.parametrize("radius", [1, 3, 4])
def test_some_mask_avoids_any_bits_within_the_radius(radius):
    rng = random.Random(radius)
    masks = simhash.covering_masks(radius)
    for _ in range(3000):
        bits = sum(1 << bit for bit in rng.sample(range(64), radius))
        assert any(mask & bits == 0 for mask in masks)


@pytest.mark.parametrize("block", [1024, 4])
def test_groups_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(simhash, "BLOCK", block)
    rng = random.Random(3)
    words = [a + b for a in ("ka", "Lo", "mi", "né") for b in ("ba", "den", "fil", "gor", "hus")]
    texts = [None, "", " \n ", "one", "One", "one two three", "x" * 100_000]
    for size in (6, 40, 200):
        base = rng.choices(words, k=size)
        for _ in range(30):
            copy = list(base)
            for at in rng.sample(range(size), rng.randint(0, max(1, size // 20))):
                copy[at] = rng.choice(words)
            texts.append(" ".join(copy))
    prints = [plain_fingerprint(text) for text in texts]
    expected = groups(prints, 4)
    assert len(set(expected)) < len(set(prints))
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, print string")
    rows = simhash.near_duplicates(df).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {i: (f"{prints[i]:016x}", expected[i]) for i in range(len(texts))}


def test_repeated_rows_and_no_rows(spark):
    rows = simhash.near_duplicates(spark.createDataFrame([(5, "a b"), (5, "a b"), (3, "A b")], "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in rows) == [(3, 3), (5, 3), (5, 3)]
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_members_of_one_side_only_connect_through_others():
    prints = np.array([0, 1, 0xFF00, 0xFF01])
    found = list(simhash.groups_within(prints, np.array([0, 0, 1, 1]), np.arange(4), 4))
    assert found == []
    found = [(a, b.tolist()) for a, b in simhash.groups_within(prints, np.array([0, 1, 0, 0]), np.arange(4), 4)]
    assert found == [(0, [1])]
