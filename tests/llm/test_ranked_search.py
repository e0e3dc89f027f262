"""Ranked search against a brute-force version that scores every text."""

import math
import random
import re
from collections import Counter

import pytest

from creatorlens.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return ["".join(c.lower() if c.isascii() else c for c in term) for term in TERM.findall(text or "")]


def plain_search(texts, items):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in texts]
    counts = [(doc_id, count) for doc_id, count in counts if count]
    n_texts, n_terms = len(counts), sum(sum(count.values()) for _, count in counts)
    found = []
    for item_id, item in items:
        scored = []
        for doc_id, count in counts:
            norm = 75 + (25 * sum(count.values()) * n_texts) // n_terms
            score = 0
            for term in terms(item):
                if count[term]:
                    weight = math.floor(1000 * math.log((2 * n_texts + 2) / (2 * sum(term in c for _, c in counts) + 1)))
                    score += weight * (10**9 * count[term] // (1000 * count[term] + 12 * norm))
            scored.append((-score, doc_id))
        found += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:20], 1) if score]
    return found


@pytest.mark.parametrize("bucket, at_once", [(512, 500), (7, 3)])
def test_results_equal_brute_force(spark, monkeypatch, bucket, at_once):
    monkeypatch.setattr(ranked_search, "BUCKET", bucket)
    monkeypatch.setattr(ranked_search, "ITEMS_AT_ONCE", at_once)
    rng = random.Random(4)
    words = [a + b for a in ("ka", "Lo", "mi", "né", "7") for b in ("ba", "den", "fil", "gor", "hus", "jel")]
    weights = [1 / (i + 1) for i in range(len(words))]
    text = lambda n: " ".join(rng.choices(words, weights, k=n))
    texts = [(i, text(rng.randint(1, 80))) for i in range(300)] + [(i, "miba, Miba! loden") for i in range(300, 330)]
    texts += [(400, None), (401, ""), (402, " .,; "), (403, text(20_000))]
    items = [(i, text(rng.randint(1, 25))) for i in range(8)] + [(20, "miba miba"), (21, None), (22, "?!"), (23, "unknown")]
    df = spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id long, text string, item_id string").repartition(3)
    rows = ranked_search.search_texts(df, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.item_id, r["rank"], r.doc_id, r.score) for r in rows) == plain_search(texts, items)


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, "c")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "a"), (7, "a"), (7, "c"), (7, None)], "item_id long, text string")
    rows = ranked_search.search_texts(docs, items).collect()
    assert sorted((r["rank"], r.doc_id) for r in rows) == [(1, 2), (2, 1), (3, 1)]
    assert ranked_search.search_texts(docs.limit(0), items).count() == 0
    assert ranked_search.search_texts(docs, items.limit(0)).count() == 0
