"""Collocations against a brute-force version that counts every phrase."""

import random
import re
from collections import Counter, defaultdict

import pytest

from creatorlens.llm import collocations


def plain_collocations(rows, top):
    counts = defaultdict(Counter)
    for text, lang in rows:
        text = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            for n in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    found = []
    for lang, count in counts.items():
        total = sum(a for phrase, a in count.items() if len(phrase) == 1)
        candidates = {phrase: a for phrase, a in count.items() if len(phrase) > 1 and a >= 30}
        own = []
        for phrase, a in candidates.items():
            inside = lambda longer: any(longer[i : i + len(phrase)] == phrase for i in range(len(longer) - len(phrase) + 1))
            if any(len(o) > len(phrase) and 100 * b >= 80 * a and inside(o) for o, b in candidates.items()):
                continue
            cuts = [(2_000_000 * a // (count[phrase[:k]] + count[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            own.append((-score, -a, " ".join(phrase).encode(), count[phrase[:k]], count[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(own)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, total, -score))
    return sorted(found)


@pytest.mark.parametrize("at_once, top", [(3_000_000, 2000), (500, 15)])
def test_phrases_equal_brute_force(spark, monkeypatch, at_once, top):
    monkeypatch.setattr(collocations, "WORDS_AT_ONCE", at_once)
    monkeypatch.setattr(collocations, "TOP", top)
    rng = random.Random(6)
    words = ["Red", "blue", "green", "Éclair", "x\x1cy", "<", "a b", "seven", "eight"]
    phrases = ["New York City Hall", "as well as", "red blue", "ha ha ha ha ha"]
    rows = []
    for _ in range(1500):
        parts = rng.choices(words + phrases, k=rng.randint(0, 30))
        rows.append(("".join(p + rng.choice([" ", " ", "  ", "\t", ", ", "\n", "."]) for p in parts), rng.choice(["en", "de", None])))
    rows += [(None, "en"), ("", None), (" ... ", "fr"), ("long " * 20_000, "en")]
    df = spark.createDataFrame([(t, lang, "x") for t, lang in rows], "text string, lang string, phrase string").repartition(3)
    found = collocations.find_collocations(df).collect()
    expected = plain_collocations(rows, top)
    assert len(expected) > 20
    assert sorted(tuple(r) for r in found) == expected


def test_no_texts(spark):
    assert collocations.find_collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
