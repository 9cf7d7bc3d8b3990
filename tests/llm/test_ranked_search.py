"""Ranked search against scores worked out for every item and document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from viewtally.llm.ranked_search import ranked_matches

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def brute_force(items, docs, k):
    held = [(i, Counter(terms(text))) for i, text in docs]
    held = [(i, c, sum(c.values())) for i, c in held if c]
    count, total = len(held), sum(n for _, _, n in held)
    df = Counter(t for _, c, _ in held for t in c)
    out = []
    for item in {i for i, _ in items}:
        asked = {t for i, text in items if i == item for t in terms(text)} & df.keys()
        weights = {t: math.floor(1000 * math.log((2 * count + 2) / (2 * df[t] + 1))) for t in asked}
        scored = []
        for i, c, n in held:
            m = 10 + 90 * n * count // total
            score = sum(w * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, w in weights.items() if c[t])
            if score > 0:
                scored.append((-score, i is not None, i or 0))
        out += [(item, r + 1, i if known else None, -s) for r, (s, known, i) in enumerate(sorted(scored)[:k])]
    return sorted(out, key=repr)


@pytest.mark.parametrize("k", [1, 10, 1000])
def test_equals_brute_force(spark, k):
    rng = random.Random(k)
    vocabulary = [f"{a}{b}" for a in "abcdEFG" for b in ("", "x", "É", "é", "7", "漢")]
    new = lambda n: "".join(rng.choice(vocabulary[:rng.choice([3, 42])]) + rng.choice(" _,.\n") for _ in range(n))
    docs = [(i, new(rng.choice([1, 5, 20, 21, 300]))) for i in range(300)]
    docs += [(1000, None), (1001, ""), (1002, "--- ..."), (None, new(5)), (None, new(20)), (7, docs[7][1]), (8, new(9))]
    docs += [(2000 + i, docs[i][1]) for i in range(0, 90, 3)]
    items = [(i, new(rng.randint(1, 40))) for i in range(25)] + [(90, None), (91, "?"), (92, "unknown"), (3, new(4)), (None, "a")]
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(6)
    got = ranked_matches(spark.createDataFrame(items, "item_id long, text string"), table, k)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=repr) == brute_force(items, docs, k)


def test_empty_tables_and_long_texts(spark):
    docs = spark.createDataFrame([("a", "word " * 200_000), ("b", "other"), ("c", "third")], "doc_id string, text string")
    items = spark.createDataFrame([(1, "WORD word")], "item_id int, text string")
    assert [(r.doc_id, r.rank) for r in ranked_matches(items, docs).collect()] == [("a", 1)]
    assert ranked_matches(items.limit(0), docs).count() == 0
    assert ranked_matches(items, docs.limit(0)).count() == 0
