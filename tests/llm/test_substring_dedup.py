"""Repeated passages against a brute-force count of windows."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from viewtally.llm.substring_dedup import remove_repeated_passages


def brute_force(texts, window):
    words = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        cut = {j for i in range(len(w) - window + 1) if seen[tuple(w[i:i + window])] > 1
               for j in range(i, i + window)}
        out.append((len(w), len(cut), b" ".join(x for j, x in enumerate(w) if j not in cut).decode()))
    return out


def corpus(seed):
    rng = random.Random(seed)
    vocabulary = [f"w{i}é" for i in range(40)]
    new = lambda n: " ".join(rng.choices(vocabulary, k=n))
    shared = [new(rng.randint(5, 30)) for _ in range(6)]
    texts = [None, "", " \t\n", "one", "a " * 50, "a b " * 9]
    for _ in range(60):
        texts.append("\n".join(rng.choice([new(rng.randint(1, 12)), rng.choice(shared)]) for _ in range(5)))
    return texts + texts[10:14]


@pytest.mark.parametrize("window", [1, 2, 7, 12])
def test_equals_brute_force(spark, window):
    texts = corpus(window)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    got = {r[0]: tuple(r[1:]) for r in remove_repeated_passages(docs, window=window).collect()}
    assert [got[i] for i in range(len(texts))] == brute_force(texts, window)


def test_null_and_repeated_ids_and_empty_table(spark):
    text = "a b c d e f"
    docs = spark.createDataFrame([(None, text, 1), (None, "x y", 2), (3, text, 3), (3, text, 3), (3, "q", 4)],
                                 "doc_id int, text string, found int")
    got = sorted((r.n_words, r.n_removed) for r in remove_repeated_passages(docs, window=4).collect())
    assert got == [(1, 0), (2, 0), (6, 6), (6, 6), (6, 6)]
    assert remove_repeated_passages(docs.limit(0)).count() == 0
