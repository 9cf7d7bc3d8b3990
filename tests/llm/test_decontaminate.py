"""Benchmark copies among invented texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from viewtally.llm.decontaminate import align, find_benchmark_copies


def slow_align(a, b):
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a, 1):
        for j, y in enumerate(b, 1):
            table[i][j] = max(0, table[i - 1][j - 1] + (2 if x == y else -1), table[i - 1][j] - 1, table[i][j - 1] - 1)
    return max(map(max, table)) / (2 * len(a))


def test_alignment_equals_the_textbook_form():
    rng = np.random.default_rng(4)
    for _ in range(200):
        a, b = rng.integers(0, 4, rng.integers(1, 12)), rng.integers(0, 4, rng.integers(0, 15))
        assert align(a, b) == slow_align(a, b)


def test_finds_exact_and_edited_copies_only(spark):
    rng = random.Random(6)
    new = lambda n: [f"w{int(rng.paretovariate(0.5)) % 5000}" for _ in range(n)]
    items = [new(rng.randint(12, 50)) for _ in range(20)]
    docs, want = [], {}
    for i in range(200):
        words = new(rng.randint(0, 300))
        if i % 4 == 0:
            item = rng.randrange(20)
            copy = list(items[item])
            if i % 8 == 0:
                copy[len(copy) // 3] = "edited"
                copy.insert(len(copy) // 2, "more")
                del copy[-2]
            at = rng.randint(0, len(words))
            words[at:at] = copy
            want[i] = item, i % 8 == 4
        docs.append((i, " ".join(words).upper()))
    docs += [(900, None), (901, "")]
    tests = [(i, " ".join(x)) for i, x in enumerate(items)] + [(50, None), (51, ""), (52, "too short")]
    found = find_benchmark_copies(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                                  spark.createDataFrame(tests, "item_id int, text string")).collect()
    assert {r.doc_id: (r.item_id, r.share == 1) for r in found} == want
    assert len(found) == len(want)


@pytest.mark.parametrize("rows", [[], [(None, "a b c d e f g h i j", 1), (None, None, 2)]])
def test_odd_tables(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id int, text string, item int")
    items = spark.createDataFrame([(None, "a b c d e f g h i"), (1, "x")], "item_id int, text string")
    assert list(map(tuple, find_benchmark_copies(docs, items).collect())) == [(None, None, 1.0)] * bool(rows)
    assert find_benchmark_copies(docs, items.limit(0)).count() == 0
