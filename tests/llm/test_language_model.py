"""The word model against formulas worked out with dictionaries."""

from __future__ import annotations

import math
import random
from collections import Counter
from functools import cache
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from viewtally.llm import language_model
from viewtally.llm.language_model import SortedTable, discounts, kinds_of, score_texts, shards_of
from viewtally.llm.tables import without_old_shuffles

END = "</end>"


def tokens(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return [w.decode() for w in lower.encode().split()] + [END]


def reference(train, texts, order):
    words = Counter(w for t in train for w in tokens(t))
    runs = lambda t: list(zip(*(([END] * (order - 1) + tokens(t))[k:] for k in range(order)), strict=False))
    levels = [Counter(run for t in train for run in runs(t))]
    while len(levels) < order:
        levels.insert(0, Counter(run[1:] for run in levels[0]))
    offs = [discounts(kinds_of(np.array(list(c.values()), int))) for c in levels]
    vocabulary = len(words)

    def chance(run):
        if not run:
            return 1 / (vocabulary + 1)
        counts, off = levels[len(run) - 1], offs[len(run) - 1]
        after = [n for other, n in counts.items() if other[:-1] == run[:-1]]
        if not after:
            return chance(run[1:])
        n = counts[run]
        return (n - off[min(n, 3)] + sum(off[min(n, 3)] for n in after) * chance(run[1:])) / sum(after)

    chance = cache(chance)
    for context in (("w1",) * (order - 1), (END,) * (order - 1), ("unknown", "w1", "w2")[1 - order:]):
        assert math.isclose(sum(chance((*context, w)) for w in [*words, "unknown"]), 1)
    total = sum(words.values())
    return [(len(x), sum(words[w] > 0 for w in x), total,
             pytest.approx(sum(math.log10((words[w] + 1) / (total + vocabulary + 1)) for w in x)),
             pytest.approx(sum(math.log10(chance(run)) for run in runs(t))))
            for t, x in zip(texts, map(tokens, texts), strict=True)]


@pytest.mark.parametrize("order", [2, 3, 4])
def test_equals_formulas_over_several_shards(spark, monkeypatch, order):
    monkeypatch.setattr(language_model, "SHARD_TOKENS", 400)
    rng = random.Random(3)
    texts = [None, "", " W1 É é w1", "w1"] + [
        " ".join(f"w{int(rng.paretovariate(0.7)) % 90}" for _ in range(rng.randint(1, 40))) for _ in range(120)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    rows = sorted(score_texts(docs, F.col("doc_id") % 7 != 2, order=order).collect())
    want = reference([t for i, t in enumerate(texts) if i % 7 != 2], texts, order)
    assert [tuple(r)[2:] for r in rows] == want
    assert [r.held_out for r in rows] == [i % 7 == 2 for i in range(len(texts))]


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a b", 1), (1, "a b", 2), (1, "a b", 2)], "doc_id int, text string, n int")
    assert score_texts(docs, F.col("doc_id") == 1).where("train_tokens = 6").count() == 3
    assert score_texts(docs, F.lit(False)).where("n_known = 0 AND score = 0").count() == 3
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("short, limit", [(True, 6.5), (False, 10.5)])
def test_stored_counts_take_few_bytes_a_key(tmp_path, monkeypatch, short, limit):
    task = SimpleNamespace(taskAttemptId=lambda: 1)
    monkeypatch.setattr(language_model, "TaskContext", SimpleNamespace(get=lambda: task))
    rng = np.random.default_rng(4)
    keys = np.unique(rng.integers(-(1 << 63), 1 << 63, 200_000))
    counts = np.minimum(rng.zipf(1.8, len(keys)), 3000)
    table = SortedTable(str(tmp_path), "runs", 1, 2, short)
    for shard in (0, 1):
        part = shards_of(keys, 1) == shard
        table.write(shard, keys[part], counts[part], counts[part] // 2)
    assert sum(path.stat().st_size for path in tmp_path.iterdir()) < limit * len(keys)
    asked = np.sort(np.append(keys, keys[::7] + 1))
    want = dict(zip(keys.tolist(), counts.tolist(), strict=True))
    n = np.array([want.get(key, 0) for key in asked.tolist()])
    if short:  # Neighbours differ only in bits that aren't stored.
        asked, n = keys, counts
    assert (table.find(asked) == np.column_stack([n, n // 2])).all()
    absent = np.setdiff1d(rng.integers(-(1 << 63), 1 << 63, 100_000), keys)
    assert not table.find(absent).any()


def test_shuffles_are_deleted_early_only_during_training(spark):
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    with without_old_shuffles(spark):
        assert spark.conf.get(name) == "true"
    assert spark.conf.get(name, None) == before
