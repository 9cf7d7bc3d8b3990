"""Best matches against scores of every document."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from viewtally.llm import search


def brute_force(docs, queries, k):
    words = {i: Counter("".join(c.lower() if c.isascii() else c for c in t or "").split()) for i, t in docs}
    words = {i: w for i, w in words.items() if w}
    mean = sum(w.total() for w in words.values()) / len(words)
    seen = Counter(t for w in words.values() for t in w)
    out = []
    for q in sorted(set(queries) & set(words)):
        scores = []
        for i, w in words.items():
            score = sum(math.log(1 + (len(words) - seen[t] + 0.5) / (seen[t] + 0.5)) * w[t] * 2.2
                        / (w[t] + 1.2 * (0.25 + 0.75 * w.total() / mean)) for t in words[q] if w[t])
            if score and i != q:
                scores.append((-score, i))
        out += [(q, r + 1, i, pytest.approx(-s)) for r, (s, i) in enumerate(sorted(scores)[:k])]
    return out


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(search, "SHARD_POSTINGS", 1500)
    monkeypatch.setattr(search, "QUERY_TERMS", 200)
    monkeypatch.setattr(search, "FIRST_PART", 4)
    rng = random.Random(8)
    docs = [(i, " ".join(f"W{int(rng.paretovariate(0.5)) % 3000}" for _ in range(rng.randint(0, 40)))) for i in range(500)]
    docs += [(500, None), (510, ""), (520, "alone")]
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    got = sorted(map(tuple, search.best_matches(table, F.col("doc_id") % 10 == 0, 5).collect()))
    assert got == brute_force(docs, range(0, 521, 10), 5)


def test_shards_hold_few_postings_and_all_queries_meet_an_index_built_once(tmp_path, monkeypatch):
    """Made-up documents of 100 different words each; shards may hold 1,000 words, however many rows there are."""
    texts = [" ".join(f"w{(i * 37 + j) % 900}" for j in range(100)) for i in range(95)]
    docs = pa.record_batch([pa.array(range(95)), pa.array([True] * 95), pa.array(texts)], ["id", "is_query", "text"])
    postings = list(search._postings(iter([docs])))
    files = []
    for part in range(3):
        terms = pa.array([np.frombuffer(x, np.int64) for x in postings[0].column("terms").to_pylist()[part::3]])
        weights = pa.array([np.ones(100)] * len(terms))
        files.append(str(tmp_path / f"{part}.arrow"))
        search.Queries.write(pa.record_batch([pa.array(range(part, 95, 3)), terms, weights, pa.array([0.0] * len(terms))],
                                             ["query", "terms", "weights", "least"]), files[-1])
    built = []

    class Counted(search.Shard):
        def __init__(self, docs, mean_length):
            super().__init__(docs, mean_length)
            built.append(len(self.number))

    monkeypatch.setattr(search, "Shard", Counted)
    found = pa.Table.from_batches(search._search(iter(postings), files, 100.0, 1, 1000)).to_pandas()
    assert sum(built) == 9500 and max(built) <= 1000 and len(built) <= 20
    best = found.sort_values("score").groupby("query_id").last()
    assert (best.index == best["match"]).all() and len(best) == 95


def test_lists_of_common_words_are_not_walked_for_each_query(tmp_path, monkeypatch):
    """Made-up documents of 50 out of 60 words."""
    rng = random.Random(5)
    texts = [" ".join(f"w{n}" for n in rng.sample(range(60), 50) for _ in range(rng.randint(1, 9))) for _ in range(400)]
    docs = pa.record_batch([pa.array(range(400)), pa.array([True] * 400), pa.array(texts)], ["id", "is_query", "text"])
    rows = pa.Table.from_batches(search._postings(iter([docs])))
    terms = pa.array([np.frombuffer(x, np.int64) for x in rows.column("terms").to_pylist()[:20]])
    path = str(tmp_path / "asked.arrow")
    search.Queries.write(pa.record_batch([pa.array(range(20)), terms, pa.array([rng.choices([1.0, 1.5, 2.2], k=50) for _ in terms]),
                                          pa.array([0.0] * 20)], ["query", "terms", "weights", "least"]), path)
    shard, walked, inside = search.Shard(rows, 250.0), [], search._inside
    monkeypatch.setattr(search, "_inside", lambda *runs: walked.append(inside(*runs)) or walked[-1])
    assert all(len(found) == 2 for found, _ in shard.best(search.Queries(path), 2))
    assert sum(map(len, walked)) < 20 * 400


def test_rows_that_share_an_id_take_one_place(spark):
    docs = [(1, "a b c d")] * 4 + [(2, "a b c")] * 6 + [(3, "a b"), (4, "a x y"), (5, "z")]
    table = spark.createDataFrame(docs, "doc_id long, text string").coalesce(1)
    got = search.best_matches(table, F.col("doc_id") == 1, 3).collect()
    assert sorted((r["rank"], r.doc_id) for r in got) == [(1, 2), (2, 3), (3, 4)]


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a b", 1), (1, "a b", 2), (1, "a b", 2), (2, "a", 3)], "doc_id int, text string, rank int")
    got = search.best_matches(docs, F.lit(True)).collect()
    assert sorted((r.query_id, r["rank"], r.doc_id) for r in got) == [(1, 1, 2), (2, 1, 1)]
    assert search.best_matches(docs.limit(0), F.lit(True)).count() == 0
