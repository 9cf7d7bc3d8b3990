"""The quality classifier on invented texts."""

from __future__ import annotations

import random

import numpy as np

from viewtally.llm.quality import quality_score, train_quality_model


def test_held_out_accuracy(spark):
    rng = random.Random(1)
    good, bad = [f"word{i}" for i in range(300)], [f"word{i}!!" for i in range(300)]
    rows = []
    for i in range(900):
        label = rng.random() < 0.8
        rows.append((i, " ".join(rng.choices(good if label else bad + good[:40], k=rng.randint(5, 80))), int(label)))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    weights = train_quality_model(table.select("doc_id", "text"), table.where("doc_id % 3 > 0").drop("text"))
    scores = dict(map(tuple, table.select("doc_id", quality_score(spark, weights)).collect()))
    right = [(scores[i] >= 0.5) == bool(label) for i, _, label in rows if i % 3 == 0]
    assert np.mean(right) > 0.95


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a", 1), (1, None, 2), (1, "", 3), (2, "a " * 300_000, 4)],
                                 "doc_id int, text string, score int")
    labels = spark.createDataFrame([(None, 1), (1, None)], "doc_id int, quality int")
    weights = train_quality_model(docs, labels)
    assert [r[0] for r in docs.select(quality_score(spark, weights)).collect()] == [0.5] * 4
    weights = train_quality_model(docs, spark.createDataFrame([(1, 1), (2, 0)], "doc_id int, quality int"))
    scores = [r[0] for r in docs.select(quality_score(spark, weights)).collect()]
    assert scores[1] == scores[2] > scores[3]
    assert docs.limit(0).where(quality_score(spark, weights) > 0).count() == 0
