"""The corpus pipeline on a small corpus made up for the test."""

from __future__ import annotations

import os

import corpus_pipeline
from tests.conftest import folder


def test_stages_on_tables_with_nulls_and_repeats(spark, tmp_path):
    docs = spark.read.parquet(os.path.join(folder("odd"), "documents.parquet"))
    docs = docs.union(docs.limit(50)).union(docs.limit(9).selectExpr("null", "text", "lang", "source", "n_chars"))
    for name, stage in corpus_pipeline.STAGES:
        before = docs
        out = stage(spark, docs, folder("odd"))
        out.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        if name != "best-fit packing":
            assert docs.schema == before.schema
            assert 0.6 * before.count() < docs.count() <= before.count()
        if name == "near dedup":
            assert docs.groupBy("doc_id", "text").count().where("count > 1").isEmpty()
    assert docs.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").isEmpty()


def test_empty_corpus(spark):
    docs = spark.read.parquet(os.path.join(folder("sf0.001"), "documents.parquet")).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder("sf0.001"))
        assert docs.count() == 0


def test_different_texts_under_one_id_stay(spark, tmp_path):
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(1, text, 0), (1, text, 1), (1, "another text that is no copy of it", 2), (2, text + " more", 3),
            (None, text, 4), (None, "a third text without an id", 5), (4, None, 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key int")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    texts = [r.text for r in kept]
    assert len(kept) == 4 and sum((t or "").startswith("word0") for t in texts) == 1
    assert {"another text that is no copy of it", "a third text without an id", None} < set(texts)
