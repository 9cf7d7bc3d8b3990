"""Passages found earlier in the corpus, against a brute-force search over all byte strings."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from viewtally.llm import suffix_dedup
from viewtally.llm.suffix_dedup import remove_earlier_passages


def brute_force(rows, window):
    """Rows of (id, text) in, (bytes, removed, spans, kept) out."""
    first = {}
    data = [(text or "").encode() for _, text in rows]
    key = lambda i: (i is not None, i or 0)
    for (name, _), text in zip(rows, data, strict=True):
        for start in range(len(text) - window + 1):
            place = (key(name), start)
            first[text[start:start + window]] = min(place, first.get(text[start:start + window], place))
    out = []
    for (name, _), text in zip(rows, data, strict=True):
        gone = np.zeros(len(text) + 1, bool)
        for start in range(len(text) - window + 1):
            if first[text[start:start + window]] < (key(name), start):
                gone[start:start + window] = True
        spans = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
        out.append((name, len(text), int(gone.sum()), spans, bytes(b for b, g in zip(text, gone, strict=False) if not g)))
    return sorted(out, key=repr)


def corpus(seed):
    """Made-up texts: passages shared with and without edits, periodic ones, and accented letters."""
    rng = random.Random(seed)
    new = lambda n: "".join(rng.choices("abcdeé ", k=n))
    shared = [new(rng.randint(5, 90)) for _ in range(5)]
    texts = [None, "", "a", "a" * 150, "ab" * 70, "abc" * 40 + "ab" * 30]
    for _ in range(50):
        text = "".join(rng.choice([new(rng.randint(1, 30)), rng.choice(shared)]) for _ in range(5))
        at = rng.randrange(len(text))
        texts += [text] + [text[:at] + rng.choice(["", "x", "yz"]) + text[at + 1:]] * (rng.random() < 0.4)
    return texts + texts[10:14]


@pytest.mark.parametrize("window", [2, 3, 16, 33])
def test_equals_brute_force(spark, window):
    rows = list(enumerate(corpus(window)))
    random.Random(0).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = remove_earlier_passages(docs, window=window).collect()
    assert sorted(((r[0], *r[1:4], bytes(r[4])) for r in got), key=repr) == brute_force(rows, window)


def test_long_texts_are_ranked_in_blocks(monkeypatch):
    monkeypatch.setattr(suffix_dedup, "BLOCK_BYTES", 50)
    data = np.frombuffer(b"0123456789" * 30, np.uint8)
    places = [low + p for low, _, found in suffix_dedup._blocks(data, np.array([0, 7, 7, 200, 300]), 10) for p in found]
    assert places == [*range(7, 191), *range(200, 291)]
    assert all(len(ranks) <= 55 for _, ranks, _ in suffix_dedup._blocks(data, np.array([0, 300]), 10))


def test_missing_and_repeated_ids_and_empty_table(spark):
    rows = [(None, "abcdefgh"), (3, "xabcdefg"), (3, "xabcdefg"), (3, "--abcdef"), (2, "abcdefgh")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id int, text string, start int")
    got = sorted(((r[0], *r[1:4], bytes(r[4])) for r in remove_earlier_passages(docs, window=6).collect()), key=repr)
    assert got == brute_force(rows, 6)
    assert remove_earlier_passages(docs.limit(0)).count() == 0


def test_a_passage_in_every_document_is_settled_within_chunks():
    texts = pa.array(["the same passage in all of them"] * 100)
    batch = pa.record_batch([pa.array(range(100)), texts, pa.array([0] * 100, pa.int32())], ["id", "text", "text_hash"])
    [found] = suffix_dedup._extents(iter([batch]), 10)
    ranks = found.filter(pa.compute.is_valid(found["around"]))
    assert set(ranks["id"].to_pylist()) == {0}
