"""Token files and packing against the tokenizer's own output."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from viewtally.llm import tokens
from viewtally.llm.packing import best_fit, fewest_bins, improve, pack_sequences
from viewtally.llm.token_files import decode, encode, token_index
from viewtally.llm.tokens import TextEncoder, default_tokenizer

TEXTS = [None, "", " \n ", "Hello, WORLD", "l'été d'ÉCOLE don't DON'T 's 'reading", "<|endoftext|> x<|ENDOFTEXT|>.",
         "Á i̇ İ. İ ẞ", "日本語 test 123 1.5%", "🙂👍 a​b c\x1cd\u0085e a×. a÷,", "ab*** c&&&d's",
         "word " * 5000, "déjà, vu. " * 700, "x" * 3000]


def ids_of(texts, end):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return [x.ids + [end] for x in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("top", [1, 2, 9, 1 << 8, 1 << 16, 1 << 20, 1 << 32])
def test_codec_round_trip(top):
    rng = np.random.default_rng(top)
    for size in (0, 1, 59, 4095, 4096, 4097, 20_000):
        ids = rng.integers(0, top, size).astype(np.uint32)
        ids[rng.random(size) < 0.4] = 0
        assert np.array_equal(decode(*encode(ids), size), ids)


def test_token_files_hold_the_ids_in_order(spark):
    docs = spark.createDataFrame([(7 * i % 13, t) for i, t in enumerate(TEXTS)], "doc_id long, text string").repartition(4)
    got = [tuple(r) for r in sorted(token_index(docs).collect())]
    want, start = [], 0
    for i, ids in sorted((7 * i % 13, ids) for i, ids in enumerate(ids_of(TEXTS, 1))):
        want.append((i, start, len(ids), crc(ids)))
        start += len(ids)
    assert got == want


def test_token_files_of_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a", 1), (2, "b", 2), (2, "b", 2)], "doc_id int, text string, start int")
    assert sorted(r.start for r in token_index(docs).collect()) == [0, 2, 4]
    assert token_index(docs.limit(0)).count() == 0


def test_packing_is_gapless_and_whole(spark):
    texts = TEXTS + [" ".join(["word"] * random.Random(i).randint(0, 1500)) for i in range(80)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = pack_sequences(docs).collect()
    ids = ids_of(texts, 0)
    assert sorted((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == [
        (i, k, k * 2048, len(x[k * 2048:][:2048]), crc(x[k * 2048:][:2048]))
        for i, x in enumerate(ids) for k in range(-(-len(x) // 2048))]
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        ends = [a + b for a, b in sorted(parts)]
        assert [a for a, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert len(sequences) <= -(-sum(map(len, ids)) // 2048) + 1
    assert pack_sequences(docs.limit(0)).count() == 0


def test_local_search_saves_bins_and_keeps_pieces():
    saved = 0
    for seed in range(60):
        sizes = np.random.default_rng(seed).integers(15, 60, 40)
        bins = best_fit(sizes, 100)
        better = improve([list(b) for b in bins], sizes, 100)
        assert sorted(i for b in better for i in b) == list(range(40))
        assert all(sizes[b].sum() <= 100 for b in better)
        assert fewest_bins(sizes, 100) <= len(better) <= len(bins)
        saved += len(bins) - len(better)
    assert saved > 0


def least_bins(sizes, capacity):
    """The true least number of bins: for every set of pieces, the fewest bins and the least fill of the last one."""
    best = [(1, 0)] + [(len(sizes) + 1, 0)] * ((1 << len(sizes)) - 1)
    for taken in range(1, len(best)):
        for i, size in enumerate(sizes):
            if taken >> i & 1:
                bins, fill = best[taken ^ 1 << i]
                best[taken] = min(best[taken], (bins, fill + size) if fill + size <= capacity else (bins + 1, size))
    return best[-1][0]


def test_packing_of_few_pieces_is_close_to_the_true_least():
    found = fewest = 0
    for seed in range(40):
        sizes = np.random.default_rng(seed).integers(15, 60, 11)
        bins = len(improve(best_fit(sizes, 100), sizes, 100))
        least = least_bins(sizes.tolist(), 100)
        assert fewest_bins(sizes, 100) <= least <= bins <= least + 1
        found, fewest = found + bins, fewest + least
    assert found <= fewest + 2


def test_known_words_are_forgotten_when_there_are_too_many(monkeypatch):
    monkeypatch.setattr(tokens, "KNOWN_WORDS", 50)
    encoder = TextEncoder(default_tokenizer())
    for low in range(0, 300, 20):
        texts = [f"word{i} Éa{chr(97 + i % 26)}x, other" for i in range(low, low + 20)]
        ids, first = encoder.encode(pa.array(texts), 0)
        assert [ids[a:b - 1].tolist() for a, b in zip(first[:-1], first[1:])] == [
            x.ids for x in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
